-- Versions of each seller in order of storing, with the fields that differ from the one before.
with v as (
  select *, row_number() over w as version_no,
    lag(name) over w as n0, lag(website_url) over w as w0, lag(agency) over w as a0,
    lag(hide_contact_form) over w as h0, lag(realtors_prohibited) over w as r0
  from seller_versions
  window w as (partition by id order by stored_at)
)
select id, stored_at, version_no,
  case when version_no = 1 then cast([] as varchar[]) else list_filter([
    case when name is distinct from n0 then 'name' end,
    case when website_url is distinct from w0 then 'website_url' end,
    case when agency is distinct from a0 then 'agency' end,
    case when hide_contact_form is distinct from h0 then 'hide_contact_form' end,
    case when realtors_prohibited is distinct from r0 then 'realtors_prohibited' end
  ], lambda x: x is not null) end as changed_fields
from v
