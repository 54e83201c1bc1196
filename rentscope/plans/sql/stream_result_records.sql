-- The card observations the record stream appends: the keys and time of every
-- card of every result-list page.
SELECT event_id, card_no, property_id__id, recorded
FROM (
{{record_result_lists}}
)
