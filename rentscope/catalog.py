"""Every query of the library by name.

Each entry is a function of (spark, folder of tables) returning a DataFrame.
The command line (``python -m rentscope``) and the tests look queries up here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentscope.plans import counts, detail_tables, drift, fetch_runs, history, integrity
from rentscope.plans import listings, rents, run_ledger, search, sightings, worklists

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    return {
        "normalise_detail_pages": detail_tables.normalise_detail_pages,
        "sellers": detail_tables.sellers,
        "locations": detail_tables.locations,
        "label_rows": detail_tables.label_rows,
        "heating_rows": detail_tables.heating_rows,
        "parking_rows": detail_tables.parking_rows,
        "utility_costs": detail_tables.utility_costs,
        "prices": detail_tables.prices,
        "contacts": detail_tables.contacts,
        "detail_quarantine": detail_tables.detail_quarantine,
        "upsert_effect": detail_tables.upsert_effect,
        "search_results_weekly": search.search_results_weekly,
        "card_attribute_census": search.card_attribute_census,
        "search_rank_stats": search.search_rank_stats,
        "search_total_counts": search.search_total_counts,
        "page_plan_follow_on": search.page_plan_follow_on,
        "search_page_validity": search.search_page_validity,
        "listing_lifetime": search.listing_lifetime,
        "approx_weekly_listings": search.approx_weekly_listings,
        "next_worklist": worklists.next_worklist,
        "url_registry_update": worklists.url_registry_update,
        "run_report": worklists.run_report,
        "run_metrics_history": worklists.run_metrics_history,
        "recollection_loop": worklists.recollection_loop,
        "page_plan": counts.page_plan,
        "count_query_history": counts.count_query_history,
        "fetch_outcomes": fetch_runs.fetch_outcomes,
        "failing_urls": fetch_runs.failing_urls,
        "run_page_counts": fetch_runs.run_page_counts,
        "out_of_window_events": fetch_runs.out_of_window_events,
        "dedup_page_events": fetch_runs.dedup_page_events,
        "latest_page_per_url": fetch_runs.latest_page_per_url,
        "first_page_per_url": fetch_runs.first_page_per_url,
        "last_n_runs": fetch_runs.last_n_runs,
        "current_run_pages": fetch_runs.current_run_pages,
        "stale_registry_urls": fetch_runs.stale_registry_urls,
        "crawl_coverage": fetch_runs.crawl_coverage,
        "rent_per_area": listings.rent_per_area,
        "seller_portfolio": listings.seller_portfolio,
        "cluster_duplicates": listings.cluster_duplicates,
        "price_history": listings.price_history,
        "property_as_of_run": listings.property_as_of_run,
        "seller_orphans": listings.seller_orphans,
        "location_ancestors": listings.location_ancestors,
        "listings_per_area": listings.listings_per_area,
        "approx_rent_quantiles": listings.approx_rent_quantiles,
        "upsert_sellers": listings.upsert_sellers,
        "seller_updates": listings.seller_updates,
        "seller_store_versions": listings.seller_store_versions,
        "rent_index": listings.rent_index,
        "schema_drift": listings.schema_drift,
        "fk_orphans": integrity.fk_orphans,
        "process_finished_runs": run_ledger.processed_runs,
        "listing_versions": history.listing_versions,
        "expected_rents": rents.expected_rents,
        "collection_gaps": sightings.collection_gaps,
        "listing_panel": sightings.listing_panel,
        "time_on_offer": sightings.time_on_offer,
        "field_type_drift": drift.field_type_drift,
        "page_elements": fetch_runs.page_elements,
    }
