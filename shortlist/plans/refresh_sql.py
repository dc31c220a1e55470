"""DuckDB reference queries for the refresh jobs, fully recomputed from the log and the feed."""

from shortlist.plans.shared_sql import (
    HAS_PLACE,
    LOG_AND_FEED,
    PLACE,
    as_text,
    match_lists,
)

BOOKING_COUNTS_MERGE = f"""
SELECT {PLACE}, hotel_cluster, sum(is_booking)::BIGINT AS bookings, count(*) AS event_count,
       CASE WHEN bool_and(is_fed) THEN 'inserted' WHEN bool_or(is_fed) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM {LOG_AND_FEED} WHERE {HAS_PLACE} GROUP BY ALL"""

MATCH_REFRESH_MERGE = f"""
SELECT id, {as_text("a.matched")} AS old_list, {as_text("b.matched")} AS hotel_cluster,
       a.matched IS DISTINCT FROM b.matched AS changed
FROM search_requests
LEFT JOIN {match_lists("search_log", "search_requests")} a USING (id)
LEFT JOIN {match_lists(LOG_AND_FEED, "search_requests")} b USING (id)"""
