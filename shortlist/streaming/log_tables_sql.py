"""Reference DuckDB SQL for the final output of the log streaming jobs, over the full tables."""

from shortlist.plans.matching_sql import CITY_DISTANCE_SCORES
from shortlist.plans.shared_sql import (
    VALIDATED_LOG_FEED,
    LOG_AND_FEED,
    PLACE,
    as_text,
    place_lists,
    place_cluster_weights,
)

STREAM_LOG_INGEST = f"""
SELECT file_name, count(*) FILTER (verdict = 'good') AS good,
       count(*) FILTER (verdict NOT IN ('good', 'skipped')) AS bad,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'good' AND is_booking = 1) AS bookings,
       min(date_time) FILTER (verdict = 'good') AS first_event,
       max(date_time) FILTER (verdict = 'good') AS last_event
FROM {VALIDATED_LOG_FEED} GROUP BY file_name"""

STREAM_BOOKING_COUNTS = (
    f"SELECT * EXCLUDE (worth) FROM {place_cluster_weights('search_log')}"
)

STREAM_PLACE_AFFINITY = f"""
SELECT {PLACE}, event_count, {as_text("by_place")} AS hotel_cluster, top_affinity
FROM {place_lists(LOG_AND_FEED)}"""

STREAM_CITY_DISTANCE_TOP = f"""
SELECT user_location_city, orig_destination_distance,
       string_agg(hotel_cluster, ' ' ORDER BY cluster_rank) AS hotel_cluster,
       max(score) AS top_score, line_count
FROM ({CITY_DISTANCE_SCORES})
JOIN (SELECT user_location_city, orig_destination_distance, count(*) AS line_count
      FROM search_log GROUP BY ALL) USING (user_location_city, orig_destination_distance)
WHERE cluster_rank <= 5 GROUP BY ALL"""
