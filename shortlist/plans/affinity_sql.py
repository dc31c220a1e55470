"""DuckDB reference queries for the place affinity jobs."""

from shortlist.plans.shared_sql import (
    NUMBERED_LOG,
    PLACE,
    as_text,
    mean_precision,
    place_lists,
    place_cluster_weights,
)

PLACE_CLUSTER_SHARES = f"""
SELECT {PLACE}, hotel_cluster, bookings, event_count,
       (0.85 * bookings + 0.15 * event_count)::DOUBLE AS score,
       bookings / nullif(sum(bookings) OVER place, 0) AS booking_share,
       event_count / sum(event_count) OVER place AS event_share,
       worth / sum(worth) OVER place AS affinity
FROM {place_cluster_weights("search_log")} WINDOW place AS (PARTITION BY {PLACE})"""

_PIVOT_COLUMNS = ", ".join(
    f"max(affinity) FILTER (hotel_cluster = {c}) AS aff_{c}" for c in range(100)
)

AFFINITY_PIVOT = (
    f"SELECT {PLACE}, {_PIVOT_COLUMNS} FROM ({PLACE_CLUSTER_SHARES}) GROUP BY ALL"
)

AFFINITY_RECOMMENDATIONS = f"""
SELECT id, {as_text("by_place")} AS hotel_cluster, covered
FROM search_requests LEFT JOIN {place_lists("search_log")} USING ({PLACE})"""

OWN_LABEL_LEAKAGE = f"""
WITH rivals AS (
    SELECT line_no, booking.hotel_cluster AS own, seen.hotel_cluster AS rival, worth,
           worth - CASE WHEN own = rival THEN 100 ELSE 0 END AS rest
    FROM search_log booking JOIN {place_cluster_weights("search_log")} seen USING ({PLACE})
    WHERE is_booking = 1)
SELECT line_no, sum(worth) FILTER (own = rival) / sum(worth) AS affinity,
       sum(rest) FILTER (own = rival) / nullif(sum(rest), 0) AS affinity_without,
       first(own = rival ORDER BY worth DESC, rival) AS leads,
       first(own = rival AND rest > 0 ORDER BY rest DESC, rival) AS leads_without
FROM rivals GROUP BY line_no"""

AFFINITY_CROSS_VALIDATION = f"""
WITH dealt AS MATERIALIZED (SELECT *, (draw % 5)::INT AS fold FROM {NUMBERED_LOG}),
settings AS (
    SELECT unnest([0, 5, 15, 50, 100]) AS click_pct, fold::INT AS fold FROM range(5) folds(fold)),
worths AS (
    SELECT click_pct, settings.fold, {PLACE}, hotel_cluster,
           sum(CASE is_booking WHEN 1 THEN 100 ELSE click_pct END) AS worth
    FROM settings JOIN dealt ON dealt.fold <> settings.fold GROUP BY ALL),
listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY click_pct, fold, {PLACE} ORDER BY worth DESC, hotel_cluster) AS slot
    FROM worths WHERE worth > 0 QUALIFY slot <= 5)
SELECT click_pct, fold, count(line_no) AS cases, count(slot) AS hits,
       {mean_precision("slot", "count(line_no)")} AS map_at_5
FROM settings LEFT JOIN (FROM dealt WHERE is_booking = 1) USING (fold)
LEFT JOIN listed USING (click_pct, fold, {PLACE}, hotel_cluster)
GROUP BY ALL"""
