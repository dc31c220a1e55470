"""DuckDB reference queries for the jobs that evaluate history matching."""

from shortlist.plans.shared_sql import (
    FLAT_WEIGHT,
    HELD_OUT_BOOKINGS,
    HISTORY,
    HOLDOUT,
    PLACE,
    first_five_distinct,
    match_lists,
    match_candidates,
    place_lists,
    quality_aggregates,
)

_SPLIT = (
    f"history AS MATERIALIZED {HISTORY}, held_out AS MATERIALIZED {HELD_OUT_BOOKINGS}"
)
_MATCH_QUALITY = quality_aggregates("lists.matched", answered="matched")

MATCH_HOLDOUT_MAP = f"""
WITH lists AS MATERIALIZED (FROM {HOLDOUT} LEFT JOIN {match_lists(HISTORY, HOLDOUT)} USING (id))
SELECT 'bookings' AS scope, {_MATCH_QUALITY} FROM lists WHERE is_booking = 1
UNION ALL SELECT 'clicks', {_MATCH_QUALITY} FROM lists WHERE is_booking = 0
UNION ALL SELECT 'all', {_MATCH_QUALITY} FROM lists"""

MATCH_TIER_PRECISION = f"""
WITH {_SPLIT},
ranks AS (
    SELECT tier, unnest(generate_series(1, depth))::INT AS tier_rank
    FROM (VALUES (1, 5), (2, 4), (3, 4)) tiers(tier, depth)),
judged AS (
    SELECT tier, tier_rank, slot, offer.hotel_cluster = held_out.hotel_cluster AS is_hit
    FROM {match_candidates("history", "held_out")} offer JOIN held_out USING (id))
SELECT tier, tier_rank, count(is_hit) AS offered, count(*) FILTER (is_hit) AS hits,
       count(slot) FILTER (is_hit) AS placed_hits, avg(is_hit::INT) AS hit_rate
FROM ranks LEFT JOIN judged USING (tier, tier_rank) GROUP BY ALL"""

MATCH_WEIGHT_COMPARISON = f"""
WITH {_SPLIT},
lists AS MATERIALIZED (
    SELECT hotel_cluster, a.matched AS recency, b.matched AS flat FROM held_out
    LEFT JOIN {match_lists("history", "held_out")} a USING (id)
    LEFT JOIN {match_lists("history", "held_out", FLAT_WEIGHT)} b USING (id))
SELECT weighting, cases, changed, hits, map_at_5 FROM (
    SELECT 'recency' AS weighting, 0 AS changed, {quality_aggregates("recency")} FROM lists
    UNION ALL
    SELECT 'flat', count(*) FILTER (flat IS DISTINCT FROM recency), {quality_aggregates("flat")} FROM lists)"""

_EARLIER_MONTH = "h.date_time < date_trunc('month', r.date_time)"

MATCH_TIME_BACKTEST = f"""
WITH bookings AS (SELECT *, line_no AS id FROM search_log WHERE is_booking = 1)
SELECT date_trunc('month', date_time)::DATE AS month_start, {_MATCH_QUALITY}
FROM bookings
LEFT JOIN {match_lists("search_log", "bookings", sees=_EARLIER_MONTH)} lists USING (id)
GROUP BY ALL"""

BASELINE_HOLDOUT_MAP = f"""
WITH {_SPLIT},
booked AS (SELECT hotel_cluster, count(*) AS n FROM history WHERE is_booking = 1 GROUP BY ALL),
lists AS MATERIALIZED (
    SELECT hotel_cluster, matched, by_place, list_concat(matched, by_place) AS joined,
           (SELECT list(hotel_cluster ORDER BY n DESC, hotel_cluster)[1:5] FROM booked) AS popular
    FROM held_out
    LEFT JOIN {match_lists("history", "held_out")} USING (id)
    LEFT JOIN {place_lists("history")} USING ({PLACE}))
SELECT 'popular' AS method, {quality_aggregates("popular")} FROM lists
UNION ALL SELECT 'affinity', {quality_aggregates("by_place")} FROM lists
UNION ALL SELECT 'match', {quality_aggregates("matched")} FROM lists
UNION ALL SELECT 'match_then_affinity', {quality_aggregates(first_five_distinct("joined"))} FROM lists"""
