"""DuckDB reference queries for the history matching jobs."""

from shortlist.plans.shared_sql import (
    VALID_LOG_LINES,
    VALID_REQUEST_LINES,
    MONTH,
    PLACE,
    RECENCY_WEIGHT,
    as_text,
    match_lists,
    match_candidates,
)

_CANDIDATES = match_candidates("search_log", "search_requests")
_CITY_DISTANCE = "user_location_city, orig_destination_distance"
_KEYED_LINES = """(SELECT * FROM search_log
    WHERE user_location_city IS NOT NULL AND orig_destination_distance IS NOT NULL)"""

HISTORY_MATCH = f"""
SELECT id, {as_text("matched")} AS hotel_cluster
FROM search_requests LEFT JOIN {match_lists("search_log", "search_requests")} USING (id)"""

MATCH_EXPLANATIONS = f"""
SELECT id, slot, hotel_cluster, tier, tier_rank, score FROM {_CANDIDATES} WHERE slot IS NOT NULL"""

CASCADE_CANDIDATES = f"""
SELECT id, tier, tier_rank, hotel_cluster,
       CASE WHEN slot IS NOT NULL THEN 'placed'
            WHEN tier = min(tier) OVER (PARTITION BY id, hotel_cluster) THEN 'list_full'
            ELSE 'repeat' END AS outcome
FROM {_CANDIDATES}"""

MATCH_TIER_TOTALS = f"""
SELECT tier, count(id) AS offered, count(slot) AS placed,
       count(DISTINCT id) FILTER (slot IS NOT NULL) AS requests
FROM (VALUES (1), (2), (3)) tiers(tier) LEFT JOIN {_CANDIDATES} USING (tier) GROUP BY tier"""

CITY_DISTANCE_SCORES = f"""
SELECT *, row_number() OVER (
    PARTITION BY {_CITY_DISTANCE} ORDER BY score DESC, hotel_cluster::VARCHAR)::INT AS cluster_rank
FROM (SELECT {_CITY_DISTANCE}, hotel_cluster, sum({MONTH})::BIGINT AS score
      FROM {_KEYED_LINES} GROUP BY ALL)"""

USER_MATCH_SCORES = f"""
WITH visits AS (
    SELECT *, {RECENCY_WEIGHT} AS w FROM search_log
    WHERE user_id IS NOT NULL AND user_location_city IS NOT NULL
      AND srch_destination_id IS NOT NULL),
entries AS (
    SELECT 'no_distance' AS score_table, * FROM visits
    WHERE hotel_country IS NOT NULL AND orig_destination_distance IS NULL
    UNION ALL SELECT 'same_city', * FROM visits
    WHERE hotel_country IS NOT NULL AND orig_destination_distance IS NOT NULL
    UNION ALL SELECT 'any_city', * REPLACE (NULL AS user_location_city) FROM visits
    WHERE orig_destination_distance IS NOT NULL)
SELECT * REPLACE (score::DOUBLE AS score), row_number() OVER (
    PARTITION BY score_table, user_id, user_location_city, {PLACE}
    ORDER BY score DESC, hotel_cluster::VARCHAR)::INT AS cluster_rank
FROM (SELECT score_table, user_id, user_location_city, {PLACE}, hotel_cluster, sum(w) AS score
      FROM entries GROUP BY ALL)"""

CITY_DISTANCE_PURITY = f"""
WITH keyed AS (
    SELECT {_CITY_DISTANCE}, count(*)::INT AS clusters, sum(n) AS n_lines, max(n) AS top_lines
    FROM (SELECT {_CITY_DISTANCE}, hotel_cluster, count(*) AS n FROM {_KEYED_LINES} GROUP BY ALL)
    GROUP BY ALL),
sizes AS (
    SELECT clusters, count(*) AS key_count, sum(n_lines)::BIGINT AS line_count,
           sum(top_lines) / sum(n_lines) AS purity
    FROM keyed GROUP BY ALL UNION ALL SELECT 0, 0, 0, NULL),
asked AS (
    SELECT coalesce(clusters, 0) AS clusters, count(*) AS n
    FROM search_requests LEFT JOIN keyed USING ({_CITY_DISTANCE}) GROUP BY ALL)
SELECT sizes.*, coalesce(n, 0) AS requests FROM sizes LEFT JOIN asked USING (clusters)"""


def _text_keys(*field_indices: int) -> str:
    key_names = f"{_CITY_DISTANCE}, user_id, {PLACE}".split(", ")
    return ", ".join(
        f"nullif(fields[{i + 1}], '') AS {name}"
        for i, name in zip(field_indices, key_names)
    )


_TEXT_HISTORY = f"""(SELECT date_time, is_booking, hotel_cluster, {_text_keys(5, 6, 7, 16, 21, 22)}
    FROM {VALID_LOG_LINES})"""

TEXT_KEY_MATCH = f"""
WITH asked AS MATERIALIZED (
    SELECT file_name, file_line, id AS request_id, file_line || ':' || file_name AS id,
           {_text_keys(6, 7, 8, 17, 20, 21)}
    FROM {VALID_REQUEST_LINES})
SELECT file_name, file_line, request_id AS id, {as_text("matched")} AS hotel_cluster
FROM asked LEFT JOIN {match_lists(_TEXT_HISTORY, "asked")} USING (id)"""
