"""DuckDB reference queries for the jobs that evaluate stored probabilities."""

from shortlist.plans.shared_sql import (
    mean_precision,
    normalise_scores,
    quality_aggregates,
    ranking,
    weighted_blend,
    with_model_vectors,
)

_SCORED_LINES = "(FROM search_log SEMI JOIN validation_scores USING (line_no))"
_CASES = with_model_vectors(_SCORED_LINES, "validation_scores", "line_no")

MODEL_MAP_AT_5 = f"""
SELECT model, count(*) AS cases, {mean_precision("CASE WHEN slot <= 5 THEN slot END")} AS map_at_5,
       {mean_precision("CASE WHEN slot = 100 THEN 1 WHEN slot <= 4 THEN slot + 1 END")}
           AS shifted_map_at_5,
       avg((slot <= 5)::INT) AS hit_rate
FROM (SELECT model, list_position({ranking("probs")}, hotel_cluster) AS slot
      FROM {normalise_scores("validation_scores")} JOIN search_log USING (line_no))
GROUP BY model"""

BLEND_QUALITY_BY_SEGMENT = f"""
SELECT * EXCLUDE (answered) FROM (
    SELECT segment, segment_value, {quality_aggregates("blended")}
    FROM (SELECT hotel_cluster, blended,
              unnest(['hotel_cluster', 'hotel_country', 'channel', 'is_mobile', 'is_package'])
                  AS segment,
              unnest([hotel_cluster, hotel_country, channel, is_mobile, is_package])
                  AS segment_value
          FROM (SELECT *, {ranking(weighted_blend())}[1:5] AS blended FROM {_CASES}))
    GROUP BY ALL)"""

_CANDIDATE_BLEND = weighted_blend(
    "forest_pct / 100", "boosting_pct / 100", "adaboost_pct / 100"
)

BLEND_WEIGHT_SEARCH = f"""
WITH weightings AS (
    SELECT f::INT AS forest_pct, b::INT AS boosting_pct, (100 - f - b)::INT AS adaboost_pct
    FROM (SELECT f, unnest(range(0, 101 - f, 10)) AS b FROM range(0, 101, 10) steps(f))
    UNION ALL SELECT 44, 55, 1),
tried AS (
    SELECT weightings.*, line_no, list_position({ranking(_CANDIDATE_BLEND)}[1:5], hotel_cluster) AS slot
    FROM weightings LEFT JOIN {_CASES} ON true)
SELECT forest_pct, boosting_pct, adaboost_pct, points / nullif(60 * cases, 0) AS map_at_5,
       cases > 0 AND points = max(points) OVER () AS is_best
FROM (SELECT * EXCLUDE (line_no, slot), count(line_no) AS cases,
             sum(coalesce(60 // slot, 0)) AS points
      FROM tried GROUP BY ALL)"""
