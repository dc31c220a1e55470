"""DuckDB reference queries for the jobs that process result files."""

from shortlist.plans.blend_quality_sql import BLEND_WEIGHT_SEARCH
from shortlist.plans.shared_sql import (
    HISTORY,
    HOLDOUT,
    as_text,
    first_five_distinct,
    match_lists,
    quality_aggregates,
    ranking,
    weighted_blend,
    with_model_vectors,
)


def _split_tokens(text: str) -> str:
    return f"list_filter(string_split(coalesce({text}, ''), ' '), lambda piece: piece <> '')"


FINAL_RECOMMENDATIONS = f"""
SELECT id, {as_text("a")} AS matched, {as_text("b")} AS blended,
       {as_text(first_five_distinct("list_concat(a, b)"))} AS hotel_cluster
FROM (SELECT id, matched AS a, {ranking(weighted_blend())}[1:5] AS b
      FROM {with_model_vectors("search_requests", "model_scores", "id")}
      LEFT JOIN {match_lists("search_log", "search_requests")} USING (id))"""

_TUNED_BLEND = weighted_blend(
    "forest_pct / 100", "boosting_pct / 100", "adaboost_pct / 100"
)

TUNED_RECOMMENDATIONS = f"""
WITH chosen AS (
    SELECT * FROM ({BLEND_WEIGHT_SEARCH})
    ORDER BY is_best DESC, forest_pct = 44 DESC, boosting_pct DESC, forest_pct DESC LIMIT 1)
SELECT id, forest_pct, boosting_pct, adaboost_pct, {as_text("b")} AS blended,
       {as_text(first_five_distinct("list_concat(a, b)"))} AS hotel_cluster,
       {first_five_distinct("list_concat(a, b)")} <> {first_five_distinct("list_concat(a, usual)")} AS changed
FROM (SELECT id, chosen.*, matched AS a, {ranking(_TUNED_BLEND)}[1:5] AS b,
             {ranking(weighted_blend())}[1:5] AS usual
      FROM {with_model_vectors("search_requests", "model_scores", "id")}
      LEFT JOIN {match_lists("search_log", "search_requests")} USING (id), chosen)"""

FINAL_LIST_MERGE = f"""
SELECT id, {as_text("kept")} AS hotel_cluster,
       len(list_filter(kept, lambda piece: list_contains(a, piece)))::INT AS from_match
FROM (SELECT *, {first_five_distinct("list_concat(a, b)")} AS kept
      FROM (SELECT id, {_split_tokens("m.hotel_cluster")} AS a, {_split_tokens("p.hotel_cluster")} AS b
            FROM earlier_model_lists p LEFT JOIN earlier_match_lists m USING (id)))"""

RANKED_LIST_PARSE = f"""
WITH lists AS (
    SELECT 'match' AS source, id, {_split_tokens("hotel_cluster")} AS pieces FROM earlier_match_lists
    UNION ALL SELECT 'model', id, {_split_tokens("hotel_cluster")} FROM earlier_model_lists),
firsts AS (
    SELECT source, id, right(piece, 2)::INT AS hotel_cluster, min(seen_at) AS seen_at
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS seen_at FROM lists)
    WHERE regexp_full_match(piece, '0*[0-9][0-9]?') GROUP BY ALL)
SELECT source, id, row_number() OVER (PARTITION BY source, id ORDER BY seen_at)::INT AS slot,
       hotel_cluster
FROM firsts"""

SUBMISSION_VALIDATION = f"""
SELECT * FROM (
    SELECT id, CASE
        WHEN result.id IS NULL THEN 'missing'
        WHEN output_template.id IS NULL THEN 'unknown_id'
        WHEN len(list_filter(parts, lambda p: NOT regexp_full_match(p, '[1-9]?[0-9]'))) > 0
            THEN 'bad_cluster'
        WHEN len(parts) <> 5 THEN 'wrong_length'
        WHEN list_unique(parts) < 5 THEN 'repeated_cluster' END AS fault,
        len(parts)::INT AS pieces
    FROM (SELECT id, {_split_tokens("hotel_cluster")} AS parts FROM earlier_model_lists) result
    FULL JOIN output_template USING (id))
WHERE fault IS NOT NULL"""

VALIDATION_FILE_SCORE = f"""
SELECT {quality_aggregates("matched")} FROM {HOLDOUT} LEFT JOIN {match_lists(HISTORY, HOLDOUT)} USING (id)"""
