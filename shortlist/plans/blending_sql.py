"""DuckDB reference queries for the blending and probability store jobs."""

from shortlist.plans.shared_sql import (
    HAS_VALID_PROBS,
    as_text,
    normalise_scores,
    ranking,
    weighted_blend,
    with_model_vectors,
)

_TEMPLATE = with_model_vectors("(SELECT id FROM output_template)", "model_scores", "id")

BLEND_RECOMMENDATIONS = f"""
SELECT id, {as_text(ranking("blend") + "[1:5]")} AS hotel_cluster,
       list_max(blend) AS top_score, models
FROM (SELECT *, {weighted_blend()} AS blend FROM {_TEMPLATE})"""

BLEND_WITHOUT_FOREST = f"""
SELECT id, {as_text("two")} AS hotel_cluster, len(list_intersect(two, three))::INT AS shared,
       two[1] = three[1] AS same_first
FROM (SELECT id, {ranking(weighted_blend(forest="0"))}[1:5] AS two, {ranking(weighted_blend())}[1:5] AS three
      FROM {_TEMPLATE})"""

MODEL_TOP_FIVE = f"""
SELECT id, model, {as_text(ranking("probs") + "[1:5]")} AS hotel_cluster,
       coalesce(list_sum(list_reverse_sort(probs)[1:5]) / nullif(norm, 0), 0) AS top_mass
FROM {normalise_scores("model_scores")}"""

PROBABILITY_STORE_REPLACE = f"""
SELECT DISTINCT id, model, probs FROM model_scores WHERE model <> 'forest'
UNION ALL SELECT id, model, unit FROM {normalise_scores("model_scores")} WHERE model = 'forest'"""

PROBABILITY_STORE_AUDIT = f"""
WITH stored AS (SELECT id, model, probs, count(*) AS copies FROM model_scores GROUP BY ALL),
expected AS (SELECT id, unnest(['forest', 'boosting', 'adaboost']) AS model FROM output_template),
judged AS (
    SELECT id, model, copies, CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN id NOT IN (SELECT id FROM output_template) THEN 'unknown_id'
        WHEN probs IS NULL THEN 'no_vector'
        WHEN len(probs) <> 100 THEN 'wrong_length'
        WHEN NOT {HAS_VALID_PROBS} THEN 'not_finite'
        WHEN list_min(probs) < 0 THEN 'negative'
        WHEN list_max(probs) = 0 THEN 'all_zero'
        WHEN abs(list_sum(probs) - 1) > 0.001 THEN 'not_normalised'
        ELSE 'ok' END AS status
    FROM stored FULL JOIN expected USING (id, model))
SELECT model, status, count(*) AS id_count, sum(coalesce(copies - 1, 0))::BIGINT AS repeated_rows,
       min(id) AS first_id
FROM judged GROUP BY ALL"""
