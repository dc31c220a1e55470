"""DuckDB batch queries equivalent to the final output of the streaming jobs in `answers`."""

from shortlist.plans.shared_sql import (
    LATEST_REQUEST_LINES,
    as_text,
    match_lists,
    ranking,
    weighted_blend,
    with_model_vectors,
)

STREAM_HISTORY_MATCH = f"""
WITH latest AS MATERIALIZED {LATEST_REQUEST_LINES}
SELECT id, file_name, file_line, {as_text("matched")} AS hotel_cluster
FROM latest LEFT JOIN {match_lists("search_log", "latest")} USING (id)"""

STREAM_BLEND = f"""
SELECT id, {as_text(ranking(weighted_blend()) + "[1:5]")} AS hotel_cluster, models
FROM {with_model_vectors("(SELECT DISTINCT id FROM model_scores)", "model_scores", "id")}
WHERE models > 0"""
