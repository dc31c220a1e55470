"""DuckDB reference queries for the ingest jobs."""

from shortlist.plans.shared_sql import (
    VALID_LOG_LINES,
    VALIDATED_LOG_FEED,
    LATEST_REQUEST_LINES,
    split_feed,
)
from shortlist.schema import LOG_FIELDS_SCHEMA, REQUEST_SCHEMA

LOG_INGEST = f"SELECT file_name, file_line, {', '.join(LOG_FIELDS_SCHEMA.names)} FROM {VALID_LOG_LINES}"

LOG_QUARANTINE = f"""
SELECT file_name, file_line, len(fields)::INT AS field_count, verdict AS reason, raw_line
FROM {VALIDATED_LOG_FEED} WHERE verdict NOT IN ('good', 'skipped')"""

REQUEST_UPSERT = f"""
WITH winners AS MATERIALIZED (SELECT {", ".join(REQUEST_SCHEMA.names)} FROM {LATEST_REQUEST_LINES})
SELECT *, 'kept' AS outcome FROM search_requests ANTI JOIN winners USING (id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN search_requests USING (id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN search_requests USING (id)"""


def _infer_field_types(feed: str, field_count: int) -> str:
    return rf"""(
    WITH shaped AS (
        SELECT field_no, CASE WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
            WHEN regexp_full_match(value, '-?\d+\.\d+') THEN 'decimal'
            WHEN regexp_full_match(value, '\d\d\d\d-\d\d-\d\d') THEN 'date'
            WHEN regexp_full_match(value, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'timestamp'
            ELSE 'text' END AS shape
        FROM (SELECT unnest(range({field_count})) AS field_no, unnest(fields) AS value
              FROM {split_feed(f"{feed}_feed")} WHERE len(fields) = {field_count})),
    commonest AS (
        SELECT field_no, first(shape ORDER BY n DESC, shape) AS inferred_type
        FROM (SELECT *, count(*) AS n FROM shaped WHERE shape <> 'empty' GROUP BY ALL) GROUP BY ALL)
    SELECT '{feed}' AS feed, field_no::INT AS field_no, count(shape) AS value_count,
           count(*) FILTER (shape = 'empty') AS empty_count, inferred_type,
           count(*) FILTER (shape NOT IN ('empty', inferred_type)) AS misfits
    FROM range({field_count}) numbers(field_no)
    LEFT JOIN commonest USING (field_no) LEFT JOIN shaped USING (field_no) GROUP BY ALL)"""


FEED_FIELD_TYPES = (
    f"{_infer_field_types('log', 24)} UNION ALL {_infer_field_types('request', 22)}"
)
