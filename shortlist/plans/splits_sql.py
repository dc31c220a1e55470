"""DuckDB reference queries for the split jobs."""

from shortlist.plans.shared_sql import CHECK_IN, CHECK_OUT, NUMBERED_LOG

_IN_LINE_ORDER = (
    "(SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS row_no FROM search_log)"
)

HOLDOUT_SPLIT = f"""
SELECT line_no, CASE WHEN draw < held THEN 'holdout' ELSE 'history' END AS split,
       CASE WHEN draw < held THEN draw END AS id, hotel_cluster
FROM {NUMBERED_LOG}"""

VALIDATION_SET_SCAN = f"""
SELECT draw AS id, * EXCLUDE (line_no, is_booking, cnt, draw, held)
       REPLACE ({CHECK_IN} AS srch_ci, {CHECK_OUT} AS srch_co)
FROM {NUMBERED_LOG} WHERE draw < held"""

BATCH_CLASS_COVERAGE = f"""
SELECT *, clusters = 100 AS complete FROM (
    SELECT batch_size, row_no // batch_size AS batch_no, min(line_no) AS first_line_no,
           max(line_no) AS last_line_no, count(*) AS line_count,
           sum(is_booking)::BIGINT AS bookings,
           (count(DISTINCT hotel_cluster) FILTER (is_booking = 1))::INT AS clusters
    FROM (SELECT *, unnest([200000, 10000]) AS batch_size FROM {_IN_LINE_ORDER}) GROUP BY ALL)"""

CAPPED_TRAINING_SET = f"""
SELECT line_no, row_no, date_time, hotel_cluster FROM {_IN_LINE_ORDER}
WHERE row_no < 1000000 AND is_booking = 1"""
