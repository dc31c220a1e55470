"""DuckDB reference queries for the feature jobs."""

from shortlist.plans.shared_sql import CHECK_IN, CHECK_OUT, PLACE, place_cluster_weights

_RAW_FEATURE_COLUMNS = """site_code site_continent user_country user_region user_location_city
    orig_destination_distance is_mobile is_package channel adults children rooms
    srch_destination_id destination_type hotel_continent hotel_country hotel_market""".split()
_DATE_FEATURE_COLUMNS = (
    "srch_duration, time_to_ci, ci_month, ci_day, bk_month, bk_day, bk_hour"
)


def _with_date_features(relation: str) -> str:
    return f"""(
    SELECT *, (check_out - check_in)::DOUBLE AS srch_duration,
           date_diff('second', searched, check_in::TIMESTAMP) / 86400 AS time_to_ci,
           month(check_in)::INT AS ci_month, day(check_in)::INT AS ci_day,
           month(searched)::INT AS bk_month, day(searched)::INT AS bk_day,
           hour(searched)::INT AS bk_hour
    FROM (SELECT *, coalesce({CHECK_IN}, DATE '1970-01-01') AS check_in,
                 coalesce({CHECK_OUT}, DATE '1970-01-01') AS check_out,
                 coalesce(date_time, TIMESTAMP '1970-01-01') AS searched
          FROM {relation}))"""


def _with_features(relation: str) -> str:
    raw_features = (
        f"coalesce({name}, 0)::DOUBLE"
        for name in (*_RAW_FEATURE_COLUMNS, *(f"d{i}" for i in range(1, 33)))
    )
    return f"""(
    SELECT *, [{", ".join(raw_features)}]
        || list_transform(range(100), lambda c: coalesce(worths[list_position(seen, c)] / total, 0))
        || [{_DATE_FEATURE_COLUMNS}] AS features
    FROM {_with_date_features(relation)} LEFT JOIN destinations USING (srch_destination_id)
    LEFT JOIN (
        SELECT {PLACE}, list(hotel_cluster ORDER BY hotel_cluster) AS seen,
               list(worth ORDER BY hotel_cluster) AS worths, sum(worth) AS total
        FROM {place_cluster_weights("search_log")} GROUP BY ALL) USING ({PLACE}))"""


def _unnest_features(features_query: str) -> str:
    return f"""(SELECT * EXCLUDE (features), unnest(range(156))::INT AS feature_no,
        unnest(features) AS value FROM ({features_query}))"""


DATE_FEATURES = f"""
SELECT 'log' AS kind, line_no AS id, {_DATE_FEATURE_COLUMNS} FROM {_with_date_features("search_log")}
UNION ALL SELECT 'request', id, {_DATE_FEATURE_COLUMNS} FROM {_with_date_features("search_requests")}"""

TRAINING_FEATURES = f"""
SELECT line_no, hotel_cluster, features FROM {_with_features("search_log")} WHERE is_booking = 1"""

REQUEST_FEATURES = f"SELECT id, features FROM {_with_features('search_requests')}"

FEATURE_PROFILE = f"""
SELECT kind, feature_no, count(*) AS vectors, count(*) FILTER (value = 0) AS zeros,
       min(value) AS low, max(value) AS high, avg(value) AS mean, stddev_pop(value) AS spread
FROM (SELECT 'booking' AS kind, feature_no, value FROM {_unnest_features(TRAINING_FEATURES)}
      UNION ALL SELECT 'request', feature_no, value FROM {_unnest_features(REQUEST_FEATURES)})
GROUP BY ALL"""

FEATURE_CORRELATION = f"""
WITH centred AS MATERIALIZED (
    SELECT feature_no, min(value) < max(value) AS varies, list(deviation ORDER BY line_no) AS series
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature_no) AS deviation
          FROM {_unnest_features(TRAINING_FEATURES)})
    GROUP BY feature_no)
SELECT feature_a, feature_b, CASE WHEN a.varies AND b.varies
       THEN abs(list_cosine_similarity(a.series, b.series)) END AS abs_corr
FROM (SELECT n::INT AS feature_a, unnest(range(n + 1, 156))::INT AS feature_b FROM range(156) t(n))
LEFT JOIN centred a ON a.feature_no = feature_a LEFT JOIN centred b ON b.feature_no = feature_b"""

FEATURE_SPLIT_GAIN = f"""
WITH ordered AS (
    SELECT feature_no, value, row_number() OVER (peers ORDER BY value) AS nth,
           count(*) OVER peers AS of_cluster
    FROM {_unnest_features(TRAINING_FEATURES)}
    WINDOW peers AS (PARTITION BY feature_no, hotel_cluster)),
steps AS (
    SELECT feature_no, value, count(*) AS n, sum(2 * nth - 1) AS upwards,
           sum(2 * (of_cluster - nth) + 1) AS downwards
    FROM ordered GROUP BY ALL),
splits AS (
    SELECT feature_no,
           (sum(upwards) OVER below / sum(n) OVER below
            + sum(downwards) OVER above / sum(n) OVER above
            - sum(upwards) OVER whole / sum(n) OVER whole) / sum(n) OVER whole AS gain
    FROM steps
    WINDOW whole AS (PARTITION BY feature_no), below AS (PARTITION BY feature_no ORDER BY value),
           above AS (PARTITION BY feature_no ORDER BY value
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT feature_no::INT AS feature_no, coalesce(max(gain), 0) AS gain
FROM range(156) numbers(feature_no) LEFT JOIN splits USING (feature_no) GROUP BY ALL"""
