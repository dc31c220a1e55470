"""DuckDB SQL fragments shared by the reference queries of several jobs.

Each `*_sql` module defines the expected output of its sibling module's jobs, as plain SQL over
views of the input tables. Tests compare each job with its reference query; no job runs this SQL.
"""

from shortlist.schema import LOG_FIELDS_SCHEMA, REQUEST_SCHEMA

PLACE = "srch_destination_id, hotel_country, hotel_market"
HAS_PLACE = """srch_destination_id IS NOT NULL
    AND hotel_country IS NOT NULL AND hotel_market IS NOT NULL"""
MONTH = "(12 * (year(date_time) - 2012) + month(date_time) - 12)"
RECENCY_WEIGHT = f"{MONTH} * {MONTH} * (3 + 17.6 * is_booking)"
FLAT_WEIGHT = "3 + 5.56 * is_booking"
AFFINITY_WEIGHT = "CASE is_booking WHEN 1 THEN 100 ELSE 15 END"

NUMBERED_LOG = """(
    SELECT *, row_number() OVER (ORDER BY md5('42:' || line_no), line_no) - 1 AS draw,
           (count(*) OVER () + 4) // 5 AS held
    FROM search_log)"""
HISTORY = f"(SELECT * FROM {NUMBERED_LOG} WHERE draw >= held)"
HOLDOUT = f"(SELECT *, line_no AS id FROM {NUMBERED_LOG} WHERE draw < held)"
HELD_OUT_BOOKINGS = f"(SELECT * FROM {HOLDOUT} WHERE is_booking = 1)"

HAS_VALID_PROBS = """coalesce(
    len(probs) = 100 AND len(list_filter(probs, lambda p: isfinite(p))) = 100, false)"""


def as_text(clusters: str) -> str:
    """Format a list as a space-separated string, or an empty string if it is null."""
    return f"coalesce(array_to_string({clusters}, ' '), '')"


def first_five_distinct(clusters: str) -> str:
    """Deduplicate a list, preserving order, and keep the first five items."""
    return f"list_filter({clusters}, lambda item, i: list_position({clusters}, item) = i)[1:5]"


def mean_precision(position: str, case_count: str = "count(*)") -> str:
    """Average 1 / `position`, counting nulls as 0. Scaling by 60 keeps the sum exact."""
    return f"coalesce(sum(60 // ({position})), 0) / nullif(60 * {case_count}, 0)"


def quality_aggregates(clusters: str, answered: str = "answered") -> str:
    """Build the aggregates that evaluate the ranked list `clusters` against `hotel_cluster`."""
    position = f"list_position({clusters}, hotel_cluster)"
    return f"""count(*) AS cases, count(*) FILTER (len({clusters}) > 0) AS {answered},
        count({position}) AS hits, {mean_precision(position)} AS map_at_5"""


def match_candidates(
    history: str, requests: str, weight: str = RECENCY_WEIGHT, sees: str = "true"
) -> str:
    """Select all three tiers' candidates per request `id`; `slot` is null for those not chosen."""
    same_user_place = f"""h.user_id = r.user_id AND h.user_location_city IS NOT NULL AND {sees}
        AND h.srch_destination_id = r.srch_destination_id
        AND h.hotel_country IS NOT DISTINCT FROM r.hotel_country
        AND h.hotel_market IS NOT DISTINCT FROM r.hotel_market"""
    same_city = (
        "h.hotel_country IS NOT NULL AND h.user_location_city = r.user_location_city"
    )
    return f"""(
    WITH h AS MATERIALIZED (SELECT *, {MONTH} AS m, {weight} AS w FROM {history}),
    r AS MATERIALIZED (SELECT * FROM {requests}),
    sums AS (
        SELECT r.id, 1 AS tier, h.hotel_cluster, sum(m)::DECIMAL(38, 2) AS score
        FROM r JOIN h ON h.user_location_city = r.user_location_city
            AND h.orig_destination_distance = r.orig_destination_distance AND {sees}
        GROUP BY ALL
        UNION ALL
        SELECT r.id, 2, h.hotel_cluster, sum(w)
        FROM r JOIN h ON {same_user_place} AND {same_city}
        WHERE h.orig_destination_distance IS NULL AND r.orig_destination_distance IS NULL
        GROUP BY ALL
        UNION ALL
        SELECT r.id, 3, h.hotel_cluster, sum(w)
        FROM r JOIN h ON {same_user_place}
        WHERE h.orig_destination_distance IS NOT NULL
        GROUP BY r.id, h.hotel_cluster
        QUALIFY sum(count(*) FILTER ({same_city})) OVER (PARTITION BY r.id) = 0),
    offers AS (
        SELECT *, row_number() OVER (
            PARTITION BY id, tier ORDER BY score DESC, hotel_cluster::VARCHAR) AS tier_rank
        FROM sums QUALIFY tier_rank <= CASE tier WHEN 1 THEN 5 ELSE 4 END),
    firsts AS (
        SELECT *, tier = min(tier) OVER (PARTITION BY id, hotel_cluster) AS is_new FROM offers),
    counted AS (
        SELECT *, sum(is_new::INT) OVER (PARTITION BY id ORDER BY tier, tier_rank) AS n FROM firsts)
    SELECT id, tier, tier_rank::INT AS tier_rank, hotel_cluster, score::DOUBLE AS score,
           CASE WHEN is_new AND n <= 5 THEN n::INT END AS slot
    FROM counted)"""


def match_lists(
    history: str, requests: str, weight: str = RECENCY_WEIGHT, sees: str = "true"
) -> str:
    """Select `id` and the ranked list `matched` for each request that has a match."""
    return f"""(
    SELECT id, list(hotel_cluster ORDER BY slot) AS matched
    FROM {match_candidates(history, requests, weight, sees)} WHERE slot IS NOT NULL GROUP BY id)"""


def place_cluster_weights(lines: str) -> str:
    """Aggregate counts and affinity weight (`worth`) per place and cluster."""
    return f"""(
    SELECT {PLACE}, hotel_cluster, sum(is_booking)::BIGINT AS bookings, count(*) AS event_count,
           sum({AFFINITY_WEIGHT})::BIGINT AS worth
    FROM {lines} WHERE {HAS_PLACE} GROUP BY ALL)"""


def place_lists(lines: str) -> str:
    """Select each place's top five clusters (`by_place`) and their share of its total weight."""
    return f"""(
    SELECT {PLACE}, sum(event_count)::BIGINT AS event_count,
           list(hotel_cluster ORDER BY worth DESC, hotel_cluster)[1:5] AS by_place,
           max(worth) / sum(worth) AS top_affinity,
           list_sum(list(worth ORDER BY worth DESC)[1:5]) / sum(worth) AS covered
    FROM {place_cluster_weights(lines)} GROUP BY ALL)"""


def ranking(vector: str) -> str:
    """Rank all clusters by descending score, breaking ties by lowest cluster ID."""
    entries = f"list_transform({vector}, lambda value, i: {{'loss': -value, 'cluster': i - 1}})"
    return f"list_transform(list_sort({entries}), lambda entry: entry.cluster)"


def normalise_scores(scores: str) -> str:
    """Select the distinct valid rows of `scores` and add `unit`, the L1-normalised vector."""
    return f"""(
    SELECT *, list_transform(probs, lambda p: CASE WHEN norm > 0 THEN p / norm ELSE 0 END) AS unit
    FROM (SELECT DISTINCT *, list_sum(list_transform(probs, lambda p: abs(p))) AS norm
          FROM {scores} WHERE {HAS_VALID_PROBS}))"""


def with_model_vectors(table: str, scores: str, key: str) -> str:
    """Add each model's normalised vector (zeros if missing) and the count of models present."""
    vector_template = "coalesce({0}.unit, list_transform(range(100), lambda i: 0::DOUBLE)) AS {0}_unit"
    join_template = (
        f"LEFT JOIN (FROM units WHERE model = '{{0}}') {{0}} ON {{0}}.{key} = t.{key}"
    )
    models = ("forest", "boosting", "adaboost")
    return f"""(
    WITH units AS MATERIALIZED {normalise_scores(scores)}
    SELECT t.*, {", ".join(map(vector_template.format, models))},
           {" + ".join(f"({model}.unit IS NOT NULL)::INT" for model in models)} AS models
    FROM {table} t {" ".join(map(join_template.format, models))})"""


def weighted_blend(
    forest: str = "0.44", boosting: str = "0.55", adaboost: str = "0.01"
) -> str:
    """Compute the weighted sum of the model vectors in a `with_model_vectors` row."""
    return f"""list_transform(list_zip(forest_unit, boosting_unit, adaboost_unit), lambda p:
        ({forest})::DOUBLE * p[1] + ({boosting})::DOUBLE * p[2] + ({adaboost})::DOUBLE * p[3])"""


def split_feed(feed: str) -> str:
    """Deduplicate a feed and split each line into `fields` (null for header and blank lines)."""
    return f"""(
    SELECT *, CASE WHEN file_line <> 1 AND bare <> '' THEN string_split(bare, ',') END AS fields
    FROM (SELECT DISTINCT *, trim(raw_line, ' ' || chr(9) || chr(13) || chr(10)) AS bare
          FROM {feed}))"""


_TYPE_FORMATS = {
    "int": ("-?[0-9]+", "INT"),
    "bigint": ("-?[0-9]+", "BIGINT"),
    "double": ("-?[0-9]+([.][0-9]+)?", "DOUBLE"),
    "string": ("(?s).+", "VARCHAR"),
    "timestamp_ntz": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
        "TIMESTAMP",
    ),
}
_FIELD_CONSTRAINTS = {
    "date_time": "year(date_time) >= 1",
    "orig_destination_distance": "isfinite(orig_destination_distance)",
    "is_booking": "is_booking IN (0, 1)",
    "hotel_cluster": "hotel_cluster BETWEEN 0 AND 99",
}


def _validate_feed(feed: str, types: dict[str, str], required: tuple[str, ...]) -> str:
    casts, error_branches = [], []
    for position, (name, data_type) in enumerate(types.items(), 1):
        raw_field, (pattern, sql_type) = f"fields[{position}]", _TYPE_FORMATS[data_type]
        casts.append(
            f"CASE WHEN regexp_full_match({raw_field}, '{pattern}') "
            f"THEN try_cast({raw_field} AS {sql_type}) END AS {name}"
        )
        is_valid = (
            f"coalesce({_FIELD_CONSTRAINTS.get(name, f'{name} IS NOT NULL')}, false)"
        )
        is_empty_optional = "false" if name in required else f"{raw_field} = ''"
        error_branches.append(
            f"WHEN NOT ({is_valid} OR {is_empty_optional}) THEN '{name}'"
        )
    return f"""(
    SELECT *, CASE WHEN fields IS NULL THEN 'skipped' WHEN len(fields) <> {len(types)}
                   THEN 'field_count' {" ".join(error_branches)} ELSE 'good' END AS verdict
    FROM (SELECT *, {", ".join(casts)} FROM {split_feed(feed)}))"""


VALIDATED_LOG_FEED = _validate_feed(
    "log_feed",
    {field.name: field.dataType.simpleString() for field in LOG_FIELDS_SCHEMA},
    ("date_time", "is_booking", "hotel_cluster"),
)
VALIDATED_REQUEST_FEED = _validate_feed(
    "request_feed",
    {field.name: field.dataType.simpleString() for field in REQUEST_SCHEMA},
    ("id",),
)
VALID_LOG_LINES = f"(SELECT * FROM {VALIDATED_LOG_FEED} WHERE verdict = 'good')"
VALID_REQUEST_LINES = f"(SELECT * FROM {VALIDATED_REQUEST_FEED} WHERE verdict = 'good')"
LATEST_REQUEST_LINES = f"""(
    SELECT * FROM {VALID_REQUEST_LINES} QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY arrived_at DESC, file_name DESC, file_line DESC) = 1)"""
LOG_AND_FEED = f"""(
    SELECT {", ".join(LOG_FIELDS_SCHEMA.names)}, false AS is_fed FROM search_log
    UNION ALL SELECT {", ".join(LOG_FIELDS_SCHEMA.names)}, true FROM {VALID_LOG_LINES})"""


def parse_strict_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd date, yielding null if it is malformed or invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} >= '0001' THEN try_cast({text} AS DATE) END"""


CHECK_IN = f"CASE WHEN srch_ci LIKE '%00' THEN DATE '2015-12-31' ELSE {parse_strict_date('srch_ci')} END"
CHECK_OUT = parse_strict_date("srch_co")
