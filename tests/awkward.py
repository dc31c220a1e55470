"""Small synthetic tables covering edge cases: ties, nulls, boundary values and malformed text."""

import math
import random
from datetime import datetime

from shortlist.schema import LOG_FIELDS_SCHEMA, REQUEST_SCHEMA
from tests.helpers import TRAITS, to_csv_line, make_feed_records, line, request

# Keys have low cardinality so that every tier, tie-break and null rule is exercised many times.
FIELD_CHOICES = {
    "user_id": [None, 1, 2, 3, 2**40, -5],
    "user_location_city": [None, 0, 1, 2, 3, 4, 5],
    "orig_destination_distance": [
        None,
        None,
        None,
        0.0,
        -0.0,
        5.5,
        5.500000000000001,
        1e-7,
        3e7,
    ],
    "srch_destination_id": [None, 0, 1, 1, 1, 2],
    "hotel_country": [None, 0, 7, 7],
    "hotel_market": [None, 0, 70],
    "channel": [None, 0, 3],
    "children": [None, 0, -(2**31), 2**31 - 1],
    "is_booking": [0, 0, 1],
    "hotel_cluster": [0, 1, 2, 9, 10, 11, 20, 99],
}
TIMES = [
    *(datetime(2012, month, 28, 23, 59, 59) for month in (10, 11, 12)),
    *(datetime(2013, month, 1) for month in (1, 1, 2, 2, 4)),
    datetime(2013, 3, 10, 2, 30),
    datetime(2013, 11, 3, 1, 30),
]
EXTREME_TIMES = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 12),
    datetime(9999, 12, 31, 23, 59, 59),
]
STAY_DATES = [
    *[
        "2013-03-10",
        "2013-03-11",
        "2012-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ],
    *[
        None,
        "",
        " ",
        "00",
        "2014-03-00",
        "2013-02-29",
        "0000-01-01",
        "2014-8-20",
        "2014/08/20",
    ],
    *["2014-08-20\n", " 2014-08-20", "2014-08-20 ", "2014-08-20\r"],
    *["２０１４-08-20", "+2014-08-20"],
    *[
        "a,b",
        '"',
        '"2014-08-20"',
        'x",y00',
        "two\r\nlines00",
        "00\n",
        "\n",
        "back\\",
        '\\"',
        "#",
    ],
]
MALFORMED_FIELDS = [
    *[
        "",
        " 1",
        "1 ",
        "+1",
        "-0",
        "01",
        "2",
        "100",
        "-1",
        "2.0",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "１",
    ],
    *[
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
        "9" * 400,
    ],
    *[
        "guest",
        '"1,5"',
        "1\n",
        "-",
        "5.5000",
        "2014-02-30 10:00:00",
        "2014-01-01 24:00:00",
    ],
    *[
        "2014-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2014-01-01T10:00:00",
        "2014-01-01",
    ],
]
LIST_TEXTS = [
    *[
        None,
        "",
        " ",
        " 30 10 2",
        "10 5 6 7 8",
        "0 1 2 3 99",
        "1  2 3 4 5 ",
        "1 1 2 3 4",
    ],
    "7 07 007",
    *[
        "1 2 3 4",
        "1\t2 3 4 5 6",
        "nan NaN 7.0 -1 +2",
        "100 5 6 7 8",
        "00 1 2 3 4",
        "1 2 3 4 5\n",
    ],
    *[
        "１ 2 3 4 5",
        "0" * 40 + "7 " + "9" * 40,
        'a,b "c"',
        " ".join(map(str, range(99, -1, -1))),
    ],
]
MODEL_NAMES = ["forest", "boosting", "adaboost"]
OTHER_MODEL_NAMES = ["Forest", "forest ", "", "a/b=c", "007", "_hidden", "森"]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case records for every input table, keyed by table name."""
    rng = random.Random(seed)
    line_numbers = [
        -(2**63),
        -7,
        2**62,
        2**62 + 1,
        2**63 - 1,
        *rng.sample(range(5000), 696),
    ]
    log_records = [
        line(line_no, **_random_search_record(rng)) for line_no in line_numbers
    ]
    for record, timestamp in zip(log_records[10:40], EXTREME_TIMES * 10):
        record["date_time"] = timestamp
    log_records.append(line(-1, srch_destination_id=77))
    request_ids = [-3, 2**63 - 1, *range(250)]
    requests = [
        request(request_id, **_random_search_record(rng)) for request_id in request_ids
    ]
    requests[0]["date_time"] = None

    def random_cluster_lists() -> list[dict]:
        sampled_ids = rng.sample(range(260), 240)
        return [
            {"id": request_id, "hotel_cluster": rng.choice(LIST_TEXTS)}
            for request_id in sampled_ids
        ]

    def random_destination_features() -> dict:
        return {name: rng.choice([None, -1.5, 0.25, 2.0]) for name in TRAITS}

    return {
        "search_log": log_records,
        "search_requests": requests,
        "destinations": [
            {"srch_destination_id": dest_id, **random_destination_features()}
            for dest_id in (0, 1, 55)
        ],
        "output_template": [
            {"id": request_id, "hotel_cluster": "99 1"}
            for request_id in request_ids[1:]
        ],
        "model_scores": _random_score_records(rng, "id", range(-5, 120)),
        "validation_scores": _random_score_records(
            rng, "line_no", [9999, *line_numbers[:80]]
        ),
        "earlier_match_lists": random_cluster_lists(),
        "earlier_model_lists": random_cluster_lists(),
        "log_feed": _feed(rng, LOG_FIELDS_SCHEMA),
        "request_feed": _feed(rng, REQUEST_SCHEMA),
    }


def _random_search_record(rng: random.Random) -> dict:
    fields = {name: rng.choice(values) for name, values in FIELD_CHOICES.items()}
    stay_dates = {name: rng.choice(STAY_DATES) for name in ("srch_ci", "srch_co")}
    return {**fields, **stay_dates, "date_time": rng.choice(TIMES)}


def _random_score_records(rng: random.Random, key_column: str, ids) -> list[dict]:
    def random_probs() -> list | None:
        values = [rng.choice([0.0, 0.0, -0.0, 0.125, 0.25, 3.0]) for _ in range(100)]
        normalized = [value / sum(values) for value in values]
        corrupted = [
            [invalid, *normalized[1:]]
            for invalid in (None, math.nan, math.inf, -math.inf, -0.5)
        ]
        edge_cases = [
            None,
            [],
            normalized[:99],
            [*normalized, 0.0],
            [0.0] * 100,
            [-0.01] * 100,
            *corrupted,
        ]
        return rng.choice([values, normalized, normalized, rng.choice(edge_cases)])

    records = [
        {key_column: record_id, "model": model, "probs": random_probs()}
        for record_id in ids
        for model in [*MODEL_NAMES, rng.choice(OTHER_MODEL_NAMES)]
        if rng.random() < 0.7
    ]
    return records + rng.choices(records, k=40)


def _feed(rng: random.Random, schema) -> list[dict]:
    def random_raw_line() -> str | None:
        text = to_csv_line(
            request(rng.randrange(200, 300), **_random_search_record(rng)), schema
        )
        fields = text.split(",")
        fields[rng.choice([0, 1, rng.randrange(len(fields))])] = rng.choice(
            MALFORMED_FIELDS
        )
        edge_cases = [
            None,
            "",
            " \t\r",
            f" \t{text}\r\n",
            f"\x0c{text}",
            f"{text} ",
            text[:30],
            text * 2,
        ]
        header = ",".join(schema.names)
        return rng.choice(
            [text, text, ",".join(fields), rng.choice([*edge_cases, header])]
        )

    arrival_days = {
        "a.csv": 2,
        "B.csv": 2,
        "￮.csv": 2,
        "\U0001f600.csv": 2,
        "z.csv": 1,
        "": 3,
    }
    records = []
    for file_name, day in arrival_days.items():
        records += make_feed_records(
            file_name, [random_raw_line() for _ in range(200)], day
        )
    records += make_feed_records("only-a-header.csv", []) + rng.choices(records, k=60)
    rng.shuffle(records)
    return records
