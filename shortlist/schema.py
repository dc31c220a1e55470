"""Column names and schemas of the tables that the jobs read and write.

A *line* is one click or booking in the log, a *request* is a search that needs a recommendation,
and a *place* is the composite key of destination, hotel country and hotel market.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

N_CLUSTERS = 100
LIST_LENGTH = 5

ID = "id"
LINE_NO = "line_no"
EVENT_TIME = "date_time"
USER = "user_id"
CITY = "user_location_city"
DISTANCE = "orig_destination_distance"
CHECK_IN = "srch_ci"
CHECK_OUT = "srch_co"
DESTINATION = "srch_destination_id"
COUNTRY = "hotel_country"
MARKET = "hotel_market"
IS_BOOKING = "is_booking"
CLUSTER = "hotel_cluster"

PLACE = (DESTINATION, COUNTRY, MARKET)
OUTCOMES = (IS_BOOKING, "cnt", CLUSTER)
FEED_KEY = ("file_name", "file_line")

# Derived columns: a feature vector, one probability per cluster, and a ranked list as an array.
FEATURES = "features"
PROBS = "probs"
CLUSTERS = "clusters"
MODEL = "model"

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The 24 fields of a log line, in CSV column order.
LOG_FIELDS_SCHEMA = struct_of(
    date_time=TIME,
    site_code=INT,
    site_continent=INT,
    user_country=INT,
    user_region=INT,
    user_location_city=LONG,
    orig_destination_distance=DOUBLE,
    user_id=LONG,
    is_mobile=INT,
    is_package=INT,
    channel=INT,
    srch_ci=TEXT,
    srch_co=TEXT,
    adults=INT,
    children=INT,
    rooms=INT,
    srch_destination_id=LONG,
    destination_type=INT,
    is_booking=INT,
    cnt=LONG,
    hotel_continent=INT,
    hotel_country=LONG,
    hotel_market=LONG,
    hotel_cluster=INT,
)
LOG_SCHEMA = StructType([StructField(LINE_NO, LONG), *LOG_FIELDS_SCHEMA])
REQUEST_SCHEMA = StructType(
    [StructField(ID, LONG), *(f for f in LOG_FIELDS_SCHEMA if f.name not in OUTCOMES)]
)
SEARCH_FIELDS = tuple(REQUEST_SCHEMA.names[1:])

GROUND_TRUTH_SCHEMA = struct_of(id=LONG, hotel_cluster=INT)
LIST_FILE_SCHEMA = struct_of(id=LONG, hotel_cluster=TEXT)
FEED_SCHEMA = struct_of(file_name=TEXT, file_line=LONG, arrived_at=TIME, raw_line=TEXT)
MODEL_SCORES_SCHEMA = struct_of(id=LONG, model=TEXT, probs=ArrayType(DOUBLE))
VALIDATION_SCORES_SCHEMA = struct_of(line_no=LONG, model=TEXT, probs=ArrayType(DOUBLE))

# `destinations` is omitted: its number of feature columns varies, so its schema is inferred.
TABLE_SCHEMAS = {
    "search_log": LOG_SCHEMA,
    "search_requests": REQUEST_SCHEMA,
    "output_template": LIST_FILE_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "validation_scores": VALIDATION_SCORES_SCHEMA,
    "earlier_match_lists": LIST_FILE_SCHEMA,
    "earlier_model_lists": LIST_FILE_SCHEMA,
    "log_feed": FEED_SCHEMA,
    "request_feed": FEED_SCHEMA,
}


def project_log_schema(*names: str, **extra_columns: DataType) -> StructType:
    """Build a schema of the named log columns, followed by `extra_columns`."""
    return StructType(
        [*(LOG_SCHEMA[name] for name in names), *struct_of(**extra_columns)]
    )
