"""Column layouts of every layer.  Column order is part of each table's definition."""

from pyspark.sql import types as T

MEASURE_FIELDS = ["load_count", "play_count", "play_rate", "hours_watched", "engagement", "visitors"]
COUNT_FIELDS = ["load_count", "play_count", "visitors"]
RATE_FIELDS = ["play_rate", "hours_watched", "engagement"]

# The six measures of an API body, each kept as the JSON token text it arrived as.
BODY_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in MEASURE_FIELDS])

# How bronze JSON files are read: every leaf as text, typed later in silver, so
# ids keep leading zeros and malformed values cannot poison the scan.
BRONZE_READ = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("response_text", T.StringType()),
        T.StructField("response_json", BODY_TEXT),
    ]
)

# Records brought in from elsewhere also name the file they were first read from.
BRONZE_FILE = T.StructType([*BRONZE_READ.fields, T.StructField("source_file", T.StringType())])

ENVELOPE_COLUMNS = ["media_id", "endpoint", "status_code", "ingested_at", "response_text", "response_json"]

BRONZE = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("response_text", T.StringType()),
        T.StructField("response_json", BODY_TEXT),
        T.StructField("source_file", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("load_count", T.LongType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("play_rate", T.DoubleType()),
        T.StructField("hours_watched", T.DoubleType()),
        T.StructField("engagement", T.DoubleType()),
        T.StructField("visitors", T.LongType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("run_date_string", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

DIM_MEDIA = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("media_name", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

DIM_VISITOR = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("media_id", T.StringType()),
        T.StructField("engagement_date", T.DateType()),
        T.StructField("load_count", T.LongType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("play_rate", T.DoubleType()),
        T.StructField("hours_watched", T.DoubleType()),
        T.StructField("engagement", T.DoubleType()),
        T.StructField("visitor_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("silver_processed_at", T.TimestampType()),
        T.StructField("gold_processed_at", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
    ]
)

GOLD_TABLES = {"dim_media": DIM_MEDIA, "dim_visitor": DIM_VISITOR, "fact_media_engagement": FACT}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text, in order."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
