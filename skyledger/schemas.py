"""Explicit schemas for the datasets. Schema inference is never used.

Timestamps are timezone-naive and hold UTC; integer times are Unix epoch seconds.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``source``, in the order given."""
    return StructType([source[name] for name in names])


SNAPSHOT_ID = schema(snapshot_id=LONG)

BRONZE = schema(
    SNAPSHOT_ID, feed=TEXT, file_name=TEXT, landed_at=TIMESTAMP, payload=TEXT
)

# The fields of an aircraft report, in payload order.
REPORT = schema(
    icao24=TEXT,
    callsign=TEXT,
    origin_country=TEXT,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(INT),
    geo_altitude=DOUBLE,
    squawk=TEXT,
    spi=BOOLEAN,
    position_source=INT,
)
SENSOR_FIELDS = tuple(field.name for field in REPORT if field.dataType == DOUBLE)

ARCHIVE = schema(schema(SNAPSHOT_ID, pos=LONG, snapshot_time=LONG), REPORT)

# The report fields retained in the silver layer.
SILVER_COLUMNS = (
    "icao24",
    "callsign",
    "origin_country",
    "time_position",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
)
SILVER = schema(SNAPSHOT_ID, select_fields(REPORT, *SILVER_COLUMNS))

SILVER_FILES = schema(
    SNAPSHOT_ID, feed=TEXT, written_at=TIMESTAMP, column_names=ArrayType(TEXT)
)

# One row per five-minute window and country: the key columns, followed by five measures.
WINDOW_METRICS = schema(
    window_start=TIMESTAMP,
    origin_country=TEXT,
    total_flights=LONG,
    avg_velocity=DOUBLE,
    max_velocity=DOUBLE,
    avg_altitude=DOUBLE,
    on_ground_count=LONG,
)
WINDOW_KEY = ("window_start", "origin_country")
MEASURES = tuple(name for name in WINDOW_METRICS.names if name not in WINDOW_KEY)
FLOAT_MEASURES = tuple(
    field.name for field in WINDOW_METRICS if field.dataType == DOUBLE
)

GOLD = schema(SNAPSHOT_ID, WINDOW_METRICS)

STAGING = schema(WINDOW_METRICS, load_time=TIMESTAMP)

# A staging row with its lineage: the source batch and line number, or just the source snapshot.
VERSIONED = schema(STAGING, batch_id=LONG, line_no=LONG)

GOLD_LINES = schema(
    schema(batch_id=LONG, line_no=LONG, produced_at=TIMESTAMP, window_start=TEXT),
    select_fields(WINDOW_METRICS, "origin_country", *MEASURES),
)
LINE_ORDER = ("batch_id", "line_no")

SEARCHES = schema(search_id=LONG, searched_at=TIMESTAMP, search_text=TEXT)
