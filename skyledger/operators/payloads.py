"""Parsing and validation of raw poll payloads: ``{"time": epoch, "states": [[17 entries], ...]}``.

Each payload is processed within its own row, so per-payload operations need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    to_date,
    transform,
    try_parse_json,
    when,
)

from skyledger import schemas
from skyledger.functions import json_values
from skyledger.functions.columns import evaluate_once, first_matching_label

ACCEPTED = "accepted"
REPORT_FIELD_COUNT = len(schemas.REPORT)

# Use one variant per report: a single variant for the whole array could exceed the variant size limit.
_STATES_TYPE = "array<variant>"


def entry(state: Column, name: str) -> Column:
    """Return the JSON value of a named field in a positional report, or null if the report is too short."""
    return get(state, schemas.REPORT.names.index(name))


def typed_entry(state: Column, name: str) -> Column:
    """Return a named field of a positional report, converted to its schema type."""
    return json_values.convert(entry(state, name), schemas.REPORT[name].dataType).alias(
        name
    )


def _body() -> Column:
    """Parse a payload's ``time`` and ``states``, reparsing only if a value cannot be stored as a variant."""
    has_states = json_values.parse_object("payload", states="array<string>")[
        "states"
    ].isNotNull()
    raw_fields = json_values.parse_object("payload", time="string", states="string")
    states = json_values.parse_array(
        json_values.objects_to_member_arrays(raw_fields["states"])
    )
    fallback = when(
        has_states,
        struct(
            try_parse_json(raw_fields["time"]).alias("time"), states.alias("states")
        ),
    )
    return coalesce(
        json_values.parse_object("payload", time="variant", states=_STATES_TYPE),
        fallback,
    )


def parse_payloads(snapshots: DataFrame) -> DataFrame:
    """Add ``snapshot_time`` and ``states``, an array of arrays of JSON values.

    ``states`` is null unless the payload is a JSON object with a ``states`` array. Elements that
    are not themselves arrays become null.
    """
    return (
        snapshots.withColumn("_body", evaluate_once(_body()))
        .withColumn("snapshot_time", json_values.to_integer(col("_body.time")))
        .withColumn(
            "states",
            evaluate_once(col("_body.states").try_cast("array<array<variant>>")),
        )
        .drop("_body")
    )


def poll_time() -> Column:
    """Extract a payload's ``time``, regardless of whether its ``states`` are valid."""
    return json_values.to_integer(
        json_values.parse_object("payload", time="variant")["time"]
    )


def count_states(snapshots: DataFrame) -> DataFrame:
    """Add ``state_count`` (0 if the payload has no ``states`` array) and ``is_empty``."""
    state_count = coalesce(array_size(_body()["states"]), lit(0)).cast("long")
    return snapshots.withColumn("state_count", evaluate_once(state_count)).withColumn(
        "is_empty", col("state_count") == 0
    )


def validate_payloads(snapshots: DataFrame) -> DataFrame:
    """Parse the payloads and add their ``verdict``, ``state_count``, ``widest`` and ``short_rows``.

    The verdict is ``not_json``, ``no_states``, ``bad_shape`` or ``accepted``. Short reports are
    allowed as long as the widest has exactly 17 fields; otherwise the schema has changed and
    field positions cannot be trusted.
    """
    states = col("states")
    field_counts = transform(states, array_size)
    short_row_count = array_size(
        F.filter(field_counts, lambda field_count: field_count < REPORT_FIELD_COUNT)
    )
    payloads_with_stats = parse_payloads(snapshots).withColumns(
        {
            "state_count": coalesce(array_size(states), lit(0)).cast("long"),
            "widest": array_max(field_counts),
            "short_rows": coalesce(short_row_count, lit(0)).cast("long"),
        }
    )
    rejection_rules = {
        "not_json": states.isNull() & ~json_values.is_json("payload"),
        "no_states": col("state_count") == 0,
        "bad_shape": exists(states, isnull) | (col("widest") != REPORT_FIELD_COUNT),
    }
    return payloads_with_stats.withColumn(
        "verdict",
        evaluate_once(first_matching_label(rejection_rules, otherwise=ACCEPTED)),
    )


def accepted_states() -> Column:
    """Return the ``states`` of a validated payload, or null if it was rejected."""
    return when(col("verdict") == ACCEPTED, col("states"))


def explode_states(snapshots: DataFrame) -> DataFrame:
    """Explode accepted payloads into one row per report, with a zero-based ``pos`` and its JSON values as ``state``."""
    reports = validate_payloads(snapshots).select(
        "snapshot_id",
        "snapshot_time",
        posexplode(accepted_states()).alias("pos", "state"),
    )
    return reports.select(
        "snapshot_id", col("pos").cast("long"), "snapshot_time", "state"
    )


def decode_states(snapshots: DataFrame) -> DataFrame:
    """Decode every report in the accepted payloads into 17 named, typed columns. No cleaning is applied."""
    fields = (typed_entry(col("state"), name) for name in schemas.REPORT.names)
    return explode_states(snapshots).select(
        "snapshot_id", "pos", "snapshot_time", *fields
    )


def payload_type_drift(snapshots: DataFrame) -> DataFrame:
    """Count the JSON types seen at each field position per day, to detect schema drift."""
    ingest_date = to_date("landed_at").alias("ingest_date")
    entries = (
        parse_payloads(snapshots)
        .select("snapshot_id", ingest_date, explode("states").alias("state"))
        .select(
            "snapshot_id",
            "ingest_date",
            posexplode("state").alias("field_index", "value"),
        )
        .withColumn("json_type", json_values.json_type(col("value")))
    )
    return entries.groupBy("ingest_date", "field_index", "json_type").agg(
        count("*").alias("entries"),
        count_distinct("snapshot_id").alias("snapshots"),
        F.min("snapshot_id").alias("first_snapshot_id"),
    )
