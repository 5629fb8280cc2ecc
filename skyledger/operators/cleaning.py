"""Silver cleaning: keep the latest report per snapshot and aircraft, then drop invalid reports.

Deduplication must run first, so that an older report never replaces one that fails validation.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    exists,
    first,
    get,
    inline_outer,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from skyledger import schemas
from skyledger.functions import json_values
from skyledger.functions.columns import evaluate_once, first_matching_label
from skyledger.functions.numbers import nan_to_null
from skyledger.functions.text import has_text, normalize_text
from skyledger.functions.times import exceeds_by
from skyledger.operators import payloads
from skyledger.operators.grouping import first_per_key, join_lookup, transform_by_key

SNAPSHOT_AIRCRAFT_KEY = ("snapshot_id", "icao24")

MAX_VELOCITY = 350.0

FieldAccessor = Callable[[str], Column]
"""Looks up a report field by name, either as a row's column or as an entry of a report in a payload."""


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds above which a report is dropped. A value equal to a threshold is kept."""

    max_velocity: float = MAX_VELOCITY
    """Ground speed in m/s."""
    max_position_age: int = 900
    """Maximum lag in seconds between the position and the aircraft's last message."""
    max_altitude: float | None = None
    """Barometric altitude in metres; by default any altitude is kept."""

    def violations(
        self, has_signal: Column | None = None, field: FieldAccessor = col
    ) -> dict[str, Column]:
        """Map each drop reason to its condition, in priority order. A null condition keeps the report.

        ``has_signal`` defaults to whether the decoded report has a velocity or an altitude.
        """
        velocity = nan_to_null(field("velocity"))
        altitude = nan_to_null(field("baro_altitude"))
        conditions = {
            "no_signal": (
                velocity.isNull() & altitude.isNull()
                if has_signal is None
                else ~has_signal
            ),
            "no_country": ~has_text(field("origin_country")),
            "too_fast": velocity > self.max_velocity,
            "stale": exceeds_by(
                field("last_contact"), field("time_position"), self.max_position_age
            ),
        }
        if self.max_altitude is not None:
            conditions["too_high"] = altitude > self.max_altitude
        return conditions

    def drop_reason(
        self, has_signal: Column | None = None, field: FieldAccessor = col
    ) -> Column:
        """Return the first matching reason from :meth:`violations`, or null for a valid report."""
        return first_matching_label(self.violations(has_signal, field))


DEFAULT_RULES = CleaningRules()


def plausible_velocity() -> Column:
    """Return the velocity if it is between 0 and ``MAX_VELOCITY`` inclusive, otherwise null."""
    return when(col("velocity").between(0, MAX_VELOCITY), col("velocity"))


def filter_valid_country(reports: DataFrame) -> DataFrame:
    """Normalize ``origin_country`` and drop reports where it is missing."""
    normalized = reports.withColumn(
        "origin_country", evaluate_once(normalize_text("origin_country"))
    )
    return normalized.filter(col("origin_country").isNotNull())


def apply_rule(
    reports: DataFrame, reason: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the decoded reports that pass the single rule named by ``reason``."""
    return reports.filter(~coalesce(rules.violations()[reason], lit(False)))


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Normalize decoded reports for silver. ``icao24`` is an identifier and is left unchanged."""
    return reports.withColumns(
        {
            **{
                name: nan_to_null(name)
                for name in schemas.SENSOR_FIELDS
                if name in schemas.SILVER_COLUMNS
            },
            "callsign": normalize_text("callsign"),
            "origin_country": normalize_text("origin_country"),
            "on_ground": coalesce("on_ground", lit(False)),
        }
    )


def latest_first_order() -> list[Column]:
    """Return the deduplication sort order: latest contact first, with ties broken by payload order."""
    return [desc_nulls_last("last_contact"), asc("pos")]


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per snapshot and aircraft."""
    return first_per_key(reports, SNAPSHOT_AIRCRAFT_KEY, latest_first_order())


def latest_per_aircraft(reports: DataFrame) -> DataFrame:
    """Deduplicate like :func:`get_latest_reports`, adding each key's input row count as ``reports``.

    All columns go through the aggregation, so select only what is needed beforehand.
    """
    non_key_columns = [
        name for name in reports.columns if name not in SNAPSHOT_AIRCRAFT_KEY
    ]
    latest_report = max_by(
        struct(*non_key_columns), struct("last_contact", bitwise_not("pos"))
    )
    return (
        reports.groupBy(*SNAPSHOT_AIRCRAFT_KEY)
        .agg(latest_report.alias("newest"), count("*").alias("reports"))
        .select(*SNAPSHOT_AIRCRAFT_KEY, "newest.*", "reports")
        .select(*reports.columns, "reports")
    )


def clean_states(reports: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean decoded reports into silver rows, retaining ``snapshot_id`` and ``pos``."""
    valid_reports = get_latest_reports(reports).filter(rules.drop_reason().isNull())
    return normalize_reports(valid_reports).select(
        "snapshot_id", "pos", *schemas.SILVER_COLUMNS
    )


def clean_archive(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Apply :func:`clean_states` to many snapshots, checking their sizes for skew first.

    Duplicates are rare, so deduplicating before the shuffle only helps for skewed snapshots.
    Every other snapshot ends up in a single partition, where it can be aggregated without a shuffle.
    """
    return transform_by_key(
        reports, ["snapshot_id"], lambda df: clean_states(df, rules)
    )


def rejected_reports(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the decoded reports that cleaning drops, unchanged, with their ``reason``.

    For a ``duplicate``, ``newest_pos`` is the payload index of the report that superseded it.
    """

    def add_latest_pos_by_window(df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*SNAPSHOT_AIRCRAFT_KEY).orderBy(
            *latest_first_order()
        )
        return df.withColumn(
            "newest_pos",
            first("pos").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )

    def add_latest_pos_by_join(df: DataFrame) -> DataFrame:
        latest = get_latest_reports(df).select(
            *SNAPSHOT_AIRCRAFT_KEY, col("pos").alias("newest_pos")
        )
        return join_lookup(df, latest, SNAPSHOT_AIRCRAFT_KEY, "left")

    is_duplicate = col("pos") != col("newest_pos")
    return (
        transform_by_key(
            reports,
            ["snapshot_id"],
            add_latest_pos_by_window,
            if_hot=add_latest_pos_by_join,
        )
        .withColumn(
            "reason",
            evaluate_once(
                when(is_duplicate, "duplicate").otherwise(rules.drop_reason())
            ),
        )
        .filter(col("reason").isNotNull())
        .select(
            *reports.columns,
            "reason",
            when(is_duplicate, col("newest_pos")).alias("newest_pos")
        )
    )


def _with_latest_states(snapshots: DataFrame) -> DataFrame:
    """Validate payloads and replace them with ``newest``, an array of each ``icao24`` and its latest ``state``.

    A payload is already in memory as one row, so sorting its array avoids shuffling all
    reports. The array is null for a rejected payload.
    """

    def build_sort_key(state: Column, index: Column) -> Column:
        # The double preserves fractional seconds; the integer preserves precision for very large values.
        contact_seconds = json_values.to_number(
            payloads.entry(state, "last_contact")
        ).alias("moment")
        icao24, last_contact = (
            payloads.typed_entry(state, name) for name in ("icao24", "last_contact")
        )
        return struct(
            icao24, contact_seconds, last_contact, (-index).alias("earliness")
        )

    def is_latest_for_aircraft(report: Column, index: Column) -> Column:
        return (index == 0) | ~report["icao24"].eqNullSafe(
            get("_ranked", index - 1)["icao24"]
        )

    def with_state(report: Column) -> Column:
        return report.withField("state", get("states", -report["earliness"]))

    ranked = sort_array(
        transform(payloads.accepted_states(), build_sort_key), asc=False
    )
    latest_states = transform(F.filter("_ranked", is_latest_for_aircraft), with_state)
    return (
        payloads.validate_payloads(snapshots)
        .withColumn("_ranked", evaluate_once(ranked))
        .withColumn("newest", evaluate_once(latest_states))
        .drop("_ranked", "states", "payload")
    )


def _has_signal(state: Column) -> Column:
    """Check for a velocity or altitude before type conversion, so malformed values still count as a signal."""
    velocity, altitude = (
        payloads.entry(state, name) for name in ("velocity", "baro_altitude")
    )
    return json_values.is_present(velocity) | json_values.is_present(altitude)


def _with_drop_reason(deduplicated: DataFrame, rules: CleaningRules) -> DataFrame:
    state, verdict = col("state"), col("verdict")
    typed_columns = {
        name: payloads.typed_entry(state, name)
        for name in schemas.SILVER_COLUMNS
        if name != "icao24"
    }
    typed_columns["on_ground"] = json_values.is_truthy(
        payloads.entry(state, "on_ground")
    )
    reason = when(verdict != payloads.ACCEPTED, verdict).otherwise(
        rules.drop_reason(col("has_signal"))
    )
    return (
        deduplicated.select("*", inline_outer("newest"))
        .withColumns({**typed_columns, "has_signal": _has_signal(state)})
        .withColumn("drop_reason", evaluate_once(reason))
        .drop("newest", "moment", "earliness", "state", "has_signal")
        .transform(normalize_reports)
    )


def apply_rules_to_payloads(
    snapshots: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each payload's latest report per aircraft as a typed row with a ``drop_reason`` (null if valid).

    Rows retain their snapshot's other columns and those from :func:`payloads.validate_payloads`. A
    rejected payload produces one row without a report, with the payload's verdict as its reason.
    """
    return _with_drop_reason(_with_latest_states(snapshots), rules)


def clean_payloads(
    snapshots: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    spoils: Callable[[FieldAccessor], Column] | None = None,
) -> DataFrame:
    """Clean raw payloads into silver rows without a shuffle.

    A whole snapshot is dropped if any of its silver rows matches the ``spoils`` predicate.
    """

    def invalidates_snapshot(report: Column) -> Column:
        field = partial(payloads.typed_entry, report["state"])
        return when(
            spoils(field),
            rules.drop_reason(_has_signal(report["state"]), field).isNull(),
        )

    deduplicated = _with_latest_states(snapshots)
    if spoils:
        deduplicated = deduplicated.filter(
            ~exists("newest", invalidates_snapshot).eqNullSafe(True)
        )
    return (
        _with_drop_reason(deduplicated, rules)
        .filter(col("drop_reason").isNull())
        .select(schemas.SILVER.names)
    )


def funnel_aggregates(rules: CleaningRules = DEFAULT_RULES) -> list[Column]:
    """Return aggregates over :func:`apply_rules_to_payloads`: rows after deduplication, dropped per rule and kept."""
    reason = col("drop_reason")
    return [
        count_if(col("verdict") == payloads.ACCEPTED).alias("after_dedup"),
        *(count_if(reason == name).alias(name) for name in rules.violations()),
        count_if(reason.isNull()).alias("kept"),
    ]


def build_cleaning_funnel(
    snapshots: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the reports received, dropped by each rule and kept for each payload."""
    is_accepted = col("verdict") == payloads.ACCEPTED
    raw_row_count = when(is_accepted, col("state_count")).otherwise(0)
    return (
        apply_rules_to_payloads(snapshots, rules)
        .groupBy(
            "snapshot_id",
            is_accepted.alias("accepted"),
            raw_row_count.alias("raw_rows"),
        )
        .agg(*funnel_aggregates(rules))
    )
