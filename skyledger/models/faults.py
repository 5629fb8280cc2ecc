"""Detect sensor faults that fixed thresholds miss: readings that are individually valid but mutually inconsistent.

The model is a set of histograms, each of one reading conditioned on a related one (its context). The
*rarity* of a reading is the fraction of reports in the same context whose reading is at most as frequent.
It is 1 for the most frequent reading, and near 0 for an aircraft reported on the ground at 230 m/s.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    log10,
    struct,
    when,
)

from skyledger.functions.columns import first_matching_label, numeric_array_literal
from skyledger.functions.numbers import clamp, finite_or_null
from skyledger.operators.cleaning import DEFAULT_RULES

# Readings map to bins 0 to 31, with zero at the lower edge of bin 16; an extra bin holds missing values.
_MISSING_BIN = 32
_BINS = _MISSING_BIN + 1

# The rarity assigned to combinations not seen in training.
_UNSEEN_PROBABILITY = 1e-9

# Maps each checked sensor to its binned (context, reading) columns.
RELATIONS = {
    "on_ground": ("speed", "flag"),
    "velocity": ("level", "speed"),
    "vertical_rate": ("level", "climb"),
    "altimeters": ("flag", "disagreement"),
    "altitude": ("flag", "level"),
}


def _bin(value: Column, width: float) -> Column:
    return coalesce(
        clamp(value / width + _MISSING_BIN / 2, 0, _MISSING_BIN - 1).cast("int"),
        lit(_MISSING_BIN),
    )


def _with_bins(reports: DataFrame) -> DataFrame:
    baro_altitude = finite_or_null("baro_altitude")
    geo_altitude = finite_or_null("geo_altitude")
    bins = {
        "flag": _bin(col("on_ground").cast("int"), 1),
        "speed": _bin(finite_or_null("velocity"), 30),
        "level": _bin(coalesce(geo_altitude, baro_altitude) + 500, 1500),
        "climb": _bin(finite_or_null("vertical_rate") + 2.5, 5),
        "disagreement": _bin(baro_altitude - geo_altitude + 1000, 2000),
    }
    passes_limits = DEFAULT_RULES.drop_reason().isNull()
    return reports.withColumn("passes_limits", passes_limits).withColumns(bins)


def fit_baseline_profile(reports: DataFrame) -> DataFrame:
    """Compute the ``rarity`` of each binned ``reading`` per sensor (``suspect``) and ``context``.

    Reports that fail the cleaning rules are treated as anomalous and excluded from training.
    """
    observations = (
        struct(
            lit(sensor).alias("suspect"),
            col(context).alias("context"),
            col(reading).alias("reading"),
        )
        for sensor, (context, reading) in RELATIONS.items()
    )
    counts = (
        _with_bins(reports)
        .filter("passes_limits")
        .groupBy(*(reading for _, reading in RELATIONS.values()))
        .count()
        .select(inline(array(*observations)), "count")
        .filter(col("reading") != _MISSING_BIN)
        .groupBy("suspect", "context", "reading")
        .agg(F.sum("count").alias("reports"))
    )
    context_window = Window.partitionBy("suspect", "context")
    cumulative_count = F.sum("reports").over(context_window.orderBy("reports"))
    return counts.withColumn(
        "rarity", cumulative_count / F.sum("reports").over(context_window)
    )


def _build_rarity_tables(profile: DataFrame) -> dict[str, Column]:
    """Collect the profile into literal lookup tables. The fixed bins limit it to 33 x 32 rows per sensor."""
    tables = {
        sensor: [[_UNSEEN_PROBABILITY] * _MISSING_BIN + [1.0] for _ in range(_BINS)]
        for sensor in RELATIONS
    }
    for row in profile.collect():
        tables[row.suspect][row.context][row.reading] = row.rarity
    return {sensor: numeric_array_literal(table) for sensor, table in tables.items()}


def score_faults(
    reports: DataFrame, profile: DataFrame, max_rarity: float = 0.01
) -> DataFrame:
    """Score reports against a fitted ``profile`` without a shuffle. Missing readings do not count as faults.

    Returns each report's ``fault_score`` (-log10 of its minimum rarity), ``is_fault``, ``suspect``
    (the faulty sensor, if any) and ``passes_limits`` (whether it passes the cleaning rules).
    """
    tables = _build_rarity_tables(profile)
    rarities = {
        f"{sensor}_rarity": tables[sensor][col(context)][col(reading)]
        for sensor, (context, reading) in RELATIONS.items()
    }
    min_rarity = least(*rarities)
    is_fault = min_rarity < max_rarity
    suspect = first_matching_label(
        {name: col(rarity) == min_rarity for name, rarity in zip(RELATIONS, rarities)}
    )
    return (
        _with_bins(reports)
        .withColumns(rarities)
        .select(
            "snapshot_id",
            "pos",
            "icao24",
            log10(1 / min_rarity).alias("fault_score"),
            is_fault.alias("is_fault"),
            when(is_fault, suspect).alias("suspect"),
            "passes_limits",
        )
    )
