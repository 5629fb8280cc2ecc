"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample for
the remainder. Pareto sampling (Rosén, "On Sampling with Probability Proportional to Size", 1997) draws exactly
n documents with unequal probabilities p: each gets a uniform random number u, and those with the n lowest
ranks (u / (1 - u)) / (p / (1 - p)) are selected.

A fixed sample size gives a fixed word count only if the documents have similar lengths. Each source is
therefore stratified by length, and the sample size of each stratum is computed before sampling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    regexp_count,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column, evaluate_once
from skyledger.llm.frames import with_lookup_column, uniform_hash, unique_column_name
from skyledger.llm.selection import nth_smallest
from skyledger.operators.grouping import join_lookup
from skyledger.sources.scratch import SavedCopy

MAX_COPIES = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STRATA_PER_DOUBLING = 2
_MIN_IMPORTANCE, _MAX_IMPORTANCE = 1e-6, 1e9


@dataclass(frozen=True, eq=False)
class MixPlan:
    """A sampling plan with each stratum's number of full copies and its rank cutoff for an extra copy."""

    docs: DataFrame
    unit: Column
    units: DataFrame
    strata: DataFrame

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
        unit, plan = col("unit"), col("plan")
        return with_lookup_column(
            self.units, _stratum(unit), self.strata, "plan"
        ).select(
            "doc_id",
            "unit.source",
            "unit.size",
            "plan.source_size",
            "plan.target",
            _copy_count(unit, plan).alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one unchanged row per allocated copy of each document."""
        unit_col, plan_col, copy_col = (
            unique_column_name(self.docs, name) for name in ("unit", "plan", "copy")
        )
        docs_with_unit = self.docs.withColumn(unit_col, evaluate_once(self.unit))
        docs_with_plan = with_lookup_column(
            docs_with_unit, _stratum(col(unit_col)), self.strata, plan_col
        )
        copies = array_repeat(lit(0), _copy_count(col(unit_col), col(plan_col)))
        return docs_with_plan.withColumn(copy_col, explode(copies)).drop(
            unit_col, plan_col, copy_col
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    importance: ColumnOrName | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the word count of ``docs``, split by the ``weight`` of each ``source``.

    A source's target is capped at ``max_copies`` times its size, and the excess is redistributed to the
    others by weight. Null is treated as a regular source, and sources without a positive weight get no budget.
    Within a source, the probability of an extra copy is proportional to ``importance``, capped at 1.
    Importance defaults to the square root of the size; null or non-positive values are clamped to near zero.

    Size is the number of words delimited by ASCII whitespace, and documents without words get no copies.
    Random draws are hashes of ``seed``, id and text, so they are deterministic across reruns and task retries.
    Duplicate rows share a draw and are selected or dropped together. The rank cutoff is computed from
    histograms, so documents are never sorted: one task processes a row per source, and no task processes an
    entire source.

    Texts are never truncated, other columns pass through, and empty input gives an empty mix.
    """
    unit = _sampling_unit(importance, seed)
    units = SavedCopy(docs.select("doc_id", unit.alias("unit"))).rows
    with (
        SavedCopy(
            _with_sample_sizes(
                _compute_strata_targets(units, weights, budget_share, max_copies)
            )
        ) as strata,
        nth_smallest(_compute_sampling_ranks(units, strata)) as rank_cutoffs,
    ):
        with_cutoffs = strata.join(
            rank_cutoffs.selectExpr("group AS stratum", "low AS last_rank"),
            "stratum",
            "left",
        )
        plans = with_cutoffs.select(
            "stratum", struct(*with_cutoffs.drop("stratum").columns).alias("plan")
        )
        return MixPlan(docs, unit, units, SavedCopy(plans.hint("rebalance")).rows)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[source_index % len(cycle)])
    )


def _sampling_unit(importance: ColumnOrName | None, seed: int) -> Column:
    """Build a struct of a document's sampling inputs: ``source``, ``size``, ``importance`` and ``draw``."""
    draw = uniform_hash(lit(seed), "doc_id", "text")

    def build_unit(size: Column) -> Column:
        raw = (
            sqrt(size)
            if importance is None
            else nanvl(as_column(importance).cast("double"), lit(0.0))
        )
        # Cast to decimal so sums do not depend on aggregation order.
        clamped = least(greatest(raw, lit(_MIN_IMPORTANCE)), lit(_MAX_IMPORTANCE)).cast(
            "decimal(16, 6)"
        )
        return struct(
            col("source"),
            size.alias("size"),
            clamped.alias("importance"),
            draw.alias("draw"),
        )

    # Bind the size to a lambda argument so the words are counted only once.
    size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    return transform(array(size), build_unit)[0]


def _stratum(unit: Column) -> Column:
    length_class = coalesce(floor(_STRATA_PER_DOUBLING * log2(unit["size"])), lit(-1))
    return struct(unit["source"].alias("source"), length_class.alias("length_class"))


def _sampling_rank(unit: Column, plan: Column) -> Column:
    """Return the Pareto rank r (random odds / inclusion odds), mapped monotonically to [0, 1] as r / (1 + r).

    The rank is 0 if inclusion is certain, and null if the sample size is zero.
    """
    probability = (
        plan["sample_size"] * unit["importance"].cast("double") / plan["importance"]
    )
    odds_ratio = (
        unit["draw"]
        / (1 - unit["draw"])
        * try_divide(greatest(1 - probability, lit(0.0)), probability)
    )
    return odds_ratio / (1 + odds_ratio)


def _copy_count(unit: Column, plan: Column) -> Column:
    is_sampled = coalesce(_sampling_rank(unit, plan) <= plan["last_rank"], lit(False))
    return when(
        unit["size"] > 0, plan["whole_copies"] + is_sampled.cast("int")
    ).otherwise(0)


def _allocate_budget(
    df: DataFrame,
    output_col: str,
    group_cols: list[str],
    tiebreaker: str,
    budget: Column,
    cap: Column,
) -> DataFrame:
    """Add ``output_col`` with each row's share of its group's ``budget``, proportional to ``weight`` up to ``cap``.

    Uses water-filling: rows reach their caps in order of cap / weight. Assuming the first i rows are capped
    gives a lower bound on the share per unit weight of the rest, so the maximum over all i is the true level.
    """
    weight = col("weight")
    group_window = Window.partitionBy(*group_cols)
    preceding = group_window.orderBy(try_divide(cap, weight), tiebreaker).rowsBetween(
        Window.unboundedPreceding, -1
    )
    allocated = coalesce(F.sum(when(weight > 0, cap)).over(preceding), lit(0))
    remaining_weight = F.sum(weight).over(group_window) - coalesce(
        F.sum(weight).over(preceding), lit(0)
    )
    with_level = df.withColumn(
        "level", try_divide(budget - allocated, remaining_weight.cast("double"))
    )
    share = coalesce(
        F.max("level").over(group_window) * weight.cast("double"), lit(0.0)
    )
    return with_level.withColumn(output_col, least(share, cap.cast("double"))).drop(
        "level"
    )


def _compute_strata_targets(
    units: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Aggregate totals per ``stratum`` and join the ``source_size`` and ``target`` of its source."""
    strata = units.groupBy(
        _stratum(col("unit")).alias("stratum"), col("unit.source").alias("source")
    ).agg(
        count("*").alias("docs"),
        F.sum("unit.size").alias("words"),
        F.sum("unit.importance").cast("double").alias("importance"),
        F.sum(col("unit.importance") * col("unit.size")).alias("weight"),
    )
    sizes = units.groupBy(col("unit.source").alias("source")).agg(
        F.sum("unit.size").alias("source_size")
    )
    positive_weights = weights.select(
        "source", col("weight").cast("decimal(27, 12)")
    ).filter("weight > 0")
    sources = join_lookup(
        sizes,
        positive_weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = sources.withColumn(
        "budget", F.sum("source_size").over(Window.partitionBy()) * float(budget_share)
    )
    targets = _allocate_budget(
        sources, "target", [], "source", col("budget"), max_copies * col("source_size")
    )
    return join_lookup(
        strata, targets.select("source", "source_size", "target"), ["source"]
    )


def _with_sample_sizes(strata: DataFrame) -> DataFrame:
    """Add each stratum's ``whole_copies`` and the ``sample_size`` needed to fill the remaining target.

    Sample sizes are rounded in descending order of document length, and each stratum's rounding error, in
    words, is carried over to the next.
    """
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    strata = strata.withColumn("whole_copies", whole_copies)
    remainder = col("target") - col("whole_copies") * col("source_size")
    quotas = _allocate_budget(
        strata, "quota", ["source"], "stratum", remainder, col("words")
    )

    def round_with_carry(acc: Column, stratum: Column) -> Column:
        target_words = stratum["quota"] + acc["carry"]
        target_docs = F.round(
            try_divide(target_words * stratum["docs"], stratum["words"])
        )
        sample_size = least(greatest(target_docs, lit(0.0)), stratum["docs"])
        carry = target_words - sample_size * stratum["words"] / stratum["docs"]
        return struct(sample_size.alias("sample_size"), carry.alias("carry"))

    longest_first = Window.partitionBy("source").orderBy(desc("stratum.length_class"))
    cumulative_strata = collect_list(struct("quota", "docs", "words")).over(
        longest_first
    )
    rounded = aggregate(
        "so_far",
        struct(lit(0.0).alias("sample_size"), lit(0.0).alias("carry")),
        round_with_carry,
    )
    output_cols = ["stratum", "source_size", "target", "whole_copies", "importance"]
    return quotas.withColumn("so_far", cumulative_strata).select(
        *output_cols, rounded["sample_size"].cast("long").alias("sample_size")
    )


def _compute_sampling_ranks(units: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the stratum (``group``), rank (``value``) and sample size (``n``) for documents in sampled strata."""
    plans = strata.select("stratum", struct("importance", "sample_size"))
    unit, plan = col("unit"), col("plan")
    candidates = with_lookup_column(units, _stratum(unit), plans, "plan").filter(
        plan["sample_size"] > 0
    )
    return candidates.select(
        _stratum(unit), _sampling_rank(unit, plan), plan["sample_size"]
    ).toDF("group", "value", "n")
