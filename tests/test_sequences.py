"""Tests that ordered scans match a sequential reference regardless of chunking and split hot keys across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from skyledger.operators.grouping import HOT_KEY_SETTING, find_hot_keys
from skyledger.operators.sequences import OrderedScan, increment_on_change, each_row
from tests.builders import make_dataframe, values

SCAN = OrderedScan(
    ["key"],
    "time",
    ["flag"],
    ties=["arrival"],
    totals={"row_no": each_row, "run_no": increment_on_change("flag")},
    latest={"flagged": lambda row: row["flag"]},
)


def _make_random_rows() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["", "a", "b", None]
    rows = [
        (rng.choice(keys), rng.randrange(-200, 200), rng.choice([True, False, None]), n)
        for n in range(600)
    ]
    return [*rows, ("alone", 2**63 - 1, True, 0), ("hot", -(2**63), None, 0)]


def _reference_scan(rows: list[tuple]) -> list[tuple]:
    deduped_flags = {
        (key, time): flag for key, time, flag, _ in reversed(rows) if key is not None
    }
    result = []
    for key, key_times in groupby(
        sorted(deduped_flags), key=lambda key_time: key_time[0]
    ):
        times = [time for _, time in key_times]
        run_no, last_flagged_time = 0, None
        for row_no, (prev_time, time, next_time) in enumerate(
            zip([None, *times], times, [*times[1:], None]), 1
        ):
            run_no += (
                prev_time is None
                or deduped_flags[key, prev_time] != deduped_flags[key, time]
            )
            result.append(
                (
                    key,
                    time,
                    prev_time,
                    next_time,
                    times[0],
                    row_no,
                    run_no,
                    last_flagged_time,
                )
            )
            last_flagged_time = time if deduped_flags[key, time] else last_flagged_time
    return result


def _collect_scan_results(scanned_df) -> list[tuple]:
    derived_cols = (
        "previous.time",
        "next.time",
        "first.time",
        "row_no",
        "run_no",
        "flagged.time",
    )
    return values(scanned_df, "key", "time", *derived_cols)


@pytest.mark.parametrize(
    "hot_key_rows", [0, 100, 10_000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_scan_matches_reference(spark, configure, hot_key_rows):
    configure({HOT_KEY_SETTING: str(hot_key_rows)})
    rows = _make_random_rows()
    scanned_df = SCAN.over(
        make_dataframe(spark, "key string, time long, flag boolean, arrival long", rows)
    )
    assert _collect_scan_results(scanned_df) == _reference_scan(rows)


def test_scan_with_single_row_chunks_matches_reference(spark):
    rows = _make_random_rows()
    scanned_df = SCAN.over_chunks(
        make_dataframe(
            spark, "key string, time long, flag boolean, arrival long", rows
        ),
        "time",
    )
    assert _collect_scan_results(scanned_df) == _reference_scan(rows)


def test_hot_key_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id AS time"
    )
    scanned_df = OrderedScan(["key"], "time", totals={"row_no": each_row}).over(df)
    hot_key_df = scanned_df.withColumn("task", spark_partition_id()).filter("key = -1")
    task_stats = (
        hot_key_df.groupBy("task")
        .agg(count("*").alias("rows"), F.max("row_no").alias("last"))
        .collect()
    )
    assert max(task["last"] for task in task_stats) == 30_000
    assert max(task["rows"] for task in task_stats) < 12_000


def test_hot_key_count_is_capped_at_partition_count(spark, configure):
    configure({HOT_KEY_SETTING: "1"})
    df = spark.range(1, 50).selectExpr("id AS key", "explode(sequence(1, id))")
    assert values(
        df.filter(find_hot_keys(df, ["key"])).select("key").distinct(), "key"
    ) == list(range(42, 50))
