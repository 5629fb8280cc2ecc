"""Tests for query plans and job scalability on large and skewed data."""

import random
import re

import pytest
from pyspark.sql.functions import sign, spark_partition_id

from skyledger.cli import available_queries
from skyledger.operators import cleaning, gold, proximity
from skyledger.operators.grouping import HOT_KEY_SETTING, join_lookup, salt_hot_keys
from skyledger.queries import definitions
from skyledger.sources.datasets import read_dataset
from tests.builders import NOON_EPOCH, NOW, archive, make_archive_rows, report, staging
from tests.comparing import assert_same_rows, run_duckdb
from tests.odd_data import write_datasets

QUERIES = available_queries()

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_payloads_are_parsed_once_and_cleaned_without_a_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        cleaning.clean_payloads(read_dataset(spark, tiny_dir, "bronze_snapshots"))
    )
    assert not re.search("Exchange|Python", plan)
    assert (
        plan.count(
            "from_json(StructField(items,ArrayType(StructType(StructField(time,VariantType"
        )
        == 1
    )


def test_date_filter_is_applied_before_first_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(
        gold.build_gold_from_payloads(
            read_dataset(spark, tiny_dir, "bronze_snapshots"), day=NOW.date()
        )
    )
    pre_shuffle_plan, _ = re.split(r"\) Exchange", plan)
    assert f">= {NOON_EPOCH - 12 * 3600}" in pre_shuffle_plan


def test_window_metrics_prunes_archive_columns_and_shuffles_once(
    spark, tiny_dir, plan_of
):
    plan = plan_of(gold.window_metrics(QUERIES["clean_states"](spark, tiny_dir)))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "sensors" not in plan


def test_skewed_poll_is_deduplicated_map_side_and_distributed_across_tasks(
    spark, configure, tiny_dir, plan_of
):
    configure(
        {
            HOT_KEY_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    single_poll_df = read_dataset(spark, tiny_dir, "state_vectors").withColumn(
        "snapshot_id", sign("snapshot_id")
    )
    silver_df = cleaning.clean_archive(single_poll_df)
    assert "row_number(), 1, Partial" in plan_of(silver_df)
    assert silver_df.select(spark_partition_id()).distinct().count() >= 4


def test_lookup_uses_aqe_skew_join_when_not_broadcast(spark, configure, plan_of):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 0) AS key", "id"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_salting_distributes_hot_key_and_replicates_only_matching_lookup_rows(
    spark, configure
):
    configure({HOT_KEY_SETTING: "100"})
    df = spark.range(2400).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    salted_df, lookup_df = salt_hot_keys(df, spark.range(3).toDF("key"), ["key"], "id")
    assert (
        max(row["count"] for row in salted_df.groupBy("key", "salt").count().collect())
        < 150
    )
    assert dict(lookup_df.groupBy("key").count().collect()) == {0: 8, 1: 1, 2: 1}
    assert salted_df.join(lookup_df, ["key", "salt"]).count() == 800 + 2


@pytest.mark.parametrize(
    "name",
    [
        "aircraft_country_history",
        "aircraft_tracks",
        "archive_daily_summary",
        "clean_states",
        "cross_poll_dedup",
        "distinct_aircraft_daily",
        "emergency_episodes",
        "flight_legs",
        "gate_failure_streaks",
        "latest_per_aircraft",
        "lookup_point_in_time",
        "poll_gaps",
        "position_jumps",
        "rejected_reports",
        "repeated_payloads",
        "route_counts",
        "snapshot_volume_drops",
        "stage_counts",
        "stream_contact_sessions",
        "stream_takeoffs_landings",
        "track_resample",
    ],
)
def test_splitting_hot_keys_preserves_results(spark, configure, odd_dir, name):
    configure({HOT_KEY_SETTING: "2", **NO_BROADCAST_CONF})
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_duckdb(definitions.render_sql(name), odd_dir)
    )


@pytest.mark.parametrize("block_aircraft", [proximity.AIRCRAFT_PER_BLOCK, 40])
def test_spatial_join_finds_each_pair_once_in_dense_airspace(
    spark, tmp_path, block_aircraft
):
    rng = random.Random(4)

    def make_random_report(aircraft_id: int) -> dict:
        at_pole = {
            "latitude": rng.uniform(89.8, 90),
            "longitude": rng.uniform(-180, 180),
        }
        at_date_line = {
            "latitude": rng.uniform(-0.4, 0.4),
            "longitude": rng.uniform(-0.4, 0.4) % 360 - 180,
        }
        timestamp = NOON_EPOCH + rng.randrange(-100, 100)
        position = rng.choice([at_pole, at_date_line])
        return report(
            f"{aircraft_id:06x}",
            baro_altitude=rng.uniform(9000, 10200),
            time_position=timestamp,
            **position,
        )

    folder = write_datasets(
        tmp_path,
        {"state_vectors": make_archive_rows(*map(make_random_report, range(1000)))},
    )
    expected = run_duckdb(definitions.render_sql("close_encounters"), folder)
    silver_df = cleaning.clean_states(read_dataset(spark, folder, "state_vectors"))
    assert expected.num_rows > 1000
    assert_same_rows(
        proximity.close_encounters(silver_df, block_aircraft=block_aircraft), expected
    )


def test_colocated_aircraft_are_distributed_across_tasks_and_yield_one_edge_each(spark):
    colocated_df = archive(
        spark, *(report(f"{aircraft_id:06x}") for aircraft_id in range(600))
    )
    pairs_df = proximity.close_encounters(colocated_df, block_aircraft=50)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 600 * 599 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
    edges = proximity.build_encounter_edges(colocated_df, block_aircraft=50).collect()
    assert [edge.neighbours for edge in edges] == [599] * 600


def test_edge_pruning_preserves_connected_components(spark, tmp_path):
    rng = random.Random(5)
    centres = [(rng.uniform(50, 50.4), rng.uniform(10, 10.4)) for _ in range(20)]

    def make_clustered_report(aircraft_id: int) -> dict:
        latitude, longitude = (
            degrees + rng.gauss(0, 0.008) for degrees in rng.choice(centres)
        )
        altitude = rng.choice(
            [rng.uniform(9000, 9400), 1e20 + 16384 * rng.randrange(2)]
        )
        return report(
            f"{aircraft_id:06x}",
            latitude=latitude,
            longitude=longitude,
            baro_altitude=altitude,
        )

    folder = write_datasets(
        tmp_path,
        {"state_vectors": make_archive_rows(*map(make_clustered_report, range(240)))},
    )
    expected = run_duckdb(definitions.render_sql("encounter_groups"), folder)
    assert len(set(expected["group_icao24"].to_pylist())) > 5
    assert_same_rows(QUERIES["encounter_groups"](spark, folder), expected)
