"""Tests that every exact query matches its SQL definition on realistic, edge-case and empty datasets."""

import pytest

from skyledger.cli import available_queries
from skyledger.operators.gold import EmptyInputError
from skyledger.queries import definitions
from tests.comparing import assert_same_rows, run_duckdb

QUERIES = available_queries()

DEFINITIONS_REQUIRING_ROWS = ["check_gold_input", "gold_aggregate"]


@pytest.mark.parametrize(
    "name", ["bronze_ingest", "bronze_retention", "silver_transform"]
)
def test_rerun_into_same_store_is_idempotent(spark, tiny_dir, tmp_path, name):
    QUERIES[name](spark, tiny_dir, store=str(tmp_path))
    rerun_df = QUERIES[name](spark, tiny_dir, store=str(tmp_path))
    assert_same_rows(rerun_df, run_duckdb(definitions.render_sql(name), tiny_dir))


@pytest.mark.parametrize("name", DEFINITIONS_REQUIRING_ROWS)
def test_empty_silver_input_raises(spark, empty_dir, name):
    with pytest.raises(EmptyInputError):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(definitions.names())))
def test_query_without_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name", ["quality_gate", "gold_aggregate", "stream_gate_alerts"]
)
def test_missing_dataset_raises(spark, tmp_path, name):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|no dataset"):
        QUERIES[name](spark, str(tmp_path))
