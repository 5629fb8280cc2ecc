"""Small corpora and reference implementations for testing the operators. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm import definitions

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row node parent component first place stripe unit plan size weight draw label learner term gram template "
    "count copies target point tie record_id digest payload position "
    "_row_key _note _NOTE_KEY _place _stripe _before _unit _plan _copy _point _contamination _lookup_source"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``rows``, filling missing trailing values with null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_random_text(seed: object, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds rarely share words."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(4, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def make_edge_case_rows() -> list[tuple]:
    """Build document rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (1, make_random_text(1, 60), "en", "web", 400),
        (1, make_random_text(1, 60), "en", "web", 400),
        (2, make_random_text(2, 60), "en", "web", 400),
        (2, make_random_text(3, 60), "fr", "books", 400),
        (None, make_random_text(4, 60), "en", "books", 400),
        (None, make_random_text(5, 60), None, None, None),
        (3, None, "en", "web", None),
        (4, "", "en", "", 0),
        (5, " \n\t ", "de", None, -4),
        (None, None, None, None, None),
        (6, make_random_text(6, 150_000), "en", "web", 2**62),
        (-(2**63), "😀 İstanbul ǅ \x00 ß\r\n", "tr", "wéb", 20),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with internal ones or need quoting. Each holds its own name as its value."""
    return df.withColumns({name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]})


def are_conflicting_columns_preserved(rows: Iterable) -> bool:
    """Return whether collected rows still hold the values added by :func:`with_conflicting_columns`."""
    return all(
        row[name] == name for row in rows for name in [*CONFLICTING_COLUMNS, "a.b c"]
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def assert_matches_sql(
    result_df: DataFrame, definition_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` matches the rows of a SQL definition, comparing only the columns the SQL returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(definitions.load_sql(definition_name))
        columns = relation.columns
        expected = relation.fetchall()
    assert sorted(map(tuple, result_df.select(columns).collect()), key=repr) == sorted(
        expected, key=repr
    )
