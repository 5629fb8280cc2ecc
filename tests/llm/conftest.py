"""Edge-case inputs that every corpus operator must handle."""

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Edge-case documents with conflicting column names, read from Parquet."""
    path = str(tmp_path_factory.mktemp("odd-docs") / "documents")
    with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    ).coalesce(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty documents DataFrame."""
    return table(spark, DOCUMENTS_SCHEMA, [])
