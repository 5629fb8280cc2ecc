"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory contains the Parquet
tables ``documents``, ``labels`` and ``benchmark``.

Each stage consumes the previous stage's output and leaves its columns unchanged; the last stage adds
``shard`` and ``slot``. Null texts are treated as empty, long texts are never truncated, null ids sort last
when breaking ties, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import decontamination, mixing, quality, queries, sharding, simhash
from skyledger.session import build_session
from skyledger.sources.scratch import SavedCopy


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster: the one with the lowest id."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, with at most three rows per document."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    ).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a unique slot within it, balancing the shards by byte size."""
    return sharding.assign_shards(docs, queries.SHARD_DIMENSIONS, queries.SHARDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage as Parquet, so losing an executor recomputes at
    most part of one stage. Each intermediate output is deleted as soon as the next one is complete.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        checkpoint = SavedCopy(stage(spark, docs, sf_dir), replaces=checkpoint)
        docs = checkpoint.rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one Parquet file per shard"
    )
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
