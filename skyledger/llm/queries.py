"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from skyledger.functions.columns import evaluate_once
from skyledger.llm import (
    capture_index,
    decontamination,
    entities,
    hamming_search,
    licenses,
    line_dedup,
    mixing,
    quality,
    sanitise,
    sharding,
    simhash,
    warc,
)
from skyledger.llm.license_templates import FAMILY_NAMES, TEMPLATES
from skyledger.sources.scratch import new_scratch_path

SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)

# Vectors whose id is a multiple of this are used as search queries.
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    documents = read_table(spark, data_dir, "documents")
    return quality.train(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, entity span digest, redacted spans and sanitised text digest."""
    sanitised = sanitise.sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        everywhere=True,
    )
    spans = col("pii_spans")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitised.select(
        "doc_id",
        *map(count_spans, entities.PATTERNS),
        sha2(
            format_spans(F.filter(spans, lambda span: span["kind"] != sanitise.TERM)),
            256,
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(sanitise.TERM),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def capture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record and merged index position."""
    crawl_dir = new_scratch_path(spark, "crawl")
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{crawl_dir}/archives"
    )
    index = capture_index.build_index(
        warc.read_captures(archives), f"{crawl_dir}/index"
    )
    return warc.resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, matched item count and digest, and contamination flag."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    findings = decontamination.find_contamination(documents, benchmark).select(
        "doc_id", "contamination.*"
    )
    return findings.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size."""
    documents = read_table(spark, data_dir, "documents")
    docs_with_size = documents.withColumns(
        {
            "size": sharding.document_bytes(),
            "text_crc32": crc32(coalesce("text", lit(""))),
        }
    )
    return sharding.assign_shards(docs_with_size, SHARD_DIMENSIONS, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = evaluate_once(train_quality_model(spark, data_dir).score("text"))
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without exact or near-duplicate lines, mapping each removed line to the one retained."""
    deduped = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family mention positions, detected licences and best match similarity."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["first_word"]).alias("first_word"),
        array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every 50th vector, by Hamming distance between sign codes."""
    code = evaluate_once(hamming_search.sign_code("embedding"))
    codes = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), code.alias("code")
    )
    return hamming_search.find_nearest_codes(
        codes.filter(col("id") % QUERY_STRIDE == 0), codes
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocated word count and source target for a mix the same size as the corpus."""
    documents = read_table(spark, data_dir, "documents")
    allocation = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).allocation()
    return allocation.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
