"""Queries that apply the corpus operators to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.byte_network import ByteNetwork
from farelake.llm.columns import text_or_empty
from farelake.llm.edit_groups import edit_distance_groups
from farelake.llm.mixing import mix_sources, tempered_weights
from farelake.llm.pieces import encode_and_decode, load_model
from farelake.llm.quality_classifier import fit_quality_classifier, score_quality
from farelake.llm.quality_rules import apply_quality_rules
from farelake.llm.simhash import simhash_groups
from farelake.llm.warc import read_records, write_archives
from farelake.runtime.workspace import create_workspace
from farelake.sources.tables import read_table

FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def train_on_labels(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and score every document."""
    network = train_on_labels(spark, data_dir)
    scored = score_quality(read_table(spark, data_dir, "documents"), network)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive, or outliers for their language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def edit_distance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents within a small edit distance by banding and verifying fingerprints."""
    return edit_distance_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC files and read back each record's metadata."""
    archive_dir = create_workspace(spark, "archive")
    index = write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    return read_records(index, archive_dir).select(*columns)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), load_model()
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text_or_empty("text")).alias("round_trip"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents in a temperature-scaled mixture that downweights large sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))
