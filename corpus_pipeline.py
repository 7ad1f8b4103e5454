"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and
read back by the next stage, so losing an executor only reruns tasks of the current stage.

All stages ignore columns other than ``DOCUMENT_COLUMNS``, never truncate text, treat null text as
empty, and return an empty result for empty input. Null ids, languages, sources and lengths are
passed through. Rows with the same id but different contents are treated as distinct documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.mixing import mix_sources, tempered_weights
from farelake.llm.pieces import encode_pieces, load_model
from farelake.llm.quality_classifier import score_quality
from farelake.llm.quality_rules import apply_quality_rules
from farelake.llm.queries import train_on_labels
from farelake.llm.simhash import simhash_groups
from farelake.operators.joins import broadcast_if_small
from farelake.runtime.workspace import create_workspace, materialize, write_and_read
from farelake.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_sort_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` that sorts by id, nulls last, and is shared only by duplicate rows."""
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*DOCUMENT_COLUMNS))
    # Match the type of materialized keys, so joins need no cast and can reuse their partitioning.
    typed_key = key.cast("struct<unnamed: boolean, doc_id: bigint, contents: bigint>")
    return docs.select(*DOCUMENT_COLUMNS, typed_key.alias("key"))


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows accepted by the quality classifier trained on ``sf_dir``, including duplicates."""
    scored = score_quality(
        docs.select(*DOCUMENT_COLUMNS), train_on_labels(spark, sf_dir)
    )
    return scored.filter(F.col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and outlier documents, without deduplicating."""
    keyed = _with_sort_key(docs)
    rejected = (
        apply_quality_rules(keyed, id_column="key").filter(~F.col("kept")).select("key")
    )
    return keyed.join(materialize(rejected.distinct()), "key", "anti").select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id per SimHash group."""
    keyed = _with_sort_key(docs)
    canonical = simhash_groups(keyed, id_column="key").filter(
        F.col("key") == F.col("component_id")
    )
    canonical_docs = keyed.join(
        materialize(canonical.select("key").distinct()), "key", "semi"
    )
    return canonical_docs.dropDuplicates(["key"]).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources to temperature-scaled weights and interleave the selected rows.

    Each source keeps exactly its quota, however rare. Duplicate rows count as separate documents.
    """
    mixed = mix_sources(docs.select(*DOCUMENT_COLUMNS), tempered_weights(docs))
    return mixed.filter("selected").orderBy("position").select(*DOCUMENT_COLUMNS)


def _with_row_position(docs: DataFrame) -> DataFrame:
    """Add a global row ``position`` in Parquet file order, or null for any other DataFrame."""
    try:
        rows = docs.select(
            *DOCUMENT_COLUMNS, "_metadata.file_path", "_metadata.row_index"
        )
    except AnalysisException:
        return docs.select(
            *DOCUMENT_COLUMNS, F.lit(None).cast("bigint").alias("position")
        )
    offset = F.sum("count").over(Window.orderBy("file_path")) - F.col("count")
    file_offsets = materialize(
        rows.groupBy("file_path").count().withColumn("before", offset)
    )
    with_offsets = rows.join(broadcast_if_small(file_offsets), "file_path")
    return with_offsets.selectExpr(*DOCUMENT_COLUMNS, "before + row_index AS position")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece ``ids``, keeping its ``position`` in the mix."""
    encoded = encode_pieces(_with_row_position(docs), load_model())
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "position", n_tokens, "ids")


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = create_workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs
