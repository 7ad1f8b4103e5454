"""Train a byte-level document quality classifier and use it to score a corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.names import column
from farelake.llm.byte_network import BATCH_TEXTS, ByteNetwork
from farelake.llm.columns import bytes_or_empty
from farelake.llm.tasks import make_batched_udf

THRESHOLD = 0.3


def training_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of untruncated ``text`` and its ``label``, joined on ``id``.

    Ids are sampled first so that only the selected texts are shuffled. A text is excluded if a
    training batch of texts that size would exceed ``max_bytes``.
    """
    sample_hash = F.xxhash64("id", F.lit(seed))
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(sample_hash, "id")
        .limit(max_rows)
    )
    text_bytes = F.octet_length("text")
    sample_window = Window.orderBy(sample_hash, "id")
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .filter(text_bytes <= max_bytes // BATCH_TEXTS)
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes_so_far", F.sum(text_bytes).over(sample_window))
        .filter(F.col("bytes_so_far") <= max_bytes)
        .orderBy(sample_hash, "id")
        .select("text", "label")
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> ByteNetwork:
    """Train on at most ``max_rows`` labelled documents with at most ``max_bytes`` of text.

    Text is the only input feature. Labels other than 0 and 1, null ids and ids without a document
    are ignored. Rows are deduplicated by id, using the minimum label and the last text in sort
    order. With no labels every text scores 0.5; with a single class, all scores skew towards it.
    """
    join_key = column(id_column).alias("id")
    texts = docs.select(join_key, bytes_or_empty(text_column).alias("text"))
    targets = labels.select(
        join_key, column(label_column).try_cast("double").alias("label")
    )
    sample = (
        training_sample(texts, targets, max_rows, max_bytes, seed).toArrow().to_pydict()
    )
    return ByteNetwork.fit(sample["text"], sample["label"], steps, seed)


def score_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, 1 when ``score >= threshold``.

    Texts are scored in full without a shuffle, and all rows are preserved, including duplicates.
    Null text is treated as empty. Existing ``score`` and ``predicted`` columns are overwritten;
    other columns pass through unchanged, including nulls. Empty input returns an empty result.
    """
    predict = make_batched_udf(
        lambda texts: pa.array(network.predict(texts.to_pylist())), "double"
    )
    scored = docs.withColumn("score", F.round(predict(bytes_or_empty(text_column)), 12))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
