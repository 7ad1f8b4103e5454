"""Train a main-content model on labelled pages and extract article text from a crawl."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.columns import bytes_or_empty
from farelake.llm.content_model import ContentModel, LabelledTree, label_node_states
from farelake.llm.dom import parse_html
from farelake.llm.dom_features import extract_node_features
from farelake.llm.tasks import make_batched_udf
from farelake.runtime.session import get_shuffle_partitions

TREE_SCHEMA = (
    "draw bigint, parents binary, depths binary, features binary, states binary"
)
HTML_BYTES_PER_BATCH = 1 << 20


def build_labelled_tree(html: str, main_text: str) -> LabelledTree:
    """Parse a page and label the text nodes that align with lines of ``main_text`` as content."""
    nodes = parse_html(html)
    text_indices = [index for index, node in enumerate(nodes) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    is_content = np.zeros(len(nodes), bool)
    matcher = SequenceMatcher(
        None, [nodes[index].text for index in text_indices], lines
    )
    for start, _, length in matcher.get_matching_blocks():
        is_content[text_indices[start : start + length]] = True
    forest, features = extract_node_features([nodes])
    depths = np.array([node.depth for node in nodes])
    return LabelledTree(
        forest.parents, depths, features, label_node_states(forest, is_content)
    )


def _serialise_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tree = build_labelled_tree(
                *(row[name].decode(errors="replace") for name in ("html", "text"))
            )
            serialised = {
                name: [array.astype("<f4").tobytes()]
                for name, array in vars(tree).items()
            }
            yield pa.record_batch({"draw": [row["draw"]], **serialised})


def _deserialise_tree(buffers: Sequence[bytes]) -> LabelledTree:
    parents, depths, features, states = (
        np.frombuffer(buffer, "<f4") for buffer in buffers
    )
    feature_matrix = features.reshape(len(states), -1)
    return LabelledTree(
        parents.astype(int), depths.astype(int), feature_matrix, states.astype(int)
    )


def fit_content_model(
    labelled: DataFrame,
    max_pages: int = 2_000,
    max_tags: int = 600_000,
    steps: int = 1_500,
    seed: int = 0,
) -> ContentModel:
    """Train on a sample of pages with ``html`` and ground-truth ``text`` (one block per line).

    The sample is limited to ``max_pages`` whole pages and ``max_tags`` total tags, and is parsed
    and labelled on the executors. Null html or text is treated as empty, and pages are not
    deduplicated. Raises ``ValueError`` if the sample is empty.
    """
    pages = labelled.select(
        bytes_or_empty("html").alias("html"), bytes_or_empty("text").alias("text")
    )
    tag_count = F.regexp_count(F.col("html").cast("string"), F.lit("<")) + 1
    cumulative_tags = F.sum(tag_count).over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        pages.filter(tag_count <= max_tags // 10)
        .withColumn("draw", F.xxhash64("html", "text", F.lit(seed)))
        .orderBy("draw")
        .limit(max_pages)
        .withColumn("tags_so_far", cumulative_tags)
        .filter(F.col("tags_so_far") <= max_tags)
        .repartition(min(get_shuffle_partitions(labelled.sparkSession), 16))
    )
    tree_rows = sorted(sample.mapInArrow(_serialise_trees, TREE_SCHEMA).collect())
    if not tree_rows:
        raise ValueError("there is no labelled page to learn from")
    return ContentModel.fit(
        [_deserialise_tree(row[1:]) for row in tree_rows], steps, seed
    )


def _extract_text_batch(
    pages: pa.Array, model: ContentModel, threshold: float
) -> pa.Array:
    trees = [parse_html(html.decode(errors="replace")) for html in pages.to_pylist()]
    is_content = iter(
        (model.content_marginals(*extract_node_features(trees)) > threshold).tolist()
    )
    content_blocks = (
        [node.text for node in tree if next(is_content) and node.text] for tree in trees
    )
    return pa.array(["\n".join(blocks) for blocks in content_blocks], pa.string())


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    threshold: float = 0.5,
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column of blocks whose content marginal exceeds ``threshold``, one per line.

    Runs without a shuffle. Null html and pages without an article produce empty text. Pages are
    parsed in full regardless of length, depth or malformed markup. Blocks exactly at the threshold
    are excluded. All rows, including duplicates, and all other columns are preserved; an existing
    ``text`` column is replaced. Empty input gives an empty result.
    """
    extract_batch = partial(_extract_text_batch, model=model, threshold=threshold)
    extract_udf = make_batched_udf(extract_batch, "string", HTML_BYTES_PER_BATCH)
    return pages.withColumn("text", extract_udf(bytes_or_empty(html_column)))
