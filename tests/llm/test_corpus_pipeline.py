"""Test each corpus pipeline stage on synthetic and edge-case rows, and the pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS
from farelake.llm.pieces import decode_pieces, load_model
from farelake.runtime.workspace import write_and_read
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture
def run_stage(spark, data_root):
    def run(stage, rows):
        docs_df = documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
        docs_df = with_conflicting_columns(
            docs_df, "key", "score", "kept", "position", "selected", "ids"
        )
        return stage(spark, docs_df, str(data_root / "sf0.01"))

    return run


def test_classifier_drops_junk_and_keeps_clean_rows(run_stage, corpus):
    clean_query = (
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
    )
    clean_text = "\n".join(
        corpus.sql(f"{clean_query} ORDER BY doc_id LIMIT 5").df().text
    )
    # Document 2 is synthetic low-quality text.
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text * 30),
        (2, clean_text.replace(" ", "$$$ ")),
    ]
    filtered_df = run_stage(
        corpus_pipeline.keep_classified_good, [*rows, (3, None), (3, "")]
    )
    assert filtered_df.columns == DOCUMENT_COLUMNS
    counts = Counter(doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id"))
    assert counts.pop(3, 0) in (0, 2) and counts == {1: 2, None: 1}


def test_quality_rules_filter_per_row_not_per_id(run_stage):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(2, 3000)),
        (None, generate_text(3)),
    ]
    invalid_rows = [(1, "short"), (None, None), (3, ""), (4, "a b " * 40)]
    filtered_df = run_stage(
        corpus_pipeline.keep_within_rules, valid_rows + invalid_rows
    )
    assert (
        filtered_df.columns == DOCUMENT_COLUMNS
        and collect_sorted_rows(filtered_df, "doc_id", "text") == valid_rows
    )


def test_deduplication_keeps_one_document_per_group(run_stage):
    originals = [
        (1, generate_text(1, 5000)),
        (2, None),
        (4, generate_text(4)),
        (None, generate_text(5)),
    ]
    duplicates = [
        originals[0],
        (9, generate_text(1, 5000) + " more"),
        (3, ""),
        (None, generate_text(4)),
    ]
    deduped_df = run_stage(corpus_pipeline.keep_one_per_group, originals + duplicates)
    assert (
        deduped_df.columns == DOCUMENT_COLUMNS
        and collect_sorted_rows(deduped_df, "doc_id", "text") == originals
    )


def test_mixture_order_is_preserved_through_storage_and_encoding(
    spark, run_stage, tmp_path
):
    rows = [(n, "a", None, "hot") for n in range(360)] + [(None, None, None, None)] * 40
    mixed_df = run_stage(corpus_pipeline.mix_to_weights, rows)
    order = [(row.doc_id, row.source) for row in mixed_df.collect()]
    assert mixed_df.columns == DOCUMENT_COLUMNS
    assert Counter(source for _, source in order) == {"hot": 300, None: 40}
    assert {source for _, source in order[:40]} == {"hot", None}

    stored_df = write_and_read(mixed_df, f"{tmp_path}/mixed")
    encoded_df = corpus_pipeline.encode_documents(spark, stored_df, "")
    actual = collect_sorted_rows(encoded_df, "position", "doc_id", "n_tokens")
    assert actual == [
        (i, doc_id, int(doc_id is not None)) for i, (doc_id, _) in enumerate(order)
    ]


def test_rare_sources_keep_full_quota_in_large_corpus(run_stage):
    sizes = {**{f"large{n}": 2000 for n in range(20)}, "rare": 5, None: 1}
    rows = [
        (n, "a", None, source) for n, source in enumerate(Counter(sizes).elements())
    ]
    mixed_df = run_stage(corpus_pipeline.mix_to_weights, rows)
    expected = {source: min(size, 1994) for source, size in sizes.items()}
    assert dict(mixed_df.groupBy("source").count().collect()) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_empty_input(run_stage, name, stage):
    assert collect_sorted_rows(run_stage(stage, [])) == []


def test_pipeline_outputs_deduplicated_clean_documents(spark, data_root, corpus):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, str(data_root / "sf0.001")), load_model()
    )
    actual = collect_sorted_rows(decoded_df, "position", "doc_id", "text")
    text_by_id = dict(corpus.sql("SELECT doc_id, text FROM documents").fetchall())
    quality_by_id = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    assert [position for position, *_ in actual] == list(range(len(actual)))
    assert all(
        text == text_by_id[doc_id] and quality_by_id.get(doc_id) != 0
        for _, doc_id, text in actual
    )
    assert len({text for *_, text in actual}) == len(actual) > len(text_by_id) / 2
