from collections import Counter

import pytest

import corpus_pipeline
from indexframe.llm.frames import stage
from indexframe.llm.tables import SCHEMAS
from tests.helpers import make_df, rows, read_stored_rows
from tests.llm.samples import write_corpus


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Return each stage's output for the stored documents plus edge cases (IDs from 1000, or null)."""
    docs = read_stored_rows(corpus, "documents")
    base_doc = next(
        doc for doc in docs if doc["lang"] == "en" and doc["text"].count("\n") > 5
    )
    words = base_doc["text"].split()[::-1]
    rewrapped = "\n".join(" ".join(words[i : i + 30]) for i in range(0, len(words), 30))
    long_text = " ".join(f"{word} {i}" for i, word in enumerate(words * 60))
    injected_texts = [
        None,
        "",
        "123 456",
        base_doc["text"],
        " ".join(words),
        rewrapped,
        long_text,
    ]
    docs += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(injected_texts, 1000)
    ]
    docs += [docs[-1], {"text": "the thing that was with the other and the rest"}]
    current_df = make_df(spark, SCHEMAS["documents"], docs)
    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        colliding_df = current_df.selectExpr(
            "*", "0 AS score", "0 AS kept", "0 AS size", "0 AS key"
        )
        current_df = stage(transform(spark, colliding_df, corpus))
        stage_outputs[name] = current_df.toArrow()
    return stage_outputs


def collect_injected_ids(table):
    return [
        doc_id
        for (doc_id,) in rows(table, "doc_id")
        if doc_id is None or doc_id >= 1000
    ]


def test_each_filter_stage_drops_expected_documents(outputs):
    assert collect_injected_ids(outputs["language_id"]) == [
        None,
        1003,
        1004,
        1005,
        1006,
        1006,
    ]
    assert collect_injected_ids(outputs["line_dedup"]) == [None, 1004, 1005, 1006, 1006]
    assert collect_injected_ids(outputs["near_dedup"]) == [None, 1004, 1006, 1006]
    assert outputs["near_dedup"].num_rows > 170


def test_document_columns_are_preserved_until_packing(outputs):
    for table in list(outputs.values())[:-1]:
        assert tuple(table.column_names) == corpus_pipeline.OUTPUT_COLUMNS
    assert all(
        len(text) == n_chars
        for text, n_chars in rows(outputs["line_dedup"], "text", "n_chars")
    )


def test_packs_every_document_copy_in_mix(outputs):
    copy_counts = Counter(rows(outputs["source_mixing"], "doc_id"))
    assert set(copy_counts.values()) == {1, 2}
    pieces = rows(outputs["packing"], "doc_id", "piece")
    assert Counter((doc_id,) for doc_id, piece in pieces if piece == 0) == copy_counts


def test_empty_input(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_corpus(tmp_path, "documents", []))) == []
    )
