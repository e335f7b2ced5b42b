import re

import pytest

from indexframe.llm import queries
from indexframe.llm.line_dedup import (
    compute_band_count,
    compute_line_bands,
    remove_repeated_lines,
)
from tests.helpers import make_df, rows, settings, read_stored_rows
from tests.llm.samples import (
    TEXTS_SCHEMA,
    replace_words,
    meets_jaccard_threshold,
    brute_force_components,
    random_text,
    make_texts_df,
    write_corpus,
)


def brute_force_dedup_lines(texts):
    lines = {
        (i, line_no): line
        for i, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    shingles = {
        line_key: {line[offset : offset + 7] for offset in range(max(len(line) - 6, 1))}
        for line_key, line in lines.items()
        if line.strip()
    }
    roots = brute_force_components(
        sorted(shingles),
        lambda a, b: meets_jaccard_threshold(shingles[a], shingles[b], 80),
    )
    retained_lines = {doc_id: [] for doc_id in texts}
    for line_key, line in lines.items():
        if roots.get(line_key, line_key) == line_key:
            retained_lines[line_key[0]].append(line)
    return sorted(
        (doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in retained_lines.items()
    )


def test_query_matches_brute_force(spark, corpus, tmp_path):
    chain = [
        replace_words(random_text(1), *range(0, 5 * n_edits, 5))
        for n_edits in range(10)
    ]
    emoji_line = "".join(chr(0x1F600 + i) for i in range(70))
    injected_texts = [
        "\n\n".join(chain[::2]),
        "\n".join(chain[1::2]),
        "ok\n \nok\nOK\n ",
    ]
    injected_texts += [emoji_line, emoji_line + "!"]
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(corpus, "documents")[:60]
    }
    texts |= dict(enumerate(injected_texts, 1000))
    corpus_dir = write_corpus(tmp_path, "documents", list(texts.items()))
    result = queries.deduplicate_lines(spark, corpus_dir).toArrow()
    assert rows(result, "doc_id", "text") == brute_force_dedup_lines(texts)
    counts = [row[1:] for row in rows(result, "doc_id", "n_lines", "n_removed")[-5:]]
    assert counts == [(9, 4), (5, 5), (5, 1), (1, 0), (1, 1)]


@pytest.mark.parametrize("band_rows", [4, 6])
def test_lsh_recall_at_threshold(spark, band_rows):
    # Each pair has 80 of 100 shingles in common.
    pairs = [
        (random_text(seed)[:96], random_text(seed)[10:106]) for seed in range(1500)
    ]
    lines_df = make_df(spark, "key bigint, text string", enumerate(sum(pairs, ())))
    signatures_df = compute_line_bands(
        lines_df, 7, compute_band_count(0.8, band_rows, 0.01), band_rows
    )
    bands = dict(rows(signatures_df, "key", "bands"))
    n_matched = sum(
        bool(set(bands[key]) & set(bands[key + 1])) for key in range(0, 3000, 2)
    )
    assert n_matched / len(pairs) > 0.98


@pytest.mark.parametrize("band_rows", [4, 5])
def test_lsh_recall_holds_for_short_lines(spark, band_rows):
    # Lines of 10 to 30 characters, given as (shared, total) shingle counts per pair.
    overlaps = [(4, 5), (5, 6), (7, 8), (8, 10), (16, 20), (20, 24)]
    n_pairs = 3000
    texts = [
        random_text(f"{overlap} {seed}", 8)[: n_shingles + 6]
        for overlap in overlaps
        for seed in range(n_pairs)
        for n_shingles in overlap
    ]
    lines_df = make_df(spark, "key bigint, text string", enumerate(texts))
    signatures_df = compute_line_bands(
        lines_df, 7, compute_band_count(0.8, band_rows, 0.01), band_rows
    )
    bands = dict(rows(signatures_df, "key", "bands"))
    missed = [
        set(bands[key]).isdisjoint(bands[key + 1]) for key in range(0, len(texts), 2)
    ]
    assert (
        max(
            sum(missed[i : i + n_pairs]) / n_pairs
            for i in range(0, len(missed), n_pairs)
        )
        < 0.015
    )


def test_bands_depend_only_on_shingle_set(spark):
    # Any substring spanning one period plus six characters contains every shingle of a repeating pattern.
    patterns = [random_text(length)[:length] for length in (1, 2, 31, 32, 33, 64, 65)]
    substrings = [
        (pattern, (pattern * 100)[start : start + len(pattern) + 6 + extra])
        for pattern in patterns
        for start in range(len(pattern))
        for extra in (0, 1, 40)
    ]
    lines_df = make_df(
        spark, "key bigint, text string", enumerate(text for _, text in substrings)
    )
    signatures = rows(compute_line_bands(lines_df, 7, 12, 4), "key", "bands")
    assert len({(substrings[key][0], *bands) for key, bands in signatures}) == len(
        patterns
    )
    assert len({tuple(bands) for _, bands in signatures}) == len(patterns)


def test_duplicate_lines_produce_one_signature(spark):
    lines_df = make_df(
        spark, "key bigint, text string", [(1, "again")] * 3 + [(2, random_text(2))]
    )
    assert rows(compute_line_bands(lines_df, 7, 12, 4), "key", "is_repeated") == [
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_signatures_use_32_bit_multiplication_regardless_of_ansi_mode(
    spark, monkeypatch, ansi
):
    lines_df = make_df(
        spark, "key bigint, text string", [(1, random_text(1)), (2, "short")]
    )
    expected = rows(compute_line_bands(lines_df, 7, 4, 2))
    monkeypatch.setattr("indexframe.llm.line_dedup.stage", lambda df: df)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        signatures_df = compute_line_bands(lines_df, 7, 4, 2)
        assert spark.conf.get("spark.sql.ansi.enabled") == ansi
        assert rows(signatures_df) == expected
    # Query plans mark 64-bit columns with an L suffix.
    plan = signatures_df._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"hash_\d+#\d+(L?) \*", plan)) == {""}


def test_codegen_for_longest_signatures_stays_within_jit_limit(
    spark, monkeypatch, capsys
):
    # Seven rows per band suffice for a trillion documents. The JVM won't JIT-compile methods over 8,000 bytes.
    monkeypatch.setattr("indexframe.llm.line_dedup.stage", lambda df: df)
    lines_df = spark.range(9).selectExpr("id % 3 AS key", "string(id % 3) AS text")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        compute_line_bands(lines_df, 7, compute_band_count(0.8, 7, 0.01), 7).explain(
            "codegen"
        )
    generated_code = capsys.readouterr().out
    assert "doAggregate_min" in generated_code
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000


def test_handles_long_lines_nulls_duplicate_rows_and_column_collisions(spark):
    long_line = random_text(1, 30_000)
    input_rows = [
        (1, long_line),
        (1, long_line),
        (2, f"{long_line}!\nown\nhi"),
        (3, None),
        (4, ""),
        (None, "hi"),
    ]
    docs_df = make_df(spark, TEXTS_SCHEMA, input_rows).selectExpr(
        "*", "'mine' AS lines", "0 AS key", "9 AS n_lines"
    )
    assert rows(
        remove_repeated_lines(docs_df),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        "lines",
    ) == [
        (None, "hi", 1, 0, "mine"),
        (1, long_line, 1, 0, "mine"),
        (1, long_line, 1, 0, "mine"),
        (2, "own", 3, 2, "mine"),
        (3, None, 0, 0, "mine"),
        (4, "", 1, 0, "mine"),
    ]


def test_empty_input(spark):
    assert rows(remove_repeated_lines(make_texts_df(spark, []))) == []
