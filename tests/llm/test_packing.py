import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from indexframe.llm import queries
from indexframe.llm.packing import assemble_sequences, pack_pieces
from indexframe.llm.tokens import (
    TOKEN_ID_DTYPE,
    CachingWordEncoder,
    tokenize_into_pieces,
)
from tests.helpers import make_df, rows, read_stored_rows
from tests.llm.samples import TEXTS_SCHEMA, random_text, make_texts_df, write_corpus


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME))


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def encoder(request):
    return CachingWordEncoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    )


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(packed, capacity):
    sequence_lengths = defaultdict(int)
    placements = rows(packed, "sequence_id", "offset", "length")
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.02
        * count_best_fit_decreasing_bins([row[2] for row in placements], capacity)
        + 1
    )


def test_query_splits_and_packs_all_tokens(spark, corpus, tokenizer_file, tmp_path):
    injected_texts = [
        None,
        "",
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        random_text(1, 40_000),
    ]
    docs = [(d["doc_id"], d["text"]) for d in read_stored_rows(corpus, "documents")]
    docs += enumerate(injected_texts, 1000)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in sorted(docs):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        split_points = range((len(ids) - 1) % 1024 + 1, len(ids), 1024)
        for piece_index, (start, chunk) in enumerate(
            zip([0, *split_points], np.split(ids, split_points))
        ):
            expected.append((doc_id, piece_index, start, len(chunk), zlib.crc32(chunk)))
    packed = queries.pack_corpus(
        spark, write_corpus(tmp_path, "documents", docs)
    ).toArrow()
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    assert_well_packed(packed, 1024)


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(1).choices(range(5, 61), k=3000),
        [520] * 40 + [2] * 10_000,
        [300] * 900,
    ],
    ids=["short", "long and tiny", "equal"],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, lengths):
    assert_well_packed(
        pack_pieces(make_df(spark, "length int", zip(lengths)), 1024), 1024
    )


def test_uses_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = make_df(spark, "length int", zip([8, 7, 6, 3, 2, None, 0, 11]))
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS size", "-1 AS offset", "0 AS row"), 10
    )
    actual = rows(packed_df, "length", "offset", "size")
    expected_offsets = {None: None, 0: None, 2: 8, 3: 7, 6: 0, 7: 0, 8: 0, 11: None}
    assert actual == [
        (length, offset, "mine") for length, offset in expected_offsets.items()
    ]


def test_sequences_round_trip_with_duplicate_rows_and_null_ids(spark, tokenizer_file):
    input_rows = [
        (1, "twice over"),
        (1, "twice over"),
        (None, "naïve ☃\n\n end "),
        (2, None),
    ]
    docs_df = make_df(spark, TEXTS_SCHEMA, input_rows).selectExpr(
        "*", "0 AS ids", "0 AS length"
    )
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_file, end_id=2, max_tokens=32)
    [(_, ids, lengths)] = rows(assemble_sequences(pack_pieces(pieces_df, 32)))
    chunks = np.split(np.frombuffer(ids, TOKEN_ID_DTYPE), np.cumsum(lengths)[:-1])
    tokenizer = Tokenizer.from_file(tokenizer_file)
    decoded = [tokenizer.decode(chunk[:-1].tolist()) for chunk in chunks]
    assert sorted(decoded) == sorted(text or "" for _, text in input_rows)


def test_empty_input(spark):
    assert rows(queries.plan_standard_packing(make_texts_df(spark, []))) == []


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text(" \n\t\r\x1c\x85\xa0\u3000'stab1.é語😀", max_size=20), min_size=1)
)
def test_word_encoder_matches_reference_tokenizer(encoder, texts):
    sliced = pa.array(["skipped", *texts])[1:]
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoder.encode(sliced)
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
