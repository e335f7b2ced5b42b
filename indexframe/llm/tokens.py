"""Tokenize documents and split their token ids into pieces of bounded length."""

import json
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from indexframe.llm.batches import iter_text_batches

TOKEN_ID_DTYPE = np.dtype("<u4")

# About 100 MB per Python worker.
_MAX_CACHED_WORDS = 650_000

# Larger batches no longer fit in the CPU cache during tokenization.
_WORDS_PER_CALL = 256


class CachingWordEncoder:
    """Tokenizer wrapper that caches token ids per word to avoid re-encoding repeated words.

    Caching is exact for byte-level tokenizers, whose tokens never cross word boundaries. Other
    tokenizers encode whole texts without the cache. Special token strings in the input are
    encoded as ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits_words = _supports_word_caching(json.loads(definition))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian uint32."""
        if not self.splits_words:
            return self._encode_each(texts.to_pylist())
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(vocabulary), pa.large_binary())
        offsets, data = _get_string_buffers(ids.take(dict_encoded.indices))
        return [
            data[start:end].tobytes() for start, end in pairwise(offsets[text_offsets])
        ]

    def _look_up(self, words: list[str]) -> list[bytes]:
        cached_ids = list(map(self.known.get, words))
        misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = dict(
            zip(misses, chain.from_iterable(map(self._encode_each, batches)))
        )
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self.known and len(self.known) + len(encoded) > _MAX_CACHED_WORDS:
            self.known.popitem()
        self.known |= encoded
        return [
            encoded[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
        bounds = (
            np.searchsorted(encoded.word_ids, np.arange(len(texts) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Each row has the document id, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids`` (packed little-endian uint32). Only a document's first piece can be shorter than
    ``max_tokens``. ``tokenizer_file`` is a local ``tokenizers`` file whose contents are broadcast
    to the executors. Null or empty text produces only ``end_id``, rows are not deduplicated, null
    ids pass through, and other columns are ignored.
    """
    # Python workers retain broadcast values, so the word cache persists across tasks.
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    end_id_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = encoder_broadcast.value
        encoder = state["encoder"] = state.get("encoder") or CachingWordEncoder(
            state["definition"]
        )
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"], 4 << 20):
                terminated_ids = (ids + end_id_bytes for ids in encoder.encode(texts))
                pieces = [
                    (
                        row,
                        piece,
                        start,
                        end - start,
                        ids[start * itemsize : end * itemsize],
                    )
                    for row, ids in enumerate(terminated_ids, row_offset)
                    for piece, (start, end) in enumerate(
                        _iter_piece_spans(len(ids) // itemsize, max_tokens)
                    )
                ]
                row_indices, piece_indices, *other_columns = zip(*pieces)
                key_columns = [
                    batch["id"].take(list(row_indices)),
                    pa.array(piece_indices, pa.int32()),
                ]
                yield pa.record_batch(
                    [*key_columns, *map(pa.array, other_columns)],
                    [id_col, "piece", "start", "length", "ids"],
                )
                row_offset += len(texts)

    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def _iter_piece_spans(num_tokens: int, max_tokens: int) -> Iterator[tuple[int, int]]:
    return pairwise([0, *reversed(range(num_tokens, 0, -max_tokens))])


def _supports_word_caching(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to 0) and data buffer of an Arrow string array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed token boundaries; return the words and each text's offset into them.

    In ASCII, boundaries fall after the last letter of a run, at a space or newline after a visible
    character, at a space before a visible character, and after a newline between two of them.
    """
    offsets, data = _get_string_buffers(texts)
    is_space = data == 0x20
    is_visible = (data > 0x20) & (data < 0x7F)
    is_newline = data == 0x0A
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space | is_newline)[1:] & is_visible[:-1]
    is_boundary[1:-1] |= (is_visible & ~is_letter)[1:] & is_letter[:-1]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, offsets)
