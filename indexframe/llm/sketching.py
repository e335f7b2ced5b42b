"""Word shingles and their similarity sketches, computed on the executors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from indexframe.llm.batches import iter_text_batches

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a sketch into ``bands`` bands of ``rows`` values each."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, rows: int, false_negative_rate: float
    ) -> "Banding":
        """Choose enough bands to stay within ``false_negative_rate`` for pairs at the threshold."""
        band_miss_probability = max(1 - threshold**rows, false_negative_rate)
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log(band_miss_probability)),
            rows,
        )

    def hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per band of the shingle set's sketch."""
        sketch = fast_sketch(shingles, self.bands * self.rows)
        return mix64(sketch).reshape(self.bands, self.rows).sum(axis=1).view(np.int64)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    position_weights = mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    for batch in iter_text_batches(texts):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch))
        dict_encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = dict_encoded.dictionary.to_pylist()
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )
        codes = dict_encoded.indices.to_numpy()
        empty_code = dict_encoded.dictionary.index(b"").as_py()
        for start, end in pairwise(word_lists.offsets.to_pylist()):
            text_codes = codes[start:end]
            word_hashes = vocabulary_hashes[text_codes[text_codes != empty_code]]
            if not len(word_hashes):
                yield word_hashes
                continue
            shingles = np.sort(
                np.correlate(word_hashes, position_weights[: len(word_hashes)])
            )
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def fast_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Sketch a non-empty set so that the per-bin collision probability is the Jaccard similarity.

    Based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
    every element to a bin and a value, and a bin keeps the minimum value from its earliest round.
    The first ``size`` rounds assign bins by hash. The next ``size`` target one bin each, which
    guarantees that no bin stays empty. The number of matching bins obeys Chernoff bounds, as it
    would with independent hash functions, while a large set needs only one round.
    """
    sketch = np.full(size, _EMPTY_BIN)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(elements))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * _GOLDEN_GAMMA)
        bins = np.where(rounds < size, ((hashes >> 32) * size) >> 32, rounds - size)
        values = (rounds << _VALUE_BITS) | (hashes & ((1 << _VALUE_BITS) - 1))
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() != _EMPTY_BIN:
            break
    return sketch


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
