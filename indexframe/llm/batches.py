"""Helpers for processing Arrow text arrays in batches with bounded memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_batches(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``max_bytes`` without splitting any text.

    Nulls are replaced with empty strings.
    """
    texts = pc.fill_null(texts, "")
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield texts.slice(start, end - start)
