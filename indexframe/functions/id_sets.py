"""Exact distinct counts of integer ids using 64-bit bitmap words, to avoid shuffling every id.

Group by ``get_bitmap_word_index``, aggregate with ``count_ids_in_bitmap_word``, then sum the
per-word counts. Reading ids are dense within a load, so one word covers up to 64 of them.
Sparse ids need one word each, which is no worse than a plain distinct count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    lit,
    shiftright,
)


def get_bitmap_word_index(ids: Column) -> Column:
    """Return the index of the 64-bit word that holds an id's bit."""
    return shiftright(ids, 6).alias("id_word")


def count_ids_in_bitmap_word(ids: Column) -> Column:
    """Count the distinct non-null ids in a group. All ids must have the same word index."""
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), ids.bitwiseAND(63).cast("int")
    )
    return coalesce(bit_count(bit_or(mask)), lit(0)).cast("bigint")
