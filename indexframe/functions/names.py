"""Column functions for normalizing and tokenizing free-text names of goods."""

from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    upper,
)

_LATIN_LETTERS = map(chr, range(0xC0, 0x250))
_ACCENTED_LETTERS = "".join(
    letter for letter in _LATIN_LETTERS if normalize("NFD", letter) != letter
)
_UNACCENTED_LETTERS = "".join(
    normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)


def fold_case(name: Column | str) -> Column:
    """Case-fold a name, including letters that have two lowercase forms."""
    return lower(upper(lower(name)))


def extract_distinct_words(name: Column | str) -> Column:
    """Return the distinct words (letter sequences) in a name, in order of appearance."""
    return array_distinct(regexp_extract_all(name, lit(r"[\p{L}\p{M}]+"), 0))


def strip_accents(name: Column) -> Column:
    """Strip accents from Latin letters, handling precomposed characters and combining marks."""
    return regexp_replace(
        translate(name, _ACCENTED_LETTERS, _UNACCENTED_LETTERS),
        r"[\x{300}-\x{36F}]",
        "",
    )
