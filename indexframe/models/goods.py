"""Match individual goods that have different names and codes across areas.

A name mixes product words with brands, grades and pack sizes in no fixed order. Word frequencies
in the archive distinguish them: grades and sizes occur across all classes, while product words
are concentrated in a few. Brands are never lowercase and appear in fewer areas than the
accompanying product words. Goods are matched by grouping on their product words, which avoids
pairwise name comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_max,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    log,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from indexframe.conventions import CLASS_CODE_LENGTH, CODE, NAME
from indexframe.functions.codes import is_good_code
from indexframe.functions.names import extract_distinct_words, fold_case, strip_accents
from indexframe.operators.large_groups import with_group_totals
from indexframe.operators.series import (
    RELEASE_ORDER,
    keep_max_per_key,
    lag_months,
    filter_by_sheet,
    get_usable_months,
)
from indexframe.storage import stage

_GOOD_ID_COLUMNS = ["area_id", CODE]

# Shorter words are not spell-corrected: they are too often one edit from an unrelated word.
_MIN_CORRECTED_LENGTH = 5
# Correct a spelling or class when an alternative is used by at least this many times as many areas.
_CORRECTION_ODDS = 3
# Words in up to this many classes always count as class-specific, e.g. cream (dairy, skin care).
_MAX_CLASSES_PER_WORD = 3


def match_goods(readings: DataFrame, min_concentration: float = 0.25) -> DataFrame:
    """Assign each individual good a ``good_key`` that identifies it across areas.

    The key is the class code plus the sorted product words of the good's latest name, e.g.
    ``0114 oil olive``. It is null for generic names with no product words. ``area_count`` is the
    number of areas sharing the key. ``min_concentration`` sets how concentrated in one class a
    product word must be, from 0 (chance level) to 1 (always in the same class).
    """
    tokens = stage(_explode_name_words(readings))
    corrections = _correct_spelling(
        _filter_class_specific_words(
            stage(_build_vocabulary(tokens)), min_concentration
        )
    )
    # The empty token retains goods with no product word. It is in every name, so it skips the join.
    corrected_tokens = tokens.filter("word <> ''").join(
        corrections, ["word", "class_code"]
    )
    products = stage(
        corrected_tokens.unionByName(
            tokens.filter("word = ''"), allowMissingColumns=True
        )
        .groupBy(*_GOOD_ID_COLUMNS, NAME, "class_code")
        .agg(collect_set("meaning").alias("meanings"))
        .select(
            *_GOOD_ID_COLUMNS, NAME, "class_code", _product_words().alias("product")
        )
    )
    keyed_products = products.join(
        _build_good_keys(products), ["product", "class_code"], "left"
    )
    area_counts = stage(
        keyed_products.groupBy("good_key").agg(
            count_distinct("area_id").alias("area_count")
        )
    )
    return keyed_products.join(area_counts, "good_key", "left").select(
        *_GOOD_ID_COLUMNS, NAME, "good_key", "area_count"
    )


def compare_matched_goods(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each area's year-over-year price ratio for a matched good with the cross-area mean.

    ``matches`` is the output of ``match_goods``. Ratios are combined by geometric mean, first over
    an area's codes for the good and then over areas. Months with fewer than two areas are dropped.
    """
    log_ratio = log(col("cpi_index") / lag_months("cpi_index", 12))
    group_keys = ["good_key", "date_month"]
    area_ratios = stage(
        get_usable_months(_filter_single_goods(readings))
        .withColumn("log_ratio", log_ratio)
        .filter("log_ratio IS NOT NULL")
        .join(matches.filter("area_count > 1"), _GOOD_ID_COLUMNS)
        .groupBy(*group_keys, "area_id")
        .agg(avg("log_ratio").alias("log_ratio"))
    )
    aggregations = {
        "area_count": (count("*"), F.sum),
        "total": (F.sum("log_ratio"), F.sum),
    }
    return (
        with_group_totals(area_ratios, group_keys, "area_id", **aggregations)
        .filter("area_count > 1")
        .selectExpr(
            *group_keys,
            "area_id",
            "exp(log_ratio) AS year_ratio",
            "area_count",
            "exp(total / area_count) AS all_areas_ratio",
            "exp(log_ratio - total / area_count) AS relative_ratio",
        )
    )


def _filter_single_goods(readings: DataFrame) -> DataFrame:
    return filter_by_sheet(readings, "divisions").filter(is_good_code(col(CODE)))


def _explode_name_words(readings: DataFrame) -> DataFrame:
    """Tokenise each good's latest name into one row per ``word``, plus an empty sentinel token."""
    goods = _filter_single_goods(readings).filter(isnotnull(NAME))
    words = array_append(extract_distinct_words(strip_accents(col(NAME))), "")
    raw_word = col("typed")
    # A lowercase initial is only informative if the name also contains an uppercase letter.
    is_common_noun = raw_word.rlike(r"\A\p{Ll}") & col(NAME).rlike(r"\p{Lu}")
    return (
        keep_max_per_key(goods, _GOOD_ID_COLUMNS, RELEASE_ORDER, [NAME])
        .withColumn("typed", explode(words))
        .select(
            *_GOOD_ID_COLUMNS,
            NAME,
            substring(CODE, 1, CLASS_CODE_LENGTH).alias("class_code"),
            fold_case(raw_word).alias("word"),
            is_common_noun.alias("is_common_noun"),
        )
    )


def _build_vocabulary(tokens: DataFrame) -> DataFrame:
    """Return each word's ``classes`` and the probability that two occurrences share a class.

    Each area counts once per class, so a large area's own brands are not mistaken for products.
    For the empty token, this probability (``coincidence``) is the baseline for any two goods.
    """
    return (
        tokens.groupBy("word", "class_code")
        .agg(
            count_distinct("area_id").cast("double").alias("areas"),
            bool_or("is_common_noun").alias("is_common_noun"),
        )
        .groupBy("word")
        .agg(
            collect_list("class_code").alias("classes"),
            F.max("areas").alias("areas"),
            bool_or("is_common_noun").alias("is_common_noun"),
            expr("""try_divide(sum(areas * (areas - 1)), sum(areas) * (sum(areas) - 1))
                      AS coincidence"""),
        )
    )


def _filter_class_specific_words(
    vocabulary: DataFrame, min_concentration: float
) -> DataFrame:
    """Drop words dispersed across many classes and return one row per remaining word and class."""
    baseline = vocabulary.filter("word = ''").select("coincidence").scalar()
    is_dispersed = col("coincidence") < baseline + min_concentration * (1 - baseline)
    return (
        vocabulary.filter("length(word) > 1")
        .filter((size("classes") <= _MAX_CLASSES_PER_WORD) | ~is_dispersed)
        .withColumn("class_code", explode("classes"))
    )


def _correct_spelling(words: DataFrame) -> DataFrame:
    """Map each word in a class to its canonical spelling (``meaning``), which may be itself.

    Two words are a fuzzy match if deleting at most one letter from each makes them equal.
    """
    word_stats = struct("areas", "word", "is_common_noun")
    variants = words.select(
        "word",
        "class_code",
        word_stats.alias("own"),
        _deletion_variants().alias("variant"),
    )
    most_frequent = variants.groupBy("class_code", "variant").agg(
        F.max("own").alias("similar")
    )
    is_typo = col("similar.areas") >= _CORRECTION_ODDS * col("own.areas")
    return (
        variants.join(most_frequent, ["class_code", "variant"])
        .groupBy("word", "class_code", "own")
        .agg(F.max("similar").alias("similar"))
        .withColumn("meaning", when(is_typo, col("similar")).otherwise(col("own")))
        .select("word", "class_code", "meaning")
    )


def _product_words() -> Column:
    """Concatenate the non-brand words in a good's ``meanings`` in alphabetical order.

    A word that is always capitalised must appear in over half as many areas as the name's most
    widespread word. If only one area uses it, it is also dropped when the name has a common noun,
    so ``Acme lard`` gets the same key as ``lard`` even in a very small archive.
    """
    has_common_noun = array_contains("meanings.is_common_noun", True)

    def is_product_word(word_stats: Column) -> Column:
        is_widespread = 2 * word_stats["areas"] > array_max("meanings.areas")
        has_support = (word_stats["areas"] > 1) | ~has_common_noun
        return word_stats["is_common_noun"] | (is_widespread & has_support)

    return array_join(sort_array(F.filter("meanings", is_product_word)["word"]), " ")


def _build_good_keys(products: DataFrame) -> DataFrame:
    """Return the ``good_key`` for each product and class.

    The class disambiguates products such as squash (vegetable or drink). A product that is rare
    in a class is treated as miscoded and gets the key of its most frequent class.
    """
    top_class = F.max(struct("areas", "class_code")).over(Window.partitionBy("product"))
    is_singleton = (col("areas") == 1) & (top_class["areas"] > 1)
    is_miscoded = is_singleton | (top_class["areas"] >= _CORRECTION_ODDS * col("areas"))
    corrected_class = when(is_miscoded, top_class["class_code"]).otherwise(
        col("class_code")
    )
    return (
        products.filter("product <> ''")
        .groupBy("product", "class_code")
        .agg(count_distinct("area_id").alias("areas"))
        .select(
            "product",
            "class_code",
            concat_ws(" ", corrected_class, "product").alias("good_key"),
        )
    )


def _deletion_variants() -> Column:
    """Explode ``word`` into itself and, if it is long enough, all its single-letter deletions."""
    return expr(f"""explode(IF(
        length(word) < {_MIN_CORRECTED_LENGTH},
        array(word),
        transform(sequence(1, length(word) + 1), at -> overlay(word, '', at, 1))))""")
