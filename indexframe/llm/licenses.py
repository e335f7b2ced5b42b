"""Licence detection using prioritised signature rules. No Python code runs on executors."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from indexframe.llm.frames import let, stage
from indexframe.llm.license_rules import CONFIDENCE, LicenseRule, load_standard_rules

# A word is a run of anything but ASCII punctuation, white space and control characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The only non-ASCII letters that lower-case to ASCII, and the character that replaces them.
_NON_ASCII_CAPITALS = ("\N{KELVIN SIGN}", "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_DETECTIONS_TYPE = """array<struct<start: bigint, words: bigint, rule: int, label: string,
    priority: int, is_suppressed: boolean>>"""


def scan_licenses(
    docs_df: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id with ``n_words``, ``detections``, ``licenses`` and a ``score``.

    A rule runs only on texts containing one of its keywords, and finds all matches in the full
    text. A detection has a zero-based ``start`` word offset, a length in ``words``, its ``rule``
    index, ``label`` and ``priority``, and ``is_suppressed``. It is suppressed if it overlaps a
    higher-priority detection or is contained in one of equal priority; for identical spans the
    earlier rule takes precedence. ``licenses`` holds the sorted, distinct labels of unsuppressed
    detections, and ``score`` is their highest confidence. Only detections are shuffled, not texts.

    Null text has no words, and text without detections has score 0. Each input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    rules = load_standard_rules() if rules is None else rules
    scanned_df = stage(
        docs_df.select(
            col(id_col).alias("id"), _extract_words(col(text_col)).alias("words")
        ).select(
            monotonically_increasing_id().alias("row"),
            "id",
            size("words").cast("long").alias("n_words"),
            _match_rules(col("words"), rules).alias("matches"),
        )
    )
    detection = struct("start", "words", "rule", "label", "priority", "is_suppressed")
    detections_df = (
        _mark_suppressed(_extract_detections(scanned_df))
        .groupBy("row")
        .agg(sort_array(collect_list(detection)).alias("detections"))
    )
    detections = coalesce("detections", array().cast(_DETECTIONS_TYPE))
    unsuppressed = F.filter(detections, lambda x: ~x["is_suppressed"])
    confidence_map = create_map(
        *(lit(item) for entry in CONFIDENCE.items() for item in entry)
    )
    return scanned_df.join(detections_df, "row", "left").select(
        col("id").alias(id_col),
        "n_words",
        detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
        coalesce(confidence_map[array_max(unsuppressed["priority"])], lit(0.0)).alias(
            "score"
        ),
    )


def _extract_words(text: Column) -> Column:
    text = coalesce(text, lit(""))
    for letter in _NON_ASCII_CAPITALS:
        text = replace(text, lit(letter), lit(_REPLACEMENT_CHAR))
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _match_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Prefilter rules by keyword and return each matching rule's match and gap lengths in words.

    Each word is prefixed with one space before matching, so the space count equals the word count.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    rule_ids_by_keyword = _build_nested_literal(
        {
            word: [
                rule_id for rule_id, rule in enumerate(rules) if word in rule.keywords
            ]
            for word in keywords
        },
        "map<string, array<int>>",
    )
    rule_table = _build_nested_literal(
        [vars(rule) | {"regex": f" (?:{rule.pattern})(?![^ ])"} for rule in rules],
        "array<struct<label: string, priority: int, regex: string>>",
    )

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def apply_rules(text: Column, rule_ids: Column) -> Column:
        return transform(
            F.filter(
                rule_ids,
                lambda rule_id: regexp_like(text, rule_table[rule_id]["regex"]),
            ),
            lambda rule_id: struct(
                rule_id.alias("rule"),
                rule_table[rule_id]["label"].alias("label"),
                rule_table[rule_id]["priority"].alias("priority"),
                zip_with(
                    split(text, rule_table[rule_id]["regex"]),
                    regexp_extract_all(text, rule_table[rule_id]["regex"], 0),
                    lambda gap, match: struct(
                        count_words(gap).alias("gap"), count_words(match).alias("words")
                    ),
                ).alias("places"),
            ),
        )

    matched_keywords = array_intersect(words, map_keys(rule_ids_by_keyword))
    candidate_ids = array_distinct(
        flatten(transform(matched_keywords, lambda word: rule_ids_by_keyword[word]))
    )
    joined_text = concat_ws(" ", lit(""), words)
    return let(
        candidate_ids,
        lambda ids: when(
            size(ids) > 0, let(joined_text, lambda text: apply_rules(text, ids))
        ),
    )


def _build_nested_literal(value: object, data_type: str) -> Column:
    """Return a nested value as a single literal to keep the query plan small."""
    return from_json(lit(json.dumps(value)), data_type)


def _extract_detections(scanned_df: DataFrame) -> DataFrame:
    """Return one row per match, with ``start`` (inclusive) and ``end`` (exclusive) word offsets."""
    running_window = Window.partitionBy("row", "rule").orderBy("at")
    return (
        scanned_df.select("row", inline("matches"))
        .repartition("row")
        .select(
            "row",
            "rule",
            "label",
            "priority",
            posexplode("places").alias("at", "place"),
        )
        .filter("place.words IS NOT NULL")
        .withColumn("words", col("place.words").cast("long"))
        .withColumn("end", F.sum(col("place.gap") + col("words")).over(running_window))
        .withColumn("start", col("end") - col("words"))
    )


def _mark_suppressed(detections_df: DataFrame) -> DataFrame:
    """Add ``is_suppressed`` by scanning each document both ways for overlaps at each priority."""
    sort_keys = [col("start"), -col("end"), col("rule")]
    doc_window = Window.partitionBy("row").rowsBetween(Window.unboundedPreceding, -1)
    preceding_window = doc_window.orderBy(*sort_keys)
    following_window = doc_window.orderBy(*(key.desc() for key in sort_keys))
    start = col("start")
    end = col("end")
    priority = col("priority")
    is_suppressed = lit(False)
    for level in CONFIDENCE:
        max_prev_end = F.max(when(priority == level, end)).over(preceding_window)
        next_start = F.min(when(priority == level, start)).over(following_window)
        is_suppressed |= (priority == level) & (max_prev_end >= end)
        is_suppressed |= (priority < level) & (
            (max_prev_end > start) | (next_start < end)
        )
    return detections_df.withColumn(
        "is_suppressed", coalesce(is_suppressed, lit(False))
    )
