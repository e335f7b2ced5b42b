"""Queries that apply corpus operators to full tables, given a SparkSession and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from indexframe.llm.embedding_dedup import mark_similar_vectors
from indexframe.llm.exact_dedup import mark_exact_duplicates
from indexframe.llm.html_extraction import extract_main_text
from indexframe.llm.language_id import fit_language_model, identify_languages
from indexframe.llm.license_rules import load_standard_rules
from indexframe.llm.licenses import scan_licenses
from indexframe.llm.line_dedup import remove_repeated_lines
from indexframe.llm.mixing import plan_mix, round_robin_weights
from indexframe.llm.near_dedup import mark_near_duplicates
from indexframe.llm.packing import pack_pieces
from indexframe.llm.tables import read_corpus_table
from indexframe.llm.tokens import tokenize_into_pieces

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_NAME = "byte_bpe_50k.json"

# Base license names, which are reported wherever they occur in a document.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")

# Equivalent DuckDB SQL queries that use brute-force pairwise comparison.
_SQL_DIR = Path(__file__).parent / "sql"
SIMILAR_EMBEDDINGS_SQL = (_SQL_DIR / "similar_embeddings.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_duplicates.sql").read_text(encoding="utf-8")


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at cosine similarity >= 0.9."""
    marked_vectors = mark_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return marked_vectors.select("vec_id", "n_links", "component_id", "kept")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component at Jaccard similarity >= 0.85 over five-word shingles."""
    marked_docs = mark_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )
    return marked_docs.select("doc_id", "n_shingles", "component_id", "kept")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SHA-256 and the largest id and size of its exact-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hashed_docs = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    marked_docs = mark_exact_duplicates(hashed_docs, keep="largest")
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated_docs = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_docs.select("doc_id", "text", "n_lines", "n_removed")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page, with site boilerplate removed."""
    page_texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return page_texts.withColumn("n_chars", length("text").cast("long"))


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and its first and last ``BASE_PHRASES`` match positions.

    Base phrase matches are counted even when a more complete detection suppresses them.
    """
    rules = load_standard_rules()
    scanned_docs = scan_licenses(read_corpus_table(spark, data_dir, "documents"), rules)
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(rules) if rule.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(labels)))

    return scanned_docs.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "licenses")).alias("labels"),
        "score",
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences and return each document piece's sequence id and offset."""
    return plan_standard_packing(read_corpus_table(spark, data_dir, "documents"))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, round-robin weights 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, round_robin_weights(3, 1, 2), budget_share=1.5, max_epochs=2)


def plan_standard_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT, max_tokens=SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
