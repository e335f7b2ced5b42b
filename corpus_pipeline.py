"""Five-stage pipeline that turns raw documents into a training sequence packing plan.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last return only the columns of the documents table. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from indexframe.llm.frames import stage
from indexframe.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from indexframe.llm.line_dedup import remove_repeated_lines
from indexframe.llm.mixing import expand_mix_plan
from indexframe.llm.near_dedup import mark_near_duplicates
from indexframe.llm.queries import plan_standard_mix, plan_standard_packing
from indexframe.llm.tables import read_corpus_table

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Below this confidence score, the model rates its prediction as more likely wrong than right.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Predict ``lang`` with a model trained on the labelled documents and drop unidentified rows.

    Drops rows whose text is null, has no letters or has a low confidence score. If no document is
    labelled, all rows are dropped. Duplicate rows get the same prediction.
    """
    predictions = identify_languages(docs, fit_language_model(docs))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        predictions.filter(is_known)
        .withColumn("lang", col("lang_pred"))
        .select(*OUTPUT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped. Those that were already blank or null pass
    through unchanged. Duplicate rows get the same result.
    """
    deduplicated = remove_repeated_lines(docs)
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    result = deduplicated.filter(should_keep).withColumn(
        "n_chars", length("text").cast("long")
    )
    return result.select(*OUTPUT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents that share 80% of their five-word shingles.

    Documents without words are kept. Rows with the same ID and text are kept or dropped together.
    """
    return (
        mark_near_duplicates(docs, threshold=0.8).filter("kept").select(*OUTPUT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, emitting each row zero, one or two times.

    Documents without words are never sampled. A null source is treated as its own source.
    """
    return expand_mix_plan(plan_standard_mix(docs)).select(*OUTPUT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences; null text counts as empty."""
    return plan_standard_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a corpus, writing each stage to Parquet in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
