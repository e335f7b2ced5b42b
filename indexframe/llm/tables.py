"""Schemas and reader for the corpus Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from indexframe.sources.tables import table_path
from indexframe.storage import SharedPath

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in ``SCHEMAS``, repartitioning across all cores if it is too small to split."""
    path = table_path(data_dir, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = SharedPath(spark, path).size() < parallelism * _MIN_SPLIT_BYTES
    return (
        df.repartition(parallelism)
        if is_small and len(df.inputFiles()) < parallelism
        else df
    )
