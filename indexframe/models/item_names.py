"""A naive Bayes classifier that predicts an individual good's major group from its name.

The model is a table of counts, so training is an aggregation and prediction is a join.
Subtracting a name's counts removes it from the model, which allows leave-one-out
cross-validation with a single training run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    map_values,
    size,
    try_divide,
    when,
)

from indexframe.conventions import CODE, NAME
from indexframe.functions.codes import get_major_group, is_good_code
from indexframe.functions.names import extract_distinct_words, fold_case
from indexframe.operators.series import filter_by_sheet

# Number of names containing each word, by group. The empty sentinel token is in every name.
MODEL_SCHEMA = "word string, names map<string, bigint>"

# Pseudo-count added to each word, distributed across groups in proportion to their priors.
_SMOOTHING = 0.5
# Scale scores to integers so sums are independent of row order and reruns are deterministic.
_SCORE_SCALE = 1e9


def get_labelled_names(readings: DataFrame) -> DataFrame:
    """Return the distinct pairs of name and ``group_code`` for individual goods."""
    return (
        filter_by_sheet(readings, "divisions")
        .filter(isnotnull(NAME) & is_good_code(col(CODE)))
        .select(NAME, get_major_group(CODE).alias("group_code"))
        .distinct()
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on the output of ``get_labelled_names``, deduplicating names case-insensitively."""
    return (
        _explode_words(_group_by_spelling(examples))
        .select("word", explode("own_groups").alias("group_code"))
        .groupBy("word", "group_code")
        .count()
        .groupBy("word")
        .agg(expr("map_from_entries(collect_list((group_code, count))) AS names"))
    )


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a model that was saved as Parquet."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def predict(model: DataFrame, names: DataFrame) -> DataFrame:
    """Add the ``predicted_code`` for each row's ``name_good_service``."""
    spellings = names.select(fold_case(NAME).alias("spelling")).distinct()
    unlabelled = spellings.withColumn("own_groups", array().cast("array<string>"))
    return _join_predictions(names, _predict_groups(model, unlabelled))


def predict_held_out(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return leave-one-out predictions for the model's own training examples."""
    return _join_predictions(
        examples, _predict_groups(model, _group_by_spelling(examples))
    )


def accuracy_by_group(predictions: DataFrame) -> DataFrame:
    """Return the number of evaluated names and the prediction accuracy for each group."""
    return predictions.groupBy("group_code").agg(
        expr("count(*) AS name_count"),
        expr("avg(int(predicted_code <=> group_code)) AS accuracy"),
    )


def _group_by_spelling(examples: DataFrame) -> DataFrame:
    """Collect the groups of each case-folded name (at most 100, as group codes have two digits)."""
    return examples.groupBy(fold_case(NAME).alias("spelling")).agg(
        collect_set("group_code").alias("own_groups")
    )


def _explode_words(spellings: DataFrame) -> DataFrame:
    return spellings.withColumn(
        "word", explode(array_append(extract_distinct_words("spelling"), ""))
    )


def _predict_groups(model: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return each spelling's top-scoring group, excluding its ``own_groups`` from the counts."""

    def count_other_names(counts_col: str) -> Column:
        total = aggregate(
            map_values(counts_col), lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return total - size("own_groups")

    held_out_count = array_contains("own_groups", col("group_code")).cast("int")
    prior = col("prior")
    word_count = expr("coalesce(names[group_code], 0)") - held_out_count
    posterior = (word_count + _SMOOTHING * prior) / (col("word_total") + _SMOOTHING)
    log_score = log(when(col("word") == "", prior).otherwise(posterior / prior))
    # The empty token contributes the prior. It is in every name, so it skips the join.
    matched_tokens = _explode_words(spellings).filter("word <> ''").join(model, "word")
    return (
        matched_tokens.unionByName(
            spellings.withColumn("word", lit("")), allowMissingColumns=True
        )
        .withColumn("group_sizes", model.filter("word = ''").select("names").scalar())
        .withColumns(
            {
                "word_total": count_other_names("names"),
                "total": count_other_names("group_sizes"),
            }
        )
        .selectExpr("*", "explode_outer(group_sizes) AS (group_code, group_size)")
        .withColumn("prior", try_divide(col("group_size") - held_out_count, "total"))
        .filter("prior > 0")
        .groupBy("spelling", "group_code")
        .agg(F.sum((log_score * _SCORE_SCALE).cast("bigint")).alias("score"))
        .groupBy("spelling")
        .agg(expr("min_by(group_code, (-score, group_code)) AS predicted_code"))
    )


def _join_predictions(names: DataFrame, predictions: DataFrame) -> DataFrame:
    keyed_names = names.withColumn("spelling", fold_case(NAME))
    return keyed_names.join(predictions, "spelling", "left").drop("spelling")
