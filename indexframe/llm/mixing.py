"""Mix corpus sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled once per epoch. A document's virtual finish time
is its queue's cumulative word count, including that document, divided by the source's target. The
mix is the union of all queues, sorted by finish time and truncated at the budget, so every prefix
also has the target proportions. No Python code runs on executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from indexframe.llm.frames import document_key, stage, join_results, with_running_totals

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_name(weights: Mapping[str, float]) -> Column:
    """Look up weights by source name. Unlisted sources are excluded from the mix."""
    entries = (
        lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    )
    return try_element_at(create_map(*entries), col("source"))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code-point order, with nulls last."""
    return lit(list(weights))[((col("source_rank") - 1) % len(weights)).cast("int")]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, ``taken`` and ``mix_offsets``.

    Sizes are word counts, and the budget is ``budget_share`` times the corpus total. ``weight`` is
    an expression over ``source`` and ``source_rank``. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to other sources by weight. ``mix_offsets``
    holds the word offset of each copy of the document in the mix, and ``taken`` is the total word
    count of those copies. Documents are never split, so a source can miss its target by about one
    document. Results are deterministic regardless of partitioning.

    Null or blank text has size 0 and is never sampled. Null is a valid source and a valid id.
    A source without a positive weight has target 0. Rows with the same id, text and source are all
    counted and are sampled together. Ties in finish time are broken by source rank. The five output
    columns overwrite existing columns of the same name; all other columns pass through. Empty input
    returns an empty DataFrame.
    """
    doc_key = struct(
        col(source_col).alias("source"), document_key(id_col, text_col).alias("doc")
    )
    word_count = regexp_count(
        coalesce(col(text_col), lit("")), lit(_WORD_PATTERN)
    ).cast("long")
    doc_sizes = stage(
        docs.select(doc_key.alias("key"), word_count.alias("size"))
        .groupBy("key", "size")
        .agg(F.sum("size").alias("words"))
        .withColumn("queue", struct("key.source"))
    )
    sources, budget = _compute_source_targets(
        doc_sizes, weight, budget_share, max_epochs
    )
    doc_offsets = (
        _schedule_fair_queue(doc_sizes, sources, max_epochs, seed)
        .filter(col("sent") <= budget)
        .groupBy("key")
        .agg(sort_array(collect_list(col("sent") - col("words"))).alias("offsets"))
    )
    plan = doc_sizes.join(sources, "queue").join(doc_offsets, "key", "left")

    def build_output_columns(plan_row: Column) -> dict[str, Column]:
        offsets = coalesce(plan_row["offsets"], array().cast("array<bigint>"))
        return {
            **{name: plan_row[name] for name in ("size", "source_size", "target")},
            "taken": plan_row["size"] * size(offsets),
            "mix_offsets": offsets,
        }

    projected_plan = plan.select("key", "size", "source_size", "target", "offsets")
    return join_results(docs, doc_key, projected_plan, build_output_columns)


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per sampled copy. Sort by ``mix_offset`` to get the mix order."""
    return plan.withColumn("mix_offset", explode("mix_offsets")).drop("mix_offsets")


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return a DataFrame of each source's ``target`` and word offset, and the total word budget."""
    sources = with_running_totals(
        doc_sizes.groupBy("queue").agg(F.sum("words").alias("source_size")),
        [asc_nulls_last("queue.source")],
        source_rank=lit(1),
        words_through=col("source_size"),
    )
    sources = stage(
        sources.withColumn("source", col("queue.source"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("most", when(col("weight") > 0, col("source_size") * max_epochs))
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = budget_share * (total_words or 0)
    words_per_weight = _compute_words_per_weight(
        sources.filter("weight > 0"), budget, total_weight or 0.0
    )
    targets = sources.select(
        "queue",
        "source_rank",
        "source_size",
        (col("words_through") - col("source_size")).alias("words_before"),
        least(col("weight") * words_per_weight, col("most").cast("double")).alias(
            "target"
        ),
    )
    return targets, budget


def _compute_words_per_weight(
    sources: DataFrame, budget: float, total_weight: float
) -> float:
    """Return the words per unit of weight at which the capped targets add up to the budget.

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. For each source,
    assuming that all earlier sources are saturated gives a lower bound on the result. The bound is
    exact for one source, so the result is the maximum.
    """
    running_totals = with_running_totals(
        sources,
        [col("most") / col("weight"), "source_rank"],
        most_through=col("most"),
        weight_through=col("weight"),
    )
    remaining_words = budget - (col("most_through") - col("most"))
    remaining_weight = total_weight - (col("weight_through") - col("weight"))
    return (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )


def _schedule_fair_queue(
    doc_sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return each document copy with ``sent``, the global running word count by finish time."""
    epochs = explode(sequence(lit(1), lit(max_epochs)))
    random_sort_key = xxhash64(lit(seed), "epoch", "key")
    queued_docs = with_running_totals(
        doc_sizes.filter("words > 0").withColumn("epoch", epochs),
        [asc_nulls_last("queue.source"), "epoch", random_sort_key, "key"],
        queued=col("words"),
    )
    cumulative_source_words = col("queued") - col("words_before") * max_epochs
    finish_times = queued_docs.join(sources.filter("target > 0"), "queue").select(
        "key",
        "words",
        "source_rank",
        (cumulative_source_words / col("target")).alias("finish"),
    )
    return with_running_totals(
        finish_times, ["finish", "source_rank"], sent=col("words")
    )
