"""Parent-child hierarchy of each area's series codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_union,
    arrays_overlap,
    col,
    expr,
    left,
    length,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from indexframe.conventions import CODE, COMBINED_CODE, COMBINED_PARTS, OVERALL_CODE
from indexframe.functions.codes import get_major_group
from indexframe.storage import stage


def code_tree(readings: DataFrame) -> DataFrame:
    """Return each code's parent, depth, child count and descendant count within its area.

    A code's ancestors are its prefixes that the area publishes, then the combined group if the
    code belongs to one of that group's parts, and finally the overall index. All candidate
    ancestors can be derived from the code itself, so a single join resolves them at any depth.
    """
    is_valid_code = col(CODE).rlike(r"\A[0-9]{2,}\z") | (col(CODE) == COMBINED_CODE)
    codes = stage(readings.select("area_id", CODE).distinct()).filter(is_valid_code)
    # Each code appears in its own path and in the path of each of its descendants.
    return (
        _build_code_paths(codes)
        .select("area_id", "path", posexplode("path").alias("depth", CODE))
        .groupBy("area_id", CODE, expr("get(path, depth - 1) AS parent_code"), "depth")
        .agg(
            expr("count_if(size(path) = depth + 2) AS child_count"),
            expr("count(*) - 1 AS descendant_count"),
        )
    )


def _build_code_paths(codes: DataFrame) -> DataFrame:
    """Return each code's ``path``: the published codes from the root down to the code itself."""
    path = col("path")
    is_combined = (col(CODE) == COMBINED_CODE) | arrays_overlap(
        path, lit([*COMBINED_PARTS])
    )
    resolved_path = when(is_combined, path).otherwise(array_remove(path, COMBINED_CODE))
    return (
        codes.select(
            "*", posexplode(_build_full_path(col(CODE))).alias("level", "member")
        )
        .join(codes.withColumnRenamed(CODE, "member"), ["area_id", "member"], "semi")
        .groupBy("area_id", CODE)
        .agg(expr("sort_array(collect_list((level, member))).member AS path"))
        .withColumn("path", resolved_path)
    )


def _build_full_path(code: Column) -> Column:
    """Return the path that a code would have if its area published every level."""
    prefixes = transform(sequence(lit(2), length(code)), lambda size: left(code, size))
    combined = when(get_major_group(code).isin(*COMBINED_PARTS), COMBINED_CODE)
    top_levels = array_compact(array(lit(OVERALL_CODE), combined))
    has_no_prefixes = code.isin(OVERALL_CODE, COMBINED_CODE)
    return when(has_no_prefixes, top_levels).otherwise(
        array_union(top_levels, prefixes)
    )
