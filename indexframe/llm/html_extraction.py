"""Main text extraction from web pages using per-host wrapper induction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from indexframe.llm.frames import stage
from indexframe.llm.page_layouts import align_cohort, parse_pages, read_pages
from indexframe.llm.wrappers import CONSTANT_SHARE, MIN_PAGES

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

_PARSED_PAGE_SCHEMA = """layout string, outline string,
    runs array<struct<place: int, digest: bigint, chars: bigint>>, tree binary"""
_ALIGNED_LAYOUT_SCHEMA = """host string, cohorts bigint, layout string, paths array<array<int>>,
    merged string, outline string"""


def extract_main_text(
    pages_df: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    cohort_pages: int = 48,
    cohort_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each page's id, URL and main ``text``, with blocks separated by blank lines.

    Each page is parsed once. A host's distinct layouts are aligned in cohorts of about
    ``cohort_pages`` (fewer if they would exceed ``cohort_bytes``), and the results are merged
    recursively into one wrapper per host. Slot statistics are aggregated over all of a host's
    pages, so even the largest host is distributed across the cluster and the templates of rare
    layouts are still detected. Constant nodes are boilerplate. Varying nodes are content if they
    are in the region holding most of the host's text, unless their markup identifies them as a
    menu, advert, comment or similar.

    A host with a single page is classified by markup alone, and pages without a host are treated as
    one site. Null or empty HTML yields an empty string. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    input_df = pages_df.select(
        col(id_col).alias("id"), col(url_col).alias("url"), col(html_col).alias("html")
    ).withColumn("host", extract_host(col("url")))
    schema = StructType(
        [*input_df.drop("html").schema, *StructType.fromDDL(_PARSED_PAGE_SCHEMA)]
    )
    parsed_df = stage(input_df.mapInArrow(parse_pages, schema))
    outlines_df = stage(parsed_df.select("host", "layout", "outline").distinct())
    layouts_df = _align_layouts(outlines_df, cohort_pages, cohort_bytes)
    wrappers_df = (
        layouts_df.select(
            "host", "layout", posexplode(_get_slot_ids()).alias("place", "slot")
        )
        .join(stage(_compute_slot_counts(parsed_df, layouts_df)), ["host", "slot"])
        .groupBy("layout")
        .agg(sort_array(collect_list(struct("place", "counts"))).alias("places"))
        .join(outlines_df, "layout")
        .select("layout", "outline", to_json("places.counts").alias("counts"))
    )
    return (
        parsed_df.select("id", "url", "layout", "tree")
        .join(stage(wrappers_df), "layout")
        .mapInArrow(
            read_pages, input_df.select("id", "url").schema.add("text", StringType())
        )
        .toDF(id_col, url_col, "text")
    )


def extract_host(url: Column) -> Column:
    """Return the lower-case host of a URL, or an empty string if it has none."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))


def _get_slot_ids() -> Column:
    return transform("paths", lambda path: element_at(path, -1))


def _align_layouts(
    outlines_df: DataFrame, cohort_pages: int, cohort_bytes: int
) -> DataFrame:
    """Map the positions in each ``layout`` to ``paths`` in the merged wrapper of its ``host``."""
    required_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("outline")) / cohort_bytes
    )
    # Each pass at least halves the number of outlines per host, regardless of their size.
    num_cohorts = ceil(least(required_cohorts, count("*") / 2)).alias("cohorts")
    large_hosts_df = stage(
        outlines_df.groupBy("host").agg(num_cohorts).filter("cohorts > 1")
    )
    aligned_df = stage(
        outlines_df.join(large_hosts_df, "host", "left")
        .groupBy("host", pmod(xxhash64("layout"), coalesce("cohorts", lit(1))))
        .applyInArrow(align_cohort, _ALIGNED_LAYOUT_SCHEMA)
    )
    if large_hosts_df.isEmpty():
        return aligned_df.select("host", "layout", "paths")
    merged_df = aligned_df.filter("cohorts > 1 AND outline IS NOT NULL")
    merged_df = stage(
        merged_df.selectExpr("host", "merged AS layout", "outline").distinct()
    )
    parent_layouts_df = _align_layouts(merged_df, cohort_pages, cohort_bytes)
    resolved_paths = transform(_get_slot_ids(), lambda slot: col("above")[slot])
    paths = when(col("above").isNull(), col("paths")).otherwise(resolved_paths)
    return stage(
        aligned_df.join(
            parent_layouts_df.selectExpr("layout AS merged", "paths AS above"),
            "merged",
            "left",
        )
        .withColumn("paths", paths)
        .select("host", "layout", "paths")
    )


def _deduplicate_pages(parsed_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Deduplicate each host's pages by slot contents, returning their ``layout`` and ``runs``."""

    def assign_slot(run: Column) -> Column:
        slot = element_at(col("paths")[run["place"]], -1).alias("slot")
        return struct(slot, run["digest"].alias("digest"), run["chars"].alias("chars"))

    return (
        parsed_df.select("layout", "runs")
        .join(layouts_df, "layout")
        .withColumn("runs", sort_array(transform("runs", assign_slot)))
        .groupBy("host", xxhash64("runs.slot", "runs.digest"))
        .agg(F.min(struct("layout", "runs")).alias("page"))
        .select("host", "page.*")
    )


def _compute_slot_counts(parsed_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Aggregate ``counts`` for each ``slot`` over all pages of its ``host``.

    The first entry holds the slot's number of pages, distinct texts and varying characters. The
    rest hold the digest and page count of each constant text. Their number is roughly bounded by
    the number of texts a single page has in the slot.
    """
    distinct_pages_df = stage(_deduplicate_pages(parsed_df, layouts_df))
    slots_df = stage(
        layouts_df.join(distinct_pages_df.groupBy("layout").count(), "layout", "left")
        .select("host", explode("paths").alias("path"), "count")
        .groupBy("host", "path")
        .agg(F.sum("count").alias("pages"))
        .withColumn("slot", element_at("path", -1))
    )
    # The join key differs from the next grouping key so a skewed slot can be split across tasks.
    join_key = struct("host", "slot").alias("key")
    is_constant = col("n") >= greatest(lit(MIN_PAGES), CONSTANT_SHARE * col("pages"))
    slot_stats_df = stage(
        distinct_pages_df.select("host", inline("runs"))
        .groupBy("host", "slot", "digest")
        .agg(count("*").alias("n"), F.sum("chars").alias("chars"))
        .select(join_key, "digest", "n", "chars")
        .join(slots_df.select(join_key, "host", "slot", "pages"), "key")
        .groupBy("host", "slot")
        .agg(
            count("*").alias("n_texts"),
            F.sum(when(~is_constant, col("chars"))).alias("chars"),
            collect_list(when(is_constant, array("digest", "n"))).alias("constants"),
        )
        .join(slots_df, ["host", "slot"], "right")
    )
    varying_chars_df = (
        slot_stats_df.select("host", explode("path").alias("slot"), "chars")
        .groupBy("host", "slot")
        .agg(F.sum("chars").alias("varying_chars"))
    )
    totals = array(
        *(zeroifnull(name) for name in ("pages", "n_texts", "varying_chars"))
    )
    counts = concat(array(totals), coalesce("constants", array()))
    return slot_stats_df.join(varying_chars_df, ["host", "slot"]).select(
        "host", "slot", counts.alias("counts")
    )
