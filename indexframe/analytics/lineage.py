"""Lineage tracking for goods across code and name changes."""

from pyspark.sql import DataFrame

from indexframe.conventions import CODE, NAME
from indexframe.operators.components import connected_components
from indexframe.operators.namesakes import link_same_name_codes
from indexframe.operators.series import RELEASE_ORDER, keep_max_per_key, filter_by_sheet
from indexframe.storage import stage


def series_lineage(readings: DataFrame, block_size: int = 1024) -> DataFrame:
    """Map all codes for the same good to a canonical ``lineage_code``, the smallest among them.

    Two codes in an area are linked if they have had the same name and never appear in the same
    release, since co-occurring codes are different goods. Each lineage is a connected component
    of these links. A task compares two blocks of at most ``block_size`` codes each.
    """
    listings = stage(
        filter_by_sheet(readings, "divisions")
        .selectExpr("area_id", f"{CODE} AS code", f"{NAME} AS name", "workbook_id")
        .distinct()
    )
    edges = link_same_name_codes(listings, block_size)
    components = connected_components(
        edges.selectExpr("area_id AS graph", "code AS node", "other")
    )
    lineages = components.withColumnsRenamed({"graph": "area_id", "node": "code"})
    return (
        listings.select("area_id", "code")
        .distinct()
        .join(lineages, ["area_id", "code"], "left")
        .selectExpr(
            "area_id",
            f"code AS {CODE}",
            "coalesce(component, code) AS lineage_code",
            "coalesce(component_size, 1) AS code_count",
        )
    )


def build_lineage_history(readings: DataFrame, lineages: DataFrame) -> DataFrame:
    """Merge the readings of each recoded good into one series keyed by ``lineage_code``.

    ``lineages`` is the output of ``series_lineage``. If multiple codes cover the same month,
    the latest reading is kept. Goods whose code never changed are excluded.
    """
    recoded = stage(lineages.filter("code_count > 1"))
    return keep_max_per_key(
        filter_by_sheet(readings, "divisions").join(recoded, ["area_id", CODE]),
        ["area_id", "lineage_code", "date_month"],
        RELEASE_ORDER,
        [CODE, NAME, "cpi_index", "pct_change"],
    )
