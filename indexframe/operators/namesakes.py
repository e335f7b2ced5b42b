"""Link codes that have had the same name but never co-occur in a release.

Enumerating all such pairs would be quadratic in the number of codes sharing a name. This module
emits only enough links to produce the same connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from indexframe.operators.components import flood_fill
from indexframe.operators.large_groups import with_group_totals
from indexframe.storage import stage

_CODE_KEY = ["area_id", "code"]
_NAME_KEY = ["area_id", "name"]
_MEMBER_KEY = [*_NAME_KEY, "code"]
_LINKS_SCHEMA = "area_id bigint, name string, code string, other string"


def link_same_name_codes(listings: DataFrame, block_size: int) -> DataFrame:
    """Return links ``area_id, name, code, other`` for ``area_id, code, name, workbook_id`` rows.

    Codes sharing a name are compared in a single task if there are at most ``block_size`` of them,
    and across tasks otherwise. ``listings`` is scanned several times, so it should be staged.
    """
    code_releases = listings.drop("name")
    named_codes = listings.filter("name IS NOT NULL").select(*_MEMBER_KEY).distinct()
    listing_counts = named_codes.join(
        code_releases.groupBy(*_CODE_KEY).agg(count("*").alias("listings")), _CODE_KEY
    )
    members = stage(_filter_shared_names(listing_counts))

    non_skewed = members.filter(col("namesakes") <= block_size)
    skewed = members.filter(col("namesakes") > block_size)
    links = _link_block_pairs(
        non_skewed.withColumns({"block": lit(0), "probe_block": lit(0)}), code_releases
    )
    if skewed.isEmpty():
        return links
    return links.unionByName(_link_skewed_names(skewed, code_releases, block_size))


def _filter_shared_names(named_codes: DataFrame) -> DataFrame:
    """Keep codes sharing a name; add their count (``namesakes``) and most listed (``veteran``)."""
    aggregations = {
        "namesakes": (count("*"), F.sum),
        "veteran": (F.max(struct("listings", "code")), F.max),
    }
    counted = with_group_totals(
        named_codes.select(*_MEMBER_KEY, "listings"), _NAME_KEY, "code", **aggregations
    )
    return counted.filter("namesakes > 1")


def _get_code_releases(members: DataFrame, code_releases: DataFrame) -> DataFrame:
    """Return the releases that list each code of a name.

    For the most listed code (``veteran``), only releases that also list another code of that name
    matter. Filtering to those avoids a join explosion for a code with many names and releases.
    """
    other_releases = members.filter("code <> veteran.code").join(
        code_releases, _CODE_KEY
    )
    top_code_releases = (
        other_releases.select(*_NAME_KEY, "veteran.code", "workbook_id")
        .distinct()
        .join(code_releases, [*_CODE_KEY, "workbook_id"], "semi")
    )
    return top_code_releases.unionByName(
        other_releases.select(top_code_releases.columns)
    )


def _link_skewed_names(
    members: DataFrame, code_releases: DataFrame, block_size: int
) -> DataFrame:
    """Link codes whose name is shared by a very large number of codes.

    Codes with identical release sets have the same links, so only the smallest is compared, as
    their representative. The others are linked to it if it has any link. Release sets are compared
    by a 128-bit fingerprint.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "workbook_id")) for seed in range(2))
    fingerprints = (
        code_releases.distinct()
        .groupBy(*_CODE_KEY)
        .agg(array(*hashes).alias("releases"))
    )
    fingerprinted = members.join(fingerprints, _CODE_KEY)
    equivalent_codes = stage(
        with_group_totals(
            fingerprinted,
            [*_NAME_KEY, "releases"],
            "code",
            other=(F.min("code"), F.min),
        )
    )
    representatives = stage(
        _filter_shared_names(equivalent_codes.filter("code = other"))
    )
    links = stage(_link_via_hub(representatives, code_releases, block_size))
    linked_codes = links.selectExpr(
        *_NAME_KEY, "explode(array(code, other)) AS other"
    ).distinct()
    return links.unionByName(
        equivalent_codes.join(linked_codes, linked_codes.columns, "semi").select(
            links.columns
        )
    )


def _link_via_hub(
    members: DataFrame, code_releases: DataFrame, block_size: int
) -> DataFrame:
    """Link most codes of a name to a hub code, and compare only the rest pairwise.

    The hub is the code that co-occurs least with other codes of the same name. Codes that never
    co-occur with the hub link directly to it. Only those that do must still be compared with all
    codes of the name.
    """
    occurrences = stage(_get_code_releases(members, code_releases).distinct())
    release_key = [*_NAME_KEY, "workbook_id"]
    hubs = stage(
        with_group_totals(occurrences, release_key, "code", crowd=(count("*"), F.sum))
        .groupBy(*_MEMBER_KEY)
        .agg(F.sum("crowd").alias("crowd"))
        .groupBy(*_NAME_KEY)
        .agg(expr("min((crowd, code)).code AS code"))
    )
    hub_releases = occurrences.join(hubs, _MEMBER_KEY, "semi")
    cooccurring = (
        occurrences.join(hub_releases, release_key, "semi")
        .select(*_MEMBER_KEY)
        .distinct()
    )
    cooccurring = with_group_totals(
        stage(cooccurring), _NAME_KEY, "code", rivals=(count("*"), F.sum)
    )
    block_assignments = stage(
        members.join(cooccurring, _MEMBER_KEY, "left").selectExpr(
            *_MEMBER_KEY,
            "veteran",
            f"pmod(xxhash64(code), ceil(namesakes / {block_size})) AS block",
            f"pmod(xxhash64(code), ceil(rivals / {block_size})) AS probe_block",
        )
    )
    hub_links = (
        block_assignments.filter("probe_block IS NULL")
        .join(hubs.withColumnRenamed("code", "other"), _NAME_KEY)
        .select(*_MEMBER_KEY, "other")
    )
    return hub_links.unionByName(_link_block_pairs(block_assignments, code_releases))


def _link_block_pairs(members: DataFrame, code_releases: DataFrame) -> DataFrame:
    """Compare each ``probe_block`` with each ``block`` of the same name, one pair (tile) per task.

    Each task receives one row with all codes in the two blocks (built from the null-workbook rows)
    and one row per distinct combination of those codes that co-occurs in a release.
    """
    occurrences = (
        members.join(_get_code_releases(members, code_releases), _MEMBER_KEY)
        .unionByName(members, allowMissingColumns=True)
        .withColumn("release", struct("workbook_id"))
    )
    join_key = [*_NAME_KEY, "release"]
    codes = occurrences.groupBy(*join_key, "block").agg(
        sort_array(collect_set("code")).alias("codes")
    )
    probes = (
        occurrences.filter("probe_block IS NOT NULL")
        .groupBy(*join_key, "probe_block")
        .agg(sort_array(collect_set("code")).alias("probes"))
    )
    tile_key = [*_NAME_KEY, "probe_block", "block"]
    return (
        probes.join(codes, join_key)
        .select(
            *tile_key,
            "probes",
            "codes",
            isnull("release.workbook_id").alias("is_whole_block"),
        )
        .distinct()
        .groupBy(*tile_key)
        .applyInArrow(_build_spanning_links, _LINKS_SCHEMA)
        .filter("code <> other")
    )


def _build_spanning_links(tile: pa.Table) -> pa.Table:
    """Link each code in the tile to the root of its connected component."""
    rows = sorted(tile.to_pylist(), key=lambda row: not row["is_whole_block"])
    codes = sorted({*rows[0]["probes"], *rows[0]["codes"]})
    code_to_idx = {code: idx for idx, code in enumerate(codes)}
    adjacency = np.zeros((len(codes), len(codes)), dtype=bool)
    for row in rows:
        probe_indices, code_indices = (
            [code_to_idx[code] for code in row[side]] for side in ("probes", "codes")
        )
        adjacency[np.ix_(probe_indices, code_indices)] = row["is_whole_block"]
    adjacency |= adjacency.T
    roots = flood_fill(len(codes), lambda node, candidates: adjacency[node, candidates])
    return pa.table(
        {
            **{column: pa.repeat(tile[column][0], len(codes)) for column in _NAME_KEY},
            "code": codes,
            "other": [codes[root] for root in roots],
        }
    )
