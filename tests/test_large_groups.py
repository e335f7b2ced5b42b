"""Test that skew-handling paths match the standard ones, using low thresholds to trigger them."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lag, row_number

from indexframe.analytics.lineage import series_lineage
from indexframe.analytics.revisions import revision_history
from indexframe.operators.components import connected_components
from indexframe.operators.large_groups import (
    with_group_totals,
    with_neighbour,
    with_position,
    with_ranks,
)
from indexframe.operators.neighbours import find_nearest_neighbours
from indexframe.plans.statements import load_statement
from indexframe.sources.tables import read_readings
from tests.helpers import (
    assert_same_rows,
    make_df,
    reading,
    rows,
    run_sql,
    settings,
    write_archive,
)


@pytest.fixture
def numbers(spark):
    tied_expr = "nullif(id * id % 37, 1) AS tied"
    return spark.range(600).selectExpr("id", "least(id % 5, 2) AS team", tied_expr)


@pytest.mark.parametrize("max_task_rows", [100, 600])
@pytest.mark.parametrize("descending", [False, True])
def test_split_windows_match_native_windows(spark, numbers, descending, max_task_rows):
    order = desc if descending else asc
    window = Window.partitionBy("team")
    limit = {"max_task_rows": max_task_rows}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_ranks(
            numbers, ["team"], "tied", ["id"], descending=descending, **limit
        )
        numbered_df = with_position(numbers, ["team"], [order("tied"), "id"], **limit)
        lag_df = with_neighbour(
            numbers, ["team"], "id", "neighbour", following=descending, **limit
        )

    rank = F.rank().over(window.orderBy(order("tied")))
    expected_df = numbers.select(
        "id",
        row_number().over(window.orderBy(order("tied"), "id")),
        rank,
        rank + count("*").over(Window.partitionBy("team", "tied")) - 1,
        count("*").over(window),
    )
    assert rows(
        ranked_df, "id", "position", "first_tied", "last_tied", "group_size"
    ) == rows(expected_df)
    assert rows(numbered_df, "id", "position") == rows(ranked_df, "id", "position")
    expected_lag_df = numbers.select("id", lag("id").over(window.orderBy(order("id"))))
    assert rows(lag_df, "id", "neighbour") == rows(expected_lag_df)


def test_salted_totals_match_window_sum(numbers):
    salted_df = with_group_totals(numbers, ["team"], "id", total=(F.sum("tied"), F.sum))
    expected_df = numbers.select("id", F.sum("tied").over(Window.partitionBy("team")))
    assert rows(salted_df, "id", "total") == rows(expected_df)


def test_revision_history_for_skewed_areas_matches_sql(spark, archive):
    history_df = revision_history(read_readings(spark, archive), busy_rows=5)
    assert_same_rows(history_df, run_sql(archive, load_statement("revision_history")))


def test_distributed_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(1).sample([f"c{i:02d}" for i in range(40)], 40)
    edges = [
        *((1, *edge) for edge in zip(chain, chain[1:])),
        *((1, "z", f"s{i}") for i in range(9)),
        *[(2, "c05", "c07"), (2, "c07", "c05"), (2, "c09", "c09")],
    ]
    edges_df = make_df(spark, "graph bigint, node string, other string", edges)
    assert rows(connected_components(edges_df, max_task_edges=5)) == rows(
        [
            *((1, node, "c00", 40) for node in chain),
            *((1, node, "s0", 10) for node in ["z", *(f"s{i}" for i in range(9))]),
            *((2, node, "c05", 2) for node in ("c05", "c07")),
        ]
    )


@pytest.mark.parametrize("block_size", [3, 1024])
def test_lineage_for_common_names_matches_all_pairs_sql(spark, tmp_path, block_size):
    rng = random.Random(2)
    readings = [
        reading(
            f"{code:03d}",
            sheet_kind="divisions",
            area_id=area,
            release=release,
            name=name,
        )
        for area in range(60)
        for code in range(rng.randrange(2, 16))
        for release in rng.sample(
            range(area * 10, area * 10 + 6), rng.choice([2, 3, 4, 4, 5])
        )
        for name in [rng.choice(["Assorted", "Assorted", "Other", None])]
    ]
    archive = write_archive(tmp_path, index_readings=readings)
    expected = run_sql(archive, load_statement("series_lineage"))
    assert len(set(expected["code_count"].to_pylist())) > 4
    assert_same_rows(
        series_lineage(read_readings(spark, archive), block_size), expected
    )


@pytest.mark.parametrize(("reach", "least_recall"), [(1.0, 1.0), (0.5, 0.97)])
def test_nearest_neighbours_across_cells_match_brute_force(spark, reach, least_recall):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2400, 12)) * rng.choice([0.3, 1, 10], size=(2400, 1))
    points[:800] = 0
    df = make_df(spark, "id bigint, vector array<double>", enumerate(points.tolist()))
    actual = np.array(rows(find_nearest_neighbours(df, 5, reach)))

    exact_distances = np.array(
        [np.linalg.norm(points - point, axis=1) for point in points]
    )
    np.fill_diagonal(exact_distances, np.inf)
    ids, ranks, neighbours = actual[:, :3].T.astype(int)
    assert ranks.tolist() == [1, 2, 3, 4, 5] * len(points)
    assert len(set(zip(ids, neighbours))) == len(actual)
    assert sorted(actual[:, [0, 3, 2]].tolist()) == actual[:, [0, 3, 2]].tolist()
    assert actual[:, 3] == pytest.approx(exact_distances[ids, neighbours])
    assert (
        np.mean(actual[:, 3] <= np.sort(exact_distances)[ids, 4] + 1e-12)
        >= least_recall
    )


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_neighbours_returns_all_pairs_for_small_input(spark, size):
    df = make_df(
        spark, "id bigint, vector array<double>", [(n, [n // 2]) for n in range(size)]
    )
    pairs = [(i, j) for i in range(size) for j in range(size) if i != j]
    assert rows(find_nearest_neighbours(df, 5), "id", "neighbour_id") == pairs
