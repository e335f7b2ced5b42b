"""Check physical plans for scalability issues that results on small tables would not reveal."""

import re
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql.functions import row_number, udf

from indexframe.analytics.revisions import revision_history
from indexframe.jobs.archive import export_archive
from indexframe.operators import large_groups
from indexframe.operators.components import connected_components
from indexframe.operators.intake import inspect_workbooks, workbook_readings
from indexframe.operators.long_tables import long_divisions
from indexframe.operators.series import deduplicate_readings
from indexframe.plans.catalogue import get_all_queries
from indexframe.sources.tables import read_table
from tests.helpers import make_readings_df, rows, make_series, settings, write_archive

QUERIES = get_all_queries()
UNSCALABLE_PLAN_PATTERNS = {
    "all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a window without partitions": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
    "Python row by row": r"BatchEvalPython",
}


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plan_of(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(
            QUERIES[name](spark, str(data_root / "sf0.01"))
        )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_plan_issues(plan):
    return [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ]


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet or CSV write, including intermediate ones."""
    plans = []

    def wrap_write(write):
        def record_and_write(writer, *args, **options):
            plans.append(get_physical_plan(writer._df))
            write(writer, *args, **options)

        return record_and_write

    with ExitStack() as stack:
        for name in ("parquet", "csv"):
            write = getattr(DataFrameWriter, name)
            stack.enter_context(patch.object(DataFrameWriter, name, wrap_write(write)))
        yield plans


def test_detects_unscalable_plan_patterns(spark):
    pairs_df = spark.range(3).join(spark.range(3).toDF("other"))
    str_udf = udf(str, useArrow=False)
    numbered_df = pairs_df.select(
        row_number().over(Window.orderBy("id")), str_udf("other")
    )
    assert find_plan_issues(get_physical_plan(numbered_df)) == list(
        UNSCALABLE_PLAN_PATTERNS
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_archive_has_scalable_plan_and_no_rows(
    spark, empty_archive, name
):
    with written_plans() as plans:
        result_df = QUERIES[name](spark, empty_archive)
    assert find_plan_issues("\n".join([*plans, get_physical_plan(result_df)])) == []
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "area_ranking",
        "load_groups_sheet",
        "ranked_columns",
        "release_diff",
        "series_lineage",
    ],
)
def test_large_group_plans_are_scalable(spark, hostile_archive, name):
    with written_plans() as plans, patch.object(
        large_groups, "_fits_tasks", return_value=False
    ):
        result_df = QUERIES[name](spark, hostile_archive)
    assert (
        plans
        and find_plan_issues("\n".join([*plans, get_physical_plan(result_df)])) == []
    )


def test_skewed_revision_history_and_large_graph_plans_are_scalable(
    spark, hostile_archive
):
    chain_df = spark.range(9).selectExpr(
        "0L AS graph", "string(id) node", "string(id + 1) other"
    )
    readings_df = read_table(spark, hostile_archive, "index_readings")
    with written_plans() as plans:
        history_df = revision_history(readings_df, busy_rows=1)
        components_df = connected_components(chain_df, max_task_edges=1)
    assert (
        find_plan_issues(
            "\n".join(
                [
                    *plans,
                    get_physical_plan(history_df),
                    get_physical_plan(components_df),
                ]
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("hierarchy_level", "StringStartsWith(code_good_service,01)", "released_at"),
        ("latest_snapshot", "EqualTo(sheet_kind,groups)", "workbook_id"),
        ("overshadowing_groups", "In(code_good_service", "name_good_service"),
        ("load_groups_sheet", "EqualTo(row_idx,5)", "area_id"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    scans = re.findall("PushedFilters: .*", plan_of(name))
    assert any(pushed in scan for scan in scans)
    assert not any(unread in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["hierarchy_level", "inflation_rates", "pct_change_check", "coerce_numeric"]
)
def test_partial_deduplication_runs_before_first_shuffle(plan_of, name):
    first_stage = plan_of(name).rpartition("Exchange hashpartitioning")[2]
    assert re.search("Aggregate|WindowGroupLimit .* Partial", first_stage)


def test_export_archive_shuffles_and_sorts_once(spark, tmp_path):
    readings = make_series([100.0, 101.0, 102.0])
    with written_plans() as plans:
        exported_df = export_archive(
            make_readings_df(spark, readings * 3), str(tmp_path)
        )
    (plan,) = plans
    assert re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]
    assert plan.count("- Sort [") == 1
    assert rows(exported_df, "reading_id") == [(row["reading_id"],) for row in readings]


def test_heavily_duplicated_readings_are_deduplicated_before_sort(spark):
    late = make_series([100.0, 101.0], release=2)
    early = make_series([100.0, 101.0], release=1)
    readings_df = make_readings_df(spark, late * 2 + early + early[:1] * 500)
    sorted_df = deduplicate_readings(
        readings_df, "workbook_id", order=["workbook_id"], max_task_rows=200
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(sorted_df).rpartition("Exchange")[2],
    )
    assert sorted_df.collect() == [
        (row["reading_id"], row["workbook_id"]) for row in early + late
    ]


def test_lookup_is_broadcast_only_below_threshold(spark, plan_of):
    assert "BroadcastHashJoin" in plan_of("current_food_table")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in plan_of("current_food_table")


@pytest.mark.parametrize("load", [workbook_readings, long_divisions])
def test_workbooks_are_decoded_once_and_unpivoted_without_a_shuffle(
    spark, empty_archive, load
):
    workbooks_df = read_table(spark, empty_archive, "workbook_files")
    plan = get_physical_plan(load(inspect_workbooks(workbooks_df)))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan
