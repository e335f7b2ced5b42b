"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

from unittest.mock import patch

import pytest

from indexframe.operators import large_groups
from indexframe.plans.catalogue import get_all_queries
from indexframe.plans.statements import list_sql_queries, load_statement
from tests.helpers import assert_same_rows, run_sql, settings

QUERIES = get_all_queries()

# Results must not depend on the session time zone or on automatic broadcast joins.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


def assert_query_matches_expected(spark, data_dir, name):
    expected = run_sql(data_dir, load_statement(name))
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert expected.num_rows
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql(spark, archive, name):
    assert_query_matches_expected(spark, archive, name)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_edge_cases_with_non_default_conf(
    spark, hostile_archive, name
):
    with settings(spark, NON_DEFAULT_SPARK_CONF):
        assert_query_matches_expected(spark, hostile_archive, name)


@pytest.mark.parametrize(
    "name", ["area_ranking", "load_groups_sheet", "ranked_columns", "release_diff"]
)
def test_query_matches_sql_when_groups_are_split_across_tasks(
    spark, hostile_archive, name
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), patch.object(
        large_groups, "_fits_tasks", return_value=False
    ):
        assert_query_matches_expected(spark, hostile_archive, name)
