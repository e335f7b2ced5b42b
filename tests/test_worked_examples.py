"""Query tests on small synthetic archives with hand-computed results, covering ties, gaps and nulls."""

from datetime import datetime

import pytest

from indexframe.conventions import CODE, GROUP_CODES, GROUPS_SHEET
from indexframe.plans.catalogue import get_all_queries
from tests.helpers import (
    assert_same_rows,
    month,
    reading,
    rows,
    make_series,
    write_archive,
)
from tests.workbook_builder import (
    FOOD_LABELS,
    GROUP_LABELS,
    make_workbook_file_row,
    build_workbook,
)

DIVISIONS = {"sheet_kind": "divisions"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on an archive of the given rows, and return the named columns."""

    def run_query(query_name, columns, readings=(), **tables):
        lookups = {"group_labels": GROUP_LABELS, "food_labels": FOOD_LABELS}
        archive = write_archive(
            tmp_path, index_readings=[*readings] * 2, **lookups, **tables
        )
        return rows(get_all_queries()[query_name](spark, archive), *columns.split())

    return run_query


def get_release_timestamp(release_number):
    return reading(release=release_number)["released_at"]


def test_ranks_columns_by_latest_index_with_ties_by_code_and_nulls_last(run):
    readings = [
        reading("07", 1, 5.0, name="Fares "),
        reading("01", 1, 5.0, name="Food"),
        reading("03", 1, None),
        reading("04", 0, 99.0),
        reading("02", 1, 99.0),
    ]
    assert run(
        "ranked_columns", f"report_kind column_position column_label {CODE}", readings
    ) == [
        ("foods", 1, "All food and drink", None),
        ("foods", 2, "Other food products", None),
        ("groups", 1, "All items", None),
        ("groups", 2, "Food, drink etc.", "01"),
        ("groups", 3, 'Getting "around"', "07"),
        ("groups", 4, None, "03"),
        ("groups", 5, "Miscellaneous", None),
    ]


def test_pivot_preserves_nulls_and_reports_rejected_release(spark, tmp_path):
    readings = [
        *make_series([1.0, None], "01"),
        reading("12+13", 1, 3.0),
        reading("01", release=2),
    ]
    readings += [reading("Note", release=2), reading("Note", release=2)]
    archive = write_archive(tmp_path / "in", index_readings=readings * 2)
    pivoted_df = get_all_queries()["pivot_series"](spark, archive, str(tmp_path))
    assert rows(pivoted_df, "workbook_id", "date_label", "index_01", "index_12_13") == [
        (1, "February 2022", None, 3),
        (1, "January 2022", 1, None),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))
    assert rows(rejected_df, "workbook_id", "repeated_code", "date_month") == [
        (2, "Note", month(0))
    ]


def test_code_tree_links_to_nearest_existing_ancestor(run):
    readings = map(
        reading, ["0999", "09", "09991", "07", "0721", "12", "12+13", "Note"]
    )
    assert run(
        "code_tree", f"{CODE} parent_code depth child_count descendant_count", readings
    ) == [
        ("07", "0999", 1, 1, 1),
        ("0721", "07", 2, 0, 0),
        ("09", "0999", 1, 1, 1),
        ("0999", None, 0, 3, 6),
        ("09991", "09", 2, 0, 0),
        ("12", "12+13", 2, 0, 0),
        ("12+13", "0999", 1, 1, 1),
    ]


REVISED_READINGS = [
    *(
        reading(index=index, release=n)
        for n, index in enumerate([1.0, 1.0, None, 9.0], start=1)
    ),
    reading(index=4.0, release=4),
    *(reading(at=1, index=2.0, release=n) for n in (3, 4)),
]


def test_revision_history_versions_each_change_and_breaks_ties_by_later_reading(run):
    actual = run(
        "revision_history",
        "date_month version_no cpi_index valid_from valid_to",
        REVISED_READINGS,
    )
    assert actual == [
        (month(0), 1, 1, get_release_timestamp(1), get_release_timestamp(3)),
        (month(0), 2, None, get_release_timestamp(3), get_release_timestamp(4)),
        (month(0), 3, 4, get_release_timestamp(4), None),
        (month(1), 1, 2, get_release_timestamp(3), None),
    ]


def test_mean_revision_includes_unrevised_months(run):
    columns = "months_compared months_revised mean_revision max_abs_revision"
    assert run("revision_summary", columns, REVISED_READINGS) == [(2, 1, 1.5, 3)]


def test_release_diff_compares_consecutive_releases(run):
    readings = [
        *REVISED_READINGS,
        reading("03", release=2),
        reading("03", release=3, name="Boots"),
    ]
    columns = "workbook_id series_added series_dropped series_renamed months_added values_revised"
    expected = [(2, 1, 0, 0, 0, 0), (3, 0, 0, 1, 1, 1), (4, 0, 1, 0, 0, 1)]
    assert run("release_diff", columns, readings) == expected


def test_readings_as_of_excludes_releases_not_yet_loaded(run):
    readings = [
        *REVISED_READINGS[:3],
        reading(index=7.0, release=5, loaded_at=datetime(2025, 10, 1)),
    ]
    assert run("readings_as_of", "cpi_index released_at", readings) == [
        (None, get_release_timestamp(3))
    ]


def test_publication_lag_counts_days_from_month_end(run):
    late_load_time = datetime(2025, 2, 1, 23)
    readings = [
        reading(at=35, index=None),
        reading(at=35, release=9, loaded_at=late_load_time),
    ]
    columns = "release_lag_days load_lag_days workbook_count"
    assert run("publication_lag", columns, readings) == [(10, 32, 1)]


def test_inflation_rates_are_null_when_comparison_month_is_missing(run):
    readings = make_series([100.0, 110.0, None, 121.0, *[...] * 7, 125.0, 150.0])
    expected = [
        (100, None, None, None),
        (110, 10, None, None),
        (121, None, None, None),
        (125, None, None, None),
        (150, 20, 50, 20),
    ]
    assert_same_rows(
        run("inflation_rates", "cpi_index mom_pct yoy_pct ytd_pct", readings), expected
    )


def test_rebasing_requires_complete_base_year(run):
    levels = [*[...] * 23, 50.0, *[200.0] * 11]
    readings = make_series([*levels, 200.0], "01") + make_series([*levels, 0.0], "03")
    actual = set(run("rebase_index", f"{CODE} rebased_index", readings))
    assert actual == {("01", 25), ("01", 100), ("03", None)}


def test_only_complete_periods_are_compared(run):
    readings = make_series([1.0, 2.0, 3.0, 6.0, *[...] * 8, 3.0, 3.0, 3.0])
    assert run(
        "period_averages", "period_label month_count mean_index year_ratio", readings
    ) == [
        ("2022", 4, 3, None),
        ("2022-Q1", 3, 2, None),
        ("2022-Q2", 1, 6, None),
        ("2023", 3, 3, None),
        ("2023-Q1", 3, 3, 1.5),
    ]


def test_gaps_reduce_rolling_window_month_count(run):
    readings = [
        reading("01", 0, 1.0, 1.0),
        reading("01", 11, 3.0, 3.0),
        reading("01", 12, 5.0),
    ]
    actual = run(
        "rolling_statistics", "max_index month_count mean_index volatility", readings
    )
    assert_same_rows(actual, [(1, 1, 1, None), (3, 2, 2, 2**0.5), (5, 2, 4, None)])


SERIES_WITH_GAPS = make_series([None, 10.0, ..., -1.0, 40.0, None])


def test_fills_only_interior_gaps(run):
    actual = run(
        "fill_missing_months",
        "interpolated_index carried_index is_filled",
        SERIES_WITH_GAPS,
    )
    assert_same_rows(
        actual, [(10, 10, False), (20, 10, True), (30, 10, True), (40, 40, False)]
    )


def test_series_gaps_distinguish_missing_from_invalid_months(run):
    actual = run(
        "series_gaps", "gap_start gap_end month_count unlisted_months", SERIES_WITH_GAPS
    )
    assert actual == [(month(2), month(3), 2, 1)]


PEAK_TROUGH_SERIES = make_series([400.0, None, 200.0, 100.0, 400.0, 300.0])


def test_tied_peaks_resolve_to_earliest_month(run):
    actual = run(
        "peak_and_retreat", "peak_month share_of_peak worst_share", PEAK_TROUGH_SERIES
    )
    assert actual == [(month(0), 0.75, 0.25)]


def test_only_valid_index_ends_doubled_price_episode(run):
    actual = run(
        "doubled_price_episodes",
        "episode_start episode_end month_count ended_in",
        PEAK_TROUGH_SERIES,
    )
    assert actual == [(month(0), month(2), 2, month(3)), (month(4), month(5), 2, None)]


def test_gap_ends_unchanged_price_spell(run):
    readings = make_series([*[7.0] * 5, ..., *[7.0] * 6, None])
    actual = run(
        "unchanged_price_spells", "spell_start month_count is_ongoing", readings
    )
    assert actual == [(month(6), 6, True)]


PRICE_CHANGE_READINGS = [
    reading(f"01{number:02d}", change=change, **DIVISIONS)
    for number, change in enumerate(
        [90.0, 2.0, 2.0, 2.0, 1.0, 0.0, 0.0, 0.0, 1.0, -4.0, None]
    )
]


def test_top_movers_break_ties_by_code(run):
    actual = run("top_movers", f"direction mover_rank {CODE}", PRICE_CHANGE_READINGS)
    assert actual == [
        ("down", 1, "0109"),
        ("up", 1, "0100"),
        ("up", 2, "0101"),
        ("up", 3, "0102"),
    ]


def test_inflation_breadth_mean_trims_ten_percent_from_each_tail(run):
    columns = "class_count rising_count falling_count median_change trimmed_mean_change"
    assert run("inflation_breadth", columns, PRICE_CHANGE_READINGS) == [
        (10, 6, 1, 1, 1)
    ]


def test_compares_food_to_overall_index_for_same_month(run):
    readings = make_series([100.0, 5.0, *[...] * 10, 300.0]) + make_series(
        [200.0, *[...] * 11, 400.0], "0999"
    )
    assert run("food_versus_overall", "relative_index year_ratio", readings) == [
        (50, None),
        (75, 1.5),
    ]


def test_tied_areas_share_a_rank(run):
    end_levels = enumerate([4.0, 4.0, 2.0, 1.0, None])
    readings = [
        row
        for area, level in end_levels
        for row in make_series([1.0, *[...] * 11, level], area_id=area)
    ]
    actual = run("area_ranking", "area_id area_rank area_count median_ratio", readings)
    assert actual == [(0, 1, 4, 3), (1, 1, 4, 3), (2, 3, 4, 3), (3, 4, 4, 3)]


INDEX_CHANGE_PAIRS = [
    (100.0, 9.0),
    (150.0, 50.0),
    (300.0, 50.0),
    (None, None),
    (1.0, 0.0),
]
PUBLISHED_READINGS = [
    reading("01", offset, index, change)
    for offset, (index, change) in enumerate(INDEX_CHANGE_PAIRS)
]


def test_flags_pct_change_inconsistent_with_indexes(run):
    actual = run(
        "pct_change_check", "date_month pct_change computed_change", PUBLISHED_READINGS
    )
    assert actual == [(month(2), 50, 100)]


def test_chaining_ignores_later_indexes_and_requires_anchor(run):
    actual = run(
        "chain_published_changes", "anchor_month chained_index", PUBLISHED_READINGS
    )
    assert actual == [
        (month(0), 100),
        (month(0), 150),
        (month(0), 225),
        *[(month(3), None)] * 2,
    ]


def test_cross_sheet_check_compares_months_with_values_in_both_sheets(run):
    readings = make_series([1.0, 2.0, 3.0]) + make_series(
        [1.0, 2.5, None, 4.0], **DIVISIONS
    )
    columns = "months_compared months_one_sided months_differing max_abs_gap"
    assert run("cross_sheet_check", columns, readings) == [(2, 2, 1, 0.5)]


def test_duplicate_key_check_ignores_redelivered_rows(run):
    readings = [reading(index=1.0), reading(index=None), reading("03")]
    actual = run(
        "repeated_reading_keys",
        f"{CODE} reading_count max_index values_agree",
        readings,
    )
    assert actual == [("01", 2, 1, False)]


def test_greatest_code_shadows_other_codes_with_same_name(run):
    readings = [
        reading(code, name="Taxi", **DIVISIONS) for code in ("073", "0732", "07311")
    ]
    assert run("shared_names", "shown_code hidden_codes", readings) == [
        ("0732", ["073", "07311"])
    ]


def test_chain_linked_index_uses_latest_complete_basket(run):
    food_levels = {11: 100.0, 23: 230.0, 24: 345.0, 35: None, 47: 100.0, 48: 200.0}
    readings = [
        reading(code, offset) for code in GROUP_CODES[1:] for offset in food_levels
    ]
    readings += [reading("01", *pair) for pair in food_levels.items()]
    readings += [reading("0999", 11, 50.0), reading("0999", 24, 80.0)]
    food_weights = {2020: 1.0, 2024: 12.0, 2026: 0.0}
    weights = [
        (
            100 * year + position,
            1,
            year,
            code,
            1.0 if position else food_weight,
            get_release_timestamp(1),
        )
        for year, food_weight in food_weights.items()
        for position, code in enumerate(GROUP_CODES)
    ]
    columns = "date_month basket_year base_month link_ratio chained_index printed_index"
    expected = [
        (month(23), 2020, month(11), 1.1, 110, None),
        (month(24), 2024, month(11), 445 / 330, 110 * 445 / 330, 160),
        (month(48), 2024, month(47), 1.5, 150, None),
    ]
    assert_same_rows(
        run("chain_linked_index", columns, readings, basket_weights=weights), expected
    )


def test_deflates_orders_using_latest_prior_index_with_scale_errors_corrected(run):
    levels = enumerate([200.0, 200.0, 2000.0, None])
    readings = [reading("0999", offset, level, 0.0) for offset, level in levels]
    order_dates = [
        datetime(1996, 12, 31),
        datetime(1997, 1, 31),
        datetime(1999, 2, 1),
        None,
    ]
    orders = [
        *((key, 5, 50.0, day) for key, day in enumerate(order_dates)),
        (4, 6, 50.0, order_dates[1]),
    ]
    columns = "o_orderkey index_month real_amount"
    actual = run("deflate_orders", columns, readings, orders=orders, customer=[(5, 0)])
    unmatched_rows = [(key, None, None) for key in (0, 3, 4)]
    assert_same_rows(actual, [(1, month(0), 25), (2, month(2), 25), *unmatched_rows])


def test_consolidation_selects_highest_priority_source_with_positive_index(run):
    grid = {
        (5, 3): "Jan 2023",
        (5, 4): "Feb 2023",
        (6, 0): "01",
        (6, 3): "3",
        (6, 4): "30",
    }
    report_csv = "date_month,date_label,All food and drink,Meat,Pies\n2023-02-01,February,40,7,8\n"
    actual = run(
        "consolidate_sources",
        f"sheet_kind {CODE} date_month cpi_index source_kind source_id source_count max_index",
        [
            reading("01", 11, 1.0),
            reading("01", 12, 9.0),
            reading("01", 12, 0.0, release=2),
        ],
        workbook_files=[
            make_workbook_file_row(20, build_workbook([("01", "Food", 5, 2, None)], []))
        ],
        sheet_cells=[
            (30, 1, GROUPS_SHEET.sheet, *position, text)
            for position, text in grid.items()
        ],
        sheet_layouts=[vars(GROUPS_SHEET)],
        report_files=[(40, 1, "foods", report_csv)],
    )
    assert actual == [
        ("divisions", "0112", month(13), 7, "report", 40, 1, 7),
        ("groups", "01", month(11), 1, "archive", 1, 2, 5),
        ("groups", "01", month(12), 2, "download", 20, 2, 3),
        ("groups", "01", month(13), 30, "cells", 30, 2, 40),
    ]
