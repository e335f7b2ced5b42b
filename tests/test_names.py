"""Test item name classification and goods matching. The small cases use synthetic names."""

from collections import Counter
from itertools import combinations, product

import pytest

from indexframe.conventions import CODE, NAME
from indexframe.models import item_names
from indexframe.models.goods import compare_matched_goods, match_goods
from indexframe.plans import modelling
from tests.helpers import (
    assert_same_rows,
    make_df,
    month,
    reading,
    make_readings_df,
    rows,
    run_sql,
)

EXAMPLES_SCHEMA = f"{NAME} string, group_code string"
PRODUCTS = {
    "0111": "flatbread",
    "0112": "lamb chops",
    "0123": "maté",
    "0321": "sandals",
}

# Products for selected classes in the stored archive, hand-labelled from their item names.
STORED_PRODUCTS = {
    "0111": "flatbread, rusks",
    "0113": "bream, mullet, prawns, sardines, squid",
    "0114": "sesame paste, lard, olives, olive oil, seed oil",
    "0115": "cream",
    "0119": "yeast, cumin, vinegar, salt, stock cubes",
    "0123": "black tea, maté, mint leaf, sage tea",
    "0211": "stout, lager, plum brandy, table wine",
    "0231": "filters, pipe leaf, snuff, rolling papers, cigarillos",
    "0321": "work boots, sandals, polish, laces",
    "0411": "room rent, loft rent",
    "0561": "bleach, broom, polish, sponges, laundry flakes, soda",
    "0611": "bandage, pain tablets, cream, eye drops",
    "0723": "autogas, grease, engine oil, lorry fuel",
}


def collect_held_out_predictions(spark, examples):
    examples_df = make_df(spark, EXAMPLES_SCHEMA, examples)
    return rows(item_names.predict_held_out(item_names.train(examples_df), examples_df))


def test_held_out_prediction_matches_leave_one_out_retraining(spark):
    examples = [
        ("Rice, large", "01"),
        ("RICE, LARGE", "03"),
        ("Small rice", "01"),
        ("Large boots", "03"),
        ("Boots (each)", "03"),
        ("Rice cooker", "05"),
        ("12 %", "01"),
    ]
    for name, _, predicted in collect_held_out_predictions(spark, examples):
        train_examples = [
            example for example in examples if example[0].lower() != name.lower()
        ]
        model = item_names.train(make_df(spark, EXAMPLES_SCHEMA, train_examples))
        test_df = make_df(spark, f"{NAME} string", [(name.upper(),)])
        assert rows(item_names.predict(model, test_df), "predicted_code") == [
            (predicted,)
        ]


def test_held_out_prediction_is_null_only_when_no_other_names_exist(spark):
    assert collect_held_out_predictions(spark, [("Rice", "01")]) == [
        ("Rice", "01", None)
    ]
    assert collect_held_out_predictions(spark, [("", "03"), ("Rice", "01")]) == [
        ("", "03", "01"),
        ("Rice", "01", "03"),
    ]


def test_classifier_beats_majority_baseline_and_saved_model_reloads(
    spark, archive, tmp_path
):
    predictions = rows(modelling.classify_item_names(spark, archive, str(tmp_path)))
    examples_sql = f"""SELECT DISTINCT {NAME}, left({CODE}, 2) FROM index_readings
        WHERE sheet_kind = 'divisions' AND {NAME} IS NOT NULL AND {CODE} ~ '[0-9]{{6,}}'"""
    assert [row[:2] for row in predictions] == rows(run_sql(archive, examples_sql))
    correct_count = sum(group == predicted for _, group, predicted in predictions)
    assert correct_count > 1.5 * max(
        Counter(group for _, group, _ in predictions).values()
    )

    accuracy = rows(spark.read.parquet(str(tmp_path / "accuracy")))
    assert sum(count * share for _, count, share in accuracy) == pytest.approx(
        correct_count
    )
    model = item_names.load_model(spark, str(tmp_path / "model"))
    in_sample_df = item_names.predict(
        model, make_df(spark, EXAMPLES_SCHEMA, [row[:2] for row in predictions])
    )
    assert in_sample_df.filter("predicted_code = group_code").count() > correct_count


@pytest.fixture(scope="module")
def goods(spark):
    templates = [
        "{}, large, per kg",
        "Large {} - Brand{}",
        "BRAND{1} {0} (PER KG)",
        "{}  (large)",
    ]
    items = [
        (area, f"{class_code}{area}07", template.format(good, "abcd"[area]))
        for (area, template), (class_code, good) in product(
            enumerate(templates), PRODUCTS.items()
        )
    ]
    items += [
        (4, "0111999", "Flatbraed, per kg"),
        (4, "0123999", "MATÉ"),
        (4, "0112999", "Chops, lamb"),
        (4, "0321999", "Large, per kg"),
        (4, "0321", "Sandals"),
    ]
    readings = [
        reading(
            code, month_offset, level, sheet_kind="divisions", area_id=area, name=name
        )
        for area, code, name in items
        for month_offset, level in ((0, 100.0), (12, 100.0 * 2**area))
    ]
    return make_readings_df(spark, readings)


def test_goods_match_despite_brands_sizes_word_order_accents_and_typos(goods):
    assert Counter(rows(match_goods(goods), "good_key", "area_count")) == {
        ("0111 flatbread", 5): 5,
        ("0112 chops lamb", 5): 5,
        ("0123 mate", 5): 5,
        ("0321 sandals", 4): 4,
        (None, None): 1,
    }


def test_matching_separates_same_name_by_class_but_links_miscoded_goods(spark):
    items = [
        (1, "0117001", "Local squash", "0117 squash"),
        (2, "0117001", "Squash, large", "0117 squash"),
        (3, "0117001", "Acme squash", "0117 squash"),
        (4, "0117001", "Large winter squash", "0117 squash winter"),
        (1, "0121001", "Large squash", "0121 squash"),
        (2, "0121001", "Squash", "0121 squash"),
        *((area, "0321001", "Laces, local", "0321 laces") for area in range(5)),
        (5, "0722001", "Local laces", "0321 laces"),
        *((6, f"05{i}1001", "Local, large", None) for i in range(9)),
    ]
    readings = [
        reading(code, sheet_kind="divisions", area_id=area, name=name)
        for area, code, name, _ in [*items, (5, "0117001", None, None)]
    ]
    assert rows(
        match_goods(make_readings_df(spark, readings * 2)).drop("area_count")
    ) == rows(items)


def test_matched_goods_are_compared_to_geometric_mean_across_areas(goods):
    result_df = compare_matched_goods(goods, match_goods(goods)).filter(
        "good_key = '0123 mate'"
    )
    expected = [
        ("0123 mate", month(12), area, 2**area, 5, 4, 2**area / 4) for area in range(5)
    ]
    assert_same_rows(result_df, expected)


def test_stored_goods_match_hand_labelled_products(spark, data_root):
    matched = rows(modelling.match_goods_across_areas(spark, str(data_root / "sf0.01")))
    labelled = [
        (code[:4] + label, key)
        for _, code, name, key, _ in matched
        for label in STORED_PRODUCTS.get(code[:4], "").split(", ")
        if label and label in name.lower()
    ]
    pairs = Counter((a[0] == b[0], a[1] == b[1]) for a, b in combinations(labelled, 2))
    assert pairs[True, True] > 40
    assert pairs[True, True] >= 0.95 * (
        pairs[True, True] + pairs[False, True]
    ), "precision"
    assert pairs[True, True] >= 0.9 * (pairs[True, True] + pairs[True, False]), "recall"
    assert {key for label, key in labelled if label == "0114lard"} == {"0114 lard"}
    assert ("0115cream", "0115 cream") in labelled
