import random

from pyspark.sql.functions import array, col, split, transform, when, xxhash64

from indexframe.llm.banding import find_shared_buckets, group_similar_items
from tests.helpers import make_df, rows
from tests.llm.samples import meets_jaccard_threshold, brute_force_components

ITEMS_SCHEMA = "item int, text string, buckets array<bigint>, crowd bigint"


def shingles(text):
    return transform(split(text, " "), lambda word: xxhash64(word))


def test_salting_preserves_all_bucket_members(spark):
    bands = array(when(col("id") % 3 == 0, -1).otherwise(col("id")), col("id") + 10**6)
    signatures = spark.range(6000).select(col("id").alias("key"), bands.alias("bands"))
    shared_buckets = find_shared_buckets(signatures, max_task_rows=600)
    assert rows(shared_buckets, "key", "buckets") == [
        (key, [-1]) for key in range(0, 6000, 3)
    ]


def test_groups_match_brute_force_when_bucket_representative_has_no_matches(spark):
    rng = random.Random(3)
    word_sets = [{"alone"}] + [
        set(map(str, rng.sample(range(15), 9))) for _ in range(70)
    ]
    # Bitmaps of different lengths, with similarity exactly at the threshold and just below it.
    word_sets += [{f"long{i}" for i in range(size)} for size in (4000, 5000, 3199)]
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(i, " ".join(words), [5, 6], 0) for i, words in enumerate(word_sets)],
    )
    groups = dict(
        rows(group_similar_items(items, shingles, 0.8, block_rows=16), "item", "group")
    )
    expected = brute_force_components(
        range(len(word_sets)),
        lambda a, b: meets_jaccard_threshold(word_sets[a], word_sets[b], 80),
    )
    assert 10 < len(set(expected.values())) < 68
    assert (
        brute_force_components(
            range(len(word_sets)), lambda a, b: groups[a] == groups[b]
        )
        == expected
    )


def test_duplicate_shingles_in_a_text_count_once(spark):
    rng = random.Random(4)
    texts = [rng.choices("abcdefghij", k=rng.randint(1, 40)) for _ in range(400)]
    records = [(i, " ".join(words), [i // 2], 0) for i, words in enumerate(texts)]
    groups = dict(
        rows(
            group_similar_items(make_df(spark, ITEMS_SCHEMA, records), shingles, 0.8),
            "item",
            "group",
        )
    )
    pair_starts = range(0, len(texts), 2)
    expected = [
        meets_jaccard_threshold(set(texts[i]), set(texts[i + 1]), 80)
        for i in pair_starts
    ]
    assert 40 < sum(expected) < 160
    assert [groups[i] == groups[i + 1] for i in pair_starts] == expected
