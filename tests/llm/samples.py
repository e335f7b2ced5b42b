"""Synthetic text generators and brute-force reference implementations."""

import random
from itertools import combinations
from string import ascii_lowercase

import duckdb
import pyarrow.parquet as pq

from indexframe.llm.tables import SCHEMAS
from indexframe.sources.tables import table_path
from tests.helpers import make_arrow_table, make_df

TEXTS_SCHEMA = "doc_id bigint, text string"


def random_text(seed, num_words=60):
    """Return a line of random words; different seeds produce almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given zero-based positions."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_texts_df(spark, texts):
    return make_df(spark, TEXTS_SCHEMA, list(enumerate(texts)))


def write_corpus(data_dir, table, records):
    pq.write_table(
        make_arrow_table(SCHEMAS[table], records), table_path(data_dir, table)
    )
    return str(data_dir)


def run_corpus_sql(data_dir, table, query):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(query).to_arrow_table()


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    roots = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def meets_jaccard_threshold(left, right, threshold_pct):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)
