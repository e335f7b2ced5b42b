import re

from indexframe.llm import queries
from indexframe.llm.license_rules import parse_rules, load_standard_rules
from indexframe.llm.licenses import scan_licenses
from tests.helpers import make_df, rows, read_stored_rows
from tests.llm.samples import TEXTS_SCHEMA, random_text, make_texts_df, write_corpus

LICENSE_CASES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "GPLv2 or the Apache License, Version 2.0": ["apache-2.0", "gpl-2.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    " * of this software": ["mit"],
    "© Nobody. Tous droits réservés.": ["all-rights-reserved"],
    "dedicated to the public domain": ["public-domain"],
    "Wir fahren mit dem Apache; submit license forms by noon.": [],
}


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_detects_every_occurrence_of_base_phrases(spark, corpus, tmp_path):
    injected_texts = [
        None,
        "",
        "cc by CC_BY cc",
        "MİT license",
        "émit license",
        *LICENSE_CASES,
    ]
    injected_texts.append(f"{random_text(1, 50_000)} {'MIT License ' * 3000}")
    docs = [(d["doc_id"], d["text"]) for d in read_stored_rows(corpus, "documents")]
    docs += enumerate(injected_texts, 1000)
    labels = dict(zip(queries.BASE_PHRASES, ("gpl", "apache", "cc-by", "mit")))
    actual = rows(
        queries.detect_document_licenses(
            spark, write_corpus(tmp_path, "documents", docs)
        )
    )
    for (doc_id, text), row in zip(sorted(docs), actual, strict=True):
        words = tokenize(text)
        matches = {
            offset: label
            for phrase, label in labels.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        }
        span = (min(matches, default=None), max(matches, default=None))
        base_licenses = set(matches.values())
        assert row[:6] == (
            doc_id,
            len(words),
            len(matches),
            *span,
            ",".join(sorted(base_licenses)),
        )
        assert base_licenses <= set(row[6].split(",")) and (row[7] > 0) == bool(row[6])


def test_selects_most_specific_rule_and_prefilter_drops_no_matches(spark):
    actual = (
        scan_licenses(make_texts_df(spark, LICENSE_CASES)).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in actual] == list(LICENSE_CASES.values())
    for text, row in zip(LICENSE_CASES, actual):
        normalized = f" {' '.join(tokenize(text))} "
        expected_rules = {
            n
            for n, r in enumerate(load_standard_rules())
            if re.search(f" ({r.pattern}) ", normalized)
        }
        assert {detection.rule for detection in row.detections} == expected_rules


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    rules = parse_rules("""wide mention b a b c d
        strong version c c
        outer name y x y z
        twin name y x y z
        inner name y y
        across name z z w""")
    result_df = scan_licenses(make_texts_df(spark, ["a b c d x y z w"]), rules)
    assert rows(result_df, "licenses", "score") == [
        (["across", "outer", "strong"], 0.9)
    ]


def test_every_rule_pattern_contains_one_of_its_keywords():
    rules = load_standard_rules()
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule.pattern)
        assert any(
            word in rule.pattern.replace("(?:", "") for word in rule.keywords
        ), rule


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    input_rows = [(None, "mit license"), (1, "a wtfpl"), (1, "a wtfpl"), (1, None)]
    docs_df = make_df(spark, TEXTS_SCHEMA, input_rows).selectExpr(
        "*", "0 AS words", "0 AS score"
    )
    assert rows(scan_licenses(docs_df), "doc_id", "n_words", "licenses") == [
        (None, 2, ["mit"]),
        (1, 0, []),
        (1, 2, ["wtfpl"]),
        (1, 2, ["wtfpl"]),
    ]
    assert rows(scan_licenses(make_texts_df(spark, []))) == []
