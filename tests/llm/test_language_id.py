import zlib

import pytest

from indexframe.llm import queries
from indexframe.llm.language_id import fit_language_model, identify_languages
from tests.helpers import make_df, rows, read_stored_rows
from tests.llm.samples import write_corpus

LABELLED_SCHEMA = "text string, lang string"
SAMPLE_SENTENCES = {
    "en": "the weather is rather nice and the house stands there",
    "de": "das wetter ist ziemlich schön und das haus steht dort",
    "nl": "het weer is tamelijk mooi en het huis staat daar",
    "fr": "le temps est assez beau et la maison se trouve là",
    "el": "ο καιρός είναι αρκετά καλός και το σπίτι είναι εκεί",
}


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = read_stored_rows(data_root / "sf0.01", "documents")
    true_labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 5 == 0
    }
    masked_docs = [
        doc | {"lang": "xx"} if doc["doc_id"] in true_labels else doc for doc in docs
    ]
    actual = rows(
        queries.predict_document_languages(
            spark, write_corpus(tmp_path, "documents", masked_docs)
        )
    )
    predictions = {doc_id: lang for doc_id, held_out, lang, _ in actual if held_out}
    assert len(actual) == len(docs) and predictions.keys() == true_labels.keys()
    assert sum(
        predictions[doc_id] == lang for doc_id, lang in true_labels.items()
    ) > 0.95 * len(true_labels)
    assert all(lang != "xx" and 0 <= score <= 1 for _, _, lang, score in actual)


def test_groups_languages_by_family_and_handles_edge_case_texts(spark):
    examples = [(text, lang) for lang, text in SAMPLE_SENTENCES.items()] * 2
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [*examples, (None, "xx"), ("hm", None)])
    )
    assert model.choices["germanic"].options == ["de", "en", "nl"]
    assert len(model.choices["germanic"].weights) == 3
    mostly_french = SAMPLE_SENTENCES["en"] * 200 + SAMPLE_SENTENCES["fr"] * 20_000
    edge_cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 ²", "und"),
        (mostly_french, "fr"),
    ]
    docs_df = make_df(spark, LABELLED_SCHEMA, examples + edge_cases).selectExpr(
        "*", "7 AS score"
    )
    actual = rows(identify_languages(docs_df, model), "lang", "lang_pred", "score")
    assert len(actual) == len(examples + edge_cases)
    for lang, predicted_lang, score in actual:
        assert predicted_lang == lang
        assert score == 0 if lang == "und" else 0.5 < score <= 1


@pytest.mark.parametrize(
    "examples, answer", [([], ("und", 0.0)), ([("only one", "en")], ("en", 1.0))]
)
def test_handles_empty_or_single_language_training_set(spark, examples, answer):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, examples))
    assert model.predict("anything") == answer
    assert rows(identify_languages(make_df(spark, LABELLED_SCHEMA, []), model)) == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_df(spark, LABELLED_SCHEMA, zip("abc", "xyz")), max_languages=2
        )
