"""Hierarchical language identification: predict the family, then the language within it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from indexframe.llm.frames import stage

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "finnic": "et fi".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
    "austronesian": "id jv ms su tl".split(),
}

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maps a margin of 1, the training target for every example, to a confidence of 0.98.
_MARGIN_SLOPE = 4.0

# Key of the classifier that predicts the family rather than a language within one.
_ROOT_CLASSIFIER_KEY = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM for each pair of classes in ``options``, in ``combinations`` order."""

    options: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most pairwise votes and its lowest pairwise confidence."""
        num_classes = len(self.options)
        if num_classes == 1:
            return self.options[0], 1.0
        margin_matrix = np.zeros((num_classes, num_classes))
        margins = self.weights[:, features] @ values
        for (i, j), margin in zip(combinations(range(num_classes), 2), margins):
            margin_matrix[i, j], margin_matrix[j, i] = margin, -margin
        best = np.lexsort(
            (-margin_matrix.sum(axis=1), -(margin_matrix > 0).sum(axis=1))
        )[0]
        margin_matrix[best, best] = np.inf
        return (
            self.options[best],
            float(1 + np.tanh(_MARGIN_SLOPE * margin_matrix[best].min() / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A root classifier plus one per family. Model size depends only on the set of languages."""

    choices: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.choices or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = extract_ngram_features(text)
        family, family_score = self.choices[_ROOT_CLASSIFIER_KEY].decide(*features)
        language, language_score = self.choices[family].decide(*features)
        return language, family_score * language_score


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = 1500,
    max_languages: int = 50,
) -> LanguageModel:
    """Train one-vs-one linear support vector machines (SVMs), each in a separate task.

    Training uses about ``texts_per_language`` distinct full texts per language, sampled by hash for
    reproducibility. Raises ``ValueError`` if there are more than ``max_languages`` labels. Rows
    with a null label or no letters are skipped, and a model with no examples predicts ``und``.
    """
    examples_df = labelled_df.select(
        col(lang_col).alias("lang"), col(text_col).alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts_df = examples_df.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(text_counts_df.take(max_languages + 1))
    if len(text_counts) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} different labels")
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    class_labels: dict[str, list[str]] = {}
    for language in sorted(text_counts):
        class_labels.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)
    pairwise_labels = _assign_pairwise_labels(class_labels)
    if class_labels:
        class_labels[_ROOT_CLASSIFIER_KEY] = list(class_labels)
    weights = (
        _train_pairwise_svms(
            _sample_training_features(examples_df, text_counts, texts_per_language),
            pairwise_labels,
        )
        if pairwise_labels
        else {}
    )
    return LanguageModel(
        {
            name: OneVsOneClassifier(classes, np.array(weights.get(name, [])))
            for name, classes in class_labels.items()
        }
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full text.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that
    sorts first. Rows are classified independently, without a shuffle. The two output columns
    overwrite any of the same name; all others are preserved. Empty input returns an empty
    DataFrame.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    # Wrap the UDF in a generator so a downstream filter cannot make Spark evaluate it twice.
    prediction = inline(array(predict(col(text_col))))
    return docs_df.drop("lang_pred", "score").select("*", prediction)


def extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed character n-gram indices and the square roots of their relative frequencies."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            ((prefix_hashes >> 15) ^ prefix_hashes ^ code_points[offset:])
            * _HASH_MULTIPLIER
        )
    hashed = np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)
    features, counts = np.unique(hashed, return_counts=True)
    return features.view(np.int32), np.sqrt(counts / len(hashed), dtype=np.float32)


def train_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    cost: float = 10.0,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> np.ndarray:
    """Minimise the squared hinge loss over sparse unit vectors and return the weights.

    See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            gradient = (
                labels[i] * float(weights[features] @ values) - 1 + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[features] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights


def _assign_pairwise_labels(
    families: Mapping[str, Sequence[str]],
) -> list[tuple[str, str, int, int]]:
    """Return (language, classifier key, pair index, +1/-1 label) tuples for every pairwise SVM."""
    classes_by_family = {
        name: [[language] for language in members] for name, members in families.items()
    }
    return [
        (language, classifier_key, pair_index, label)
        for classifier_key, classes in {
            _ROOT_CLASSIFIER_KEY: list(families.values()),
            **classes_by_family,
        }.items()
        for pair_index, pair in enumerate(combinations(classes, 2))
        for label, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]


def _sample_training_features(
    examples_df: DataFrame, text_counts: Mapping[str, int], texts_per_language: int
) -> DataFrame:
    """Sample distinct texts by hash, stratified by language, and return their features."""

    @arrow_udf("features array<int>, values array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        arrow_type = pa.struct(
            {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return pa.array(
            [extract_ngram_features(text.as_py()) for text in texts], arrow_type
        )

    fractions = map_from_arrays(
        lit([*text_counts]), lit([texts_per_language / n for n in text_counts.values()])
    )
    hashed_df = examples_df.withColumn("draw", pmod(xxhash64("text"), 2**52) / 2**52)
    sample_df = hashed_df.filter(col("draw") < fractions[col("lang")]).distinct()
    return stage(
        sample_df.withColumn("x", featurize("text")).select("lang", "draw", "x.*")
    )


def _train_pairwise_svms(
    sample_df: DataFrame, pairwise_labels: Sequence[tuple]
) -> dict[str, list[np.ndarray]]:
    def train_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("lang", "ascending")])
        examples = [
            (features.values.to_numpy(), values.values.to_numpy())
            for features, values in zip(group["features"], group["values"])
        ]
        weights = train_svm(examples, group["sign"].to_pylist())
        return group.select(["choice", "duel"])[:1].append_column(
            "weights", [[weights.tobytes()]]
        )

    schema = "lang string, choice string, duel int, sign int"
    labels_df = sample_df.sparkSession.createDataFrame(pairwise_labels, schema)
    svms_df = (
        sample_df.join(broadcast(labels_df), "lang")
        .groupBy("choice", "duel")
        .applyInArrow(train_pair, "choice string, duel int, weights binary")
    )
    weights: dict[str, list[np.ndarray]] = {}
    for classifier_key, _, weight_bytes in sorted(svms_df.collect()):
        weights.setdefault(classifier_key, []).append(
            np.frombuffer(weight_bytes, np.float32)
        )
    return weights
