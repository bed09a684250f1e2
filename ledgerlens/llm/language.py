"""Identify a document's language: first its family, then the language within the family."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ledgerlens.llm.batches import Fields, add_worker_columns, text_or_empty
from ledgerlens.llm.ngrams import NUM_FEATURES, PROFILE_ROWS, NgramProfiler, SparseRow
from ledgerlens.llm.training import SAMPLE_BYTES, sample_texts, sigmoid

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
MIN_SCORE = 0.3

# Groups of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
OTHER_FAMILY = "other"

_SVM_COST = 1.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Maps a margin of 1, the minimum targeted in training, to a confidence of 0.993.
_CONFIDENCE_SLOPE = 5.0


@dataclass(frozen=True)
class Contest:
    """One-vs-one linear SVM classifier, with one column of ``weights`` per pair of ``names``."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, profiles: Sequence[SparseRow], labels: Sequence[str]) -> "Contest":
        """Train one SVM per pair of labels, using only the profiles with those labels."""
        classes, pair_weights = sorted(set(labels)), []
        for positive, negative in combinations(classes, 2):
            signs = {positive: 1.0, negative: -1.0}
            examples = zip(profiles, labels, strict=True)
            pair_weights.append(
                _fit_svm(
                    [(row, signs[label]) for row, label in examples if label in signs]
                )
            )
        return cls(
            classes, np.array(pair_weights, np.float32).reshape(-1, NUM_FEATURES).T
        )

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and the confidence of its smallest margin.

        Ties are broken by higher confidence, then by order in ``names``.
        """
        first, second = np.triu_indices(len(self.names), 1)
        margin_matrix = np.full(
            (len(profiles), len(self.names), len(self.names)), np.inf
        )
        # Unlike matmul, einsum rounds a row the same way regardless of the other rows in the batch.
        margins = np.einsum("rf,fp->rp", profiles, self.weights)
        margin_matrix[:, first, second], margin_matrix[:, second, first] = (
            margins,
            -margins,
        )
        confidence = sigmoid(_CONFIDENCE_SLOPE * margin_matrix.min(axis=2))
        predicted = ((margin_matrix > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.names, object)[predicted],
            confidence[np.arange(len(predicted)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: Contest
    languages: dict[str, Contest]

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each profile's language and the product of its family and language confidences."""
        labels = np.full(len(profiles), UNDETERMINED, object)
        scores = np.zeros(len(profiles))
        if not self.languages:
            return labels, scores
        families, confidence = self.families.decide(profiles)
        has_letters = profiles.any(axis=1)
        for family, classifier in self.languages.items():
            rows = np.flatnonzero(has_letters & (families == family))
            labels[rows], scores[rows] = classifier.decide(profiles[rows])
        return labels, scores * confidence


def fit_language_model(
    labelled_df: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit on up to ``sample_per_language`` full texts per label and ``sample_bytes`` in total.

    Unlabelled rows and texts without letters are ignored. Labels not listed in ``families`` are
    grouped under ``OTHER_FAMILY``.
    """
    sample = sample_texts(
        labelled_df, label_col, text_col, sample_per_language, sample_bytes
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    examples = [
        (
            profile,
            sample.labels[index],
            family_by_code.get(sample.labels[index], OTHER_FAMILY),
        )
        for profile, index in zip(
            NgramProfiler().sparse(sample.texts), sample.classes, strict=True
        )
        if len(profile[0])
    ]
    family_classifier = Contest.fit(
        [profile for profile, _, _ in examples],
        [family_label for _, _, family_label in examples],
    )
    language_classifiers = {}
    for family in family_classifier.names:
        members = [
            (profile, language)
            for profile, language, family_label in examples
            if family_label == family
        ]
        language_classifiers[family] = Contest.fit(*zip(*members, strict=True))
    return LanguageModel(family_classifier, language_classifiers)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted independently for each text.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the model
    had no training data. The score ranks predictions; it is not a calibrated probability.
    Duplicate rows get identical results, and ties are broken alphabetically. Texts are never
    truncated, empty input gives empty output, and existing columns with an output column's name
    are overwritten.
    """

    def predict(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        profiler = NgramProfiler()
        for texts in slices:
            labels, scores = model.predict(profiler.dense(texts))
            yield {"lang_pred": labels, "score": scores}

    return add_worker_columns(
        docs,
        text_or_empty(text_col),
        "lang_pred string, score double",
        predict,
        PROFILE_ROWS,
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose language is identified with at least ``min_score``."""
    packed_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(packed_df, model).filter(is_confident).select("row.*")


def _fit_svm(examples: Sequence[tuple[SparseRow, float]]) -> np.ndarray:
    """Fit a linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).

    The intercept is omitted because it would outweigh the small margins of short texts.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5 / _SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for index in rng.permutation(len(examples)).tolist():
            (features, values), sign = examples[index]
            gradient = (
                sign * float(weights.take(features) @ values) - 1 + ridge * duals[index]
            )
            step = max(-gradient / (1 + ridge), -duals[index])
            if step:
                duals[index] += step
                weights[features] += step * sign * values
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights
