"""Estimate each document's domain probabilities with a classifier trained on labelled texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import Fields, Worker, iter_slices
from ledgerlens.llm.ngrams import NUM_FEATURES, PROFILE_ROWS, NgramProfiler
from ledgerlens.llm.ragged import Ragged
from ledgerlens.llm.training import SAMPLE_BYTES, sample_texts

SAMPLE_PER_DOMAIN = 500
UNLABELLED = "unlabelled"

_NUM_UPDATES = 20_000
_INITIAL_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class DomainModel:
    """Multinomial logistic regression over n-gram profiles, with one weight column per domain."""

    domains: list
    weights: np.ndarray

    def posteriors(self, profiles: np.ndarray) -> np.ndarray:
        """Return the domain probabilities, one row per profile."""
        return _softmax(np.einsum("rf,fd->rd", profiles, self.weights).astype(float))


def fit_domain_model(
    labelled_df: DataFrame,
    label_col: str,
    text_col: str = "text",
    sample_per_domain: int = SAMPLE_PER_DOMAIN,
    sample_bytes: int = SAMPLE_BYTES,
) -> DomainModel:
    """Fit on up to ``sample_per_domain`` full texts per label and ``sample_bytes`` in total.

    Unlabelled rows are ignored. If no row is labelled, the only domain is ``UNLABELLED``.
    """
    sample = sample_texts(
        labelled_df, label_col, text_col, sample_per_domain, sample_bytes
    )
    domains = sample.labels or [UNLABELLED]
    weights = np.zeros((NUM_FEATURES, len(domains)), np.float32)
    if len(domains) > 1:
        profiles = NgramProfiler().sparse(sample.texts)
        indices = (
            np.random.default_rng(0).integers(len(profiles), size=_NUM_UPDATES).tolist()
        )
        for index, learning_rate in zip(
            indices,
            np.linspace(_INITIAL_LEARNING_RATE, 0, _NUM_UPDATES).tolist(),
            strict=True,
        ):
            features, values = profiles[index]
            active_weights = weights.take(features, axis=0)
            error = _softmax(values @ active_weights)
            error[sample.classes[index]] -= 1
            weights[features] = active_weights - np.outer(values, learning_rate * error)
    return DomainModel(domains, np.asfortranarray(weights))


def make_domain_predictor(model: DomainModel) -> Worker:
    """Return a worker that computes each full text's ``posterior``, in ``model.domains`` order.

    A text without letters gets a uniform posterior.
    """

    def predict(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        profiler = NgramProfiler()
        for texts in slices:
            profiles = map(profiler.dense, iter_slices(texts, PROFILE_ROWS))
            probs = np.vstack(list(map(model.posteriors, profiles)))
            posteriors = Ragged(
                probs.ravel(), np.arange(len(texts) + 1) * len(model.domains)
            )
            yield {"posterior": posteriors.to_list_array()}

    return predict


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
