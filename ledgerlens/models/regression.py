"""Regressions on categorical features and one numeric feature, fitted with Spark ML.

Training data is pre-aggregated to one weighted row per distinct combination of features, so the
optimizer does not rescan the table on each iteration. A fitted model is returned as a column
expression, which scores any batch or streaming DataFrame without a join or a UDF.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    from_json,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from ledgerlens.functions.amounts import null_to_zero, total
from ledgerlens.sources.scratch import stash

# Categorical values are hashed into this many buckets, which bounds the model size.
NUM_HASH_BUCKETS = 1 << 20

_EFFECTS_PER_MAP = 8


@dataclass(frozen=True)
class Features:
    """Categorical ``traits``, where null is its own category, and a non-null numeric ``measure``."""

    traits: Mapping[str, Column]
    measure: Column

    def trait_values(self) -> list[Column]:
        """Return the hash bucket of each categorical feature's name and value."""
        return [
            pmod(xxhash64(lit(name), value.cast("string")), lit(NUM_HASH_BUCKETS)).cast(
                "string"
            )
            for name, value in self.traits.items()
        ]

    def group(self, df: DataFrame, *extra_keys: Column) -> GroupedData:
        """Group rows by their features and any extra keys."""
        measure = self.measure.cast("double").alias("measure")
        return df.groupBy(
            array(*self.trait_values()).alias("traits"), measure, *extra_keys
        )


def fit_probability(training: DataFrame, label: Column, features: Features) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    grouped = features.group(training, label.cast("double").alias("label"))
    weighted_rows = stash(grouped.agg(count("*").alias("weight")))
    n_samples, n_positives = weighted_rows.agg(
        total("weight"), total("weight", col("label") == 1)
    ).first()
    if n_positives in (0, n_samples):
        return lit((n_positives + 1) / (n_samples + 2))
    log_odds = _fit_linear_predictor(
        LogisticRegression(tol=1e-4), weighted_rows, n_samples, features
    )
    return 1 / (1 + exp(-log_odds))


def fit_mean(training: DataFrame, label: Column, features: Features) -> Column:
    """Fit a linear regression and return the predicted ``label``, or null if ``training`` is empty."""
    grouped = features.group(training)
    weighted_rows = stash(
        grouped.agg(avg(label).alias("label"), count("*").alias("weight"))
    )
    n_samples = weighted_rows.agg(total("weight")).first()[0]
    if not n_samples:
        return lit(None).cast("double")
    return _fit_linear_predictor(LinearRegression(), weighted_rows, n_samples, features)


def _fit_linear_predictor(
    estimator: Estimator, weighted_rows: DataFrame, n_samples: int, features: Features
) -> Column:
    """Fit the estimator and return its linear predictor.

    The ridge penalty has the weight of one row, so it only noticeably shrinks rare categories.
    """
    vocabulary = sorted(
        row.col for row in weighted_rows.select(explode("traits")).distinct().collect()
    )
    encoded = CountVectorizerModel.from_vocabulary(
        vocabulary, "traits", "flags"
    ).transform(weighted_rows)
    assembler = VectorAssembler(inputCols=["flags", "measure"], outputCol="features")
    estimator.setParams(
        weightCol="weight", regParam=1 / n_samples, standardization=False
    )
    model = estimator.fit(assembler.transform(encoded))

    *bucket_coefficients, slope = model.coefficients.toArray().tolist()
    # Spark map lookups are linear scans, so shard the coefficients across many small maps.
    shards = [{} for _ in range(len(vocabulary) // _EFFECTS_PER_MAP + 1)]
    for bucket, coefficient in zip(vocabulary, bucket_coefficients, strict=True):
        shards[int(bucket) % len(shards)][bucket] = coefficient
    coefficient_maps = from_json(lit(json.dumps(shards)), "array<map<string, double>>")
    terms = [
        null_to_zero(
            try_element_at(coefficient_maps[bucket.cast("int") % len(shards)], bucket)
        )
        for bucket in features.trait_values()
    ]
    return sum(terms, model.intercept + slope * features.measure.cast("double"))
