"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, domain posterior ``p`` and sampling rate ``r`` contributes an expected
``r t p`` tokens to the domains. The rates are fitted by projected gradient descent on the squared
error between those totals and the targets. Each step is one aggregation over all documents, which
collects only one number per domain to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ledgerlens.llm.batches import add_worker_columns, combine_workers, text_or_empty
from ledgerlens.llm.domains import DomainModel, make_domain_predictor
from ledgerlens.llm.token_counts import make_token_counter
from ledgerlens.sources.scratch import stash

# Keeps the moment matrix invertible when a domain has no tokens or is collinear with others.
_RIDGE = 1e-9


@dataclass(frozen=True)
class MixTargets:
    """Target domain weights and sampling limits for the mix.

    ``weights`` gives each domain's relative share of the tokens; omitted domains get none.
    Without weights, the corpus's shares are raised to the power ``flattening``, which favours small
    domains. The mix contains ``budget`` times the corpus's tokens, and no document appears more
    than ``max_rate`` times.
    """

    weights: Mapping[object, float] | None = None
    flattening: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0

    def shares(self, domains: Sequence, corpus_shares: np.ndarray) -> np.ndarray:
        """Return each domain's target as a fraction of corpus tokens, like ``corpus_shares``."""
        if self.weights is None:
            target_weights = corpus_shares**self.flattening
        elif unknown := self.weights.keys() - set(domains):
            raise ValueError(
                f"there are no labelled texts of the domains {sorted(unknown)}"
            )
        else:
            target_weights = np.array(
                [self.weights.get(domain, 0.0) for domain in domains], float
            )
        if target_weights.min() < 0 or target_weights.sum() <= 0:
            raise ValueError("weights must not be negative or all zero")
        return self.budget * target_weights / target_weights.sum()


@dataclass(frozen=True)
class SamplingRates:
    """Fitted rates, stored as gradient descent ``steps``, and the expected tokens per domain.

    A document's gradient is linear in its posterior, so a step is one number per domain and any
    task can replay the descent for its own rows. No table is rewritten between steps.
    """

    start: float
    max_rate: float
    target_tokens: np.ndarray
    expected_tokens: np.ndarray
    steps: tuple[list[float], ...] = ()

    def of(self, posterior_col: str) -> Column:
        """Return an expression for a document's sampling rate given its posterior."""

        def apply_step(rate: Column, step: Column) -> Column:
            terms = zip_with(
                posterior_col, step, lambda prob, gradient: prob * gradient
            )
            updated_rate = aggregate(terms, rate, lambda acc, term: acc - term)
            return least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))

        steps = array(*map(lit, self.steps)).cast("array<array<double>>")
        return aggregate(steps, lit(self.start), apply_step)


def fit_sampling_rates(
    df: DataFrame,
    domains: Sequence,
    targets: MixTargets = MixTargets(),
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> SamplingRates:
    """Fit rates for materialized rows with ``n_tokens`` and a ``posterior`` over ``domains``.

    The error is weighted by the inverse of the posteriors' second moments. A unit step size then
    converges regardless of domain imbalance, in one step unless a rate is clipped. The descent
    stops when no total changes by ``tolerance`` times the corpus's tokens. Infeasible targets give
    the nearest feasible totals. If the corpus has no tokens, every rate stays at the budget.
    """
    initial_rate = float(min(targets.budget, targets.max_rate))
    max_rate = float(targets.max_rate)
    domain_tokens = posexplode(
        transform("posterior", lambda prob: prob * col("n_tokens"))
    )
    moments = _sum_by_domain(
        df.select("posterior", domain_tokens.alias("part", "weight")), len(domains)
    )
    total_tokens = moments.sum()
    if not total_tokens:
        return SamplingRates(
            initial_rate, max_rate, np.zeros(len(domains)), np.zeros(len(domains))
        )

    available_tokens = moments.sum(axis=0)
    target_tokens = total_tokens * targets.shares(
        domains, available_tokens / total_tokens
    )
    preconditioner = np.linalg.inv(
        moments + _RIDGE * total_tokens * np.eye(len(domains))
    )
    rates = SamplingRates(
        initial_rate, max_rate, target_tokens, initial_rate * available_tokens
    )
    for _ in range(max_steps):
        prev_tokens = rates.expected_tokens
        rates = replace(
            rates,
            steps=(
                *rates.steps,
                (preconditioner @ (prev_tokens - target_tokens)).tolist(),
            ),
        )
        sampled_tokens = (rates.of("posterior") * col("n_tokens")).alias("weight")
        weighted_df = df.select("posterior", lit(0).alias("part"), sampled_tokens)
        rates = replace(
            rates, expected_tokens=_sum_by_domain(weighted_df, len(domains))[0]
        )
        residual, delta = (
            abs(rates.expected_tokens - other).max()
            for other in (target_tokens, prev_tokens)
        )
        if min(residual, delta) < tolerance * total_tokens:
            break
    return rates


def _sum_by_domain(df: DataFrame, num_domains: int) -> np.ndarray:
    """Sum ``weight * posterior`` into a square matrix indexed by ``part`` and domain."""
    exploded_df = df.select(
        "part", "weight", posexplode("posterior").alias("domain", "chance")
    )
    totals_df = exploded_df.groupBy("part", "domain").agg(
        F.sum(col("weight") * col("chance"))
    )
    sums = np.zeros((num_domains, num_domains))
    for part, domain, total in totals_df.dropna().collect():
        sums[part, domain] = total
    return sums


def plan_mix(
    docs: DataFrame,
    model: DomainModel,
    tokenizer_path: str,
    targets: MixTargets = MixTargets(),
    keep: Sequence[str] = ("*",),
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> tuple[DataFrame, SamplingRates]:
    """Return a sampling plan with one row per document, and the fitted rates.

    The plan has the columns ``row``, ``n_tokens``, ``posterior``, ``rate`` and ``copies``.
    ``row`` is a struct of the columns in ``keep``, which may have any name. ``copies`` is the rate
    stochastically rounded using a hash of the id, text and seed, so it is identical across runs and
    for duplicate rows. A null or empty text has no tokens and does not affect the fit.
    Texts are never truncated, and empty input gives an empty plan.
    """
    uniform_draw = pmod(xxhash64(id_col, text_col, lit(seed)), lit(1 << 52)) / (1 << 52)
    packed_df = docs.select(
        struct(*keep).alias("row"),
        uniform_draw.alias("draw"),
        col(text_col).alias("text"),
    )
    worker = combine_workers(
        make_token_counter(tokenizer_path), make_domain_predictor(model)
    )
    scored_df = add_worker_columns(
        packed_df,
        text_or_empty("text"),
        "n_tokens long, posterior array<double>",
        worker,
    )
    materialized_df = stash(scored_df.select("row", "draw", "n_tokens", "posterior"))
    rates = fit_sampling_rates(materialized_df, model.domains, targets)
    rates_df = materialized_df.withColumn("rate", rates.of("posterior"))
    copies = floor(col("rate") + col("draw")).cast("int")
    return rates_df.withColumn("copies", copies).drop("draw"), rates


def apply_mix(plan: DataFrame) -> DataFrame:
    """Return the plan's documents, each repeated ``copies`` times."""
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")
