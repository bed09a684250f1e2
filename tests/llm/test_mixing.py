"""Test fitted sampling rates by recomputing token totals from the rows and comparing to targets."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerlens.llm import queries
from ledgerlens.llm.domains import UNLABELLED, fit_domain_model
from ledgerlens.llm.mixing import MixTargets, apply_mix, fit_sampling_rates, plan_mix
from ledgerlens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER)
SOURCES_SCHEMA = "doc_id long, text string, source string"


def fitted(spark, token_counts, posteriors, targets: MixTargets) -> np.ndarray:
    df = spark.createDataFrame(
        pa.table({"n_tokens": token_counts, "posterior": list(posteriors)})
    )
    rates = fit_sampling_rates(df, "abc", targets)
    return np.array(df.select(rates.of("posterior")).collect()).ravel()


def test_soft_assignments_meet_targets_with_clipped_rates(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(0, 1000, 500)
    posteriors = rng.dirichlet([1.5, 0.4, 0.2], 500)
    targets = MixTargets({"a": 2, "b": 2, "c": 1}, budget=0.5, max_rate=2)
    rates = fitted(spark, token_counts, posteriors, targets)
    assert (rates.min(), rates.max()) == (0, 2)
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        [0.2, 0.2, 0.1], abs=0.003
    )


def test_hard_assignments_use_target_ratio_capped_at_max_rate(spark):
    rates = fitted(spark, [700, 290, 10], np.eye(3), MixTargets({"b": 1, "c": 1}))
    assert rates == pytest.approx([0, 500 / 290, 4], abs=1e-4)


def test_empty_domain_does_not_affect_other_targets(spark):
    rates = fitted(
        spark, [200, 100], np.eye(3)[:2], MixTargets({"a": 1, "b": 1, "c": 1})
    )
    assert rates == pytest.approx([0.5, 1], abs=1e-4)


@pytest.mark.parametrize("weights", [{"z": 1}, {"a": -1, "b": 2}, {"a": 0}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixTargets(weights).shares("abc", np.full(3, 1 / 3))


def test_mixing_handles_skewed_sources_and_edge_cases(spark):
    source_specs = {"web": ("da", 600), "books": ("es", 150), "code": ("xx", 100)}
    labelled_texts = [
        (generate_text(30, seed, LANGUAGES[lang]), source)
        for source, (lang, count) in source_specs.items()
        for seed in range(count)
    ]
    labelled_texts += [(text, None) for text in EDGE_CASE_TEXTS]
    rows = [
        *((i, *pair) for i, pair in enumerate(labelled_texts)),
        *[(None, *labelled_texts[-20])] * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCES_SCHEMA).coalesce(2)
    )
    model = fit_domain_model(docs, "source")
    plan, rates = plan_mix(
        docs, model, TOKENIZER, MixTargets({"web": 1, "books": 2, "code": 2})
    )

    plan_rows = plan.collect()
    expected_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in plan_rows
    )
    assert len(plan_rows) == len(rows) and expected_tokens == pytest.approx(
        rates.target_tokens, rel=0.01
    )
    tokens_by_source = {
        s: sum(r.copies * r.n_tokens for r in plan_rows if r.row.source == s)
        for s in source_specs
    }
    assert np.array(
        [*tokens_by_source.values()]
    ) / expected_tokens.sum() == pytest.approx([0.2, 0.4, 0.4], abs=0.04)
    assert [row.n_tokens for row in plan_rows if not row.row.text] == [0, 0]
    assert len({row.copies for row in plan_rows if row.row.doc_id is None}) == 1

    mixed_df = apply_mix(plan)
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(
        row.row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


@pytest.mark.parametrize(
    "texts", [[], [None], ["short", generate_text(400_000, 1)]], ids=len
)
def test_unlabelled_corpus_is_unchanged(spark, texts):
    rows = [(i, text, None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SOURCES_SCHEMA).coalesce(1)
    model = fit_domain_model(docs, "source")
    assert model.domains == [UNLABELLED]
    assert apply_mix(plan_mix(docs, model, TOKENIZER)[0]).collect() == docs.collect()


def test_mixing_job_weights_domains_by_sqrt_token_count(spark, data_root):
    plan = queries.domain_mix(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
    by_domain = plan.assign(given=plan.rate * plan.n_tokens).groupby("domain")
    sqrt_tokens = np.sqrt(by_domain.n_tokens.sum())
    target_tokens = (sqrt_tokens / sqrt_tokens.sum() * plan.n_tokens.sum()).tolist()
    assert by_domain.given.sum().tolist() == pytest.approx(target_tokens, rel=0.03)
    assert by_domain.domain_expected_tokens.max().tolist() == pytest.approx(
        target_tokens, rel=0.03
    )


def test_job_and_pipeline_stage_upsample_rare_domain_to_target(spark, tmp_path):
    langs = ["da"] * 1200 + ["es"] * 790 + ["xx"] * 10
    rows = [
        (i, generate_text(60, i, LANGUAGES[lang]), "web", lang)
        for i, lang in enumerate(langs)
    ]
    docs = spark.createDataFrame(rows, f"{SOURCES_SCHEMA}, lang string").coalesce(2)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    plan = (
        queries.domain_mix(spark, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
    )
    sqrt_tokens = np.sqrt(plan.groupby("domain").n_tokens.sum())
    target_tokens = sqrt_tokens["xx"] / sqrt_tokens.sum() * plan.n_tokens.sum()
    rare_plan = plan[plan.domain == "xx"]
    assert (rare_plan.rate * rare_plan.n_tokens).sum() == pytest.approx(
        target_tokens, rel=0.01
    )

    mixed_rows = (
        corpus_pipeline.mix_domains(spark, docs, str(tmp_path))
        .where("lang = 'xx'")
        .collect()
    )
    assert sum(plan.n_tokens[row.doc_id] for row in mixed_rows) == pytest.approx(
        target_tokens, rel=0.05
    )
