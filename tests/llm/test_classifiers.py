"""Test the language, toxicity and quality classifiers: held-out accuracy, counts and edge cases."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerlens.llm import queries
from ledgerlens.llm.boosting import Booster
from ledgerlens.llm.characters import CharacterClasses
from ledgerlens.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from ledgerlens.llm.ngrams import NgramProfiler
from ledgerlens.llm.quality import fit_quality_model, score_quality, compute_text_counts
from ledgerlens.llm.toxicity import fit_toxicity_model, score_toxicity
from ledgerlens.llm.training import is_held_out, sample_texts
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("grozz", "blarg", "snerk")


def plain_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labelled_df(spark, texts_by_label: dict):
    rows = [(label, text) for label, texts in texts_by_label.items() for text in texts]
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def make_doc_values_df(spark, column_name: str, values):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id long, {column_name} int"
    ).coalesce(1)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    majority_texts = [f"text {i}" for i in range(900)] + ["copy"] * 900
    labelled_df = make_labelled_df(
        spark, {"big": majority_texts, "small": ["x", "y"], None: ["z"]}
    )
    sample = sample_texts(labelled_df, "lang", "text", per_label=50)
    assert sample.labels == ["big", "small"] and 10 < len(sample.texts) <= 100
    assert sample.weights[sample.classes == 1].sum() / len(
        sample.texts
    ) == pytest.approx(2 / 1802)
    assert (
        sample.texts
        == sample_texts(labelled_df.repartition(3), "lang", "text", 50).texts
    )
    assert (
        0
        < len(
            "".join(sample_texts(labelled_df, "lang", "text", 50, 40).texts.to_pylist())
        )
        <= 40
    )


def test_ngram_profile_ignores_batching_case_and_non_letters():
    profiler = NgramProfiler()
    texts = ["Über den, Fluss", "", "12 !?", "über  den 7 fluss", "a"]
    batch_profiles = profiler.dense(pa.array(texts))
    assert (
        batch_profiles
        == np.vstack([profiler.dense(pa.array([text])) for text in texts])
    ).all()
    assert (batch_profiles[0] == batch_profiles[3]).all()
    assert np.linalg.norm(batch_profiles, axis=1) == pytest.approx([1, 0, 0, 1, 1])


@pytest.fixture(scope="module")
def language_model(spark):
    texts = {
        code: [generate_text(40, i, syllables) for i in range(40)]
        for code, syllables in LANGUAGES.items()
    }
    return fit_language_model(
        make_labelled_df(spark, {**texts, None: ["no label"], "zz": [None, "123"]})
    )


def test_distinguishes_similar_languages_within_a_family(spark, language_model):
    languages_by_family = {
        family: classifier.names
        for family, classifier in language_model.languages.items()
    }
    assert languages_by_family == {
        "germanic": ["da", "no", "sv"],
        "romance": ["es", "pt"],
        "other": ["xx"],
    }
    texts = [
        generate_text(80, 1000 + i, syllables)
        for syllables in LANGUAGES.values()
        for i in range(10)
    ]
    rows = sort_by_doc_id(
        identify_languages(make_documents_df(spark, texts), language_model)
    )
    assert [row.lang_pred for row in rows] == [
        code for code in LANGUAGES for _ in range(10)
    ]


def test_language_identification_handles_edge_cases(spark, language_model):
    mixed_language_text = generate_text(2000, 1, LANGUAGES["es"]) + generate_text(
        400_000, 1, LANGUAGES["xx"]
    )
    texts = [*EDGE_CASE_TEXTS, "12 + 3", mixed_language_text]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    rows = sort_by_doc_id(identify_languages(docs, language_model))
    has_letters = [any(map(str.isalpha, text or "")) for text in texts]
    assert (
        [row.lang_pred != "und" for row in rows]
        == [row.score > 0 for row in rows]
        == has_letters
    )
    assert rows[-1].lang_pred == "xx" and max(row.score for row in rows) <= 1

    filtered_df = filter_by_language_score(docs, language_model, min_score=0.5)
    assert sort_by_doc_id(filtered_df) == [
        doc for doc, row in zip(sort_by_doc_id(docs), rows) if row.score >= 0.5
    ]


def test_models_handle_empty_training_data_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [generate_text(50, 1)])
    lang_model = fit_language_model(empty_df.withColumn("lang", lit("en")))
    toxicity_model = fit_toxicity_model(
        empty_df, make_doc_values_df(spark, "toxic", [1])
    )
    quality_model = fit_quality_model(docs, make_doc_values_df(spark, "quality", []))
    assert identify_languages(docs, lang_model).first().lang_pred == "und"
    assert score_toxicity(docs, toxicity_model).first().score < 1e-4
    assert score_quality(docs, quality_model).first().kept
    assert identify_languages(empty_df, lang_model).collect() == []
    assert score_toxicity(empty_df, toxicity_model).collect() == []
    assert score_quality(empty_df, quality_model).collect() == []


def test_learns_sentence_toxicity_from_document_labels(spark):
    rng = random.Random(1)
    is_toxic = [i % 4 == 0 for i in range(240)]
    injected_words = [rng.choice(TOXIC_WORDS) if label else "" for label in is_toxic]
    texts = [
        f"{generate_text(60, i)[:-1]} {word} {generate_text(60, -i)}"
        for i, word in enumerate(injected_words, 1)
    ]
    labels_df = make_doc_values_df(spark, "toxic", [*map(int, is_toxic), None, 1, 7])
    train_df = with_conflicting_columns(make_documents_df(spark, [*texts, None]))
    model = fit_toxicity_model(train_df.union(train_df), labels_df.union(labels_df))
    assert sorted(model.words.to_pylist()) == sorted(TOXIC_WORDS)

    toxic_text = "Café first. You GROZZ, you! Fine again.\nSnerk"
    eval_texts = [
        toxic_text,
        f"{generate_text(400_000, 999)} blarg",
        generate_text(300, 998),
        *EDGE_CASE_TEXTS,
    ]
    rows = sort_by_doc_id(
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, eval_texts)), model
        )
    )
    assert [row.score >= 0.3 for row in rows] == [True, True] + [False] * (
        len(eval_texts) - 2
    )
    first, second = rows[0].offending
    assert (first.sentence, second.sentence) == ("You GROZZ, you! ", "Snerk")
    assert rows[0].n_sentences == 4
    assert toxic_text.encode()[first.start : first.end].decode() == first.sentence
    assert rows[0].score == pytest.approx(
        1 - (1 - first.score) * (1 - second.score), abs=1e-3
    )
    assert [span.sentence for span in rows[1].offending] == ["blarg"]
    assert [row.score for row in rows if not row.text] == [0, 0]


@given(
    st.lists(
        st.lists(st.sampled_from([*"ab #é\n\n\r\x0b\xa0", "a a a ", "b\n"])).map(
            "".join
        )
    )
)
@settings(max_examples=400, deadline=None)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()), CharacterClasses())
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_booster_enforces_monotonic_constraints():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        - 3 * features[:, 1] * features[:, 2]
    )
    labels = signal + rng.normal(0, 0.3, len(signal)) > 0.5

    def compute_probability_deltas(model, feature_index: int) -> np.ndarray:
        feature_grid = [
            np.where(np.arange(3) == feature_index, x / 40, features[:200])
            for x in range(41)
        ]
        return np.diff([model.probability(rows) for rows in feature_grid], axis=0)

    unconstrained, constrained = (
        Booster().fit(features, labels, np.ones(2000), directions)
        for directions in ([0] * 3, [1, -1, 0])
    )
    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.9
    assert ((constrained.probability(features) > 0.5) == labels).mean() > 0.75
    assert compute_probability_deltas(unconstrained, 0).min() < -0.1
    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 1).max() <= 1e-12
    )


def test_quality_scoring_handles_edge_cases(spark):
    clean_texts = [generate_text(80, seed) for seed in range(60)]
    # Inject symbols to create low-quality training examples.
    noisy_texts = [text.replace(" ", "## ") for text in clean_texts[:30]]
    labels_df = make_doc_values_df(
        spark, "quality", [1] * len(clean_texts) + [0] * len(noisy_texts) + [None, 1]
    )
    model = fit_quality_model(
        make_documents_df(spark, [*clean_texts, *noisy_texts, "unlabelled", None]),
        labels_df,
    )

    unseen_text = generate_text(100, seed=100)
    texts = [
        unseen_text,
        unseen_text.replace(" ", "$$ "),
        f"{unseen_text} {unseen_text}",
        generate_text(400_000, 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = sort_by_doc_id(
        score_quality(with_conflicting_columns(make_documents_df(spark, texts)), model)
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    quality_flags = [(row.base_failed, row.kept) for row in rows[:5]]
    assert quality_flags == [
        (False, True),
        (False, False),
        (True, False),
        (False, True),
        (True, False),
    ]


def test_classifier_jobs_meet_held_out_accuracy_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    languages_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(is_held_out())

    rows = queries.language_id(spark, data_dir).join(languages_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99

    rows = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02

    rows = queries.quality_rules(spark, data_dir).join(labels_df, "doc_id").collect()
    assert (
        np.mean([row.kept == row.quality for row in rows if not row.base_failed]) > 0.99
    )
