"""Test how each corpus pipeline stage filters and transforms its input."""

import pytest

import corpus_pipeline
from ledgerlens.llm import byte_bpe, queries
from ledgerlens.llm.vocabulary import read_rank_file, resolve_tokenizer_path
from ledgerlens.sources.folders import list_dir
from ledgerlens.sources.scratch import get_scratch_dir, stash
from tests.llm.texts import LANGUAGES, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {
        i: generate_text(150, i, LANGUAGES["da" if i < 50 else "es"]) for i in range(60)
    }
    long_text = generate_text(20_000, 100, LANGUAGES["da"])
    passage = generate_text(90, 101, LANGUAGES["da"])
    texts = {
        **clean_texts,
        60: long_text,
        61: f"{long_text} more",
        62: clean_texts[0],
        63: None,
        64: "",
        65: "1 + 2",
    }
    unique_prefixes = {
        i: generate_text(150, i, LANGUAGES["da"]) + delimiter
        for i, delimiter in ((66, "-"), (67, "+"))
    }
    texts |= {i: prefix + passage for i, prefix in unique_prefixes.items()} | {
        68: passage
    }
    rows = [
        (i, text, "es" if 50 <= i < 60 else "da", "web", None)
        for i, text in texts.items()
    ]
    rows += [rows[3], (None, generate_text(99, 102, LANGUAGES["da"]), None, None, None)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    )

    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stash(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    ids_by_stage = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }

    assert {*texts, None} - set(ids_by_stage["language_id"]) == {63, 64, 65}
    assert set(ids_by_stage["language_id"]) - set(ids_by_stage["simhash_dedup"]) == {
        61,
        62,
    }
    assert (
        ids_by_stage["language_id"].count(3),
        ids_by_stage["simhash_dedup"].count(3),
    ) == (2, 1)

    deduplicated_texts = {row.doc_id: row.text for row in results["suffix_array_dedup"]}
    assert deduplicated_texts == {
        **clean_texts,
        60: long_text,
        **unique_prefixes,
        None: rows[-1][1],
    }
    assert all(row.n_chars == len(row.text) for row in results["suffix_array_dedup"])

    spanish_count = sum(row.lang == "es" for row in results["domain_mix"])
    assert spanish_count > 20 and len(results["domain_mix"]) - spanish_count < 52

    decoder = byte_bpe.StreamDecoder(
        read_rank_file(resolve_tokenizer_path(queries.TOKEN_RANKS))
    )
    assert sorted(ids_by_stage["bpe_encoding"], key=repr) == sorted(
        ids_by_stage["domain_mix"], key=repr
    )
    assert all(
        decoder.decode(r.ids) == deduplicated_texts[r.doc_id].encode()
        for r in results["bpe_encoding"]
    )


def test_removes_repeated_passages_over_50_words_regardless_of_byte_length(spark):
    over_limit, at_limit = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("a", 51), ("b", 50))
    )
    rewrapped = over_limit.replace(" ", "\n")
    few_long_words = generate_text(100, 1).replace(" ", "_")
    assert (
        len(over_limit) < 400 < len(few_long_words) and len(few_long_words.split()) < 50
    )
    texts = [
        f"one {over_limit} two",
        f"three\t{rewrapped}",
        over_limit,
        f"four {at_limit}",
        f"{at_limit} five",
    ]
    texts += [f"six-{few_long_words}", f"seven+{few_long_words}"]
    rows = [(i, text, "en", "web", None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)

    deduplicated_rows = corpus_pipeline.cut_repeated_passages(
        spark, docs.coalesce(2), "unused"
    ).collect()
    expected = {
        0: "one  two",
        1: "three\t",
        3: texts[3],
        4: texts[4],
        5: "six-",
        6: "seven+",
    }
    assert {row.doc_id: row.text for row in deduplicated_rows} == expected


@pytest.mark.parametrize("count", [0, 5])
def test_run_cleans_up_intermediate_outputs(spark, tmp_path, count):
    rows = [(i, generate_text(50, i), "en", "web", None) for i in range(count)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    entries_before = list_dir(spark, get_scratch_dir(spark))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id for row in encoded_df.collect()) == list(range(count))
    assert len(set(list_dir(spark, get_scratch_dir(spark))) - set(entries_before)) == 1
