"""Test that tasks that write files directly produce correct results after a failure and retry."""

from pyspark import TaskContext
from tokenizers import Tokenizer

from ledgerlens.llm import queries, repeats, token_files
from ledgerlens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import sort_by_doc_id, make_documents_df, generate_text

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER)


def fail_first_attempt(task, marker_path):
    """Wrap a task so that its first attempt yields one batch, creates a marker file and fails."""

    def flaky_task(*args):
        for batch in task(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                marker_path.touch()
                raise OSError("a failure that is made up for the test")

    return flaky_task


def test_shards_from_failed_attempts_are_ignored(spark, tmp_path, monkeypatch):
    flaky_writer = fail_first_attempt(token_files._write_shards, tmp_path / "lost")
    monkeypatch.setattr(token_files, "_write_shards", flaky_writer)
    texts = [generate_text(40, seed) for seed in range(20)]
    corpus_dir = tmp_path / "corpus"
    token_files.write_token_files(
        make_documents_df(spark, texts), str(corpus_dir), TOKENIZER
    )

    index_rows = spark.read.parquet(f"{corpus_dir}/index").select("file").collect()
    assert {row.file for row in index_rows} < {
        file.name for file in (corpus_dir / "shards").iterdir()
    }
    expected = Tokenizer.from_file(TOKENIZER).encode_batch(
        texts, add_special_tokens=False
    )
    stored_rows = sort_by_doc_id(token_files.read_token_files(spark, str(corpus_dir)))
    assert [row.ids for row in stored_rows] == [
        [*encoding.ids, 0] for encoding in expected
    ]
    assert stored_rows[-1].start == sum(row.n_tokens for row in stored_rows[:-1])


def test_retried_index_task_finds_all_repeats_and_cleans_up_files(
    spark, tmp_path, monkeypatch
):
    marker_path = tmp_path / "lost"
    work_dir = tmp_path / "index"
    monkeypatch.setattr(
        repeats, "_match", fail_first_attempt(repeats._match, marker_path)
    )
    unique_prefixes = [generate_text(100, 1) + "-", generate_text(100, 2) + "+"]
    passage = generate_text(120, 3)
    docs = make_documents_df(spark, [prefix + passage for prefix in unique_prefixes])
    repeats_df = repeats.find_repeats(docs, work_dir=str(work_dir)).select(
        "row.doc_id", "kept"
    )

    assert [
        b"".join(row.kept).decode() for row in sort_by_doc_id(repeats_df)
    ] == unique_prefixes
    assert marker_path.exists() and not list(work_dir.iterdir())
