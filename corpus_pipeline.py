"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, raise_error, when

from ledgerlens.llm import byte_bpe
from ledgerlens.llm.batches import text_or_empty
from ledgerlens.llm.domains import fit_domain_model
from ledgerlens.llm.language import fit_language_model, filter_by_language_score
from ledgerlens.llm.mixing import apply_mix, plan_mix
from ledgerlens.llm.queries import DOMAIN_LABEL, MIX_TARGETS, TOKEN_RANKS, TOKENIZER
from ledgerlens.llm.repeats import PASSAGE_WORDS, remove_repeats
from ledgerlens.llm.simhash import drop_near_duplicates
from ledgerlens.llm.training import is_held_out
from ledgerlens.llm.vocabulary import resolve_tokenizer_path
from ledgerlens.session import build_session
from ledgerlens.sources.scratch import drop_materialized, stash, stash_scope
from ledgerlens.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or a low-confidence language prediction."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents left empty as a result.

    A passage is at least 400 bytes or more than 50 words long.
    """
    deduped_df = remove_repeats(docs, min_words=PASSAGE_WORDS)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large domains and upsample small ones. Repeated rows keep their original id."""
    model = fit_domain_model(docs, DOMAIN_LABEL)
    plan, _ = plan_mix(docs, model, resolve_tokenizer_path(TOKENIZER), MIX_TARGETS)
    return apply_mix(plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``ids``, failing if the ids do not round-trip."""
    text_df = docs.select("doc_id", "lang", "source", "text")
    encoded_df = byte_bpe.encode(
        text_df, resolve_tokenizer_path(TOKEN_RANKS), round_trip=True
    )
    is_valid = col("decoded") == text_or_empty("text")
    ids = when(is_valid, col("ids")).otherwise(
        raise_error("token ids do not give their text")
    )
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", ids.alias("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("domain_mix", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``. Empty input returns no rows.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage. When a stage finishes, its temporary tables and the previous stage's output are deleted.
    """
    docs = source_df = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        with stash_scope(spark) as retain:
            previous_df, docs = docs, retain(stash(stage(spark, docs, data_dir)))
        if previous_df is not source_df:
            drop_materialized(previous_df)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out", help="a new folder for the encoded documents, as Parquet"
    )
    args, spark = parser.parse_args(), build_session()
    with stash_scope(spark):
        run(spark, args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
