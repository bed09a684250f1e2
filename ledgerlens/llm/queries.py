"""Jobs that run the corpus operators on a directory of tables, returning one row per item.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, and ``embeddings`` (vec_id, embedding), each stored
as ``NAME.parquet``. Vocabulary files are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerlens.llm import byte_bpe, toxicity
from ledgerlens.llm.domains import fit_domain_model
from ledgerlens.llm.language import fit_language_model, identify_languages
from ledgerlens.llm.mixing import MixTargets, plan_mix
from ledgerlens.llm.neighbour_graph import build_graph
from ledgerlens.llm.neighbour_search import find_nearest_neighbours
from ledgerlens.llm.quality import fit_quality_model, score_quality
from ledgerlens.llm.repeats import PASSAGE_WORDS, find_repeats
from ledgerlens.llm.simhash import group_near_duplicates
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.llm.training import is_held_out
from ledgerlens.llm.vocabulary import resolve_tokenizer_path
from ledgerlens.sources.scratch import new_scratch_path
from ledgerlens.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 512
DOMAIN_LABEL = "lang"
# Any cap on the sampling rate would leave a sufficiently small domain below its target.
MIX_TARGETS = MixTargets(max_rate=math.inf)
NEIGHBOURS = 5
QUERY_ID_DIVISOR = 50


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents", "doc_id", "text")


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return _read(spark, data_dir, "labels", "doc_id", label).filter(~is_held_out())


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length."""
    counts_df = count_tokens(
        _read_texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(TOKEN_RANKS, tokenizer_dir)
    return byte_bpe.encode(
        _read_texts(spark, data_dir), ranks_path, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    output_path = out_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        output_path,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    tokens_df = read_token_files(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and flag documents that pass the heuristic and model filters."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "score"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.drop("lang"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and return its highest-scoring offending sentence."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    scored_sentences = transform(
        "offending", lambda sentence: sentence.dropFields("start", "end")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("offending").alias("n_offending"),
        array_max(scored_sentences)["sentence"].alias("worst_sentence"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, data_dir), keep=["doc_id"])
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("row.doc_id", fingerprint_hex, "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages, returning each document's removed size and remaining-text digest.

    Removed spans are at least 400 bytes long. ``n_passage_bytes`` counts the bytes in repeated
    passages of more than 50 words, which may be shorter than 400 bytes, and
    ``has_repeated_passage`` flags documents that contain one.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    # The casts only reinterpret the bytes, which may contain partial UTF-8 characters.
    remaining_bytes = array_join(col("kept").cast("array<string>"), "").cast("binary")
    return find_repeats(
        _read_texts(spark, data_dir), keep=["doc_id"], min_words=PASSAGE_WORDS
    ).select(
        "row.doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(remaining_bytes, 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_passage_bytes"),
        (size("passages") > 0).alias("has_repeated_passage"),
    )


def domain_mix(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    label: str = DOMAIN_LABEL,
) -> DataFrame:
    """Compute each document's sampling rate and copy count to reach the target domain mix.

    Domains are the values of the ``label`` column. ``domain`` is a document's most likely domain
    and ``membership`` is its probability. The last two columns are that domain's target and
    expected token counts in the mix.
    """
    docs = _read(spark, data_dir, "documents", "*")
    model = fit_domain_model(docs, label)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    plan, rates = plan_mix(
        docs, model, tokenizer_path, MIX_TARGETS, keep=["doc_id", "source"]
    )
    top_domain_index = array_position("posterior", array_max("posterior")) - 1
    return plan.select(
        "row.*",
        lit(model.domains)[top_domain_index].alias("domain"),
        array_max("posterior").alias("membership"),
        "n_tokens",
        "rate",
        "copies",
        lit(rates.target_tokens.tolist())[top_domain_index].alias(
            "domain_target_tokens"
        ),
        lit(rates.expected_tokens.tolist())[top_domain_index].alias(
            "domain_expected_tokens"
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each id divisible by 50."""
    vectors = _read(spark, data_dir, "embeddings", "vec_id", "embedding")
    queries = vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0)
    return find_nearest_neighbours(build_graph(vectors), queries, NEIGHBOURS)
