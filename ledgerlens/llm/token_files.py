"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their frequency rank, so the most frequent ids take one byte in the
:mod:`ledgerlens.llm.varint` encoding. A corpus directory contains:

``ranks/``
    Parquet: ``rank``, ``token_id`` and ``count`` for every id in the corpus.
``shards/*.tok``
    Blocks of documents, sorted by document id when read in file name order. Each block consists of
    the ``BLOCK_HEADER``, one ``BLOCK_ENTRY`` per document, the control bytes and the data bytes.
``index/``
    Parquet: ``file``, ``offset`` and ``size`` of each block, plus ``start``, its token offset in
    the corpus. The index is written last. Unlisted shards are orphan files from failed tasks.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlens.llm import varint
from ledgerlens.llm.batches import (
    Fields,
    add_worker_columns,
    iter_slices,
    text_or_empty,
)
from ledgerlens.llm.pretokens import PieceCache, PreTokenizer
from ledgerlens.llm.ragged import Ragged, run_starts
from ledgerlens.llm.vocabulary import read_tokenizer_json
from ledgerlens.operators.ordered import BlockedWindow
from ledgerlens.sources.folders import exists, qualify_path
from ledgerlens.sources.scratch import drop_materialized, stash

MAGIC = b"TOK1"
# Magic bytes, document count, control byte count and CRC-32 of the block body.
BLOCK_HEADER = "<4sIII"
BLOCK_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_RANKS_SCHEMA = "rank int, token_id int, count long"
_BLOCKS_SCHEMA = "position long, file string, offset long, size long, n_tokens long"
_INDEX_SCHEMA = "file string, offset long, size long, start long"
_PIECES_PER_CALL = 256
_BLOCKS_PER_TASK = 32
# monotonically_increasing_id stores the partition id above the low 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text, append ``end_id`` and write the corpus sorted by ``doc_id``.

    Null text is treated as empty and encodes to just ``end_id``. Null ids sort first. Rows with
    duplicate ids are all written, ordered by text hash. Long texts are never truncated, other
    columns are ignored, and empty input produces an empty corpus. ``folder`` must not exist yet,
    and must be on a file system that both Spark and PyArrow can access from every executor.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    sorted_docs = _sort_with_position(
        docs.select(col(doc_id).cast("long"), text_or_empty(text))
    )
    encoded, id_type = _encode_documents(sorted_docs, tokenizer_path, end_id)
    tokens = stash(encoded.select("position", "doc_id", "ids"))

    ranks = _compute_frequency_ranks(tokens, id_type)
    spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/ranks"
    )
    shards = f"{qualify_path(spark, folder)}/shards"
    write_fn = partial(_write_shards, shards, ranks["token_id"].to_numpy(), id_type)
    blocks = stash(tokens.mapInArrow(write_fn, _BLOCKS_SCHEMA))
    window = BlockedWindow([], col("position"), _ROWS_PER_PARTITION)
    running_totals = window.sums(blocks, end=col("n_tokens"))
    start = (col("end") - col("n_tokens")).alias("start")
    running_totals.select("file", "offset", "size", start).write.parquet(
        f"{folder}/index"
    )
    drop_materialized(tokens, blocks)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array of integers or, if ``packed``, a binary value of little-endian 32-bit ids.
    The read fails if a block is corrupt.
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _BLOCKS_PER_TASK
    )
    shards = f"{qualify_path(spark, folder)}/shards"
    return index.repartitionByRange(num_partitions, "start").mapInArrow(
        partial(_read_blocks, shards, ranks["token_id"].to_numpy(), packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def _sort_with_position(docs: DataFrame) -> DataFrame:
    """Sort by id and add a monotonically increasing ``position``.

    The input partition id acts as a tiebreaker to reduce skew from identical rows.
    """
    rows = docs.toDF("doc_id", "text").withColumn("origin", spark_partition_id())
    sorted_docs = rows.orderBy("doc_id", xxhash64("text"), "origin")
    return sorted_docs.withColumn("position", monotonically_increasing_id())


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Add binary ``ids`` packed in the smallest dtype that fits; return the DataFrame and dtype."""
    config = Path(tokenizer_path).read_bytes()
    special_tokens = read_tokenizer_json(tokenizer_path).specials
    vocabulary = Tokenizer.from_buffer(config).get_vocab()
    token_sizes = np.zeros(max(end_id, *vocabulary.values()) + 1, np.int32)
    for token, token_id in vocabulary.items():
        token_sizes[token_id] = len(
            token.encode() if token.encode() in special_tokens else token
        )
    id_type = np.min_scalar_type(len(token_sizes) - 1)

    def encode_slices(texts: Iterator[pa.Array]) -> Iterator[Fields]:
        # Each task has one core, and every tokenizer thread would hold additional memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        encoder = PieceCache(
            PreTokenizer(special_tokens),
            partial(_encode_pieces, tokenizer, token_sizes),
        )
        for ids in map(encoder.encode, texts):
            ids_with_eos = np.insert(
                ids.values.astype(id_type), ids.offsets[1:], end_id
            )
            yield {
                "ids": Ragged.from_lengths(ids_with_eos, ids.lengths + 1).to_binary()
            }

    return add_worker_columns(docs, col("text"), "ids binary", encode_slices), id_type


def _encode_pieces(
    tokenizer: Tokenizer, token_sizes: np.ndarray, pieces: pa.Array
) -> Ragged:
    """Encode each piece as token ids, using token byte lengths to recover piece boundaries."""
    words = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    chunks = [
        words[i : i + _PIECES_PER_CALL] for i in range(0, len(words), _PIECES_PER_CALL)
    ]
    encodings = tokenizer.encode_batch_fast(
        chunks, is_pretokenized=True, add_special_tokens=False
    )
    ids = Ragged.from_lists([encoding.ids for encoding in encodings], np.int32).values
    byte_offsets = np.append(0, np.cumsum(token_sizes[ids], dtype=np.int64))
    return Ragged(ids, byte_offsets.searchsorted(Ragged.from_binary(pieces).offsets))


def _compute_frequency_ranks(tokens: DataFrame, id_type: np.dtype) -> pa.Table:
    """Rank token ids by corpus frequency. The result is bounded by the vocabulary size."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for ids in (chunk for batch in batches for chunk in iter_slices(batch["ids"])):
            counts = np.bincount(
                Ragged.from_binary(ids, id_type).values, minlength=len(totals)
            )
            totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch(
            {"token_id": seen_ids.astype(np.int32), "count": totals[seen_ids]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_ids, "token_id int, count long"
    )
    counts = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = counts.sort_by([("count", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(range(len(ranked)), pa.int32()))


def _write_shards(
    shards: str,
    ranked_ids: np.ndarray,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each run of consecutive documents to a shard named uniquely per task attempt."""
    id_to_rank = np.zeros(ranked_ids.max(initial=0) + 1, np.uint32)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    file_system, root = FileSystem.from_uri(shards)
    file_system.create_dir(root)
    for run_start, blocks in groupby(_iter_blocks(batches), key=lambda block: block[0]):
        file_name, entries = f"{run_start:020}-{uuid.uuid4().hex[:12]}.tok", []
        with file_system.open_output_stream(f"{root}/{file_name}") as file:
            for _, rows in blocks:
                ids = Ragged.from_binary(rows["ids"], id_type)
                block = _pack_block(
                    rows["doc_id"], Ragged(id_to_rank[ids.values], ids.offsets)
                )
                position, offset = rows["position"][0].as_py(), file.tell()
                entries.append(
                    (position, file_name, offset, file.write(block), len(ids.values))
                )
        columns = [pa.array(column) for column in zip(*entries, strict=True)]
        yield pa.record_batch(
            columns, ["position", "file", "offset", "size", "n_tokens"]
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield blocks of consecutive rows, each with the start position of its contiguous run."""
    run_start = next_position = None
    for batch in batches:
        positions = batch["position"].to_numpy()
        for start, end in pairwise(
            [*run_starts(positions - np.arange(len(batch))), len(batch)]
        ):
            run_start = (
                run_start if positions[start] == next_position else positions[start]
            )
            next_position = positions[end - 1] + 1
            for ids in iter_slices(batch["ids"][start:end]):
                yield run_start, batch[start : start + len(ids)]
                start += len(ids)


def _pack_block(doc_ids: pa.Array, ranks: Ragged) -> bytes:
    entries = np.zeros(len(ranks), BLOCK_ENTRY)
    entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), pc.is_valid(doc_ids)
    entries["n_tokens"] = ranks.lengths
    control, data = varint.pack(ranks.values)
    body = b"".join([entries.tobytes(), control, data])
    return (
        struct.pack(BLOCK_HEADER, MAGIC, len(entries), len(control), zlib.crc32(body))
        + body
    )


def _unpack_block(block: bytes) -> tuple[pa.Array, Ragged]:
    magic, n_docs, n_control, checksum = struct.unpack_from(BLOCK_HEADER, block)
    body = memoryview(block)[struct.calcsize(BLOCK_HEADER) :]
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a block of the token files is damaged")
    entries = np.frombuffer(body, BLOCK_ENTRY, n_docs)
    payload = body[entries.nbytes :]
    lengths = entries["n_tokens"]
    ranks = varint.unpack(payload[:n_control], payload[n_control:], lengths.sum())
    return pa.array(entries["doc_id"], mask=~entries["has_id"]), Ragged.from_lengths(
        ranks, lengths
    )


def _read_blocks(
    shards: str, ranked_ids: np.ndarray, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(shards)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{entry['file']}") as file:
            doc_ids, ranks = _unpack_block(file.read_at(entry["size"], entry["offset"]))
        ids = Ragged(ranked_ids.take(ranks.values), ranks.offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": (
                    ids.to_binary().cast(pa.binary()) if packed else ids.to_list_array()
                ),
            }
        )
