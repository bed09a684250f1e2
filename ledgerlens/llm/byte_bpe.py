"""Encode documents to byte-level BPE token ids and decode ids to text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlens.llm.batches import Fields, add_worker_columns, text_or_empty
from ledgerlens.llm.pretokens import PieceCache, PreTokenizer
from ledgerlens.llm.ragged import Ragged
from ledgerlens.llm.transducer import Transducer
from ledgerlens.llm.utf8 import REPLACEMENT, Utf8Stream
from ledgerlens.llm.vocabulary import Merges, read_rank_file

DECODE_CHUNK_IDS = 1 << 16


def encode(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and the token ``ids`` of each text, matching ``tiktoken`` output.

    ``ids`` is an array of integers or, if ``packed``, a binary value of little-endian 32-bit ids,
    which is cheaper to transfer. There are no special tokens. A null or empty text has no ids. Rows
    are encoded independently, so duplicate rows get identical ids. Texts are never truncated, empty
    input gives empty output, and existing columns with an output column's name are overwritten.

    ``round_trip`` also adds ``decoded`` as :func:`decode` would, without a second Python process.
    """
    merges = read_rank_file(ranks_path)

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        transducer = Transducer(merges)
        decoder = StreamDecoder(merges)
        encoder = PieceCache(
            PreTokenizer(), lambda pieces: transducer.encode(pieces.to_pylist())
        )
        for ids in map(encoder.encode, slices):
            column = ids.to_binary() if packed else ids.to_list_array()
            decoded = list(map(decoder.decode, ids)) if round_trip else None
            yield {"n_tokens": ids.lengths, "ids": column, "decoded": decoded}

    schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
    schema += ", decoded string" if round_trip else ""
    return add_worker_columns(docs, text_or_empty(text_col), schema, encode_slices)


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` text column from token ids in either format produced by :func:`encode`.

    A null sequence decodes to an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    Empty input gives empty output, and an existing ``decoded`` column is overwritten.
    """
    merges = read_rank_file(ranks_path)

    def decode_slices(slices: Iterator[pa.Array]) -> Iterator[Fields]:
        decoder = StreamDecoder(merges)
        for sequences in slices:
            yield {
                "decoded": [
                    decoder.decode(sequence) for sequence in _to_id_sequences(sequences)
                ]
            }

    return add_worker_columns(df, col(ids_col), "decoded string", decode_slices)


def _to_id_sequences(column: pa.Array) -> Ragged:
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return Ragged.from_binary(column.fill_null(b""), np.int32)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return Ragged.from_lengths(column.flatten().fill_null(-1).to_numpy(), lengths)


class StreamDecoder:
    """Decodes ids incrementally. A character that spans tokens is emitted with its last token."""

    def __init__(self, merges: Merges):
        tokens = [REPLACEMENT] * (merges.ids.max() + 2)
        for token, token_id in zip(merges.tokens, merges.ids.tolist(), strict=True):
            tokens[token_id] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._characters = Utf8Stream()

    def feed(self, ids: Sequence[int]) -> bytes:
        """Consume more ids and return the UTF-8 bytes of the characters they complete."""
        unknown_id = len(self._tokens) - 1
        clamped_ids = np.minimum(np.asarray(ids, np.int64).view(np.uint64), unknown_id)
        return self._characters.feed(
            Ragged.from_binary(self._tokens.take(clamped_ids)).values.tobytes()
        )

    def finish(self) -> bytes:
        """Flush the decoder and reset it for the next text."""
        return self._characters.finish()

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode a complete id sequence to UTF-8 bytes."""
        starts = range(0, len(ids), DECODE_CHUNK_IDS)
        chunks = [self.feed(ids[start : start + DECODE_CHUNK_IDS]) for start in starts]
        return b"".join([*chunks, self.finish()])
