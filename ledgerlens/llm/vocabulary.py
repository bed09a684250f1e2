"""Read byte-level BPE vocabularies as ordered lists of merges."""

import base64
import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np

NUM_BYTE_SYMBOLS = 256

# Tokenizer files store these bytes as is and remap the rest to U+0100, U+0101 and so on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Merges:
    """A BPE vocabulary whose *symbols* are numbered in merge order.

    Symbols 0 to 255 are the bytes, and symbol ``256 + r`` is produced by the rank ``r`` merge of
    the two symbols ``pairs[r]``. ``tokens[symbol]`` is its bytes and ``ids[symbol]`` its token id.
    """

    def __init__(
        self, pairs: list[tuple[bytes, bytes]], ids: dict[bytes, int], special_tokens=()
    ):
        symbols = {bytes([byte]): byte for byte in range(NUM_BYTE_SYMBOLS)}
        if not symbols.keys() <= ids.keys():
            raise ValueError("the vocabulary lacks a token for some byte")
        for left, right in pairs:
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"{left + right!r} is not made once from tokens of lower rank"
                )
            symbols[left + right] = len(symbols)
        self.pairs = np.array(
            [[symbols[a], symbols[b]] for a, b in pairs], np.int32
        ).reshape(-1, 2)
        self.tokens = list(symbols)
        self.ids = np.array([ids[token] for token in symbols], np.int32)
        self.specials: tuple[bytes, ...] = tuple(special_tokens)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path. ``directory`` defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_json(path: str) -> Merges:
    """Read the merges and added tokens of a byte-level BPE in the ``tokenizers`` library's format.

    Raises ``ValueError`` if the tokenizer uses a normalizer or any other pre-tokenization scheme.
    """
    return _parse_tokenizer_json(Path(path).read_bytes())


def read_rank_file(path: str) -> Merges:
    """Reconstruct the merges from a ``tiktoken`` file of base64 tokens and their ranks."""
    return _parse_ranks(Path(path).read_bytes())


@lru_cache(maxsize=2)
def _parse_tokenizer_json(content: bytes) -> Merges:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only a plain byte-level BPE tokenizer is supported")

    non_printable_bytes = sorted(set(range(NUM_BYTE_SYMBOLS)) - set(_PRINTABLE_BYTES))
    to_latin1 = dict(enumerate(non_printable_bytes, NUM_BYTE_SYMBOLS))

    def to_bytes(token: str) -> bytes:
        return token.translate(to_latin1).encode("latin-1")

    special_tokens = [token["content"] for token in added_tokens]
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Merges(
        [(to_bytes(left), to_bytes(right)) for left, right in merges],
        {
            to_bytes(token): id_
            for token, id_ in model["vocab"].items()
            if token not in special_tokens
        },
        [special.encode() for special in special_tokens],
    )


@lru_cache(maxsize=2)
def _parse_ranks(content: bytes) -> Merges:
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merged_tokens = sorted((token for token in ranks if len(token) > 1), key=ranks.get)
    return Merges([_find_last_merge(token, ranks) for token in merged_tokens], ranks)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Merge the token's bytes in rank order and return the last remaining pair."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(parts[i] + parts[i + 1], np.inf) for i in range(len(parts) - 1)
        ]
        merge_idx = pair_ranks.index(min(pair_ranks))
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    return parts[0], parts[1]
