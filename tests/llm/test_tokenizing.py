"""Test token counts, encoding, decoding and token files against reference tokenizer libraries."""

import base64
import json
import random
import re
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, queries, varint
from ledgerlens.llm.characters import LETTER, NUMBER, SPACE, CharacterClasses
from ledgerlens.llm.pretokens import SPLIT_PATTERN, PieceCache, PreTokenizer
from ledgerlens.llm.ragged import Ragged
from ledgerlens.llm.token_counts import ArrayMerger, count_tokens
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.llm.transducer import Transducer
from ledgerlens.llm.utf8 import Utf8Stream
from ledgerlens.llm.vocabulary import (
    Merges,
    read_rank_file,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER)
RANKS = resolve_tokenizer_path(queries.TOKEN_RANKS)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf4\xff"

LONG_WORD = "".join(random.Random(1).choices("etaoinshr", k=20_000))
TEXTS = [*EDGE_CASE_TEXTS, LONG_WORD, generate_text(400_000, seed=1)]

edge_case_texts = st.lists(
    st.one_of(
        st.text(max_size=20),
        st.text(" \n\t  'stdmrevl1!=é日", max_size=30),
        st.text("ab ", max_size=40),
    ),
    max_size=6,
)


def build_reference_encoding(pattern: str, ranks: dict) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return build_reference_encoding(SPLIT_PATTERN, ranks)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.TOKEN_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    merges = read_rank_file(path)
    return (
        load_reference_encoding(path),
        Transducer(merges, max_transitions=500),
        ArrayMerger(merges),
    )


@pytest.mark.parametrize(
    "kind, pattern", [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")]
)
def test_character_classes_match_tiktoken(kind, pattern):
    text = "".join(
        chr(codepoint)
        for codepoint in range(0x110000)
        if not 0xD800 <= codepoint < 0xE000
    )
    reference = build_reference_encoding(pattern, SINGLE_BYTES)
    data = np.frombuffer(text.encode(), np.uint8)
    assert data[
        CharacterClasses().of_bytes(data) == kind
    ].tolist() == reference.encode_ordinary(text)


@given(edge_case_texts)
@settings(max_examples=300, deadline=None)
def test_transducer_and_array_merger_match_tiktoken(encoders, texts):
    reference, transducer, merger = encoders
    expected = [reference.encode_ordinary(text) for text in texts]
    column = pa.array(texts, pa.string())
    cache = PieceCache(
        PreTokenizer(), lambda pieces: transducer.encode(pieces.to_pylist()), 200
    )
    for _ in range(2):
        assert [ids.tolist() for ids in cache.encode(column)] == expected
    pieces, piece_indices = PreTokenizer().split(column)
    counts = merger.surviving_symbols(Ragged.from_binary(pieces))
    assert piece_indices.sums(counts[piece_indices.values]).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("word", [LONG_WORD[:3000], "a" * 1001, "=" * 999], ids=len)
def test_transducer_buffer_is_bounded(word):
    reference = load_reference_encoding(RANKS)
    emitted_ids = []
    bytes_emitted = 0
    steps = Transducer(read_rank_file(RANKS)).stream(char.encode() for char in word)
    for bytes_read, ids in enumerate(steps):
        emitted_ids += ids
        bytes_emitted += len(reference.decode_bytes(ids))
        assert bytes_read - bytes_emitted <= 200
    assert emitted_ids == reference.encode_ordinary(word)


@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
@settings(max_examples=500, deadline=None)
def test_utf8_stream_matches_builtin_decode_for_any_chunking(chunks):
    stream = Utf8Stream()
    chunks = list(map(bytes, chunks))
    parts = [*map(stream.feed, chunks), stream.finish()]
    assert "".join(part.decode() for part in parts) == b"".join(chunks).decode(
        errors="replace"
    )


def test_stream_decoder_emits_character_on_final_token():
    decoder = byte_bpe.StreamDecoder(read_rank_file(RANKS))
    ids = load_reference_encoding(RANKS).encode_ordinary("\U0001f9ea")
    assert [decoder.feed([token]) for token in ids] == [b"", b"", "\U0001f9ea".encode()]


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1))))
def test_varint_round_trip(values):
    assert (
        varint.unpack(*varint.pack(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_varint_byte_layout():
    control, data = varint.pack(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255], np.uint32)
    )
    assert (control, data) == (
        bytes([0b11100100, 0]),
        bytes([*range(1, 11), 255, 0, 0, 0]),
    )


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="lower rank"):
        Merges([(b"ab", b"c"), (b"a", b"b")], {**SINGLE_BYTES, b"abc": 256, b"ab": 257})
    config = json.loads(Path(TOKENIZER).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tmp_path / "prefixed.json")


def test_count_tokens_handles_edge_cases(spark, tokenizer):
    rows = sort_by_doc_id(
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, TEXTS)), TOKENIZER
        )
    )
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(text or "")) for text in TEXTS
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in TEXTS
    ]
    assert rows[0].result == rows[0]["a.b"] == {"mine": 1}
    assert count_tokens(make_documents_df(spark, []), TOKENIZER).collect() == []


@pytest.mark.parametrize("packed", [False, True])
def test_encode_and_decode_handle_edge_cases(spark, packed):
    reference = load_reference_encoding(RANKS)
    docs_df = with_conflicting_columns(make_documents_df(spark, TEXTS))
    rows = sort_by_doc_id(
        byte_bpe.decode(byte_bpe.encode(docs_df, RANKS, packed=packed), RANKS)
    )
    ids = [
        np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids for row in rows
    ]
    assert ids == [reference.encode_ordinary(text or "") for text in TEXTS]
    assert [row.decoded for row in rows] == [text or "" for text in TEXTS]
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents_df(spark, []), RANKS), RANKS
        ).collect()
        == []
    )


def test_decode_handles_invalid_token_sequences(spark):
    partial_char_id = load_reference_encoding(RANKS).encode_ordinary("\U0001f9ea")[0]
    ids = [
        None,
        [],
        [64, None, -5, 10**9, 65],
        [partial_char_id],
        [partial_char_id, 64],
    ]
    ids_df = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    decoded = [
        row.decoded
        for row in sort_by_doc_id(byte_bpe.decode(ids_df.coalesce(1), RANKS))
    ]
    assert decoded == ["", "", "a���b", "�", "�a"]


def test_token_files_round_trip_edge_cases_in_doc_id_order(
    crowded_spark, tokenizer, tmp_path
):
    rows = [(5 - index, text) for index, text in enumerate(TEXTS)]
    rows += [(None, "no id"), (3, "a second text"), *[(2**62, "copy")] * 3]
    docs_df = with_conflicting_columns(
        crowded_spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    out_dir = tmp_path / "with space"
    write_token_files(docs_df, str(out_dir), TOKENIZER)

    stored = sorted(
        read_token_files(crowded_spark, str(out_dir)).collect(), key=lambda r: r.start
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    end_offsets = np.cumsum([row.n_tokens for row in stored]).tolist()
    assert [row.start for row in stored] == [0, *end_offsets[:-1]]
    assert (
        sum(file.stat().st_size for file in out_dir.glob("shards/*"))
        < 1.4 * end_offsets[-1]
    )
    ranks = crowded_spark.read.parquet(str(out_dir / "ranks")).orderBy("rank").collect()
    assert [row["count"] for row in ranks] == sorted(
        (row["count"] for row in ranks), reverse=True
    )


def test_token_files_ignore_orphan_shards_and_detect_corruption(spark, tmp_path):
    out_dir = tmp_path / "corpus"
    write_token_files(
        make_documents_df(spark, ["one", "two"]), str(out_dir), TOKENIZER, end_id=70_000
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), str(out_dir), TOKENIZER)
    shard = next(out_dir.glob("shards/*.tok"))
    shard.with_name(re.sub("-.*", "-lost.tok", shard.name)).write_bytes(
        shard.read_bytes()[:20]
    )
    assert [row.ids[-1] for row in read_token_files(spark, str(out_dir)).collect()] == [
        70_000
    ] * 2

    # Deliberately corrupt the last byte of the shard.
    shard.write_bytes(shard.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(out_dir)).collect()


def test_token_files_round_trip_empty_corpus(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path / "corpus"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "corpus")).collect() == []


def test_tokenization_jobs_match_reference_tokenizer(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row.text
        for row in sort_by_doc_id(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ]
    ids = [np.array(encoding.ids, "<u4") for encoding in tokenizer.encode_batch(texts)]

    count_rows = sort_by_doc_id(queries.token_counts(spark, data_dir))
    assert [row[2:] for row in count_rows] == [(len(i), len(i) > 512) for i in ids]
    round_trip_rows = sort_by_doc_id(queries.bpe_round_trip(spark, data_dir))
    assert [row.ids_sha256 for row in round_trip_rows] == [
        sha256(i).hexdigest() for i in ids
    ]
    assert [row.decoded_sha256 for row in round_trip_rows] == [
        sha256(t.encode()).hexdigest() for t in texts
    ]
    stored = sort_by_doc_id(queries.token_files(spark, data_dir))
    assert [row.ids_crc32 for row in stored] == [
        zlib.crc32(i.tobytes() + bytes(4)) for i in ids
    ]
    assert stored[-1].start == sum(len(i) + 1 for i in ids[:-1])
