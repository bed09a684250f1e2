"""Test SimHash grouping and repeated-passage detection against brute-force references."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import queries
from ledgerlens.llm.anchors import compress_anchor_runs, split_into_pieces
from ledgerlens.llm.bitslices import find_pairs_within_radius
from ledgerlens.llm.bwt import build_index
from ledgerlens.llm.ragged import Ragged
from ledgerlens.llm.repeats import find_repeats, remove_repeats
from ledgerlens.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    group_near_duplicates,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_fingerprint_components(
    fingerprints: list[int], radius: int = 3
) -> list[int]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= radius]
    return list(reference_component_ids(range(len(fingerprints)), edges).values())


def reference_remove_repeats(
    texts: list[bytes], width: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    results = []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - width + 1):
            if counts[text[pos : pos + width]] > 1:
                removed_mask[pos : pos + width] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append((list(map(tuple, spans.tolist())), remaining))
    return results


def reference_repeated_passages(texts: list[bytes], width: int) -> list[list]:
    """Return the byte spans covered by repeated word n-grams in each text."""

    def extract_ngrams(text: bytes) -> list[tuple]:
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        ngrams = (words[pos : pos + width] for pos in range(len(words) - width + 1))
        return [
            (tuple(word[0] for word in ngram), ngram[0].start(), ngram[-1].end())
            for ngram in ngrams
        ]

    counts = Counter(ngram for text in texts for ngram, _, _ in extract_ngrams(text))
    results = []
    for text in texts:
        repeated_mask = np.zeros(len(text), bool)
        for ngram, start, end in extract_ngrams(text):
            repeated_mask[start:end] |= counts[ngram] > 1
        spans = np.flatnonzero(
            np.diff(repeated_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(list(map(tuple, spans.tolist())))
    return results


def make_fingerprint_cluster(
    centre: int, size: int, rng: random.Random, bits: int = 64
) -> list[int]:
    bit_flips = (rng.sample(range(bits), rng.randint(0, 7)) for _ in range(size))
    return [centre ^ sum(1 << bit for bit in positions) for positions in bit_flips]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    rng = random.Random(radius)
    fingerprints = make_fingerprint_cluster(0, 150, rng) + make_fingerprint_cluster(
        2**64 - 1, 150, rng
    )
    buckets = sorted(rng.choices(range(5), [1, 100, 3, 30, 1], k=len(fingerprints)))
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), np.array(buckets), radius
    )
    assert sorted(pair for left, right in batches for pair in zip(left, right)) == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if buckets[i] == buckets[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_skewed_buckets_preserves_connected_components(crowded_spark):
    rng = random.Random(1)
    fingerprints = make_fingerprint_cluster(2**63, 250, rng, bits=20) + [
        rng.getrandbits(64) for _ in range(100)
    ]
    fingerprints = sorted(
        {
            *fingerprints,
            *(
                variant
                for centre in fingerprints[-40:]
                for variant in make_fingerprint_cluster(centre, 3, rng)
            ),
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = crowded_spark.createDataFrame(pa.table({"fingerprint": signed}))
    edges = build_hamming_edges(fingerprints_df, radius=3, bucket_size=40).collect()
    pairs = [(signed.index(a), signed.index(b)) for a, b in edges]
    assert list(
        reference_component_ids(range(len(fingerprints)), pairs).values()
    ) == reference_fingerprint_components(fingerprints)


def test_simhash_grouping_handles_edge_cases_and_skew(crowded_spark):
    base = generate_text(3000, seed=1)
    near_duplicates = [
        base.upper(),
        base.replace(" ", "\t "),
        f"{base} extra",
        f"Extra {base}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, seed=2),
        "two Words",
        base,
        *near_duplicates,
        *["a hot text"] * 12,
    ]
    docs = with_conflicting_columns(make_documents_df(crowded_spark, texts))
    rows = sorted(group_near_duplicates(docs).collect(), key=lambda row: row.row.doc_id)

    fingerprints = list(map(plain_fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == reference_fingerprint_components(
        fingerprints
    )
    assert {rows[texts.index(text)].component_id for text in near_duplicates} == {
        texts.index(base)
    }
    assert all(row.is_first == (row.row.doc_id == row.component_id) for row in rows)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter([(7, text_a), (7, text_b), (None, text_c)])
    assert Counter(row[:2] for row in deduplicated_df.collect()) == expected


small_alphabet_bytes = st.sampled_from(b"\x00aab\xff")
byte_strings = st.lists(
    st.lists(small_alphabet_bytes, max_size=25).map(bytes), min_size=1
)


@given(byte_strings, st.integers(1, 60))
@settings(max_examples=60, deadline=None)
def test_bwt_index_matches_naive_suffix_sort(tmp_path_factory, strings, chunk_size):
    work_dir = tmp_path_factory.mktemp("index")
    collection = Ragged.from_binary(pa.array(strings))
    index = build_index(collection, work_dir.as_uri(), chunk_size)

    suffixes = [
        (s[pos:], i, pos) for i, s in enumerate(strings) for pos in range(len(s) + 1)
    ]
    suffixes.sort(key=lambda suffix: (suffix[0], -len(strings[suffix[1]])))
    lcp = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *lcp]
    assert index.bwt.tolist() == [
        strings[i][pos - 1] if pos else 0 for _, i, pos in suffixes
    ]
    longest_matches = zip(suffixes, map(max, [0, *lcp], [*lcp, 0]), strict=True)
    matches_in_text_order = sorted(
        (i, pos, length) for (suffix, i, pos), length in longest_matches if suffix
    )
    assert index.longest_matches(collection).tolist() == [
        length for _, _, length in matches_in_text_order
    ]
    assert not list(work_dir.iterdir())


@given(byte_strings, st.integers(1, 9), st.integers(1, 9))
@settings(max_examples=300, deadline=None)
def test_equal_windows_get_equal_anchors(strings, width, stride):
    stride = min(stride, width)
    pieces = split_into_pieces(Ragged.from_binary(pa.array(strings)), width, stride)
    anchor_by_window, positions = {}, []
    for string_index, start, count, anchor, is_periodic in zip(*pieces, strict=True):
        windows = [
            strings[string_index][pos : pos + width]
            for pos in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert count <= stride and (is_periodic or len(set(windows)) == count)
        positions += [(string_index, pos) for pos in range(start, start + count)]
    assert positions == [
        (i, pos) for i, s in enumerate(strings) for pos in range(len(s) - width + 1)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_anchor_run_compression_preserves_window_equality(seed):
    rng, width, stride = random.Random(seed), 30, 10
    patterns = [bytes(rng.choices(b"ab", k=size)) for size in (1, 3, 7, 25)]
    text = b"".join(rng.choice(patterns) * rng.randint(1, 9) for _ in range(150))
    pieces = split_into_pieces(Ragged.from_lists([text], "u1"), width, stride)
    _, starts, counts, anchors, is_periodic = pieces
    raw_pieces = [
        text[start : start + count + width - 1] for start, count in zip(starts, counts)
    ]
    is_compressible = ~np.isin(anchors, anchors[is_periodic])
    compressed_pieces = map(
        bytes,
        compress_anchor_runs(
            Ragged.from_lists(raw_pieces, "u1"), is_compressible, width, stride
        ),
    )
    pairs = {
        (raw[pos : pos + width], compressed[pos : pos + len(compressed) - count + 1])
        for raw, compressed, count in zip(
            raw_pieces, compressed_pieces, counts, strict=True
        )
        for pos in range(count)
    }
    assert (
        len(pairs)
        == len({raw for raw, _ in pairs})
        == len({compressed for _, compressed in pairs})
    )
    assert any(len(compressed) < width for _, compressed in pairs)


@pytest.mark.parametrize("pieces_per_anchor", [1024, 3])
def test_byte_level_repeats_handle_edge_cases_and_skew(
    crowded_spark, pieces_per_anchor
):
    width = 100
    passage = generate_text(30, seed=1)
    intra_doc_repeat = generate_text(40, seed=2)
    at_threshold, below_threshold, split_text = (
        generate_text(60, seed)[:size] for seed, size in ((3, 100), (4, 99), (5, 150))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(20, 100 + i)}{passage}{generate_text(i, 200 + i)}"
            for i in range(15)
        ),
        *[generate_text(50, seed=6)] * 10,
        f"{intra_doc_repeat}|{intra_doc_repeat}",
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (at_threshold, below_threshold)
            for delimiter in "12"
        ),
        *(split_text, split_text[:75], split_text[75:]),
        *("x" * 100, "y" * 101, "1" + "abc" * 35 + "2"),
        f"{generate_text(20_000, seed=7)}{passage}",
    ]
    docs = with_conflicting_columns(make_documents_df(crowded_spark, texts))
    repeat_rows = find_repeats(
        docs, width, pieces_per_anchor=pieces_per_anchor
    ).collect()
    rows = sorted(repeat_rows, key=lambda row: row.row.doc_id)
    results = [(list(map(tuple, row.spans)), b"".join(row.kept)) for row in rows]
    assert results == reference_remove_repeats(
        [(text or "").encode() for text in texts], width
    )


@pytest.mark.parametrize(("width", "pieces_per_anchor"), [(51, 1024), (24, 3)])
def test_word_level_repeats_handle_edge_cases_and_skew(
    crowded_spark, width, pieces_per_anchor
):
    passage = generate_text(70, seed=1)
    intra_doc_repeat = generate_text(60, seed=2)
    at_threshold = generate_text(width, seed=3)
    below_threshold = generate_text(width - 1, seed=4)
    shared_suffix = generate_text(width, seed=5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(20, 100 + i)} {passage} {generate_text(i, 200 + i)}"
            for i in range(15)
        ),
        passage.replace(" ", " \r\n\t"),
        *[generate_text(55, seed=6)] * 10,
        f"{intra_doc_repeat} | {intra_doc_repeat}",
        *(
            f"{delimiter} {part} {delimiter}"
            for part in (at_threshold, below_threshold)
            for delimiter in "éè"
        ),
        *(f"{prefix}{shared_suffix}" for prefix in "12"),
        *(
            "x " * width,
            "y " * (width + 1),
            "1 " + "a b " * 90 + "2",
            f"{generate_text(7, 8)} " * 30,
        ),
        f"{generate_text(20_000, seed=7)} {passage}",
    ]
    # The last text is synthetic and deliberately contains invalid UTF-8.
    encoded_texts = [
        *((text or "").encode() for text in texts),
        b"\xff\xc3 " + passage.encode(),
    ]
    docs = crowded_spark.createDataFrame(
        list(enumerate(encoded_texts)), "doc_id long, text binary"
    )
    repeats_df = find_repeats(
        docs.coalesce(2), pieces_per_anchor=pieces_per_anchor, min_words=width
    )
    rows = sorted(repeats_df.collect(), key=lambda row: row.row.doc_id)
    assert [
        list(map(tuple, row.passages)) for row in rows
    ] == reference_repeated_passages(encoded_texts, width)
    results = [(list(map(tuple, row.spans)), b"".join(row.kept)) for row in rows]
    assert results == reference_remove_repeats(encoded_texts, 400)


def test_remove_repeats_preserves_null_and_blank_texts(spark):
    texts = [None, "", " \n"]
    deduplicated_df = remove_repeats(make_documents_df(spark, texts), min_words=1)
    assert [row.text for row in sort_by_doc_id(deduplicated_df)] == texts


def test_long_passages_and_periodic_text_need_few_index_passes(spark, monkeypatch):
    def build_index_with_length_limit(strings, work_dir):
        if strings.lengths.max() > 50:
            raise ValueError("the index would be rewritten over 50 times")
        return build_index(strings, work_dir)

    monkeypatch.setattr(
        "ledgerlens.llm.repeats.build_index", build_index_with_length_limit
    )
    texts = [
        f"{generate_text(50, i)}{generate_text(150, 9)}{generate_text(50, 10 + i)}"
        for i in range(4)
    ]
    texts += [
        f"<{pattern * (700 // len(pattern))}>"
        for pattern in ("=", "ab", "spam ", generate_text(9, 20))
    ]
    rows = sort_by_doc_id(
        find_repeats(make_documents_df(spark, texts)).select(
            "row.doc_id", "spans", "kept"
        )
    )
    results = [(list(map(tuple, row.spans)), b"".join(row.kept)) for row in rows]
    assert results == reference_remove_repeats([text.encode() for text in texts], 400)


def test_repeat_detection_is_exact_with_saturated_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.operators.skew.BLOOM_WORDS", 1)
    passage = generate_text(100, seed=1)
    texts = [generate_text(120, 100 + i) + passage * (i % 2) for i in range(120)]
    repeat_rows = find_repeats(make_documents_df(spark, texts)).collect()
    rows = sorted(repeat_rows, key=lambda row: row.row.doc_id)
    results = [(list(map(tuple, row.spans)), b"".join(row.kept)) for row in rows]
    assert results == reference_remove_repeats([text.encode() for text in texts], 400)


def test_remove_repeats_preserves_utf8_boundaries_and_unaffected_rows(spark):
    passage = generate_text(100, seed=1)
    texts = [f"one {passage}é.", f"two\t{passage}è.", passage, None, "", "clean"]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(0, "one ."), (1, "two\t."), (3, None), (4, ""), (5, "clean")]
    assert [row[:2] for row in sort_by_doc_id(deduplicated_df)] == expected


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_repeats])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_deduplication_jobs_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row.text
        for row in sort_by_doc_id(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ]

    fingerprints = list(map(plain_fingerprint, texts))
    groups = sort_by_doc_id(queries.simhash_groups(spark, data_dir))
    assert [row.fingerprint for row in groups] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in groups] == reference_fingerprint_components(
        fingerprints
    )

    encoded_texts = [text.encode() for text in texts]
    passage_sizes = [
        sum(end - start for start, end in spans)
        for spans in reference_repeated_passages(encoded_texts, 51)
    ]
    assert [
        row[1:] for row in sort_by_doc_id(queries.repeated_passages(spark, data_dir))
    ] == [
        (
            len(text),
            len(text) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
            size,
            size > 0,
        )
        for text, (spans, remaining), size in zip(
            encoded_texts,
            reference_remove_repeats(encoded_texts, 400),
            passage_sizes,
            strict=True,
        )
    ]


def test_job_reports_but_retains_51_word_passage_below_byte_threshold(spark, tmp_path):
    passage = " ".join(map(str, range(51)))
    texts = [f"one {passage}", f"{passage} two", passage.removeprefix("0")]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sort_by_doc_id(queries.repeated_passages(spark, str(tmp_path)))
    assert [row.n_passage_bytes for row in rows] == [len(passage), len(passage), 0]
    assert [row.has_repeated_passage for row in rows] == [True, True, False]
    assert [row.n_removed for row in rows] == [0, 0, 0]
