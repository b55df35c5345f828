import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from tastemill.llm.kernels import fragments
from tastemill.llm.kernels.collection_bwt import MAX_LCP, ROW, sorted_suffixes
from tastemill.llm.kernels.texts import PackedTexts, offsets_to_segment_ids
from tastemill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose


def brute_force_dedup(texts, length):
    """Yield each text's removed spans and remaining bytes by counting all sliding windows."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        is_duplicate = np.zeros(len(data), bool)
        for start, window in enumerate(doc_windows):
            is_duplicate[start : start + length] |= counts[window] > 1
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), np.frombuffer(data, np.uint8)[
            ~is_duplicate
        ].tobytes()


def extract_dedup_results(rows):
    return [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]


def run_transform(strings, scratch_dir, chunk_rows):
    texts = PackedTexts.of(pa.array(strings, pa.binary()))
    chunks = sorted_suffixes(texts, LocalFileSystem(), str(scratch_dir), chunk_rows)
    return texts, np.concatenate([np.zeros(0, ROW), *chunks])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(b"ab\x00\xff"), max_size=9).map(bytes),
        min_size=1,
        max_size=7,
    ),
    st.sampled_from([1, 3, 7, 100]),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, chunk_rows):
    scratch_dir = tmp_path_factory.mktemp("passes")
    texts, rows = run_transform(strings, scratch_dir, chunk_rows)

    text_ids = offsets_to_segment_ids(texts.offsets)[rows["suffix"]]
    positions = list(zip(text_ids, rows["suffix"] - texts.offsets[text_ids]))
    suffixes = [strings[text_id][start:] for text_id, start in positions]
    assert suffixes == sorted(
        string[i:] for string in strings for i in range(len(string))
    )
    assert list(rows["symbol"]) == [
        strings[text_id][start - 1] if start else 0 for text_id, start in positions
    ]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert list(rows["lcp"]) == expected_lcp
    assert not list(scratch_dir.iterdir())


def test_lcp_is_capped_at_max_lcp(tmp_path):
    _, rows = run_transform([b"a" * 300], tmp_path, 64)

    assert list(rows["lcp"]) == [min(length, MAX_LCP) for length in range(300)]


@pytest.mark.parametrize("crowd", [2048, 3])
def test_substring_dedup_matches_brute_force(spark, crowd):
    passage = prose(1, 120, "fr")
    original = prose(2, 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(10 + i, 7 * i)}{passage}{prose(40 + i, 90 - 7 * i)}"
            for i in range(12)
        ),
        *(
            original[:offset] + "#" + original[offset + 1 :]
            for offset in (399, 400, 401, 1500)
        ),
        *(f"{delimiter}{prose(3, 200)[:399]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{prose(4, 200)[:400]}{delimiter}" for delimiter in "<>"),
        prose(5, 90) + " | " + prose(5, 90),
        "a" * 400,
        "b" * 401,
        "éxy" * 700,
        prose(6, 100)[:250],
        prose(6, 100)[250:],
        prose(6, 100),
        prose(7, 30_000),
    ]

    rows = (
        remove_duplicate_substrings(make_documents_df(spark, texts), crowd=crowd)
        .orderBy("doc_id")
        .collect()
    )

    assert extract_dedup_results(rows) == list(brute_force_dedup(texts, 400))
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize("length", [8, 21])
def test_short_windows_on_binary_alphabet_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aaab", k=rng.randint(0, 6 * length)))
        for _ in range(length)
    ]

    rows = (
        remove_duplicate_substrings(make_documents_df(spark, texts), length)
        .orderBy("doc_id")
        .collect()
    )

    assert extract_dedup_results(rows) == list(brute_force_dedup(texts, length))


def test_periodic_texts_match_brute_force(spark):
    texts = [
        f"{prose(1, 90)}{'x' * 300_000}{prose(2, 90)}",
        f"<{'x' * 400}>",
        f"({'x' * 399})",
        "0 1 2 3 4 " * 20_000,
        # Each run of padding has unique delimiters, which produces many distinct fragments.
        "".join(f"{i}" + "\0" * 300 for i in range(200)),
    ]

    rows = (
        remove_duplicate_substrings(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    assert extract_dedup_results(rows) == list(brute_force_dedup(texts, 400))


@pytest.mark.parametrize("period", ["x", "a ", "\0" * 50 + "b"])
def test_search_size_is_independent_of_periodic_text_length(period):
    def get_search_size(n_repeats):
        texts = PackedTexts.of(pa.array([period * n_repeats]))
        retained, excess_spans = fragments.split_excess_copies(
            texts, fragments.cut(texts, 400, 256), 400
        )
        return len(retained.first) + len(excess_spans.starts)

    assert get_search_size(10_000) == get_search_size(1000) <= 2 * len(period) + 3


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    duplicate = prose(1, 100)
    unique_a = prose(2, 100)
    unique_b = prose(3, 100)
    rows = [
        (1, duplicate, "k", 0),
        (1, duplicate, "k", 0),
        (1, unique_a, "k", 0),
        (None, unique_b, None, None),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, key string, spans int"
    )

    actual = Counter(
        (row.doc_id, bytes(row.kept))
        for row in remove_duplicate_substrings(docs).collect()
    )

    assert actual == {
        (1, b""): 2,
        (1, unique_a.encode()): 1,
        (None, unique_b.encode()): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
