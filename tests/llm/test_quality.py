import os
import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm.kernels.repeats import suffix_array
from tastemill.llm.quality import assess_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    prose,
    words_of,
)


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_ngram_positions(words, 3)),
        "n_covered_words": len(find_repeated_ngram_positions(words, 5)),
        "longest_repeat": next(
            n
            for n in range(len(words) + 1)
            if not find_repeated_ngram_positions(words, n + 1)
        ),
    }


def collect_quality_results(spark, texts):
    return [
        row.quality
        for row in assess_quality(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))

    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in order] == suffixes
    assert list(lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    tokens = ["a ", "a ", "b ", "é#\t", "\n", "\n", " ", "a\r\n"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(tokens, k=n)) for n in range(120))]
    texts += ["p q r s t u", "p q r s t u", "x x x x x x x", "x x x x x x x"]

    for text, quality in zip(texts, collect_quality_results(spark, texts), strict=True):
        assert brute_force_quality_metrics(text).items() <= quality.asDict().items()
        repeated_positions = {
            i for start, end in quality.repeats for i in range(start, end)
        }
        assert repeated_positions == find_repeated_ngram_positions(words_of(text), 5)


def test_quality_rules_reject_short_and_repetitive_documents(spark):
    expected_by_text = {
        prose(1, 300): (False, True),
        prose(1, 49): (True, False),
        " ".join([prose(2, 10)] * 10): (True, False),
        " ".join([prose(3, 20), prose(4, 60), prose(3, 20)]): (False, False),
        " ".join([prose(5, 201), prose(6, 3000), prose(5, 201)]): (False, False),
        " ".join([prose(5, 20), prose(6, 3000), prose(5, 20)]): (False, True),
        None: (True, False),
    }

    actual = [
        (quality.base_failed, quality.kept)
        for quality in collect_quality_results(spark, list(expected_by_text))
    ]

    assert actual == list(expected_by_text.values())


def test_long_repeat_length_is_not_truncated(spark):
    (quality,) = collect_quality_results(spark, ["ha " * 300_000])

    assert (quality.n_repeat_words, quality.longest_repeat) == (300_000, 299_999)


def test_preserves_input_rows_without_shuffle(spark):
    docs = make_documents_df(spark, ["a b"]).withColumns(
        {"quality": F.lit(1), "n_words": F.lit(-1)}
    )
    assessed = assess_quality(docs.union(docs))

    assert [(row.n_words, row.quality.n_words) for row in assessed.collect()] == [
        (-1, 2)
    ] * 2
    assert "Exchange" not in get_executed_plan(assessed)
    assert assess_quality(make_documents_df(spark, [])).collect() == []
