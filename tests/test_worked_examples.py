"""Test the logic of each pipeline step on inputs small enough to verify by hand."""

import logging
import math
from dataclasses import replace
from datetime import datetime

import pytest

from tastemill.functions.text import tokenize
from tastemill.operators.id_maps import MAX_IDS, IdMap
from tastemill.operators.lists import blend
from tastemill.plans import text
from tastemill.settings import TextSettings
from tests.support.tables import assert_same_rows, write_tables

NOON = datetime(2022, 1, 1, 12)


def test_tokenize_handles_edge_cases(spark):
    # Synthetic text with one example of each tokenization edge case.
    texts = [("It's a RE-USE_2 cafe\u0301 <b>東京</b> ΟΔΟΣ🙂ok",), (None,)]

    tokens_df = spark.createDataFrame(texts, "text string").select(tokenize("text"))

    assert_same_rows(
        tokens_df, [(["it", "re", "use_2", "cafe", "東京", "οδος", "ok"],), ([],)]
    )


def test_id_map_breaks_frequency_ties_lexicographically(spark):
    counts_df = spark.createDataFrame(
        [(2, 1), (9, 2), (10, 2), (-5, 2)], ["user_id", "n_ratings"]
    )

    id_map = IdMap.from_counts(counts_df, "user")

    assert_same_rows(id_map.table.drop("n_ratings"), [(-5, 0), (10, 1), (9, 2), (2, 3)])
    with pytest.raises(OverflowError):
        IdMap.from_counts(counts_df, "user", first_index=MAX_IDS - 3)


def test_vocabulary_limits_and_idf(spark, settings, tmp_path):
    descriptions = {
        1: "pear fig kiwi plum plum plum",
        2: "pear pear fig kiwi",
        3: None,
        4: "plum",
    }
    data_dir = write_tables(
        tmp_path,
        catalog_items=[
            (item, None, description, None)
            for item, description in descriptions.items()
        ],
        interactions=[(1, item, 5, NOON) for item in (1, 2, 3)],
    )

    limited_settings = replace(settings, text=TextSettings(max_features=2, min_df=2))
    vocabulary_df = text.fit_vocabulary(spark, data_dir, limited_settings)

    idf = math.log(4 / 3) + 1
    assert_same_rows(vocabulary_df, [("fig", 0, 2, 2, idf), ("pear", 1, 2, 3, idf)])


def test_blend_fills_up_to_k_from_fallback_without_duplicates(spark):
    schema = "key int, item_ids array<long>, scores array<double>"
    queries_df = spark.createDataFrame(
        [(1, 3), (2, 1), (3, 5), (4, 5)], "key int, k int"
    )
    primary_df = spark.createDataFrame(
        [(1, [1, 2], [4.0, 3.0]), (2, [1], [4.0])], schema
    )
    fallback_df = spark.createDataFrame(
        [(key, [2, 3, 4], [0.9, 0.8, 0.7]) for key in (1, 2, 3)], schema
    )

    assert_same_rows(
        blend(queries_df, primary_df, fallback_df, "key"),
        [
            (1, [1, 2, 3], [4.0, 3.0, 0.8], 2),
            (2, [1], [4.0], 1),
            (3, [2, 3, 4], [0.9, 0.8, 0.7], 0),
            (4, [], [], 0),
        ],
    )
