from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemill.llm.mixing import (
    resample_sources,
    plan_mix,
    standard_plan,
    with_cyclic_weights,
    word_count,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    words_of,
)


def compute_mix_targets(spark, rows, scale):
    sources_df = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    return {
        row.source: row.target
        for row in plan_mix(sources_df, scale, max_rate=2).collect()
    }


def make_rates_df(spark, rows):
    return spark.createDataFrame(rows, "source string, rate double")


def test_word_count_matches_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 500_000]
    counts = (
        make_documents_df(spark, texts)
        .orderBy("doc_id")
        .select(word_count("text"))
        .collect()
    )

    assert [count for (count,) in counts] == [len(words_of(text)) for text in texts]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "é", "￿", "🙂", None]
    sources_df = spark.createDataFrame(
        [(name, 1) for name in names[::-1]], ["source", "source_size"]
    )

    weighted_df = with_cyclic_weights(sources_df, (5, 2, 1, 7))

    assert dict(weighted_df["source", "weight"].collect()) == dict(
        zip(names, [5, 2, 1, 7, 5, 2])
    )


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 190, 2.0),
        ("c", 500, 1.0),
        ("d", 300, 1.0),
        ("e", 0, 5.0),
    ]

    assert compute_mix_targets(spark, rows, 1.5) == {
        "a": 20,
        "b": 380,
        "c": 550,
        "d": 550,
        "e": 0,
    }
    assert compute_mix_targets(spark, rows, 3) == {
        "a": 20,
        "b": 380,
        "c": 1000,
        "d": 600,
        "e": 0,
    }


def test_resampling_matches_rates_and_is_deterministic(spark, either_strategy):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "array('a', 'b', NULL)[id % 3] AS source"
    )
    rates_df = make_rates_df(spark, [("a", 0.25), ("b", 2.0), (None, 1.5)])

    mixed_df = resample_sources(docs_df, rates_df)

    rows = mixed_df.collect()
    counts = Counter(row.source for row in rows)
    assert counts == {
        "a": pytest.approx(500, abs=70),
        "b": 4000,
        None: pytest.approx(3000, abs=80),
    }
    assert {(row.source, row.copy) for row in rows if row.copy} == {("b", 1), (None, 1)}
    assert Counter(
        resample_sources(docs_df.repartition(7), rates_df).collect()
    ) == Counter(rows)
    assert Counter(resample_sources(docs_df, rates_df, seed=1).collect()) != Counter(
        rows
    )
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "Arrow" not in get_executed_plan(mixed_df)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    schema = "doc_id bigint, source string, rate int, copy string, key int"
    docs_df = spark.createDataFrame(
        [(None, "a", 9, "x", 1)] * 2 + [(1, "unplanned", 9, "x", 1)], schema
    )

    mixed_df = resample_sources(docs_df, make_rates_df(spark, [("a", 2.0)]))

    assert Counter(mixed_df.collect()) == {
        (None, "a", 9, 1, 0): 2,
        (None, "a", 9, 1, 1): 2,
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_no_rows(spark, texts):
    docs_df = make_documents_df(spark, texts).withColumn(
        "source", F.col("doc_id").cast("string")
    )

    assert (
        resample_sources(docs_df, standard_plan(docs_df, word_count("text"))).collect()
        == []
    )
