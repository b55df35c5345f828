"""Check that operators avoid redundant shuffles and extra stored or in-memory copies of data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tastemill.cluster import SizeThreshold, materialize
from tastemill.functions.arrays import flat_values, from_matrix, unit_rows
from tastemill.functions.top_k import MIN_SCORE
from tastemill.operators.drift import error_by_month, rating_shift
from tastemill.operators.ratings import count_events
from tastemill.operators.search.scorers import TextScorer
from tastemill.operators.search.text import TextIndex
from tests.support.meters import shuffle_meter


@pytest.fixture
def short_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_histories_are_shuffled_once_regardless_of_query_count(
    spark, tight_limits, short_batches
):
    spark.conf.unset(SizeThreshold.TASK_ROWS.key)
    spark.conf.unset(SizeThreshold.TASK_QUERIES.key)
    items = spark.range(50).selectExpr(
        "id AS item_id", "id AS tie_rank", "array(0) AS terms", "array(1D) AS weights"
    )
    index = TextIndex(materialize(items), 1)
    history = spark.range(4000).selectExpr("id div 40 AS user_id", "id % 40 AS item_id")
    queries = spark.range(5, 110).selectExpr("id AS user_id", "id % 3 + 1 AS k")

    with shuffle_meter(spark) as shuffle_metrics:
        recommendations = index.recommend(queries, history, "user_id").collect()

    actual = sorted((row.user_id, row.item_ids) for row in recommendations)
    assert actual == [(user, [40, 41, 42][: user % 3 + 1]) for user in range(5, 100)]
    assert index.shards.count > 1 and shuffle_metrics["rows"] < 1.2 * 4000


@pytest.fixture
def shard():
    """Build 2,000 sorted items with 100 of 1,000 terms each. Items 10 and 20 duplicate item 0."""
    ids = np.arange(2000)
    weights = unit_rows(np.random.default_rng(0).random((2000, 100)))
    weights[[1, 10, 20]] = weights[0]
    terms = (ids[:, None] % 10 + np.arange(0, 1000, 10)).astype(np.int32)
    columns = [ids, ids, from_matrix(terms), from_matrix(weights)]
    return pa.table(columns, ["item_id", "tie_rank", "terms", "weights"])


def test_scorer_does_not_copy_sorted_shard(shard):
    assert np.shares_memory(
        TextScorer(shard, 1000).vectors.values, flat_values(shard["weights"])
    )
    assert TextScorer(shard[::-1], 1000).item_ids.tolist() == list(range(2000))


def test_term_indices_are_not_upcast_for_scoring(shard):
    scorer = TextScorer(shard, 1000)

    assert np.shares_memory(scorer.vectors.columns, flat_values(shard["terms"]))
    assert (
        sum(block.columns.nbytes for block in scorer._blocks)
        <= shard["terms"].nbytes / 2
    )


def trace_memory(func):
    """Call ``func`` and return its result, retained bytes and peak allocated bytes."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_duplicate_detection_has_low_peak_memory(shard):
    scorer = TextScorer(shard, 1000)

    counts, _, peak_bytes = trace_memory(lambda: scorer._n_earlier_copies)

    assert {item: count for item, count in enumerate(counts) if count} == {10: 1, 20: 2}
    assert peak_bytes < shard.nbytes / 4


def test_postings_memory_is_close_to_shard_size(shard):
    scorer = TextScorer(shard, 1000)

    (posting_lists, _), retained_bytes, _ = trace_memory(lambda: scorer._postings)

    assert posting_lists[13].tolist() == list(range(3, 2000, 10))
    assert retained_bytes < 1.25 * shard.nbytes


def test_short_queries_do_not_allocate_dense_score_matrix(shard):
    scorer = TextScorer(shard, 1001)
    query_fields = {"k": 2, "weights": [1.0], "seen": [0]}
    terms = [*range(63), 1000]
    queries = pa.RecordBatch.from_pylist(
        [{"query": n, "terms": [n], **query_fields} for n in terms]
    )
    scorer.rank(queries, "query", MIN_SCORE)

    rankings, _, peak_bytes = trace_memory(
        lambda: scorer.rank(queries, "query", MIN_SCORE)
    )

    scores = scorer.vectors.dense(1001).T[terms].round(6)
    expected_top_k = np.argsort(-scores[:, 1:], axis=1, kind="stable")[:, :2] + 1
    assert rankings["item_ids"].to_pylist() == expected_top_k.tolist()
    assert peak_bytes < scores.nbytes / 4


@pytest.fixture
def events(spark, tight_limits):
    """Build one event per user-item pair (60 x 60), plus 300 hot-key events that each occur twice."""
    spark.conf.set(SizeThreshold.TASK_ROWS.key, "200")
    uniform_events = spark.range(3600).selectExpr(
        "id div 60", "id % 60", "3", "timestamp_seconds(id)"
    )
    hot_key_events = spark.range(600).selectExpr(
        "-1L", "-1L", "3", "timestamp_seconds(id % 300)"
    )
    return uniform_events.union(hot_key_events).toDF(
        "user_id", "item_id", "rating", "ts"
    )


def test_count_events_shuffles_events_once(spark, events):
    counts_with_skew_handling = count_events(events).collect()
    spark.conf.unset(SizeThreshold.TASK_ROWS.key)

    with shuffle_meter(spark) as shuffle_metrics:
        counts = count_events(events).collect()

    assert [row.n_events for row in sorted(counts)] == [300] + [1] * 3600
    assert (
        sorted(counts_with_skew_handling) == sorted(counts)
        and shuffle_metrics["rows"] < 1.1 * 4200
    )


def test_rating_shift_shuffles_events_once(spark, events):
    monthly_events = events.selectExpr(
        "* EXCEPT (ts)", "ts + make_interval(0, int(item_id), 0, 9) AS ts"
    )

    with shuffle_meter(spark) as shuffle_metrics:
        monthly_stats = sorted(rating_shift(monthly_events).collect())

    expected = [(300, 1), (60, 60)] + [(60, 0)] * 59
    assert [(row.n_ratings, row.n_new_users) for row in monthly_stats] == expected
    assert shuffle_metrics["rows"] < 2.1 * 4200


def test_error_by_month_does_not_shuffle_ratings(spark, events):
    vectors = spark.range(60).selectExpr(
        "id", "stack(2, 'old', array(1F), 'new', array(2F, 0F))"
    )
    user_factors, item_factors = (
        vectors.toDF(key, "stage", "features") for key in ("user_id", "item_id")
    )

    with shuffle_meter(spark) as shuffle_metrics:
        errors = error_by_month(events, user_factors, item_factors).collect()

    actual = sorted(
        (row.stage, row.n_ratings, row.n_scored, row.mean_error) for row in errors
    )
    assert actual == [("new", 4200, 3600, 1), ("old", 4200, 3600, -2)]
    assert shuffle_metrics["rows"] < 420
