"""Above the size thresholds, shuffle, memory and storage must not grow faster than the input."""

import numpy as np
import pyarrow as pa
import pytest

from tastemill.cluster import SizeThreshold, run_concurrently, materialize
from tastemill.operators.als import TrainingSet, refit
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.least_squares import FixedFactors, SideSolver
from tastemill.operators.metrics import compare_errors, rating_errors
from tastemill.operators.search.dense import DotProductIndex
from tastemill.operators.search.scorers import DotProductScorer
from tastemill.operators.search.sweep import PrunedShardScan
from tastemill.operators.text_model import TextModel
from tastemill.operators.tfidf import vectorize
from tastemill.settings import FactorSettings
from tastemill.sources.datasets import COMPACT_PARQUET_OPTIONS, Dataset
from tastemill.sources.files import Location
from tests.support.brute_force import as_vectors, solve_ridge
from tests.support.meters import shuffle_meter
from tests.support.tables import to_tuples
from tests.test_search import (
    make_dense_items_df,
    make_dense_queries_df,
    make_text_index,
    make_topic_vectors,
)

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture
def random():
    return np.random.default_rng(0)


def test_factor_queries_are_shuffled_once_when_no_shard_can_be_pruned(spark, random):
    items = random.normal(size=(60, 10))
    users = random.normal(size=(1000, 10))
    spark.conf.unset(SizeThreshold.TASK_QUERIES.key)
    index = DotProductIndex(make_dense_items_df(spark, items))

    with shuffle_meter(spark) as shuffle_metrics:
        results = index.search(
            make_dense_queries_df(spark, users, [5] * len(users)), "user_id"
        ).collect()

    expected = np.argsort(-(users @ items.T).round(6), axis=1, kind="stable")[:, :5]
    assert [row.item_ids for row in sorted(results)] == expected.tolist()
    assert index.shards.count >= 10 and shuffle_metrics["rows"] < 1.2 * len(users)


def test_factor_queries_score_only_a_fraction_of_shards(spark, random):
    spark.conf.set(SizeThreshold.INDEX_BYTES.key, "440000")
    items = random.normal(size=(20_000, 3))
    users = random.normal(size=(30, 3))
    users[:10] = 0
    index = DotProductIndex(make_dense_items_df(spark, items))
    n_probes = spark.sparkContext.accumulator(0)

    class CountingScorer(DotProductScorer):
        def scores(self, queries, seen):
            n_probes.add(len(queries))
            return super().scores(queries, seen)

    index.make_scorer = CountingScorer
    index.search(
        make_dense_queries_df(spark, users, [1] * len(users)), "user_id"
    ).collect()

    assert len(users) <= n_probes.value < 0.1 * len(users) * index.shards.count


@pytest.mark.parametrize("how", ["inner", "left"])
def test_predict_does_not_shuffle_user_item_pairs(spark, how):
    spark.conf.set(SizeThreshold.TASK_ROWS.key, "100")
    vectors = spark.range(200).selectExpr("id - 5", "array(float(id), 1F)")
    model = FactorModel(
        vectors.toDF("user_id", "features"), vectors.toDF("item_id", "features")
    )
    known_ids = range(-5, 195, 4)
    pairs = [
        (user, item)
        for user in [None, 999] * 3 + [*known_ids]
        for item in [*known_ids, None, 999]
    ]

    with shuffle_meter(spark) as shuffle_metrics:
        pairs_df = spark.createDataFrame(pairs, "user_id long, item_id long")
        actual = to_tuples(model.predict(pairs_df, how))

    scores = {
        (user, item): (user + 5) * (item + 5) + 1.0
        for user in known_ids
        for item in known_ids
    }
    expected = [
        (*pair, scores.get(pair)) for pair in pairs if how == "left" or pair in scores
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert shuffle_metrics["rows"] < len(pairs) / 5


@pytest.fixture
def equal_texts(spark):
    vectors = spark.range(50).selectExpr(
        "id AS item_id", "id AS tie_rank", "array(0) AS terms", "array(1D) AS weights"
    )
    return TextModel(spark.range(1), materialize(vectors))


def test_concurrent_steps_share_one_text_index(spark, equal_texts):
    first, second = run_concurrently(
        spark, lambda: equal_texts.index, lambda: equal_texts.index
    )

    assert first is second


@pytest.fixture
def ratings(spark, monkeypatch):
    """Return ratings for 400 users and 301 items across several blocks. Item 0 is a hot key."""
    monkeypatch.setattr("tastemill.operators.least_squares._SMALL_BLOCK_ROWS", 100)
    spark.conf.set(SizeThreshold.TASK_ROWS.key, "200")
    return spark.range(1200).selectExpr(
        "id % 400 - 7 AS user_id",
        "if(id < 400, 0, id % 300 + 1) AS item_id",
        "id % 5 + 1 rating",
    )


def test_als_iterations_do_not_shuffle_factors(spark, ratings):
    with TrainingSet.of(ratings) as training_set:
        training_set.fit(FactorSettings(rank=2, max_iter=1))
        with shuffle_meter(spark) as shuffle_metrics:
            model = training_set.fit(FactorSettings(rank=2, max_iter=3))

    users = as_vectors(to_tuples(model.users))
    items = as_vectors(to_tuples(model.items))
    expected = solve_ridge(
        to_tuples(ratings.select("item_id", "user_id", "rating")), users
    )
    assert len(users) == 400 and items.keys() == expected.keys()
    for item, (_, vector) in expected.items():
        assert items[item] == pytest.approx(vector, abs=1e-4)
    # The initial factors are shuffled once; after that, only the hot item's partial sums are.
    assert shuffle_metrics["rows"] < 1.1 * len(items)


def count_rows_per_partition(df):
    return np.bincount(df.selectExpr("spark_partition_id() AS task").toArrow()["task"])


def test_rating_block_size_is_bounded(spark, ratings, monkeypatch):
    monkeypatch.setattr("tastemill.operators.least_squares._LARGE_BLOCK_ROWS", 160)
    items = spark.range(301).selectExpr("id AS item_id", "array(1D, 2D) AS features")

    with FixedFactors(items, "item_id", 301, 2) as fixed_factors:
        users_per_partition = count_rows_per_partition(
            SideSolver(ratings, "user_id").solve(fixed_factors, 0.1)
        )

    assert users_per_partition.sum() == 400 and 3 * users_per_partition.max() <= 160


def make_constant_model(spark, prediction):
    users = spark.range(60).selectExpr("id AS user_id", "array(1F) AS features")
    items = spark.range(60).selectExpr(
        "id AS item_id", f"array({prediction}F) AS features"
    )
    return FactorModel(users, items)


@pytest.fixture
def all_threes(spark):
    spark.conf.unset(SizeThreshold.TASK_ROWS.key)
    return spark.range(3600).selectExpr(
        "id div 60 AS user_id", "id % 60 AS item_id", "3 AS rating"
    )


def test_compare_errors_does_not_shuffle_ratings(spark, all_threes):
    with shuffle_meter(spark) as shuffle_metrics:
        comparison = compare_errors(
            make_constant_model(spark, 1), make_constant_model(spark, 2), all_threes
        )

    assert (comparison["production_rmse"], comparison["candidate_rmse"]) == (2, 1)
    assert comparison["n_compared"] == 3600 and shuffle_metrics["rows"] < 360


def test_rating_errors_does_not_shuffle_ratings(spark, all_threes):
    with shuffle_meter(spark) as shuffle_metrics:
        errors = rating_errors(make_constant_model(spark, 1), all_threes, 3.0)

    assert (errors["n_scored"], errors["rmse"]) == (3600, 2) and shuffle_metrics[
        "rows"
    ] < 360


def test_refit_writes_user_factors_once(spark, ratings, tmp_path):
    initial_factors = spark.range(301).selectExpr(
        "id AS item_id", "array(1D, id % 7) AS features"
    )
    checkpoints = Dataset(spark, str(tmp_path))

    final_version = refit(
        ratings, initial_factors, FactorSettings(max_iter=3), checkpoints
    )

    assert ["user_factors" in version.schemas for version in checkpoints.history()] == [
        True,
        False,
        False,
    ]
    users = as_vectors(
        to_tuples(final_version.read("user_factors").select("user_id", "features"))
    )
    items = as_vectors(
        to_tuples(final_version.read("item_factors").select("item_id", "features"))
    )
    expected = solve_ridge(
        to_tuples(ratings.select("item_id", "user_id", "rating")), users
    )
    assert len(users) == 400 and items.keys() == expected.keys()
    for item, (_, vector) in expected.items():
        assert items[item] == pytest.approx(vector)


def test_large_k_requests_are_processed_in_small_batches(spark, random):
    spark.conf.set(SizeThreshold.INDEX_BYTES.key, "400000")
    index = DotProductIndex(make_dense_items_df(spark, random.normal(size=(1000, 2))))
    tie_ranks = np.zeros(index.shards.count, np.int64)
    scan = PrunedShardScan(
        index.shards.stored,
        1000,
        DotProductScorer,
        index._bounds,
        tie_ranks,
        1 << 20,
        -100.0,
    )
    request_fields = {"k": 1000, "features": [1.0, 2.0], "seen": [-1]}
    requests = pa.RecordBatch.from_pylist(
        [{"query": query, **request_fields} for query in range(50)]
    )

    batches = list(scan.lists([requests]))

    assert [len(ids) for batch in batches for ids in batch["item_ids"]] == [1000] * 50
    assert max(map(len, batches)) < 10


@pytest.fixture
def few_pairs(spark):
    """Set a per-task pair limit that is reached well before the per-task query limit."""
    spark.conf.set(SizeThreshold.TASK_QUERIES.key, "400")
    spark.conf.set("spark.tastemill.taskPairs", "20000")
    yield 20_000
    spark.conf.unset("spark.tastemill.taskPairs")


def test_histories_per_task_decrease_with_catalog_size(spark, random, few_pairs):
    index = make_text_index(spark, make_topic_vectors(random, 400))
    history = spark.range(800).selectExpr("id AS user_id", "id % 400 AS item_id")

    partition_sizes = count_rows_per_partition(
        index.recommend(history.selectExpr("*", "1 AS k"), history, "user_id")
    )

    assert (
        partition_sizes.sum() == 800
        and partition_sizes.max() * index.n_items < 1.5 * few_pairs
    )


def test_compact_parquet_options_reduce_size_losslessly(spark, random, tmp_path):
    terms = (np.flatnonzero(random.random(10_000) < 0.1) for _ in range(200))
    rows = [
        (row_terms.tolist(), random.random(len(row_terms)).tolist())
        for row_terms in terms
    ]
    vectors = spark.createDataFrame(rows, "terms array<int>, weights array<double>")

    with Dataset(spark, str(tmp_path)).new_version() as version:
        version.write("plain", vectors)
        compact_df = version.write("compact", vectors, **COMPACT_PARQUET_OPTIONS)

    plain_dir, compact_dir = (
        Location(spark, f"{version.path}/{name}") for name in version.schemas
    )
    assert sorted(map(tuple, compact_df.collect())) == sorted(rows)
    assert compact_dir.n_bytes() < 0.9 * plain_dir.n_bytes()


def test_query_vectors_per_task_decrease_with_catalog_size(spark, random, few_pairs):
    index = make_text_index(spark, make_topic_vectors(random, 400))
    queries = index.shards.items.selectExpr("item_id", "terms", "weights", "1 AS k")

    partition_sizes = count_rows_per_partition(index.search(queries, "item_id"))

    assert (
        partition_sizes.sum() == 400
        and partition_sizes.max() * index.n_items < 1.5 * few_pairs
    )


@pytest.fixture
def ring(spark):
    """Return neighbours (the next ten IDs) for 100 items, and tie ranks that favour larger IDs."""
    spark.conf.unset(SizeThreshold.TASK_ROWS.key)
    neighbours = spark.range(1000).selectExpr(
        "id div 10 AS item_id",
        "(id div 10 + id % 10 + 1) % 100 AS neighbour_id",
        "0.25D AS score",
    )
    return neighbours, spark.range(100).selectExpr("id AS item_id", "-id AS tie_rank")


def test_vectorize_partition_count_scales_with_text_size(spark, monkeypatch):
    monkeypatch.setattr("tastemill.operators.tfidf._TEXT_BYTES_PER_TASK", 1100)
    terms = [("aa", 0, 1.0), ("bb", 1, 4.0)]
    vocabulary = spark.createDataFrame(terms, ["term", "term_index", "idf"])
    documents = spark.range(2000).selectExpr("id AS item_id", "'aa bb aa aa' AS text")

    vectors = vectorize(documents, ["item_id"], "text", vocabulary)

    assert sorted(to_tuples(vectors)) == [
        (item, [0, 1], [0.6, 0.8]) for item in range(2000)
    ]
    assert count_rows_per_partition(vectors).max() < 150
