"""Check the search indexes against brute force, with one broadcast shard or many shuffled shards."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tastemill.cluster import SizeThreshold, materialize, scratch_scope
from tastemill.functions.arrays import from_matrix, unit_rows
from tastemill.functions.top_k import MIN_SCORE
from tastemill.operators.factor_model import similar_items
from tastemill.operators.lists import explode_lists
from tastemill.operators.search.dense import DotProductIndex, rank_by_global_score
from tastemill.operators.search.neighbours import (
    DUPLICATES_PER_RESULT_SLOT,
    find_nearest_neighbours,
)
from tastemill.operators.search.scorers import Scorer, TextScorer
from tastemill.operators.search.shards import Shards
from tastemill.operators.search.text import TextIndex
from tests.support.brute_force import top_k_items
from tests.support.meters import shuffle_meter
from tests.support.tables import to_ranked_lists

N_TOPICS = 12
TERMS_PER_TOPIC = 30
N_TERMS = N_TOPICS * TERMS_PER_TOPIC


@pytest.fixture
def random():
    return np.random.default_rng(0)


@pytest.fixture
def visits(monkeypatch):
    """Record the table of shard probes passed to each Shards.scan call."""
    tables, original_scan = [], Shards.scan

    def record_scan(shards, table, *args):
        tables.append(table)
        return original_scan(shards, table, *args)

    monkeypatch.setattr(Shards, "scan", record_scan)
    return tables


def make_dense_items_df(spark, matrix):
    rows = [(item, item, vector.tolist()) for item, vector in enumerate(matrix)]
    return spark.createDataFrame(
        rows, "item_id long, tie_rank long, features array<double>"
    )


def make_dense_queries_df(spark, matrix, k_by_user):
    rows = [
        (user, int(k_by_user[user]), vector.tolist())
        for user, vector in enumerate(matrix)
    ]
    return spark.createDataFrame(rows, "user_id long, k int, features array<double>")


def make_user_item_df(spark, items_by_user):
    rows = [
        (user, int(item)) for user, items in items_by_user.items() for item in items
    ]
    return spark.createDataFrame(rows, "user_id long, item_id long")


def make_topic_vectors(random, n_items):
    matrix = np.zeros((n_items, N_TERMS))
    for item, vector in enumerate(matrix):
        terms = item % N_TOPICS * TERMS_PER_TOPIC + random.choice(TERMS_PER_TOPIC, 8)
        vector[terms] = random.random(8)
    return unit_rows(matrix)


def make_text_index(spark, matrix):
    rows = [
        (n, n, np.flatnonzero(v).tolist(), v[v > 0].tolist())
        for n, v in enumerate(matrix)
    ]
    schema = "item_id long, tie_rank long, terms array<int>, weights array<double>"
    return TextIndex(spark.createDataFrame(rows, schema), N_TERMS)


def brute_force_content_top_k(matrix, history, k):
    profile = unit_rows(matrix[history].mean(axis=0, keepdims=True))[0]
    return top_k_items(profile, dict(enumerate(matrix)), k, set(history))


def test_dot_product_search_with_ties_zeros_and_seen_items(
    spark, random, either_strategy
):
    items = random.normal(0.3, 1, (150, 4))
    users = random.normal(0.3, 1, (40, 4))
    items[::3], items[7], users[:3] = items[1], 0, 0
    k_by_user = random.choice([1, 5, 500], len(users))
    seen = {0: range(60), 4: range(148), 5: range(150), 6: [-1, 999]}

    index = DotProductIndex(make_dense_items_df(spark, items))
    results = index.search(
        make_dense_queries_df(spark, users, k_by_user),
        "user_id",
        make_user_item_df(spark, seen),
    )

    assert (index.shards.count > 1) == (either_strategy == "shuffled")
    assert to_ranked_lists(explode_lists(results, "user_id")) == {
        user: top_k_items(
            vector, dict(enumerate(items)), k_by_user[user], seen.get(user, ())
        )
        for user, vector in enumerate(users)
        if user != 5
    }


def test_dot_product_search_prunes_most_shards(spark, random, tight_limits, visits):
    # Use ~100 items per shard. With far fewer, the first probe gives no useful pruning threshold.
    spark.conf.set(SizeThreshold.INDEX_BYTES.key, "440000")
    items = random.normal(size=(20_000, 3))
    users = random.normal(size=(30, 3))
    users[:10] = 0
    index = DotProductIndex(make_dense_items_df(spark, items))

    index.search(make_dense_queries_df(spark, users, [1] * len(users)), "user_id")

    assert (
        sum(table.count() for table in visits) < 0.1 * len(users) * index.shards.count
    )


def test_text_search_for_short_and_long_histories(spark, random, either_strategy):
    matrix = make_topic_vectors(random, 120)
    matrix[::3], matrix[[4, 5]] = matrix[1], 0
    histories = {
        user: random.choice(120, 1 + user // 70 * 40).tolist() for user in range(140)
    }
    histories |= {0: [4, 5], 1: [7, 7, 8], 2: list(range(118))}
    k_by_user = {
        user: 3 if len(history) < 10 else 50 for user, history in histories.items()
    }
    queries = spark.createDataFrame(k_by_user.items(), "user_id long, k int")

    results = make_text_index(spark, matrix).recommend(
        queries, make_user_item_df(spark, histories), "user_id"
    )

    expected = {
        user: brute_force_content_top_k(matrix, seen, k_by_user[user])
        for user, seen in histories.items()
    }
    assert to_ranked_lists(explode_lists(results, "user_id")) == expected


def test_text_queries_are_shuffled_once_regardless_of_shard_count(
    spark, random, tight_limits
):
    matrix = make_topic_vectors(random, 200)
    n_queries = 2000
    queries = spark.range(n_queries).selectExpr(
        "id AS user_id",
        "1 AS k",
        "sequence(0, 359, 9) terms",
        "array_repeat(1D + id, 40) weights",
    )
    spark.conf.unset(SizeThreshold.QUERY_BYTES.key)

    index = make_text_index(spark, matrix)
    with shuffle_meter(spark) as shuffle_metrics:
        assert len(index.search(queries, "user_id").collect()) == n_queries

    assert index.shards.count >= 10 and shuffle_metrics["rows"] < 1.2 * n_queries


@pytest.fixture
def wide_index(spark, random, tight_limits):
    """Return a multi-shard index of items containing every term, and its weights' size in bytes."""
    spark.conf.set(SizeThreshold.INDEX_BYTES.key, "200000")
    matrix = unit_rows(random.random((100, N_TERMS)))
    index = make_text_index(spark, matrix)
    assert index.shards.count > 1
    return index, matrix.nbytes


@pytest.fixture
def long_histories(spark, random):
    return make_user_item_df(
        spark, {user: random.choice(100, 20, replace=False) for user in range(200)}
    )


def test_recommend_does_not_shuffle_profiles_or_replicated_vectors(
    spark, wide_index, long_histories
):
    index, n_bytes = wide_index
    users = spark.range(200).selectExpr("id AS user_id", "3 AS k")

    with shuffle_meter(spark) as shuffle_metrics:
        assert len(index.recommend(users, long_histories, "user_id").collect()) == 200

    assert shuffle_metrics["bytes"] < 4 * n_bytes


def test_profiles_do_not_shuffle_a_vector_per_rating(spark, wide_index, long_histories):
    index, n_bytes = wide_index

    with shuffle_meter(spark) as shuffle_metrics:
        profiles = index.profiles(long_histories, "user_id").collect()

    assert [row.n_items for row in profiles] == [20] * 200
    assert shuffle_metrics["bytes"] < 2 * n_bytes


def test_similarities_do_not_shuffle_profile_entries(spark, wide_index, long_histories):
    index, n_bytes = wide_index

    with shuffle_meter(spark) as shuffle_metrics:
        scored_pairs = index.similarities(
            long_histories, long_histories, "user_id"
        ).collect()

    assert len(scored_pairs) == 200 * 20 and shuffle_metrics["bytes"] < 2 * n_bytes


def test_queries_per_search_task_are_bounded(spark, wide_index):
    spark.conf.unset(SizeThreshold.QUERY_BYTES.key)
    spark.conf.set(SizeThreshold.TASK_QUERIES.key, "100")
    queries = spark.range(1600).selectExpr(
        "id AS user_id", "1 AS k", "array(0) AS terms", "array(1D) AS weights"
    )

    results = wide_index[0].search(queries, "user_id")

    partition_sizes = np.bincount(
        results.selectExpr("spark_partition_id() AS task").toArrow()["task"]
    )
    assert partition_sizes.sum() == 1600 and partition_sizes.max() < 150


def test_rescoring_many_tied_items_has_bounded_peak_memory(random):
    terms = np.tile(np.arange(N_TERMS, dtype=np.int32), (1000, 1))
    weights = unit_rows(random.random(terms.shape))
    vectors = {"terms": from_matrix(terms), "weights": from_matrix(weights)}
    items = pa.table({"item_id": range(1000), "tie_rank": range(1000), **vectors})
    empty_vectors = {
        "terms": from_matrix(terms[:64, :0]),
        "weights": from_matrix(weights[:64, :0]),
    }
    queries = pa.record_batch({"query": range(64), "k": [2] * 64, **empty_vectors})
    scorer = TextScorer(items, N_TERMS)
    scorer._follows_postings = lambda query_vectors: False

    tracemalloc.start()
    results = scorer.rank(queries, "query", MIN_SCORE)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert results["item_ids"].to_pylist() == [[0, 1]] * 64 and peak_bytes < 64 << 20


def test_index_is_reusable_across_batch_scratch_scopes(spark, random, either_strategy):
    queries = spark.sql("SELECT 0L AS user_id, 3 AS k")
    history = make_user_item_df(spark, {0: [1]})

    with scratch_scope(spark):
        index, queries = make_text_index(
            spark, make_topic_vectors(random, 40)
        ), materialize(queries)
        for _ in range(2):
            with scratch_scope(spark):
                assert index.recommend(queries, history, "user_id").count() == 1


def test_exceeding_max_shards_raises(spark, random, tight_limits, monkeypatch):
    monkeypatch.setattr("tastemill.operators.search.shards.MAX_SHARDS", 3)

    with pytest.raises(ValueError, match=SizeThreshold.INDEX_BYTES.key):
        make_text_index(spark, make_topic_vectors(random, 200))


def test_queries_with_huge_histories_do_not_share_a_tile():
    scorer = Scorer(pa.table({"item_id": [1], "tie_rank": [1]}))
    histories = [np.ones(200_000, np.int64)] * 3 + [[1]] * 100

    tiles = scorer.tiles(pa.record_batch({"seen": histories}))

    assert [len(tile) for tile in tiles] == [64, 36, 1, 1, 1]


def test_text_similarities_for_candidate_pairs(spark, random, either_strategy):
    matrix = make_topic_vectors(random, 60)
    history = {1: [0, 12, 12], 2: [999]}
    candidates = {1: [24, 1, 999], 2: [0], 3: [0]}

    index = make_text_index(spark, matrix)
    scored_pairs = index.similarities(
        make_user_item_df(spark, candidates),
        make_user_item_df(spark, history),
        "user_id",
    )

    expected = dict(brute_force_content_top_k(matrix, history[1], 60))
    actual = {
        (user, item): round(score, 6) for user, item, score in scored_pairs.collect()
    }
    assert actual == {(1, 24): expected[24], (1, 1): 0.0}


def test_cosine_neighbours_with_many_duplicate_vectors(spark, random, either_strategy):
    matrix = random.normal(size=(3 * DUPLICATES_PER_RESULT_SLOT, 3))
    matrix[np.arange(len(matrix)) % 4 > 0], matrix[8] = matrix[4], 0

    results = similar_items(make_dense_items_df(spark, matrix).drop("tie_rank"), k=2)

    unit_vectors = {
        item: vector for item, vector in enumerate(unit_rows(matrix)) if item != 8
    }
    expected = {
        item: top_k_items(v, unit_vectors, 2, [item])
        for item, v in unit_vectors.items()
    }
    assert (
        to_ranked_lists(
            explode_lists(results.withColumnRenamed("item_id", "owner"), "owner")
        )
        == expected
    )


def test_excess_duplicates_are_excluded_from_index_and_queries(spark):
    row_counts = []

    def search(items, queries):
        row_counts.extend([items.count(), queries.count()])
        return DotProductIndex(items).search(queries, "item_id")

    duplicates = make_dense_items_df(
        spark, np.ones((3 * DUPLICATES_PER_RESULT_SLOT, 2))
    )
    assert (
        find_nearest_neighbours(duplicates, ["features"], 2, search).count()
        == 3 * DUPLICATES_PER_RESULT_SLOT
    )
    assert row_counts == [3, 3]


def test_global_ranking_excludes_seen_items(spark, either_strategy):
    items = spark.range(60).selectExpr(
        "id AS item_id", "id AS tie_rank", "id div 2 AS score"
    )
    queries = spark.createDataFrame([(1, 3), (2, 2)], "user_id long, k int")

    results = rank_by_global_score(
        items, queries, "user_id", make_user_item_df(spark, {2: range(3, 60)})
    )

    assert {row.user_id: row.item_ids for row in results.collect()} == {
        1: [58, 59, 56],
        2: [2, 0],
    }
