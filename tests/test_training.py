"""Training has no exact expected output, so check model accuracy and saved artifacts instead."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest

from tastemill.cluster import SizeThreshold
from tastemill.operators.als import TrainingSet
from tastemill.operators.factor_model import FactorModel
from tastemill.plans import ingest_sql, models, text_sql, training
from tastemill.sources.datasets import Dataset
from tastemill.sources.registry import ModelRegistry
from tests.support.brute_force import as_vectors, top_k_items, rmse
from tests.support.tables import (
    assert_same_rows,
    to_ranked_lists,
    query_duckdb,
    to_tuples,
)


@pytest.fixture
def registry(spark, settings):
    return ModelRegistry.under(spark, settings.output_dir)


@pytest.fixture
def newest_factors(registry, settings):
    def load_factors():
        model = FactorModel.load(registry.version(settings.serving.factor_model))
        return as_vectors(to_tuples(model.users)), as_vectors(
            sorted(to_tuples(model.items))
        )

    return load_factors


@pytest.fixture(scope="module")
def ratings(sample_dir):
    rating_rows = to_tuples(query_duckdb(sample_dir, ingest_sql.CURRENT_RATINGS))
    return {(user, item): rating for user, item, rating, _ in rating_rows}


def assert_fits(user_factors, item_factors, ratings):
    train_rmse = rmse(
        user_factors[user] @ item_factors[item] - rating
        for (user, item), rating in ratings.items()
    )
    assert train_rmse <= 0.7 * np.std(list(ratings.values()))


def assert_lists_match_factors(recs, user_factors, item_factors, k=10):
    for user, actual in recs.items():
        expected = top_k_items(user_factors[user], item_factors, k)
        assert [item for item, _ in actual] == [item for item, _ in expected]
        assert dict(actual) == pytest.approx(dict(expected), abs=1e-5)


def query_text_summaries(data_dir, corpus_sql, vectors_sql):
    sql = f"""
    SELECT item_id, count(term), coalesce(sum(weight), 0)
    FROM ({corpus_sql}) c LEFT JOIN ({vectors_sql}) v USING (item_id) GROUP BY item_id
    """
    return query_duckdb(data_dir, sql)


def select_text_summaries(published_df):
    return published_df.where("n_terms IS NOT NULL").select(
        "source_id", "n_terms", "weight_sum"
    )


def test_training_on_source_ids_covers_full_catalog(spark, sample_dir, ratings):
    published_df = training.train_on_source_ids(spark, sample_dir)

    rated_df = published_df.where("n_ratings > 0")
    users_df, items_df = (
        rated_df.where(f"side = '{side}'") for side in ("user", "item")
    )
    factors = (
        as_vectors(to_tuples(df.select("source_id", "features")))
        for df in (users_df, items_df)
    )
    assert_fits(*factors, ratings)
    rating_counts = Counter(item for _, item in ratings)
    assert_same_rows(items_df.select("source_id", "n_ratings"), rating_counts.items())
    assert published_df.where("(n_ratings = 0) != (features IS NULL)").isEmpty()
    catalog_sql = "SELECT item_id FROM catalog_items"
    expected = query_text_summaries(
        sample_dir, catalog_sql, text_sql.ITEM_VECTORS_WITH_TITLES
    )
    assert_same_rows(select_text_summaries(published_df), expected)


def test_holdout_predictions_beat_mean_baseline(spark, sample_dir):
    split_rows = to_tuples(query_duckdb(sample_dir, ingest_sql.HOLDOUT_SPLIT))
    train_ratings = [
        rating for _, _, rating, split_name, _ in split_rows if split_name == "train"
    ]
    scored_rows = [row[:3] for row in split_rows if row[3:] == ("test", False)]
    baseline_rmse = rmse(
        np.array([rating for *_, rating in scored_rows]) - np.mean(train_ratings)
    )

    predictions_df = training.als_predict(spark, sample_dir)
    metrics = training.als_rmse(spark, sample_dir).first()

    assert_same_rows(predictions_df.drop("prediction"), scored_rows)
    holdout_rmse = rmse(
        prediction - rating for *_, rating, prediction in to_tuples(predictions_df)
    )
    assert metrics[:3] == (
        len(train_ratings),
        len(scored_rows),
        len(split_rows) - len(train_ratings) - len(scored_rows),
    )
    assert (metrics.baseline_rmse, metrics.rmse) == pytest.approx(
        (baseline_rmse, holdout_rmse), abs=1e-4
    )
    assert metrics.train_rmse < metrics.rmse <= 0.9 * baseline_rmse


def test_grid_search_registers_best_model(spark, sample_dir, settings, registry):
    trials = training.als_grid_search(spark, sample_dir, settings).collect()

    param_grid = {
        (rank, Decimal(reg_param))
        for rank in (5, 10, 20)
        for reg_param in ("0.01", "0.10")
    }
    assert sorted(trial[:2] for trial in trials) == sorted(param_grid)
    [best_trial] = [trial for trial in trials if trial.is_best]
    assert (
        best_trial.rmse
        == min(trial.rmse for trial in trials)
        <= 0.9 * best_trial.baseline_rmse
    )
    metadata = registry.version(settings.serving.factor_model).record
    assert (metadata["settings"]["rank"], metadata["rmse"]) == (
        best_trial.n_factors,
        best_trial.rmse,
    )


def test_recommend_all_matches_saved_factors(
    spark, sample_dir, settings, newest_factors, ratings
):
    recs = to_ranked_lists(training.als_recommend_all(spark, sample_dir, settings))

    assert recs.keys() == {user for user, _ in ratings}
    assert_lists_match_factors(recs, *newest_factors())
    recommended_pairs = {
        (user, item) for user, user_recs in recs.items() for item, _ in user_recs
    }
    recommended_item_ratings = [
        ratings[pair] for pair in recommended_pairs & ratings.keys()
    ]
    assert np.mean(recommended_item_ratings) >= np.mean(list(ratings.values())) + 0.5


def test_recommend_subset_serves_valid_als_requests(
    spark, odd_dir, settings, newest_factors
):
    recs_df = training.als_recommend_subset(spark, odd_dir, settings)

    recs, (user_factors, item_factors) = (
        to_ranked_lists(recs_df.drop("user_id")),
        newest_factors(),
    )
    sql = """
    SELECT DISTINCT request_id, user_id, coalesce(num_recommendations, 10) AS k
    FROM routed_requests WHERE use_content_based IS NOT TRUE AND k > 0
    """
    valid_requests = [
        row for row in to_tuples(query_duckdb(odd_dir, sql)) if row[1] in user_factors
    ]
    assert recs.keys() == {request_id for request_id, _, _ in valid_requests}
    for request_id, user, k in valid_requests:
        assert_lists_match_factors(
            {user: recs[request_id]}, user_factors, item_factors, k
        )


def test_implicit_model_hits_match_or_exceed_popularity_baseline(
    spark, sample_dir, settings, newest_factors
):
    recs = to_ranked_lists(training.als_implicit(spark, sample_dir, settings))

    interactions = {
        row[:2]
        for row in to_tuples(query_duckdb(sample_dir, ingest_sql.INTERACTION_COUNTS))
    }
    assert recs.keys() == {user for user, _ in interactions}
    assert_lists_match_factors(recs, *newest_factors())
    popularity_hits = sum(
        count for _, count in Counter(item for _, item in interactions).most_common(10)
    )
    assert (
        sum((user, item) in interactions for user in recs for item, _ in recs[user])
        >= popularity_hits
    )


@pytest.mark.parametrize("job", [training.als_recommend_all, training.als_implicit])
def test_model_is_unchanged_when_size_thresholds_are_exceeded(
    spark, sample_dir, settings, registry, newest_factors, job, request
):
    job(spark, sample_dir, settings)
    expected_factors = newest_factors()
    expected_schemas = registry.version(settings.serving.factor_model).schemas
    request.getfixturevalue("tight_limits")
    for threshold, value in {
        SizeThreshold.TASK_ROWS: 500,
        SizeThreshold.INDEX_BYTES: 1 << 20,
    }.items():
        spark.conf.set(threshold.key, str(value))

    job(spark, sample_dir, settings)

    assert registry.version(settings.serving.factor_model).schemas == expected_schemas
    for expected, actual in zip(expected_factors, newest_factors()):
        assert expected.keys() == actual.keys()
        assert max(np.abs(expected[key] - actual[key]).max() for key in expected) < 1e-4


def test_rerun_after_interruption_reuses_completed_model(
    spark, odd_dir, settings, registry, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "fit_text_model", raise_interrupted)
        training.process_and_train(spark, odd_dir, settings)
    assert Dataset(spark, f"{settings.output_dir}/process_and_train").latest() is None
    assert registry.model(settings.serving.text_model).latest() is None

    monkeypatch.setattr(TrainingSet, "fit", raise_interrupted)
    assert not training.process_and_train(spark, odd_dir, settings).isEmpty()
