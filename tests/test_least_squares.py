"""Check the least-squares solver, which splits hot keys, and the jobs that use it against NumPy."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tastemill.cluster import SizeThreshold, scratch_path, scratch_scope
from tastemill.operators.als import TrainingSet
from tastemill.operators.least_squares import FixedFactors, SideSolver
from tastemill.plans import ingest_sql, training
from tastemill.settings import FactorSettings
from tastemill.sources.registry import ModelRegistry
from tests.support.brute_force import as_vectors, solve_ridge, rmse, read_stored_factors
from tests.support.meters import shuffle_meter
from tests.support.tables import assert_same_rows, query_duckdb, to_tuples


@pytest.fixture(scope="module")
def by_user(odd_dir):
    return [
        row[:3] for row in to_tuples(query_duckdb(odd_dir, ingest_sql.CURRENT_RATINGS))
    ]


@pytest.fixture(scope="module")
def by_item(by_user):
    return [(item, user, rating) for user, item, rating in by_user]


@pytest.fixture
def ratings(spark, by_user):
    return spark.createDataFrame(by_user, "user_id long, item_id long, rating int")


def solution_to_rows(side, solution):
    return [
        (side, key, count, vector.tolist()) for key, (count, vector) in solution.items()
    ]


def solution_to_vectors(solution):
    return {key: vector for key, (_, vector) in solution.items()}


def test_warm_start_resumes_after_interruption(
    spark, odd_dir, settings, by_user, by_item, monkeypatch
):
    settings = replace(settings, factors=FactorSettings(max_iter=3))
    original_solve, half_steps = SideSolver.solve, []

    def interrupt_fourth_solve(solver, *args):
        half_steps.append(solver.owner)
        if len(half_steps) == 4:
            raise InterruptedError
        return original_solve(solver, *args)

    monkeypatch.setattr(SideSolver, "solve", interrupt_fourth_solve)
    with pytest.raises(InterruptedError):
        training.als_warm_start(spark, odd_dir, settings)
    refitted_df = training.als_warm_start(spark, odd_dir, settings)

    stored_factors = read_stored_factors(odd_dir, "item")
    expected_rmse = []
    items = {
        item: (0, stored_factors.get(item, np.zeros(10))) for item, _, _ in by_item
    }
    for _ in range(3):
        users = solve_ridge(by_user, solution_to_vectors(items))
        items = solve_ridge(by_item, solution_to_vectors(users))
        expected_rmse.append(
            rmse(users[user][1] @ items[item][1] - r for user, item, r in by_user)
        )
    assert_same_rows(
        refitted_df, solution_to_rows("user", users) + solution_to_rows("item", items)
    )
    assert len(half_steps) == 4 + 2 * 2
    version = ModelRegistry.under(spark, settings.output_dir).version(
        settings.serving.factor_model
    )
    assert version.record["train_rmse_by_iteration"] == pytest.approx(expected_rmse)


def test_implicit_half_step_includes_all_unobserved_items(
    spark, ratings, by_user, either_strategy
):
    item_ids = sorted({item for _, item, _ in by_user})
    matrix = np.random.default_rng(0).normal(size=(len(item_ids), 3))
    items = spark.createDataFrame(
        zip(item_ids, matrix.tolist()), "item_id long, features array<double>"
    )

    with FixedFactors(items, "item_id", len(item_ids), 3) as fixed_factors:
        user_factors = SideSolver(ratings, "user_id").solve(
            fixed_factors, 0.1, implicit=True
        )
        actual = as_vectors(to_tuples(user_factors.select("user_id", "features")))

    assert actual.keys() == {user for user, _, _ in by_user}
    for user, vector in actual.items():
        observed = {item: count for user_id, item, count in by_user if user_id == user}
        counts = np.array([observed.get(item, 0) for item in item_ids])
        weighted_factors = matrix.T * (1 + counts)
        normal_matrix = weighted_factors @ matrix + 0.1 * len(observed) * np.eye(3)
        assert vector == pytest.approx(
            np.linalg.solve(normal_matrix, weighted_factors @ (counts > 0))
        )


def test_fit_splits_hot_keys_across_blocks(spark, ratings, by_item, tight_limits):
    spark.conf.set(SizeThreshold.TASK_ROWS.key, "2")

    with TrainingSet.of(ratings) as training_set:
        model = training_set.fit(FactorSettings(rank=3, max_iter=2))

    users = as_vectors(to_tuples(model.users))
    items = as_vectors(to_tuples(model.items))
    for item, vector in solution_to_vectors(solve_ridge(by_item, users)).items():
        assert items[item] == pytest.approx(vector, abs=1e-4)
    train_rmse = rmse(
        users[user] @ items[item] - rating for item, user, rating in by_item
    )
    assert train_rmse < np.std([rating for *_, rating in by_item])


def test_half_step_does_not_shuffle_ratings_above_broadcast_threshold(
    spark, ratings, by_item, tight_limits
):
    items = (
        ratings.select("item_id")
        .distinct()
        .selectExpr("item_id", "array(1D, 2D) AS features")
    )
    n_items = items.count()
    spark.conf.set(SizeThreshold.TASK_ROWS.key, str(len(by_item) // 2 + 1))

    with SideSolver(ratings, "user_id").resident() as solver:
        fixed_factors = FixedFactors(items, "item_id", n_items, 2)
        solver.solve(fixed_factors, 0.1).collect()
        with shuffle_meter(spark) as shuffle_metrics:
            solver.solve(fixed_factors, 0.1).collect()

    # Tasks look up the factor vectors directly, so those are not shuffled either.
    assert 0 == shuffle_metrics["rows"] < 3 * n_items < len(by_item) / 2


def test_only_partial_sums_of_hot_keys_are_shuffled(spark, tight_limits, monkeypatch):
    monkeypatch.setattr("tastemill.operators.least_squares._SMALL_BLOCK_ROWS", 100)
    spark.conf.set(SizeThreshold.TASK_ROWS.key, "200")
    spark.conf.unset(SizeThreshold.BROADCAST_ROWS.key)
    ratings = spark.range(2000).selectExpr(
        "id user_id", "if(id < 1000, 0, id) item_id", "3 rating"
    )
    users = ratings.selectExpr("user_id", "array(1D, 2D) AS features")

    with SideSolver(ratings, "item_id").resident() as solver:
        with FixedFactors(users, "user_id", 2000, 2) as fixed_factors:
            solver.solve(fixed_factors, 0.1).collect()
            with shuffle_meter(spark) as shuffle_metrics:
                item_factors = solver.solve(fixed_factors, 0.1).collect()

    assert sorted(row.n_ratings for row in item_factors) == [1] * 1000 + [1000]
    assert 0 < shuffle_metrics["rows"] <= 5


def test_fit_cleans_up_scratch_files_from_earlier_iterations(
    spark, ratings, tight_limits
):
    def count_files_after_fit(max_iter):
        with scratch_scope(spark):
            training_set.fit(FactorSettings(rank=2, max_iter=max_iter))
            scratch_dir = Path(scratch_path(spark)).parent
            return sum(path.is_file() for path in scratch_dir.rglob("*"))

    with TrainingSet.of(ratings) as training_set:
        assert count_files_after_fit(1) == count_files_after_fit(2) > 0
