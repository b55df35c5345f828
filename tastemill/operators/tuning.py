"""Tune the factor model's rank and regularization using the error on held-out ratings."""

from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastemill.cluster import run_concurrently
from tastemill.operators.als import TrainingSet
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.metrics import mean_rating, rating_errors
from tastemill.settings import FactorSettings, TuningSettings


class Trial(NamedTuple):
    settings: FactorSettings
    model: FactorModel
    errors: dict


def grid_search(
    train: DataFrame,
    test: DataFrame,
    base_settings: FactorSettings,
    tuning: TuningSettings,
) -> list[Trial]:
    """Return one trial per grid point, sorted by RMSE, then rank, then descending reg_param."""
    global_mean = mean_rating(train)

    def run_trial(training_set: TrainingSet, rank: int, reg_param: float) -> Trial:
        settings = replace(base_settings, rank=rank, reg_param=reg_param)
        model = training_set.fit(settings).materialized()
        return Trial(settings, model, rating_errors(model, test, global_mean))

    def sort_key(trial: Trial) -> tuple[float, int, float]:
        return (
            trial.errors["rmse"] or 0.0,
            trial.settings.rank,
            -trial.settings.reg_param,
        )

    # Start the highest-rank models first so that they do not become stragglers.
    grid = product(sorted(tuning.ranks, reverse=True), tuning.reg_params)
    with TrainingSet.of(train) as training_set:
        tasks = (partial(run_trial, training_set, *params) for params in grid)
        trials = run_concurrently(
            train.sparkSession, *tasks, at_a_time=tuning.parallel_fits
        )
    return sorted(trials, key=sort_key)
