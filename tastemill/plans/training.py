"""Jobs that train models and publish them to the model registry."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from decimal import Decimal
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently, materialize
from tastemill.operators import metrics
from tastemill.operators.als import refit
from tastemill.operators.catalog import get_latest_updates, merge_updates
from tastemill.operators.drift import NEW_WORDS, out_of_vocabulary_rates
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.holdout import (
    get_holdout_exposure,
    prune_timestamps,
    train_test_split,
)
from tastemill.operators.id_maps import SIDES, union_sides
from tastemill.operators.lists import explode_lists
from tastemill.operators.ratings import PAIR_KEY, count_events
from tastemill.operators.requests import validate_routed_requests, is_ok
from tastemill.operators.text_model import TextModel
from tastemill.operators.tuning import grid_search
from tastemill.plans import alerts, models
from tastemill.plans.run import RunContext
from tastemill.settings import DEFAULTS, Settings
from tastemill.sources.datasets import Version


def process_and_train(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main batch job: publish ID maps, factors, vocabulary and vectors from raw inputs.

    Returns each ``side`` and ``source_id`` with its ``dense_index`` and ``features``, plus
    ``n_terms`` and ``weight_sum`` for items. A rerun on the same inputs reuses completed models.
    """
    with RunContext.of("process_and_train", spark, data_dir, settings) as run:
        factor_version, text_version = models.train_factor_and_text_models(run)
        users, items = (
            _read_factors_with_id_map(factor_version, side).drop("n_ratings")
            for side in SIDES
        )
        items = items.join(
            TextModel.load(text_version).item_summaries(), "item_id", "left"
        )
        return run.publish(
            union_sides(users, items),
            {"models": [factor_version.path, text_version.path]},
        )


def train_on_source_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a factor model keyed by source IDs and a text model that includes titles.

    Returns ``side`` and ``source_id`` for each user with ratings and each rated or catalog item,
    with ``n_ratings``, ``features``, ``n_terms`` and ``weight_sum``.
    """
    with RunContext.of("train_on_source_ids", spark, data_dir, settings) as run:
        factor_version, text_version = models.train_source_id_models(run)
        users, items = (
            _read_factors_with_id_map(factor_version, side) for side in SIDES
        )
        items = items.join(
            TextModel.load(text_version).item_summaries(), "item_id", "full"
        )
        result = union_sides(users, items).drop("dense_index").fillna({"n_ratings": 0})
        return run.publish(result, {"models": [factor_version.path, text_version.path]})


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a candidate and promote it only if it outperforms the serving model on holdout data.

    Returns one row with both RMSEs and a ``promoted`` flag. A serving model trained on all ratings
    is evaluated only on pairs rated since. The candidate is always registered, and promotion
    happens last, so an interrupted run leaves the serving model unchanged.
    """
    with RunContext.of("retrain_and_promote", spark, data_dir, settings) as run:
        candidate = models.train_challenger(run)
        comparison = candidate.record["comparison"]
        report = run.report(
            [comparison],
            "n_train long, n_compared long, production_rmse double, candidate_rmse double,"
            " promoted boolean",
        )
        report = run.publish(report, {"candidate": candidate.name, **comparison})
        _promote_if_better(run, settings.serving.factor_model, candidate)
        return report


def retrain_on_alert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Retrain only the models with new monitoring alerts, and promote each one that improves.

    Reads the latest ``retraining_alerts`` output, computing it if none exists. Vocabulary drift
    retrains the text model on the updated catalog; any other alert retrains the factor model.
    Returns one row with each model's latest alert month and metrics (null if not retrained) and
    promotion flag. Alerts are marked handled only when that row is committed, so an interrupted
    run loses none.
    """
    with RunContext.of("retrain_on_alert", spark, data_dir, settings) as run:
        alerts_run = run.as_job("retraining_alerts")
        get_ratings = cache(run.ratings)
        alerts_df = alerts_run.publish_once(
            lambda: alerts.monthly_alerts(run, get_ratings())
        )
        all_alerts = alerts_df.select(
            F.col("month_start").cast("string"), F.explode("reasons")
        ).collect()
        handled_alerts = (
            last_version.record["handled"]
            if (last_version := run.dataset().latest())
            else []
        )
        new_alerts = sorted(
            list(alert) for alert in all_alerts if list(alert) not in handled_alerts
        )
        text_alerts = [alert for alert in new_alerts if alert[1] == NEW_WORDS]
        factor_alerts = [alert for alert in new_alerts if alert[1] != NEW_WORDS]
        serving_settings = settings.serving
        ratings = get_ratings() if new_alerts else None
        refit_factors = partial(models.train_challenger, ratings=ratings)
        refit_text = partial(_train_text_challenger, ratings=ratings)
        factor_result, text_result = run_concurrently(
            spark,
            lambda: _retrain_on_alerts(
                run, factor_alerts, serving_settings.factor_model, refit_factors
            ),
            lambda: _retrain_on_alerts(
                run, text_alerts, serving_settings.text_model, refit_text
            ),
        )
        outcomes = {
            "factor_alert_month": factor_result["month"],
            "factors_promoted": factor_result["promoted"],
            "text_alert_month": text_result["month"],
            "text_promoted": text_result["promoted"],
        }
        report = run.report(
            [factor_result | text_result | outcomes],
            "factor_alert_month date, n_train long, production_rmse double, candidate_rmse double,"
            " factors_promoted boolean, text_alert_month date, n_weights long,"
            " old_unknown_share double, new_unknown_share double, text_promoted boolean",
        )
        return run.publish(report, {"handled": handled_alerts + new_alerts})


def als_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit ALS on the training split and predict holdout ratings for known users and items.

    Returns ``user_id``, ``item_id``, the actual ``rating`` and the ``prediction``. Predictions use
    the model reloaded from storage.
    """
    with RunContext.of("als_predict", spark, data_dir, settings) as run:
        train, test = train_test_split(run.training_ratings())
        return run.publish(
            _cast_to_float(
                _train_and_reload(run, train).predict(test.drop("ts")), "prediction"
            )
        )


def als_rmse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate a new model's holdout RMSE against a mean-rating baseline.

    Returns one row with the counts, ``baseline_rmse``, ``train_rmse`` and ``rmse``. These metrics
    are also stored in the manifest with the settings.
    """
    with RunContext.of("als_rmse", spark, data_dir, settings) as run:
        train, test = train_test_split(run.training_ratings())
        model, mean_rating, n_test = run_concurrently(
            spark,
            partial(_train_and_reload, run, train),
            partial(metrics.mean_rating, train),
            test.count,
        )
        eval_tasks = (
            partial(metrics.rating_errors, model, split, mean_rating)
            for split in (train, test)
        )
        train_metrics, test_metrics = run_concurrently(spark, *eval_tasks)
        report_metrics = test_metrics | {
            "n_train": train_metrics["n_scored"],
            "n_dropped": n_test - test_metrics["n_scored"],
            "train_rmse": train_metrics["rmse"],
        }
        report = run.report(
            [report_metrics],
            "n_train long, n_scored long, n_dropped long,"
            " baseline_rmse double, train_rmse double, rmse double",
        )
        return run.publish(report, report_metrics)


def als_grid_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grid search rank and regularization on the same holdout set, and register the best model.

    Returns each ``n_factors`` and ``reg_param`` combination with its error metrics and ``is_best``.
    """
    with RunContext.of("als_grid_search", spark, data_dir, settings) as run:
        trials = grid_search(
            *train_test_split(run.training_ratings()), settings.factors, settings.tuning
        )
        best_trial = trials[0]
        version = models.register_factor_model(
            run,
            best_trial.model,
            settings=asdict(best_trial.settings),
            **best_trial.errors,
        )
        rows = [
            {
                "n_factors": trial.settings.rank,
                "reg_param": Decimal(str(trial.settings.reg_param)),
                "is_best": trial is best_trial,
                **trial.errors,
            }
            for trial in trials
        ]
        report = run.report(
            rows,
            f"n_factors int, reg_param {_infer_decimal_type([row['reg_param'] for row in rows])},"
            " n_scored long, baseline_rmse double, rmse double, is_best boolean",
        )
        return run.publish(report, {"best_model": version.name})


def als_recommend_all(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit ALS on all current ratings and precompute every user's top-k recommendations.

    Returns ``user_id``, ``item_rank``, ``item_id`` and ``score``. Items the user has already rated
    are not excluded.
    """
    with RunContext.of("als_recommend_all", spark, data_dir, settings) as run:
        recommendations = _train_and_reload(run, run.training_ratings()).recommend_all(
            run.k
        )
        return run.publish(
            _cast_to_float(explode_lists(recommendations, "user_id"), "score")
        )


def als_recommend_subset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit ALS on all current ratings and serve only the requests routed to the factor model.

    Reads ``routed_requests``. Returns ``request_id``, ``item_rank``, ``user_id``, ``item_id`` and
    ``score``; unknown users produce no rows.
    """
    with RunContext.of("als_recommend_subset", spark, data_dir, settings) as run:
        requests = validate_routed_requests(run.read("routed_requests"), run.k)
        factor_requests = materialize(
            requests.where(is_ok() & ~F.col("use_content_based"))
        )
        model = _train_and_reload(run, run.training_ratings())
        recommendations = explode_lists(
            model.answer(factor_requests), "request_id", "user_id"
        )
        recommendations = recommendations.select(
            "request_id", "item_rank", "user_id", "item_id", "score"
        )
        return run.publish(_cast_to_float(recommendations, "score"))


def als_implicit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit implicit-feedback ALS on interaction counts and recommend every user's top-k items.

    Training includes unrated views. Returns the same columns as ``als_recommend_all``, where
    ``score`` is a preference roughly between 0 and 1.
    """
    with RunContext.of("als_implicit", spark, data_dir, settings) as run:
        counts = count_events(run.read("interactions"))
        counts = prune_timestamps(
            counts.selectExpr(*PAIR_KEY, "n_events AS rating", "last_ts AS ts")
        )
        recommendations = _train_and_reload(
            run, materialize(counts), implicit=True
        ).recommend_all(run.k)
        return run.publish(
            _cast_to_float(explode_lists(recommendations, "user_id"), "score")
        )


def als_warm_start(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Warm-start ALS from the serving item factors. Reruns resume from the last complete iteration.

    The warm start keeps the new factors close to the old ones. Returns ``side``, ``source_id``,
    ``n_ratings`` and ``features``, and registers the model with each iteration's training RMSE.
    """
    with RunContext.of("als_warm_start", spark, data_dir, settings) as run:
        if promoted_version := models.get_promoted_factor_version(
            run, settings.serving.stage
        ):
            init_source, inputs = promoted_version.name, ["interactions"]
        else:
            init_source, inputs = settings.serving.stage, [
                "interactions",
                "item_factors",
            ]
        checkpoints = run.dataset(
            f"from-{init_source}-{run.fingerprint(settings.factors, *inputs)}"
        )
        ratings = run.training_ratings()
        last_checkpoint = refit(
            ratings, models.factors(run, "item"), settings.factors, checkpoints
        )

        users, items = (
            last_checkpoint.read(f"{side}_factors").drop("squared_error")
            for side in SIDES
        )
        rmse_history = [
            checkpoint.record["train_rmse"] for checkpoint in checkpoints.history()
        ][::-1]
        record = {
            "train_rmse_by_iteration": rmse_history,
            "exposure": get_holdout_exposure(ratings),
        }
        version = models.register_factor_model(run, FactorModel(users, items), **record)
        return run.publish(union_sides(users, items), {"model": version.name})


def _retrain_on_alerts(
    run: RunContext,
    new_alerts: list[list[str]],
    model: str,
    train_fn: Callable[..., Version],
) -> dict:
    """Retrain if alerted and promote if better; return the latest alert month and comparison."""
    if not new_alerts:
        return {"month": None, "promoted": False}
    candidate = train_fn(run, alerts=new_alerts)
    _promote_if_better(run, model, candidate)
    return {
        "month": date.fromisoformat(max(new_alerts)[0]),
        **candidate.record["comparison"],
    }


def _train_text_challenger(
    run: RunContext, ratings: DataFrame, **record: Any
) -> Version:
    """Fit and register a text model on the updated catalog, comparing out-of-vocabulary rates."""
    updates = get_latest_updates(run.read("catalog_updates"))
    catalog = materialize(merge_updates(run.read("catalog_items"), updates))
    model = models.fit_text_model(run, ratings, catalog).materialized()
    corpus = catalog.join(model.vectors, "item_id", "left_semi")
    old_oov_rate, new_oov_rate = out_of_vocabulary_rates(
        corpus, run.read("stop_words"), models.vocabulary(run), model.vocabulary
    )
    comparison = {
        "n_weights": model.index.n_entries,
        "old_unknown_share": old_oov_rate,
        "new_unknown_share": new_oov_rate,
        "promoted": old_oov_rate is not None and new_oov_rate < old_oov_rate,
    }
    model_name = run.settings.serving.text_model
    return models.register_text_model(
        run, model_name, model, comparison=comparison, **record
    )


def _promote_if_better(run: RunContext, model: str, candidate: Version) -> None:
    if candidate.record["comparison"]["promoted"]:
        run.registry.promote(model, candidate.name, run.settings.serving.stage)


def _train_and_reload(
    run: RunContext, ratings: DataFrame, implicit: bool = False
) -> FactorModel:
    """Train a factor model on ``ratings`` and reload it from the published version."""
    return FactorModel.load(models.train_factor_model(run, ratings, implicit))


def _read_factors_with_id_map(version: Version, side: str) -> DataFrame:
    return version.read(f"{side}_map").join(
        version.read(f"{side}_factors"), f"{side}_id"
    )


def _cast_to_float(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.col(column).cast("float"))


def _infer_decimal_type(values: Sequence[Decimal]) -> str:
    """Return a decimal type that represents all values exactly, with a scale of at least 2."""
    scale = max(2, *(-value.as_tuple().exponent for value in values))
    return f"decimal({len(str(int(max(values)))) + scale}, {scale})"
