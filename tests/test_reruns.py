"""Tests for rerunning jobs on changed inputs or with outputs published by earlier jobs."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tastemill.operators.als import TrainingSet
from tastemill.plans import (
    ingest,
    ingest_sql,
    training,
)
from tastemill.settings import PRODUCTION, FactorSettings, RankerSettings, TextSettings
from tastemill.sources.datasets import Dataset
from tastemill.sources.registry import ModelRegistry
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import (
    assert_same_rows,
    query_duckdb,
    write_file,
    write_tables,
)

JANUARY = datetime(2022, 1, 1)
JUNE = datetime(2022, 6, 1)


@pytest.fixture
def settings(settings):
    fast_overrides = {
        "factors": FactorSettings(max_iter=3),
        "ranker": RankerSettings(max_iter=3, periods=2),
    }
    return replace(settings, **fast_overrides)


@pytest.fixture
def registry(spark, settings):
    return ModelRegistry.under(spark, settings.output_dir)


def read_published(spark, settings, job, table="result"):
    return Dataset(spark, f"{settings.output_dir}/{job.__name__}").read(table)


def test_incremental_catalog_merges_match_a_full_merge(
    spark, odd_dir, settings, tmp_path
):
    sorted_updates = sorted(
        make_edge_case_tables()["catalog_updates"], key=lambda row: row[1], reverse=True
    )
    for batch_id, batch in enumerate(
        (sorted_updates[:20], sorted_updates[20:], sorted_updates[-3:])
    ):
        write_file(
            path := tmp_path / f"feed{batch_id}.parquet", "catalog_updates", batch
        )
        batch_settings = replace(settings, inputs={"catalog_updates": str(path)})
        merged_df = ingest.merge_catalog_updates(spark, odd_dir, batch_settings)

    assert_same_rows(merged_df, query_duckdb(odd_dir, ingest_sql.MERGED_CATALOG))


def test_training_picks_up_part_file_rewritten_with_same_size(
    spark, settings, tmp_path
):
    data_dir = write_tables(tmp_path)
    part_file = tmp_path / "events" / "part-0.parquet"
    settings = replace(settings, inputs={"interactions": str(part_file.parent)})
    sizes = []
    vectors = []
    for rating in (1, 5):
        write_file(part_file, "interactions", [(1, 1, rating, JUNE)])
        pq.write_table(pq.read_table(part_file), part_file, compression="none")
        sizes.append(part_file.stat().st_size)
        vectors.append(
            training.train_on_source_ids(spark, data_dir, settings).sort("side").first()
        )

    assert sizes[0] == sizes[1] and vectors[0].features != vectors[1].features


def test_production_model_is_not_evaluated_on_its_training_data(
    spark, settings, registry, tmp_path
):
    pairs = [(user, item) for user in range(30) for item in range(30)]
    old_ratings = [
        (user, item, 1, JANUARY) for user, item in pairs if (user - item) % 3 == 0
    ]
    new_ratings = [(user, item, 5, JUNE) for user, item in pairs if (user - item) % 3]
    old_dir = write_tables(tmp_path / "old", interactions=old_ratings)
    model_name = settings.serving.factor_model
    training.train_on_source_ids(spark, old_dir, settings)
    registry.promote(model_name, registry.version(model_name).name, PRODUCTION)

    new_dir = write_tables(tmp_path / "new", interactions=old_ratings + new_ratings)
    comparison = training.retrain_and_promote(spark, new_dir, settings).first()

    assert comparison.n_compared == sum(
        (user + item) % 10 == 0 for user, item, *_ in new_ratings
    )
    assert comparison.promoted


def test_only_models_with_a_new_alert_are_retrained(
    spark, settings, registry, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        interactions=[(user, item, 4, JUNE) for user in range(10) for item in range(3)],
        user_factors=[(user, PRODUCTION, [1.0]) for user in range(10)],
        item_factors=[(item, PRODUCTION, [1.0]) for item in range(3)],
        catalog_items=[
            (0, None, "fig", None),
            (1, None, "fig", None),
            (9, None, "unrated", None),
        ],
        catalog_updates=[
            (1, JUNE, 1, None, "the kiwi fig", None),
            (2, JUNE, 2, None, "kiwi yam", None),
        ],
        stop_words=[("the",)],
    )
    settings = replace(settings, text=TextSettings(min_df=2))

    def run_with_alerts(*alerts):
        with Dataset(
            spark, f"{settings.output_dir}/retraining_alerts"
        ).new_version() as version:
            version.write(
                "result", spark.createDataFrame(alerts, ["month_start", "reasons"])
            )
        return tuple(training.retrain_on_alert(spark, data_dir, settings).first())

    vocab_alerts = [(date(2022, month, 1), ["new_words"]) for month in (3, 2)]
    assert run_with_alerts(*vocab_alerts) == (
        *[None] * 4,
        False,
        date(2022, 3, 1),
        4,
        3 / 5,
        1 / 5,
        True,
    )
    assert registry.model(settings.serving.factor_model).latest() is None
    text_model = registry.in_service(settings.serving.text_model, PRODUCTION)
    assert text_model.record["alerts"] == [
        ["2022-02-01", "new_words"],
        ["2022-03-01", "new_words"],
    ]

    error_alert = (date(2022, 1, 1), ["model_error"])
    month, n_train, old_error, new_error, promoted, *text_result = run_with_alerts(
        *vocab_alerts, error_alert
    )
    assert (month, n_train, old_error, promoted) == (
        error_alert[0],
        27,
        3,
        True,
    ) and new_error < 1
    assert text_result == [*[None] * 4, False]

    monkeypatch.delattr(TrainingSet, "fit")
    assert run_with_alerts(*vocab_alerts, error_alert) == (*[None] * 4, False) * 2
