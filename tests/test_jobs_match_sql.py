"""Compare every job that can be expressed in SQL with its reference query, row by row."""

from dataclasses import replace

import pytest

from tastemill.plans import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    text,
    text_sql,
)
from tastemill.settings import DEFAULTS
from tastemill.sources.registry import ModelRegistry
from tests.support.tables import assert_same_rows, query_duckdb

REFERENCE_SQL = {
    ingest.current_ratings: ingest_sql.CURRENT_RATINGS,
    ingest.validate_interactions: ingest_sql.INTERACTION_VALIDATION,
    ingest.catalog_gaps: ingest_sql.CATALOG_GAPS,
    ingest.user_id_map: ingest_sql.USER_ID_MAP,
    ingest.item_id_map: ingest_sql.ITEM_ID_MAP,
    ingest.interactions_indexed: ingest_sql.INDEXED_RATINGS,
    ingest.interaction_counts: ingest_sql.INTERACTION_COUNTS,
    ingest.user_histories: ingest_sql.USER_HISTORIES,
    ingest.holdout_split: ingest_sql.HOLDOUT_SPLIT,
    ingest.merge_new_ratings: ingest_sql.MERGED_RATINGS,
    ingest.merge_catalog_updates: ingest_sql.MERGED_CATALOG,
    ingest.extend_id_maps: ingest_sql.EXTENDED_ID_MAPS,
    text.term_frequency: text_sql.TERM_FREQUENCY,
    text.fit_vocabulary: text_sql.VOCABULARY,
    text.item_vectors: text_sql.ITEM_VECTORS,
    text.item_vectors_with_titles: text_sql.ITEM_VECTORS_WITH_TITLES,
    text.transform_new_text: text_sql.UPDATE_VECTORS,
    text.matrix_stats: text_sql.MATRIX_STATS,
    monitoring.serving_health: monitoring_sql.DAILY_HEALTH,
    monitoring.rating_drift: monitoring_sql.RATING_DRIFT,
    monitoring.model_error_drift: monitoring_sql.MODEL_ERROR_DRIFT,
    monitoring.vocabulary_drift: monitoring_sql.VOCABULARY_DRIFT,
    monitoring.retraining_alerts: monitoring_sql.RETRAINING_ALERTS,
}

# Together, these jobs cover every operator whose strategy depends on input size.
SIZE_DEPENDENT_JOBS = [
    ingest.interactions_indexed,
    ingest.user_histories,
    ingest.holdout_split,
    monitoring.serving_health,
    monitoring.model_error_drift,
]


def job_name(job):
    return job.__name__


def assert_matches_sql(job, result_df, data_dir):
    expected = query_duckdb(data_dir, REFERENCE_SQL[job])
    assert len(expected) > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def with_promoted_text_model(spark, sample_dir, tmp_path_factory):
    settings = replace(DEFAULTS, output_dir=str(tmp_path_factory.mktemp("output")))
    text.item_vectors(spark, sample_dir, settings)
    registry = ModelRegistry.under(spark, settings.output_dir)
    model_name = settings.serving.text_model
    registry.promote(
        model_name, registry.version(model_name).name, settings.serving.stage
    )
    return settings


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_matches_sql_on_edge_cases(job, spark, odd_dir, side_by_side):
    assert_matches_sql(job, side_by_side(lambda job: job(spark, odd_dir)), odd_dir)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=job_name)
def test_matches_sql_above_size_thresholds(
    job, spark, odd_dir, tight_limits, side_by_side
):
    assert_matches_sql(job, side_by_side(lambda job: job(spark, odd_dir)), odd_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_matches_sql_on_sample_tables(
    job, spark, sample_dir, with_promoted_text_model, side_by_side
):
    result_df = side_by_side(
        lambda job: job(spark, sample_dir, with_promoted_text_model)
    )
    assert_matches_sql(job, result_df, sample_dir)
