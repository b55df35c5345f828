"""Tests for the side outputs and rerun behaviour of the ingest jobs."""

from datetime import datetime

from tastemill.plans import ingest, ingest_sql
from tastemill.sources.datasets import Dataset
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import assert_same_rows, query_duckdb, to_tuples, write_tables


def read_published(spark, settings, job, table):
    return Dataset(spark, f"{settings.output_dir}/{job.__name__}").read(table)


def test_current_ratings_quarantines_invalid_events_and_is_idempotent(
    spark, odd_dir, settings, tmp_path
):
    current_df = ingest.current_ratings(spark, odd_dir, settings)

    invalid_df = read_published(
        spark, settings, ingest.current_ratings, "invalid"
    ).drop("verdict")
    sql = f"SELECT * FROM interactions WHERE ({ingest_sql.IS_VALID_RATING}) IS NOT TRUE"
    assert_same_rows(invalid_df, query_duckdb(odd_dir, sql))
    rerun_dir = write_tables(tmp_path / "again", interactions=to_tuples(current_df))
    assert_same_rows(ingest.current_ratings(spark, rerun_dir), current_df)


def test_validation_counts_reconcile_with_dropped_events(spark, odd_dir, settings):
    summary_df = ingest.validate_interactions(spark, odd_dir, settings)

    dropped_df = read_published(
        spark, settings, ingest.validate_interactions, "dropped"
    )
    reported_counts = summary_df.where("verdict != 'kept'").select("verdict", "n_rows")
    assert_same_rows(dropped_df.groupBy("verdict").sum("n_rows"), reported_counts)


def test_merge_new_ratings_is_idempotent(spark, odd_dir, settings):
    first_run = to_tuples(ingest.merge_new_ratings(spark, odd_dir, settings))

    second_run = ingest.merge_new_ratings(spark, odd_dir, settings)

    assert_same_rows(second_run, [(*row[:-1], "unchanged") for row in first_run])


def test_merge_new_ratings_handles_late_arriving_events(spark, settings, tmp_path):
    january = datetime(2022, 1, 1)
    june = datetime(2022, 6, 1)
    first_batch_dir = write_tables(
        tmp_path / "first", interactions=[(1, 1, 3, june), (1, 2, 3, january)]
    )
    late_events = [(1, 1, 5, january), (1, 2, 5, june), (1, 3, 5, january)]
    ingest.merge_new_ratings(spark, first_batch_dir, settings)

    merged_df = ingest.merge_new_ratings(
        spark, write_tables(tmp_path, interactions=late_events), settings
    )

    expected = [(1, 3, "unchanged"), (2, 5, "updated"), (3, 5, "inserted")]
    assert_same_rows(merged_df.select("item_id", "rating", "outcome"), expected)


def test_extend_id_maps_is_idempotent(spark, odd_dir, settings):
    first_run = to_tuples(ingest.extend_id_maps(spark, odd_dir, settings))

    second_run = ingest.extend_id_maps(spark, odd_dir, settings)

    assert any(is_new for *_, is_new in first_run)
    assert_same_rows(second_run, [(*row[:-1], False) for row in first_run])


def test_merge_catalog_updates_is_idempotent(spark, odd_dir, settings, tmp_path):
    merged_df = ingest.merge_catalog_updates(spark, odd_dir, settings).drop(
        "update_id", "outcome"
    )

    null_item_id_df = read_published(
        spark, settings, ingest.merge_catalog_updates, "without_item"
    )
    sql = "SELECT DISTINCT * FROM catalog_updates WHERE item_id IS NULL"
    assert_same_rows(null_item_id_df, query_duckdb(odd_dir, sql))
    rerun_dir = write_tables(
        tmp_path / "again",
        **make_edge_case_tables() | {"catalog_items": to_tuples(merged_df)},
    )
    assert_same_rows(
        ingest.merge_catalog_updates(spark, rerun_dir).select(merged_df.columns),
        merged_df,
    )
