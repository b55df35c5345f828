"""Check the statistical reports against hand-calculated values."""

import math
from datetime import date, datetime

import pytest
from tastemill.operators.metrics import ranking_metrics
from tastemill.plans import monitoring
from tastemill.settings import Settings, TextSettings
from tests.support.tables import assert_same_rows, write_tables

MAY = datetime(2022, 5, 9)
JUNE = datetime(2022, 6, 9)
FIRST, SECOND = date(2022, 5, 1), date(2022, 6, 1)

# With add-one smoothing over the five rating counts, the share of 5-star ratings falls from 3/7
# to 1/7 and the share of 1-star ratings rises by the same amount.
EXPECTED_PSI = 2 * (2 / 7) * math.log(3)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on two months of data where every drift metric worsens."""
    data_dir = write_tables(
        tmp_path,
        interactions=[(1, 1, 5, MAY), (1, 2, 5, MAY), (1, 3, 1, JUNE), (2, 1, 1, JUNE)],
        user_factors=[(1, "Production", [2.0])],
        item_factors=[(item, "Production", [2.0]) for item in (1, 2, 3)],
        catalog_items=[(1, None, "fig", None), (2, None, "pear", None)],
        catalog_updates=[
            (1, MAY, 1, None, "the fig fig pear kiwi", None),
            (2, JUNE, 5, None, "kiwi yam yam", None),
            (3, JUNE, 6, None, "fig", None),
        ],
        stop_words=[("the",)],
        hybrid_requests=[
            (1, MAY, 1, None, 1),
            (2, MAY, None, None, 1),
            (3, MAY, 1, [2], 0),
        ],
    )
    settings = Settings(output_dir=str(tmp_path), text=TextSettings(min_df=1))
    return lambda job: job(spark, data_dir, settings)


def test_rating_drift(run):
    assert_same_rows(
        run(monitoring.rating_drift),
        [(FIRST, 2, 5.0, None, 1), (SECOND, 2, 1.0, EXPECTED_PSI, 1)],
    )


def test_model_error_drift(run):
    expected = [
        ("Production", FIRST, 2, 2, 1.0, -1.0),
        ("Production", SECOND, 2, 1, 3.0, 3.0),
    ]
    assert_same_rows(run(monitoring.model_error_drift), expected)


def test_vocabulary_drift(run):
    columns = [
        "month_start",
        "n_tokens",
        "n_unknown_terms",
        "unknown_share",
        "n_zero_vectors",
    ]
    expected = [(FIRST, 4, 1, 0.25, 0), (SECOND, 4, 2, 0.75, 1)]
    assert_same_rows(run(monitoring.vocabulary_drift).select(columns), expected)


def test_retraining_alerts(run):
    reasons = ["rating_drift", "model_error", "lost_coverage", "new_words"]
    expected = [
        (FIRST, *[None] * 4, [], False),
        (SECOND, EXPECTED_PSI, 3.0, 0.5, 0.5, reasons, True),
    ]
    assert_same_rows(run(monitoring.retraining_alerts), expected)


def test_ranking_metrics(spark):
    rows = [(1, [7, 8], [2.0, 1.0]), (3, [7, 9], [2.0, 1.0])]
    recommendations = spark.createDataFrame(rows, ["user_id", "item_ids", "scores"])
    relevant_items = spark.createDataFrame(
        [(1, 8), (1, 5), (1, 6), (2, 7)], ["user_id", "item_id"]
    )

    actual = ranking_metrics(
        recommendations, spark.range(1, 4).toDF("user_id"), relevant_items, k=2
    )

    # User 1 has one hit, at rank 2. User 2 has no recommendations; user 3 has no relevant items.
    dcg = 1 / math.log2(3)
    assert_same_rows(actual, [(2, 1 / 4, 1 / 6, dcg / (1 + dcg) / 2, 3)])
