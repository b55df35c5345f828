"""Validate approximate and model-based jobs against exact results or held-out data."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from tastemill.plans import (
    ingest_sql,
    monitoring,
    monitoring_sql,
    text,
    text_sql,
)
from tastemill.sources.datasets import Dataset
from tests.support.tables import query_duckdb, to_tuples, write_tables


def recall(retrieved, exact):
    hits = sum(
        score >= exact[key][-1][1] for key in retrieved for _, score in retrieved[key]
    )
    return hits / sum(map(len, exact.values()))


def test_embeddings_retain_nearly_as_much_energy_as_exact_svd(
    spark, sample_dir, settings
):
    embedding_rows = to_tuples(text.text_embeddings(spark, sample_dir, settings))

    components_df = Dataset(spark, f"{settings.output_dir}/text_embeddings").read(
        "directions"
    )
    loadings = dict(to_tuples(components_df.select("term", "loadings")))
    term_to_index = {term: index for index, term in enumerate(loadings)}
    vectors = defaultdict(lambda: np.zeros(len(term_to_index)))
    for item, term, weight in to_tuples(
        query_duckdb(sample_dir, text_sql.ITEM_VECTORS)
    ):
        vectors[item][term_to_index[term]] = weight
    items, n_terms, embeddings = map(np.array, zip(*embedding_rows))
    matrix = np.array([vectors[item] for item in items])
    components = np.array([*loadings.values()])

    assert np.allclose(components.T @ components, np.eye(32))
    assert np.allclose(embeddings, matrix @ components, atol=1e-6)
    assert np.array_equal(n_terms, np.count_nonzero(matrix, axis=1))
    assert (embeddings**2).sum() >= 0.95 * (np.linalg.svdvals(matrix)[:32] ** 2).sum()


def test_embeddings_are_lossless_for_small_vocabulary(spark, odd_dir):
    for _, n_terms, embedding in to_tuples(text.text_embeddings(spark, odd_dir)):
        assert len(embedding) == 32 and embedding[-1] == 0
        assert np.linalg.norm(embedding) == pytest.approx(min(n_terms, 1))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_sketch_estimates_are_within_error_bounds(spark, folder, request):
    folder = request.getfixturevalue(folder)
    counts_sql = f"""
    SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT item_id),
           count(DISTINCT (user_id, item_id))
    FROM (SELECT *, unnest(['all', strftime(ts, '%Y-%m')]) AS period FROM interactions)
    WHERE {ingest_sql.HAS_IDS} AND period IS NOT NULL GROUP BY period ORDER BY period
    """
    estimates = sorted(to_tuples(monitoring.active_counts_approx(spark, folder)))
    for actual, exact in zip(
        estimates, to_tuples(query_duckdb(folder, counts_sql)), strict=True
    ):
        assert actual[:2] == exact[:2]
        assert actual[2:] == pytest.approx(exact[2:], rel=0.03)

    latencies_sql = f"""
    SELECT stage, date_trunc('month', served_at)::DATE, count(*), list(finite_ms)
    FROM ({monitoring_sql.DISTINCT_RESPONSES}) WHERE finite_ms IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    estimates = sorted(to_tuples(monitoring.latency_percentiles_approx(spark, folder)))
    for actual, exact in zip(
        estimates, to_tuples(query_duckdb(folder, latencies_sql)), strict=True
    ):
        assert actual[:3] == exact[:3]
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[3:]):
            assert np.less(exact[3], estimate).mean() <= quantile + 0.002
            assert np.less_equal(exact[3], estimate).mean() >= quantile - 0.002


@pytest.fixture(scope="module")
def click_world(spark, tmp_path_factory):
    """Write synthetic click data where users prefer items whose ID parity matches their own.

    The Staging factors encode this preference; the Production factors invert it.
    """
    rng = np.random.default_rng(0)
    start = datetime(2022, 1, 1)
    responses, clicks = [], []
    for response_id in range(1200):
        user, served_at = response_id % 40, start + timedelta(hours=2 * response_id)
        served_items = rng.choice(30, 10, replace=False).tolist()
        responses.append(
            (response_id, served_at, user, "Production", 200, 1.0, served_items)
        )
        for item in served_items:
            if rng.random() < (0.4 if item % 2 == user % 2 else 0.05):
                clicks.append((user, item, None, served_at + timedelta(minutes=1)))
    signs = {"Production": -1, "Staging": 1}
    return write_tables(
        tmp_path_factory.mktemp("clicks"),
        response_log=responses,
        interactions=clicks + [(user, user % 3, 4, start) for user in range(40)],
        catalog_items=[(item, None, f"word{item % 3}", None) for item in range(30)],
        user_factors=[
            (user, stage, [(-1) ** user]) for user in range(40) for stage in signs
        ],
        item_factors=[
            (n, stage, [signs[stage] * (-1) ** n]) for n in range(30) for stage in signs
        ],
    )
