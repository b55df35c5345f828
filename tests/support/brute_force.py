"""Brute-force reference implementations of the numerical operators."""

from collections import defaultdict
from collections.abc import Collection, Iterable

import numpy as np

from tests.support.tables import query_duckdb, to_tuples

Vectors = dict[int, np.ndarray]


def read_stored_factors(
    data_dir: str, entity: str, stage: str = "Production"
) -> Vectors:
    sql = f"SELECT {entity}_id, features FROM {entity}_factors WHERE stage = '{stage}'"
    return as_vectors(to_tuples(query_duckdb(data_dir, sql)))


def as_vectors(rows: Iterable[tuple]) -> Vectors:
    return {key: np.array(features) for key, features in rows}


def top_k_items(
    query_vector: np.ndarray, items: Vectors, k: int, seen: Collection[int] = ()
) -> list[tuple[int, float]]:
    """Return the top ``k`` unseen items by rounded dot product, breaking ties by input order."""
    scored = [
        (item, round(float(query_vector @ item_vector), 6))
        for item, item_vector in items.items()
    ]
    return sorted(
        (entry for entry in scored if entry[0] not in seen), key=lambda e: -e[1]
    )[:k]


def solve_ridge(
    ratings: Iterable[tuple[int, int, float]], fixed_factors: Vectors
) -> dict[int, tuple[int, np.ndarray]]:
    """Return each entity's rating count and ridge solution from (entity_id, fixed_id, rating) rows."""
    samples_by_entity = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            samples_by_entity[entity_id].append((fixed_factors[fixed_id], rating))
    solutions = {}
    for entity_id, samples in samples_by_entity.items():
        features, targets = map(np.array, zip(*samples))
        regularized_gram = features.T @ features + 0.1 * len(samples) * np.eye(
            features.shape[1]
        )
        solutions[entity_id] = len(samples), np.linalg.solve(
            regularized_gram, features.T @ targets
        )
    return solutions


def rmse(errors: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))
