"""Fit factor models with alternating least squares (ALS).

Initialisation depends only on the ids and the seed, and every half-step is solved exactly. Models
are therefore reproducible, up to summation order, on any cluster and regardless of key skew.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently
from tastemill.operators.factor_model import FactorModel, shape
from tastemill.operators.id_maps import SIDES, IdMap, build_id_maps
from tastemill.operators.least_squares import FixedFactors, SideSolver
from tastemill.settings import FactorSettings
from tastemill.sources.datasets import Dataset, Version

log = logging.getLogger(__name__)


@dataclass
class FittedModel(FactorModel):
    """A newly fitted model with the mappings from its training ids to dense indices."""

    id_maps: list[IdMap]

    def save(self, version: Version) -> None:
        map_tables = {f"{id_map.side}_map": id_map.table for id_map in self.id_maps}
        version.write_all(
            user_factors=self.users, item_factors=self.items, **map_tables
        )


@dataclass(frozen=True)
class TrainingSet:
    """Ratings (one row per user-item pair) prepared for reuse across fits, with their id maps."""

    users: IdMap
    items: IdMap
    for_users: SideSolver
    for_items: SideSolver

    @classmethod
    @contextmanager
    def of(cls, ratings: DataFrame) -> Iterator[Self]:
        """Build a training set. ``ratings`` is read repeatedly, so it should be a plain file scan."""
        solver_factories = (
            partial(SideSolver, ratings, f"{side}_id") for side in SIDES
        )
        id_maps, user_solver, item_solver = run_concurrently(
            ratings.sparkSession, partial(build_id_maps, ratings), *solver_factories
        )
        with user_solver.resident(), item_solver.resident():
            yield cls(*id_maps, user_solver, item_solver)

    @property
    def sizes(self) -> dict[str, int]:
        n_ratings = self.for_users.n_ratings
        return {
            "n_users": self.users.size,
            "n_items": self.items.size,
            "n_ratings": n_ratings,
        }

    def fit(self, settings: FactorSettings, implicit: bool = False) -> FittedModel:
        """Fit an ALS model. With ``implicit``, ratings are counts with confidence 1 + count."""

        def solve_half_step(
            solver: SideSolver, fixed: FixedFactors, n_ids: int
        ) -> FixedFactors:
            solved = solver.solve(fixed, settings.reg_param, implicit)
            return FixedFactors(
                solved, solver.owner, n_ids, settings.rank, solver.n_blocks
            )

        features = F.col("features").cast("array<float>")
        initial_factors = _random_vectors(self.items, settings)
        items = FixedFactors(initial_factors, "item_id", self.items.size, settings.rank)
        for n_remaining in reversed(range(settings.max_iter)):
            with items:
                users = solve_half_step(self.for_users, items, self.users.size)
            with users:
                items = solve_half_step(self.for_items, users, self.items.size)
                if not n_remaining:
                    user_factors = users.rows.withColumn("features", features)
        with items:
            item_factors = items.rows.withColumn("features", features)
            return FittedModel(user_factors, item_factors, [self.users, self.items])


def refit(
    ratings: DataFrame,
    initial_factors: DataFrame,
    settings: FactorSettings,
    checkpoints: Dataset,
) -> Version:
    """Warm-start ALS from the item vectors in ``initial_factors``, using zeros for missing items.

    Each iteration commits its item factors and training RMSE to ``checkpoints``, and a later call
    with the same settings resumes from the latest one. Returns the final checkpoint, the only one
    that also stores user factors, since they are not needed to resume.
    """
    rank = shape(initial_factors)[1] or settings.rank
    with TrainingSet.of(ratings) as training:
        if checkpoint := checkpoints.latest():
            items = checkpoint.read("item_factors")
        else:
            features = (
                f"coalesce(cast(features AS array<double>), array_repeat(0D, {rank}))"
            )
            initial_items = training.items.table.join(
                initial_factors, "item_id", "left"
            )
            items = initial_items.selectExpr("item_id", f"{features} AS features")

        user_solver, item_solver, n_blocks = (
            training.for_users,
            training.for_items,
            None,
        )
        n_users = training.users.size
        n_items = training.items.size
        for n_completed in range(
            checkpoint.record["iteration"] if checkpoint else 0, settings.max_iter
        ):
            with checkpoints.new_version(iteration=n_completed + 1) as checkpoint:
                with FixedFactors(items, "item_id", n_items, rank, n_blocks) as fixed:
                    users = user_solver.solve(fixed, settings.reg_param)
                    if n_completed + 1 == settings.max_iter:
                        users = checkpoint.write("user_factors", users)
                    user_factors = FixedFactors(
                        users, "user_id", n_users, rank, user_solver.n_blocks
                    )
                with user_factors as fixed:
                    items = checkpoint.write(
                        "item_factors", item_solver.solve(fixed, settings.reg_param)
                    )
                    n_blocks = item_solver.n_blocks
                train_rmse = items.selectExpr(
                    "sqrt(sum(squared_error) / sum(n_ratings))"
                ).first()[0]
                checkpoint.record["train_rmse"] = train_rmse
            log.info(
                "iteration %d has a training error of %s", n_completed + 1, train_rmse
            )
    return checkpoint


def _random_vectors(id_map: IdMap, settings: FactorSettings) -> DataFrame:
    id_col = f"{id_map.side}_id"
    random_value = f"float(xxhash64({id_col}, i, {settings.seed}) / power(2, 64) + 0.5)"
    features = (
        f"transform(sequence(1, {settings.rank}), i -> {random_value}) AS features"
    )
    return id_map.table.selectExpr(id_col, features)
