"""Jobs that clean raw interactions and the catalogue, and keep the stored tables up to date."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.cluster import run_concurrently, materialize
from tastemill.operators import catalog, histories, holdout, id_maps, ratings
from tastemill.operators.id_maps import SIDES, IdMap
from tastemill.plans import models
from tastemill.plans.run import RunContext
from tastemill.settings import DEFAULTS, Settings
from tastemill.sources.datasets import RESULT_TABLE


def current_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate to the latest rating per user-item pair and quarantine invalid events.

    Training needs one rating per pair. Returns ``user_id``, ``item_id``, ``rating`` and ``ts``.
    Events that lack either id or a rating from 1 to 5 are written to the ``invalid`` table.
    """
    with RunContext.of("current_ratings", spark, data_dir, settings) as run:
        events = run.read("interactions")
        return run.publish(
            ratings.latest_ratings(events), invalid=ratings.invalid_events(events)
        )


def validate_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count raw events by validation result: kept for training, or the reason they are dropped.

    Returns every ``verdict`` with its ``n_rows`` and ``n_without_ts``, so that a broken feed is
    detected before training. Dropped events are written to the ``dropped`` table.
    """
    with RunContext.of("validate_interactions", spark, data_dir, settings) as run:
        events = run.read("interactions")
        with run.new_version() as version:
            dropped = version.write("dropped", ratings.dropped_events(events))
            return version.write(RESULT_TABLE, ratings.count_verdicts(events, dropped))


def catalog_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List items a model cannot serve because they have no catalogue row, text, factors or raters.

    Returns ``item_id``, ``in_catalog``, ``has_text``, ``has_factors`` and ``n_raters``, only for
    items with at least one gap.
    """
    with RunContext.of("catalog_gaps", spark, data_dir, settings) as run:
        items = run.read("catalog_items")
        pairs = ratings.rated_pairs(run.read("interactions"))
        return run.publish(
            catalog.find_coverage_gaps(items, pairs, models.factors(run, "item"))
        )


def user_id_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign zero-based user indices in descending order of rated item count.

    Matrix factorisation needs small dense ids. Returns ``user_id``, ``user_index`` and
    ``n_ratings``.
    """
    with RunContext.of("user_id_map", spark, data_dir, settings) as run:
        pairs = ratings.rated_pairs(run.read("interactions"))
        return run.publish(IdMap.from_pairs(pairs, "user").table)


def item_id_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign zero-based item indices in descending order of rater count.

    Returns ``item_id``, ``item_index`` and ``n_ratings``. Content-based recommendations use the
    index as their tie-breaker.
    """
    with RunContext.of("item_id_map", spark, data_dir, settings) as run:
        pairs = ratings.rated_pairs(run.read("interactions"))
        return run.publish(IdMap.from_pairs(pairs, "item").table)


def interactions_indexed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the training matrix of current ratings, keyed by dense user and item indices.

    Returns ``user_index``, ``item_index`` and ``rating``. Both id maps are published with it, as
    they are needed to resolve the indices to source ids.
    """
    with RunContext.of("interactions_indexed", spark, data_dir, settings) as run:
        latest_ratings = run.ratings()
        user_map, item_map = id_maps.build_id_maps(latest_ratings)
        matrix = id_maps.index_ratings(latest_ratings, user_map, item_map)
        return run.publish(matrix, user_map=user_map.table, item_map=item_map.table)


def interaction_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count interactions per user-item pair as input for the implicit-feedback model.

    Includes unrated views. Returns each pair with ``n_events``, ``first_ts`` and ``last_ts``.
    """
    with RunContext.of("interaction_counts", spark, data_dir, settings) as run:
        return run.publish(ratings.count_events(run.read("interactions")))


def user_histories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all items that each user has rated, oldest first.

    Callers pass this list as a request's history. Returns ``user_id``, ``history``, ``n_items``
    and ``last_ts``.
    """
    with RunContext.of("user_histories", spark, data_dir, settings) as run:
        return run.publish(histories.full_histories(run.read("interactions")))


def holdout_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the current ratings deterministically into training and test sets.

    Publishes the ``train`` and ``test`` tables and returns their union with a ``split_name``.
    ``is_cold`` flags test ratings whose user or item is absent from the training set.
    """
    with RunContext.of("holdout_split", spark, data_dir, settings) as run:
        train, test = holdout.train_test_split(run.ratings().drop("ts"))
        test = holdout.mark_cold(test.selectExpr("*", "'test' AS split_name"), train)
        train = train.selectExpr("*", "'train' AS split_name", "false AS is_cold")
        with run.new_version() as version:
            return DataFrame.union(*version.write_all(train=train, test=test))


def merge_new_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert a batch of events into the stored ratings and record each pair's outcome.

    Returns the full merged table, whose ``outcome`` is 'inserted', 'updated' or 'unchanged'.
    Replaying a batch leaves the ratings unchanged.
    """
    with RunContext.of("merge_new_ratings", spark, data_dir, settings) as run:
        target, batch = _load_target_and_batch(run, seed=ratings.latest_ratings)
        return run.publish(ratings.merge_ratings(target, batch))


def merge_catalog_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the feed of new and edited items into the catalogue.

    Returns every item with its latest ``update_id`` and an ``outcome``. The latest updates are
    stored with their timestamps in the ``applied`` table and included in the next run, so merging
    feeds sequentially is equivalent to merging their union. Updates with a null ``item_id`` are
    written to the ``without_item`` table.
    """
    with RunContext.of("merge_catalog_updates", spark, data_dir, settings) as run:
        feed = run.read("catalog_updates")
        previous_version = run.dataset().latest()
        without_item = feed.where("item_id IS NULL").dropDuplicates(["update_id"])
        updates = (
            feed.unionByName(previous_version.read("applied"))
            if previous_version
            else feed
        )
        with run.new_version() as version:
            applied = version.write("applied", catalog.get_latest_updates(updates))
            merged = catalog.merge_updates(run.read("catalog_items"), applied)
            return version.write_all(result=merged, without_item=without_item)[0]


def extend_id_maps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a batch's new user and item ids to the stored maps, preserving existing indices.

    Trained models remain compatible with the extended maps. Returns ``side``, ``source_id``,
    ``dense_index`` and ``is_new``.
    """
    with RunContext.of("extend_id_maps", spark, data_dir, settings) as run:
        target, events = _load_target_and_batch(run, seed=_build_initial_id_entries)
        batch = materialize(ratings.rated_pairs(events))
        tasks = (
            partial(id_maps.map_new_ids, id_maps.select_side(target, side), batch, side)
            for side in SIDES
        )
        existing = target.drop("is_new").selectExpr("*", "false AS is_new")
        return run.publish(
            existing.unionByName(_stack_id_maps(run_concurrently(spark, *tasks)))
        )


def _build_initial_id_entries(events: DataFrame) -> DataFrame:
    return _stack_id_maps(
        id_maps.build_id_maps(materialize(ratings.rated_pairs(events)))
    )


def _stack_id_maps(new_maps: list[IdMap]) -> DataFrame:
    combined = id_maps.union_sides(*(id_map.table for id_map in new_maps))
    return combined.selectExpr("side", "source_id", "dense_index", "true AS is_new")


def _load_target_and_batch(
    run: RunContext, seed: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the target table from the job's previous run and the events to merge into it.

    The first run publishes an initial target by applying ``seed`` to the events before the
    ``backfill_until`` date, and merges the rest. Later runs merge all events, regardless of age.
    """
    events = run.read("interactions")
    if version := run.dataset().latest():
        return version.read(), events
    backfill, batch = ratings.split_by_date(events, run.settings.backfill_until)
    return run.publish(seed(backfill)), batch
