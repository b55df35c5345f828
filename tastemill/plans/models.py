"""Load the serving models for a run, or fit and register new ones.

A stage serves the version most recently promoted to it. If none has been promoted, factors are
read from the input tables' rows for that stage, and the text model is fitted on the inputs.
"""

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently, materialize
from tastemill.operators import holdout, metrics, ranker
from tastemill.operators.als import TrainingSet
from tastemill.operators.click_model import ClickModel
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.hybrid import Recommender
from tastemill.operators.id_maps import SIDES, IdMap, count_ratings_per_id
from tastemill.operators.lists import explode_neighbour_lists
from tastemill.operators.quantization import dequantize, quantize
from tastemill.operators.ratings import rated_pairs
from tastemill.operators.signals import ClickLog, split_click_log
from tastemill.operators.text_model import TextModel
from tastemill.operators.tfidf import select_vocabulary
from tastemill.plans.run import RunContext
from tastemill.sources.datasets import Version

TITLE_MODEL = "tfidf-titles"
RANKER_MODEL = "click-ranker"

_TEXT_INPUTS = ("interactions", "catalog_items", "stop_words")


def factor_model(run: RunContext, stage: str | None = None) -> FactorModel:
    stage = stage or run.settings.serving.stage
    if version := get_promoted_factor_version(run, stage):
        return FactorModel.load(version)
    return FactorModel(*(_read_input_factors(run, side, stage) for side in SIDES))


def factors(run: RunContext, side: str) -> DataFrame:
    """Load only the user or item side of ``factor_model``, without requiring the other."""
    stage = run.settings.serving.stage
    if version := get_promoted_factor_version(run, stage):
        return _read_published_factors(version, side)
    return _read_input_factors(run, side, stage)


def load_factors_for_all_stages(run: RunContext, side: str) -> DataFrame:
    """Load the user or item factors served by every stage, with a ``stage`` column."""
    vectors = run.read(f"{side}_factors")
    for stage, version in run.registry.stages(
        run.settings.serving.factor_model
    ).items():
        promoted = _read_published_factors(version, side).withColumn(
            "stage", F.lit(stage)
        )
        vectors = vectors.where(F.col("stage") != stage).unionByName(promoted)
    return vectors


def get_promoted_factor_version(run: RunContext, stage: str) -> Version | None:
    return run.registry.in_service(run.settings.serving.factor_model, stage)


def text_model(run: RunContext, pairs: DataFrame | None = None) -> TextModel:
    """Load the promoted text model, or fit a new one.

    Pass the distinct rated ``pairs``, if available, to avoid recomputing them during the fit.
    """
    return _load_promoted_text_model(run) or fit_text_model(run, pairs).materialized()


def vocabulary(run: RunContext) -> DataFrame:
    """Return the promoted vocabulary, else the latest published one, else fit and publish one."""
    if model := _load_promoted_text_model(run):
        return model.vocabulary
    return run.as_job("fit_vocabulary").publish_once(lambda: fit_vocabulary(run))


def get_or_fit_title_model(run: RunContext) -> TextModel:
    """Load the promoted title model, else the one for this catalogue, fitting it if needed."""
    promoted = run.registry.in_service(TITLE_MODEL, run.settings.serving.stage)
    return TextModel.load(promoted or _get_or_register_title_version(run))


def get_or_publish_neighbours(run: RunContext) -> Version:
    """Return the latest version of the neighbour table, publishing one if none exists."""
    neighbours_run = run.as_job("item_neighbours")
    return neighbours_run.dataset().latest() or publish_neighbours(neighbours_run)


def publish_neighbours(run: RunContext) -> Version:
    """Publish the neighbour table with tie-break ranks, so readers need not load the model."""
    model = text_model(run)
    neighbours = explode_neighbour_lists(model.similar_items(run.k))
    with run.new_version() as version:
        version.write_all(
            result=neighbours, tie_ranks=model.vectors.select("item_id", "tie_rank")
        )
    return version


def get_or_publish_quantized_factors(run: RunContext) -> FactorModel:
    """Load and dequantize the latest 8-bit factor tables, publishing them first if none exist."""
    quantize_run = run.as_job("quantize_factors")
    version = quantize_run.dataset().latest() or publish_quantized_factors(quantize_run)
    return FactorModel(*(dequantize(version.read(f"{side}_factors")) for side in SIDES))


def publish_quantized_factors(run: RunContext) -> Version:
    model = factor_model(run)
    with run.new_version() as version:
        version.write_all(
            user_factors=quantize(model.users), item_factors=quantize(model.items)
        )
    return version


def get_promoted_ranker_version(run: RunContext) -> Version | None:
    return run.registry.in_service(RANKER_MODEL, run.settings.serving.stage)


def load_click_log(run: RunContext) -> ClickLog:
    periods = run.settings.ranker.periods
    return split_click_log(run.read("response_log"), run.read("interactions"), periods)


def train_ranker(run: RunContext, base_models: ranker.BaseModels) -> Version:
    """Train and publish the ranker and its 8-bit quantized form, with their test-period AUC."""
    examples = load_click_log(run).described(base_models.with_signals)
    settings = run.settings.ranker
    train = examples.where("NOT is_test")
    test = examples.where("is_test")
    model = ClickModel.fit(train, ranker.SIGNALS, [settings.hidden_units], settings)
    with run.registry.model(RANKER_MODEL).new_version(
        settings=asdict(settings)
    ) as version:
        model.save(version)
        version.record["auc"] = ranker.held_out_auc(
            test, model, ClickModel.load_quantized(version)
        )
    return version


def build_recommender(run: RunContext) -> Recommender:
    return Recommender(lambda: factor_model(run), lambda: text_model(run))


def fit_vocabulary(run: RunContext, corpus: DataFrame | None = None) -> DataFrame:
    """Fit a vocabulary on the rated items' descriptions, excluding stop words."""
    corpus = run.rated_catalog() if corpus is None else corpus
    return select_vocabulary(
        corpus, "description", run.read("stop_words"), run.settings.text
    )


def fit_text_model(
    run: RunContext, pairs: DataFrame | None = None, catalog: DataFrame | None = None
) -> TextModel:
    """Fit the main text model on rated items' descriptions. Ties favour items with more raters."""
    run.require(*_TEXT_INPUTS)
    catalog = run.read("catalog_items") if catalog is None else catalog
    pairs = rated_pairs(run.read("interactions")) if pairs is None else pairs
    item_counts = materialize(count_ratings_per_id(pairs, "item"))
    terms, item_map = run_concurrently(
        run.spark,
        lambda: materialize(
            fit_vocabulary(run, catalog.join(item_counts, "item_id", "left_semi"))
        ),
        lambda: IdMap.from_counts(item_counts, "item"),
    )
    corpus = catalog.join(item_map.table, "item_id").withColumnRenamed(
        "item_index", "tie_rank"
    )
    return TextModel.of(corpus, "description", terms)


def fit_title_model(run: RunContext) -> TextModel:
    """Fit the title model on all items' titles and descriptions. Ties favour smaller item ids."""
    corpus = run.read("catalog_items").selectExpr(
        "item_id", "item_id AS tie_rank", "concat_ws(' ', title, description) AS text"
    )
    terms = materialize(select_vocabulary(corpus, "text", None, run.settings.text))
    return TextModel.of(corpus, "text", terms)


def register_text_model(
    run: RunContext, name: str, model: TextModel, **record: Any
) -> Version:
    """Publish a text model with its settings and sizes."""
    record["settings"] = asdict(run.settings.text)
    with run.registry.model(name).new_version(**record) as version:
        saved = model.save(version)
        n_terms, n_items = run_concurrently(
            run.spark, saved.vocabulary.count, saved.vectors.count
        )
        version.record["sizes"] = {"n_terms": n_terms, "n_items": n_items}
    return version


def register_factor_model(
    run: RunContext, model: FactorModel, **record: Any
) -> Version:
    """Publish a factor model, recording the run's settings by default."""
    record.setdefault("settings", asdict(run.settings.factors))
    with run.registry.model(run.settings.serving.factor_model).new_version(
        **record
    ) as version:
        model.save(version)
    return version


def train_factor_model(
    run: RunContext, ratings: DataFrame, implicit: bool = False, **record: Any
) -> Version:
    """Fit a factor model and publish it with its id maps, settings and sizes."""
    with TrainingSet.of(ratings) as training_set:
        model, exposure = run_concurrently(
            run.spark,
            lambda: training_set.fit(run.settings.factors, implicit),
            lambda: holdout.get_holdout_exposure(ratings),
        )
    record |= {"implicit": implicit, "sizes": training_set.sizes, "exposure": exposure}
    return register_factor_model(run, model, **record)


def train_challenger(
    run: RunContext, ratings: DataFrame | None = None, **record: Any
) -> Version:
    """Train and publish a challenger model, recording its ``comparison`` with the serving model.

    To avoid leakage, the comparison uses only held-out ratings that neither model was trained on.
    """
    train, test = holdout.train_test_split(
        run.training_ratings() if ratings is None else ratings
    )
    if promoted := get_promoted_factor_version(run, run.settings.serving.stage):
        test = holdout.filter_unseen(
            test, run.read("interactions"), promoted.record.get("exposure")
        )
    with TrainingSet.of(train) as training_set:
        model = training_set.fit(run.settings.factors)
    comparison = metrics.compare_errors(factor_model(run), model, test)
    comparison["n_train"] = training_set.sizes["n_ratings"]
    return register_factor_model(
        run, model, sizes=training_set.sizes, comparison=comparison, **record
    )


def train_source_id_models(run: RunContext) -> list[Version]:
    """Publish the factor and title models, reusing versions with the same inputs and settings."""
    run.require("interactions", "catalog_items")

    def get_or_train_factors() -> Version:
        fingerprint = run.fingerprint(run.settings.factors, "interactions")
        existing = run.registry.find(run.settings.serving.factor_model, fingerprint)
        return existing or train_factor_model(
            run, run.training_ratings(), fingerprint=fingerprint
        )

    return run_concurrently(
        run.spark, get_or_train_factors, lambda: _get_or_register_title_version(run)
    )


def train_factor_and_text_models(run: RunContext) -> list[Version]:
    """Publish the factor and text models, reusing versions with the same inputs and settings."""
    settings = run.settings
    serving = run.settings.serving
    run.require(*_TEXT_INPUTS)
    factor_fingerprint = run.fingerprint(settings.factors, "interactions")
    text_fingerprint = run.fingerprint(settings.text, *_TEXT_INPUTS)
    factor_version = run.registry.find(serving.factor_model, factor_fingerprint)
    text_version = run.registry.find(serving.text_model, text_fingerprint)
    if factor_version and text_version:
        return [factor_version, text_version]

    ratings = run.training_ratings()

    def train_text_model() -> Version:
        model = fit_text_model(run, ratings)
        return register_text_model(
            run, serving.text_model, model, fingerprint=text_fingerprint
        )

    return run_concurrently(
        run.spark,
        lambda: factor_version
        or train_factor_model(run, ratings, fingerprint=factor_fingerprint),
        lambda: text_version or train_text_model(),
    )


def _get_or_register_title_version(run: RunContext) -> Version:
    run.require("catalog_items")
    fingerprint = run.fingerprint(run.settings.text, "catalog_items")
    return run.registry.find(TITLE_MODEL, fingerprint) or register_text_model(
        run, TITLE_MODEL, fit_title_model(run), fingerprint=fingerprint
    )


def _read_input_factors(run: RunContext, side: str, stage: str) -> DataFrame:
    return run.read(f"{side}_factors").where(F.col("stage") == stage).drop("stage")


def _read_published_factors(version: Version, side: str) -> DataFrame:
    return version.read(f"{side}_factors").select(f"{side}_id", "features")


def _load_promoted_text_model(run: RunContext) -> TextModel | None:
    serving = run.settings.serving
    version = run.registry.in_service(serving.text_model, serving.stage)
    return version and TextModel.load(version)
