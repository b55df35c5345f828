"""Jobs that turn item text into vocabularies, TF-IDF vectors and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.cluster import run_concurrently
from tastemill.operators import embeddings, tfidf
from tastemill.operators.text_model import TextModel
from tastemill.plans import models
from tastemill.plans.run import RunContext
from tastemill.settings import DEFAULTS, Settings


def term_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the terms in each rated item's description, excluding stop words.

    Returns ``item_id``, ``term`` and ``n_occurrences``, before any vocabulary pruning.
    """
    with RunContext.of("term_frequency", spark, data_dir, settings) as run:
        term_counts = tfidf.count_terms(run.rated_catalog(), ["item_id"], "description")
        return run.publish(tfidf.remove_stop_words(term_counts, run.read("stop_words")))


def fit_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the text model's vocabulary, with each term's frequencies and IDF.

    Returns ``term``, ``term_index``, ``doc_count``, ``total_count`` and ``idf``. Jobs that process
    new text reuse this table until a text model is promoted.
    """
    with RunContext.of("fit_vocabulary", spark, data_dir, settings) as run:
        return run.publish(models.fit_vocabulary(run))


def item_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and register the text model, and publish the TF-IDF weights of every rated item.

    Returns ``item_id``, ``term`` and ``weight``. Item vectors are L2-normalized, so their dot
    product equals their cosine similarity.
    """
    with RunContext.of("item_vectors", spark, data_dir, settings) as run:
        model_name = settings.serving.text_model
        version = models.register_text_model(
            run, model_name, models.fit_text_model(run)
        )
        return run.publish(TextModel.load(version).weights(), {"model": version.name})


def item_vectors_with_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute TF-IDF weights for every catalog item from its title and description.

    This model needs no ratings and keeps stop words. Returns ``item_id``, ``term`` and ``weight``.
    """
    with RunContext.of("item_vectors_with_titles", spark, data_dir, settings) as run:
        return run.publish(models.fit_title_model(run).weights())


def transform_new_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Vectorize every catalog update without refitting the stored vocabulary.

    This keeps the vectors comparable with those used for serving. Returns ``update_id``, ``term``,
    ``item_id`` and ``weight``.
    """
    with RunContext.of("transform_new_text", spark, data_dir, settings) as run:
        key_cols = ["update_id", "item_id"]
        vocabulary = models.vocabulary(run)
        updates = run.read("catalog_updates").dropDuplicates(["update_id"])
        vectors = tfidf.vectorize(updates, key_cols, "description", vocabulary)
        weights = tfidf.explode_vectors(vectors, key_cols, vocabulary)
        return run.publish(weights.select("update_id", "term", "item_id", "weight"))


def text_embeddings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each item's TF-IDF vector to a low-dimensional dense embedding.

    Returns ``item_id``, ``n_terms`` and ``embedding``. The ``directions`` table stores each term's
    component loadings, for embedding new text.
    """
    with RunContext.of("text_embeddings", spark, data_dir, settings) as run:
        model = models.text_model(run)
        components = embeddings.fit_components(model, settings.text.embedding_size)
        item_embeddings = model.vectors.select(
            "item_id",
            F.size("terms").alias("n_terms"),
            embeddings.embedding(components).alias("embedding"),
        )
        return run.publish(
            item_embeddings, directions=embeddings.components_table(model, components)
        )


def matrix_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the size and density of the rating matrix and of the item-term matrix.

    Returns one row of exact counts, for sizing a cluster and detecting drops in input volume.
    """
    with RunContext.of("matrix_stats", spark, data_dir, settings) as run:
        pairs, corpus = run_concurrently(spark, run.rated_pairs, run.rated_catalog)
        # A term has one weight per item containing it, so sum(doc_count) is the number of weights.
        vocabulary_stats = models.fit_vocabulary(run, corpus).selectExpr(
            "count(*) AS n_terms", "coalesce(sum(doc_count), 0) AS n_weights"
        )
        dfs_to_count = {
            "n_users": pairs.select("user_id").distinct(),
            "n_items": pairs.select("item_id").distinct(),
            "n_ratings": pairs,
            "n_corpus_items": corpus,
        }
        count_cols = {
            name: df.agg(F.count("*")).scalar() for name, df in dfs_to_count.items()
        }
        stats = vocabulary_stats.withColumns(count_cols).selectExpr(
            "n_users",
            "n_items",
            "n_ratings",
            "try_divide(n_ratings, double(n_users) * n_items) AS rating_density",
            "n_corpus_items",
            "n_terms",
            "n_weights",
            "try_divide(n_weights, double(n_corpus_items) * n_terms) AS term_density",
        )
        return run.publish(stats)
