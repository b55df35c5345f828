"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Stages process
full texts of any length, pass through extra columns regardless of name, and return an empty
DataFrame for empty input. Run all stages with ``run`` or ``python corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.cluster import scratch_scope
from tastemill.llm import decontamination, language_id, mixing, simhash
from tastemill.llm.columns import filter_rows, use_small_batches
from tastemill.llm.pii import examples, redaction, selection
from tastemill.llm.tables import SCHEMAS, read_table
from tastemill.plans.run import RunContext
from tastemill.session import get_or_create_session
from tastemill.settings import DEFAULTS, Settings
from tastemill.sources.inputs import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents to the languages learned from the labelled documents.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` alone does not
    exclude a row, and duplicate rows get the same result. If there are no labels to train on, all
    texts containing letters are kept.
    """
    use_small_batches(spark)
    identifier = language_id.train_language_identifier(docs)
    if not identifier.trees:
        return docs.where(language_id.has_letter())
    return filter_rows(
        docs, lambda df: identifier.identify(df).where("language.accepted")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Null and empty texts form a single cluster. Null ids sort last, and only one row is kept when
    several share the smallest id.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Each row is checked independently, even if its id is null or
    duplicated.
    """
    benchmark = read_input(
        spark, "benchmark", f"{sf_dir}/benchmark.parquet", SCHEMAS["benchmark"]
    )
    return decontamination.drop_contaminated(docs, benchmark)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are preserved, including duplicates. Null text stays null and has a null ``n_chars``.
    """
    use_small_batches(spark)
    classifier = selection.train_span_classifier(
        examples.generate_synthetic_examples(docs)
    )
    return redaction.redact(docs, classifier).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target; ``copy`` indexes a document's copies.

    A null source is treated as its own source, null text counts as zero words, and duplicate rows
    are sampled identically. An existing ``copy`` column is overwritten.
    """
    return mixing.resample_sources(
        docs, mixing.standard_plan(docs, mixing.word_count("text"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is published under the stage name, with its row count in the manifest.
    """
    with RunContext.of(
        "corpus_pipeline", spark, sf_dir, settings
    ) as job, job.new_version() as version:
        docs = read_table(job, "documents")
        for name, stage in STAGES:
            with scratch_scope(spark):
                docs = version.write(name, stage(spark, docs, sf_dir))
            version.record[f"n_after_{name}"] = docs.count()
        return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    options = parser.parse_args()
    run(
        get_or_create_session("corpus pipeline"),
        options.data,
        Settings(output_dir=options.output),
    )
