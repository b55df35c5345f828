"""Corpus jobs. Each applies one operator to a full table and publishes one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.llm import (
    capture_index,
    decontamination,
    mixing,
    quality,
    simhash,
    substring_dedup,
    warc,
)
from tastemill.llm.language_id import train_language_identifier
from tastemill.llm.ngram_counts import train_model
from tastemill.llm.pii.examples import generate_synthetic_examples
from tastemill.llm.pii.redaction import detect_pii
from tastemill.llm.pii.rules import RULE_KINDS
from tastemill.llm.pii.selection import train_span_classifier
from tastemill.llm.tables import read_table, read_texts
from tastemill.operators.skew import shuffle_join
from tastemill.plans.run import RunContext
from tastemill.settings import DEFAULTS, Settings
from tastemill.sources.datasets import RESULT_TABLE


def repeated_substrings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remove all duplicated substrings of at least 400 bytes to reduce model memorisation.

    Reports each document's size, the bytes and ``spans`` removed, a digest of the remaining bytes,
    and those bytes as ``text``. Partial characters left by a removal are replaced with U+FFFD.
    """
    with RunContext.of("repeated_substrings", spark, data_dir, settings) as run:
        deduped = substring_dedup.remove_duplicate_substrings(
            read_texts(run), length=400
        )
        report = deduped.selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
            "spans",
            "make_valid_utf8(string(kept)) AS text",
        )
        return run.publish(report)


def repetition_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which documents pass the length and repetition filters, with their quality metrics."""
    with RunContext.of("repetition_quality", spark, data_dir, settings) as run:
        assessed = quality.assess_quality(read_texts(run))
        report = assessed.select("doc_id", "quality.*").select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            *("base_failed", "kept", "n_covered_words", "longest_repeat"),
        )
        return run.publish(report)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag documents that contain a benchmark item, which would inflate a model's test scores.

    Reports whether each document is ``contaminated``, its matched item count and its maximum
    containment. The matched items are written to a ``leaks`` table alongside the result.
    """
    with RunContext.of("benchmark_leaks", spark, data_dir, settings) as run:
        docs = read_texts(run)
        benchmark = read_table(run, "benchmark")
        marked = decontamination.mark_contaminated(docs, benchmark)
        marked = materialize(marked.select("doc_id", "leaks"))
        report = marked.selectExpr(
            "doc_id",
            "size(leaks) > 0 AS contaminated",
            "bigint(size(leaks)) AS n_items",
            "coalesce(array_max(leaks.containment), 0) AS containment",
        )
        return run.publish(report, leaks=marked.select("doc_id", F.inline("leaks")))


def archive_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and build a capture index.

    Reports each page's record as read back from the archives, and its position in the merged index.
    The ``warc`` and ``index`` directories and their manifest tables are written with the result.
    """
    with RunContext.of(
        "archive_pages", spark, data_dir, settings
    ) as run, run.new_version() as version:
        warc_dir = f"{version.path}/warc"
        index_dir = f"{version.path}/index"
        archives = warc.write_archives(
            read_table(run, "pages"), warc_dir, min_revisit_bytes=1000
        )
        records = warc.read_records(archives, warc_dir, with_payload=False)
        blocks = capture_index.build_index(records, index_dir)
        report = capture_index.read_captures(blocks, index_dir).select(
            *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
            *("url_key", "timestamp", "index_part", "index_line"),
        )
        return version.write_all(result=report, archives=archives, index_blocks=blocks)[
            0
        ]


def ngram_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each document's fluency with a trigram model trained on 6/7 of the corpus.

    Reports each document's ``held_out`` flag, token counts, log10 probability under an add-one
    unigram baseline and under the model, and perplexity. The ``model`` directory is written
    alongside the result.
    """
    with RunContext.of(
        "ngram_scores", spark, data_dir, settings
    ) as run, run.new_version() as version:
        docs = read_texts(run).withColumn("held_out", _in_fold(2, of=7))
        model = train_model(
            docs.where("NOT held_out"), f"{version.path}/model", order=3
        )
        report = model.score(docs).select(
            *("doc_id", "held_out", "fluency.n_tokens", "fluency.n_known"),
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            *("fluency.base_score", "fluency.score", "fluency.perplexity"),
        )
        return version.write(RESULT_TABLE, report)


def personal_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect PII that must be redacted before training.

    Reports each document's rule-based span counts by kind, a digest of those spans, and all
    ``spans``, including the classifier's, formatted as ``kind:start:end``.
    """
    with RunContext.of("personal_data", spark, data_dir, settings) as run:
        docs = read_texts(run)
        classifier = train_span_classifier(generate_synthetic_examples(docs))
        report = detect_pii(docs, classifier).select(
            "doc_id",
            *(
                F.size(_filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in RULE_KINDS
            ),
            F.sha2(_format_spans(_filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
            _format_spans(F.col("spans")).alias("spans"),
        )
        return run.publish(report, {"thresholds": classifier.thresholds})


def simhash_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster near-duplicates by linking SimHash fingerprints within Hamming distance 2.

    Reports each document's hex fingerprint and the smallest id in its cluster as ``component_id``.
    """
    with RunContext.of("simhash_groups", spark, data_dir, settings) as run:
        docs = read_texts(run)
        groups = simhash.near_duplicate_groups(docs, shingle_words=3, radius=2)
        hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
        return run.publish(groups.selectExpr("doc_id", hex_expr, "component_id"))


def source_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample sources to their target weights so that none dominates training by size alone.

    Reports each document's word count, its source's actual and target word counts, and the total
    words across its sampled copies as ``taken``.
    """
    with RunContext.of("source_mix", spark, data_dir, settings) as run:
        n_words = mixing.word_count("text").alias("size")
        row_id = F.monotonically_increasing_id().alias("number")
        docs = materialize(
            read_texts(run, "source").select("doc_id", "source", n_words, row_id)
        )
        plan = mixing.standard_plan(docs, F.col("size"))
        copy_counts = mixing.resample_sources(docs, plan).groupBy("number").count()
        report = shuffle_join(
            mixing.with_plan(docs, plan), copy_counts, "number", "left"
        ).selectExpr(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            "size * coalesce(count, 0) AS taken",
            "coalesce(count, 0) AS n_copies",
            "source",
        )
        return run.publish(report, plan=plan)


def document_languages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each document's language, with a third of the labels held out to measure accuracy.

    Reports each document's language, its probability, and whether it passes the language filter.
    """
    with RunContext.of("document_languages", spark, data_dir, settings) as run:
        docs = read_texts(run, "lang").withColumn("held_out", _in_fold(1, of=3))
        identifier = train_language_identifier(docs.where("NOT held_out"))
        report = identifier.identify(docs).selectExpr(
            "doc_id",
            "held_out",
            "language.lang AS lang_pred",
            "language.score",
            "language.bits_per_byte",
            "language.accepted AS kept",
        )
        return run.publish(report)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
