"""End-to-end tests for the corpus jobs and pipeline on edge cases, empty tables and sample data."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tastemill.cli import discover_jobs
from tastemill.llm import jobs
from tastemill.llm.columns import arrow_schema
from tastemill.llm.tables import SCHEMAS
from tastemill.sources.datasets import Dataset
from tests.llm import (
    test_decontamination,
    test_pii,
    test_quality,
    test_simhash,
    test_substring_dedup,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, lower_ascii, prose, words_of
from tests.support.failures import simulate_executor_loss

# The texts, email address and benchmark item are synthetic test data.
BENCHMARK_TEXT = prose(1000, 30)
CLEAN_DOCS = [
    (n, prose(n, 200, lang), lang) for n, lang in enumerate([*SYLLABLES] * 12)
]
INJECTED_DOCS = {
    "copy": (100, CLEAN_DOCS[0][1], "en"),
    "respaced copy": (101, CLEAN_DOCS[3][1].replace(" ", "\n", 9), None),
    "leak": (102, f"{prose(102, 3000)} {BENCHMARK_TEXT} {prose(103, 50)}", "en"),
    "address": (103, f"{prose(104, 80)} jo@example.org {prose(105, 80)}", "en"),
    "foreign": (104, "Это совсем другой язык", None),
    "no letters": (105, "12 34", "en"),
    "no text": (106, None, "en"),
}


def write_corpus(folder, **tables):
    for table, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


def with_sources(rows):
    return [
        (*row, [None, "a", "b"][row[0] // 3 % 3], row[1] and len(row[1]) or None)
        for row in rows
    ]


def read(folder, table):
    return sorted(
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    edge_case_docs = [(-1 - i, text, "de") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=with_sources([*CLEAN_DOCS, *INJECTED_DOCS.values(), *edge_case_docs]),
        benchmark=[(0, BENCHMARK_TEXT), (1, None)],
        pages=[
            (n, [None, "http://a.org"][n % 2], [None, "s", "b" * 1000][n % 3])
            for n in range(9)
        ],
    )


@pytest.fixture(params=["odd_corpus", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(folder):
    return [row[1] for row in read(folder, "documents")]


def test_repeated_substrings(spark, folder, texts):
    rows = sorted(jobs.repeated_substrings(spark, folder).collect())

    for row, (spans, deduped) in zip(
        rows, test_substring_dedup.brute_force_dedup(texts, 400), strict=True
    ):
        assert row[2:5] == (row.n_bytes - len(deduped), len(spans), sha256(deduped))


def test_repeated_substrings_outputs_deduplicated_text(spark, tmp_path):
    # Synthetic data: a shared passage whose duplicate span ends inside a multi-byte character.
    passage = " ".join(map(str, range(200)))
    rows = [(1, f"a{passage}é!"), (2, f"b{passage}è?"), (3, "déjà vu"), (4, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    deduped_rows = sorted(jobs.repeated_substrings(spark, str(tmp_path)).collect())

    assert [row.text for row in deduped_rows] == ["a\ufffd!", "b\ufffd?", "déjà vu", ""]


def test_repetition_quality(spark, folder, texts):
    rows = sorted(jobs.repetition_quality(spark, folder).collect())

    for row, words in zip(rows, map(words_of, texts), strict=True):
        n_repeated = len(test_quality.find_repeated_ngram_positions(words, 3))
        assert (row.n_words, row.n_repeat_words) == (len(words), n_repeated)
        assert row.base_failed == (len(words) < 50 or 2 * n_repeated > len(words))
        assert not (row.base_failed and row.kept)


def test_benchmark_leaks(spark, folder, texts):
    rows = sorted(jobs.benchmark_leaks(spark, folder).collect())

    items = [text for _, text in read(folder, "benchmark")]
    expected = [
        len(test_decontamination.brute_force_contamination(text, items))
        for text in texts
    ]
    assert any(expected) and [row[1:3] for row in rows] == [
        (n > 0, n) for n in expected
    ]


def test_archive_pages(spark, folder):
    rows = sorted(jobs.archive_pages(spark, folder).collect())

    payloads = {
        page_id: (html or "").encode() for page_id, _, html in read(folder, "pages")
    }
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    for row, (page_id, payload) in zip(rows, payloads.items(), strict=True):
        original_id = last_id_by_payload.get(payload, page_id)
        assert row[:3] == (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        assert row[3:5] == (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


def test_ngram_scores(spark, folder, texts):
    rows = sorted(jobs.ngram_scores(spark, folder).collect())

    tokenized_docs = [[*words_of(lower_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not row.held_out
        for token in tokens
    )
    n_tokens = counts.total()
    for row, tokens in zip(rows, tokenized_docs, strict=True):
        frequencies = [counts[token] for token in tokens]
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2)
        assert row[2:5] == (len(tokens), np.count_nonzero(frequencies), n_tokens)
        unigram_score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in frequencies
        )
        assert (
            row.base_score == pytest.approx(unigram_score) and -math.inf < row.score < 0
        )
    assert sum(row.score - row.base_score for row in rows) > 0


def test_personal_data(spark, folder, texts):
    rows = sorted(jobs.personal_data(spark, folder).collect())

    for row, spans in zip(rows, map(test_pii.brute_force, texts), strict=True):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert sum(row[1:5]) == len(spans) and row.base_sha256 == sha256(
            serialized.encode()
        )
        assert row.spans.startswith(serialized)


def test_simhash_groups(spark, odd_corpus):
    rows = sorted(jobs.simhash_groups(spark, odd_corpus).collect())

    hashes = {
        row[0]: test_simhash.fingerprint(row[1])
        for row in read(odd_corpus, "documents")
    }
    min_id_by_hash = {value: doc_id for doc_id, value in reversed(hashes.items())}
    assert rows == [
        (doc_id, f"{value:016x}", min_id_by_hash[value])
        for doc_id, value in hashes.items()
    ]


def test_source_mix(spark, folder, texts):
    rows = sorted(jobs.source_mix(spark, folder).collect())

    assert [row.size for row in rows] == [len(words_of(text)) for text in texts]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    sampled_size = defaultdict(int)
    variance = defaultdict(float)
    for row in rows:
        rate = row.target / row.source_size
        assert rate <= 2 and row.taken in (
            row.size * math.floor(rate),
            row.size * math.ceil(rate),
        )
        sampled_size[row.source] += row.taken
        variance[row.source] += row.size**2 * (rate % 1) * (1 - rate % 1)
    assert all(
        abs(sampled_size[name] - targets[name]) <= 4 * variance[name] ** 0.5
        for name in targets
    )


def test_document_languages(spark, folder):
    rows = sorted(jobs.document_languages(spark, folder).collect())

    labelled = zip(rows, read(folder, "documents"), strict=True)
    is_correct = [
        row.lang_pred == lang and row.kept
        for row, (_, text, lang, *_) in labelled
        if row.held_out and lang and len(words_of(text)) > 5
    ]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean(is_correct) > 0.97


@pytest.mark.parametrize(
    "job",
    [*discover_jobs(jobs).values(), corpus_pipeline.run],
    ids=lambda j: j.__name__,
)
def test_empty_tables_return_no_rows(job, spark, tmp_path, side_by_side):
    empty_corpus_dir = write_corpus(tmp_path)

    assert side_by_side(lambda job: job(spark, empty_corpus_dir).count()) == 0


def test_each_pipeline_stage_affects_only_its_target_documents(
    spark, settings, tmp_path
):
    rows = with_sources([*CLEAN_DOCS, *INJECTED_DOCS.values()])
    input_dir = write_corpus(tmp_path, documents=rows, benchmark=[(0, BENCHMARK_TEXT)])

    mixed_df = corpus_pipeline.run(spark, input_dir, settings)

    outputs = Dataset(spark, f"{settings.output_dir}/corpus_pipeline")
    remaining = set(rows)
    dropped_by_stage = {
        "language_id": ["foreign", "no letters", "no text"],
        "near_dedup": ["copy", "respaced copy"],
        "decontamination": ["leak"],
    }
    for stage, cases in dropped_by_stage.items():
        remaining -= set(with_sources(INJECTED_DOCS[case] for case in cases))
        assert set(outputs.read(stage).collect()) == remaining
    redacted = set(outputs.read("pii").collect())
    [changed_row] = redacted - remaining
    assert changed_row.text == INJECTED_DOCS["address"][1].replace(
        "jo@example.org", "<EMAIL>"
    )
    assert len(redacted) == len(remaining) and changed_row.n_chars == len(
        changed_row.text
    )
    copies = Counter(mixed_df.drop("copy").collect())
    assert copies.keys() <= redacted and copies.total() == pytest.approx(
        1.5 * len(remaining), rel=0.2
    )


def test_stages_preserve_extra_columns_and_tolerate_executor_loss(spark, odd_corpus):
    extra_cols = ["language", "others", "row", "key", "leaks", "spans", "plan"]
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    docs_df = docs_df.selectExpr("*", *(f"doc_id AS {name}" for name in extra_cols))

    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, odd_corpus)
        simulate_executor_loss(spark)

        assert result_df.columns == docs_df.columns + ["copy"] * (name == "mixing")
        assert {
            len({row[c] for c in ["doc_id", *extra_cols]})
            for row in result_df.collect()
        } == {1}


def test_language_filter_keeps_texts_with_letters_in_unlabelled_corpus(spark):
    rows = with_sources([(1, prose(1, 20), None), (2, "12", None), (3, None, None)])

    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows, SCHEMAS["documents"]), ""
    )

    assert filtered_df.collect() == rows[:1]
