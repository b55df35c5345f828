"""Write pages to WARC archives with payload deduplication, and read them back.

Duplicates are found by shuffling digests rather than payloads. Each task gives its archives unique
names and reports them as rows of a manifest. Archives missing from the manifest are ignored, so
failed or retried tasks are safe.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize, task_count
from tastemill.llm.columns import arrow_schema, or_empty
from tastemill.llm.kernels import warc_records
from tastemill.llm.storage import SharedFolder
from tastemill.operators.skew import lookup_join

_ARCHIVES_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
_RECORDS_SCHEMA = """
    archive string, offset bigint, length bigint, page_id bigint, url string, date string,
    record_type string, payload_bytes bigint, payload_digest string, refers_to bigint
"""
_BATCH_RECORDS = 256

# Approximate size of a row containing a URL, relative to a narrow row.
_URL_WIDTH = 4


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: Column | str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row to the shared folder ``path`` and return the archive manifest.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Among identical
    payloads of at least ``min_revisit_bytes``, the row with the largest id becomes a response record
    and the rest become revisit records that refer to it. Null ids sort lowest, and all rows tied for
    the largest id become responses. Null html is treated as empty, a null or empty URL becomes
    ``about:blank``, and a missing ``fetched_at`` defaults to the Unix epoch. Invalid UTF-8 is
    preserved in payloads and replaced with U+FFFD in URLs. The writer rolls over to a new archive
    once the current one reaches ``archive_bytes``.
    """
    folder = SharedFolder.at(pages.sparkSession, path)
    epoch = F.timestamp_seconds(F.lit(0))
    payload = or_empty("html").cast("binary")
    seconds = F.unix_seconds(
        epoch if fetched_at is None else F.coalesce(fetched_at, epoch)
    )
    fetched_at_utc = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=seconds
    )
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals = materialize(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    with_originals = lookup_join(
        records, originals, "digest", "left", originals.count() * _URL_WIDTH
    )
    with_originals = with_originals.selectExpr(
        *records.columns,
        "original <=> struct(page_id, url, date) AS is_original",
        "if(original.page_id <=> page_id, NULL, original) AS original",
    )
    return materialize(
        with_originals.mapInArrow(
            partial(_write, folder, archive_bytes), _ARCHIVES_SCHEMA
        )
    )


def read_records(
    archives: DataFrame, path: str, with_payload: bool = True
) -> DataFrame:
    """Return one row per response or revisit record in the listed ``archives`` under ``path``.

    Response payloads are verified against their digests. A revisit row has the size and digest of
    the full payload, a null ``payload``, and the original response's page id in ``refers_to``.
    """
    spark = archives.sparkSession
    schema = _RECORDS_SCHEMA + ", payload binary" * with_payload
    read_partition = partial(
        _read_archives, SharedFolder.at(spark, path), arrow_schema(schema)
    )
    n_tasks = max(task_count(spark), archives.count())
    return (
        archives.select("archive")
        .repartition(n_tasks, "archive")
        .mapInArrow(read_partition, schema)
    )


def _write(
    folder: SharedFolder, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _BATCH_RECORDS)
        for page in batch.slice(start, _BATCH_RECORDS).to_pylist()
    )
    for first_page in pages:
        stem = uuid.uuid4().hex
        archive = {"archive": f"{stem}.warc.gz", "n_records": 0, "n_bytes": 0}
        with folder.create(archive["archive"]) as sink:
            for page in chain([first_page], pages):
                record = warc_records.encode(page, f"{stem}-{archive['n_records']}")
                archive["n_bytes"] += sink.write(record)
                archive["n_records"] += 1
                if archive["n_bytes"] >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist([archive])


def _read_archives(
    folder: SharedFolder, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with pa.BufferedInputStream(folder.open(name), 1 << 20) as source:
            records = (
                {"archive": name, "offset": offset, "length": length, **fields}
                for offset, length, content in warc_records.iter_gzip_members(source)
                if (fields := warc_records.decode(content))
            )
            for chunk in batched(records, _BATCH_RECORDS):
                yield pa.RecordBatch.from_pylist(list(chunk), schema)
