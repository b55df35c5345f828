"""CDXJ index of archived captures, ordered by URL key and timestamp with an external merge sort.

Each task sorts its captures into runs: files of gzip blocks, with one metadata row per block. Runs
are merged ``fan_in`` at a time until one remains. Spark sorts only the block metadata, to partition
each merge into equal-sized key ranges. A task streams one range through a loser tree, holding one
block per run in memory. Captures of a hot URL can span multiple ranges.
"""

import gzip
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize, scratch_path, repartition_for_compute
from tastemill.llm.columns import arrow_schema, or_empty
from tastemill.llm.kernels import loser_tree
from tastemill.llm.storage import SharedFolder
from tastemill.operators.ordering import number_rows

# Schema of the JSON payload that follows the URL key and timestamp on each line.
_DETAILS_SCHEMA = """
    page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, archive string, offset bigint, length bigint
"""

# A block spans lines ``first`` to ``last``. Blocks within a run are ordered by part and offset.
_BLOCKS_SCHEMA = """
    run string, part bigint, file string, offset bigint, length bigint, line_number bigint,
    first string, last string
"""

Batches = Iterator[pa.RecordBatch]


def url_key(url: Column | str) -> Column:
    """Canonicalise a URL into a SURT-style key, so captures sort together by site and page.

    Lowercases the URL, reverses the host, sorts the query, and strips the scheme, user, ``www.``,
    default port and fragment. ``https://www.example.org/A?b=1&a=2#c`` becomes
    ``org,example)/a?a=2&b=1``. URLs without a host are lowercased but not restructured.
    """
    clean_url = F.lower(F.regexp_replace(or_empty(url), r"[\x00-\x20]", "%20"))
    pattern = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)(:\d*)?/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(clean_url, pattern, group) for group in (1, 2, 3, 4)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        path,
        F.when(query != "", "?").otherwise(""),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )
    return F.when(host != "", key).otherwise(clean_url)


def build_index(
    records: DataFrame,
    path: str,
    fan_in: int = 128,
    block_lines: int = 256,
    part_blocks: int = 128,
) -> DataFrame:
    """Index ``warc.read_records`` output in shared directory ``path`` and return block metadata.

    Writes one line per row, including duplicates. Ties on URL key and timestamp (to the second) are
    broken by the rest of the line. Each index file holds about ``part_blocks`` blocks of
    ``block_lines`` lines.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = records.sparkSession
    schema = arrow_schema(_BLOCKS_SCHEMA)
    timestamp = F.substring(F.regexp_replace(or_empty("date"), r"\D", ""), 1, 14)
    details = F.to_json(F.struct(*arrow_schema(_DETAILS_SCHEMA).names))
    lines = records.select(
        F.concat_ws(" ", url_key("url"), timestamp, details).alias("line")
    )
    source = SharedFolder.at(spark, scratch_path(spark))
    blocks = materialize(
        lines.mapInArrow(
            partial(_sort_runs, source, schema, block_lines), _BLOCKS_SCHEMA
        )
    )
    n_runs = blocks.select("run").distinct().count()
    while True:
        n_runs = max(1, math.ceil(n_runs / fan_in))
        target = SharedFolder.at(spark, path if n_runs == 1 else scratch_path(spark))
        merge_plan = repartition_for_compute(
            _plan_merges(blocks, n_runs, part_blocks), "into", "part"
        )
        merge_fn = partial(_merge_ranges, source, target, schema, block_lines)
        blocks = materialize(merge_plan.mapInArrow(merge_fn, _BLOCKS_SCHEMA))
        source = target
        if n_runs == 1:
            return blocks


def read_captures(blocks: DataFrame, path: str, url: str | None = None) -> DataFrame:
    """Read captures from the index at ``path``; ``index_part`` and ``index_line`` give the order.

    If ``url`` is given, return only that page's captures and skip blocks that cannot contain them.
    """
    if url is not None:
        key = url_key(F.lit(url))
        blocks = blocks.where(
            (F.col("last") > key) & (F.col("first") < F.concat(key, F.lit("!")))
        )
    read_fn = partial(_read_blocks, SharedFolder.at(blocks.sparkSession, path))
    schema = "index_part bigint, index_line bigint, line string"
    fields = F.split("line", " ", 3)
    captures = (
        repartition_for_compute(blocks.drop("first", "last"), "file", "offset")
        .mapInArrow(read_fn, schema)
        .withColumns({"url_key": fields[0], "timestamp": fields[1]})
        .withColumn("details", F.from_json(fields[2], _DETAILS_SCHEMA))
        .select("details.*", "url_key", "timestamp", "index_part", "index_line")
    )
    return captures if url is None else captures.where(F.col("url_key") == key)


def _plan_merges(blocks: DataFrame, n_runs: int, part_blocks: int) -> DataFrame:
    """Return one row per output run and key range: bounds (null if open) and overlapping blocks."""
    target_run = F.pmod(F.xxhash64("run"), F.lit(n_runs)).cast("string").alias("into")
    block = F.struct("run", "part", "offset", "file", "length").alias("block")
    exclusive_end = F.concat("last", F.lit("\0"))
    endpoints = blocks.select(
        target_run, block, F.explode(F.array("first", exclusive_end)).alias("key")
    )
    endpoints, _ = number_rows(endpoints, ["into", "key", "block"], "number")
    endpoints = endpoints.withColumn("part", F.expr(f"number DIV {2 * part_blocks}"))
    bounds = endpoints.where(f"number % {2 * part_blocks} = 0").selectExpr(
        "into", "stack(2, part, key, NULL, part - 1, NULL, key) AS (part, low, high)"
    )
    return (
        endpoints.groupBy("into", "block")
        .agg(F.explode(F.sequence(F.min("part"), F.max("part"))).alias("part"))
        .unionByName(bounds, allowMissingColumns=True)
        .groupBy("into", "part")
        .agg(
            F.max("low").alias("low"),
            F.max("high").alias("high"),
            F.collect_list("block").alias("blocks"),
        )
    )


def _sort_runs(
    folder: SharedFolder, schema: pa.Schema, block_lines: int, batches: Batches
) -> Batches:
    for batch in batches:
        lines = sorted(batch["line"].to_pylist())
        yield _write_part(
            folder, schema, uuid.uuid4().hex, 0, batched(lines, block_lines)
        )


def _merge_ranges(
    source: SharedFolder,
    target: SharedFolder,
    schema: pa.Schema,
    block_lines: int,
    batches: Batches,
) -> Batches:
    def read_range(
        blocks: list[dict], low: str | None, high: str | None
    ) -> Iterator[str]:
        lines = (line for block in blocks for line in _read_block_lines(source, block))
        return (
            line
            for line in lines
            if (low or "") <= line and (high is None or line < high)
        )

    for merge in (row for batch in batches for row in batch.to_pylist()):
        runs = defaultdict(list)
        for block in sorted(
            merge["blocks"], key=lambda block: (block["part"], block["offset"])
        ):
            runs[block["run"]].append(block)
        lines = loser_tree.merge(
            [read_range(run, merge["low"], merge["high"]) for run in runs.values()]
        )
        yield _write_part(
            target, schema, merge["into"], merge["part"], batched(lines, block_lines)
        )


def _write_part(
    folder: SharedFolder,
    schema: pa.Schema,
    run: str,
    part: int,
    blocks: Iterable[tuple[str, ...]],
) -> pa.RecordBatch:
    filename = f"{part:08d}-{uuid.uuid4().hex}.cdxj.gz"
    rows = []
    offset = 0
    line_number = 0
    with folder.create(filename) as sink:
        for lines in blocks:
            content = "".join(f"{line}\n" for line in lines).encode()
            length = sink.write(gzip.compress(content, compresslevel=4, mtime=0))
            rows.append(
                (run, part, filename, offset, length, line_number, lines[0], lines[-1])
            )
            offset, line_number = offset + length, line_number + len(lines)
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _read_block_lines(folder: SharedFolder, block: dict) -> list[str]:
    with folder.open(block["file"]) as source:
        content = gzip.decompress(source.read_at(block["length"], block["offset"]))
    return content.decode().split("\n")[:-1]


def _read_blocks(folder: SharedFolder, batches: Batches) -> Batches:
    for block in (row for batch in batches for row in batch.to_pylist()):
        lines = _read_block_lines(folder, block)
        line_numbers = range(block["line_number"], block["line_number"] + len(lines))
        parts = pa.repeat(block["part"], len(lines))
        yield pa.record_batch(
            {"index_part": parts, "index_line": line_numbers, "line": lines}
        )
