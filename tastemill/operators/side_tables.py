"""Side tables that are too large to broadcast, but that every task needs to read in part.

A join would replicate a wide row to every match. Instead, Spark partitions the table and writes
each partition once, as an Arrow file in shared storage, and a task opens one partition at a time.
On a mounted filesystem it reads only the rows it selects; other stores return the whole partition.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tastemill.cluster import SizeThreshold, task_count
from tastemill.functions.arrays import rebatch_by_cost
from tastemill.sources.files import Location

_PARTITIONS_PER_LIMIT = 4
# Take IDs modulo a prime first, so that IDs with a round-number stride still distribute evenly.
_PRIME = 1_000_003
_WRITTEN_FILES_SCHEMA = "piece int, file string"


def partition_for_key(key: str, n_partitions: int) -> Column:
    """Return the ID of the ``KeyedTable`` partition that holds ``key``."""
    return F.expr(f"int(pmod(pmod({key}, {_PRIME}), {n_partitions}))")


class SideTable:
    """A DataFrame written to a new ``output_dir`` as Arrow files, each sorted by ``key``.

    ``piece`` gives each row's partition ID, which must be below ``n_partitions``.
    """

    def __init__(
        self, df: DataFrame, key: str, piece: Column, n_partitions: int, output_dir: str
    ) -> None:
        location = Location(df.sparkSession, output_dir)
        location.make_folder()
        self.key = key
        self.count = n_partitions
        self.schema = df.schema
        self._uri = location.uri()
        written_files = sorted(
            self._write_all(df.withColumn("piece", piece.cast("int"))).collect()
        )
        files_by_partition = groupby(written_files, key=lambda row: row.piece)
        self.files = {
            partition_id: [row.file for row in group]
            for partition_id, group in files_by_partition
        }

    def piece(self, partition_id: int) -> pa.Table:
        return pa.concat_tables(map(_read_arrow_file, self.files[partition_id]))

    def rows(self, spark: SparkSession) -> DataFrame:
        def read_partitions(batches):
            for batch in batches:
                for partition_id in self.files.keys() & batch["id"].to_pylist():
                    yield from self.piece(partition_id).to_batches()

        partition_ids = spark.range(
            self.count, numPartitions=min(self.count, task_count(spark))
        )
        return partition_ids.mapInArrow(read_partitions, self.schema)

    def _write_all(self, df: DataFrame) -> DataFrame:
        n_tasks = min(self.count, task_count(df.sparkSession))
        partitions = df.repartitionById(n_tasks, "piece").groupBy("piece")
        return partitions.applyInArrow(
            lambda partition: self._write(partition), _WRITTEN_FILES_SCHEMA
        )

    def _write(self, partition: pa.Table) -> pa.Table:
        # Each task attempt writes a unique file; only the attempt that Spark accepts is ever read.
        file = f"{self._uri}/{uuid.uuid4().hex}.arrow"
        table = partition.drop_columns("piece").sort_by(self.key).combine_chunks()
        filesystem, path = _resolve_filesystem(file)
        with filesystem.open_output_stream(path) as sink:
            with pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table)
        return pa.table({"piece": partition["piece"][:1], "file": [file]})


class KeyedTable(SideTable):
    """A side table of about ``n_bytes`` that supports lookups by a unique integer ``key``."""

    def __init__(self, df: DataFrame, key: str, n_bytes: int, output_dir: str) -> None:
        max_bytes = SizeThreshold.INDEX_BYTES.of(df.sparkSession)
        n_partitions = max(1, math.ceil(n_bytes * _PARTITIONS_PER_LIMIT / max_bytes))
        partition_id = partition_for_key(key, n_partitions)
        super().__init__(
            df.where(F.col(key).isNotNull()),
            key,
            partition_id,
            n_partitions,
            output_dir,
        )

    def fetch(self, ids: np.ndarray) -> pa.Table:
        """Return the row for each distinct ID found. An empty result may have no columns."""
        ids = np.sort(ids)
        ids = np.delete(ids, np.flatnonzero(ids[1:] == ids[:-1]))
        partition_ids = ids % _PRIME % self.count
        order = np.argsort(partition_ids, kind="stable")
        partition_ids, starts = np.unique(partition_ids[order], return_index=True)
        matches = []
        for partition_id, lookup_ids in zip(
            partition_ids.tolist(), np.split(ids[order], starts[1:])
        ):
            for table in map(_read_arrow_file, self.files.get(partition_id, ())):
                keys = table[self.key].to_numpy()
                indices = np.minimum(keys.searchsorted(lookup_ids), len(keys) - 1)
                matches.append(table.take(indices[keys[indices] == lookup_ids]))
        return pa.concat_tables(matches) if matches else pa.table({})

    def extend(self, facts: pa.RecordBatch, keep_unknown: bool) -> pa.RecordBatch:
        """Join this table to ``facts``: a left join if ``keep_unknown``, else an inner join."""
        keys = facts[self.key]
        matches = self.fetch(keys.drop_null().to_numpy()).combine_chunks()
        matches = matches or to_arrow_schema(self.schema).empty_table()
        indices = pc.index_in(keys, matches[self.key].chunk(0))
        for name in matches.drop_columns(self.key).column_names:
            facts = facts.append_column(name, matches[name].chunk(0).take(indices))
        return facts if keep_unknown else facts.filter(indices.is_valid())


class PrepartitionedTable(KeyedTable):
    """A ``KeyedTable`` whose input is already fully or mostly partitioned by ``partition_for_key``.

    There is no shuffle. Each task writes its own rows, so a partition may span several files.
    """

    def __init__(
        self, df: DataFrame, key: str, n_partitions: int, output_dir: str
    ) -> None:
        non_null_df = df.where(F.col(key).isNotNull())
        SideTable.__init__(
            self,
            non_null_df,
            key,
            partition_for_key(key, n_partitions),
            n_partitions,
            output_dir,
        )

    def _write_all(self, df: DataFrame) -> DataFrame:
        max_bytes = (
            SizeThreshold.INDEX_BYTES.of(df.sparkSession) / _PARTITIONS_PER_LIMIT
        )

        def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
            return np.full(len(batch), batch.nbytes / len(batch))

        def write_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in map(
                pa.table,
                rebatch_by_cost(batches, estimate_row_bytes, math.ceil(max_bytes)),
            ):
                for partition_id in table["piece"].unique():
                    partition = table.filter(pc.equal(table["piece"], partition_id))
                    yield from self._write(partition).to_batches()

        return df.mapInArrow(write_partitions, _WRITTEN_FILES_SCHEMA)


def map_side_join(
    facts: DataFrame, tables: Sequence[KeyedTable], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``facts`` to each of the ``tables`` without shuffling ``facts``."""
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    max_rows = SizeThreshold.TASK_ROWS.of(facts.sparkSession)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_cost(
            batches, lambda rows: np.ones(len(rows)), max_rows
        ):
            for table in tables:
                batch = table.extend(batch, keep_unknown=how == "left")
            yield batch

    added_fields = [
        field for table in tables for field in table.schema if field.name != table.key
    ]
    nullable_fields = (
        StructField(field.name, field.dataType) for field in added_fields
    )
    return facts.mapInArrow(join_batches, StructType([*facts.schema, *nullable_fields]))


def _read_arrow_file(file: str) -> pa.Table:
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_file(path) as source:
        return pa.ipc.open_file(source).read_all()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
