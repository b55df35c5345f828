"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.llm.kernels.texts import PackedTexts
from tastemill.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, where executor memory is limited.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sliding_windows(
    array_col: str, size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``size`` consecutive elements in ``array_col``."""
    n_windows = F.size(array_col) - (size - 1)
    return F.transform(
        F.array_repeat(F.lit(0), n_windows),
        lambda _, start: combine(
            *(F.get(array_col, start + offset) for offset in range(size))
        ),
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def apply_text_kernel(
    kernel: Callable[[PackedTexts], dict],
    schema: str,
    text: Column | str,
    chunk_bytes: int = 1 << 19,
) -> Column:
    """Run ``kernel`` on ``chunk_bytes`` of text at a time and return its arrays as a struct."""
    arrow_type = pa.struct(arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            outputs = [
                kernel(chunk) for _, chunk in PackedTexts.of(batch).pieces(chunk_bytes)
            ]
            structs = (
                pa.record_batch(out).to_struct_array().cast(arrow_type)
                for out in outputs
            )
            yield pa.concat_arrays([pa.array([], arrow_type), *structs])
        # Release memory, since the idle Python worker stays alive during JVM-only stages.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(text)


def attach_column(
    df: DataFrame, key: Column, lookup: DataFrame, name: str, **join_options
) -> DataFrame:
    """Add or replace column ``name`` with ``value`` from ``lookup``, left-joined on ``key``.

    Input columns are packed into a struct to avoid name collisions with the join columns.
    """
    packed = df.select(F.struct("*").alias("row"), key.alias("key"))
    joined = lookup_join(
        packed, lookup.select("key", "value"), "key", "left", **join_options
    )
    other_cols = [column for column in df.columns if column.lower() != name.lower()]
    return joined.select(
        *(F.col("row")[c].alias(c) for c in other_cols), F.col("value").alias(name)
    )


def filter_rows(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter on ``doc_id`` and ``text`` using ``filter_fn``, returning only the input columns."""
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in docs.columns]
    passthrough = F.struct(*(name for name in quoted_cols if name != "`text`")).alias(
        "others"
    )
    return (
        filter_fn(docs.select("doc_id", "text", passthrough))
        .select("others.*", "text")
        .select(*quoted_cols)
    )
