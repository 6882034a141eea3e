"""Spark runtime helpers for the text operators: Arrow UDFs, materialisation and group sizing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.arrays import counts_to_offsets, chunk_slices
from martwright.session import new_scratch_path, overridden, ship_package
from martwright.sources.files import Location

# Process texts in chunks of this size to bound the memory used by derived arrays.
CHUNK_BYTES = 3 << 20
# Each batch is held twice, in JVM off-heap memory and in Python, so Spark's 64 MB is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 << 20

# Rows can be megabytes wide, so the writer must check the row group size from the first row.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to Python workers and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by ``text`` size; an oversized text gets its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in chunk_slices(counts_to_offsets(sizes), CHUNK_BYTES):
            yield batch[chunk]
            release_memory()


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    prepare_workers(docs.sparkSession)
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def annotate(
    df: DataFrame,
    source: Column,
    schema: pa.Schema,
    annotate_fn: Callable[[pa.Array], Mapping[str, Any]],
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``annotate_fn`` computes from ``source``.

    ``source`` holds strings, bytes or lists. ``annotate_fn`` receives at most ``chunk_size`` bytes
    or elements per call, or a single oversized value. Only ``source`` is sent to Python workers.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(values.type)
                else pc.binary_length
            )
            for chunk in chunk_slices(
                counts_to_offsets(length_fn(values).fill_null(0).to_numpy()), chunk_size
            ):
                yield pa.record_batch(
                    annotate_fn(values[chunk]), schema=schema
                ).to_struct_array()
                release_memory()

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in filters on its result.
    temp_column = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, annotate_udf.asNondeterministic()(source))
    return df.withColumns(
        {name: F.col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`materialise` wrapper whose temporary tables are deleted on exit."""
    with ExitStack() as cleanup:

        def store(df: DataFrame) -> DataFrame:
            location = Location(spark, new_scratch_path(spark))
            cleanup.callback(location.discard)
            return materialise(df, location.uri)

        yield store


def choose_group_count(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return how many groups split ``total_size`` into at most about ``max_group_size`` units each.

    Small inputs use smaller groups for parallelism, down to 1% of that size.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        math.ceil(total_size / max_group_size),
        min(shuffle_partitions, 100 * total_size // max_group_size),
    )
