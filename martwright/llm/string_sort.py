"""Distributed merge sort of byte strings that avoids resending or recomparing common prefixes.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020): tasks sort
local runs, splitters are sampled from the runs, and each run is range-partitioned into front-coded
chunks. Each range is merged by a loser tree that tracks longest common prefix (LCP) lengths.
With very many ranges a chunk would hold a single record, so the sort then uses two levels: runs are
split at every n-th splitter, and a *relay* merges these chunks and splits them into final ranges.

Records are fixed-width and stored as the rows of a byte matrix.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.arrays import counts_to_offsets, run_offsets
from martwright.llm.blocks import Columns, apply_per_group
from martwright.llm.runtime import choose_group_count
from martwright.operators.ranks import with_global_index

RANGE_RECORDS = 200_000
SAMPLES_PER_RANGE = 32
# Caps the number of broadcast splitters. Beyond this, all ranges grow evenly with the input.
MAX_RANGES = 1 << 20
# Up to this limit, chunks hold about 20 records or more and a second level is not worth its cost.
DIRECT_RANGES = 1 << 13

RUNS_SCHEMA = pa.schema(
    {"size": pa.int64(), "records": pa.binary(), "sample": pa.list_(pa.binary())}
)
_RANGE_CHUNKS_SCHEMA = pa.schema(
    {"range": pa.int64(), "size": pa.int64(), "coded": pa.binary()}
)
_LENGTH_DTYPE = np.dtype("<u2")


def sort_records(records: np.ndarray) -> np.ndarray:
    """Return the records sorted in lexicographic byte order."""
    return records[np.argsort(_to_byte_strings(records))]


def common_prefix_lengths(records: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each record shares with the previous record."""
    mismatches = np.ones((len(records), records.shape[1] + 1), bool)
    np.not_equal(records[1:], records[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def pack_sorted_run(
    records: np.ndarray, records_per_range: int = RANGE_RECORDS
) -> Columns:
    """Pack sorted records into one :data:`RUNS_SCHEMA` row, with a sample for picking splitters."""
    payload = records.tobytes()
    random_values = np.random.default_rng(zlib.crc32(payload)).random(len(records))
    sample = records[random_values < 16 * SAMPLES_PER_RANGE / records_per_range]
    return {
        "size": [len(records)],
        "records": [zstandard.compress(payload, 1)],
        "sample": [[record.tobytes() for record in sample]],
    }


def merge_ranges(
    runs_df: DataFrame,
    width: int,
    key_width: int,
    scan_fn: Callable[[np.ndarray, np.ndarray], Iterable[Columns]],
    schema: pa.Schema,
    records_per_range: int = RANGE_RECORDS,
    direct_ranges: int = DIRECT_RANGES,
) -> DataFrame:
    """Merge the materialised runs in ``runs_df`` and apply ``scan_fn`` to each range.

    ``scan_fn`` receives a range's sorted records and their LCP lengths. Records with the same first
    ``key_width`` bytes share a range. Each range after the first is prefixed with its splitter, a
    record with the previous range's last key, so adjacent keys can be compared across boundaries.
    """
    runs_df = runs_df.where("size > 0")
    splitters = _compute_range_bounds(runs_df, width, key_width, records_per_range)
    splitters_bc = runs_df.sparkSession.sparkContext.broadcast(splitters)
    # Split runs at every stride-th splitter, and spread each coarse range over that many relays.
    stride = 1 if len(splitters) < direct_ranges else math.isqrt(len(splitters)) + 1

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = _to_byte_strings(splitters_bc.value[stride - 1 :: stride, :key_width])
        for batch in batches:
            for compressed_run in batch["records"]:
                payload = compressed_run.as_py()
                chunks = _split_by_range(
                    _to_byte_matrix(zstandard.decompress(payload), width), bounds
                )
                chunks["range"] = (
                    chunks["range"] * stride + zlib.crc32(payload) % stride
                )
                yield pa.record_batch(chunks, schema=_RANGE_CHUNKS_SCHEMA)

    def repartition_chunks(chunks: pa.Table) -> Iterator[Columns]:
        yield _split_by_range(
            _merge_chunks(chunks, width)[0],
            _to_byte_strings(splitters_bc.value[:, :key_width]),
        )

    def merge_range(chunks: pa.Table) -> Iterable[Columns]:
        range_id = chunks["range"][0].as_py()
        return scan_fn(
            *_merge_chunks(
                chunks, width, *splitters_bc.value[max(range_id - 1, 0) : range_id]
            )
        )

    chunks_df = runs_df.select("records").mapInArrow(
        partition_runs, from_arrow_schema(_RANGE_CHUNKS_SCHEMA)
    )
    if stride > 1:
        chunks_df = apply_per_group(
            chunks_df, "range", repartition_chunks, _RANGE_CHUNKS_SCHEMA
        )
    return apply_per_group(chunks_df, "range", merge_range, schema)


def _split_by_range(records: np.ndarray, bounds: np.ndarray) -> dict:
    """Split sorted records into front-coded chunks, using ``bounds`` as inclusive upper bounds."""
    range_ids = np.searchsorted(bounds, _to_byte_strings(records[:, : bounds.itemsize]))
    offsets = run_offsets(range_ids)
    encoded = front_encode(records, offsets)
    return {
        "range": range_ids[offsets[:-1]],
        "size": np.diff(offsets),
        "coded": encoded,
    }


def _merge_chunks(
    chunks: pa.Table, width: int, *extra_records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``chunks`` and ``extra_records``, returning sorted records and their LCP lengths."""
    runs = [
        front_decode(chunk["coded"], chunk["size"], width)
        for chunk in chunks.to_pylist()
    ]
    runs += [iter([(record.tobytes(), 0)]) for record in extra_records]
    buffer, lcps = bytearray(), []
    for record, lcp in merge(runs, width):
        buffer += record
        lcps.append(lcp)
    return _to_byte_matrix(buffer, width), np.array(lcps)


def front_encode(records: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split sorted records at ``offsets`` into compressed chunks of LCP lengths and suffixes."""
    width = records.shape[1]
    lcps = common_prefix_lengths(records)
    lcps[offsets[:-1]] = 0
    suffixes = records[np.arange(width) >= lcps[:, None]]
    lcp_chunks = np.split(lcps.astype(_LENGTH_DTYPE), offsets[1:-1])
    suffix_chunks = np.split(suffixes, counts_to_offsets(width - lcps)[offsets[1:-1]])
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(a.tobytes() + b.tobytes())
        for a, b in zip(lcp_chunks, suffix_chunks)
    ]


def front_decode(
    chunk: bytes, num_records: int, width: int
) -> Iterator[tuple[bytes, int]]:
    """Yield each record in a front-coded chunk and its LCP length with the previous record."""
    payload = zstandard.decompress(chunk)
    record = b""
    start = num_records * _LENGTH_DTYPE.itemsize
    for lcp in np.frombuffer(payload, _LENGTH_DTYPE, num_records).tolist():
        end = start + width - lcp
        record = record[:lcp] + payload[start:end]
        start = end
        yield record, lcp


def merge(
    runs: Sequence[Iterator[tuple[bytes, int]]], width: int
) -> Iterator[tuple[bytes, int]]:
    """Merge one or more sorted runs of (record, LCP length) pairs using an LCP-aware loser tree.

    Each node stores the loser of its last comparison and its LCP length with the winner. Along the
    path of the last emitted record, all these lengths are relative to that record, as is the LCP
    length of its successor. Of two candidates, the one with the longer LCP therefore sorts first.
    Bytes are compared only on a tie, and only after the common prefix.
    """
    num_runs, from_bytes = len(runs), int.from_bytes
    # Initialise the tree with sentinels (run -1) that always win and are each replaced by a run.
    heads = [b""] * num_runs
    losers = [-1] * num_runs
    loser_lcps = [width + 1] * num_runs
    pending_runs = iter(range(num_runs))
    end_of_run = (b"", -1)
    run = -1
    while True:
        if run < 0:
            run = next(pending_runs)
        heads[run], lcp = next(runs[run], end_of_run)
        node = (num_runs + run) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = other_lcp, lcp
            elif other_lcp == lcp and 0 <= lcp < width:
                other_run = losers[node]
                suffix = from_bytes(heads[run][lcp:])
                other_suffix = from_bytes(heads[other_run][lcp:])
                loser_lcps[node] = (
                    width - ((suffix ^ other_suffix).bit_length() + 7) // 8
                )
                if other_suffix < suffix:
                    run, losers[node] = other_run, run
            node >>= 1
        if lcp < 0:
            return
        if run >= 0:
            yield heads[run], lcp


def _compute_range_bounds(
    runs_df: DataFrame, width: int, key_width: int, records_per_range: int
) -> np.ndarray:
    """Select splitters with distinct keys that partition the records into roughly equal ranges."""
    num_records, num_samples = runs_df.agg(
        F.sum("size"), F.sum(F.size("sample"))
    ).first()
    if not num_samples:
        return _to_byte_matrix(b"", width)
    num_ranges = min(
        choose_group_count(runs_df.sparkSession, num_records, records_per_range),
        MAX_RANGES,
    )
    target_samples = min(SAMPLES_PER_RANGE * num_ranges, num_samples)
    sample_df = runs_df.select(F.explode("sample").alias("record")).sample(
        target_samples / num_samples, seed=0
    )
    step = math.ceil(target_samples / num_ranges)
    splitters_df = with_global_index(sample_df, "record").where(
        F.col("position") % step == step - 1
    )
    splitters = sort_records(
        _to_byte_matrix(b"".join(splitters_df.toArrow()["record"].to_pylist()), width)
    )
    return splitters[common_prefix_lengths(splitters) < key_width]


def _to_byte_matrix(buffer: bytes | bytearray, width: int) -> np.ndarray:
    return np.frombuffer(buffer, np.uint8).reshape(-1, width)


def _to_byte_strings(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records).view(f"S{records.shape[1]}").ravel()
