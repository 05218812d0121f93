"""Shuffle a large number of small records by packing them into a few compressed rows.

Each map task packs its records into one row (a parcel) per bucket, Spark shuffles the parcels by bucket, and each
reduce task unpacks one bucket at a time. The bucket count scales with the input, so bucket size stays bounded.

Parcels therefore shrink as the input grows. Once too small to benefit from compression, they are sent uncompressed
and are split and concatenated with vectorized operations, keeping the per-record cost independent of bucket count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.texts import run_start_mask, offsets

PARCELS = "bucket int, is_compressed boolean, records binary, strings binary"
BUCKET_BYTES = 8 << 20
PORTION_BYTES = 2 * BUCKET_BYTES
MIN_COMPRESSED_BYTES = 400


def bucket_count(spark: SparkSession, unpacked_bytes: float) -> int:
    return max(
        int(unpacked_bytes // BUCKET_BYTES) + 1,
        4 * spark.sparkContext.defaultParallelism,
    )


def pack(
    partition_keys: np.ndarray,
    buckets: int,
    records: np.ndarray,
    strings: Sequence[bytes] = (),
) -> pa.RecordBatch:
    """Pack fixed-size records and their optional strings into one row per bucket. Equal keys map to the same bucket."""
    bucket_ids = (partition_keys % np.uint64(buckets)).astype(np.int32)
    sort_indices = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[sort_indices]
    records = records.take(sort_indices)
    strings = [strings[idx] for idx in sort_indices.tolist()] if strings else []
    record_offsets = np.append(
        np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)
    )
    string_offsets = (
        offsets(list(map(len, strings)))[record_offsets]
        if strings
        else np.zeros_like(record_offsets)
    )
    payloads = [
        _split_binary(records.tobytes(), record_offsets * records.itemsize),
        _split_binary(b"".join(strings), string_offsets),
    ]

    distinct_buckets = bucket_ids[record_offsets[:-1]]
    is_compressed = records.nbytes + string_offsets[-1] >= MIN_COMPRESSED_BYTES * len(
        distinct_buckets
    )
    if is_compressed:
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            pa.array(map(compress, column.to_pylist()), pa.binary())
            for column in payloads
        ]
    columns = [
        distinct_buckets,
        np.full(len(distinct_buckets), is_compressed),
        *payloads,
    ]
    return pa.record_batch(columns, ["bucket", "is_compressed", "records", "strings"])


def shuffle_by_bucket(packed_df: DataFrame) -> DataFrame:
    return packed_df.repartition("bucket").sortWithinPartitions("bucket")


def unpack_buckets(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[np.ndarray, bytes, bool]]:
    """Yield ``(records, concatenated strings, is_last_chunk)`` for each bucket in turn.

    A record emitted by every task can skew one bucket. Oversized buckets are yielded in chunks, so that the caller
    can deduplicate each chunk before reading the next.
    """
    rows = (row for batch in batches for row in _decode_batch(batch))
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        records, strings = bytearray(), bytearray()
        for _, record_bytes, string_bytes in bucket_rows:
            if len(records) + len(strings) >= PORTION_BYTES:
                yield np.frombuffer(records, dtype), strings, False
                records, strings = bytearray(), bytearray()
            records += record_bytes
            strings += string_bytes
        yield np.frombuffer(records, dtype), strings, True


def _split_binary(data: bytes, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def _decode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield ``(bucket, records, strings)`` for each row, merging adjacent uncompressed rows of the same bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    buckets, compressed = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("bucket", "is_compressed")
    )
    run_starts = np.flatnonzero(
        run_start_mask(buckets) | run_start_mask(compressed) | compressed
    )
    runs = (
        pa.ListArray.from_arrays(np.append(run_starts, len(batch)), batch[name])
        for name in ("records", "strings")
    )
    payloads = (
        pc.binary_join(run, pa.scalar(b"", run.type.value_type)).to_pylist()
        for run in runs
    )
    for bucket, is_compressed, *parts in zip(
        buckets[run_starts].tolist(), compressed[run_starts].tolist(), *payloads
    ):
        yield bucket, *(map(decompress, parts) if is_compressed else parts)
