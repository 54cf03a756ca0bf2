"""Shuffle large numbers of small integer rows as compressed batches.

A corpus has an n-gram or an anchor for every few bytes, so one Spark row for each would take several times the
corpus size. Instead, each task batches its rows for a destination address into a single Spark row, called a packet,
and Spark shuffles and sorts the packets. See `arrays` for the row layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from taxaloom.llm.arrays import changes, grouping_order
from taxaloom.session import shuffle_partitions
from taxaloom.sources.scratch import materialise, prompt_shuffle_cleanup

PACKET_SCHEMA = "address long, kind long, width long, size long, cells binary"

# Cap the number of destinations per sender to avoid tiny packets when there are many addresses.
MAX_FAN_OUT = 2048

# Approximate uncompressed size of each chunk of rows passed to a receiver.
CHUNK_BYTES = 16 << 20

Chunks = Iterator[tuple[int, np.ndarray]]
Receiver = Callable[[int, Chunks], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes rows to destination addresses, using a multi-stage shuffle if there are more than `fan_out` addresses."""

    addresses: int
    fan_out: int

    @classmethod
    def sized(
        cls, spark: SparkSession, load: float, load_per_address: float
    ) -> ShuffleRoute:
        """Create a route with enough addresses for the load, and at least one per shuffle partition."""
        return cls(
            max(shuffle_partitions(spark), math.ceil(load / load_per_address)),
            MAX_FAN_OUT,
        )

    def pack(
        self, rows: np.ndarray, address: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Pack rows into packets routed to their addresses. Rows of the same `kind` have the same columns."""
        return self._pack_for(self.fan_out, rows, address, kind)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Run any intermediate shuffle stages, so that every packet has its final address."""
        n_buckets = self.fan_out
        while n_buckets < self.addresses:
            salt = n_buckets * pmod(
                xxhash64("cells"), math.ceil(self.addresses / n_buckets)
            )
            n_buckets *= self.fan_out
            packets = receive(
                packets, partial(self._relay, n_buckets), PACKET_SCHEMA, salt
            )
        return packets

    def _relay(
        self, n_buckets: int, _: int, chunks: Chunks
    ) -> Iterator[pa.RecordBatch]:
        for kind, rows in chunks:
            yield self._pack_for(n_buckets, rows[:-1], rows[-1], kind)

    def _pack_for(
        self, n_buckets: int, rows: np.ndarray, address: np.ndarray, kind: int
    ) -> pa.RecordBatch:
        if n_buckets < self.addresses:
            rows = np.vstack([rows, address])
            address = address % n_buckets
        return pack(rows, address, kind)


def pack(rows: np.ndarray, address: np.ndarray, kind: int) -> pa.RecordBatch:
    """Build one packet per address, preserving row order within each packet."""
    order = grouping_order(address)
    rows, address = rows.take(order, axis=1), address[order]
    bounds = np.append(np.flatnonzero(changes(address)), len(address))
    payloads = pa.array(
        [compress(rows[:, start:end]) for start, end in pairwise(bounds)], pa.binary()
    )
    constant_columns = {
        name: np.full(len(payloads), value)
        for name, value in (("kind", kind), ("width", len(rows)))
    }
    return pa.record_batch(
        {
            "address": address[bounds[:-1]],
            **constant_columns,
            "size": np.diff(bounds),
            "cells": payloads,
        }
    )


def receive(
    packets: DataFrame, receiver: Receiver, schema: str, salt: Column | int = 0
) -> DataFrame:
    """Call `receiver` with each address and an iterator of its (kind, rows) chunks, in ascending order of kind.

    Addresses are assigned to partitions round-robin, since hashing so few keys would cause skew. Packets with the same
    address but different `salt` values may go to different calls.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for address, group in groupby(records(batches), itemgetter("address")):
            yield from receiver(address, _decode_chunks(group))

    n_partitions = shuffle_partitions(packets.sparkSession)
    partitioned = packets.repartitionById(
        n_partitions, pmod(col("address") + salt, n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("address", "kind").mapInArrow(
        process_partition, schema
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Chunks:
    """Decode batches of packets into (kind, rows) chunks, ignoring their addresses."""
    return _decode_chunks(records(batches))


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time since each may be large."""
    for batch in batches:
        names = batch.schema.names
        for values in zip(*batch.columns):
            yield {name: value.as_py() for name, value in zip(names, values)}


def store(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame whose values may be megabytes long, and free its shuffle files immediately."""
    with prompt_shuffle_cleanup(df.sparkSession):
        return materialise(
            df,
            {
                "parquet.page.size.row.check.min": "1",
                "parquet.enable.dictionary": "false",
            },
        )


def compress(rows: np.ndarray) -> bytes:
    """Compress rows with zstd. Byte shuffling groups bytes of equal significance, so small integers compress well."""
    planes = (
        np.ascontiguousarray(rows, dtype="<i8")
        .view(np.uint8)
        .reshape(*rows.shape, 8)
        .transpose(0, 2, 1)
    )
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def decompress(cells: bytes, width: int, size: int) -> np.ndarray:
    """Decompress a payload into `size` rows of `width` columns."""
    planes = np.frombuffer(
        pa.decompress(cells, 8 * width * size, "zstd", asbytes=True), np.uint8
    )
    return (
        np.stack(list(planes.reshape(width, 8, size).transpose(1, 0, 2)), axis=-1)
        .view("<i8")
        .reshape(width, size)
    )


def _decode_chunks(packets: Iterable[dict]) -> Chunks:
    for kind, group in groupby(packets, itemgetter("kind")):
        buffer, buffered_bytes = [], 0
        for packet in group:
            buffer.append(decompress(packet["cells"], packet["width"], packet["size"]))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= CHUNK_BYTES:
                rows = np.hstack(buffer)
                buffer = []
                buffered_bytes = 0
                yield kind, rows
        if buffer:
            rows, buffer = np.hstack(buffer), []
            yield kind, rows
