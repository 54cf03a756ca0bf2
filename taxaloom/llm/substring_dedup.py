"""Exact substring deduplication: remove passages that occur in an earlier document, using sharded suffix arrays.

1. A substring's anchor (minimizer) is the minimum rolling hash of its half-length windows, so equal substrings have
   equal anchors. Adjacent substrings usually share an anchor, and such a run forms a passage.
2. The first shuffle moves only anchors. A passage whose anchor occurs in no other document cannot contain a duplicate.
3. The remaining passages, which are highly repetitive, are partitioned into shards by anchor. Each shard builds a
   suffix array by prefix-free parsing, making equal substrings adjacent, and flags all but the earliest document's.
4. The flagged spans are merged per document and removed.

Hashes only determine where bytes are compared, so the result is exact. Steps 2 and 3 run map-side on each block of
texts as well as after the shuffle, so even a substring found in a billion documents is emitted only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
)

from taxaloom.llm.arrays import (
    lengths_to_offsets,
    changes,
    distinct_rows,
    expand_segments,
    first_occurrence_mask,
    grouping_order,
    rolling_hashes,
    factorise_rows,
    splitmix64,
)
from taxaloom.llm.parcels import PACKET_SCHEMA, Chunks, ShuffleRoute, receive, store
from taxaloom.llm.prefix_free import shares_prefix_with_previous, argsort_suffixes
from taxaloom.llm.texts import as_list, split_into_blocks, text_bytes, total_bytes
from taxaloom.sources.scratch import ship_library

ANCHORS_PER_SHARD = 1 << 20
PASSAGES_PER_SHARD = 40_000

# Column indices of a passage row, whose bytes come last. The owner is the doc_id, or a hash of the text if that is null;
# the version distinguishes texts with the same owner.
_OWNER, _VERSION, _START, _STRINGS, _PRIORITY, _BYTES = range(6)

ShardFilter = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Substrings are compared on the input's UTF-8 bytes and never span documents. Each row of `docs` is returned with
    - `removed_spans`: the maximal removed ranges as zero-based, end-exclusive (start, end) byte offsets;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining bytes as text, dropping any character split by a span boundary.

    Null texts are treated as empty. Rows with the same `doc_id` are not deduplicated against each other, and a null
    `doc_id` sorts last. Input columns with the names above are replaced. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    ship_library(spark)
    doc_id = col("doc_id").cast("long")
    text = text_bytes().alias("text")
    owner = coalesce(doc_id, xxhash64("text")).alias("owner")
    keyed_df = docs.select(owner, "doc_id", "text", struct("*").alias("row"))
    version = F.hash("doc_id", "text").cast("long").bitwiseAND(0xFFFFFFFF)

    shared_anchors_df = store(
        _find_shared_anchors(
            keyed_df.select("owner", text), total_bytes(docs), min_bytes
        )
    )
    n_passages = shared_anchors_df.agg(F.sum("n_anchors")).first()[0] or 0
    shards = ShuffleRoute.sized(spark, n_passages, PASSAGES_PER_SHARD)
    owner_route = ShuffleRoute.sized(spark, n_passages, ANCHORS_PER_SHARD)
    priority = coalesce("doc_id", lit(np.iinfo(np.int64).max))
    candidates_df = keyed_df.join(shared_anchors_df, "owner").select(
        "owner", version.alias("version"), priority.alias("priority"), text, "anchors"
    )
    packets_df = candidates_df.mapInArrow(
        partial(_partition_passages, shards, min_bytes), PACKET_SCHEMA
    )
    matches_df = _filter_shards(
        packets_df, shards, owner_route, partial(_deduplicate_passages, min_bytes)
    )
    spans_df = receive(
        matches_df,
        _collect_spans,
        "owner long, spans array<struct<version: long, start: long, end: long>>",
    )
    # Both joins reuse one shuffle of the texts if they need the same columns. Otherwise the first is freed beforehand.
    spans_df = store(spans_df) if len(docs.columns) > 2 else spans_df

    matching_spans = transform(
        F.filter("spans", lambda span: span.version == col("version")), _drop_version
    )
    annotated_df = keyed_df.join(spans_df, "owner", "left").withColumn(
        "version", explode(array(version))
    )
    annotated_df = annotated_df.withColumn(
        "removed_spans", coalesce(matching_spans, array())
    )
    new_columns = {
        "removed_spans": col("removed_spans"),
        "kept_bytes": arrow_udf(_remove_spans_as_bytes, "binary")(
            text_bytes(), "removed_spans"
        ),
        "kept_text": arrow_udf(_remove_spans_as_text, "string")(
            text_bytes(), "removed_spans"
        ),
    }
    input_columns = {
        name: col(name) if name in ("doc_id", "text") else col("row")[name]
        for name in docs.columns
    }
    output_columns = {
        name: column
        for name, column in input_columns.items()
        if name.lower() not in new_columns
    } | new_columns
    return annotated_df.select(
        *(column.alias(name) for name, column in output_columns.items())
    )


@dataclass(frozen=True)
class _Passages:
    """The substrings of a block of texts, grouped into runs that share an anchor."""

    data: np.ndarray
    text: np.ndarray
    start_in_data: np.ndarray
    start_in_text: np.ndarray
    strings: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], min_bytes: int) -> _Passages:
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[offsets] = True
        starts, anchors = _find_anchor_runs(data, min_bytes, is_boundary)
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data))[: len(starts)],
            offsets[text_idx + 1] - min_bytes + 1,
        )
        # Only periodic text has an anchor run longer than the number of windows in a substring.
        max_run_length = _windows_per_substring(min_bytes)
        run_idx, chunk_idx = expand_segments(
            -(np.minimum(starts - ends, 0) // max_run_length)
        )
        starts = starts[run_idx] + chunk_idx * max_run_length
        text_idx = text_idx[run_idx]
        n_substrings = np.minimum(ends[run_idx] - starts, max_run_length)
        return cls(
            data,
            text_idx,
            starts,
            starts - offsets[text_idx],
            n_substrings,
            splitmix64(anchors[run_idx]),
        )


def _windows_per_substring(min_bytes: int) -> int:
    return min_bytes // 2 + 1


def _find_anchor_runs(
    data: np.ndarray, min_bytes: int, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run. A run starts where the anchor changes or `is_boundary` is set."""
    n_windows = _windows_per_substring(min_bytes)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset, min_hashes in rolling_hashes(
        data, min_bytes - n_windows + 1, overlap=n_windows - 1
    ):
        n_covered = 1
        while n_covered < n_windows:
            shift = min(n_covered, n_windows - n_covered)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            n_covered = n_covered + shift
        run_starts = np.flatnonzero(
            changes(min_hashes) | is_boundary[offset : offset + len(min_hashes)]
        )
        starts.append(offset + run_starts)
        anchors.append(min_hashes[run_starts])
    return np.concatenate(starts), np.concatenate(anchors)


def _find_shared_anchors(
    keyed_df: DataFrame, corpus_bytes: int, min_bytes: int
) -> DataFrame:
    """Return (owner, anchors, n_anchors), listing the low 32 bits of each anchor shared with another owner."""
    shards = ShuffleRoute.sized(
        keyed_df.sparkSession,
        2 * corpus_bytes / (_windows_per_substring(min_bytes) + 1),
        ANCHORS_PER_SHARD,
    )

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            passages = _Passages.of(as_list(block["text"]), min_bytes)
            # Within a shard, 32 bits distinguish nearly all anchors. A collision only costs an extra comparison.
            rows = np.stack(
                [
                    block["owner"].to_numpy()[passages.text],
                    passages.anchor % (shards.addresses << 32),
                ]
            )
            shared_rows, pending_rows = _filter_anchors(rows)
            yield shards.pack(pending_rows, pending_rows[1] >> 32, _OPEN)
            yield shards.pack(
                shared_rows, _owner_partition(shards, shared_rows), _SETTLED
            )

    def collect_anchors(_: int, chunks: Chunks) -> Iterator[pa.RecordBatch]:
        rows = _reduce_chunks(chunks, partial(distinct_rows, key_width=2))
        owner, anchor = rows[:, np.argsort(rows[0])]
        batch = _group_by_owner(owner, "anchors", pa.array(anchor.astype(np.int32)))
        yield batch.append_column("n_anchors", batch["anchors"].value_lengths())

    matches_df = _filter_shards(
        keyed_df.mapInArrow(partition_anchors, PACKET_SCHEMA),
        shards,
        shards,
        _filter_anchors,
    )
    return receive(
        matches_df, collect_anchors, "owner long, anchors array<int>, n_anchors int"
    )


# Packet types sent to a shard: rows it still has to filter, and results already resolved map-side.
_OPEN, _SETTLED = 0, 1


def _filter_shards(
    packets_df: DataFrame,
    shards: ShuffleRoute,
    owner_route: ShuffleRoute,
    filter_fn: ShardFilter,
) -> DataFrame:
    """Apply `filter_fn` to each shard's pending rows, then repartition all results by owner."""

    def process_shard(_: int, chunks: Chunks) -> Iterator[pa.RecordBatch]:
        pending_rows = None
        for kind, rows in chunks:
            if kind == _OPEN:
                rows, pending_rows = filter_fn(
                    rows if pending_rows is None else np.hstack([pending_rows, rows])
                )
            yield owner_route.pack(rows, _owner_partition(owner_route, rows))

    return owner_route.deliver(
        receive(shards.deliver(packets_df), process_shard, PACKET_SCHEMA)
    )


def _owner_partition(route: ShuffleRoute, rows: np.ndarray) -> np.ndarray:
    return splitmix64(rows[_OWNER]) % route.addresses


def _filter_anchors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (owner, anchor) rows whose anchor has multiple owners, and one representative row per anchor."""
    owner, anchor = rows
    codes, unique_anchors = pd.factorize(anchor)
    representative_owner = np.empty(len(unique_anchors), dtype=np.int64)
    has_multiple_owners = np.zeros(len(unique_anchors), dtype=bool)
    representative_owner[codes] = owner
    has_multiple_owners[codes[representative_owner[codes] != owner]] = True
    is_shared = has_multiple_owners[codes]
    return distinct_rows(
        np.stack([owner[is_shared], anchor[is_shared] & 0xFFFFFFFF]), 2
    ), np.stack([representative_owner, unique_anchors])


def _partition_passages(
    shards: ShuffleRoute, min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route passages with a shared anchor to their shards, except those already resolved within their block."""
    width = -(-(min_bytes + _windows_per_substring(min_bytes) - 1) // 8) * 8
    for block in split_into_blocks(batches):
        passages = _Passages.of(as_list(block["text"]), min_bytes)
        anchor_text_idx = expand_segments(block["anchors"].value_lengths().to_numpy())[
            0
        ]
        shared_keys = anchor_text_idx << 32 | block[
            "anchors"
        ].flatten().to_numpy().view(np.uint32)
        candidates = np.flatnonzero(
            pd.Index(passages.text << 32 | passages.anchor & 0xFFFFFFFF).isin(
                shared_keys
            )
        )
        windows = sliding_window_view(np.pad(passages.data, (0, width)), width)
        candidates = candidates[grouping_order(passages.anchor[candidates])]
        for indices in (
            candidates[start : start + PASSAGES_PER_SHARD]
            for start in range(0, len(candidates), PASSAGES_PER_SHARD)
        ):
            text_idx, n_substrings, anchor = (
                passages.text[indices],
                passages.strings[indices],
                passages.anchor[indices],
            )
            content = windows[passages.start_in_data[indices]] * (
                np.arange(width) < n_substrings[:, None] + min_bytes - 1
            )
            owner, version, priority = (
                block[name].to_numpy()[text_idx]
                for name in ("owner", "version", "priority")
            )
            rows = np.vstack(
                [
                    owner,
                    version,
                    passages.start_in_text[indices],
                    n_substrings,
                    priority,
                    content.view("<i8").T,
                ]
            )
            rows = np.vstack([rows, anchor % shards.addresses])
            has_repeated_anchor = pd.Index(anchor).duplicated(keep=False)
            spans, pending_rows = _deduplicate_passages(
                min_bytes, rows[:, has_repeated_anchor]
            )
            pending_rows = np.hstack([rows[:, ~has_repeated_anchor], pending_rows])
            yield shards.pack(pending_rows[:-1], pending_rows[-1], _OPEN)
            yield shards.pack(spans, _owner_partition(shards, spans), _SETTLED)


def _deduplicate_passages(
    min_bytes: int, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate spans among these passages, and the passages that still contain an earliest occurrence."""
    rows = distinct_rows(rows, _PRIORITY)
    if not rows.size:
        return rows[:4], rows
    # Periodic text repeats the same passage many times. All copies get the same result, so only one is evaluated.
    codes = factorise_rows(rows[_STRINGS:])
    passage_idx, offset, is_duplicate = _flag_duplicate_substrings(
        min_bytes, rows[:, first_occurrence_mask(codes)]
    )
    count_per_passage = partial(np.bincount, minlength=passage_idx[-1] + 1)

    run_starts = np.flatnonzero(changes(is_duplicate) | (offset == 0))
    dup_starts = run_starts[is_duplicate[run_starts]]
    dup_lengths = np.diff(run_starts, append=len(is_duplicate))[
        is_duplicate[run_starts]
    ]
    row_idx, run_offset = expand_segments(
        count_per_passage(passage_idx[dup_starts])[codes]
    )
    run_idx = np.searchsorted(passage_idx[dup_starts], codes[row_idx]) + run_offset
    span_starts = rows[_START, row_idx] + offset[dup_starts[run_idx]]
    spans = np.vstack(
        [
            rows[:_START, row_idx],
            span_starts,
            span_starts + dup_lengths[run_idx] + min_bytes - 1,
        ]
    )
    return (
        _merge_spans(spans),
        rows[:, count_per_passage(passage_idx[~is_duplicate])[codes] > 0],
    )


def _flag_duplicate_substrings(
    min_bytes: int, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each substring's passage index, its offset in the passage, and whether it occurs in an earlier document."""
    lengths = rows[_STRINGS] + min_bytes - 1
    content = np.ascontiguousarray(rows[_BYTES:].T, dtype="<i8").view(np.uint8)
    boundaries = lengths_to_offsets(lengths)
    data = content[np.arange(content.shape[1]) < lengths[:, None]]
    passage_idx, offset = expand_segments(rows[_STRINGS])
    positions = boundaries[passage_idx] + offset

    order = argsort_suffixes(data, boundaries, positions)
    is_group_start = ~shares_prefix_with_previous(data, positions[order], min_bytes)
    priority = rows[_PRIORITY][passage_idx[order]]
    is_duplicate = np.empty(len(order), dtype=bool)
    is_duplicate[order] = (
        priority
        > np.minimum.reduceat(priority, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return passage_idx, offset, is_duplicate


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (owner, version, start, end) spans per text. Each text's spans are returned sorted."""
    group_offset = factorise_rows(spans[:2]) << 32
    order = np.argsort(group_offset + spans[2])
    spans = spans[:, order]
    group_offset = group_offset[order]
    max_end = np.maximum.accumulate(group_offset + spans[3])
    is_span_start = changes(group_offset) | (
        group_offset + spans[2] > np.roll(max_end, 1)
    )
    return np.vstack(
        [spans[:3, is_span_start], (max_end - group_offset)[np.roll(is_span_start, -1)]]
    )


def _collect_spans(_: int, chunks: Chunks) -> Iterator[pa.RecordBatch]:
    spans = _reduce_chunks(chunks, _merge_spans)
    owner, *fields = spans[:, np.argsort(spans[_OWNER], kind="stable")]
    yield _group_by_owner(
        owner, "spans", pa.StructArray.from_arrays(fields, ["version", "start", "end"])
    )


def _reduce_chunks(
    chunks: Chunks, reduce_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    acc = []
    for _, rows in chunks:
        acc = [reduce_fn(np.hstack([*acc, rows]))]
    return acc[0]


def _group_by_owner(
    sorted_owners: np.ndarray, column_name: str, values: pa.Array
) -> pa.RecordBatch:
    group_starts = np.flatnonzero(changes(sorted_owners))
    lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(values)).astype(np.int32), values
    )
    return pa.record_batch({"owner": sorted_owners[group_starts], column_name: lists})


def _drop_version(span: Column) -> Column:
    return span.dropFields("version")


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    offsets = lengths_to_offsets(spans.value_lengths().to_numpy()).tolist()
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    for scalar, lo, hi in zip(texts, offsets, offsets[1:]):
        text = scalar.as_py()
        yield [
            text[start:end]
            for start, end in zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
        ]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    deduped_texts = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _split_around_spans(texts, spans)
    )
    return pa.array(deduped_texts, pa.string())
