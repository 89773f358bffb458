"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A suffix array of the whole corpus does not fit on one machine, so it is sharded by content (see ``segments``):

1. Shuffle only the anchors, to find those that occur in multiple documents.
2. Extract the segments with a shared anchor. All other text is known to be unique.
3. Partition the segments into shards by anchor, which co-locates all copies of a window. Each shard's
   suffix array and longest common prefix (LCP) array then give the first document containing each window.

Matches are grouped by *owner*, a key for one (id, text) pair, so group size is bounded by text size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    run_start_mask,
    flatten_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from quayside.llm.dedup.segments import Segments
from quayside.llm.dedup.suffix_array import compute_permuted_lcp, build_suffix_array
from quayside.llm.documents import disable_broadcast, text_key, select_texts
from quayside.llm.execution import (
    Batches,
    map_batches,
    map_partitions,
    rebatch_by_key,
    working_tables,
)
from quayside.llm.texts import TextArray
from quayside.operators import skew
from quayside.operators.joins import lookup_join
from quayside.session import shuffle_partitions
from quayside.storage.scratch import pin

# Corpus bytes per anchor bucket, and the minimum number of buckets per shuffle partition.
BYTES_PER_BUCKET = 16 << 20
_BUCKETS_PER_PARTITION = 8

# Target size of the segment rows (all columns) in one suffix array. Larger shards do not fit in the CPU cache.
SHARD_BYTES = 1 << 20

# An anchor with more segments than this is a hot key that would not fit in a shard. Its windows are compared individually.
HOT_ANCHOR_SEGMENTS = 20_000

_DOC_ID_SENTINEL = np.iinfo(np.int64).max

# Per-segment fields shuffled in step 1. Each row packs many segments, as one binary array per field.
_OCCURRENCE_DTYPES = {
    "fingerprint": np.uint32,
    "owner": np.int64,
    "start": np.int32,
    "is_shared": np.bool_,
}

# A span is packed into one bigint: the start offset in the upper 32 bits and the end offset in the lower 32.
_SPANS_SCHEMA = "owner bigint, span bigint"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every run of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, the UTF-8 length ``n_bytes``, the ``removed`` ranges (``start``, ``end``)
    and the ``kept`` bytes, which may begin or end mid-character. Matches are computed on the original
    input and never cross document boundaries. Repeats within a document, or among rows with the same
    id, are preserved. Null texts are treated as empty. A row with a null id is kept unchanged and causes
    no removals from other rows. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_texts(docs)
    has_duplicate_ids = (
        not texts.groupBy("doc_id")
        .count()
        .where("doc_id IS NOT NULL AND count > 1")
        .isEmpty()
    )
    # Prefer unique ids as the owner key, because they compress well in a shuffle and hashes don't.
    texts = texts.withColumn(
        "owner", text_key() if has_duplicate_ids else F.col("doc_id")
    )
    with working_tables(docs.sparkSession) as materialize:
        texts_with_id = texts.where("doc_id IS NOT NULL")
        spans = _find_repeated_spans(
            pin(texts_with_id.distinct()) if has_duplicate_ids else texts_with_id,
            min_bytes,
        )
        spans_per_text = materialize(
            spans.groupBy("owner").agg(F.collect_list("span").alias("spans"))
        )
    texts_with_spans = texts.join(disable_broadcast(spans_per_text), "owner", "left")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(texts_with_spans, _remove_spans, schema)


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    texts_with_starts = texts.join(
        disable_broadcast(pin(_find_shared_segment_starts(texts, window))), "owner"
    )
    schema = "doc_id bigint, owner bigint, start bigint, length bigint, anchor int, content binary"
    segments = pin(
        map_batches(
            texts_with_starts, partial(_extract_shared_segments, window=window), schema
        )
    )

    duplicate_spans = _encode_spans(segments.where("anchor IS NULL"), "start", "length")
    candidates = segments.where("anchor IS NOT NULL").drop("length")
    sample_counts = (
        candidates.select("anchor")
        .sample(skew.PROBED_SHARE, seed=0)
        .groupBy("anchor")
        .count()
    )
    hot_anchors = pin(
        sample_counts.where(
            F.col("count") > HOT_ANCHOR_SEGMENTS * skew.PROBED_SHARE
        ).select("anchor")
    )
    if not hot_anchors.isEmpty():
        duplicate_spans = duplicate_spans.unionByName(
            _find_spans_by_aggregation(
                lookup_join(candidates, hot_anchors, "anchor", "left_semi"), window
            )
        )
        candidates = lookup_join(candidates, hot_anchors, "anchor", "left_anti")

    def search_partition(
        batches: Batches, shard_bytes: int = SHARD_BYTES
    ) -> Iterator[dict]:
        return (
            _search_shard(shard, window)
            for shard in rebatch_by_key(batches, "anchor", shard_bytes)
        )

    shards = candidates.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(shards, search_partition, _SPANS_SCHEMA).unionByName(
        duplicate_spans
    )


def _find_shared_segment_starts(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``owner``'s ``starts`` of segments whose anchor occurs in another document. May include false positives."""
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        corpus_bytes // BYTES_PER_BUCKET,
        _BUCKETS_PER_PARTITION * shuffle_partitions(texts.sparkSession),
    )
    schema = ", ".join(
        ["bucket bigint", *(f"{field} binary" for field in _OCCURRENCE_DTYPES)]
    )
    # An occurrence's bucket depends on its batch, so sort to ensure that a retried task forms the same batches.
    sorted_texts = texts.select("owner", "text").sortWithinPartitions("owner")
    occurrences = map_batches(
        sorted_texts,
        partial(_bucket_anchor_occurrences, window=window, buckets=num_buckets),
        schema,
    )
    shared_starts = map_partitions(
        occurrences.repartition("bucket").sortWithinPartitions("bucket"),
        lambda batches: map(
            _find_shared_occurrences, rebatch_by_key(batches, "bucket")
        ),
        "owner bigint, starts array<int>",
    )
    return shared_starts.groupBy("owner").agg(
        F.flatten(F.collect_list("starts")).alias("starts")
    )


def _bucket_anchor_occurrences(
    batch: pa.RecordBatch, window: int, buckets: int
) -> dict:
    """Assign a batch's anchor occurrences to buckets.

    Only one document per batch is sent to an anchor's hash bucket. Any others in the batch are already
    known to share the anchor and are bucketed by owner instead, so a hot anchor cannot overload one task.
    """
    segments = Segments.of(TextArray.of(batch["text"]), window)
    owner = batch["owner"].to_numpy()[segments.row]
    anchor = mix64(segments.anchor)
    min_owner, max_owner = _min_max_id_per_key(owner, anchor)
    bucket = (
        np.where(owner == min_owner, anchor, mix64(owner.view(np.uint64))) >> 32
    ) % buckets
    order = np.sort(bucket.view(np.int64) << 32 | np.arange(len(bucket))) & 0xFFFFFFFF
    bounds = run_offsets(run_start_mask(bucket[order]))

    columns = {"bucket": bucket[order[bounds[:-1]]].view(np.int64)}
    for (field, dtype), values in zip(
        _OCCURRENCE_DTYPES.items(),
        (anchor, owner, segments.start, min_owner < max_owner),
    ):
        packed = values.astype(dtype)[order]
        columns[field] = TextArray(
            packed.view(np.uint8), bounds * packed.itemsize
        ).to_arrow()
    return columns


def _find_shared_occurrences(batch: pa.RecordBatch) -> dict:
    fingerprint, owner, start, is_shared = (
        TextArray.of(batch[name]).data.view(dtype)
        for name, dtype in _OCCURRENCE_DTYPES.items()
    )
    bucket = np.repeat(
        batch["bucket"].to_numpy(), TextArray.of(batch["is_shared"]).lengths
    )
    min_owner, max_owner = _min_max_id_per_key(owner, bucket << 32 | fingerprint)
    shared_indices = np.flatnonzero(is_shared | (min_owner < max_owner))
    shared_indices = shared_indices[np.argsort(owner[shared_indices])]
    bounds = run_offsets(run_start_mask(owner[shared_indices]))
    return {
        "owner": owner[shared_indices[bounds[:-1]]],
        "starts": to_list_array(start[shared_indices], bounds),
    }


def _extract_shared_segments(batch: pa.RecordBatch, window: int) -> dict:
    """Extract the segments listed in ``starts``. Anchors are truncated to 32 bits, which is enough for sharding.

    An exact duplicate of a segment from an earlier document in the batch needs no shard search. Its anchor
    and content are set to null, so a passage with millions of copies is shuffled only once per batch.
    """
    texts, (starts, list_offsets) = TextArray.of(batch["text"]), flatten_list_array(
        batch["starts"]
    )
    is_shared_start = np.zeros(len(texts.data) + 1, bool)
    is_shared_start.put(
        texts.offsets[offsets_to_parent_indices(list_offsets)] + starts,
        True,
        mode="clip",
    )
    segments = Segments.of(texts, window)
    segments = segments.where(
        is_shared_start[texts.offsets[segments.row] + segments.start]
    )

    doc_id = batch["doc_id"].to_numpy()[segments.row]
    encoded = (
        texts.slices(texts.offsets[segments.row] + segments.start, segments.length)
        .to_arrow()
        .dictionary_encode()
    )
    codes = encoded.indices.to_numpy()
    is_duplicate = doc_id > _min_doc_id_per_value(doc_id, encoded)[codes]
    return {
        "doc_id": doc_id,
        "owner": batch["owner"].take(segments.row),
        "start": segments.start,
        "length": segments.length,
        "anchor": pa.array(segments.anchor.astype(np.int32), mask=is_duplicate),
        "content": encoded.dictionary.take(pa.array(codes, mask=is_duplicate)),
    }


def _search_shard(shard: pa.RecordBatch, window: int) -> dict:
    """Return the spans of the shard's segments whose windows occur in an earlier document."""
    doc_id = shard["doc_id"].to_numpy()
    encoded = shard["content"].dictionary_encode()
    distinct = TextArray.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    window_counts = distinct.lengths - window + 1

    # Suffixes whose first window crosses into the next segment belong to no document and keep the sentinel.
    min_doc_id = np.full(len(distinct.data), _DOC_ID_SENTINEL)
    min_doc_id[concat_ranges(distinct.offsets[:-1], window_counts)] = np.repeat(
        _min_doc_id_per_value(doc_id, encoded), window_counts
    )

    # Distinct segments are sorted by anchor. A segment with a unique anchor shares no window with the others.
    anchors = np.empty(len(distinct), np.int32)
    anchors[codes] = shard["anchor"].to_numpy()
    shares_anchor = ~(run_start_mask(anchors) & np.roll(run_start_mask(anchors), -1))
    positions = concat_ranges(
        distinct.offsets[:-1][shares_anchor], distinct.lengths[shares_anchor]
    )
    candidate_bytes = distinct.data[positions]
    suffixes = build_suffix_array(candidate_bytes)
    matches_previous = (compute_permuted_lcp(candidate_bytes, suffixes) >= window)[
        suffixes
    ]
    ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    repeated = positions[suffixes[ranks]]
    bounds = run_offsets(~matches_previous[ranks])
    min_doc_id[repeated] = np.repeat(
        np.minimum.reduceat(min_doc_id[repeated], bounds[:-1]), np.diff(bounds)
    )

    row = np.repeat(np.arange(len(shard)), window_counts[codes])
    offset = concat_ranges(0, window_counts[codes])
    is_duplicate = min_doc_id[distinct.offsets[codes][row] + offset] < doc_id[row]
    row = row[is_duplicate]
    offset = offset[is_duplicate]
    bounds = run_offsets(
        run_start_mask(row) | run_start_mask(offset - np.arange(len(offset)))
    )
    row = row[bounds[:-1]]
    first_offset = offset[bounds[:-1]]
    last_offset = offset[bounds[1:] - 1]
    start = shard["start"].to_numpy()[row]
    span = (start + first_offset) << 32 | (start + last_offset + window)
    return {"owner": shard["owner"].take(row), "span": span}


def _find_spans_by_aggregation(segments: DataFrame, window: int) -> DataFrame:
    """Find the same matches as ``_search_shard``, using an aggregation that spreads a hot anchor across all tasks."""
    exploded = segments.selectExpr(
        "*", f"explode(sequence(0, length(content) - {window})) AS step"
    )
    windows = exploded.withColumn(
        "content", F.expr(f"substring(content, step + 1, {window})")
    )
    doc_id_ranges = windows.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    repeated = lookup_join(
        windows, pin(doc_id_ranges.where("first < last")), "content", "inner"
    )
    return _encode_spans(repeated.where("doc_id > first"), "start + step", str(window))


def _encode_spans(rows: DataFrame, start: str, length: str) -> DataFrame:
    return rows.selectExpr(
        "owner", f"shiftleft({start}, 32) + {start} + {length} AS span"
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    texts, (spans, list_offsets) = TextArray.of(batch["text"]), flatten_list_array(
        batch["spans"]
    )
    row = offsets_to_parent_indices(list_offsets)
    start = np.sort(texts.offsets[row] + (spans >> 32))
    end = np.sort(texts.offsets[row] + (spans & 0xFFFFFFFF))
    bounds = run_offsets(run_start_mask(row) | (start > np.roll(end, 1)))
    row = row[bounds[:-1]]
    start = start[bounds[:-1]]
    end = end[bounds[1:] - 1]

    run_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(texts.data)
    )
    is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    list_offsets = lengths_to_offsets(np.bincount(row, minlength=len(texts)))
    removed = pa.StructArray.from_arrays(
        [start - texts.offsets[row], end - texts.offsets[row]], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.lengths,
        "removed": to_list_array(removed, list_offsets),
        "kept": TextArray(
            texts.data[is_kept],
            lengths_to_offsets(texts.lengths - segment_sums(end - start, list_offsets)),
        ).to_arrow(),
    }


def _min_doc_id_per_value(
    doc_id: np.ndarray, encoded: pa.DictionaryArray
) -> np.ndarray:
    """Return the minimum document id for each distinct dictionary value."""
    min_ids = np.full(len(encoded.dictionary), _DOC_ID_SENTINEL)
    np.minimum.at(min_ids, encoded.indices.to_numpy(), doc_id)
    return min_ids


def _min_max_id_per_key(
    ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the minimum and maximum id among the rows with the same key."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        _min_doc_id_per_value(ids, encoded)[codes],
        ~_min_doc_id_per_value(~ids, encoded)[codes],
    )
