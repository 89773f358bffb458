"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into shards, so every shard has the same length distribution regardless of source.
Each shard is streamed through one packer, whose only state is its open bins (Csirik and Johnson, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.documents import select_texts
from quayside.llm.execution import Batches, map_partitions
from quayside.llm.tokens.pieces import WordTokenizer, tokenize_into_pieces
from quayside.session import shuffle_partitions

MAX_OPEN_BINS = 4096

# Number of sorted runs (waves) per shard. Each is ordered longest first, so short pieces fill the remaining gaps.
WAVES_PER_SHARD = 2

# With this many documents per open bin in a wave, a bin stays open until it is nearly full.
_WAVE_DOCUMENTS_PER_BIN = 2

# Approximate upper bound on the text per shard, even when the corpus consists of a few very long documents.
SHARD_TEXT_BYTES = 128 << 20

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


class BestFitPacker:
    """Places each item in the tightest-fitting open bin. At the open bin limit, closes the fullest to make room.

    Bit ``n`` of ``_spaces`` is set when some open bin has exactly ``n`` free space, so both the best fit
    and the fullest bin can be found with a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._may_open = open_bins
        self._bins_by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = 0
        self._bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take_out(free_space)
        else:
            free_space, bin_id = self._capacity, self._bins
            self._bins += 1
        if remaining := free_space - length:
            if not self._may_open:
                self._take_out(_lowest_set_bit(self._spaces))
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._may_open -= 1
        return bin_id, self._capacity - free_space

    def _take_out(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._may_open += 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = MAX_OPEN_BINS,
    with_ids: bool = True,
) -> DataFrame:
    """Assign every document piece to a position in a sequence of at most ``capacity`` tokens.

    Returns the rows of ``tokenize_into_pieces`` (see its docstring for edge cases) plus ``ids_crc32``,
    ``sequence_id`` and ``offset``, which starts at 0 and leaves no gaps. Only documents longer than a
    sequence are split. The result does not depend on the order or partitioning of ``docs``. With
    ``with_ids=False``, only the layout is returned and no tokens are shuffled.
    """
    num_shards = _estimate_num_shards(docs, open_bins)
    pieces_df = tokenize_into_pieces(docs, tokenizer, capacity, end_id).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    pieces_df = pieces_df.select(*_PIECE_COLUMNS, *(["ids"] if with_ids else []))
    columns = pieces_df.columns

    def pack_partition(batches: Batches) -> Iterator[dict]:
        current_shard = packer = None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                placements.append((bin_id * num_shards + shard, offset))
            sequence_ids, offsets = np.array(placements).T
            yield {name: batch[name] for name in columns} | {
                "sequence_id": sequence_ids,
                "offset": offsets,
            }

    wave_id = F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(num_shards * WAVES_PER_SHARD))
    sharded_df = (
        pieces_df.withColumn("shard", (wave_id % num_shards).cast("int"))
        .repartitionById(
            min(num_shards, shuffle_partitions(docs.sparkSession)), "shard"
        )
        .sortWithinPartitions("shard", wave_id, F.desc("length"), *_PIECE_COLUMNS)
    )
    return map_partitions(
        sharded_df,
        pack_partition,
        f"{pieces_df.schema.toDDL()}, sequence_id bigint, offset bigint",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``length`` and the layout of its ``pieces``."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "length",
            "transform(parts, part -> struct(part.offset, part.doc_id, part.piece)) AS pieces",
        )
    )


def _estimate_num_shards(docs: DataFrame, open_bins: int) -> int:
    num_docs, text_bytes = (
        select_texts(docs).agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    )
    docs_per_shard = WAVES_PER_SHARD * _WAVE_DOCUMENTS_PER_BIN * open_bins
    return 1 + max(num_docs // docs_per_shard, (text_bytes or 0) // SHARD_TEXT_BYTES)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
