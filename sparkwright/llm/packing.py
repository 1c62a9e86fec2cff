"""Packing documents into training sequences by conflict-constrained best fit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "doc_id bigint, piece int, bin bigint, start bigint, length bigint"


class Bins:
    """Open bins ordered by free space; each carries a bitmap of the sources and clusters it holds."""

    def __init__(self, capacity: int, most: int, keys: int):
        self.capacity, self.open, self.count = capacity, 0, 0
        self.free, self.order = np.zeros(most + 1, np.int64), np.zeros(most + 1, np.int64)
        self.held = np.zeros((keys // 64 + 1, most + 1), np.uint64)

    def place(self, length: int, keys: list[int]) -> tuple[int, int]:
        """Bin and offset of a piece: the fullest bin with room that holds none of its keys."""
        at = first = int(np.searchsorted(self.free[: self.open], length))
        step = 8
        while at < self.open:  # successors in growing strides
            some = self.order[at : min(at + step, self.open)]
            clash = np.zeros(len(some), np.uint64)
            for key in keys:
                clash |= self.held[key >> 6, some] >> np.uint64(key & 63) & np.uint64(1)
            if not clash.all():
                at += int(clash.argmin())
                break
            at, step = at + len(some), 2 * step
        if at < self.open:
            number, free = int(self.order[at]), int(self.free[at])
        else:
            number, free = self.count, self.capacity
            self.count, self.open = self.count + 1, self.open + 1
        for key in keys:
            self.held[key >> 6, number] |= np.uint64(1) << np.uint64(key & 63)
        left = free - length
        to = int(np.searchsorted(self.free[: min(at, self.open - 1)], left))
        for values, value in ((self.free, left), (self.order, number)):
            values[to + 1 : at + 1] = values[to:at].copy()
            values[to] = value
        return number, self.capacity - free


def _numbers(column: pa.ChunkedArray, first: int, least: int) -> np.ndarray:
    """A small number for each value that occurs ``least`` times, -1 for others and nulls."""
    codes = column.combine_chunks().dictionary_encode()
    codes = (codes if isinstance(codes, pa.Array) else codes.combine_chunks()).indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    common = np.bincount(codes[codes >= 0], minlength=1) >= least
    return np.where((codes >= 0) & common[codes], first + (np.cumsum(common) - 1)[codes], -1)


def pack_shard(rows: pa.Table, capacity: int) -> pa.Table:
    """Best fit of one shard's documents, the longest first."""
    rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending")])
    lengths, shard = rows["length"].to_numpy(), rows["shard"][0].as_py()
    sources = _numbers(rows["source"], 0, 1)
    clusters = _numbers(rows["cluster"], int(sources.max()) + 1, 2)
    full, rest = lengths // capacity, lengths % capacity
    bins = Bins(capacity, len(lengths), int(max(sources.max(), clusters.max())) + 1)
    out = []
    for k in np.argsort(-rest, kind="stable"):
        if rest[k] or not full[k]:
            number, start = bins.place(int(rest[k]), [x for x in (int(sources[k]), int(clusters[k])) if x >= 0])
            out.append((k, full[k], number, start, rest[k]))
    whole = np.repeat(np.arange(len(full)), full)
    piece = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
    own = np.stack([whole, piece, bins.count + np.arange(len(whole)), np.zeros_like(whole), np.full_like(whole, capacity)], axis=1)
    k, piece, number, start, length = np.concatenate([np.array(out, np.int64).reshape(-1, 5), own]).T
    return pa.table({"doc_id": rows["doc_id"].take(pa.array(k)), "piece": pa.array(piece, pa.int32()), "bin": (shard << 32) + number, "start": start, "length": length})


def pack_documents(docs: DataFrame, capacity: int, shard_rows: int = 20_000) -> DataFrame:
    """Place every document in a bin of ``capacity``: ``doc_id, piece, bin, start, length``.

    ``docs`` has ``doc_id``, ``length``, ``source`` and ``cluster``. No bin holds two documents of
    one source or of one cluster of duplicates; a null source or cluster clashes with nothing. A
    document longer than a bin fills bins of its own, and only its last piece is packed with
    others. A null or negative length counts as 0. Repeated rows are placed one by one.

    Documents are dealt by a hash of their id to shards of about ``shard_rows``, each packed by one
    task. That costs part of one bin in thousands, and no source or cluster gathers in a task.
    """
    shards = docs.count() // shard_rows + 1
    placed = docs.select(
        F.pmod(F.xxhash64("doc_id", "length"), F.lit(shards)).alias("shard"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("bigint").alias("length"), F.col("source").cast("string").alias("source"), F.col("cluster").cast("string").alias("cluster"),
    )
    return placed.groupBy("shard").applyInArrow(lambda rows: pack_shard(rows, capacity), RESULT)
