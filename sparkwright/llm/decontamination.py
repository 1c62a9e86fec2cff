"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

Patterns are the 13-word windows of the benchmark items. The search looks at the two words (the
block) that end a possible occurrence: the shift table says how many positions can be skipped, a
block that ends some pattern selects the patterns of its hash bucket, and comparing all words
confirms them. Many stretches of text are searched at once, one step of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import FOLDED_VALUES, U64, WORD_BYTES, mixed, prefix_sums, runs, slices, stretch_hashes
from sparkwright.llm.tables import add_columns, written

WINDOW = 13
LANE = 256
TABLE_BITS = 18
RESULT = "n_words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<string>"


class Patterns:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.length = words.shape[1]
        blocks = _blocks(words, self.length)
        order = np.argsort(blocks[:, -1], kind="stable")
        self.words, self.items, self.suffixes = words[order], items[order], blocks[order, -1]
        self.shifts = np.full(1 << TABLE_BITS, max(1, blocks.shape[1]), np.int32)
        for j in range(blocks.shape[1]):  # from the farthest block to the last, so the least shift stays
            self.shifts[_slot(blocks[:, j])] = blocks.shape[1] - 1 - j

    def search(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and item of every occurrence in an array of words that holds several rows."""
        ends = _blocks(words, self.length)
        offset = len(words) - len(ends)
        shifts = self.shifts[_slot(ends)]
        at = np.arange(self.length - 1 - offset, len(ends), LANE)
        stop, found = np.minimum(at + LANE, len(ends)), []
        while len(at):
            shift = shifts[at]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        end = np.concatenate([np.zeros(0, np.int64), *found])
        low, high = np.searchsorted(self.suffixes, ends[end]), np.searchsorted(self.suffixes, ends[end], "right")
        counts = high - low
        pattern = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        start = np.repeat(end + offset - self.length + 1, counts)
        alike = rows[start] == rows[start + self.length - 1]
        for j in range(self.length):
            start, pattern = start[alike], pattern[alike]
            alike = words[start + j] == self.words[pattern, j]
        return start[alike], self.items[pattern[alike]]


def _blocks(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every two neighbouring words; the single words for patterns of one word."""
    return words if length == 1 else mixed(words[..., :-1] * U64(3) + words[..., 1:])


def _slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks >> U64(64 - TABLE_BITS)).astype(np.int64)


def _words(part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = runs(part, WORD_BYTES)
    return stretch_hashes(prefix_sums(part.data, FOLDED_VALUES), found.starts, found.ends), found.rows, found.firsts


def compiled(items: pa.Table) -> tuple[list[str], list[Patterns]]:
    """Item ids and the patterns of a table (item_id, text), grouped by length."""
    names, windows = items["item_id"].to_pylist(), {}
    for part in slices(items["text"].combine_chunks()):
        words, _, firsts = _words(part)
        for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            size = min(WINDOW, b - a)
            if size:
                own = np.lib.stride_tricks.sliding_window_view(words[a:b], size)
                windows.setdefault(size, []).append((own, np.full(len(own), part.first_row + k)))
    return names, [Patterns(np.concatenate([w for w, _ in x]), np.concatenate([i for _, i in x])) for x in windows.values()]


def _finder(shared):
    def run(texts: pa.Array) -> list[pa.Array]:
        names, groups = shared.value
        columns: list[list] = [[], [], []]
        for part in slices(texts):
            words, rows, firsts = _words(part)
            depth, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros(0, np.int64)]
            for group in groups:
                start, item = group.search(words, rows) if len(words) >= group.length else (np.zeros(0, np.int64),) * 2
                depth += np.bincount(start, minlength=len(words) + 1) - np.bincount(start + group.length, minlength=len(words) + 1)
                pairs.append(rows[start] * len(names) + item)
            hit = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
            begins, ends = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
            edges = firsts[(firsts > 0) & (firsts < len(words))]
            begins[edges], ends[edges - 1] = hit[1:-1][edges], hit[1:-1][edges - 1]
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            bounds = np.searchsorted(begins, firsts)
            base = np.repeat(firsts[:-1], np.diff(bounds))
            spans = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], ["start", "stop"])
            pairs = np.unique(np.concatenate(pairs))
            item_bounds = np.searchsorted(pairs, np.arange(len(firsts)) * len(names))
            columns[0].append(pa.array(np.diff(firsts)))
            columns[1].append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans))
            columns[2].append(pa.ListArray.from_arrays(pa.array(item_bounds, pa.int32()), pa.array([names[i] for i in pairs % max(len(names), 1)], pa.string())))
        empty = [pa.array([], pa.int64()), pa.array([], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array([], pa.list_(pa.string()))]
        return [pa.concat_arrays(x) if x else e for x, e in zip(columns, empty, strict=True)]

    return run


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The benchmark (item_id, text) in tables of about ``block_bytes``, one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").toLocalIterator():
        ids, texts, size = [*ids, row[0]], [*texts, row[1]], size + len(row[1])
        if size >= block_bytes:
            yield pa.table({"item_id": pa.array(ids, pa.string()), "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
    yield pa.table({"item_id": pa.array(ids, pa.string()), "text": pa.array(texts, pa.string())})


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, block_bytes: int = 4 << 20) -> DataFrame:
    """Where benchmark items occur in the ``text`` of each row of ``docs``.

    Words are runs of digits, letters (A-Z read as a-z) and characters outside ASCII. An item
    occurs where 13 of its consecutive words do, or all of them if it has fewer. The result is
    ``docs`` (or its columns ``keep``) with ``n_words``, the merged ``spans`` of words inside
    occurrences, and the distinct ``items``, as text and sorted. Null and empty texts have no
    words. Items without id, text or words are left out.

    The benchmark is sent to the executors in blocks of ``block_bytes``; a larger one takes a pass
    over the documents for each block, with the hits so far kept beside the text.
    """
    spark, blocks = docs.sparkSession, benchmark_blocks(benchmark, block_bytes)
    keep = docs.columns if keep is None else keep
    keep = [c for c in keep if c not in ("n_words", "spans", "items")]
    rows, block, merged = docs, next(blocks), False
    while block is not None:
        following = next(blocks, None)
        carried = keep if following is None else [*dict.fromkeys([*keep, "text"])]
        found = add_columns(rows, "text", _finder(spark.sparkContext.broadcast(compiled(block))), RESULT, [*carried, *(["__spans", "__items"] if merged else [])])
        if merged:
            found = found.withColumn("spans", _merged(F.concat("spans", "__spans"))).withColumn("items", F.concat("items", "__items"))
        if following is not None:
            rows, merged = written(found.select(*carried, F.col("spans").alias("__spans"), F.col("items").alias("__items")), "hits"), True
        block = following
    return found.select(*keep, "n_words", "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def _merged(spans):
    """Overlapping and touching spans joined, in order."""
    fresh = lambda x: F.struct(x.start.alias("start"), x.stop.alias("stop"))
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, x: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last(done).start.alias("start"), F.greatest(last(done).stop, x.stop).alias("stop"))))
    step = lambda done, x: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).stop >= x.start), joined(done, x)).otherwise(F.concat(done, F.array(fresh(x))))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), step)
