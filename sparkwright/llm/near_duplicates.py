"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is the weighted set of its five-word shingles. Hashed darts fall on the region of
every shingle (its width is the weight) over time; each dart carries one of the signature's
coordinates, and the earliest dart of a coordinate is its value. Two documents agree on a
coordinate with a probability equal to their weighted Jaccard similarity. Documents that agree on
a whole band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import FOLDED_VALUES, U64, WORD_BYTES, column_bytes, mixed, powers, prefix_sums, runs, slices, stretch_hashes, window_hashes
from sparkwright.llm.components import components
from sparkwright.llm.tables import add_columns, written

SHINGLE = 5
BANDS, BAND_ROWS = 20, 4
#: Texts, and bytes of their shingles, that a task compares at once, and the columns of one matrix product.
BLOCK_TEXTS, BLOCK_BYTES, BLOCK_COLUMNS = 256, 8 << 20, 4096
UNSEEN = np.iinfo(np.uint64).max


def dart_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Signatures (rows x size) of weighted sets given as (row, element hash, weight) triples.

    Darts fall on every unit of weight at rate 1. An element listed twice in a row throws the same
    darts and so counts once. Rows without weight keep ``UNSEEN`` everywhere.
    """
    cells = np.maximum(np.ceil(weight), 0).astype(np.int64)
    cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    row, height = np.repeat(row, cells), np.repeat(weight, cells) - cell
    element = np.repeat(element, cells) + cell.astype(np.uint64) * U64(0xD6E8FEB86659FD93)
    total = np.bincount(row, np.minimum(height, 1), rows)
    limit = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    signature = np.full(rows * size, UNSEEN)
    pending = total > 0
    while pending.any():
        at = np.flatnonzero(pending[row])
        time, dart = np.zeros(len(at)), U64(0)
        while len(at):  # the next darts of every cell: single ones of many cells, many of the last few
            steps = dart + np.arange(1, 1 + min(64, max(1, (1 << 16) // len(at))), dtype=np.uint64)
            h = mixed(element[at][:, None] + steps * U64(0xA0761D6478BD642F))
            times = -np.log1p(-((h >> U64(11)).astype(np.float64) * 2.0**-53))
            times[:, 0] += time
            times = np.cumsum(times, axis=1)
            early = times < limit[row[at]][:, None]
            cell, h = at[np.nonzero(early)[0]], mixed(h[early] ^ U64(0xE7037ED1A0B428DB))
            value = times[early].astype(np.float32).view(np.uint32).astype(np.uint64) << U64(32) | h & U64(0xFFFFFFFF)
            inside = (h >> U64(40)).astype(np.float64) * 2.0**-24 < height[cell]
            coordinate = ((h >> U64(8)) % U64(size)).astype(np.int64)
            np.minimum.at(signature, (row[cell] * size + coordinate)[inside], value[inside])
            at, time, dart = at[early[:, -1]], times[early[:, -1], -1], steps[-1]
        pending &= (signature.reshape(rows, size) == UNSEEN).any(axis=1)
        limit *= 2
    return signature.reshape(rows, size)


def _describe(texts: pa.Array) -> list[pa.Array]:
    """Per text: a key of its word sequence, its bands, and its sorted distinct shingle hashes."""
    keys, bands, sets, valid = [], [], [], []
    for part in slices(texts):
        words, rows = runs(part, WORD_BYTES), len(part.bounds) - 1
        hashes = stretch_hashes(prefix_sums(part.data, FOLDED_VALUES), words.starts, words.ends)
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(len(hashes)), out=sums[1:])
        keys.append(stretch_hashes(sums, words.firsts[:-1], words.firsts[1:]))
        shingles, row, _ = window_hashes(hashes, words.firsts, SHINGLE)
        signature = dart_minhash(row, shingles, np.ones(len(row)), rows, BANDS * BAND_ROWS)
        band = np.zeros((rows, BANDS), np.uint64)
        for j in range(BAND_ROWS):
            band = mixed(band + (signature[:, j::BAND_ROWS] & U64(0xFFFFFFFF)))
        bands.append(band)
        ends = np.searchsorted(row, np.arange(rows + 1))
        short = (shingles >> U64(32)).astype(np.uint32)
        sets += [np.unique(short[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        valid.append(np.diff(words.firsts) > 0)
    empty = ~np.concatenate([np.zeros(0, bool), *valid])
    keys = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
    bands = np.concatenate([np.zeros((0, BANDS), np.uint64), *bands]).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
    return [pa.array(keys, mask=empty), lists, pa.array(sets, pa.binary())]


def near_duplicates(docs: DataFrame, similarity: float = 0.8, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of the document's class) and the columns ``keep`` for every row.

    Documents are linked when the sets of their five-word shingles (a shorter text is one shingle;
    words are lower-case letters and digits) have a Jaccard similarity of ``similarity`` or more,
    and classes are the connected components. A pair at 0.8 shares a band with probability
    0.99997. Null texts and texts without words are alone in their class.

    Copies are folded into one text first, and buckets that hold the same texts into one bucket. A
    task compares a block of texts at once, so no table of pairs is made. Buckets larger than a block
    are dealt into random blocks, which links nearly all that belongs together. The texts that are then
    still outside their bucket's largest class are compared with the whole bucket, so no link is lost.
    """
    described = written(add_columns(docs, "text", _describe, "text_key bigint, bands array<bigint>, shingles binary", ["doc_id", *keep]), "shingles")
    buckets = written(_buckets(described), "buckets")
    of_text = buckets.groupBy("text_key").agg(F.collect_list(F.struct("bucket", "blocks")).alias("buckets"))
    sets = written(described.select("text_key", "shingles").dropDuplicates(["text_key"]).join(of_text, "text_key"), "sets")

    classes = components(written(_linked(_random_blocks(sets), similarity), "links"))
    of_large = sets.where(F.exists("buckets", lambda b: b.blocks > 1)).select("text_key", "shingles")
    rest = written(_linked(_outsiders_with_all(buckets, classes).join(of_large, "text_key"), similarity), "links")
    classes = components(rest.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    labelled = described.select("doc_id", "text_key", *keep).join(classes, F.col("text_key") == F.col("node"), "left")
    labelled = labelled.select("doc_id", "text_key", *keep, F.coalesce("component", "text_key").alias("class"))
    smallest = labelled.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "class", "left").select("doc_id", F.coalesce("smallest", "doc_id").alias("class_id"), "text_key", *keep)


def _blocks(n: Column, size: Column) -> Column:
    """How many blocks ``n`` texts with ``size`` bytes of shingles need."""
    return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES), F.lit(1)).cast("int")


def _dealt(blocks: str, *salt: str | Column) -> Column:
    return F.pmod(F.xxhash64("text_key", "bucket", *salt), F.col(blocks)).cast("int")


def _buckets(described: DataFrame) -> DataFrame:
    """``bucket``, its number of ``blocks``, and ``text_key`` and ``size`` of each of its two or more texts."""
    texts = described.where("text_key is not null").groupBy("text_key").agg(F.first("bands").alias("bands"), F.max(F.octet_length("shingles")).alias("size"))
    banded = texts.select("text_key", "size", F.posexplode("bands").alias("band", "value"))
    members = F.sum(F.xxhash64("text_key").cast("decimal(38,0)")).alias("members")
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), members).where("n > 1")
    one = shared.groupBy("members", "n").agg(F.min(F.struct("band", "value", "bytes")).alias("one"))
    one = one.select("one.band", "one.value", _blocks(F.col("n"), F.col("one.bytes")).alias("blocks"))
    return banded.join(one, ["band", "value"]).select(F.xxhash64("band", "value").alias("bucket"), "blocks", "text_key", "size")


def _random_blocks(sets: DataFrame) -> DataFrame:
    """Every text in a block of each of its buckets; where there are several blocks, dealt twice."""
    placed = sets.select("text_key", "shingles", F.inline("buckets"))
    turns = F.explode(F.sequence(F.lit(0), F.when(F.col("blocks") > 1, 1).otherwise(0))).alias("turn")
    return placed.select("*", turns).withColumn("block", F.col("turn") * F.col("blocks") + _dealt("blocks", "turn"))


def _outsiders_with_all(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Blocks in which every text outside its bucket's largest class meets every text of the bucket."""
    several = buckets.where("blocks > 1").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    several = several.withColumn("class", F.coalesce("component", "text_key")).drop("component")
    counts = several.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    largest = F.max(F.struct("n", "class", "bytes"))
    per = counts.groupBy("bucket").agg(largest.alias("main"), (F.sum("n") - largest["n"]).alias("n"), (F.sum("bytes") - largest["bytes"]).alias("bytes")).where("n > 0")
    per = per.select("bucket", F.col("main.class").alias("main"), _blocks(F.col("n"), F.col("bytes")).alias("groups"))
    placed = several.join(per, "bucket")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = placed.withColumn("group", each("groups")).withColumn("block", _dealt("blocks"))
    outside = placed.where("class <> main").withColumn("block", each("blocks")).withColumn("group", _dealt("groups"))
    return members.unionByName(outside).select("bucket", (F.col("group") * F.col("blocks") + F.col("block")).alias("block"), "text_key")


def _linked(placed: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the texts of each block as their similar pairs do, one per text at most."""

    def run(batches):
        rest = None
        for batch in (x for x in batches if len(x)):
            rows = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            bucket, block = (rows.column(i).to_numpy() for i in (0, 1))
            edges = [0, *(np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1).tolist()]
            found = [linked_texts(rows[x:y], similarity) for x, y in zip(edges[:-1], edges[1:], strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])
            rest = rows[edges[-1] :]
        if rest is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in linked_texts(rest, similarity)], ["a", "b"])

    together = placed.select("bucket", "block", "text_key", "shingles")
    together = together.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    return together.mapInArrow(run, "a bigint, b bigint")


def linked_texts(block: pa.RecordBatch, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text of a block with the first text it is connected to, unless that is itself."""
    keys = block.column("text_key").to_numpy()
    data, bounds = column_bytes(block.column("shingles"))
    sizes, elements = np.diff(bounds) // 4, np.frombuffer(data.tobytes(), np.uint32)
    order = np.argsort(elements, kind="stable")
    owner, elements = np.repeat(np.arange(len(keys)), sizes)[order], elements[order]
    column = np.concatenate([np.zeros(min(1, len(elements)), np.int64), np.cumsum(elements[1:] != elements[:-1])])
    several = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    owner, column = owner[several], column[several]
    column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
    shared = np.zeros((len(keys), len(keys)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [first, first + BLOCK_COLUMNS])
        holds = np.zeros((len(keys), int(column[b - 1]) - first + 1), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        shared += holds @ holds.T
    close = shared >= similarity * (sizes[:, None] + sizes - shared.astype(np.float64)) - 1e-9
    np.fill_diagonal(close, True)
    least, before = np.arange(len(keys)), None
    while before is None or (least != before).any():
        before, least = least, np.where(close, least, len(keys)).min(axis=1)
    apart = keys != keys[least]
    return keys[apart], keys[least][apart]
