"""Drawing documents that resemble a target collection, by importance resampling.

Hashed runs of one to three words are counted in the documents and in the target. The logarithm of
how much likelier a bucket is in the target is its gain, and a document's weight is the sum of its
features' gains. Adding random Gumbel noise to the weights and taking the highest sums draws without
replacement, in proportion to the likelihood ratio. The highest are found by a distributed
quickselect: random keys cut the rows in three-way counted parts until one is the k-th key.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import LOWER_ASCII, WORD_BYTES, Slice, runs, slices
from sparkwright.llm.tables import add_columns, written
from sparkwright.operators.ranking import ranked
from sparkwright.session import run_path

BUCKETS = 10_000
LONGEST_RUN = 3
#: Random keys that one pass of the selection counts.
PIVOTS = 15
#: Words longer than this get their checksum one by one.
STEPS = 64


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """The byte table of CRC-32, and what n zero bytes (n < STEPS) make of each byte of a checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    passed = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(STEPS - 1):
        passed.append(table[passed[-1] & 255] ^ passed[-1] >> 8)
    return table, np.stack(passed)


def _followed(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Checksums moved past ``n`` more bytes; xor with the checksum of those bytes joins the two."""
    zeros = _crc_tables()[1]
    while (far := n >= STEPS).any():
        crc = np.where(far, _followed(crc, np.where(far, STEPS - 1, 0)), crc)
        n = np.where(far, n - (STEPS - 1), n)
    return zeros[n, 0, crc & 255] ^ zeros[n, 1, crc >> 8 & 255] ^ zeros[n, 2, crc >> 16 & 255] ^ zeros[n, 3, crc >> 24]


def _word_crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    table, crc, at = _crc_tables()[0], np.full(len(starts), 0xFFFFFFFF, np.uint32), np.flatnonzero(sizes < STEPS)
    for j in range(STEPS):
        at = at[sizes[at] > j]
        crc[at] = table[(crc[at] ^ data[starts[at] + j]) & 255] ^ crc[at] >> 8
    crc ^= np.uint32(0xFFFFFFFF)
    for k in np.flatnonzero(sizes >= STEPS):
        crc[k] = zlib.crc32(data[starts[k] : starts[k] + sizes[k]].tobytes())
    return crc


def features(part: Slice, buckets: int = BUCKETS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each row; bucket and row of every word, pair and triple of consecutive words.

    Words are runs of ASCII letters, digits and characters outside ASCII, A-Z read as a-z. The bucket
    is the CRC-32 of the words joined by single blanks, modulo ``buckets``.
    """
    found, data = runs(part, WORD_BYTES), LOWER_ASCII.astype(np.uint8)[part.data]
    sizes = found.ends - found.starts
    crc = _word_crcs(data, found.starts, sizes)
    after_blank = _followed(np.full(len(crc), zlib.crc32(b" "), np.uint32), sizes) ^ crc
    out, run = [], crc
    for k in range(LONGEST_RUN):
        if k:
            run = _followed(run[:-1], sizes[k:] + 1) ^ after_blank[k:]
        inside = found.rows[: len(run)] == found.rows[k:]
        out.append(((run % buckets).astype(np.int64)[inside], found.rows[: len(run)][inside]))
        if not len(run):
            break
    return np.diff(found.firsts), out


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows' ``text`` fall in each bucket; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for bucket, _ in features(part, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    counted = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row per bucket
        out[row.bucket] = row.n
    return out


def learn_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The gain of each bucket in thousandths: the log of its smoothed share in ``target`` over that in ``docs``."""
    own, wanted = (feature_counts(x, buckets).astype(float) for x in (docs, target))
    scale, wanted_scale = own.sum() + buckets, wanted.sum() + buckets
    ratios = (wanted + 1) * scale / ((own + 1) * wanted_scale)
    return np.array([math.floor(1000 * math.log(x)) for x in ratios.tolist()], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains.

    A null text or one without words has weight 0. Input columns with these names are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        out = [np.zeros((3, 0), np.int64)]
        for part in slices(texts):
            words, found = features(part, len(gains))
            weight = sum(np.bincount(row, gains[bucket], len(words)) for bucket, row in found)
            out.append(np.stack([words, sum(np.bincount(row, minlength=len(words)) for _, row in found), weight]).astype(np.int64))
        return [pa.array(x) for x in np.concatenate(out, axis=1)]

    return add_columns(docs, "text", compute, "n_words bigint, n_features bigint, weight bigint", keep)


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of the seed and the document's id, the same in every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even))).cast("bigint")


def kth_key(rows: DataFrame, keys: Sequence[str], k: int) -> tuple:
    """The k-th smallest (from 1) of the integer keys in the columns ``keys``, compared in that order; nulls first.

    Every pass draws a few random keys from those still possible and counts, in one aggregate, how
    many rows lie below and at each. The next pass looks only between two of them.
    """
    key, types = F.struct(*keys), dict(rows.dtypes)
    literal = lambda x: F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(keys, x, strict=True)])
    rest = rows.select(*keys)
    for turn in itertools.count():
        drawn = {tuple(x) for x in rest.orderBy(F.xxhash64(*keys, F.lit(turn))).limit(PIVOTS).collect()}
        pivots = sorted(drawn, key=lambda x: [(v is not None, v) for v in x])
        counts = rest.agg(*[F.count_if(test) for p in pivots for test in (key < literal(p), key <= literal(p))]).first()
        passed = 0
        for p, below, within in zip(pivots, counts[::2], counts[1::2], strict=True):
            if below < k <= within:
                return p
            if k <= below:
                rest = rest.where(key < literal(p))
                break
            lower, passed = p, within
        if passed:
            rest, k = rest.where(key > literal(lower)), k - passed


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down: those of
    highest score, which is the weight plus noise. Ties go to the smaller ``doc_id`` (null first); of
    rows that agree in both, any may be drawn. ``rank`` counts the drawn ones from 1 by falling score and
    is null for the others. An empty table gives an empty one; without ``target`` texts, rare features gain.
    """
    weighed = weigh(docs, learn_gains(docs, target), ["doc_id"])
    scored = weighed.withColumn("score", F.col("weight") + noise("doc_id", seed)).withColumn("__fall", -F.col("score"))
    scored = written(scored, "scores")
    long_enough = scored.where(F.col("n_words") >= least_words)
    k = percent * long_enough.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last = kth_key(long_enough, ["__fall", "doc_id"], k)
    is_drawn = (F.col("n_words") >= least_words) & (F.struct("__fall", "doc_id") <= F.struct(F.lit(last[0]).alias("__fall"), F.lit(last[1]).cast(dict(scored.dtypes)["doc_id"]).alias("doc_id")))
    drawn = ranked(scored.where(is_drawn).select(*columns), [F.desc("score"), F.asc("doc_id")], run_path(docs.sparkSession, "llm", "drawn"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return drawn.unionByName(scored.where(~is_drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))
