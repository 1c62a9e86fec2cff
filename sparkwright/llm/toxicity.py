"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate and an L1 penalty keeps most weights at zero, so the
model is a short list of (feature, weight) that is small to broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import FOLDED_VALUES, U64, WORD_BYTES, mixed, prefix_sums, runs, slices, stretch_hashes
from sparkwright.llm.tables import add_columns, text_sample

BITS = 22
#: Distance from the first to the second word of each pair: neighbours, then skip-grams.
PAIRS = (1, 2, 3)


class Weights(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    bias: float


def features(texts: pa.Array):
    """For slices of the rows: first row, number of rows, and row and feature of every gram."""
    for part in slices(texts):
        words = runs(part, WORD_BYTES)
        hashes = stretch_hashes(prefix_sums(part.data, FOLDED_VALUES), words.starts, words.ends)
        rows, grams = [words.rows], [hashes]
        for gap in PAIRS:
            alike = words.rows[gap:] == words.rows[:-gap]
            rows.append(words.rows[gap:][alike])
            grams.append(mixed(hashes[:-gap] * U64(2 * gap + 1) + hashes[gap:])[alike])
        yield part.first_row, len(part.bounds) - 1, np.concatenate(rows), (np.concatenate(grams) >> U64(64 - BITS)).astype(np.int64)


def _fit(texts: pa.Array, labels: np.ndarray, alpha: float, l1: float, l2: float, epochs: int) -> Weights:
    examples = []
    for first, count, rows, grams in features(texts):
        key = np.unique(rows << BITS | grams)
        bounds = np.searchsorted(key, np.arange(count + 1) << BITS)
        examples += [((key[a:b] & ((1 << BITS) - 1)).astype(np.int32), labels[first + k]) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, order = 0.0, np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at, label = examples[k]
            total, squares = z[at], np.sqrt(n[at])
            weight = np.where(np.abs(total) > l1, (np.sign(total) * l1 - total) / (squares / alpha + l2), 0.0)
            error = 1 / (1 + np.exp(-np.clip(weight.sum() + bias, -30, 30))) - label
            n[at] += error * error
            z[at] = total + error - (np.sqrt(n[at]) - squares) / alpha * weight
            bias -= 0.02 * error
    kept = np.flatnonzero(np.abs(z) > l1)
    return Weights(kept, (np.sign(z[kept]) * l1 - z[kept]) / (np.sqrt(n[kept]) / alpha + l2), float(bias))


def learn_toxicity(labelled: DataFrame, max_rows: int = 10_000, alpha: float = 1.0, l1: float = 4.0, l2: float = 0.1, epochs: int = 3) -> Weights:
    """Weights learnt from ``text`` and ``toxic`` (0 or 1) of at most ``max_rows`` labelled rows.

    Copies count once. Above that number an even sample by a hash of the text is used. One task reads the sample in
    sequence, as the method asks; only the few nonzero weights reach the driver. Rows with a null
    text or label are left out. Without rows, the model gives every text a score of 0.5.
    """
    usable = labelled.where("text is not null and toxic is not null").withColumn("toxic", F.col("toxic").cast("double"))
    sample = text_sample(usable, "toxic", max_rows)

    def run(batches):
        rows = [x for x in batches if x.num_rows]
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks()
            model = _fit(pa.concat_arrays(table["text"].chunks), table["toxic"].to_numpy(), alpha, l1, l2, epochs)
            yield pa.record_batch({"feature": np.append(model.features, -1), "weight": np.append(model.values, model.bias)})

    found = {r.feature: r.weight for r in sample.mapInArrow(run, "feature bigint, weight double").collect()}
    bias = found.pop(-1, 0.0)
    order = sorted(found)
    return Weights(np.array(order, np.int64), np.array([found[k] for k in order]), bias)


def score_toxicity(docs: DataFrame, model: Weights, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score``, the probability that the text is toxic.

    A null or empty text, or one without words, gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        weights, out = np.zeros(1 << BITS), [np.zeros(0)]
        weights[shared.value.features] = shared.value.values
        for _, count, rows, grams in features(texts):
            told = weights[grams] != 0
            key = np.unique(rows[told] << BITS | grams[told])
            total = np.bincount(key >> BITS, weights[key & ((1 << BITS) - 1)], count) + shared.value.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return [pa.array(np.concatenate(out))]

    return add_columns(docs, "text", score, "score double", keep)
