"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own measures and those of its neighbours, with a
weight for each transition. Forward-backward gives each line's probability of being good; their
mean, weighted by line length, is the document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import BYTE_VALUES, INK_BYTES, byte_class, prefix_sums, runs, slices, stretch_hashes
from sparkwright.llm.tables import add_columns, text_sample

UPPER = byte_class(lambda b: 0x41 <= b <= 0x5A)
LETTER = byte_class(lambda b: 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)
DIGIT = byte_class(lambda b: 0x30 <= b <= 0x39)
NOT_NEWLINE = byte_class(lambda b: b != 0x0A)


class Field(NamedTuple):
    """Scores of (good - bad): weights of the standardised features, and of transitions."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


class Lines(NamedTuple):
    """Features of every line that has a word, line lengths, and the bounds of the rows."""

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def lines_of(part) -> Lines:
    """Measures of each line and of the lines before and after it in the same text."""
    data = part.data
    lines = runs(part, NOT_NEWLINE)
    counted = lambda table: np.concatenate([[0], np.cumsum(table[data])])
    ink = counted(INK_BYTES)
    worded = ink[lines.ends] > ink[lines.starts]
    starts, ends, rows = lines.starts[worded], lines.ends[worded], lines.rows[worded]
    within = lambda sums: (sums[ends] - sums[starts]).astype(float)
    size, letters, upper = within(ink), within(counted(LETTER)), within(counted(UPPER))
    words = runs(part, INK_BYTES)
    sums = prefix_sums(data, BYTE_VALUES)
    hashes = stretch_hashes(sums, words.starts, words.ends)
    line = np.searchsorted(starts, words.starts, "right") - 1
    n_words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    key = hashes ^ (line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.bincount(line[np.unique(key, return_index=True)[1]], minlength=len(starts))
    keys = stretch_hashes(sums, starts, ends) ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = np.ones(len(starts))
    again[np.unique(keys, return_index=True)[1]] = 0
    own = np.stack([
        np.log(size), letters / size, upper / size, within(counted(DIGIT)) / size, (size - letters) / n_words,
        np.log(size / n_words), 1 - distinct / n_words, again,
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (np.diff(rows) == 0)[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    edge = np.ones((len(rows), 2))
    edge[1:, :1], edge[:-1, 1:] = ~same, ~same
    return Lines(np.concatenate([own, before, after, edge], axis=1), size, np.searchsorted(rows, np.arange(len(part.bounds))))


def _forward(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Log forward sums (lines x 2) of all rows side by side: one step per line number."""
    out, counts = scores.copy(), np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, longest = bounds[:-1][order], np.sort(counts)[::-1]
    for t in range(1, int(longest[0]) if len(longest) else 0):
        at = starts[: np.searchsorted(-longest, -t, "left")] + t
        both = out[at - 1][:, :, None] + transitions
        out[at] += np.logaddexp(both[:, 0], both[:, 1])
    return out


def marginals(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of (bad, good) per line, and of each transition into every line but the first."""
    forward = _forward(scores, bounds, transitions)
    turned = (bounds[-1] - bounds)[::-1]
    backward = _forward(scores[::-1], turned, transitions.T)[::-1]
    both = forward + backward - scores
    total = np.logaddexp(both[:, 0], both[:, 1])
    later = np.setdiff1d(np.arange(len(scores)), bounds[:-1])
    steps = forward[later - 1][:, :, None] + transitions + backward[later][:, None, :] - total[later, None, None]
    return np.exp(both - total[:, None]), np.exp(steps)


def fit_field(lines: list[Lines], labels: np.ndarray, steps: int = 300, rate: float = 0.1, l2: float = 3e-4) -> Field:
    """Maximum likelihood by gradient steps (Adam); every line takes the label of its text."""
    features = np.concatenate([x.features for x in lines])
    offsets = np.cumsum([0, *(len(x.sizes) for x in lines)])
    bounds = np.concatenate([[0], *(x.bounds[1:] + o for x, o in zip(lines, offsets, strict=False))])
    mean, scale = features.mean(0), features.std(0) + 1e-6
    features = np.concatenate([(features - mean) / scale, np.ones((len(features), 1))], axis=1)
    label = np.repeat(labels.astype(np.int64), np.diff(bounds))
    later = np.setdiff1d(np.arange(len(label)), bounds[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[later - 1], label[later]), 1)
    size, values = features.shape[1], np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros(len(label)), features @ values[:size]], axis=1)
        line, move = marginals(scores, bounds, values[size:].reshape(2, 2))
        gradient = np.concatenate([features.T @ (line[:, 1] - label), (move.sum(0) - seen).ravel()]) / len(label) + l2 * values
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Field(mean, scale, values[:size], values[size:].reshape(2, 2))


def learn_line_quality(labelled: DataFrame, max_rows: int = 4_000) -> Field | None:
    """A field learnt from ``text`` and ``quality`` (1 good, 0 bad) of at most ``max_rows`` rows.

    Copies count once. Above that number an even sample by a hash of the text is used, read by one
    task. Null labels and texts without words are left out; without any usable row the result is None.
    """
    usable = labelled.where("text is not null and quality is not null and length(trim(text)) > 0")
    sample = text_sample(usable.withColumn("quality", F.col("quality").cast("int")), "quality", max_rows)

    def run(batches):
        lines, labels = [], []
        for batch in batches:
            for part in slices(batch["text"]):
                lines.append(lines_of(part))
                labels.append(batch["quality"].to_numpy(zero_copy_only=False)[part.first_row : part.first_row + len(part.bounds) - 1])
        if sum(len(x.sizes) for x in lines):
            field = fit_field(lines, np.concatenate(labels))
            yield pa.record_batch({"values": pa.array([x.ravel().tolist() for x in field], pa.list_(pa.float64())), "part": pa.array(range(4), pa.int32())})

    found = {r.part: np.array(r["values"]) for r in sample.mapInArrow(run, "values array<double>, part int").collect()}
    return Field(found[0], found[1], found[2], found[3].reshape(2, 2)) if found else None


def score_line_quality(docs: DataFrame, field: Field | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score``, from 0 (bad) to 1 (good).

    A null text or one without words has no good line and scores 0. Without a field, all other
    texts score 0.5.
    """

    def score(texts: pa.Array) -> list[pa.Array]:
        out = [np.zeros(0)]
        for part in slices(texts):
            lines = lines_of(part)
            good = np.full(len(lines.sizes), 0.5)
            if field is not None and len(good):
                logits = (lines.features - field.mean) / field.scale @ field.weights[:-1] + field.weights[-1]
                good = marginals(np.stack([np.zeros(len(logits)), logits], axis=1), lines.bounds, field.transitions)[0][:, 1]
            row = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
            weight = np.bincount(row, lines.sizes, len(lines.bounds) - 1)
            out.append(np.clip(np.bincount(row, good * lines.sizes, len(weight)) / np.maximum(weight, 1), 0, 1))
        return [pa.array(np.concatenate(out))]

    return add_columns(docs, "text", score, "score double", keep)
