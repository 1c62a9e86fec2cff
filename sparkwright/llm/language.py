"""Language identification by string kernels.

The blended spectrum kernel counts the byte n-grams (two and three bytes, A-Z read as a-z) that
two texts both contain, scaled by how many each contains. A few labelled texts are landmarks
(Nyström); kernel ridge regression on them gives one scorer per language. Batches of texts are
scored by two matrix products: with the landmarks' n-grams, then with the scorers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import LOWER_ASCII, Slice, slices
from sparkwright.llm.tables import add_columns

DIMENSIONS = 1 << 14
UNKNOWN = "und"
#: Texts whose n-grams are held at once.
TEXTS = 128
FOLDED = LOWER_ASCII.astype(np.uint32)


class Languages(NamedTuple):
    """Language names, the landmarks' n-grams (dimensions x landmarks) and the scorers."""

    names: list[str]
    landmarks: np.ndarray
    scorers: np.ndarray


def pieces(texts: pa.Array) -> Iterator[Slice]:
    """Slices of at most ``TEXTS`` rows: a megabyte of tiny texts has very many."""
    for part in slices(texts):
        for first in range(0, len(part.bounds) - 1, TEXTS):
            bounds = part.bounds[first : first + TEXTS + 1]
            yield Slice(part.first_row + first, part.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def spectrum(part: Slice) -> np.ndarray:
    """Which hashed n-grams each row contains, scaled to unit length (rows x dimensions)."""
    rows, data = len(part.bounds) - 1, FOLDED[part.data]
    seen = np.zeros(rows * DIMENSIONS, bool)
    base = np.repeat(np.arange(rows) * DIMENSIONS, np.diff(part.bounds))
    code = data
    for n in (2, 3):
        code = code[:-1] * np.uint32(257) + data[n - 1 :]
        inside = base[: len(code)] == base[n - 1 :]
        bucket = (code * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(18)
        seen[base[: len(code)][inside] + bucket[inside]] = True
    grams = seen.reshape(rows, DIMENSIONS).astype(np.float32)
    return grams / np.sqrt(np.maximum(grams.sum(1, keepdims=True), 1))


def fit_languages(texts: pa.Array, labels: list[str], landmarks: int = 128, ridge: float = 0.1) -> Languages:
    names = sorted(set(labels))
    order = np.random.default_rng(3).permutation(len(labels))
    by_language = [[k for k in order if labels[k] == name][: max(1, landmarks // len(names))] for name in names]
    chosen = np.concatenate([spectrum(part) for part in pieces(texts.take(pa.array(np.concatenate(by_language))))])
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-4))) @ vectors.T
    mapped = np.concatenate([spectrum(part) @ chosen.T for part in pieces(texts)]) @ root
    wanted = np.where(np.array(labels)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(len(root)), mapped.T @ wanted)
    return Languages(names, np.ascontiguousarray(chosen.T), (root @ solved).astype(np.float32))


def learn_languages(labelled: DataFrame, per_language: int = 250) -> Languages | None:
    """A model from ``text`` and ``lang`` of at most ``per_language`` texts of each language.

    They are an even sample by a hash of the text, in which copies count once. Null texts and labels are left
    out; without any other row the result is None.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {r.lang: r["count"] for r in usable.select(F.xxhash64("text"), "lang").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, per_language / n) * (1 << 20)) + 1)])
    key = F.xxhash64("text")
    sample = usable.where(F.pmod(key, F.lit(1 << 20)) < shares[F.col("lang")]).distinct()
    ranked = sample.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(key, "text"))).where(F.col("rank") <= per_language)
    rows = ranked.select("text", "lang").orderBy(key, "lang").toArrow().combine_chunks()
    if not rows.num_rows:
        return None
    return fit_languages(pa.concat_arrays(rows["text"].chunks), rows["lang"].to_pylist())


def identify_language(docs: DataFrame, model: Languages | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``lang_pred`` and ``score`` (0 to 1).

    A null text or one without a letter is ``und`` with score 0, and so is all without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        names, scores = [], [np.zeros(0)]
        if shared.value is None:
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        for part in pieces(texts):
            margins = spectrum(part) @ shared.value.landmarks @ shared.value.scorers
            best = margins.argmax(1)
            names += [shared.value.names[k] for k in best]
            scores.append(np.clip((margins[np.arange(len(best)), best].astype(float) + 1) / 2, 0, 1))
        return [pa.array(names, pa.string()), pa.array(np.concatenate(scores))]

    carried = docs.columns if keep is None else keep
    marked = docs.withColumn("__letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = add_columns(marked, "text", predict, "lang_pred string, score double", [*carried, "__letters"])
    return found.withColumn("lang_pred", F.when(F.col("__letters"), F.col("lang_pred")).otherwise(UNKNOWN)).withColumn(
        "score", F.when(F.col("__letters"), F.col("score")).otherwise(0.0)
    ).drop("__letters")
