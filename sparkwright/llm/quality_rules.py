"""Quality rules: counts of words, symbols and repetition, and bands of compressibility.

Text that zstandard shrinks far more than prose of its length is repetitive; text that it hardly
shrinks is noise. Both the whole document and its fixed chunks must fall in the band for their
length, so neither a long repeated part nor a block of noise hides in good text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import INK_BYTES, Slice, byte_class, prefix_sums, runs, slices, stretch_hashes, window_hashes
from sparkwright.llm.tables import add_columns

SYMBOLS = byte_class(lambda b: chr(b) in "#*$%&|<>")
NEWLINE = byte_class(lambda b: b != 0x0A)
REPEAT_WINDOW = 8
CHUNK = 4096
#: From so many bytes on: the least and the greatest share of its size that a text may compress to.
BANDS = ((0, 0.0, 1.6), (200, 0.35, 1.0), (1000, 0.3, 0.8), (4000, 0.3, 0.72), (16000, 0.25, 0.7))
COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, least_chunk_ratio double, greatest_chunk_ratio double"
)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def repeated_words(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which words lie in a window of eight words that its row holds more than once."""
    windows, rows, at = window_hashes(hashes, firsts, REPEAT_WINDOW)
    order = np.argsort(windows ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    same = (np.diff(windows[order]) == 0) & (np.diff(rows[order]) == 0)
    twice = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else at
    depth = np.bincount(twice, minlength=len(hashes) + REPEAT_WINDOW)[: len(hashes) + REPEAT_WINDOW].astype(np.int64)
    return np.cumsum(depth - np.concatenate([np.zeros(REPEAT_WINDOW, np.int64), depth[:-REPEAT_WINDOW]]))[: len(hashes)] > 0


def duplicate_lines(part: Slice, sums: np.ndarray) -> np.ndarray:
    """Per row, its lines with a word that equal an earlier line."""
    lines = runs(part, NEWLINE)
    ink = np.concatenate([[0], np.cumsum(INK_BYTES[part.data])])
    worded = ink[lines.ends] > ink[lines.starts]
    keys = stretch_hashes(sums, lines.starts[worded], lines.ends[worded]) ^ (lines.rows[worded].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(keys, return_index=True)[1]
    size = len(part.bounds) - 1
    return np.bincount(lines.rows[worded], minlength=size) - np.bincount(lines.rows[worded][first], minlength=size)


def _measure(texts: pa.Array) -> list[pa.Array]:
    compress, columns = zstandard.ZstdCompressor(level=1).compress, []
    for part in slices(texts):
        bounds, sums = part.bounds, prefix_sums(part.data)
        words = runs(part, INK_BYTES)
        hashes = stretch_hashes(sums, words.starts, words.ends)
        whole, least, most = np.ones((3, len(bounds) - 1))
        data = memoryview(np.ascontiguousarray(part.data))
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b > a:
                whole[k] = least[k] = most[k] = len(compress(data[a:b])) / (b - a)
            if b > a + CHUNK:  # the last chunk ends with the text and may overlap the one before
                ratios = [len(compress(data[x : x + CHUNK])) / CHUNK for x in (*range(a, b - CHUNK, CHUNK), b - CHUNK)]
                least[k], most[k] = min(ratios), max(ratios)
        starts_char = (part.data & 0xC0) != 0x80
        columns.append([
            np.diff(words.firsts), _sums(starts_char & INK_BYTES[part.data], bounds), _sums(SYMBOLS[part.data], bounds),
            duplicate_lines(part, sums), _sums(repeated_words(hashes, words.firsts), words.firsts), whole, least, most,
        ])
    kinds = [pa.int64()] * 5 + [pa.float64()] * 3
    return [pa.array(np.concatenate([np.zeros(0), *(x[i] for x in columns)]), kind, safe=False) for i, kind in enumerate(kinds)]


def _limit(size, which: int):
    """The bound of the band that a text of ``size`` bytes falls in."""
    out = F.lit(BANDS[0][which])
    for band in BANDS[1:]:
        out = F.when(size >= band[0], F.lit(band[which])).otherwise(out)
    return out


def quality_rules(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the measures of every text and ``kept``.

    Words are runs of anything but white space. ``word_chars`` counts the characters in words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in eight-word windows that occur more than once.
    ``base_failed``: under 20 words, or over 30 % of the words repeated. ``ratio`` is compressed
    by original size, of the whole text and as least and greatest over chunks of 4096 bytes; it is
    1 for a null or empty text, which fails for having no words.
    """
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    carried = [*(c for c in (docs.columns if keep is None else keep) if c != "n_bytes"), "n_bytes"]
    measured = add_columns(sized, "text", _measure, COLUMNS, carried)
    chunk = F.least("n_bytes", F.lit(CHUNK))
    fits = (
        F.col("ratio").between(_limit(F.col("n_bytes"), 1), _limit(F.col("n_bytes"), 2))
        & (F.col("least_chunk_ratio") >= _limit(chunk, 1))
        & (F.col("greatest_chunk_ratio") <= _limit(chunk, 2))
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fits)
