"""Byte-level BPE by rank files: texts to token ids and back.

A text is split into pieces (words with the blank before them, numbers, marks, white space) by
whole-array tests on its characters. A piece that is a token itself is found by a minimal perfect
hash: every token has its own place among as many places as there are tokens, so one look at one
place decides. Any other piece is merged byte by byte with a heap of the pairs that may merge
next; each different piece of a slice is merged once, and a worker remembers the latest ones.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sparkwright.llm.bytetext import U64, Slice, column_bytes, mixed, prefix_sums, slices, stretch_hashes
from sparkwright.llm.idmemory import IdMemory, gathered
from sparkwright.llm.tables import add_columns

OTHER, LETTER, NUMBER, SPACE = range(4)
APOSTROPHE, BLANK = ord("'"), ord(" ")
#: Endings that an apostrophe takes along, by their letters.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


class Vocabulary(NamedTuple):
    """Ranks by token; the perfect hash (``shifts`` by bucket, token hash and id by place); token bytes by id."""

    ranks: dict[bytes, int]
    shifts: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file: a base64 token and its rank on every line."""
    with open(path, "rb") as file:
        return vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    data, bounds = column_bytes(pa.array(by_id, pa.binary()))
    ids = np.array(sorted(ranks.values()))
    hashes = stretch_hashes(prefix_sums(data), bounds[ids], bounds[ids + 1])
    shifts = perfect_shifts(hashes)
    place = places(hashes, shifts, len(ids))
    return Vocabulary(ranks, shifts, hashes[np.argsort(place)], ids[np.argsort(place)].astype(np.uint32), data, bounds)


def places(hashes: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    """The place of each hash among ``n``; different for all hashes that ``shifts`` was made for."""
    shift = shifts[(hashes % U64(len(shifts))).astype(np.int64)]
    return (mixed(hashes + shift * U64(0xA0761D6478BD642F)) % U64(n)).astype(np.int64)


def perfect_shifts(hashes: np.ndarray) -> np.ndarray:
    """Shifts, one per bucket of about three hashes, that give every hash a place of its own."""
    n = len(hashes)
    shifts, free = np.zeros(n // 3 + 1, U64), np.ones(n, bool)
    bucket = (hashes % U64(len(shifts))).astype(np.int64)
    members = np.split(hashes[np.argsort(bucket, kind="stable")], np.cumsum(np.bincount(bucket, minlength=len(shifts)))[:-1])
    for b in sorted(range(len(shifts)), key=lambda b: -len(members[b])):  # crowded buckets while there is room
        if not len(members[b]):
            break
        for size in itertools.count(5):  # ever more shifts at once
            tries = np.arange(1 << size, 2 << size, dtype=np.uint64)
            found = np.sort((mixed(members[b] + tries[:, None] * U64(0xA0761D6478BD642F)) % U64(n)).astype(np.int64), axis=1)
            fits = np.flatnonzero(free[found].all(1) & (np.diff(found, axis=1) > 0).all(1))
            if len(fits):
                shifts[b] = tries[fits[0]]
                free[found[fits[0]]] = False
                break
    return shifts


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else."""
    kinds, every = np.full(0x110000, OTHER, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def piece_starts(part: Slice) -> np.ndarray:
    """The first byte of every piece; a piece ends where the next begins or its row ends.

    Pieces are runs of letters, of numbers, or of other marks, each with one blank before it if
    there is one; an apostrophe with a short ending (``'s``, ``'re``); and what white space is left.
    """
    codes = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((part.data & 0xC0) != 0x80)
    kind, n = _kinds()[codes], len(codes)
    first, new = np.zeros(n + 1, bool), np.ones(n, bool)
    first[np.searchsorted(at, part.bounds)] = True  # of a row; the end counts as one
    new[1:] = (kind[1:] != kind[:-1]) | first[1:-1]
    space, after_blank, before_mark = kind == SPACE, np.zeros(n, bool), np.zeros(n, bool)
    after_blank[1:] = (codes[:-1] == BLANK) & ~first[1:-1]
    before_mark[:-1] = ~space[1:] & ~first[1:-1]
    starts = np.append(np.where(space, new | before_mark, new & ~after_blank), True)

    marks = np.flatnonzero((codes == APOSTROPHE) & starts[:-1])
    padded = np.append(codes, [0, 0])
    for ending in ENDINGS:
        fits = np.ones(len(marks), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (padded[marks + k] == ord(letter)) & ~first[np.minimum(marks + k, n)]
        starts[marks[fits] + 1] = False
        starts[marks[fits] + 1 + len(ending)] = True
    return at[starts[:-1]]


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: neighbouring parts merge, the pair of lowest rank first, the leftmost of equal ones."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that begins at each byte
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # a part of the pair has merged with another
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[before[i] : stop])) is not None:
            heapq.heappush(heap, (rank, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Encoder:
    """Ids of all texts of a slice, and the bounds of each text among them."""

    def __init__(self, words: Vocabulary):
        self.words, self.memory = words, IdMemory()

    def __call__(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(part)
        ends = np.append(starts[1:], len(part.data))[: len(starts)]
        hashes = stretch_hashes(prefix_sums(part.data), starts, ends)
        place = places(hashes, self.words.shifts, len(self.words.hashes))
        token = self.words.hashes[place] == hashes
        rest, text = np.flatnonzero(~token), part.data.tobytes()

        def merge(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = [merged(text[a:b], self.words.ranks) for a, b in zip(starts[rest[at]].tolist(), ends[rest[at]].tolist(), strict=True)]
            return np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

        sizes = np.ones(len(starts), np.int64)
        found, sizes[rest] = self.memory(hashes[rest], merge)
        ids = np.repeat(self.words.ids[place], sizes)
        ids[np.repeat(~token, sizes)] = found
        return ids, np.cumsum(np.insert(sizes, 0, 0))[np.searchsorted(starts, part.bounds)]


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Stretches of ``data`` as a binary column."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def encode_texts(docs: DataFrame, words: Vocabulary, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the ``ids`` of every whole ``text``, without special tokens.

    Ids are unsigned 32-bit integers, little-endian, one after the other. A null or empty text has
    none. An input column named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)  # its size is that of the rank file

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(shared)
        found = [encoder(part) for part in slices(texts)]
        return [pa.concat_arrays([pa.array([], pa.binary()), *(_binary(ids.astype("<u4"), 4 * bounds) for ids, bounds in found)])]

    return add_columns(docs, "text", encode, "ids binary", keep)


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    """The encoder of a broadcast vocabulary; a worker keeps it, and its pieces, for its next tasks."""
    return Encoder(shared.value)


def decode_ids(rows: DataFrame, words: Vocabulary, keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` (or its columns ``keep``) with ``decoded``, the bytes that the column ``ids`` stands for."""
    shared = rows.sparkSession.sparkContext.broadcast(words)

    def decode(column: pa.Array) -> list[pa.Array]:
        found, tokens = [pa.array([], pa.binary())], shared.value
        for part in slices(column):
            ids = part.data.view("<u4").astype(np.int64)
            sizes = tokens.bounds[ids + 1] - tokens.bounds[ids]
            stops = np.cumsum(np.insert(sizes, 0, 0))
            found.append(_binary(gathered(tokens.data, tokens.bounds[ids], sizes), stops[part.bounds // 4]))
        return [pa.concat_arrays(found)]

    return add_columns(rows, "ids", decode, "decoded binary", keep)
