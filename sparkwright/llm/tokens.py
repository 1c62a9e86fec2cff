"""Token ids in a compact block format.

A table of token ids has one row per stretch of whole documents: its shard, the position of its
first id in the shard, the ids and lengths of its documents (the chunk index), and the ids in
blocks of up to 65,536. A block is stored as byte planes: first the low byte of every id, then the
next, each compressed with zstandard, since the high bytes hardly vary. Spark's writer commits
the rows, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import Slice, byte_class, prefix_sums, slices, stretch_hashes
from sparkwright.llm.idmemory import IdMemory, gathered

BLOCK = 1 << 16
ROW_IDS = 1 << 18
LATIN = 0xC3  # first byte of the letters from U+00C0 to U+00FF
PRINTABLE = byte_class(lambda b: 0x21 <= b <= 0x7E)
ROW = pa.schema([
    ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
])
FORMAT = "shard int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<struct<n:int,planes:array<binary>>>"


def encode_block(ids: np.ndarray) -> dict:
    """A block of unsigned 32-bit ids as compressed byte planes."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    compress = zstandard.ZstdCompressor(level=1).compress
    return {"n": len(ids), "planes": [compress(plane.tobytes()) for plane in planes]}


def decode_block(n: int, planes: list[bytes]) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(expand(plane, max_output_size=max(n, 1)), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(columns, axis=1)).view("<u4").ravel()


def id_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ids between each two bounds as binary values that share the memory of ``ids``.

    Arrow's own builder would keep several times that memory for each row it has put together.
    """
    if 4 * len(ids) >= 1 << 31:
        raise ValueError(f"{len(ids)} ids are too many for one binary column")
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])


def separable(tokenizer: bytes) -> bool:
    """Whether single blanks between letters part a text into words that are encoded on their own.

    That holds for byte-level models with the usual split pattern, in which a blank belongs to the
    word after it.
    """
    parts = json.loads(tokenizer)
    split = parts.get("pre_tokenizer") or {}
    byte_level = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    wide = any(" " in token["content"] or token.get("lstrip") or token.get("rstrip") for token in parts.get("added_tokens", []))
    return byte_level and not parts.get("normalizer") and not wide


def _word_starts(part: Slice) -> np.ndarray:
    """Where each row begins, and each single blank between printable ASCII or Latin-1 letters."""
    data = part.data
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:] = PRINTABLE[data[:-1]]
    before[2:] |= (data[1:-1] >= 0x80) & (data[:-2] == LATIN)
    after[:-1] = PRINTABLE[data[1:]] | (data[1:] == LATIN)
    starts = (data == 0x20) & before & after
    starts[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
    return np.flatnonzero(starts)


class WordEncoder:
    """Ids of texts from those of their words; a worker remembers many words in bounded memory."""

    def __init__(self, model, memory: IdMemory | None = None):
        self.model, self.memory = model, memory or IdMemory()
        added = {token.content for token in model.get_added_tokens_decoder().values()}
        # every character of a byte-level token stands for one byte
        sizes = {i: len(token.encode()) if token in added else len(token) for token, i in model.get_vocab().items()}
        self.bytes = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.bytes[list(sizes)] = list(sizes.values())

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of the rows, the ids of all their texts and the bounds of each text."""
        for part in slices(texts, 1 << 19):
            starts = _word_starts(part)
            ends = np.append(starts[1:], len(part.data))[: len(starts)]
            hashes = stretch_hashes(prefix_sums(part.data), starts, ends)
            ids, sizes = self.memory(hashes, lambda at: self._encode(part, starts[at], ends[at]))
            yield ids, np.cumsum(np.insert(sizes, 0, 0))[np.searchsorted(starts, part.bounds)]

    def _encode(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edge = np.isin(starts, part.bounds) | np.isin(ends, part.bounds)
        order = np.argsort(edge, kind="stable")  # words inside a text first
        inner, text = len(edge) - int(edge.sum()), part.data.tobytes()
        words = [text[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        found = [self._encode_joined(words[k : min(k + 2000, inner)]) for k in range(0, inner, 2000)]
        found.append(self._encode_apart(words[inner:]))
        ids, lengths = (np.concatenate(x) for x in zip(*found, strict=True))
        back = np.argsort(order)
        return gathered(ids, (np.cumsum(lengths) - lengths)[back], lengths[back]), lengths[back]

    def _encode_joined(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of words that start with a blank, encoded as one text."""
        ids = np.array(self.model.encode_batch_fast([b"".join(words).decode()], add_special_tokens=False)[0].ids, np.uint32)
        ends, stops = np.cumsum([len(x) for x in words]), np.cumsum(self.bytes[ids])
        last = np.minimum(np.searchsorted(stops, ends), len(stops) - 1)
        if (stops[last] == ends).all() and stops[-1] == ends[-1]:
            return ids, np.diff(last, prepend=-1)
        return self._encode_apart(words)  # the model has no id for some byte

    def _encode_apart(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in self.model.encode_batch_fast([x.decode() for x in words], add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))


class TextEncoder:
    """The same for models that need the whole text at once."""

    def __init__(self, model):
        self.model = model

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in slices(texts):
            rows = texts.slice(part.first_row, len(part.bounds) - 1).to_pylist()
            ids = [x.ids for x in self.model.encode_batch_fast([x or "" for x in rows], add_special_tokens=False)]
            yield np.fromiter(itertools.chain.from_iterable(ids), np.uint32), np.cumsum([0, *map(len, ids)])


@functools.lru_cache(maxsize=1)
def _loaded(tokenizer: bytes) -> WordEncoder | TextEncoder:
    """The encoder of a tokenizers file; a worker keeps it, and its words, for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return (WordEncoder if separable(tokenizer) else TextEncoder)(Tokenizer.from_buffer(tokenizer))


def _encoder(tokenizer: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = _loaded(tokenizer), TaskContext.get().partitionId(), 0
        docs, pieces, size = [], [], 0

        def row():
            ids = np.concatenate(pieces)
            blocks = [encode_block(ids[k : k + BLOCK]) for k in range(0, len(ids), BLOCK)]
            return pa.RecordBatch.from_pylist([{"shard": shard, "start": start, "n_ids": len(ids), "doc_ids": docs, "lengths": [len(x) for x in pieces], "blocks": blocks}], ROW)

        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for ids, bounds in encode(batch.column(1)):
                for a, b in itertools.pairwise(bounds.tolist()):
                    docs.append(next(doc_ids))
                    pieces.append(np.append(ids[a:b], np.uint32(end_id)))
                    size += b - a + 1
                    if size >= ROW_IDS:
                        yield row()
                        start, size, docs, pieces = start + size, 0, [], []
        if docs:
            yield row()

    return run


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every whole ``text`` with a tokenizers file and write the ids below ``path``.

    Documents lie in ascending order of ``doc_id`` (nulls first) over the shards; each ends with
    ``end_id``, so a null or empty text is that id alone. Rows of equal id lie side by side.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encoder(model, end_id), FORMAT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token table: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and its ``ids`` as little-endian unsigned 32-bit integers."""
    table = spark.read.schema(FORMAT).parquet(path)
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # one row per shard, that is per task that wrote the table: small enough to broadcast at any size
    before = shards.select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def run(batches):
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                ids = np.concatenate([decode_block(**block) for block in row["blocks"]])
                bounds = np.cumsum([0, *row["lengths"]])
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(bounds[:-1] + row["start"] + row["before"]),
                    "n_tokens": pa.array(np.diff(bounds)), "ids": id_bytes(ids, bounds),
                })

    return table.join(F.broadcast(before), "shard").select("start", "before", "doc_ids", "lengths", "blocks").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
