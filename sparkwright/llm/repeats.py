"""Removal of passages that an earlier document already holds, by prefix-free parsing.

Every text is parsed into phrases at *triggers*: the 20-byte stretch with the least rolling hash
in each 50-byte window. A phrase is all consecutive windows that share a trigger, so two equal
windows always lie in phrases of equal trigger, wherever they occur. This gives four steps:

1. Parse: each chunk of documents lists its distinct phrases (the dictionary) with their first
   document.
2. Bring the dictionary of the whole corpus together by trigger. A phrase that an earlier
   document holds is repeated as a whole; copies end here.
3. Only where one trigger stands in different phrases, their texts are needed, each once. Two suffix
   orders decide what they share: the parse's suffixes, which begin at triggers, in alphabetical order, and
   the dictionary's suffixes, which end before triggers, in order of their last, then second last letter
   and so on. In the corpus's suffix array a window that starts ``a`` bytes before its trigger is one
   interval of both orders, so its occurrences and their first document follow without comparing windows.
4. Every chunk marks the bytes of windows first seen in an earlier document.

Chunks and hash ranges are sized by bytes, and each chunk sends a phrase once however many of its
documents hold it, so a passage that every document shares never gathers in one task. Phrases of a
trigger that stands in very many of them are sent as two halves, each spread by the longer stretch that
all its windows hold: a frequent word or two no longer brings them together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.llm.bytetext import U64, Slice, mixed, powers, prefix_sums, slices, stretch_hashes

WINDOW = 50
TRIGGER = 20
#: Bytes that a window can reach before its trigger.
BEFORE = WINDOW - TRIGGER
#: Windows of half a phrase, by how far they start before the trigger, and the bytes that all of them hold.
HALF = 16
CORE = WINDOW - HALF + 1
LOW = U64(0xFFFFFFFF)
NO_ID = np.iinfo(np.int64).max

PHRASES = "bucket int, chunk int, triggers binary, contents binary, docs binary"
PHRASE_ANSWERS = "chunk int, bucket int, places binary, firsts binary, crowds binary"
TEXTS = "bucket int, chunk int, texts binary, lefts binary, rights binary, docs binary"
TEXT_ANSWERS = "chunk int, bucket int, places binary, repeated binary"
#: Whether a phrase's trigger stands in no other phrase, in some, or in very many.
ALONE, SHARED, CROWDED = 0, 1, 2
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,stop:bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, keep: list[str] | None = None, chunk_bytes: int | None = None, whole_characters: bool = False, crowd: int = 10_000
) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document of smaller id.

    ``docs`` needs ``doc_id`` and ``text``; ``keep`` names other columns to carry along (one named
    like a result column is replaced). The result has one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, ``n_removed``, the maximal removed
    ``spans`` and the ``kept`` bytes. A null text is empty. Texts under 50 bytes stay whole. Rows
    of equal id never cut each other; a null id counts as larger than all others. With
    ``whole_characters`` a character goes only if all its bytes do, so what is kept is valid text.

    ``chunk_bytes`` is the text that one task holds at a time; it needs some ten times that in memory.
    Messages between chunks and hash ranges number (corpus / chunk_bytes) ** 2 / 4. By default chunks have
    2 MB up to 8 GB of text and then grow with its square root, to 23 MB at a terabyte, so that messages keep
    2 kB or more. Phrases are sent as halves if more than ``crowd`` share a trigger.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk_bytes = chunk_bytes or chunk_size(total)
    chunks, buckets = total // chunk_bytes + 1, total // (4 * chunk_bytes) + 1
    result = StructType.fromDDL(RESULT)
    others = [c for c in keep or [] if c not in result.names]
    placed = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        *[F.col(f"`{c}`") for c in others],
    )
    texts = _gathered(placed.mapInArrow(_pack, "chunk int, rows binary"), "chunk", "rows")
    phrases = _gathered(texts.mapInArrow(_phrase_lists(buckets), PHRASES), "bucket", "lists")
    phrase_answers = _gathered(phrases.mapInArrow(_settle_phrases(crowd), PHRASE_ANSWERS), "chunk", "phrase_answers")
    known = texts.join(phrase_answers, "chunk", "left")
    unsettled = _gathered(known.mapInArrow(_text_lists(buckets), TEXTS), "bucket", "lists")
    text_answers = _gathered(unsettled.mapInArrow(_settle_texts, TEXT_ANSWERS), "chunk", "text_answers")
    schema = StructType([*result.fields, *placed.schema.fields[3:]])
    return known.join(text_answers, "chunk", "left").mapInArrow(_cut(buckets, whole_characters), schema)


def chunk_size(total: int) -> int:
    """Bytes of text that a task holds at a time, for ``total`` bytes in all."""
    return max(2 << 20, math.isqrt(total << 9))


def _gathered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """One row per key with the list of its other columns."""
    others = [c for c in rows.columns if c != key]
    item = F.struct(*others) if len(others) > 1 else F.col(others[0])
    return rows.groupBy(key).agg(F.collect_list(item).alias(name))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk as compressed Arrow streams: less to shuffle than single rows."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        chunk = batch.column(0).to_numpy(zero_copy_only=False)
        order = np.argsort(chunk, kind="stable")
        columns = [pc.fill_null(batch.column(1), NO_ID), pc.fill_null(batch.column(2), b""), *batch.columns[3:]]
        rows = pa.table(columns, [*"it", *(f"other{k}" for k in range(3, batch.num_columns))]).take(order)
        keys, firsts = np.unique(chunk[order], return_index=True)
        packed = []
        for first, last in zip(firsts, np.append(firsts[1:], len(order)), strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_table(rows.slice(first, last - first).combine_chunks())
            packed.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"chunk": pa.array(keys, pa.int32()), "rows": pa.array(packed, pa.binary())})


def _unpack(packed: pa.Scalar) -> tuple[np.ndarray, pa.Array, pa.Table]:
    """Ids, texts and other columns of a chunk in ascending order of id."""
    rows = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed.values)
    rows = rows.set_column(1, "t", rows["t"].cast(pa.large_binary())).sort_by("i").combine_chunks()
    return rows["i"].to_numpy(), pa.concat_arrays(rows["t"].chunks), rows.drop_columns(["i", "t"])


def to_planes(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of 64-bit values, first bytes first: runs of like bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(np.uint64).ravel()


class Phrases:
    """The phrases of a chunk: first and last window, trigger's place and row of each occurrence, and the distinct ones."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, buckets: int):
        self.buckets = buckets
        self.parts = list(slices(texts))
        found = [parse(part) for part in self.parts]
        self.part_ends = np.cumsum([len(x[0]) for x in found])
        empty = [np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64)]
        triggers, contents, self.first, self.last, self.place, row = map(np.concatenate, zip(empty, *found, strict=True))
        self.doc = ids[row]
        # rows ascend by id, so the first occurrence is that of the smallest id
        self.contents, self.sample, self.entry = np.unique(contents & U64((1 << 48) - 1) | triggers << U64(48), return_index=True, return_inverse=True)
        self.contents = contents[self.sample] & U64((1 << 48) - 1)
        self.triggers, self.holder = triggers[self.sample], self.doc[self.sample]

    def answered(self, answers: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct phrase its first document in the corpus, and how many phrases share its trigger."""
        places, bounds = listing(self.triggers, self.holder, self.contents, self.buckets)
        firsts, crowds = self.holder.copy(), np.zeros(len(self.holder), np.uint8)
        for x in answers.values if answers.is_valid else ():
            entries = places[bounds[x["bucket"].as_py()] + np.frombuffer(x["places"].as_buffer(), np.uint32)]
            firsts[entries] = from_planes(x["firsts"].as_buffer()).view(np.int64)
            crowds[entries] = np.frombuffer(x["crowds"].as_buffer(), np.uint8)
        return firsts, crowds

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen occurrences, once for each of their windows, and the windows' starts."""
        counts = self.last[chosen] - self.first[chosen] + 1
        starts = np.repeat(self.first[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(chosen, counts), starts

    def unsettled(self, firsts: np.ndarray, crowds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrence, first and last window of what must be compared: phrases first seen here, or halves of them."""
        here = self.holder == firsts
        whole, crowded = self.sample[here & (crowds == SHARED)], self.sample[here & (crowds == CROWDED)]
        middle = self.place[crowded] - HALF  # the last window of the far half
        far, near = self.first[crowded] <= middle, self.last[crowded] > middle
        first = [self.first[whole], self.first[crowded][far], np.maximum(self.first[crowded], middle + 1)[near]]
        last = [self.last[whole], np.minimum(self.last[crowded], middle)[far], self.last[crowded][near]]
        return np.concatenate([whole, crowded[far], crowded[near]]), np.concatenate(first), np.concatenate(last)

    def texts(self, occurrence: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes around each trigger, zero outside the given windows, and how many lie before it and from it on."""
        left, right = self.place[occurrence] - first, last + WINDOW - self.place[occurrence]
        out = np.zeros((len(occurrence), BEFORE + WINDOW), np.uint8)
        part = np.searchsorted(self.part_ends, occurrence, "right")
        for k, x in enumerate(self.parts):
            at = np.flatnonzero(part == k)
            if len(at):
                around = np.lib.stride_tricks.sliding_window_view(np.pad(x.data, (BEFORE, WINDOW)), BEFORE + WINDOW)
                out[at] = around[self.place[occurrence[at]]]
        column = np.arange(BEFORE + WINDOW, dtype=np.int8)
        out[(column < (BEFORE - left).astype(np.int8)[:, None]) | (column >= (BEFORE + right).astype(np.int8)[:, None])] = 0
        return out, left.astype(np.uint8), right.astype(np.uint8)


def parse(part: Slice) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, first and last window start, trigger's place, and row of every phrase."""
    n = len(part.data)
    if n < WINDOW:
        return np.zeros(0, U64), np.zeros(0, U64), *(np.zeros(0, np.int64) for _ in range(4))
    sums = prefix_sums(part.data)
    rolling = mixed((sums[TRIGGER:] - sums[:-TRIGGER]) * powers(n + 1, -1)[: n - TRIGGER + 1])
    least, reach, span = (rolling & ~LOW) | np.arange(len(rolling), dtype=np.uint64), 1, WINDOW - TRIGGER + 1
    while reach < span:  # the least hash of twice as many places each time, the leftmost of equals
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    whole = np.ones(len(least), bool)  # windows that lie in one row
    for edge in part.bounds[1:-1]:
        whole[max(0, edge - WINDOW + 1) : edge] = False
    change = least[1:] != least[:-1]
    begins, stops = whole.copy(), whole.copy()
    begins[1:] &= change | ~whole[:-1]
    stops[:-1] &= change | ~whole[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    row = np.searchsorted(part.bounds, first, "right") - 1 + part.first_row
    place = (least[first] & LOW).astype(np.int64)
    return rolling[place], stretch_hashes(sums, first, last + WINDOW), first, last, place, row


def listing(triggers: np.ndarray, docs: np.ndarray, contents: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order by bucket, document and content, the same in every run, and the bounds of the buckets."""
    bucket = ((triggers >> U64(32)) % U64(buckets)).astype(np.int64)
    _, rank = np.unique(docs, return_inverse=True)
    order = np.lexsort((contents, bucket * (len(docs) + 1) + rank))
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    """Messages with two numbers, then binary columns."""
    names = [x.split()[0] for x in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.int32() if k < 2 else pa.binary()) for k, c in enumerate(names)]))


def _phrase_lists(buckets: int):
    def run(batches):
        for batch in batches:
            for chunk, packed in zip(batch["chunk"], batch["rows"], strict=True):
                p, rows = Phrases(*_unpack(packed)[:2], buckets), []
                order, bounds = listing(p.triggers, p.holder, p.contents, buckets)
                for bucket in np.flatnonzero(np.diff(bounds)):
                    at = order[bounds[bucket] : bounds[bucket + 1]]
                    triggers = p.triggers[at].astype(np.uint32).tobytes()
                    rows.append({"bucket": int(bucket), "chunk": chunk.as_py(), "triggers": triggers, "contents": to_planes(p.contents[at], 6), "docs": to_planes(p.holder[at])})
                yield _batch(rows, PHRASES)

    return run


def _settle_phrases(crowd: int):
    """Tell every chunk, for its phrases of a hash range, their first documents and which share a trigger."""

    def run(batches):
        for batch in batches:
            for bucket, lists in zip(batch["bucket"], batch["lists"], strict=True):
                parts = [[x["chunk"].as_py(), *(x[c].as_buffer() for c in ("triggers", "contents", "docs"))] for x in lists.values]
                sizes = [len(x[3]) // 8 for x in parts]
                triggers = np.concatenate([np.frombuffer(x[1], np.uint32) for x in parts])
                order = np.argsort(triggers, kind="stable")
                same = np.diff(triggers[order]) == 0
                order = order[np.append(same, False) | np.insert(same, 0, False)]
                contents = np.concatenate([from_planes(x[2], 6) for x in parts])[order]
                docs = np.concatenate([from_planes(x[3]) for x in parts]).view(np.int64)[order]
                chunk = np.repeat([x[0] for x in parts], sizes)[order]
                place = np.concatenate([np.arange(n) for n in sizes])[order]
                yield _phrase_answers(bucket.as_py(), triggers[order], contents, docs, chunk, place, crowd)

    return run


def _phrase_answers(bucket: int, triggers, contents, docs, chunk, place, crowd: int) -> pa.RecordBatch:
    rows = []
    if len(triggers):
        order = np.lexsort((docs, contents, triggers))
        triggers, contents, docs, chunk, place = (x[order] for x in (triggers, contents, docs, chunk, place))
        new_trigger = np.insert(np.diff(triggers) != 0, 0, True)
        new_content = new_trigger | np.insert(np.diff(contents) != 0, 0, True)
        phrases = np.add.reduceat(new_content, np.flatnonzero(new_trigger), dtype=np.int64)[np.cumsum(new_trigger) - 1]
        crowds = np.where(phrases > crowd, CROWDED, np.where(phrases > 1, SHARED, ALONE)).astype(np.uint8)
        firsts = docs[new_content][np.cumsum(new_content) - 1]
        for key, at in _by_chunk(chunk, np.flatnonzero((crowds > ALONE) | (firsts < docs))):
            rows.append({"chunk": key, "bucket": bucket, "places": place[at].astype(np.uint32).tobytes(), "firsts": to_planes(firsts[at]), "crowds": crowds[at].tobytes()})
    return _batch(rows, PHRASE_ANSWERS)


def _by_chunk(chunk: np.ndarray, told: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    told = told[np.argsort(chunk[told], kind="stable")]
    keys, bounds = np.unique(chunk[told], return_index=True)
    return zip(keys.tolist(), np.split(told, bounds[1:]), strict=True) if len(keys) else iter(())


def _text_listing(p: Phrases, occurrence: np.ndarray, texts: np.ndarray, left: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The listing of unsettled texts: phrases by trigger, halves of crowded ones by the bytes that all their windows hold."""
    keys = p.triggers[p.entry[occurrence]]
    for half, begin in ((left < HALF, BEFORE), (left >= HALF, BEFORE - HALF)):
        at = np.flatnonzero(crowded & half)
        core = np.zeros((len(at), -(-CORE // 8) * 8), np.uint8)
        core[:, :CORE] = texts[at, begin : begin + CORE]
        keys[at] = mixed((core.view(np.uint64) * powers(core.shape[1] // 8)).sum(axis=1, dtype=np.uint64))
    return listing(keys, p.doc[occurrence], np.arange(len(keys)), p.buckets)


def _text_lists(buckets: int):
    def run(batches):
        for batch in batches:
            for chunk, packed, answers in zip(batch["chunk"], batch["rows"], batch["phrase_answers"], strict=True):
                p, rows = Phrases(*_unpack(packed)[:2], buckets), []
                firsts, crowds = p.answered(answers)
                occurrence, *windows = p.unsettled(firsts, crowds)
                texts, left, right = p.texts(occurrence, *windows)
                order, bounds = _text_listing(p, occurrence, texts, left, crowds[p.entry[occurrence]] == CROWDED)
                for bucket in np.flatnonzero(np.diff(bounds)):
                    at = order[bounds[bucket] : bounds[bucket + 1]]
                    sides = {"lefts": left[at].tobytes(), "rights": right[at].tobytes()}
                    rows.append({"bucket": int(bucket), "chunk": chunk.as_py(), "texts": pa.compress(texts[at].tobytes(), "zstd", asbytes=True), **sides, "docs": to_planes(p.doc[occurrence[at]])})
                yield _batch(rows, TEXTS)

    return run


def _settle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell every chunk which windows of its texts an earlier document holds."""
    for batch in batches:
        for bucket, lists in zip(batch["bucket"], batch["lists"], strict=True):
            column = lambda name: [np.frombuffer(x[name].as_buffer(), np.uint8) for x in lists.values]
            lefts = column("lefts")
            docs = np.concatenate([from_planes(x) for x in column("docs")]).view(np.int64)
            texts = [pa.decompress(x["texts"].as_buffer(), len(left) * (BEFORE + WINDOW), "zstd") for x, left in zip(lists.values, lefts, strict=True)]
            repeated = repeated_windows(np.frombuffer(b"".join(texts), np.uint8).reshape(len(docs), -1), np.concatenate(lefts), np.concatenate(column("rights")), docs)
            chunk = np.repeat([x["chunk"].as_py() for x in lists.values], [len(x) for x in lefts])
            place = np.concatenate([np.arange(len(x), dtype=np.uint32) for x in lefts])
            told = _by_chunk(chunk, np.flatnonzero(repeated))
            yield _batch([{"chunk": key, "bucket": bucket.as_py(), "places": place[at].tobytes(), "repeated": repeated[at].tobytes()} for key, at in told], TEXT_ANSWERS)


def suffix_order(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The alphabetical order of the rows, and how many bytes each one in it shares with the one before."""
    n, width = suffixes.shape
    words = np.zeros((n, -(-width // 8) * 8), np.uint8)
    words[:, :width] = suffixes
    order = np.lexsort(words.view(">u8").T[::-1].astype(np.uint64))
    differs = suffixes[order[1:]] != suffixes[order[:-1]]
    return order, np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), width))


def repeated_windows(texts: np.ndarray, left: np.ndarray, right: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Bit ``a`` of each text: a text of an earlier document has its window that starts ``a`` bytes before the trigger.

    The texts are aligned at their triggers, with ``left`` bytes before and ``right`` bytes from there on.
    """
    by_doc = np.argsort(docs, kind="stable")
    texts, left, right, docs = texts[by_doc], left[by_doc], right[by_doc], docs[by_doc]
    phrase_order, phrase_shared = suffix_order(texts[:, BEFORE - 1 :: -1])
    parse_order, parse_shared = suffix_order(texts[:, BEFORE:])
    ending, following = np.zeros((2, len(docs)), np.int64)
    found = np.zeros(len(docs), np.uint32)
    for a in range(BEFORE + 1):
        at = np.flatnonzero((left >= a) & (right >= WINDOW - a))
        ending[phrase_order] = np.cumsum(phrase_shared < a)
        following[parse_order] = np.cumsum(parse_shared < WINDOW - a)
        # texts ascend by document, so the first of equals is of the earliest
        _, first, window = np.unique(ending[at] * (len(docs) + 1) + following[at], return_index=True, return_inverse=True)
        found[at] |= (docs[at[first]][window] < docs[at]).astype(np.uint32) << np.uint32(a)
    out = np.zeros_like(found)
    out[by_doc] = found
    return out


def _cut(buckets: int, whole_characters: bool):
    def run(batches):
        for batch in batches:
            for packed, phrases, answers in zip(batch["rows"], batch["phrase_answers"], batch["text_answers"], strict=True):
                ids, texts, others = _unpack(packed)
                p = Phrases(ids, texts, buckets)
                firsts, crowds = p.answered(phrases)
                repeated = np.zeros(len(firsts), np.uint32)
                if answers.is_valid:
                    occurrence, *windows = p.unsettled(firsts, crowds)
                    places, bounds = _text_listing(p, occurrence, *p.texts(occurrence, *windows)[:2], crowds[p.entry[occurrence]] == CROWDED)
                    for x in answers.values:
                        at = places[bounds[x["bucket"].as_py()] + np.frombuffer(x["places"].as_buffer(), np.uint32)]
                        np.bitwise_or.at(repeated, p.entry[occurrence[at]], np.frombuffer(x["repeated"].as_buffer(), np.uint32))
                later = firsts[p.entry] < p.doc
                whole = np.flatnonzero(later)
                some, starts = p.windows(np.flatnonzero(~later & (repeated[p.entry] > 0)))
                again = repeated[p.entry[some]] >> (p.place[some] - starts).astype(np.uint32) & np.uint32(1) > 0
                some, starts = some[again], starts[again]
                whole_part, some_part = (np.searchsorted(p.part_ends, x, "right") for x in (whole, some))
                for k, x in enumerate(p.parts):
                    phrase, window = whole[whole_part == k], starts[some_part == k]
                    yield _rows(x, ids, others, np.append(p.first[phrase], window), np.append(p.last[phrase], window) + WINDOW, whole_characters)

    return run


def _rows(part: Slice, ids: np.ndarray, others: pa.Table, starts: np.ndarray, stops: np.ndarray, whole_characters: bool) -> pa.RecordBatch:
    """What is left of the rows of a slice without the given stretches."""
    n, bounds = len(part.data), part.bounds
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    gone = np.cumsum(depth)[:n] > 0
    if whole_characters and n:
        letters = np.flatnonzero((part.data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, letters), np.diff(np.append(letters, n)))
    padded = np.concatenate([[False], gone, [False]])
    begins, ends = padded[1:-1] & ~padded[:-2], padded[1:-1] & ~padded[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]  # a span ends where its row ends
    begins[edges], ends[edges - 1] = gone[edges], gone[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    spans = np.searchsorted(begins, bounds)
    base = bounds[:-1][np.repeat(np.arange(len(bounds) - 1), np.diff(spans))]
    removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds - removed)), pa.py_buffer(part.data[~gone])])
    doc = ids[part.first_row : part.first_row + len(bounds) - 1]
    carried = others.slice(part.first_row, len(doc)).combine_chunks()
    return pa.record_batch({
        "doc_id": pa.array(doc, mask=doc == NO_ID),
        "n_bytes": pa.array(np.diff(bounds)),
        "n_removed": pa.array(np.diff(removed)),
        "spans": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], ["start", "stop"])),
        "kept": kept.cast(pa.binary()),
        **{name: pa.concat_arrays(carried[name].chunks) for name in carried.column_names},
    })
