"""Grouping spelling variants of words by walks through a distributed trie.

Words that differ by one inserted, deleted or replaced letter are neighbours. They are found by
walking all words at once through a trie of the same words, kept as a table of edges. A walk is a row
(word, position, node, edits); every level is one join with the edges, in which a walk follows its own
letters or spends its only edit. Walks that end on a word after one edit give a neighbour.

An edit leaves the word's first or its second half as it is. So a trie of the words read forwards is
entered below the first half, and one of the words read backwards below the second. That keeps walks
away from the crowded top of the trie, where every word would meet every letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.bytetext import prefix_sums, slices, stretch_hashes
from sparkwright.llm.tables import add_columns, written

#: Different words that a task counts before it passes them on.
COUNTED = 200_000


def count_words(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text``, of words with at least ``least_letters`` letters.

    A word is an unbroken run of ASCII letters and characters from U+00C0 to U+00FF; A-Z are read as
    a-z and no other letter is changed. Null texts have none.
    """
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:  # one byte per character; those of other scripts become question marks
                    counts.update(word.findall(text.as_py().encode("latin-1", "replace").lower()))
                if len(counts) >= COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _prefix_hashes(words: pa.Array) -> list[pa.Array]:
    """A hash of the first letter, the first two and so on up to the whole word."""
    out = [pa.array([], pa.list_(pa.int64()))]
    for part in slices(words):
        letters = np.flatnonzero((part.data & 0xC0) != 0x80)
        firsts = np.searchsorted(letters, part.bounds)
        starts = np.repeat(part.bounds[:-1], np.diff(firsts))
        hashes = stretch_hashes(prefix_sums(part.data), starts, np.append(letters[1:], len(part.data))[: len(letters)])
        out.append(pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(hashes.view(np.int64))))
    return [pa.concat_arrays(out)]


def _trie_paths(words: DataFrame, least_depth: int) -> DataFrame:
    """Each word's nodes (``word``, ``position``, ``node``) in the trie it belongs to, from ``least_depth`` letters on.

    Only nodes where words part or end are kept, each with the position of the one ``before`` it and with the
    next one (``child``) and its position (``end``). The last bit of a node tells words read forwards (0) from
    those read backwards (1).
    """
    both = words.select("word", F.lit(0).alias("side")).unionByName(words.select(F.reverse("word").alias("word"), F.lit(1).alias("side")))
    steps = add_columns(both, "word", _prefix_hashes, "hashes array<bigint>").select("word", "side", F.posexplode("hashes").alias("before", "hash"))
    steps = steps.select("word", (F.col("before") + 1).alias("position"), F.col("hash").bitwiseAND(-2).bitwiseOR(F.col("side")).alias("node"))
    steps = written(steps.where(F.col("position") >= least_depth), "prefixes")
    following = F.ascii(F.expr("substring(word, position + 1, 1)"))  # the next letter's code point, 0 where the word ends
    nodes = steps.groupBy("node").agg(F.min(following).alias("least"), F.max(following).alias("greatest"))
    kept = steps.join(nodes.where("least = 0 or least <> greatest").select("node"), "node")
    along = Window.partitionBy("word", F.col("node").bitwiseAND(1)).orderBy("position")
    beside = [F.lag("position").over(along).alias("before"), F.lead("node").over(along).alias("child"), F.lead("position").over(along).alias("end")]
    return written(kept.select("word", "position", "node", *beside), "paths")


def near_words(words: DataFrame, least_letters: int = 7) -> DataFrame:
    """All pairs (``word``, ``near``) of the distinct words that differ by exactly one edit, in both directions.

    Words need at least ``least_letters`` letters.
    """
    paths = _trie_paths(words, least_letters // 2)
    length, backwards = F.length("word"), F.col("node").bitwiseAND(1)
    label = F.expr("substring(word, position + 1, end - position)").alias("label")  # the same for all words on the edge
    edges = paths.where("child is not null").groupBy("node", "child", label).agg(F.max(F.col("end") == length).alias("is_word"))
    letters = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set(F.substring("label", 1, 1)), "").alias("letters"))
    edges = written(edges.join(letters, "child", "left").withColumn("letters", F.coalesce("letters", F.lit(""))), "edges")

    half = F.when(backwards == 0, F.floor(length / 2)).otherwise(length - F.floor(length / 2))
    entries = paths.where((F.col("position") >= half) & (F.coalesce("before", F.lit(0)) < half))
    walks = written(entries.select("word", "position", "node", F.lit(0).alias("edits")), "walks")
    levels = [walks]
    while True:
        open_walks = levels[-1].where((F.col("edits") == 0) | (F.col("position") < length))
        walks = written(_next_level(open_walks, edges), "walks")
        if walks.isEmpty():
            break
        levels.append(walks)

    # after one edit no letter is left, or the last letter is the one to leave out
    done = reduce(DataFrame.unionByName, levels).where(F.col("position") + 1 - F.col("edits") == length)
    ends = paths.where(F.col("position") == length).select("node", F.col("word").alias("near"))
    pairs = done.select("word", "node").join(ends, "node").where(F.levenshtein("word", "near", 1) == 1)
    forwards = lambda c: F.when(backwards == 0, F.col(c)).otherwise(F.reverse(c)).alias(c)
    pairs = pairs.select(forwards("word"), forwards("near"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _next_level(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Where each walk can be after one more edge: by the word's letters, or with its edit at the edge's first letter.

    An edit replaces or leaves out a letter; inserted ones are found from the longer word. After its edit
    a walk goes on only if the edge ends on its next letter or on a word.
    """
    at_node = walks.join(edges, "node").withColumn("rest", F.expr("substring(word, position + 1)"))
    size, unspent = F.length("label"), (F.col("edits") == 0) & (F.col("rest") != "") & ~F.col("rest").startswith(F.substring("label", 1, 1))
    without_first = F.expr("substring(rest, 2)")

    def goes_on(letters: Column) -> Column:
        following = F.substring("rest", letters + 1, F.lit(1))
        return F.when(following == "", F.col("is_word")).otherwise(F.col("letters").contains(following))

    moves = [
        (F.col("rest").startswith(F.col("label")) & ((F.col("edits") == 0) | goes_on(size)), size, F.col("edits")),
        (unspent & without_first.startswith(F.expr("substring(label, 2)")) & goes_on(size), size, F.lit(1)),
        (unspent & without_first.startswith(F.col("label")) & goes_on(size + 1), size + 1, F.lit(1)),
    ]
    at_node = at_node.where(reduce(Column.__or__, [test for test, _, _ in moves]))  # most edges lead nowhere
    steps = F.array_compact(F.array(*[F.when(test, F.struct((F.col("position") + n).alias("position"), e.alias("edits"))) for test, n, e in moves]))
    return at_node.select("word", F.col("child").alias("node"), F.inline(steps)).select("word", "position", "node", "edits")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word with its usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``docs`` needs the column ``text``. Words shorter or rarer than the limits are left out. ``n_near``
    counts the words one edit away. Of these, the most frequent (ties: the smallest by code point) is the
    word's ``form`` if it occurs at least ``ratio`` times as often. ``root`` follows the forms to the last
    one; a word without a form is its own root. An empty table has no words.
    """
    words = written(count_words(docs, least_letters).where(F.col("n") >= least_count), "words")
    near = near_words(words, least_letters).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fall"), "near")).alias("best"))
    usual = -F.col("best.fall") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.fall")).alias("form_n"),
    )
    found = written(found, "forms")
    roots = last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(roots: DataFrame) -> DataFrame:
    """``word`` and ``root`` with every root replaced by its own root until none has one; each pass doubles the reach."""
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
