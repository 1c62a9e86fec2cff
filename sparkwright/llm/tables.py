"""Reading, extending and landing tables for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwright.session import run_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the cluster's shared folder: later steps read it and repeat no work."""
    path = run_path(rows.sparkSession, "llm", name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def add_columns(
    rows: DataFrame, source: str, compute: Callable[[pa.Array], Sequence[pa.Array]], schema: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` with new columns that ``compute`` makes from the Arrow array of column ``source``.

    ``keep`` names the columns to carry along (default: all). Existing columns with the name of a
    new one are replaced.
    """
    new = StructType.fromDDL(schema)
    kept = [c for c in (rows.columns if keep is None else keep) if c not in new.names]
    both = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("__source"))
    names = [*kept, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *compute(batch.column(len(kept)))], names)
        pa.default_memory_pool().release_unused()  # the worker may wait long for its next task

    return both.mapInArrow(run, StructType([*both.schema.fields[:-1], *new.fields]))


def text_sample(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """An even sample, by a hash of the text, of at most ``most`` distinct rows of ``text`` and ``label``.

    Copies count once, so a frequent text weighs no more than others. The rows are one partition,
    ordered by the hash.
    """
    pairs, key = labelled.select("text", label), F.xxhash64("text")
    share = min(1.0, most / max(pairs.select(key, label).distinct().count(), 1))
    chosen = pairs.where(F.pmod(key, F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    return chosen.distinct().orderBy(key, label).limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of an even sample, by a hash of the text, of at most ``most`` distinct labelled texts.

    Documents and labels meet by ``doc_id``. Only ids and hashes are joined and sorted; the texts of the
    chosen rows, whose number is bounded, are then read from where they lie.
    """
    key = F.xxhash64("text").alias("key")
    hashed = docs.where("text is not null").select("doc_id", key).join(labels.select("doc_id", label).where(F.col(label).isNotNull()), "doc_id")
    texts = hashed.groupBy("key", label).agg(F.min("doc_id").alias("doc_id"))
    share = min(1.0, most / max(texts.count(), 1))
    chosen = texts.where(F.pmod("key", F.lit(1 << 20)) < int(share * (1 << 20)) + 1).orderBy("key", label).limit(most)
    return docs.select("doc_id", "text", key).join(F.broadcast(chosen), ["doc_id", "key"]).select("text", label)


def fold(key: str, folds: int) -> Column:
    """A stable fold of each row: crc32 of the key as text, modulo ``folds``; null falls in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))
