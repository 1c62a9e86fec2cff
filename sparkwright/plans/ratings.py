"""Explicit-feedback recommendation: ALS factors per user and item, pair scoring and rating totals.

Repeated (user, item) ratings are averaged into one observation by a hash aggregate
on the pair, so a best-selling item that holds a tenth of the rows is still spread over
many tasks (the key is the pair, not the item). ALS itself partitions users and items
into blocks and exchanges factors between them each iteration.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.models import SEED, cached
from sparkwright.plans.outputs import write_summary, write_table
from sparkwright.session import run_path
from sparkwright.sources.tables import read_table

RANK = 10
MAX_ITER = 5
REG_PARAM = 0.1
#: Items whose factors a task holds at once, and users and items of one matrix product.
ITEM_BLOCK, USER_BLOCK, PIECE = 1 << 18, 1024, 2048
#: Pairs of users and items that one task looks at: a few seconds of work.
TASK_PAIRS = 1 << 30
#: Ranks and regularisations that the backtest compares.
SETTINGS = [(RANK, REG_PARAM), (RANK, 0.3), (4, 0.2), (2, 0.1), (2, 0.2)]
#: Hundredths of the observations: those below the first number fit the compared models, those up to the second judge them.
COMPARED, HELD_OUT = 64, 80


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """One row per ``user_id`` and ``item_id``: the mean of its non-null ratings."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))


def observations(ratings: DataFrame) -> DataFrame:
    """Mean ratings for a fit. Ids in the ratings source are below 2^31 and are narrowed to the
    int ids ALS works with."""
    return mean_ratings(ratings).select(
        F.col("user_id").cast("int").alias("user"),
        F.col("item_id").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"),
    )


def factor_model(blocks: int, rank: int = RANK, reg_param: float = REG_PARAM) -> ALS:
    """ALS over ``blocks`` blocks of users and as many of items: the most tasks that can work at once."""
    return ALS(
        rank=rank, maxIter=MAX_ITER, regParam=reg_param, implicitPrefs=False, seed=SEED,
        userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="nan",
        numUserBlocks=blocks, numItemBlocks=blocks,
    )


def factor_blocks(n: int) -> int:
    """Blocks for ``n`` observations: every pair of blocks exchanges factors, so pairs grow in proportion to them."""
    return max(4, math.isqrt(n // 10_000))


def fit_factors(obs: DataFrame, blocks: int | None = None, rank: int = RANK, reg_param: float = REG_PARAM) -> ALSModel:
    """Fit the factors; ``blocks`` defaults to the session's number of shuffle partitions."""
    blocks = blocks or int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return factor_model(blocks, rank, reg_param).fit(obs)


def fit_saved_model(spark: SparkSession, data_dir: str) -> tuple[ALSModel, str]:
    """Fit the factor model and save user and item factors together as one model; the
    training RMSE and rating deviation are recorded."""
    obs = observations(read_table(spark, data_dir, "ratings"))
    with cached(obs):
        model = fit_factors(obs)
        fit = model.transform(obs).agg(
            F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
            F.stddev_samp("rating").alias("rating_sd"),
        ).collect()[0]
    path = run_path(spark, "ratings", "als_model")
    model.write().overwrite().save(path)
    write_summary(spark, "als", {"rmse": fit["rmse"], "rating_sd": fit["rating_sd"]})
    return ALSModel.load(path), path


def als_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_saved_model(spark, data_dir)
    return model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), F.col("features").alias("factors"))


def score_pairs(model: ALSModel, requests: DataFrame) -> DataFrame:
    """Dot product of user and item factors per request; NaN when either side is unknown."""
    pairs = requests.select(
        "request_id", "user_id", "item_id",
        F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item"),
    )
    return model.transform(pairs).select("request_id", "user_id", "item_id", F.col("prediction").cast("float"))


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_saved_model(spark, data_dir)
    return score_pairs(model, read_table(spark, data_dir, "rating_requests"))


def rating_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "ratings")
    return r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("total"),
    )


def best_items(users: np.ndarray, items: np.ndarray, rated: list[np.ndarray | None], top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """User row, item row and score of the ``top`` best items of each user, ties to the earlier item.

    ``rated`` gives the item rows to leave out. Users with fewer items left get fewer. Items are taken from
    the longest factors down. No score exceeds the product of both lengths, so a user is done once that is
    less than the last of the best so far.
    """
    lengths = np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    out = [place[x] for x in rated if x is not None]
    out_user = np.repeat([k for k, x in enumerate(rated) if x is not None], [len(x) for x in out]).astype(np.int64)
    out = np.concatenate([np.zeros(0, np.int64), *out])
    by_place = np.argsort(out)
    out_user, out = out_user[by_place], out[by_place]
    reach = np.linalg.norm(users, axis=1) * np.float32(1.0001)  # more than rounding can add
    least = np.full(len(users), -np.inf, np.float32)
    user, item, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    for first in range(0, len(order), PIECE):
        rows, open_users = order[first : first + PIECE], np.flatnonzero(reach * lengths[order[first]] >= least)
        if not len(open_users):
            break
        scores = users[open_users] @ items[rows].T
        seen = slice(*np.searchsorted(out, [first, first + PIECE]))
        at = np.searchsorted(open_users, out_user[seen])
        known = np.append(open_users, -1)[at] == out_user[seen]
        scores[at[known], out[seen][known] - first] = -np.inf
        if not first and len(rows) > top:
            least = -np.partition(-scores, top - 1, axis=1)[:, top - 1]
        row, column = np.nonzero((scores >= least[open_users, None]) & (scores > -np.inf))
        user, item, score = np.append(user, open_users[row]), np.append(item, rows[column]), np.append(score, scores[row, column])
        best = np.lexsort((item, -score, user))
        user, item, score = user[best], item[best], score[best]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        least[user[rank == top - 1]] = score[rank == top - 1]
        user, item, score = user[rank < top], item[rank < top], score[rank < top]
    return user, item, score


def _best_of_block(users: DataFrame, rated: DataFrame, items: DataFrame, top: int, tasks: int) -> DataFrame:
    """Each user's ``top`` unrated items among ``items``, one block of item factors.

    Factors are few bytes but much work, so the users are dealt over ``tasks`` tasks whatever their size.
    """
    rows = items.orderBy("id").toArrow()  # at most about ITEM_BLOCK rows
    ids = rows["id"].to_numpy()
    factors = rows["features"].combine_chunks().flatten().to_numpy().astype(np.float32).reshape(len(ids), -1)
    block = users.sparkSession.sparkContext.broadcast((ids, factors))
    seen = rated.join(F.broadcast(items.select(F.col("id").alias("item_id"))), "item_id").groupBy("user_id").agg(F.collect_set("item_id").alias("seen"))
    joined = users.join(seen, F.col("id") == F.col("user_id"), "left").select("id", "features", "seen").repartition(tasks, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors = block.value
        for batch in batches:
            for first in range(0, batch.num_rows, USER_BLOCK):
                part = batch.slice(first, USER_BLOCK)
                mine = np.array(part.column(1).to_pylist(), np.float32).reshape(part.num_rows, -1)
                out = [None if x is None else np.searchsorted(ids, np.array(x)) for x in part.column(2).to_pylist()]
                user, item, score = best_items(mine, factors, out, top)
                yield pa.record_batch({
                    "user_id": pa.array(part.column(0).to_numpy()[user].astype(np.int64)),
                    "item_id": pa.array(ids[item].astype(np.int64)), "prediction": pa.array(score.astype(np.float32)),
                })

    return joined.mapInArrow(run, "user_id bigint, item_id bigint, prediction float")


def recommend(model: ALSModel, rated: DataFrame, top: int = 10, item_block: int = ITEM_BLOCK) -> DataFrame:
    """``user_id, pos, item_id, prediction``: each user's ``top`` items of highest predicted rating.

    ``rated`` holds the pairs (``user_id``, ``item_id``) to leave out. Items are taken in blocks of about
    ``item_block``: a task multiplies its users' factors with one block and keeps only the best, so
    the table of all users and items never exists.
    """
    items = model.itemFactors
    n_items, n_users = items.count(), model.userFactors.count()
    blocks = max(1, -(-n_items // item_block))
    tasks = n_users * n_items // blocks // TASK_PAIRS + 1
    pairs = rated.select("user_id", "item_id").distinct()
    in_block = lambda k: items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k)
    found = reduce(DataFrame.unionByName, [_best_of_block(model.userFactors, pairs, in_block(k), top, tasks) for k in range(blocks)])
    best = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("prediction"), "item_id"))
    return found.withColumn("pos", best).where(F.col("pos") <= top).select("user_id", "pos", "item_id", "prediction")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items that each user has not rated and would probably rate highest."""
    model, _ = fit_saved_model(spark, data_dir)
    return recommend(model, read_table(spark, data_dir, "ratings"))


def share_bucket() -> Column:
    """Bucket 0 to 99 of a user and item, by the first 8 hexadecimal digits of the MD5 of both ids."""
    head = F.substring(F.md5(F.concat_ws(",", "user_id", "item_id")), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") % 100


def backtest(ratings: DataFrame, path: str, settings: Sequence[tuple[int, float]] = tuple(SETTINGS)) -> DataFrame:
    """``user_id, item_id, rating, prediction`` of the held-out observations, by the best of ``settings``.

    Each setting is fitted on a part of the other observations and judged on their rest; the one of smallest
    error is fitted again on all of them. Users and items without any of these have a null prediction. The
    errors, the chosen model and the predictions are kept below ``path``.
    """
    spark, out = ratings.sparkSession, lambda name: posixpath.join(path, name)
    rows = spark.read.parquet(write_table(mean_ratings(ratings).withColumn("bucket", share_bucket()), out("observations")))
    framed = rows.select("*", F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item"))
    as_seen = lambda low, high: framed.where(F.col("bucket").between(low, high - 1))
    square = F.pow(F.col("prediction") - F.col("rating"), 2)
    prediction = F.when(~F.isnan("prediction"), F.col("prediction").cast("double")).alias("prediction")
    scored = lambda model, part: model.transform(part).select("user_id", "item_id", "rating", prediction)
    learned, compared = as_seen(0, HELD_OUT), as_seen(0, COMPARED)
    predictions, errors = as_seen(HELD_OUT, 100).select("user_id", "item_id", "rating", F.lit(None).cast("double").alias("prediction")), []
    with cached(compared):
        n = compared.count()
        if n:
            for rank, reg_param in settings:
                model = fit_factors(compared, factor_blocks(n), rank=rank, reg_param=reg_param)
                errors.append((rank, reg_param, scored(model, as_seen(COMPARED, HELD_OUT)).agg(F.sqrt(F.avg(square))).first()[0]))
    write_table(spark.createDataFrame(errors, "rank int, reg_param double, rmse double").coalesce(1), out("settings"))
    if not learned.isEmpty():
        rank, reg_param, _ = min(errors or [(*settings[0], None)], key=lambda e: math.inf if e[2] is None else e[2])
        with cached(learned):
            model = fit_factors(learned, factor_blocks(learned.count()), rank=rank, reg_param=reg_param)
        model.write().overwrite().save(out("model"))
        predictions = scored(model, as_seen(HELD_OUT, 100))
    return spark.read.parquet(write_table(predictions, out("predictions")))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that the recommendation model has not seen beside its predictions; their error is recorded."""
    found = backtest(read_table(spark, data_dir, "ratings"), run_path(spark, "ratings", "backtest"))
    known = found.where("prediction is not null")
    error = known.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"), F.stddev_samp("rating").alias("rating_sd"), F.count(F.lit(1)).alias("n")).first()
    write_summary(spark, "recommendation_backtest", error.asDict())
    return found
