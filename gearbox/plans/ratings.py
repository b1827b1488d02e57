"""Owner ratings of model-year-trims: item similarity, item-based predictions, factorisation.

Item pairs are formed per owner; an owner can rate at most every item of the
(fixed-size) model-year-trim catalogue once after de-duplication, so the pairs
an owner contributes are bounded by the catalogue, not by the owner's activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gearbox.operators.joins import broadcast_if_small
from gearbox.operators.window import dense_index
from gearbox.plans.common import table
from gearbox.session import written


def latest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each owner's latest rating of each item (ties: larger rating_id), with the rating
    centred on the owner's mean.  A NULL rating is missing data: it is dropped before
    the latest rating is chosen."""
    r = table(spark, base_dir, "owner_ratings").where(F.col("rating").isNotNull())
    picked = r.groupBy("owner_id", "item_key").agg(
        F.max_by(F.struct("rating", "rating_id"), F.struct("rated_ts", "rating_id")).alias("_r")
    ).select("owner_id", "item_key", F.col("_r.rating").alias("rating"), F.col("_r.rating_id").alias("rating_id"))
    return picked.withColumn("c", F.col("rating") - F.avg("rating").over(Window.partitionBy("owner_id")))


def item_similarity(ratings: DataFrame) -> DataFrame:
    """Pearson-style similarity of owner-centred ratings for every co-rated item pair (both orders)."""
    a = ratings.select("owner_id", F.col("item_key").alias("i"), F.col("c").alias("ci"))
    b = ratings.select("owner_id", F.col("item_key").alias("j"), F.col("c").alias("cj"))
    pairs = a.join(b, on="owner_id").where(F.col("i") != F.col("j"))
    g = pairs.groupBy("i", "j").agg(
        F.count(F.lit(1)).cast("bigint").alias("support"),
        F.sum(F.col("ci") * F.col("cj")).alias("_num"),
        F.sum(F.col("ci") * F.col("ci")).alias("_si"),
        F.sum(F.col("cj") * F.col("cj")).alias("_sj"),
    )
    den = F.sqrt(F.col("_si") * F.col("_sj"))
    return g.select("i", "j", "support", F.when(den > 0, F.col("_num") / den).otherwise(F.lit(0.0)).alias("sim"))


def rating_item_similarity(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    sims = item_similarity(latest_ratings(spark, base_dir))
    # rounding only for ordering: sums in a different order must not break exact ties
    w = Window.partitionBy("i").orderBy(F.desc(F.round("sim", 12)), F.asc("j"))
    return sims.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        F.col("i").alias("item_key"), "rank", F.col("j").alias("other_item"), "sim", "support"
    )


def rating_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-out item-based prediction of each rating from the owner's other ratings,
    weighted by positive item similarity; NULL when no positive neighbour was rated.  The
    error over all predictions is written beside them."""
    r = latest_ratings(spark, base_dir)
    sims = item_similarity(r).where(F.col("sim") > 0).select("i", "j", "sim")
    target = r.select("owner_id", F.col("item_key").alias("i"), "rating")
    others = r.select("owner_id", F.col("item_key").alias("j"), F.col("rating").alias("rj"))
    j = target.join(others, on="owner_id").where(F.col("i") != F.col("j")).join(sims, on=["i", "j"])
    pred = j.groupBy("owner_id", "i").agg((F.sum(F.col("sim") * F.col("rj")) / F.sum("sim")).alias("predicted"))
    found = written(target.join(pred, on=["owner_id", "i"], how="left").select(
        "owner_id", F.col("i").alias("item_key"), "rating", "predicted"), "rating-predictions")
    written(prediction_rmse(found), "rating-predictions-error")
    return found


def prediction_rmse(pred: DataFrame) -> DataFrame:
    ok = F.col("predicted").isNotNull()
    return pred.agg(F.sqrt(F.avg(F.when(ok, F.pow(F.col("rating") - F.col("predicted"), 2)))).alias("rmse"),
                    F.count_if(ok).alias("predicted_rows"))


def factorization_split(spark: SparkSession, base_dir: str):
    r = latest_ratings(spark, base_dir)
    users = dense_index(r, "owner_id", "u")
    items = dense_index(r, "item_key", "it")
    r = r.join(users, on="owner_id").join(broadcast_if_small(items), on="item_key")
    hold = F.pmod(F.col("rating_id"), F.lit(10)) == 0
    train = r.where(~hold)
    test = r.where(hold).join(train.select("u").distinct(), on="u", how="left_semi").join(
        train.select("it").distinct(), on="it", how="left_semi")
    return train, test, items


def fit_als(train: DataFrame, rank: int = 6, reg: float = 0.3, iters: int = 10, seed: int = 7):
    from pyspark.ml.recommendation import ALS

    als = ALS(userCol="u", itemCol="it", ratingCol="rating", rank=rank, regParam=reg, maxIter=iters, seed=seed,
              coldStartStrategy="drop", nonnegative=False)
    return als.fit(train)


def rating_factorization(spark: SparkSession, base_dir: str) -> DataFrame:
    """ALS on the training ratings; one row per held-out rating with its prediction.  Each
    owner's best unrated items are written beside them."""
    train, test, items = factorization_split(spark, base_dir)
    model = fit_als(train)
    written(top_unrated(model, train, items), "unrated-items")
    return model.transform(test).select("owner_id", "item_key", "rating", F.col("prediction").cast("double").alias("predicted"))


def top_unrated(model, train: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-scored items each owner has not rated."""
    # the catalogue is small, so every item is scored and the rated ones removed exactly
    rec = model.recommendForAllUsers(items.count()).select("u", F.explode("recommendations").alias("r"))
    rec = rec.select("u", F.col("r.it").alias("it"), F.col("r.rating").alias("score"))
    rec = rec.join(train.select("u", "it"), on=["u", "it"], how="left_anti")
    w = Window.partitionBy("u").orderBy(F.desc("score"), F.asc("it"))
    owners = train.select("u", "owner_id").distinct()
    return rec.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).join(owners, on="u").join(
        broadcast_if_small(items), on="it").select("owner_id", "rank", "item_key", "score")
