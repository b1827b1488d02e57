"""Model evaluation from grouped counts: ROC and AUC, cut-offs, regression metrics, cluster agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearbox.operators.window import global_cumsum


def roc(scored: DataFrame, label: str = "target", score: str = "score") -> DataFrame:
    """ROC points (one per distinct score, highest first) with true and false positive
    rates, from counts per score and a distributed running sum over scores."""
    per = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("tp_at"), F.count_if(F.col(label) != 1).alias("fp_at"))
    per = per.withColumn("neg", -F.col("s"))
    c = global_cumsum(per, "neg", ["tp_at", "fp_at"])
    tot = per.agg(F.sum("tp_at").alias("P"), F.sum("fp_at").alias("N"))
    c = c.crossJoin(F.broadcast(tot))
    return c.select(F.col("s").alias("threshold"),
                    ((F.col("tp_at_before") + F.col("tp_at")) / F.col("P")).alias("tpr"),
                    ((F.col("fp_at_before") + F.col("fp_at")) / F.col("N")).alias("fpr"),
                    (F.col("tp_at_before") / F.col("P")).alias("tpr_prev"), (F.col("fp_at_before") / F.col("N")).alias("fpr_prev"))


def auc(scored: DataFrame, label: str = "target", score: str = "score") -> DataFrame:
    """Area under the ROC curve by the trapezoid rule over the ROC points (ties handled)."""
    r = roc(scored, label, score)
    return r.agg(F.sum((F.col("fpr") - F.col("fpr_prev")) * (F.col("tpr") + F.col("tpr_prev")) / 2).alias("auc"))


def optimal_cutoff(scored: DataFrame, label: str = "target", score: str = "score") -> DataFrame:
    """Threshold where the true positive rate is nearest to one minus the false positive rate."""
    r = roc(scored, label, score)
    return r.orderBy(F.abs(F.col("tpr") - (1 - F.col("fpr"))), F.desc("threshold")).limit(1).select("threshold", "tpr", "fpr")


def regression_metrics(pred: DataFrame, label: str = "actual", prediction: str = "predicted") -> DataFrame:
    """MAE, RMSE, R-squared and mean squared log error, in one aggregation."""
    e = F.col(label) - F.col(prediction)
    return pred.agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (1 - F.sum(e * e) / (F.count(F.lit(1)) * F.var_pop(label))).alias("r2"),
        F.avg(F.pow(F.log1p(F.col(label)) - F.log1p(F.col(prediction)), 2)).alias("msle"),
    )


def adjusted_rand(df: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of two labellings from the contingency table's pair counts."""
    def pairs(c):
        return c * (c - 1) / 2

    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    s = cells.agg(F.sum(pairs(F.col("n"))).alias("sij"), F.sum("n").alias("N"))
    ra = cells.groupBy(a).agg(F.sum("n").alias("n")).agg(F.sum(pairs(F.col("n"))).alias("sa"))
    rb = cells.groupBy(b).agg(F.sum("n").alias("n")).agg(F.sum(pairs(F.col("n"))).alias("sb"))
    j = s.crossJoin(ra).crossJoin(rb)
    exp = F.col("sa") * F.col("sb") / pairs(F.col("N"))
    mx = (F.col("sa") + F.col("sb")) / 2
    return j.select(((F.col("sij") - exp) / (mx - exp)).alias("adjusted_rand"))


def baseline(train: DataFrame, test: DataFrame, label: str, task: str = "regression") -> DataFrame:
    """Mean (regression) or majority-class (classification) predictor fitted on training rows."""
    if task == "regression":
        m = train.agg(F.avg(label).alias("predicted"))
    else:
        m = train.groupBy(label).count().orderBy(F.desc("count"), label).limit(1).select(F.col(label).alias("predicted"))
    return test.crossJoin(F.broadcast(m))


def qq_points(df: DataFrame, col: str, by=None) -> DataFrame:
    """Ordered values against standard normal quantiles at ``(i - 0.5) / n``."""
    from gearbox.functions.distributions import normal_quantile

    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    w = Window.partitionBy(*keys).orderBy(col)
    d = df.where(F.col(col).isNotNull()).withColumn("_i", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return d.select(*keys, F.col(col).alias("sample"), normal_quantile((F.col("_i") - 0.5) / F.col("_n")).alias("theoretical"))
