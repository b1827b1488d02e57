"""Small tables, built here, for results that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from gearbox import session
from gearbox.operators.aggregate import histogram
from gearbox.operators.density import dbscan
from gearbox.operators.order import sort_by_levels
from gearbox.operators.reshape import crosstab
from gearbox.operators.select import recode, row_reduce
from gearbox.plans.sequences import sequence_records
from gearbox.plans.stats import one_way_anova
from gearbox.sources.files import read_fasta


def test_anova_of_one_group_has_no_statistic(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, x double")
    assert one_way_anova(df).first().f is None


def test_long_chain_of_points_is_one_cluster(spark):
    df = spark.createDataFrame([(i, float(i), 0.0) for i in range(120)], "id long, x double, y double")
    assert {r.cluster for r in dbscan(df, 1.1, 2).collect()} == {0}


def test_crosstab_without_margins_keeps_shares(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "r string, c string")
    rows = {(r.r, r.c): r for r in crosstab(df, "r", "c", margins=False).collect()}
    assert len(rows) == 3 and rows["a", "x"].row_share == 0.5 and rows["a", "x"].share == pytest.approx(1 / 3)


def test_recode_to_null_and_mean_of_nothing(spark):
    df = spark.createDataFrame([("NA", None), ("b", 2.0), (None, 4.0)], "s string, x double")
    assert [r[0] for r in df.select(recode("s", {"NA": None})).collect()] == [None, "b", None]
    assert [r[0] for r in df.select(row_reduce(["x", "x"], "mean")).collect()] == [None, 2.0, 4.0]


def test_histogram_counts_the_top_edge(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (11.0,)], "x double")
    assert [r.n for r in histogram(df, "x", 0.0, 10.0, 2).orderBy("bin").collect()] == [1, 2]


def test_unlisted_levels_come_last_either_way(spark):
    df = spark.createDataFrame([("?",), ("low",), ("high",)], "s string")
    assert [r.s for r in sort_by_levels(df, "s", ["low", "high"], descending=True).collect()] == ["high", "low", "?"]
    assert [r.s for r in sort_by_levels(df, "s", ["low", "high"]).collect()] == ["low", "high", "?"]


def test_sequence_headers_may_hold_angle_brackets(spark, tmp_path):
    text = ">s1 5'->3' end\nACG\nT\n\n>s2\r\nGG\r\n>s3"
    (tmp_path / "a.fa").write_bytes(text.encode())
    want = [("s1", "ACGT"), ("s2", "GG"), ("s3", "")]
    assert sorted((r.seq_id, r.seq) for r in read_fasta(spark, str(tmp_path)).collect()) == want
    files = spark.createDataFrame([(1, text), (2, None), (3, "")], "file_id long, content string")
    assert sorted((r.seq_id, r.seq) for r in sequence_records(files).collect()) == want


class _Session:
    """Stands in for a session on a given master without a checkpoint folder."""

    def __init__(self, master):
        self.master, self.folder, self.sparkContext, self.conf = master, None, self, {}

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_only_local_sessions_get_a_temporary_checkpoint_folder():
    here = _Session("local[4]")
    session.use_checkpoints(here)
    assert here.folder
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            session.use_checkpoints(_Session(master))
