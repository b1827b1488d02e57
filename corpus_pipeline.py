"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, in the columns of ``documents``, and is
written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.common import read, stored, tokenizer_file
from gearbox.llm.linechunks import drop_repeated_lines
from gearbox.llm.neardups import near_duplicates
from gearbox.llm.packing import packed_documents
from gearbox.llm.pseudonyms import pseudonymise, run_key
from gearbox.llm.toxicity import fit_toxicity, labelled_sample

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents`` with the length of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    model = fit_toxicity(labelled_sample(docs, read(spark, sf_dir, "labels")))
    return model.score(docs, out="_score").where("_score < 0.5").select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier place holds; those left empty by it go."""
    return _documents(drop_repeated_lines(docs).where("n_cut = 0 or text <> ''"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, and one of each set
    of repeated rows."""
    found = near_duplicates(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("_kept"), F.count("*").alias("_rows"))
    marks = stored(found.where("not _kept or _rows > 1"), "near-duplicate-marks")
    marked = docs.join(marks, "doc_id", "left").where("coalesce(_kept, true)")
    repeated = marked.where("_rows > 1").dropDuplicates(["doc_id", "text"])
    return marked.where("_rows is null or _rows = 1").unionByName(repeated).select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str | None = None) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms.  The ``key`` comes from the
    session's settings unless it is given."""
    return _documents(docs.withColumn("text", pseudonymise(F.col("text"), key or run_key(spark)).text))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
