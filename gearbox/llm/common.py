"""Reading tables and keeping intermediate results for the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.session import configure, run_folder


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the collection, by a path that any store Spark knows can serve.

    Texts vary from a word to megabytes, so batches sent to Python are bounded by bytes.
    """
    configure(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, not the work before it.  Parquet writers
    and readers hold up to thousands of a file's rows at once, so rows of megabytes need
    ``rows_per_file``; 0 means any number.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that a row works out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def byte_slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a string array of about ``limit`` bytes each, so memory does
    not follow the batch size.  A single longer text is a slice of its own."""
    start = size = 0
    for i, n in enumerate(pa.compute.binary_length(texts).to_pylist()):
        if size and size + n > limit:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < len(texts):
        yield texts.slice(start)


def in_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array], empty: pa.DataType, limit: int = 4 << 20) -> pa.Array:
    """``work`` applied slice by slice to one Arrow batch (NULL texts count as empty)."""
    filled = pa.compute.fill_null(texts.cast(pa.string()), "")
    parts = [work(s) for s in byte_slices(filled, limit)]
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(parts) if parts else pa.array([], empty)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.  Every executor
    must see the file under the same path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
