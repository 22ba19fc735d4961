"""Helpers shared by the operators: reading tables and running functions on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.session import prepare_session, work_root

# ASCII white space; every other code point belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"
# Rows that a function gets at once: what it makes of their texts must fit in memory beside them.
PIECE_ROWS = 2_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the data folder."""
    return prepare_session(spark).read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def split_words(text: Column, word: str = WORD) -> Column:
    """The matches of ``word``, a pattern of the form ``[^...]+``, in a text; none for null.

    The text is split at what lies between them, which takes a fraction of the time that
    ``regexp_extract_all`` and ``regexp_count`` need for such a pattern.
    """
    return F.coalesce(F.array_remove(F.split(text, word.replace("[^", "[", 1)), ""), F.array().cast("array<string>"))


def importable(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where this process did."""
    places = spark.sparkContext.environment.get("PYTHONPATH", "").split(":")
    if (home := str(Path(__file__).resolve().parents[2])) not in places:
        spark.sparkContext.environment["PYTHONPATH"] = ":".join([home, *filter(None, places)])


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of PIECE_ROWS at most."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), PIECE_ROWS):
            yield batch.slice(start, PIECE_ROWS)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Replace each Arrow batch of rows by the columns that ``function`` returns for it."""
    importable(df.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow, names = to_arrow_schema(struct), df.columns

    def run(batches):
        for batch in pieces(batches):
            yield pa.RecordBatch.from_pydict(function(batch.rename_columns(names)), schema=arrow)

    # Plain names on the way: mapInArrow takes a dot in a name for a path.
    return df.toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(run, struct)


def pinned(df: DataFrame) -> DataFrame:
    """The rows, stored once in the shared checkpoint folder so that later steps read them
    instead of computing them again.  Spark removes the files with the frame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set."""
    work_root(df.sparkSession)
    return df.checkpoint()


def packed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, so that columns of any name can ride along;
    ``select("row.*")`` gives the rows back."""
    return docs.select(F.struct("*").alias("row"))


def numbered(docs: DataFrame) -> DataFrame:
    """The packed rows with a number ``n`` each, stored so that every later step sees the same numbers."""
    return pinned(packed(docs).withColumn("n", F.monotonically_increasing_id()))


def same(left: Column, right: Column) -> Column:
    """Equality that also matches null with null."""
    return left.eqNullSafe(right)
