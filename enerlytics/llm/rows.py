"""Row identities, free column names and table reading shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.session import shared_dir

#: Stands for a null identifier in join keys, which must not be null.
NULL_ID = -(2**63)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``; ``root`` may be any path that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(frame: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``frame`` has that name."""
    taken = {name.lower() for name in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_key(id_column: str = "doc_id", text_column: str = "text") -> tuple[Column, Column]:
    """Two never-null columns that identify a document row by its id and its text.

    Rows that repeat an id with another text stay apart; rows equal in both share a key, and any
    result that depends on the text alone is the same for them.
    """
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID)), F.xxhash64(F.col(text_column))


def keep_rows(docs: DataFrame, decided: DataFrame, how: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the rows whose key is in ``decided``.

    ``decided`` holds ``key_id`` and ``key_text`` as made by :func:`row_key`. All columns of ``docs``
    come back unchanged, whatever their names.
    """
    names: Sequence[str] = docs.columns
    a, b = free_name(docs, "key_id"), free_name(docs, "key_text")
    key = row_key(id_column, text_column)
    right = decided.select(F.col("key_id").alias(a + "r"), F.col("key_text").alias(b + "r"))
    left = docs.withColumns({a: key[0], b: key[1]})
    return left.join(right, (F.col(a) == F.col(a + "r")) & (F.col(b) == F.col(b + "r")), how).select(*[F.col(f"`{n}`") for n in names])


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in the cluster's shared folder, so that later steps survive lost executors and reread little."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
