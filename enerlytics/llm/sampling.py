"""Deterministic bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerlytics.llm.rows import free_name


def is_held_out(id_column: str = "doc_id") -> Column:
    """Every third document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int, id_column: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of the id: the same rows in every run.

    Rows without label take no part. A label with fewer rows keeps them all.
    """
    known = rows.where(F.col(label).isNotNull())
    name = free_name(rows, "share")
    share = known.groupBy(label).agg((F.lit(float(per_label)) / F.count("*")).alias(name))
    chance = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return known.join(F.broadcast(share), label).where(chance < F.col(name)).drop(name)
