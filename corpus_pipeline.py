"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; what it returns is written as Parquet and read again as
the next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from enerlytics.llm.decontamination import clean_documents
from enerlytics.llm.jaccard_join import distinct_documents
from enerlytics.llm.packing import packed_sequences
from enerlytics.llm.quality import good_documents
from enerlytics.llm.repeated_spans import without_repeats
from enerlytics.session import shared_dir

STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated spans", without_repeats),
    ("benchmark passages", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``source_dir``; the tables between them stay in the session's shared folder."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
