"""Benchmark decontamination by winnowed word fingerprints.

Training texts and test items are reduced to fingerprints: of every few neighbouring word-gram hashes the smallest is
kept, so two texts that share a span of ``span`` words always share a fingerprint. A Spark join on the fingerprints finds
the documents worth reading again; the hits are then extended word by word, which makes the result exact.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.hashing import find_words, mix, text_blocks, word_grams
from enerlytics.llm.rows import keep_rows, read, row_key

SPAN = 10
GRAM = 5
#: Fingerprints of test items that may be broadcast; beyond that the join shuffles both sides.
BROADCAST_FINGERPRINTS = 1_000_000

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; null has none."""
    return WORD.findall((text or "").encode().lower())


def winnow(value: np.ndarray, row: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest value in each run of ``window`` neighbours of one row."""
    n = len(value) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best = np.arange(n)
    for j in range(1, window):
        best = np.where(value[j : n + j] < value[best], np.arange(j, n + j), best)
    return np.unique(best[row[:n] == row[window - 1 :]])


def fingerprints(rows: DataFrame, spans: list[int], span: int = SPAN) -> DataFrame:
    """(key columns, fingerprint) for the texts of ``rows`` (key_id, key_text, text).

    ``spans`` lists the span lengths to guarantee: for the full ``span`` word grams are winnowed; for each shorter
    one, which only test items of so few words need, every gram of that length is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(2)):
                words = find_words(block)
                for length in spans:
                    value, at = word_grams(words, min(GRAM, span) if length == span else length)
                    row = words.row[at]
                    if length == span:
                        kept = winnow(value, row, span - min(GRAM, span) + 1)
                        value, row = value[kept], row[kept]
                    value = mix(value + np.uint64(length))
                    yield pa.record_batch({"key_id": ids[block.first + row], "key_text": texts[block.first + row], "fingerprint": value.view(np.int64)})

    return rows.select("key_id", "key_text", "text").mapInArrow(run, "key_id long, key_text long, fingerprint long")


def contaminated_words(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Words of each document that lie in a window of a test item.

    ``docs`` has doc_id and text, ``items`` item_id and text. A window is ``span`` neighbouring item words; a shorter item
    is one window; an item without words has none. One row comes back for each document row: doc_id, n_words, n_hit,
    n_items, item_ids (sorted as strings; an item without id counts as a hit but is not listed), and the key columns.
    Null and empty texts have no words; repeated rows give repeated results.
    """
    key = row_key()
    base = docs.select("doc_id", key[0].alias("key_id"), key[1].alias("key_text"), "text")
    item = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    item = item.withColumns({"key_id": F.lit(0).cast("long"), "key_text": F.xxhash64("item_id", "text")})

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.bincount(find_words(b).row, minlength=b.n)[: b.n] for b in text_blocks(batch.column(0))]
            yield pa.record_batch({"n": np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64)})

    spans = sorted({min(r["n"], span) for r in item.select("text").mapInArrow(count_words, "n long").where("n > 0").select(F.least("n", F.lit(span)).alias("n")).distinct().collect()})
    marks = fingerprints(item, spans, span).select(F.col("key_text").alias("item_key"), "fingerprint").distinct()
    if marks.limit(BROADCAST_FINGERPRINTS + 1).count() <= BROADCAST_FINGERPRINTS:
        marks = F.broadcast(marks)
    pairs = fingerprints(base, spans, span).join(marks, "fingerprint").select("key_id", "key_text", "item_key").distinct()
    texts = item.select(F.col("key_text").alias("item_key"), F.struct("item_id", "text").alias("item"))
    found = pairs.join(texts, "item_key").groupBy("key_id", "key_text").agg(F.collect_list("item").alias("items"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, near in zip(batch.column("text"), batch.column("items")):
                words, windows = words_of(text.as_py()), defaultdict(set)
                for entry in near.as_py() or ():
                    own = words_of(entry["text"])
                    m = min(span, len(own))
                    for i in range(len(own) - m + 1):
                        windows[tuple(own[i : i + m])].add(entry["item_id"])
                hit, ids = bytearray(len(words)), set()
                for m in {len(w) for w in windows}:
                    for i in range(len(words) - m + 1):
                        if (w := tuple(words[i : i + m])) in windows:
                            hit[i : i + m] = b"\1" * m
                            ids |= windows[w]
                out.append((len(words), sum(hit), sorted(ids - {None})))
            yield pa.record_batch([batch.column("doc_id"), batch.column("key_id"), batch.column("key_text"), *(pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.list_(pa.string()))))], names=["doc_id", "key_id", "key_text", "n_words", "n_hit", "item_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    both = base.join(found, ["key_id", "key_text"], "left")
    out = both.mapInArrow(extend, f"doc_id {kind}, key_id long, key_text long, n_words long, n_hit long, item_ids array<string>")
    return out.withColumn("n_items", F.size("item_ids").cast("long"))


def clean_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the documents that contain a window of a test item of ``benchmark``."""
    hit = contaminated_words(docs.select("doc_id", "text"), read(spark, source_dir, "benchmark")).where("n_hit > 0")
    return keep_rows(docs, hit.select("key_id", "key_text").distinct(), "left_anti")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats test items: words hit, and the items as a digest of their sorted ids."""
    found = contaminated_words(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
