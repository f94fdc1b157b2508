"""Document quality from supervised subword embeddings.

Every word and every character n-gram of a document is hashed to one of a fixed number of learned vectors; the mean of a
document's vectors goes through a softmax over the two classes. Vectors and output weights are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled documents. For scoring, a vector matters only through
its product with the output weights, so each bucket is reduced to one number and whole texts are scored at hashing speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.hashing import BASE, BYTE_VALUE, Block, find_words, text_blocks
from enerlytics.llm.rows import keep_rows, read, row_key
from enerlytics.llm.sampling import is_held_out, labelled_sample

#: Labelled documents per class that the classifier is fitted on.
TRAINING_DOCUMENTS = 1500
#: Hash buckets of words and n-grams together (a power of two), the length of their vectors, and the n-gram lengths.
BUCKET_BITS = 18
DIMENSIONS = 8
GRAM_BYTES = (2, 4)
EPOCHS = 6
RATE = 4.0


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text of each word, then of each n-gram of bytes; an n-gram never crosses two texts."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = find_words(block)
    yield (words.hash >> shift).astype(np.int32), words.row
    row = np.repeat(np.arange(block.n, dtype=np.int32), np.diff(block.bounds))
    value, base = BYTE_VALUE[block.data], np.uint64(BASE)
    for k in GRAM_BYTES:
        n = len(value) - k + 1
        if n > 0:
            gram = value[:n].copy()
            for j in range(1, k):
                gram *= base
                gram += value[j : n + j]
            inside = row[:n] == row[k - 1 :]
            yield ((gram * base) >> shift).astype(np.int32)[inside], row[:n][inside]


def train(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax weights; returns each bucket's product with the weights, and the bias.

    A document is given by its distinct buckets and their shares of its features.
    """
    random = np.random.default_rng(7)
    vectors = (random.random((1 << BUCKET_BITS, DIMENSIONS), np.float32) - 0.5) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(labels)):
            rate = RATE * (1 - done / steps)
            done += 1
            own = vectors[buckets[i]]
            mean = shares[i] @ own
            score = mean @ output + bias
            error = np.exp(score - score.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            vectors[buckets[i]] = own - rate * shares[i][:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def fit(rows: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the classifier on ``rows`` (text, label 0 or 1), a sample small enough for the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found = list(features(block))
                bucket, row = (np.concatenate(x) for x in zip(*found))
                pair, count = np.unique(row.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
                edge = np.searchsorted(pair >> BUCKET_BITS, np.arange(block.n + 1))
                total = np.maximum(np.bincount(row, minlength=block.n), 1)
                share = (count / total[pair >> BUCKET_BITS]).astype(np.float32)
                lists = [pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pa.array(x)) for x in ((pair & ((1 << BUCKET_BITS) - 1)).astype(np.int32), share)]
                yield pa.record_batch([*lists, batch.column(1).slice(block.first, block.n)], names=["buckets", "shares", "label"])

    table = rows.orderBy("doc_id").select("text", F.col("label").cast("int")).mapInArrow(run, "buckets array<int>, shares array<float>, label int").toArrow()
    if not len(table):
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    lists = [[x.values.to_numpy(zero_copy_only=False) for x in table.column(c)] for c in ("buckets", "shares")]
    return train(*lists, table.column("label").to_numpy())


def score_quality(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """doc_id, key columns and the probability of good quality for each row of ``docs`` (doc_id, text).

    Null and empty texts have no features and get the probability that the bias alone gives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for block in text_blocks(batch.column(3)):
                total, count = np.zeros(block.n), np.zeros(block.n)
                for bucket, row in features(block):
                    total += np.bincount(row, weights[bucket], block.n)
                    count += np.bincount(row, minlength=block.n)
                scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -500, 500))))
            yield pa.record_batch([*batch.columns[:3], pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["doc_id", "key_id", "key_text", "score"])

    key = row_key()
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", key[0].alias("key_id"), key[1].alias("key_text"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, key_id long, key_text long, score double")


def fitted_on_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The classifier for ``quality`` of ``labels``, fitted on documents that are not held out."""
    chosen = labelled_sample(labels.where(~is_held_out() & F.col("quality").isin(0, 1)), "quality", TRAINING_DOCUMENTS)
    chosen = chosen.select("doc_id", F.col("quality").alias("label")).dropDuplicates(["doc_id"])
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the rows that the classifier rejects (probability of good quality under one half)."""
    weights, bias = fitted_on_labels(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    rejected = score_quality(docs, weights, bias).where("score < 0.5")
    return keep_rows(docs, rejected.select("key_id", "key_text").distinct(), "left_anti")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labels of documents that are not held out."""
    docs = read(spark, source_dir, "documents")
    scored = score_quality(docs, *fitted_on_labels(docs, read(spark, source_dir, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
