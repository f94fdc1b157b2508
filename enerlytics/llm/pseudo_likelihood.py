"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network sees the two words before and the two after a masked one, adds a learned vector for each place and word, and
predicts the masked word's class through a softmax. The most frequent words are classes of their own; all others share
classes by hash. A word is as likely as its class times its share of the occurrences of that class in all documents, so the
vocabulary is every word of the corpus. A document's score is the sum of the log-probabilities of all its words.

The shares reach the documents through shuffles, never as a whole vocabulary: documents are dealt into parts, each part asks
once for each of its words, and gets the shares of just those words back.

Training masks every word of every document once. In each round the tasks start from one common model, train on their documents of that
round and return their model; Spark averages the models by the number of words behind them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlytics.llm.hashing import Block, Words, find_words, text_blocks
from enerlytics.llm.rows import read, written

#: Words with a class of their own, buckets for the rest (a power of two), places seen around a word, and vector length.
FREQUENT = 192
BUCKET_BITS = 6
PLACES = (-2, -1, 1, 2)
DIMENSIONS = 16
CLASSES = FREQUENT + (1 << BUCKET_BITS)
ROUNDS = 2
BATCH = 1024
RATE = 0.5
#: Words with a shared class that a part holds before the next one begins.
PART_WORDS = 2_000_000

SHAPES = ((len(PLACES), CLASSES + 1, DIMENSIONS), (DIMENSIONS, CLASSES), (CLASSES,))
SIZES = [int(np.prod(s)) for s in SHAPES]


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent words of all texts; equal counts go to the smaller hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_words(block).hash for block in text_blocks(batch.column(0))]
            word, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.record_batch({"word": word.view(np.int64), "n": n})

    counts = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").collect()
    return np.sort(np.array([r[0] for r in top], np.int64).view(np.uint64))


def word_classes(block: Block, frequent: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, the class of each, and the classes around it; beyond the text's ends stands the class CLASSES."""
    words = find_words(block)
    kind = (words.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) + FREQUENT
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words.hash), len(frequent) - 1)
        kind = np.where(frequent[at] == words.hash, at.astype(np.int32), kind)
    n, reach = len(kind), max(PLACES)
    padded, row = np.full(n + 2 * reach, CLASSES, np.int32), np.full(n + 2 * reach, -1)
    padded[reach : reach + n], row[reach : reach + n] = kind, words.row
    around = np.stack([np.where(row[reach + p : reach + p + n] == words.row, padded[reach + p : reach + p + n], CLASSES) for p in PLACES])
    return words, kind, around


def unpack(model: np.ndarray) -> list[np.ndarray]:
    return [part.reshape(shape) for part, shape in zip(np.split(model, np.cumsum(SIZES)[:-1]), SHAPES)]


def hidden(vectors: np.ndarray, around: np.ndarray) -> np.ndarray:
    total = vectors[0, around[0]]
    for p in range(1, len(PLACES)):
        total += vectors[p, around[p]]
    return np.tanh(total)


def train_step(model: list[np.ndarray], kind: np.ndarray, around: np.ndarray, rate: float) -> None:
    """One step of gradient descent on a batch of masked words, in place."""
    vectors, output, bias = model
    state = hidden(vectors, around)
    error = state @ output
    error += bias
    np.exp(error, out=error)
    error *= rate / len(kind) / (error @ np.ones((CLASSES, 1), np.float32))
    error[np.arange(len(kind)), kind] -= rate / len(kind)
    back = (error @ output.T) * (1 - state * state)
    output -= state.T @ error * 4
    bias -= np.ones(len(kind), np.float32) @ error * 4
    # The vectors' changes are summed per place and class, one dimension after the other.
    slot = (around + np.arange(len(PLACES))[:, None] * (CLASSES + 1)).ravel()
    change = [np.bincount(slot, b, len(PLACES) * (CLASSES + 1)) for b in np.tile(back.T.astype(np.float64), len(PLACES))]
    vectors -= (4 * DIMENSIONS * np.stack(change, axis=1)).reshape(vectors.shape).astype(np.float32)


def log_likelihood(model: list[np.ndarray], kind: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class given the words around it."""
    out = np.empty(len(kind), np.float32)
    for i in range(0, len(kind), 4 * BATCH):
        some = slice(i, i + 4 * BATCH)
        score = hidden(model[0], around[:, some]) @ model[1] + model[2]
        out[some] = score[np.arange(len(score)), kind[some]]
        out[some] -= np.log(np.exp(score, out=score).sum(axis=1))
    return out


def masked_words(n: int, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Places of ``n`` words in batches, each word in one of them, in random order."""
    order = random.permutation(n)
    for i in range(0, n, BATCH):
        yield order[i : i + BATCH]


def fit(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Train the network on every word of ``docs`` (text), a share of the documents in each round."""
    random = np.random.default_rng(3)
    model = np.concatenate([random.normal(0, 0.1, SIZES[0] + SIZES[1]), np.zeros(SIZES[2])]).astype(np.float32)
    for turn in range(ROUNDS):
        start, rate = model, RATE / (1 + turn)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = unpack(start.copy()), 0
            mask = np.random.default_rng(5)
            for batch in batches:
                for block in text_blocks(batch.column(0)):
                    _, kind, around = word_classes(block, frequent)
                    for some in masked_words(len(kind), mask):
                        train_step(own, kind[some], around[:, some], rate * len(some) / BATCH)
                    seen += len(kind)
            if seen:
                value = np.concatenate([p.ravel() for p in own]).astype(np.float64)
                yield pa.record_batch({"place": np.arange(len(value)), "value": value * seen, "seen": np.full(len(value), seen)})

        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        mean = share.mapInArrow(run, "place long, value double, seen long").groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()
        if len(mean):
            model = mean.sort_values("place")["value"].to_numpy(np.float32)
    return model


def class_scores(docs: DataFrame, frequent: np.ndarray, model: np.ndarray) -> DataFrame:
    """Documents and words of each part, in one table.

    A document has doc_id, n_words, the summed log-probability of its words' classes, and ``places``: for each of its words
    with a shared class, the word's place in the part (32-bit integers). A word has its hash, its place and its count ``n``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = unpack(model), TaskContext.get().partitionId() << 32
        held: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, kinds, around = word_classes(block, frequent)
                shared = kinds >= FREQUENT
                total = np.bincount(words.row, log_likelihood(own, kinds, around), block.n)
                held.append((
                    batch.column(0).slice(block.first, block.n), np.bincount(words.row, minlength=block.n), total,
                    words.hash[shared], np.bincount(words.row[shared], minlength=block.n),
                ))
                if sum(len(h[3]) for h in held) >= PART_WORDS:
                    yield from rows(part, *zip(*held))
                    held, part = [], part + 1
        if held:
            yield from rows(part, *zip(*held))

    def rows(part: int, ids: tuple, count: tuple, total: tuple, hashes: tuple, size: tuple) -> Iterator[pa.RecordBatch]:
        word, place, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        ids, bounds = pa.concat_arrays(ids), np.concatenate([[0], np.cumsum(np.concatenate(size))]) * 4
        places = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(place.astype(np.int32))])
        columns = {
            "doc_id": ids, "n_words": pa.array(np.concatenate(count).astype(np.int64)), "log_likelihood": pa.array(np.concatenate(total)), "places": places,
            "word": pa.array(word.view(np.int64)), "place": pa.array(np.arange(len(word), dtype=np.int32)), "n": pa.array(n.astype(np.int64)),
        }
        for length, filled in ((len(ids), list(columns)[:4]), (len(word), list(columns)[4:])):
            for i in range(0, length, 10_000):
                m = min(10_000, length - i)
                some = {name: c.slice(i, m) if name in filled else pa.nulls(m, c.type) for name, c in columns.items()}
                yield pa.record_batch({"part": pa.array(np.full(m, part)), "is_word": pa.array(np.full(m, "word" in filled)), **some})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"part long, is_word boolean, doc_id {kind}, n_words long, log_likelihood double, places binary, word long, place int, n long",
    )


def score_documents(docs: DataFrame, frequent: np.ndarray, model: np.ndarray) -> DataFrame:
    """doc_id, n_words, the summed log-probability of all words, and its mean, for each row of ``docs`` (doc_id, text).

    A word's share of its class is counted over all of ``docs``. Texts without words, null ones included, have sum and mean 0.
    """
    found = written(class_scores(docs, frequent, model), "likelihoods")
    words = found.where("is_word").select("part", "place", "word", "n")
    bucket = F.shiftrightunsigned("word", 64 - BUCKET_BITS).cast("int")
    sizes = np.ones(1 << BUCKET_BITS)
    for row in words.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n")).collect():
        sizes[row["bucket"]] = row["n"]
    size = F.get(F.array(*[F.lit(float(x)) for x in sizes]), bucket)
    shares = words.select("part", "place", F.log(F.sum("n").over(Window.partitionBy("word")) / size).alias("share"))

    def run(own: pa.Table, asked: pa.Table) -> pa.Table:
        share = np.zeros(asked.num_rows)
        share[asked.column("place").to_numpy()] = asked.column("share").to_numpy()
        count, total = own.column("n_words").to_numpy(), own.column("log_likelihood").to_numpy().copy()
        for i, places in enumerate(own.column("places")):
            total[i] += share[np.frombuffer(places.as_buffer(), np.int32)].sum()
        return pa.table({"doc_id": own.column("doc_id"), "n_words": count, "log_likelihood": total, "mean_log_likelihood": total / np.maximum(count, 1)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = found.where("not is_word").select("part", "doc_id", "n_words", "log_likelihood", "places")
    return scored.groupBy("part").cogroup(shares.groupBy("part")).applyInArrow(run, f"doc_id {kind}, n_words long, log_likelihood double, mean_log_likelihood double")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    frequent = frequent_words(docs)
    return score_documents(docs, frequent, fit(docs, frequent))
