"""Ranked lexical search: the best documents for each of many queries, found by the set of query terms that they hold.

Documents stay where they are read. A worker indexes a batch of them: one bitmap per query term tells which documents hold
it. For a query, terms too weak to matter by themselves are set aside, the bitmaps of the others are joined to the
candidates, and the bits of all terms, read document by document, are the candidates' presence masks. Documents with one
mask form a group with a known maximum score. Groups are scored exactly from the highest maximum down, until it falls below
the last of the best scores found. Each task returns its best documents per query, and a window ranks those.

All scores are integers. A term's weight comes from the number of documents that hold it, its share in a document from its
occurrences there and the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlytics.llm.hashing import find_words, text_blocks
from enerlytics.llm.rows import read

BEST = 20
#: Query terms that are searched for in one pass over the documents; further queries take further passes.
PASS_TERMS = 1_000_000
#: Stands for a null document id: last among equal scores.
LAST_ID = 2**63 - 1

RANKED_DOCUMENTS_SQL = r"""WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
uses AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM uses, totals GROUP BY term),
shares AS (
  SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))) AS share
  FROM uses JOIN weights USING (term) JOIN lengths USING (doc_id), totals),
scores AS (SELECT item_id, doc_id, sum(share)::BIGINT AS score FROM asked JOIN shares USING (term) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""


class Queries(NamedTuple):
    """The terms of some queries: distinct term hashes in order and, query after query, term numbers with their counts."""

    ids: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray
    term: np.ndarray
    count: np.ndarray


class Postings(NamedTuple):
    """Query terms in a batch of documents, by term and document, and the words of each document."""

    term: np.ndarray
    doc: np.ndarray
    uses: np.ndarray
    n_words: np.ndarray


def postings(column: pa.Array, hashes: np.ndarray) -> Postings:
    """Index a text column for the sorted term ``hashes``."""
    keys, uses, n_words = [], [], np.zeros(len(column), np.int64)
    for block in text_blocks(column):
        words = find_words(block)
        n_words[block.first : block.first + block.n] = np.bincount(words.row, minlength=block.n)
        at = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
        own = hashes[at] == words.hash
        key, n = np.unique(at[own] * len(column) + words.row[own] + block.first, return_counts=True)
        keys.append(key)
        uses.append(n)
    key, n = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, uses))
    order = np.argsort(key, kind="stable")
    return Postings(key[order] // max(len(column), 1), key[order] % max(len(column), 1), n[order], n_words)


def query_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, n): hashed terms of each query; texts that share an id are one query, repeated rows count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = find_words(block)
                yield pa.record_batch([batch.column(0).take(pa.array(words.row + block.first)), pa.array(words.hash.view(np.int64))], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").distinct().mapInArrow(run, f"item_id {kind}, term long")
    return found.groupBy("item_id", "term").agg(F.count("*").alias("n"))


def gather(terms: DataFrame) -> Queries:
    """The queries of one pass on the driver: at most about ``PASS_TERMS`` rows."""
    table = terms.toArrow().combine_chunks()
    ids = pa.concat_arrays(table["item_id"].chunks or [pa.array([], table["item_id"].type)]).dictionary_encode("encode")
    hashes, term = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
    item = ids.indices.to_numpy()
    order = np.argsort(item, kind="stable")
    bounds = np.searchsorted(item[order], np.arange(len(ids.dictionary) + 1))
    return Queries(ids.dictionary, hashes, bounds, term[order], table["n"].to_numpy()[order])


def term_counts(docs: DataFrame, hashes: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a word, their words, and how many documents hold each term: sums over all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            found = postings(batch.column(0), shared.value)
            total[:-2] += np.bincount(found.term, minlength=len(shared.value))
            total[-2:] += (np.count_nonzero(found.n_words), found.n_words.sum())
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["at", "n"])

    sums = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(hashes) + 2, np.int64)
    total[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


class Shelf:
    """The best documents of each query so far."""

    def __init__(self, queries: Queries, weight: np.ndarray, best: int):
        self.queries, self.weight, self.best = queries, weight, best
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)

    def floor(self, query: int) -> int:
        """A document that scores less cannot be among the best."""
        scores = self.found[query][0]
        return int(scores[-1]) if len(scores) == self.best else 1

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.found[query][0], scores]), np.concatenate([self.found[query][1], docs])
        order = np.lexsort((docs, -scores))
        order = order[scores[order] > 0][: self.best]
        self.found[query] = scores[order], docs[order]

    def search(self, found: Postings, doc_ids: np.ndarray, mean_words: tuple[int, int]) -> None:
        """Take the documents of one batch into account. ``mean_words`` are all documents and all their words."""
        if not len(found.term):
            return
        n_docs = len(doc_ids)
        size = 75 + 25 * found.n_words * mean_words[0] // mean_words[1]
        share = self.weight[found.term] * (1_000_000_000 * found.uses // (1000 * found.uses + 12 * size[found.doc]))
        key = found.term * n_docs + found.doc
        present, first = np.unique(found.term, return_index=True)
        highest = np.maximum.reduceat(share, first)
        held = np.zeros((len(present), n_docs), bool)
        held[np.repeat(np.arange(len(present)), np.diff([*first, len(key)])), found.doc] = True
        bitmap = np.packbits(held, axis=1)
        del held
        for query in range(len(self.queries.ids)):
            part = slice(*self.queries.bounds[query : query + 2])
            row = np.minimum(np.searchsorted(present, self.queries.term[part]), len(present) - 1)
            own = present[row] == self.queries.term[part]
            row, count = row[own], self.queries.count[part][own]
            order = np.argsort(highest[row] * count)
            row, count = row[order], count[order]
            most = highest[row] * count
            strong = row[np.cumsum(most) >= self.floor(query)]
            if not len(strong):
                continue
            docs = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmap[strong], axis=0), count=n_docs))
            bits = np.unpackbits(bitmap[row], axis=1, count=n_docs)[:, docs]
            masks = np.ascontiguousarray(np.packbits(bits, axis=0).T)
            _, example, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
            ceiling = most @ bits[:, example].astype(np.int64)
            rank = np.argsort(-ceiling[group], kind="stable")
            docs, bits, ceiling = docs[rank], bits[:, rank], ceiling[group][rank]
            at, step = 0, 4 * self.best
            while at < len(docs) and ceiling[at] >= self.floor(query):
                term, doc = np.nonzero(bits[:, at : at + step])
                scores = np.zeros(len(docs[at : at + step]), np.int64)
                np.add.at(scores, doc, share[np.searchsorted(key, present[row[term]] * n_docs + docs[at + doc])] * count[term])
                self.add(query, scores, doc_ids[docs[at : at + step]])
                at, step = at + step, 2 * step


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, pass_terms: int = PASS_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` rows of ``docs`` (doc_id, text) for each query of ``items`` (item_id, text).

    Terms are runs of ASCII letters, digits and non-ASCII characters, A to Z in lower case. Equal scores rank by
    ascending doc_id, a null id last; rows that share an id are ranked each. Null and empty texts hold no term and are
    never found, a query without known terms has no rows, and empty tables give an empty result. Terms are compared by
    64-bit hashes. Whole texts are read, a few megabytes at a time.
    """
    spark = docs.sparkSession
    terms = query_terms(items)
    n_passes = max(1, -(-terms.count() // pass_terms))
    kinds = {name: frame.schema[name].dataType.simpleString() for frame, name in ((items, "item_id"), (docs, "doc_id"))}
    ranked = None
    for number in range(n_passes):
        queries = gather(terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_passes)) == number))
        n_docs, n_words, holders = term_counts(docs, queries.hashes) if len(queries.hashes) else (0, 0, np.zeros(0))
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        shared = spark.sparkContext.broadcast((queries, weight))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, totals=(n_docs, n_words)) -> Iterator[pa.RecordBatch]:
            queries, weight = shared.value
            shelf = Shelf(queries, weight, best)
            for batch in batches:
                if len(queries.hashes):
                    shelf.search(postings(batch.column(1), queries.hashes), batch.column(0).fill_null(LAST_ID).to_numpy(), totals)
            query = np.repeat(np.arange(len(shelf.found)), [len(f[0]) for f in shelf.found])
            scores, ids = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in shelf.found)]) for i in (0, 1))
            yield pa.record_batch([queries.ids.take(pa.array(query)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"item_id {kinds['item_id']}, doc_id long, score long")
        ranked = part if ranked is None else ranked.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).cast(kinds["doc_id"]).alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best rows of ``documents`` for the text of each ``benchmark`` item."""
    return best_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
