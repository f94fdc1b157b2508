"""Near-duplicate documents by the Jaccard similarity of their word five-grams.

1. Each text becomes a min-hash signature, cut into bands; documents with the same n-gram set are one node from here on.
2. A shuffle on the band hashes links every node to the smallest node of each of its buckets, never all pairs of a bucket.
   The connected nodes are a cluster of candidates: two texts that share any band are in the same one.
3. Clusters are verified on the full n-gram sets. A large cluster is cut into blocks, and each pair of blocks is a task of
   its own, so no cluster has to fit into one task. A task counts links and returns one spanning edge per node.
4. The components of the verified links are the classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.components import components
from enerlytics.llm.hashing import Block, find_words, mix, text_blocks, word_grams
from enerlytics.llm.rows import keep_rows, read, row_key, written

GRAM = 5
SIMILARITY = 0.8
#: Wanted chance that two texts of just that similarity share a band, and the most hash functions to spend on it.
RECALL = 0.999
HASHES = 210
#: N-grams that one verification task holds of each of its two blocks.
BLOCK_GRAMS = 1_500_000
#: Clustered nodes that may be broadcast to fetch their texts; beyond that both sides are shuffled.
BROADCAST_NODES = 200_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: as many rows as the hash functions allow while the recall is met."""
    found = [(math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows) for rows in range(1, 33)]
    return max((x for x in found if x[0] * x[1] <= hashes), key=lambda x: x[1])


def gram_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes (40 bits) of all texts of a block, and where each text's begin.

    A text of fewer words is a single n-gram of all of them; one without words, of its bytes. An empty text has none.
    """
    words = find_words(block)
    value, at = word_grams(words, GRAM)
    row = words.row[at]
    short = np.flatnonzero((np.bincount(row, minlength=block.n) == 0) & (np.diff(block.bounds) > 0))
    if len(short):
        edge = np.searchsorted(words.row, [short, short + 1])
        whole = [words.hash[a:b].tobytes() if b > a else block.data[block.bounds[i] : block.bounds[i + 1]].tobytes() for i, a, b in zip(short, *edge)]
        digest = b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in whole)
        value, row = np.concatenate([value, np.frombuffer(digest, np.uint64)]), np.concatenate([row, short])
    grams = np.sort(row.astype(np.uint64) << np.uint64(40) | value >> np.uint64(24))
    grams = grams[np.concatenate([[True], grams[1:] != grams[:-1]])] if len(grams) else grams
    edge = np.searchsorted(grams >> np.uint64(40), np.arange(block.n + 1, dtype=np.uint64))
    return grams & np.uint64((1 << 40) - 1), edge


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, key columns, node, grams, bands) of each row; rows without text have no node."""
    bands, rows = choose_bands()
    random = np.random.default_rng(11)
    factor = random.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    flip = random.integers(0, 2**32, bands * rows, np.uint32)
    place = mix(np.arange(1, rows + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                grams, edge = gram_sets(block)
                size = np.diff(edge)
                full = np.flatnonzero(size)
                node, signature = np.zeros(block.n, np.uint64), np.zeros((len(full), bands * rows), np.uint64)
                if len(full):
                    node[full] = mix(np.add.reduceat(mix(grams), edge[full]) + size[full].astype(np.uint64))
                    low = grams.astype(np.uint32)
                    for i in range(bands * rows):
                        signature[:, i] = np.minimum.reduceat((low ^ flip[i]) * factor[i], edge[full])
                band = np.zeros((block.n, bands), np.uint64)
                band[full] = mix((mix(signature).reshape(-1, bands, rows) * place).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(block.n + 1, dtype=np.int32) * bands), pa.array(band.view(np.int64).ravel()))
                yield pa.record_batch([
                    *(c.slice(block.first, block.n) for c in batch.columns[:3]), pa.array(node.view(np.int64), mask=size == 0), pa.array(size.astype(np.int64)), lists,
                ], names=["doc_id", "key_id", "key_text", "node", "grams", "bands"])

    key = row_key()
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows_in = docs.select("doc_id", key[0].alias("key_id"), key[1].alias("key_text"), "text")
    return rows_in.mapInArrow(run, f"doc_id {kind}, key_id long, key_text long, node long, grams long, bands array<long>")


def linked_members(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, across: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of each n-gram set, and the first set that it is connected with.

    ``across`` counts only pairs whose sides differ, else all pairs count.
    """
    n, size = len(sets), np.array([len(s) for s in sets])
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    shared = np.bincount(gram)[gram] > 1
    gram, owner = gram[shared], owner[shared]
    edge = np.searchsorted(owner, np.arange(n + 1))
    full = np.flatnonzero(np.diff(edge))
    mark, links, label = np.zeros(gram.max(initial=0) + 1, np.int32), np.zeros(n, np.int64), np.arange(n)
    for i in full:
        own = gram[edge[i] : edge[i + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[gram], edge[full])
        mark[own] = 0
        near = full[common >= similarity * (size[i] + size[full] - common) - 1e-9]
        near = near[(near != i) & (side[near] != side[i])] if across else near[near != i]
        links[i] = copies[near].sum()
        groups = np.unique(label[near])
        if len(groups) and (len(groups) > 1 or groups[0] != label[i]):
            label[np.isin(label, np.append(groups, label[i]))] = min(groups[0], label[i])
    return links, label


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """The class of each row of ``docs`` (doc_id, text): doc_id, key columns, class_id, n_links and is_first.

    ``class_id`` is the smallest doc_id of the documents connected by similarities of at least ``similarity``; ``n_links``
    counts the other documents that are so similar to this one, copies included. Words are lower-cased; null and empty
    texts are like no other and make a class of their own. Repeated rows are copies of each other. ``is_first`` marks the row
    of the smallest doc_id of each class, null ids last and equal ids by the hash of their text, with all rows that repeat it.
    """
    spark = docs.sparkSession
    rows = written(sketches(docs), "sketches")
    node = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("least"), F.min(F.struct(F.isnull("doc_id").alias("no_id"), "key_id", "key_text")).alias("key"), F.first("grams").alias("grams"), F.first("bands").alias("bands")
    )
    band = node.select("node", F.explode("bands").alias("band"))
    bucket = band.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = band.join(bucket, "band").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    cluster = components(edges)
    known = node.drop("bands").join(cluster, "node")
    weight = known.groupBy("component").agg(F.sum("grams").alias("total")).select("component", F.ceil(F.col("total") / block_grams).cast("int").alias("blocks"), "total")
    known = written(known.join(weight, "component").select("node", "copies", "component", "blocks", "grams", "key.key_id", "key.key_text"), "clusters")
    size = known.agg(F.count("*"), F.sum("grams")).first()
    groups = max(1, math.ceil((size[1] or 0) / block_grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                grams, edge = gram_sets(block)
                lists = pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pa.array(grams.astype(np.int64)))
                yield pa.record_batch([lists, *(c.slice(block.first, block.n) for c in batch.columns[1:])], names=["set", "node", "copies", "component", "blocks"])

    key = row_key()
    texts = docs.select(key[0].alias("key_id"), key[1].alias("key_text"), "text")
    wanted = F.broadcast(known) if size[0] <= BROADCAST_NODES else known
    full = texts.join(wanted, ["key_id", "key_text"]).select("text", "node", "copies", "component", "blocks").mapInArrow(run, "set array<long>, node long, copies long, component long, blocks int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = full.withColumn("own", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = cells.select(
        "set", "node", "copies", "component", (F.col("own") > F.col("other")).alias("side"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).alias("cell"),
        (F.col("own") == F.col("other")).alias("within"),
    )

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("node", "ascending")])
        component, nodes, copies = (table.column(c).to_numpy() for c in ("component", "node", "copies"))
        side, within, sets = table.column("side").to_numpy(), table.column("within").to_numpy(), table.column("set").combine_chunks()
        bounds, grams = sets.offsets.to_numpy(), sets.values.to_numpy()
        start = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1]]))
        links, label = np.zeros(len(nodes), np.int64), nodes.copy()
        for a, b in zip(start, np.append(start[1:], len(nodes))):
            _, one = np.unique(nodes[a:b], return_index=True)  # repeated rows fetch a text twice
            one += a
            n, first = linked_members([grams[bounds[i] : bounds[i + 1]] for i in one], copies[one], side[one], not within[a], similarity)
            links[one], label[one] = n, nodes[one[first]]
        return pa.table({"node": nodes, "linked": label, "links": links})

    found = written(cells.groupBy("cell").applyInArrow(verify, "node long, linked long, links long"), "links")
    classes = components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    part = node.select("node", "copies", "least", "key").join(classes, "node", "left").join(links, "node", "left")
    part = part.withColumn("component", F.coalesce("component", "node"))
    least = part.groupBy("component").agg(F.min("least").alias("class_id"), F.min("key").alias("first"))
    part = part.drop("key").join(least, "component").select("node", "class_id", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    is_first = (F.col("key_id") == F.col("first.key_id")) & (F.col("key_text") == F.col("first.key_text"))
    return rows.join(part, "node", "left").select(
        "doc_id", "key_id", "key_text", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(is_first, F.lit(True)).alias("is_first"),
    )


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with exactly one row of each class of near-duplicates: the one with the smallest doc_id.

    Null ids come last, equal ids go by the hash of their text, and rows equal in both by their other columns. Rows with null
    or empty texts all stay.
    """
    linked = near_duplicates(docs.select("doc_id", "text")).where("n_links > 0")
    keys = linked.groupBy("key_id", "key_text").agg(F.first("is_first").alias("is_first"), F.count("*").alias("n"))
    keys = written(keys.where("not is_first or n > 1"), "copies")
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    repeated = keep_rows(docs, keys.where("is_first"), "left_semi")
    row, order = F.struct(*[F.col(f"`{name}`") for name in docs.columns]), F.to_json(F.struct(F.lit(0).alias("_"), *others))
    one = repeated.groupBy(*row_key()).agg(F.min_by(row, order).alias("row")).select("row.*")
    return keep_rows(docs, keys, "left_anti").unionByName(one)


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read(spark, source_dir, "documents").select("doc_id", "text")).drop("key_id", "key_text", "is_first")
