"""Exact removal of byte strings that occur more than once in a corpus, with suffix arrays.

Every window of ``SPAN`` bytes is assigned to the smallest ``ANCHOR``-byte hash inside it, which depends on nothing but the
window's bytes: equal windows always have equal anchors. Neighbouring windows with one anchor form a segment. A segment
whose anchor occurs nowhere else has no repeated window; of segments with equal bytes one copy stands for all. What is
left is dealt out by anchor to shards. Each shard sorts its suffixes (Larsson and Sadakane's refinement by doubling) and finds
common prefixes (Kasai's rule); an anchor with very many different segments is spread over several shards, which are
merged by binary search of one shard's windows in the other's suffix array.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.hashing import BASE, BASE_INVERSE, BYTE_VALUE, mix, powers, text_blocks
from enerlytics.llm.rows import free_name, read, row_key, written
from enerlytics.llm.suffix_array import common_prefixes, find, suffix_array

SPAN = 200
ANCHOR = 40
#: Bytes of text that a shard sorts, and the most segments of one anchor that it takes.
SHARD_BYTES = 1_000_000
SHARD_SEGMENTS = 3_000
#: Windows are looked for in stretches of this many bytes, so that a position fits beside its hash.
STRETCH = 1 << 19
PLACE = np.uint64((1 << 24) - 1)


def segments(data: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of a stretch: first window, number of windows, anchor hash and hash of the segment's bytes.

    ``row`` tells each byte's text; a window never crosses two texts.
    """
    n = len(data) - SPAN + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(BASE, len(data)), out=total[1:])
    back = powers(BASE_INVERSE, len(data))
    anchor = mix((total[ANCHOR:] - total[:-ANCHOR]) * back[: len(data) - ANCHOR + 1])
    least = (anchor & ~PLACE) | np.arange(len(anchor), dtype=np.uint64)
    reach, wanted = 1, SPAN - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & PLACE).astype(np.int64)
    inside = row[:n] == row[SPAN - 1 :]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | (row[1:n] != row[: n - 1])
    first = np.flatnonzero(new)
    end = np.cumsum(inside)
    count = np.diff(np.append(end[first] - 1, end[-1])) if len(first) else first
    return first, count, anchor[place[first]], mix((total[first + count + SPAN - 1] - total[first]) * back[first])


def find_segments(docs: DataFrame) -> DataFrame:
    """(key columns, start, n, anchor, content) of every segment of ``docs`` (key_id, key_text, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in text_blocks(batch.column(2), STRETCH):
                row = np.repeat(np.arange(block.n, dtype=np.int32), np.diff(block.bounds))
                for at in range(0, max(1, len(block.data) - SPAN + 1), STRETCH):
                    part = slice(at, at + STRETCH + SPAN - 1)
                    first, count, anchor, content = segments(block.data[part], row[part])
                    own = row[at + first]
                    yield pa.record_batch({
                        "key_id": ids[block.first + own], "key_text": texts[block.first + own], "start": at + first - block.bounds[own],
                        "n": count.astype(np.int32), "anchor": anchor.view(np.int64), "content": content.view(np.int64),
                    })

    return docs.select("key_id", "key_text", "text").mapInArrow(run, "key_id long, key_text long, start long, n int, anchor long, content long")


def repeated_windows(data: np.ndarray, bounds: np.ndarray, count: np.ndarray, searched: np.ndarray) -> np.ndarray:
    """Marks the windows of a shard that occur more than once in it.

    ``data`` holds the segments' bytes one after the other, ``bounds`` where each begins, ``count`` how many windows it has.
    Segments marked ``searched`` are another shard's: they are looked for in the suffix array of the rest, and only
    pairs across the two count.
    """
    size = np.diff(bounds)
    window = np.repeat(np.tile([True, False], len(count)), np.stack([count, size - count], axis=1).ravel())
    theirs = np.repeat(searched, size)
    own = data[~theirs]
    order = suffix_array(own)
    start_of_group = common_prefixes(own, order, SPAN) < SPAN
    group = np.cumsum(start_of_group, dtype=np.int32) - 1
    is_window = window[~theirs][order]
    out = np.zeros(len(data), bool)
    if searched.any():
        at = np.flatnonzero(window & theirs)
        place = find(own, order, data, at, SPAN)
        seen, known = np.zeros(len(order), bool), np.zeros(len(order), bool)
        seen[group[place[place >= 0]]] = True
        known[group[is_window]] = True
        out[at[place >= 0]] = known[group[place[place >= 0]]]
        marked = is_window & seen[group]
    else:
        marked = is_window & (np.bincount(group[is_window], minlength=len(order))[group] > 1)
    out[np.flatnonzero(~theirs)[order[marked]]] = True
    return out


def runs(marks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set marks that stay within one stretch of ``bounds``: stretch, start within it, and length."""
    edge = np.zeros(len(marks) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(marks & (edge[:-1] | ~np.concatenate([[False], marks[:-1]])[: len(marks)]))
    end = np.flatnonzero(marks & (edge[1:] | ~np.concatenate([marks[1:], [False]])[: len(marks)])) + 1
    own = np.searchsorted(bounds, start, side="right") - 1
    return own, start - bounds[own], end - start


def repeated_spans(docs: DataFrame, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """(key columns, start, n): runs of ``n`` window starts whose SPAN bytes also occur elsewhere in ``docs``.

    ``docs`` has key_id, key_text and text. Texts shorter than SPAN bytes, null and empty ones have no window. Repeated rows
    repeat each other's windows.
    """
    found = written(find_segments(docs), "segments")
    often = written(found.groupBy("anchor").count().where("count > 1").select("anchor"), "often")  # a plain table, so that a hot anchor's join can be split
    found = written(found.join(often, "anchor", "left_semi"), "repeated-anchors")
    content = found.groupBy("anchor", "content", "n").agg(F.count("*").alias("copies"), F.min(F.struct("key_id", "key_text", "start")).alias("first"))
    content = written(content, "contents")
    whole = found.join(content.where("copies > 1").select("anchor", "content", "n"), ["anchor", "content", "n"], "left_semi").select("key_id", "key_text", "start", "n")
    rivals = content.groupBy("anchor").agg(F.count("*").alias("rivals"), F.min("copies").alias("fewest")).where("rivals > 1 and fewest = 1")
    split = rivals.select("anchor", F.ceil(F.col("rivals") / shard_segments).cast("int").alias("blocks"))
    sorted_in = content.join(split, "anchor").select("anchor", "n", "copies", "blocks", F.pmod("content", F.col("blocks")).cast("int").alias("own"), "first.*")
    total = sorted_in.agg(F.sum(F.col("n").cast("long") + SPAN - 1)).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    wanted = sorted_in.groupBy("key_id", "key_text").agg(F.collect_list(F.struct("start", "n", "anchor", "copies", "blocks", "own")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, rows = batch.column(2)[i].as_py().encode(), batch.column(3)[i].values
                start, n = rows.field("start").to_numpy(), rows.field("n").to_numpy()
                ids = [pa.array(np.full(len(rows), batch.column(c)[i].as_py())) for c in (0, 1)]
                cuts = pa.array([text[a:b] for a, b in zip(start, start + n + SPAN - 1)], pa.binary())
                yield pa.record_batch([*ids, cuts, *(rows.field(c) for c in ("start", "n", "anchor", "copies", "blocks", "own"))], names=["key_id", "key_text", "bytes", "start", "n", "anchor", "copies", "blocks", "own"])

    parts = docs.join(wanted, ["key_id", "key_text"]).select("key_id", "key_text", "text", "wanted").mapInArrow(
        cut, "key_id long, key_text long, bytes binary, start long, n int, anchor long, copies long, blocks int, own int"
    )
    parts = parts.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "key_id", "key_text", "bytes", "start", "n", "copies", (F.col("own") > F.col("other")).alias("searched"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("anchor"), F.lit(shards))).otherwise(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))).alias("shard"),
    )

    def merge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        text = table.column("bytes").combine_chunks().cast(pa.large_binary())
        data, bounds = np.frombuffer(text.buffers()[2], np.uint8), np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1]
        searched = table.column("searched").to_numpy()
        marks = repeated_windows(data[: bounds[-1]], bounds, table.column("n").to_numpy(), searched & (not searched.all()))
        own, start, n = runs(marks, bounds)
        once = table.column("copies").to_numpy()[own] == 1
        own, start, n = own[once], start[once], n[once]
        return pa.table({"key_id": table.column("key_id").to_numpy()[own], "key_text": table.column("key_text").to_numpy()[own], "start": table.column("start").to_numpy()[own] + start, "n": n.astype(np.int32)})

    part = parts.groupBy("shard").applyInArrow(merge, "key_id long, key_text long, start long, n int")
    return whole.unionByName(part)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the bytes covered by repeated strings of SPAN bytes.

    Returns doc_id, key columns, n_bytes, n_removed, n_spans (maximal removed runs), the digest of the remaining bytes, and
    these as text; a character that was cut apart is left out of the text, not of the digest. Null counts as empty.
    """
    key = row_key()
    rows = docs.select("doc_id", key[0].alias("key_id"), key[1].alias("key_text"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(rows.select("key_id", "key_text", "text")).groupBy("key_id", "key_text").agg(F.collect_set(F.struct("start", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(3), batch.column(4)):
                text = text.as_py().encode()
                size, removed, count = len(text), 0, 0
                if spans.is_valid:
                    change = np.zeros(size + 1, np.int32)
                    start, n = spans.values.field("start").to_numpy(), spans.values.field("n").to_numpy()
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + SPAN - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed, count = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((size, removed, count, hashlib.sha256(text).hexdigest(), text.decode(errors="ignore")))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([*batch.columns[:3], *(pa.array([r[k] for r in out], t) for k, t in enumerate(kinds))], names=["doc_id", "key_id", "key_text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, ["key_id", "key_text"], "left").select("doc_id", "key_id", "key_text", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, key_id long, key_text long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    )


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with repeated strings removed from their texts; a column n_chars is counted anew.

    Documents that are nothing but repeated strings stay, with an empty text.
    """
    a, b, c = (free_name(docs, x) for x in ("key_id", "key_text", "kept"))
    key = row_key()
    kept = remove_repeats(docs.select("doc_id", "text")).where("n_removed > 0").select(F.col("key_id").alias(a), F.col("key_text").alias(b), F.col("kept").alias(c)).dropDuplicates([a, b])
    joined = docs.withColumns({a: key[0], b: key[1]}).join(kept, [a, b], "left")
    changed = F.col(c).isNotNull()
    new = {"text": F.when(changed, F.col(c)).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(c).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return joined.select(*[new[n].alias(n) if n in new else F.col(f"`{n}`") for n in docs.columns])


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What exact-substring removal takes from each document, with a digest of what stays."""
    return remove_repeats(read(spark, source_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
