"""Variable-capacity best-fit packing of documents into training sequences.

Documents longer than the largest permitted sequence are cut first. The pieces are spread over groups by a hash, as many
groups as the amount of text asks for, and each group is packed on its own: the longest piece first, into the open sequence
with the least room that still holds it. When none does, the permitted length with the least expected cost for each packed
character is opened. At the end every sequence is cut down to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.rows import read

#: Permitted sequence lengths in characters, and what a sequence costs beyond its length.
LENGTHS = (2048, 4096, 8192, 16384)
OVERHEAD = 64
#: Characters that are packed together; more only fills the last few sequences of a group better.
GROUP_CHARS = 12_000_000


def pack(sizes: Sequence[int], lengths: Sequence[int], overhead: int = OVERHEAD) -> tuple[list[int], list[int]]:
    """Bin of each item and capacity of each bin. ``sizes`` fall and none is over the largest of ``lengths``.

    The permitted lengths are optimised jointly: packing is tried with the largest one, two, ... of them left out
    where the items allow it, and the cheapest outcome stands; among equals the one with more lengths.
    """
    lengths, best = sorted(lengths), None
    for allowed in (lengths[:k] for k in range(len(lengths), 0, -1) if not sizes or lengths[k - 1] >= sizes[0]):
        place, used, room, rest = [], [], [], sum(sizes)
        capacity: list[int] = []
        for size in sizes:
            rest -= size
            at = bisect_left(room, (size, -1))
            if at < len(room):
                free, b = room.pop(at)
            else:
                free = min((c for c in allowed if c >= size), key=lambda c: ((c + overhead) / min(c, size + rest), c))
                b = len(used)
                used.append(0)
                capacity.append(free)
            place.append(b)
            used[b] += size
            if free > size:
                insort(room, (free - size, b))
        capacity = [lengths[bisect_left(lengths, u)] for u in used]
        cost = sum(capacity) + overhead * len(capacity)
        if best is None or cost < best[0]:
            best = cost, place, capacity
    return best[1], best[2]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, group_chars: int = GROUP_CHARS) -> DataFrame:
    """One row per training sequence: sequence_id, capacity, used, its parts (doc_id, start, length) in order, and the text.

    ``docs`` has doc_id and text. Every character of every text is in exactly one sequence; starts count from 0. Null and
    empty texts have nothing to pack and are in no sequence. Repeated rows are packed each.
    """
    longest = max(lengths)
    total = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    groups = max(1, math.ceil(total / group_chars))
    cuts = F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(longest)))
    pieces = docs.where(F.length("text") > 0).select("doc_id", "text", cuts.alias("start"))
    pieces = pieces.select(
        "doc_id", F.col("start").cast("long").alias("start"), F.substring("text", F.col("start") + 1, F.lit(longest)).alias("text"),
    ).withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "text"), F.lit(groups)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        texts = table.column("text").to_pylist()
        size = np.array([len(t) for t in texts])
        ids, start = table.column("doc_id").to_pylist(), table.column("start").to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (-size[i], ids[i] is None, ids[i] or 0, start[i], texts[i]))
        place, capacity = pack([int(size[i]) for i in order], lengths)
        parts: list[list[int]] = [[] for _ in capacity]
        for i, b in zip(order, place):
            parts[b].append(i)
        number = table.column("group")[0].as_py() << 32
        part = pa.list_(pa.struct([("doc_id", table.schema.field("doc_id").type), ("start", pa.int64()), ("length", pa.int64())]))
        return pa.table({
            "sequence_id": pa.array([number + b for b in range(len(parts))], pa.int64()),
            "capacity": pa.array(capacity, pa.int64()),
            "used": pa.array([int(size[p].sum()) for p in parts], pa.int64()),
            "parts": pa.array([[{"doc_id": ids[i], "start": start[i], "length": int(size[i])} for i in p] for p in parts], part),
            "text": pa.array(["".join(texts[i] for i in p) for p in parts], pa.string()),
        })

    return pieces.groupBy("group").applyInArrow(run, f"sequence_id long, capacity long, used long, parts array<struct<doc_id:{kind},start:long,length:long>>, text string")


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` as packed training sequences."""
    return pack_documents(docs.select("doc_id", "text"))


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences."""
    return pack_documents(read(spark, source_dir, "documents").select("doc_id", "text"))
