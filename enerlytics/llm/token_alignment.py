"""Alignment of two tokenizers over the same texts, and how often their tokens go together.

Both tokenizers spell the same bytes, so a text falls into groups between the offsets where a token of each ends. These shared
cuts are found by divide and conquer: a stretch is cut at a common end near its middle, found by bisecting the other side's
ends, and both halves are cut further. A stretch without a common end inside is a group. Many stretches of many texts
are worked on at once with numpy.

The last tokens of a group are linked. Links are counted per pair of tokens over the whole corpus, and each text is told how
common its links are. Frequent pairs are looked up in a table of bounded size that every task has; the others, none of
which can be hot, are joined by a shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.byte_bpe import PATTERN
from enerlytics.llm.hashing import text_blocks
from enerlytics.llm.rows import read, written

#: Texts are encoded in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 250_000
#: Rows whose links a worker looks up at once.
BATCH_ROWS = 256
#: Pairs that every task knows; each takes 17 bytes.
FREQUENT_PAIRS = 500_000


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level vocabulary in the ``tokenizers`` format; every text gets a blank in front.

    Its ids must follow the order of its merges. They are then ranks, with which ``tiktoken`` gives the same ids in a quarter
    of the time.
    """

    def __init__(self, content: bytes):
        model, alphabet = json.loads(content)["model"], byte_level_alphabet()
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the ids of this vocabulary do not follow its merges")
        ranks = {bytes(map(alphabet.__getitem__, name)): i for name, i in model["vocab"].items() if i < 256 + len(merged)}
        self.token = sorted(ranks, key=ranks.__getitem__)
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.library.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A sentencepiece vocabulary with byte fallback, which puts a blank in front by itself."""

    def __init__(self, content: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self.library.id_to_piece(i) for i in range(len(self.library))]
        self.token = [bytes([int(n[3:5], 16)]) if self.library.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


#: Larger than any place of a common end.
NOWHERE = np.int64(2**63 - 1)


def ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + size[i] - 1`` of every i, one after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group in order, the number of A tokens and of B tokens up to its end.

    ``a_ends`` and ``b_ends`` are ascending byte offsets. Text i has the tokens ``a_bounds[i]`` to ``a_bounds[i + 1]`` and
    those of B likewise; both sides of a text end together.
    """
    stretch = np.stack([a_bounds[:-1], a_bounds[1:], b_bounds[:-1], b_bounds[1:]]).astype(np.int32)
    stretch = stretch[:, stretch[1] > stretch[0]]
    reach = np.zeros(stretch.shape[1], np.int32)
    groups = []
    while stretch.shape[1]:
        one = (stretch[1] - stretch[0] == 1) | (stretch[3] - stretch[2] == 1)
        groups.append(stretch[1::2, one])
        stretch, reach = stretch[:, ~one], reach[~one]
        if not stretch.shape[1]:
            break
        middle = (stretch[0] + stretch[1]) // 2 - 1
        first, last = np.maximum(stretch[0], middle - reach), np.minimum(stretch[1] - 2, middle + reach)
        near = ragged(first, last - first + 1)
        other = np.searchsorted(b_ends, a_ends[near])
        start = np.cumsum(last - first + 1) - (last - first + 1)
        # Of each stretch's common ends, the nearest to its middle; its place is kept in the low bits.
        place = np.abs(near - np.repeat(middle, last - first + 1)) << 32 | np.arange(len(near))
        place[b_ends[other] != a_ends[near]] = NOWHERE
        place = np.minimum.reduceat(place, start)
        hit = place != NOWHERE
        place = place[hit] & 0xFFFFFFFF
        whole = ~hit & (first == stretch[0]) & (last == stretch[1] - 2)
        groups.append(stretch[1::2, whole])
        # Stretches stay in text order, which keeps the search in the other side's ends fast.
        times = 2 * hit + (~hit & ~whole)
        low = (np.cumsum(times) - times)[hit]
        stretch, reach = np.repeat(stretch, times, axis=1), np.repeat(2 * reach + 1, times)
        stretch[1, low] = stretch[0, low + 1] = near[place] + 1
        stretch[3, low] = stretch[2, low + 1] = other[place] + 1
        reach[low] = reach[low + 1] = 0
    ends = np.concatenate(groups, axis=1) if groups else np.zeros((2, 0), np.int32)
    return tuple(ends[:, np.argsort(ends[0])])


def align_texts(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """The groups of each row of ``docs`` (doc_id, text; other columns are ignored).

    Columns: doc_id, n_a and n_b (tokens of either side), ``groups`` (``a1,a2|b1;a3|b2,b3``: decimal ids, groups apart by
    semicolons), and ``link_a`` and ``link_b``, the last tokens of every group. Null and empty texts have no tokens, nor has
    a text whose tokens do not spell a blank and the text exactly. Repeated rows are aligned each; an empty table gives
    an empty one. A text may be as long as a row can be. The files are read on the driver and travel with the tasks.
    """
    content = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            content.append(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevel(content[0]), Pieces(content[1])
        sizes = [np.array([len(t) for t in side.token]) for side in sides]
        a_names = np.array([f"{i}{mark}" for mark in ",|" for i in range(len(sizes[0]))], object)
        b_names = np.array([f"{i}{mark}" for mark in (",", ";", "") for i in range(len(sizes[1]))], object)
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                texts = [t or "" for t in batch.column(1).slice(block.first, block.n).to_pylist()]
                coded = [side.encode(texts) for side in sides]
                for i, text in enumerate(texts):  # the byte-level side spells every text
                    if not text or b"".join(map(sides[1].token.__getitem__, coded[1][i])) != b" " + text.encode():
                        coded[0][i] = coded[1][i] = []
                bounds = [np.cumsum([0, *map(len, ids)]) for ids in coded]
                a, b = (np.concatenate([np.array(own, np.int32) for own in ids]) for ids in coded)
                a_cut, b_cut = shared_cuts(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]), *bounds)
                last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                last_a[a_cut - 1], last_b[b_cut - 1] = 1, 1
                last_b[bounds[1][1:][np.diff(bounds[1]) > 0] - 1] = 2
                parts = np.empty(len(a) + len(b), object)
                before_a = np.diff(b_cut, prepend=0).cumsum() - np.diff(b_cut, prepend=0)
                parts[np.arange(len(a)) + np.repeat(before_a, np.diff(a_cut, prepend=0))] = a_names[a + last_a * len(sizes[0])]
                parts[np.arange(len(b)) + np.repeat(a_cut, np.diff(b_cut, prepend=0))] = b_names[b + last_b * len(sizes[1])]
                ends = (bounds[0] + bounds[1]).tolist()
                groups = ["".join(parts[i:j].tolist()) for i, j in zip(ends, ends[1:])]
                links = pa.array(np.searchsorted(a_cut, bounds[0], side="right").astype(np.int32))
                yield pa.record_batch(
                    [batch.column(0).slice(block.first, block.n), *(pa.array(np.diff(n)) for n in bounds), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(links, pa.array(a[a_cut - 1])), pa.ListArray.from_arrays(links, pa.array(b[b_cut - 1]))],
                    names=["doc_id", "n_a", "n_b", "groups", "link_a", "link_b"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, groups string, link_a array<int>, link_b array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): the links of each pair in all of ``aligned``, and whether no other A token has more links with this B token."""
    links = aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("link")).select("link.link_a", "link.link_b")
    counts = written(links.groupBy(F.col("link_a").alias("a"), F.col("link_b").alias("b")).agg(F.count("*").alias("n")), "pair-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # one row per entry of a vocabulary
    return counts.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def link_commonness(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned``, a written table, with ``n_links``, ``n_best`` (links of a B token with its most frequent partner) and
    ``count_sum`` (corpus-wide links of the pair, summed over the row's links) in place of the links."""
    counts = pair_counts(aligned)
    top = counts.orderBy(F.desc("n"), "a", "b").limit(frequent_pairs).toArrow()
    key = (top["a"].to_numpy().astype(np.int64) << 32) | top["b"].to_numpy()
    order = np.argsort(key)
    known = key[order], top["n"].to_numpy()[order], top["best"].to_numpy()[order]
    shared = aligned.sparkSession.sparkContext.broadcast(known)
    kept = [c for c in aligned.columns if c not in ("link_a", "link_b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, count, best = shared.value
        for batch in (whole.slice(i, BATCH_ROWS) for whole in batches for i in range(0, whole.num_rows, BATCH_ROWS)):
            a, b = batch.column("link_a"), batch.column("link_b")
            links = (a.flatten().to_numpy().astype(np.int64) << 32) | b.flatten().to_numpy()
            n_links = a.value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), n_links)
            at = np.minimum(np.searchsorted(key, links), max(len(key) - 1, 0))
            found = key[at] == links if len(key) else np.zeros(len(links), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, values in zip(sums, (best, count)):
                np.add.at(total, row[found], values[at[found]])
            rest = pa.array(np.searchsorted(row[~found], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), pa.array(n_links.astype(np.int64)), *map(pa.array, sums), pa.ListArray.from_arrays(rest, pa.array(links[~found]))],
                names=[*kept, "n_links", "n_best", "count_sum", "rest"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    summed = aligned.mapInArrow(run, f"{fields}, n_links long, n_best long, count_sum long, rest array<long>")
    summed = written(summed.withColumn("row", F.monotonically_increasing_id()), "link-sums")
    rare = summed.select("row", F.explode("rest").alias("link")).groupBy("row", "link").agg(F.count("*").alias("uses"))
    pair = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long")).alias("link")
    rare = rare.join(counts.select(pair, "n", "best"), "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("more_best"), F.sum(F.col("uses") * F.col("n")).alias("more_sum")
    )
    total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return summed.join(rare, "row", "left").select(*kept, "n_links", total("n_best", "more_best"), total("count_sum", "more_sum"))


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the vocabularies byte_bpe_50k and piece_bpe_32k cut each of ``documents``, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_texts(read(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = written(aligned.select("doc_id", "n_a", "n_b", digest, "link_a", "link_b"), "alignment")
    return link_commonness(aligned).select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
