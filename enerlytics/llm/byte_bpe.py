"""Byte-level BPE encoding and decoding of whole texts, built up from halves.

Tokens form a monoid: the encoding of a text follows from the encodings of its halves. Halves are cut again down to short
leaves. Where two neighbours meet, only a window around the seam is encoded again. It grows until it begins and ends at a
break: a blank or line feed after a character that is no white space. The split pattern never matches across a break
and looks at nothing before it, so tokens on the other side of one cannot change. Without breaks the window grows to both
halves, which is right for any text. Decoding concatenates the bytes of the halves.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.rows import read

#: How these vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1024
LEAF_TOKENS = 4096
FIRST_WINDOW = 32
#: Texts or tokens that a worker turns into one Arrow batch.
BATCH_BYTES = 4_000_000

BREAK = re.compile(r"\S[ \n]")


class ByteBPE:
    """A vocabulary given as the content of a rank file: base64 tokens with their ids."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        ids = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
        self.leaf = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={}).encode_ordinary
        self.leaf_chars = leaf_chars
        self.token = {number: token for token, number in ids.items()}
        self.size = {number: len(token) for token, number in ids.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text`` from those of its two parts, which meet at ``middle``."""
        reach = FIRST_WINDOW
        while True:
            low, high = max(0, middle - reach), min(len(text), middle + reach)
            before = [m.start() + 1 for m in BREAK.finditer(text, low, middle + 1)]
            after = BREAK.search(text, middle - 1, high)
            if (before or low == 0) and (after or high == len(text)):
                break
            reach *= 4
        begin, end = before[-1] if before else 0, after.start() + 1 if after else len(text)
        keep, skip = len(left), 0
        surplus = len(text[begin:middle].encode())
        while surplus > 0:
            keep -= 1
            surplus -= self.size[left[keep]]
        surplus = len(text[middle:end].encode())
        while surplus > 0:
            surplus -= self.size[right[skip]]
            skip += 1
        return left[:keep] + self.leaf(text[begin:end]) + right[skip:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.token.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """doc_id and ids (array of int) of each row of ``docs`` (doc_id, text; other columns are ignored).

    The ids are those that the tokenizer library gives for the whole text, without special tokens. Null and empty texts
    have an empty array, repeated rows are encoded each, and an empty table gives an empty one. A text may be as long as
    a row can be. ``ranks_path`` is read on the driver and travels with the tasks.
    """
    ranks = _file(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteBPE(ranks, leaf_chars)
        for batch in batches:
            first, ids, ends = 0, [], [0]
            for row, text in enumerate(batch.column(1), 1):
                ids.append(np.array(vocabulary.encode(text.as_py() or ""), np.int32))
                ends.append(ends[-1] + len(ids[-1]))
                if ends[-1] * 4 >= BATCH_BYTES or row == batch.num_rows:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                    yield pa.record_batch([batch.column(0).slice(first, row - first), lists], names=["doc_id", "ids"])
                    first, ids, ends = row, [], [0]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids spell, as column ``decoded``; a null array spells nothing."""
    ranks = _file(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteBPE(ranks)
        for batch in batches:
            first, texts, size = 0, [], 0
            for row, ids in enumerate(batch.column(1), 1):
                texts.append(vocabulary.decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []))
                size += len(texts[-1])
                if size >= BATCH_BYTES or row == batch.num_rows:
                    part = batch.slice(first, row - first)
                    yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])
                    first, texts, size = row, [], 0

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digests of the tokens of ``documents`` under the vocabulary byte_bpe_multi_50k, and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = decode_tokens(encode_texts(read(spark, source_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
