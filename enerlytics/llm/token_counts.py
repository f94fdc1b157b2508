"""Exact token counts from a tokenizer vocabulary compiled into a finite-state transducer.

Byte-pair merging has two properties that make it finite-state. A row of tokens is the result for its text exactly if every two
neighbours stay apart when their joined text is merged on its own; and so the last token of each prefix is unique. A state
holds, for every place where a token may still be open, the text read since, the token before it, and how many tokens the
present prefix has beyond the prefix up to there. Reading a character leads to the next state and is annotated with the
change in the number of tokens. States and transitions are derived from the vocabulary's merges when a text first needs them.

Where no piece of the vocabulary holds two neighbouring characters, each state leads to the same next one. A chunk of a long
text is thus a map with a constant middle: the characters up to its first such seam, the tokens emitted between, and the
characters from its last seam on. Chunks are read by different tasks, and the maps of a text are composed in the chunks' order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.rows import read

#: Longer texts are cut into chunks of so many characters, which different tasks read.
CHUNK_CHARS = 1 << 20
TOKEN_LIMIT = 4096
#: States that a worker keeps (about 1 kB each); it compiles anew beyond that.
KEPT_STATES = 200_000
#: A character that is in no piece: one token of its own, with a seam on both sides.
CUT = "\0"


class State(dict):
    """Transitions by character: the next state and the change in the number of tokens."""

    __slots__ = ("starts", "machine")

    def __init__(self, starts: tuple[tuple[str, str, int], ...], machine: Transducer):
        self.starts, self.machine = starts, machine

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.machine.transition(self.starts, char)
        return step


class Transducer:
    """The counting transducer of a sentencepiece BPE vocabulary with byte fallback and without normalisation rules."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(len(library))
        if sum(map(library.is_byte, ids)) != 256:
            raise ValueError("the vocabulary has no byte fallback")
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.score = {library.id_to_piece(i).replace("▁", " "): library.get_score(i) for i in plain}
        if any(CUT in piece for piece in self.score):
            raise ValueError("the vocabulary has a piece with a null character")
        self.beginnings = {piece[:k] for piece in self.score for k in range(1, len(piece))}
        self.neighbours = {piece[k - 1 : k + 1] for piece in self.score for k in range(1, len(piece))}
        self.forget()

    def forget(self) -> None:
        self.known_apart: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, State] = {}
        self.start = State((("", "", 0),), self)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text: the neighbours with the best joined piece are merged first, the leftmost among equals."""
        parts = list(text)
        while pairs := [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]:
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow ``before``; an empty ``before`` stands for any token that cannot merge with it."""
        known = self.known_apart.get((before, token))
        if known is None:
            known = self.known_apart[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def transition(self, starts: tuple[tuple[str, str, int], ...], char: str) -> tuple[State, int]:
        """``starts`` lists the open places, the earliest first: text since, token before, tokens of the present prefix less those up to there, negated."""
        token, gain, still_open = None, 0, []
        for since, before, behind in starts:
            text = since + char
            if not since and before and before[-1] + char not in self.neighbours:
                before = ""
            if token is None and (text in self.score or not since) and self.apart(before, text):
                token, gain = text, behind + (1 if text in self.score else len(char.encode()))
            if text in self.beginnings:
                still_open.append((text, before, behind))
        key = (*((text, before, behind - gain) for text, before, behind in still_open), ("", token, 0))
        if key not in self.states:
            self.states[key] = State(key, self)
        return self.states[key], gain

    def tokens(self, text: str) -> int:
        """Number of tokens of ``text``, read from the start state."""
        if len(self.states) > KEPT_STATES:
            self.forget()
        state, total = self.start, 0
        for char in text.replace("▁", " "):
            state, gain = state[char]
            total += gain
        return total

    def state_map(self, chunk: str) -> tuple[int, str]:
        """Tokens emitted between the first and the last seam, less one for the cut, and the open text: head, cut, tail.

        A chunk without a seam is open as a whole. Maps compose by adding the first and joining the second parts.
        """
        chunk = chunk.replace("▁", " ")
        seam = lambda i: chunk[i - 1 : i + 1] not in self.neighbours
        first = next(filter(seam, range(1, len(chunk))), None)
        if first is None:
            return 0, chunk
        last = next(filter(seam, range(len(chunk) - 1, 0, -1)))
        return self.tokens(chunk[first:last]) - 1, chunk[:first] + CUT + chunk[last:]


@lru_cache(maxsize=1)
def transducer(model: bytes) -> Transducer:
    """The compiled vocabulary, kept by a Python worker from task to task."""
    return Transducer(model)


def count_tokens(docs: DataFrame, model_path: str, chunk: int = CHUNK_CHARS) -> DataFrame:
    """doc_id, n_bytes and n_tokens of each row of ``docs`` (doc_id, text), as the library counts whole texts.

    No begin or end tokens are added and special strings inside a text are ordinary text. Null and empty texts have no
    tokens; repeated rows are counted each; an empty table gives an empty one, and further columns are ignored. Texts of more
    than ``chunk`` characters are cut, and their chunks dealt to all tasks. ``model_path`` is read on the driver and sent along,
    so executors need no file.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            counts = pa.array([machine.tokens(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.record_batch([*batch.columns[:-1], counts], names=[*batch.schema.names[:-1], "n_tokens"])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            emitted, unread = zip(*(machine.state_map(t.as_py()) for t in batch.column("text"))) if batch.num_rows else ((), ())
            columns = [*batch.columns[:-1], pa.array(emitted, pa.int64()), pa.array(unread, pa.string())]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "emitted", "open"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    # The library puts a blank before every text that is not empty.
    blank = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("").alias("text")
    short = docs.where(~long).select("doc_id", n_bytes, blank).mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")

    text = ["doc_id", "n_bytes", "mark"]
    chunks = docs.where(long).select("doc_id", n_bytes, F.xxhash64("text").alias("mark"), blank)
    chunks = chunks.select(*text, "text", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(chunk))).alias("at"))
    chunks = chunks.select(*text, "at", F.substring("text", F.col("at"), F.lit(chunk)).alias("text")).repartition(*text, "at")
    maps = chunks.mapInArrow(mapped, f"doc_id {kind}, n_bytes long, mark long, at int, emitted long, open string")
    maps = maps.groupBy(*text, "at", "emitted", "open").count()
    whole = maps.groupBy(*text).agg(
        F.max("count").alias("copies"), F.sum("emitted").alias("emitted"),
        F.array_join(F.array_sort(F.collect_list(F.struct("at", "open")))["open"], "").alias("text"),
    ).select("doc_id", "n_bytes", "copies", "emitted", "text")
    whole = whole.mapInArrow(counted, f"doc_id {kind}, n_bytes long, copies long, emitted long, n_tokens long")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    whole = whole.select("doc_id", "n_bytes", (F.col("n_tokens") + F.col("emitted")).alias("n_tokens"), copies.alias("copy"))
    return short.unionByName(whole.drop("copy"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of ``documents`` under the vocabulary piece_bpe_32k.model, marking those over the context limit."""
    counts = count_tokens(read(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
