"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a word is the sum over all
ways to cut it into pieces, found with the forward algorithm; a text is as likely as its words together.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlytics.llm.hashing import BASE, BYTE_VALUE, WORD_BYTE, find_words, mix, text_blocks
from enerlytics.llm.decontamination import words_of
from enerlytics.llm.rows import read
from enerlytics.llm.sampling import is_held_out, labelled_sample

#: Labelled documents per language that the piece probabilities are estimated on.
TRAINING_DOCUMENTS = 3000
#: Words of up to this many bytes are scored side by side; longer ones one by one, this many bytes at a time.
WORD_BYTES = 32
PART_BYTES = 1 << 16
#: Low bits of a hash that tell quickly whether it can be a piece.
SIEVE = np.uint64((1 << 19) - 1)
UNKNOWN = "und"
BLANK = 32


def piece_bytes(library: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    """The text that piece ``i`` stands for; a leading blank marks the start of a word."""
    if library.is_byte(i):
        return bytes([int(library.id_to_piece(i)[1:-1], 16)])
    return library.id_to_piece(i).replace("▁", " ").encode()


class Pieces(NamedTuple):
    """Piece probabilities: sorted hashes of the pieces, probabilities by piece and language, and the longest piece in bytes."""

    keys: np.ndarray
    weight: np.ndarray
    longest: int


def learn_pieces(rows: DataFrame, model: bytes) -> tuple[list[str], Pieces]:
    """The languages of ``rows`` (text, lang) and their piece probabilities; without any language, no languages.

    Counts come from the public tokenizer's own segmentation; half a count is added to each piece.
    Pieces that no lower-cased word can hold are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        counts: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                words = b" ".join(words_of(text.as_py())).decode(errors="replace")
                counts.setdefault(lang.as_py(), Counter()).update(library.encode(words, num_threads=1))
        for lang, own in counts.items():
            yield pa.record_batch({"lang": [lang] * len(own), "piece": list(own), "n": list(own.values())})

    found = rows.select("text", "lang").mapInArrow(run, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    languages = sorted(found["lang"].unique())
    texts = [piece_bytes(library, i) for i in range(len(library))]
    weight = np.full((len(texts), len(languages)), 0.5)
    weight[found["piece"], np.searchsorted(languages, found["lang"])] += found["n"]
    if not languages:
        return [], Pieces(np.zeros(0, np.uint64), weight, 0)
    spelled = re.compile(rb" |( ?[0-9a-z\x80-\xff]+)").fullmatch
    usable = np.array([spelled(t) is not None and not library.is_control(i) and not library.is_unknown(i) for i, t in enumerate(texts)])
    weight = weight[usable] / weight[usable].sum(axis=0)
    keys = np.array([hash_bytes(t) for t, u in zip(texts, usable) if u], np.uint64)
    unique, first = np.unique(keys, return_inverse=True)
    merged = np.zeros((len(unique), len(languages)))
    np.add.at(merged, first, weight)  # a byte and a one-letter piece may spell the same text
    return languages, Pieces(unique, merged, max(len(t) for t, u in zip(texts, usable) if u))


def hash_bytes(text: bytes) -> np.uint64:
    value = 0
    for b in text:
        value = (value * BASE + int(BYTE_VALUE[b])) % 2**64
    return mix(np.array([value], np.uint64))[0]


def word_likelihood(spelled: np.ndarray, length: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Log-probability of each word in each language, summed over all its segmentations.

    ``spelled`` has one word per row (bytes, padded) and is sorted by falling ``length``, so that the words that reach a
    position are the first rows. A forward step adds, for each piece that may end there, the sum so far times its probability.
    """
    (n, width), (keys, weight, longest) = spelled.shape, pieces
    possible = np.zeros(int(SIEVE) + 1, bool)
    possible[keys & SIEVE] = True
    sums = np.zeros((width + 1, n, weight.shape[1]))
    sums[0] = 1.0
    value, reach = BYTE_VALUE[spelled], [int(np.searchsorted(-length, -i, side="right")) for i in range(width + 1)]
    gram = np.zeros((width, n), np.uint64)  # gram[s]: hash of the bytes from s to the present end
    for end in range(1, width + 1):
        m = reach[end]
        for start in range(max(0, end - longest), end):
            gram[start, :m] = gram[start, :m] * np.uint64(BASE) + value[:m, end - 1]
            key = mix(gram[start, :m])
            known = np.flatnonzero(possible[key & SIEVE])  # most runs of bytes are no piece
            at = np.minimum(np.searchsorted(keys, key[known]), len(keys) - 1)
            own = keys[at] == key[known]
            sums[end, known[own]] += sums[start, known[own]] * weight[at[own]]
    return np.log(np.maximum(sums[length, np.arange(n)], 1e-300))


def long_word_likelihood(word: np.ndarray, pieces: Pieces) -> np.ndarray:
    """As :func:`word_likelihood`, for one word (bytes) of any length.

    Only the sums that a piece can still reach are kept, scaled so that they neither vanish nor overflow.
    """
    keys, weight, longest = pieces
    sums, scale = [np.ones(weight.shape[1])], 0.0
    for begin in range(0, len(word), PART_BYTES):
        text = word[max(0, begin - longest) : begin + PART_BYTES]
        fresh, value, gram = min(begin, longest), BYTE_VALUE[text], np.zeros(len(text), np.uint64)
        ending: list[list[tuple[int, int]]] = [[] for _ in text]
        for size in range(1, min(longest, len(text)) + 1):
            gram = gram[: len(text) - size + 1] * np.uint64(BASE) + value[size - 1 :]
            key = mix(gram)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            for start in np.flatnonzero(keys[at] == key).tolist():
                ending[start + size - 1].append((size, at[start]))
        for known in ending[fresh:]:
            sums.append(sum((sums[-size] * weight[piece] for size, piece in known), np.zeros(weight.shape[1])))
            if len(sums) > 2 * longest:
                most = max(s.max() for s in sums[-longest:]) or 1.0
                sums, scale = [s / most for s in sums[-longest:]], scale + np.log(most)
    return np.log(np.maximum(sums[-1], 1e-300)) + scale


def identify(docs: DataFrame, languages: list[str], pieces: Pieces) -> DataFrame:
    """doc_id, the likeliest of ``languages`` and its probability, for each row of ``docs`` (doc_id, text).

    Null texts and texts without any letter are ``und`` with probability 0, and so is every text if there are no languages.
    Equal likelihoods go to the first language.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for block in text_blocks(batch.column(1), 1 << 22):
                total, lettered = np.zeros((block.n, len(languages))), np.zeros(block.n, bool)
                words = find_words(block)
                size = words.end - words.start
                if len(size):
                    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
                    start, length = words.start[first], size[first]
                    order = np.argsort(-length, kind="stable")
                    scored = np.zeros((len(first), len(languages)))
                    n_long = np.count_nonzero(length > WORD_BYTES)
                    for i in order[:n_long]:
                        scored[i] = long_word_likelihood(np.append(np.uint8(BLANK), WORD_BYTE[block.data[start[i] : start[i] + length[i]]]), pieces)
                    for some in np.array_split(order[n_long:], len(order) // 20_000 + 1):
                        if not len(some):
                            continue
                        size = length[some]
                        spelled = np.zeros((len(some), size.max() + 1), np.uint8)
                        spelled[:, 0] = BLANK
                        column = np.arange(size.max())
                        inside = column < size[:, None]
                        spelled[:, 1:][inside] = WORD_BYTE[block.data[(start[some][:, None] + column)[inside]]]
                        scored[some] = word_likelihood(spelled, size + 1, pieces)
                    for k in range(len(languages)):
                        total[:, k] = np.bincount(words.row, scored[which, k], block.n)
                    letters = (block.data | 32) - 97 < 26
                    lettered = np.diff(np.concatenate([[0], np.cumsum(letters)])[block.bounds]) > 0
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(c.isalpha() for c in block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode())
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                names += [languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores.append(np.where(lettered, share, 0.0))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out and name one."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    learned = learn_pieces(labelled_sample(docs.where(~is_held_out()), "lang", TRAINING_DOCUMENTS), model)
    return identify(docs, *learned).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
