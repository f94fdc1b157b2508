"""Ranked search, byte-level BPE and token alignment against plain calculations, on rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from enerlytics.llm import byte_bpe, ranked_search, token_alignment
from enerlytics.llm.rows import read
from tests.conftest import MEDIUM, SMALL, assert_same_rows, run_sql

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    """Invented texts with white space, scripts, control characters and special strings in odd places."""
    r = random.Random(3)
    part = ["a", "'", "'s", "'re", "don't", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\xa0", "　", "12", "é", "ß", "́", "漢字", "😀", "<s>", "<|endoftext|>", "!?", "_", "Sol", "mira"]
    mixed = ["".join(r.choice(part) for _ in range(r.randint(1, 400))) for _ in range(60)]
    return [None, "", " ", "\n", "x" * 3000, "漢字かな" * 500, " " * 2000, "a▁b", "é" * 999, "same text", "same text", "word " * 5000, *mixed]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id", 0, None)], "doc_id long, text string, score long, ids string").repartition(3)


def library(path: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("leaf_chars", [1, 7, 64, byte_bpe.LEAF_CHARS])
def test_tokens_equal_the_library_and_decode_to_the_text(spark, docs, leaf_chars):
    plain = library(RANKS)
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, RANKS, leaf_chars), RANKS)
    got = {r.doc_id: r for r in coded.collect()}
    for i, text in enumerate(made_up_texts()):
        assert got[i].ids == plain.encode_ordinary(text or ""), (leaf_chars, text)
        assert bytes(got[i].decoded) == (text or "").encode()
    assert len(got) == docs.count() and bytes(got[None].decoded) == b"no id"


def test_long_text_and_empty_table(spark, docs):
    words = ["sol", "'ve", "mira", "42", "é", "!"]
    text = " ".join(random.Random(5).choices(words, k=900_000))
    one = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = byte_bpe.encode_texts(one, RANKS).select(F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)).first()[0]
    assert row == hashlib.sha256(",".join(map(str, library(RANKS).encode_ordinary(text))).encode()).hexdigest()
    none = docs.where("false")
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(none, RANKS), RANKS).count() == 0


@pytest.mark.parametrize("folder", [SMALL, MEDIUM])
def test_ranked_documents_equal_the_statement(spark, folder):
    got = ranked_search.benchmark_documents(spark, folder).toPandas()
    assert_same_rows(got, run_sql(folder, ranked_search.RANKED_DOCUMENTS_SQL), ["item_id", "rank"])


def test_ranked_documents_with_ties_and_odd_rows(spark):
    # Made-up texts: ties, repeated rows, a null id, and a query with over 64 terms.
    many = " ".join(f"t{i}" for i in range(90))
    texts = [(1, "sol mira"), (2, "SOL mira"), (2, "SOL mira"), (None, "sol mira"), (3, None), (4, "!"), (5, many), (6, many + " sol"), (7, "é t1 t1"), (8, "")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, score int").repartition(4)
    items = spark.createDataFrame([("a", "sol"), ("a", "sol"), ("b", many), ("c", None), (None, "É é"), ("d", "unknown")], "item_id string, text string")
    got = ranked_search.best_documents(docs, items, best=4)
    rows = {(r.item_id, r["rank"]): r.doc_id for r in got.collect()}
    assert [rows.get(("a", k)) for k in (1, 2, 3, 4)] == [1, 2, 2, None] and rows["b", 1] == 5 and rows["b", 2] == 6 and rows["b", 3] == 7
    assert rows[None, 1] == 7 and not {"c", "d"} & {k[0] for k in rows}
    again = ranked_search.best_documents(docs, items, best=4, pass_terms=5)
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))
    assert ranked_search.best_documents(docs.where("false"), items).count() == ranked_search.best_documents(docs, items.where("false")).count() == 0


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Groups and links by walking along both token sequences."""
    a_side, b_side = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    alphabet, result = token_alignment.byte_level_alphabet(), []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False)
        b = b_side.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in t) for t in a.tokens]
        b_names = [b_side.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[1:-1], 16)]) if b_side.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, b_names)]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            result.append((0, 0, "", []))
            continue
        a_end, b_end = dict(zip(np.cumsum([*map(len, a_bytes)]).tolist(), range(len(a.ids)))), dict(zip(np.cumsum([*map(len, b_bytes)]).tolist(), range(len(b))))
        i = j = 0
        groups, links = [], []
        for end in sorted(a_end.keys() & b_end.keys()):
            groups.append(",".join(map(str, a.ids[i : a_end[end] + 1])) + "|" + ",".join(map(str, b[j : b_end[end] + 1])))
            i, j = a_end[end] + 1, b_end[end] + 1
            links.append((a.ids[i - 1], b[j - 1]))
        result.append((len(a.ids), len(b), ";".join(groups), links))
    return result


@pytest.mark.parametrize("frequent_pairs", [0, 5, token_alignment.FREQUENT_PAIRS])
def test_alignment_equals_a_plain_walk(spark, docs, tmp_path, frequent_pairs):
    token_alignment.align_texts(docs.where("doc_id is not null"), BYTE_LEVEL, PIECES).write.parquet(str(tmp_path / "aligned"))
    aligned = spark.read.parquet(str(tmp_path / "aligned"))
    got = {r.doc_id: r for r in token_alignment.link_commonness(aligned, frequent_pairs).collect()}
    want = plain_alignment(made_up_texts())
    count = Counter(link for row in want for link in row[3])
    most: Counter = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        sums = len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)
        assert (got[i].n_a, got[i].n_b, got[i].groups, got[i].n_links, got[i].n_best, got[i].count_sum) == (n_a, n_b, groups, *sums), i
    assert len(got) == len(want) and sum(r.n_links for r in got.values()) > 1000


def test_alignment_of_an_empty_table(spark, docs, tmp_path):
    token_alignment.align_texts(docs.where("false"), BYTE_LEVEL, PIECES).write.parquet(str(tmp_path / "aligned"))
    assert token_alignment.link_commonness(spark.read.parquet(str(tmp_path / "aligned"))).count() == 0


def test_registered_columns(spark):
    assert token_alignment.document_alignment(spark, SMALL).count() == byte_bpe.document_tokens(spark, SMALL).count() == read(spark, SMALL, "documents").count()
