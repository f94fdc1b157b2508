"""Corpus operators against brute force, exact round trips and held-out labels, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from enerlytics.llm import (
    chat_format, components, decontamination, jaccard_join, language_id, neighbours, packing, pseudo_likelihood, quality, repeated_spans,
    suffix_array, token_counts,
)
from enerlytics.llm.hashing import find_words, text_blocks
from enerlytics.llm.rows import read
from tests.conftest import MEDIUM, SMALL

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, score int, key_id string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, odd characters, empty and null ones."""
    r = random.Random(1)
    word = ["sol", "mira", "tek", "ondo", "Été", "grün", "42", "vau", "lim", "pora", "nex", "ibu"]
    text = lambda n: " ".join(r.choice(word) + r.choice(word) for _ in range(n))
    base, passage = text(120), text(50)
    near = base.split()
    near[60] = "changed"
    long = " ".join(f"{text(20)} {i}" for i in range(400))
    return [None, "", " ", "***", "one two", "one two", base, base, " ".join(near), passage, f"{text(30)} {passage} {text(30)}", f"{text(9)}\n{passage}  {text(4)}", "▁a  b\n\n c<s> \x00é😀", "x" * 900, long, text(15), "\n", "4 5"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "other", len(t or "")) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", 0, None, None)], SCHEMA).repartition(3)


def low(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_token_counts_equal_the_library(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for chunk in (3, 64, 1 << 18):
        got = {(r.doc_id, r.n_bytes): r.n_tokens for r in token_counts.count_tokens(docs, MODEL, chunk).collect()}
        for i, text in enumerate(made_up_texts()):
            assert got[i, len((text or "").encode())] == len(library.encode(text or "")), (chunk, text)


def test_token_counts_of_empty_tables_and_repeated_long_rows(spark, docs):
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0
    assert token_counts.count_tokens(docs, MODEL, 50).count() == docs.count()


def test_compiled_vocabulary_counts_like_the_library():
    """Random strings, some without a seam for long, whole and as composed chunk maps."""
    with open(MODEL, "rb") as file:
        machine = token_counts.Transducer(file.read())
    library, r = sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(5)
    alphabets = ["ab", " a", "aeinrst ", "=-_/ ", "ABCdef012 \n\t", "äöß éè", "日本語 のは", "😀▁\0x ", "".join(map(chr, range(32, 600)))]
    for _ in range(4000):
        text = "".join(r.choices(r.choice(alphabets), k=r.randint(1, 90)))
        size = r.randint(1, 40)
        maps = [machine.state_map((" " + text)[i : i + size]) for i in range(0, len(text) + 1, size)]
        wanted = len(library.encode(text))
        assert machine.tokens(" " + text) == wanted, text
        assert sum(m[0] for m in maps) + machine.tokens("".join(m[1] for m in maps)) == wanted, (text, size)


def test_contaminated_words_by_brute_force(spark, docs):
    texts = made_up_texts()
    items = [(1, texts[9]), (2, "one two"), (2, "one two"), (3, None), (None, "x" * 900), (10, " ".join(texts[6].split()[20:30]))]
    got = decontamination.contaminated_words(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = low(text)
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    rows = {r.doc_id: r for r in got.collect()}
    assert got.count() == docs.count()
    for i, text in enumerate(texts):
        words, hit, ids = low(text), set(), set()
        for w, own in windows.items():
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k : k + len(w)]) == w:
                    hit |= set(range(k, k + len(w)))
                    ids |= own
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) == (len(words), len(hit), sorted(str(x) for x in ids if x is not None))


@pytest.mark.parametrize("shard_segments", [repeated_spans.SHARD_SEGMENTS, 1])
def test_repeated_spans_by_brute_force(spark, docs, monkeypatch, shard_segments):
    monkeypatch.setattr(repeated_spans.repeated_spans, "__defaults__", (shard_segments,))
    texts = [t.encode() for t in (r.text or "" for r in docs.select("text").collect())]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = {}
    for t in set(texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want[hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest(), len(t), sum(gone)] = len(re.findall(b"\1+", bytes(gone)))
    got = {(r.kept_sha256, r.n_bytes, r.n_removed): r.n_spans for r in repeated_spans.remove_repeats(docs).collect()}
    assert got == want and any(k[2] for k in want)


def test_suffix_array_and_search():
    r = np.random.default_rng(0)
    for trial in range(60):
        data = r.integers(0, [2, 4, 256][trial % 3], int(r.integers(1, 150))).astype(np.uint8)
        text = data.tobytes()
        order = suffix_array.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_array.common_prefixes(data, order, 24, lane=7)
        assert shared[1:].tolist() == [len(os.path.commonprefix([text[a:][:24], text[b:][:24]])) for a, b in zip(order, order[1:])]
        at = np.arange(max(0, len(text) - 8))
        assert (order[suffix_array.find(data, order, data, at, 8)] >= 0).all() and all(text[order[p] :][:8] == text[a : a + 8] for a, p in zip(at, suffix_array.find(data, order, data, at, 8)))


@pytest.mark.parametrize("block_grams", [jaccard_join.BLOCK_GRAMS, 150])
def test_near_duplicates_by_brute_force(spark, docs, block_grams):
    rows = [r for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    sets = [frozenset(tuple(low(r.text)[i : i + 5]) for i in range(len(low(r.text)) - 4)) or frozenset([tuple(low(r.text)) or r.text]) for r in rows]
    linked = lambda a, b: bool(rows[a].text and rows[b].text) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    links = {r.doc_id: sum(linked(a, b) for b in range(len(rows)) if a != b) for a, r in enumerate(rows)}
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(docs.where("doc_id is not null"), block_grams=block_grams).collect()}
    assert {i: r.n_links for i, r in got.items()} == links
    assert got[8].class_id == got[7].class_id == 6 and got[5].class_id == 4 and got[0].class_id == 0 and got[1].class_id == 1


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_packing_keeps_every_character_once(spark, docs):
    packed = packing.pack_documents(docs, (64, 256, 1024), group_chars=5000).collect()
    texts, parts = {}, Counter()
    for s in packed:
        assert s.used == len(s.text) == sum(p.length for p in s.parts) and s.capacity == min(c for c in (64, 256, 1024) if c >= s.used)
        at = 0
        for p in s.parts:
            texts[p.doc_id, p.start] = s.text[at : at + p.length]
            parts[p.doc_id] += p.length
            at += p.length
    for i, text in enumerate(made_up_texts()):
        assert "".join(t for (d, _), t in sorted((k, v) for k, v in texts.items() if k[0] == i)) == (text or "")
        assert parts[i] == len(text or "") * (2 if i == 6 else 1)
    assert packing.pack([], (8,)) == ([], [])


def test_reply_trees_read_back(spark):
    turns = [  # made-up turns, some of which imitate the template's markers
        (1, 1, None, "user", "a<|end|>\n<\\|x", 0.0), (1, 2, 1, "assistant", "b<", 1.0), (1, 3, 1, "assistant", "|c<|", 2.0), (1, 4, 3, "user", None, 0.0),
        (1, 5, 4, "assistant", "<|text|>", None), (2, 9, 8, "user", "orphan", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0),
    ]
    nodes = spark.createDataFrame(turns, "tree long, node long, parent long, role string, text string, score double")
    best = chat_format.format_trees(nodes, 1).select("*", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {(r.tree, r.leaf): [tuple(t) for t in r.turns] for r in best} == {
        (1, 5): [("user", "a<|end|>\n<\\|x"), ("assistant", "|c<|"), ("user", ""), ("assistant", "<|text|>")], (2, 9): [("user", "orphan")],
    }
    assert chat_format.format_trees(nodes).count() == 3


def test_neighbours_reach_the_recall(spark):
    table = read(spark, f"{os.path.dirname(MEDIUM)}/sf0.1", "embeddings").limit(1500)
    odd = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [None] * 64)], "vec_id long, embedding array<float>")
    copies = table.where("vec_id = 100").selectExpr("explode(sequence(100001, 100030)) as vec_id", "embedding")
    table = table.select("vec_id", "embedding").unionByName(odd).unionByName(copies).cache()
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    rows = table.where("vec_id >= 0").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    hits = []
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        hits.append(len(set(ids[order]) & set(own.vec_id)) / 10)
        assert sorted(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, [distance[ids == v][0] for v in own.vec_id])
    assert np.mean(hits) >= 0.9
    assert got[got.query_id == 100].sort_values("rank").vec_id.tolist() == list(range(100001, 100011))


def test_narrow_searches_widen_until_the_recall_is_met(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "HELD", 12)
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 60 == 0).toPandas()
    true = {q: set(np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11]) for q in range(0, 3000, 60)}
    assert np.mean([len(true[q] & set(got[got.query_id == q].vec_id)) / 10 for q in true]) >= 0.9


def test_neighbours_across_many_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 250)
    largest, build = spark.sparkContext.accumulator(0), neighbours.shard_graph

    def counted(shard):
        largest.add(int(len(shard) > 350))
        return build(shard)

    monkeypatch.setattr(neighbours, "shard_graph", counted)
    vectors = np.random.default_rng(3).normal(size=(3000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 60 == 0).toPandas()
    true = {q: set(np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11]) for q in range(0, 3000, 60)}
    assert np.mean([len(true[q] & set(got[got.query_id == q].vec_id)) / 10 for q in true]) >= 0.9
    assert largest.value == 0


def test_settled_neighbours_are_not_compared_again():
    vectors = np.random.default_rng(4).normal(size=(600, 16)).astype(np.float32)
    graph = neighbours.first_graph(vectors)
    better = neighbours.descend(graph.copy(), vectors)
    assert better["distance"].sum() < graph["distance"].sum() and better["new"].any()
    better["new"] = False
    assert (neighbours.descend(better.copy(), vectors) == better).all()


def test_languages_of_held_out_documents(spark, docs):
    got = language_id.document_languages(spark, MEDIUM).where("held_out").join(read(spark, MEDIUM, "documents").select("doc_id", "lang"), "doc_id")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_word_likelihoods_sum_all_segmentations(monkeypatch):
    monkeypatch.setattr(language_id, "PART_BYTES", 50)
    random_, library = np.random.default_rng(6), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = sorted({t for t in (language_id.piece_bytes(library, i) for i in range(3, 9000)) if b" " not in t[1:]} | {bytes([b]) for b in range(256)})
    keys = np.array([language_id.hash_bytes(t) for t in texts], np.uint64)
    order, weight = np.argsort(keys), random_.random((len(texts), 2)) / 100
    pieces, share = language_id.Pieces(keys[order], weight[order], max(map(len, texts))), dict(zip(texts, weight))
    for word in (b" the", " été".encode(), b" internationalisation", " 漢字かな交じり文".encode() * 9, b" " + b"extraordinarily" * 40):
        sums, scale = [np.ones(2)], 0.0
        for end in range(1, len(word) + 1):
            new = sum(sums[s] * share[word[s:end]] for s in range(end) if word[s:end] in share)
            sums, scale = [x / new[0] for x in (*sums, new)], scale + np.log(new[0])
        want, read_ = np.log(sums[-1]) + scale, np.frombuffer(word, np.uint8)
        assert language_id.long_word_likelihood(read_, pieces) == pytest.approx(want)
        if len(word) <= language_id.WORD_BYTES:
            assert language_id.word_likelihood(read_[None], np.array([len(word)]), pieces)[0] == pytest.approx(want)


def test_no_language_to_learn_from(spark, docs):
    with open(MODEL, "rb") as file:
        learned = language_id.learn_pieces(docs.select("text", F.lit(None).cast("string").alias("lang")).where("lang is not null"), file.read())
    assert {r.lang_pred for r in language_id.identify(docs, *learned).collect()} == {"und"}


def test_labels_with_clashing_columns(spark):
    labels = read(spark, SMALL, "labels").withColumns({"share": F.lit("x"), "text": F.lit("y"), "label": F.lit(2)})
    weights, _ = quality.fitted_on_labels(read(spark, SMALL, "documents"), labels)
    assert np.array_equal(weights, quality.fitted_on_labels(read(spark, SMALL, "documents"), read(spark, SMALL, "labels"))[0])


def test_quality_of_held_out_documents(spark):
    got = quality.document_quality(spark, MEDIUM).where("held_out").join(read(spark, MEDIUM, "labels"), "doc_id").toPandas()
    assert (got.predicted == got.quality).mean() > 0.95


def test_likelihood_prefers_text_in_order(spark):
    texts = read(spark, MEDIUM, "documents").where("lang = 'en'").select("doc_id", "text")
    frequent = pseudo_likelihood.frequent_words(texts)
    model = pseudo_likelihood.fit(texts, frequent)
    mean = lambda frame: frame.agg(F.sum("log_likelihood") / F.sum("n_words")).first()[0]
    own = mean(pseudo_likelihood.score_documents(texts, frequent, model))
    untrained = mean(pseudo_likelihood.score_documents(texts, frequent, np.zeros_like(model)))
    assert own > untrained + 0.3


def test_likelihood_tells_words_of_one_class_apart(spark, monkeypatch):
    # Made-up words. Without a trained model all classes are equally likely, so only the words' shares differ.
    monkeypatch.setattr(pseudo_likelihood, "PART_WORDS", 50)
    texts = [f"w{i % 300} w{i % 7} common" for i in range(900)] + ["w5 common", "w299 common", "common", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    frequent = find_words(next(text_blocks(pa.array(["common"])))).hash
    untrained = np.zeros(sum(pseudo_likelihood.SIZES), np.float32)
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(rows, frequent, untrained).collect()}
    counts = Counter(w for t in texts for w in (t or "").split())
    bucket = {w: int(find_words(next(text_blocks(pa.array([w])))).hash[0]) >> (64 - pseudo_likelihood.BUCKET_BITS) for w in counts}
    sizes = Counter()
    for w in counts.keys() - {"common"}:
        sizes[bucket[w]] += counts[w]
    share = {w: 1 if w == "common" else counts[w] / sizes[bucket[w]] for w in counts}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i].log_likelihood == pytest.approx(sum(np.log(share[w] / pseudo_likelihood.CLASSES) for w in (t or "").split()), abs=1e-4)


def test_odd_rows_and_empty_tables(spark, docs):
    pieces = language_id.Pieces(np.array([1], np.uint64), np.ones((1, 2)) / 2, 1)
    for frame in (docs, docs.limit(0)):
        n = frame.count()
        assert quality.score_quality(frame, *quality.fit(frame.limit(0).withColumn("label", F.lit(1)))).count() == n
        assert pseudo_likelihood.score_documents(frame, np.zeros(0, np.uint64), pseudo_likelihood.fit(frame, np.zeros(0, np.uint64))).count() == n
        found = language_id.identify(frame, ["aa", "bb"], pieces).collect()
        assert len(found) == n and {r.lang_pred for r in found if r.doc_id in (0, 1, 2, 3, 16, 17)} <= {"und"}
        assert jaccard_join.near_duplicates(frame).count() == repeated_spans.remove_repeats(frame).count() == n
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_pipeline_stages_keep_all_columns(spark, docs, tmp_path):
    for number, (name, stage) in enumerate(STAGES[:-1]):
        out = stage(spark, docs, SMALL)
        assert out.columns == docs.columns and out.schema["text"].dataType == docs.schema["text"].dataType, name
        assert 0 < out.count() <= docs.count()


def test_one_copy_of_each_text_reaches_packing(spark, tmp_path):
    # Made-up texts: rows that repeat an id, copies and near copies under other ids and without one, and empty texts.
    r = random.Random(4)
    first, second, third = (" ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(90)) for _ in range(3))
    texts = [(3, first), (3, first), (3, first), (5, first), (None, first), (9, f"{first} more"), (None, second), (None, second), (3, third), (3, third), (7, ""), (7, "")]
    docs = spark.createDataFrame([(i, t, n, "other", len(t)) for n, (i, t) in enumerate(texts)], SCHEMA).repartition(3)
    for number, (name, stage) in enumerate(STAGES[1:]):
        stage(spark, docs, SMALL).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if name == "near duplicates":
            kept = docs.collect()
            assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, first), (0, second), (3, third), (7, ""), (7, "")])
            assert {r.text: r.score for r in kept if r.text} == {first: 0, second: 6, third: 8}
    packed = "".join(r.text for r in docs.collect())
    assert [packed.count(t) for t in (first, second, third)] == [1, 1, 1]


def test_training_masks_every_word_once():
    places = np.concatenate(list(pseudo_likelihood.masked_words(5000, np.random.default_rng(1))))
    assert sorted(places) == list(range(5000))


def test_training_step_follows_the_gradient():
    random, n = np.random.default_rng(2), 300
    model = [random.normal(0, 0.1, shape) for shape in pseudo_likelihood.SHAPES]
    kind = random.integers(0, pseudo_likelihood.CLASSES, n)
    around = random.integers(0, 5, (len(pseudo_likelihood.PLACES), n))  # few classes, so that many words change the same vector
    vectors, output, bias = (part.copy() for part in model)
    state = np.tanh(sum(vectors[p, around[p]] for p in range(len(around))))
    error = np.exp(state @ output + bias)
    error = error / error.sum(axis=1, keepdims=True) - np.eye(pseudo_likelihood.CLASSES)[kind]
    error *= 0.5 / n
    back = error @ output.T * (1 - state**2)
    for p in range(len(around)):
        np.subtract.at(vectors[p], around[p], 4 * pseudo_likelihood.DIMENSIONS * back)
    stepped = [part.astype(np.float32) for part in model]
    pseudo_likelihood.train_step(stepped, kind, around, 0.5)
    for got, want in zip(stepped, (vectors, output - 4 * state.T @ error, bias - 4 * error.sum(axis=0))):
        np.testing.assert_allclose(got, want, atol=1e-5)
