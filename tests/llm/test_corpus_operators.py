"""Corpus operators on small tables made up for the tests, against brute force and round trips."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescope.llm import (mixing, nearest, personal_data, pieces, quality, shingle_join, suffix_tree, token_files,
                           toxicity, web_archive)
from sitescope.llm.store import new_folder

WORDS = [f"w{i}" for i in range(400)]
KINDS = "doc_id long, text string, lang string, source string, row string, quality string, kept string, base string"


def text(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a null, an empty, repeated rows, a very long one, and columns with clashing names."""
    long = text(1, 30_000)
    near = text(2).split(" ")
    rows = [(1, None), (2, ""), (3, "one two"), (4, text(2)), (5, " ".join(near[:-1] + ["changed"])), (6, text(2)),
            (6, text(2)), (7, long), (8, long + " end"), (9, "a\n a  \n\tb c \U0001F600"), (None, text(3))]
    return spark.createDataFrame([(i, t, "en" if t else None, "s", "x", "x", "x", "x") for i, t in rows], KINDS)


def rows(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=str)


def test_quality_counts_and_filter(spark, docs):
    found = {r["doc_id"]: r for r in quality.assess(docs).collect()}
    assert found[1]["quality"]["n_words"] == found[2]["quality"]["n_words"] == 0 and not found[1]["kept"]
    assert found[7]["quality"]["n_words"] == 30_000
    twice = "a b c d e f a b c d e"
    one = quality.assess(spark.createDataFrame([(1, twice + "\nx\nx")], "doc_id int, text string")).first()["quality"]
    assert (one["n_repeat_words"], one["n_dup_lines"]) == (10, 1)
    assert quality.filter_documents(docs).columns == docs.columns
    assert quality.filter_documents(docs.limit(0)).count() == 0


def test_shingle_groups_equal_brute_force(spark, docs):
    data = [(r["doc_id"], r["text"]) for r in docs.collect()]
    low = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for _, t in data]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in low]
    group = list(range(len(data)))
    for _ in data:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    ids = [x[0] for x in data]
    least = {g: min((ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None), default=None) for g in group}
    expected = sorted(((ids[i], len(sets[i]), least[group[i]]) for i in range(len(ids))), key=str)
    assert rows(shingle_join.similar_groups(docs), "doc_id", "n_shingles", "component") == expected
    kept = [r["doc_id"] for r in shingle_join.keep_one(docs).collect()]
    assert sorted(kept, key=str) == sorted([1, 2, 3, 4, 7, 9, None], key=str)


def test_no_task_holds_all_nodes_of_a_shared_shingle(spark, monkeypatch):
    template = text(11, 80).split(" ")
    edited = [" ".join([*template[:70 + i % 10], f"edit{i}", *template[71 + i % 10:]]) for i in range(40)]
    plans, keep = [], shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", lambda df, name: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), keep(df, name))[1])
    found = shingle_join.similar_groups(spark.createDataFrame(list(enumerate(edited)), "doc_id int, text string"))
    assert {r["component"] for r in found.collect()} == {0}
    assert not any("FlatMapGroupsInArrow" in p for p in plans)


def test_personal_data_spans_and_redaction(spark):
    made_up = "Ask ann@mail.example.org or +41 (0)44 123-45-67, host 10.0.0.256 10.0.0.1, card 4111 1111 1111 1111."
    table = spark.createDataFrame([(1, made_up), (2, None), (3, "")], "doc_id int, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(table).collect()}
    cut = [(x["kind"], made_up[x["start"]:x["end"]]) for x in found[1]["base"]]
    assert cut == [("email", "ann@mail.example.org"), ("phone", "+41 (0)44 123-45-67"), ("ip", "10.0.0.1"),
                   ("card", "4111 1111 1111 1111")]
    assert found[2]["spans"] == found[3]["spans"] == []
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert "<email> or <phone>" in clean[1] and "4111" not in clean[1] and clean[2] is None


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = {r["leaf"]: r["budget"] for r in mixing.budgets(leaves, ["top", "leaf"], {}, 400.0, 1).collect()}
    assert got == pytest.approx({"x": 10.0, "y": 190.0, "z": 200.0})


def test_mixture_repeats_scarce_sources(spark, docs):
    taken = mixing.mix_sources(docs, total=200_000.0)
    assert taken.groupBy("row.doc_id").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] > 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return folder


def test_pieces_equal_sentencepiece(spark, docs, tokenizers_dir):
    import sentencepiece

    path = f"{tokenizers_dir}/piece_bpe_32k.model"
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.encode_documents(docs, path)
    expected = sorted(((r["doc_id"], own.encode(r["text"] or "")) for r in docs.collect()), key=str)
    assert rows(found, "doc_id", "ids") == expected
    assert found.filter("not restored").count() == 0


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(4).integers(0, 300, 5_000)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.tokens() == ids).all()
    for i in (0, 1, 777, 4_999):
        assert matrix.token(i) == ids[i]
    for token in (0, 5, 299, 511, 9_999):
        at = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(at) and matrix.count(token, 1_234) == (at < 1_234).sum()
        assert [matrix.locate(token, k) for k in range(len(at))] == at.tolist()
    with pytest.raises(IndexError):
        matrix.locate(9_999, 0)
    assert len(token_files.WaveletMatrix.build(ids[:0]).tokens()) == 0


def test_special_tokens_as_in_the_library(tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encode = token_files.encoder(f.read())
    # made-up texts that hold the name of a special token
    texts = ["one<|endoftext|>two", "<|endoftext|>", "a <|endoftext|> b", " <|endoftext|>  c", "plain text", ""]
    library = Tokenizer.from_file(path)
    assert [x.tolist() for x in encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, docs, tokenizers_dir):
    from tokenizers import Tokenizer

    path, vocabulary = new_folder(spark, "tokens"), f"{tokenizers_dir}/byte_bpe_50k.json"
    token_files.write_tokens(docs, path, vocabulary)
    own = Tokenizer.from_file(vocabulary)
    found = token_files.read_tokens(spark, path).orderBy("start").collect()
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in found]
    expected = [(r["doc_id"], own.encode(r["text"] or "", add_special_tokens=False).ids + [0]) for r in docs.collect()]
    assert sorted(zip([r["doc_id"] for r in found], ids), key=str) == sorted(expected, key=str)
    assert [r["doc_id"] for r in found] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9]
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert token_files.token_counts(spark, path, [0]).first()["n"] == sum(x.count(0) for x in ids)


def test_outlines_never_refute_a_link():
    rng = np.random.default_rng(8)
    for n in (1, 2, 15, 17, 300, 5_000):
        own = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        for kept in (1.0, 0.9, 0.8, 0.76, 0.5):
            part = own[: max(1, int(kept * n))]
            margin = shingle_join.outline_margin(shingle_join.outline(own), shingle_join.outline(part))
            assert margin == shingle_join.outline_margin(shingle_join.outline(part), shingle_join.outline(own))
            assert margin >= len(part) / shingle_join.needed(len(own), len(part)) - 1
        other = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        assert n < 100 or shingle_join.outline_margin(shingle_join.outline(own), shingle_join.outline(other)) < 0


@pytest.mark.parametrize("chunk", [64, 1 << 20])
def test_archives_round_trip(spark, chunk):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    data = [(5, "http://a b/\n", page), (2, None, page), (9, "u", page), (3, "u", None), (4, "u", ""), (7, "u", "short"),
            (8, "u", "short"), (None, "u", page + "x")]
    path = new_folder(spark, "archive")
    web_archive.write_archives(spark.createDataFrame(data, "page_id long, url string, html string"), path, chunk=chunk, archive=1_000)
    expected = sorted(((i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                        *(("revisit", 2) if i in (5, 9) else ("response", None))) for i, _, h in data), key=str)
    assert rows(web_archive.read_pages(spark, path), "page_id", "payload_bytes", "payload_digest", "record_type",
                "refers_to") == expected

    stored, referred = set(), set()
    for file in Path(path.removeprefix("file:")).glob("part-*"):
        left = file.read_bytes()
        while left:  # one gzip member for each record
            member = zlib.decompressobj(31)
            text, left = member.decompress(left).decode(), member.unused_data
            headers = dict(line.split(": ", 1) for line in text.split("\r\n\r\n")[0].split("\r\n")[1:])
            assert member.eof and len(text.split("\r\n\r\n", 1)[1].encode()) == int(headers["Content-Length"]) + 4
            assert headers["WARC-Record-ID"] not in stored
            stored.add(headers["WARC-Record-ID"])
            referred.add(headers.get("WARC-Refers-To"))
    assert len(referred) == 2 and referred - {None} < stored


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    data = [(i, [float(x) for x in rng.normal(size=3).round(1)]) for i in range(600)]
    data += [(0, data[0][1]), (3, data[0][1]), (601, None), (602, [1.0, None, 2.0]), (603, [float("inf"), 0.0, 0.0]), (650, [1.0, 2.0])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").repartition(3)
    found = nearest.top_k(table, F.col("vec_id") % 50 == 0)
    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in data if v and len(v) == 3 and None not in v and np.isfinite(v).all()]
    expected = []
    for k, (i, v) in enumerate(usable):
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for n, (j, w) in enumerate(usable) if n != k)[:5]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert rows(found, "query_id", "rank", "vec_id", "score") == sorted(expected, key=str)


def test_nearest_deals_queries_over_shards(spark, monkeypatch):
    rng = np.random.default_rng(7)
    table = spark.createDataFrame([(i, rng.normal(size=3).tolist()) for i in range(800)], "vec_id long, embedding array<double>")
    table = table.repartition(8, "vec_id")
    expected = rows(nearest.top_k(table, F.col("vec_id") % 10 == 0), "query_id", "rank", "vec_id", "score")
    steps, keep = {}, nearest.stored
    monkeypatch.setattr(nearest, "BLOCK", 10)
    monkeypatch.setattr(nearest, "stored", lambda df, name: steps.setdefault(name, (df, keep(df, name)))[1])
    assert rows(nearest.top_k(table, F.col("vec_id") % 10 == 0), "query_id", "rank", "vec_id", "score") == expected
    assert "Window" not in steps["blocks"][0]._jdf.queryExecution().optimizedPlan().toString()
    first = steps["first"][1]
    assert first.select("block").distinct().count() > 1 and first.select("shard").distinct().count() > 1


def test_suffix_tree_beats_single_words_on_held_out_text(spark):
    rng = np.random.default_rng(8)
    follow = rng.integers(0, 30, (30, 2))  # each made-up word has two successors
    data = []
    for i in range(300):
        word, out = int(rng.integers(30)), []
        for _ in range(80):
            out.append(f"v{word}")
            word = int(follow[word, rng.integers(2)])
        data.append((i, " ".join(out)))
    data += [(900, None), (901, ""), (902, "never seen")]
    scored = suffix_tree.score_texts(spark.createDataFrame(data, "doc_id long, text string"), F.col("doc_id") % 5 != 0)
    found = {r["doc_id"]: r for r in scored.collect()}
    held = [r for i, r in found.items() if i % 5 == 0 and i < 300]
    assert sum(r["score"] for r in held) > 0.5 * sum(r["base_score"] for r in held)
    assert found[901]["n_tokens"] == found[900]["n_tokens"] == 1 and found[902]["n_known"] == 3
    assert all(r["score"] <= 0 for r in found.values())


def test_suffix_tree_keeps_rare_and_long_contexts(spark):
    # made-up texts: ten rare pairs in 200,000 other words, and words that depend on the third word before
    learnt = [text(i, 20_000) for i in range(10)] + ["amber falcon"] * 10 + ["one x y first", "two x y second"] * 100
    asked = ["amber falcon", "one x y first", "one x y second"]
    table = spark.createDataFrame(list(enumerate(learnt + asked)), "doc_id int, text string")
    found = suffix_tree.score_texts(table, F.col("doc_id") < len(learnt)).filter("not learnt").orderBy("doc_id").collect()
    assert found[0]["score"] > found[0]["base_score"] + 3
    assert found[1]["score"] > found[2]["score"] + 1


def test_toxicity_finds_insults_also_with_inserted_characters(spark):
    insults = ["grumbler", "blockhead", "nitwit"]
    bad = [f"{text(i, 20)}. You are a {insults[i % 3]} {text(i + 900, 5)}" for i in range(120)]
    good = [text(i + 5_000, 30) for i in range(240)]
    machine = toxicity.fit([t.encode() for t in bad[:90]], [t.encode() for t in good[:180]])
    new = bad[90:] + good[180:] + ["you nit-wit", "you block.head", "", None]
    table = spark.createDataFrame(list(enumerate(new)), "doc_id int, text string")
    score = [r["score"] for r in toxicity.score_texts(table, machine).orderBy("doc_id").collect()]
    assert np.mean(np.array(score[:30]) >= 0.5) > 0.95 and np.mean(np.array(score[30:90]) >= 0.5) < 0.05
    assert min(score[90:92]) >= 0.5 and max(score[92:]) < 0.5


def test_toxicity_finds_insults_with_a_character_between_all_letters():
    # made-up insults and texts
    insults = ["grumbler", "blockhead", "nitwit", "dunce", "stupid"]
    bad = [f"{text(i, 20)}. You are a {insults[i % 5]} {text(i + 900, 5)}".encode() for i in range(200)]
    machine = toxicity.fit(bad, [text(i + 5_000, 30).encode() for i in range(240)])
    margin = lambda t: machine.margins(np.frombuffer(t.encode() + b" " * 18, np.uint8), np.array([0]))[0]
    apart = [f"{text(i + 7_000, 20)} you {fill.join(x)} {text(i, 5)}" for i, x in enumerate(insults) for fill in ".-* ~"]
    assert np.mean([margin(t) >= 0 for t in apart]) > 0.9
    assert np.mean([margin(text(i + 8_000, 30)) >= 0 for i in range(100)]) < 0.05
