"""Text operators against brute force, exact round trips and laws, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkwright.llm.components import components
from sparkwright.llm.decontamination import find_benchmark_passages
from sparkwright.llm.language import identify_language, learn_languages
from sparkwright.llm.line_quality import learn_line_quality, score_line_quality
from sparkwright.llm.near_duplicates import dart_minhash, near_duplicates
from sparkwright.llm.packing import pack_documents
from sparkwright.llm.quality_rules import quality_rules
from sparkwright.llm.queries import packed_sequences
from sparkwright.llm.repeats import CROWDED, Phrases, chunk_size, remove_repeated_passages
from sparkwright.llm.tokens import id_bytes, read_tokens, write_tokens
from sparkwright.llm.toxicity import learn_toxicity, score_toxicity
from sparkwright.llm.urls import filter_urls

SCHEMA = "doc_id bigint, text string, source string, lang string, kept string, score string, spans string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "vi", "pé", "du", "ß")]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd documents: null and empty texts, copies, near copies, shared passages, a long one, a repeated id, a null id."""
    rng = random.Random(5)
    base = _prose(rng, 120)
    near = base.split(" ")
    near[60] = "changed"
    shared = _prose(rng, 30)
    texts = [
        None, "", " \n\t ", "one", "One!", base, base, " ".join(near), shared, "x " + shared + " y", _prose(rng, 9) + shared, "a" * 300, "a" * 120 + "b",
        _prose(rng, 6000), "123 456", "*** ### ***", *(_prose(rng, 40) for _ in range(12)),
    ]
    out = [(i, text, f"s{i % 3}", "en", "clash", "clash", "clash") for i, text in enumerate(texts)]
    return [*out, (5, base, None, None, None, None, None), (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("crowd", [0, 2, 10_000])
def test_repeated_passages_match_brute_force(docs, rows, crowd):
    got = defaultdict(list)
    for r in remove_repeated_passages(docs, ["source", "kept"], chunk_bytes=5000, crowd=crowd).collect():
        got[r.doc_id].append((r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)))
    first: dict[bytes, float] = {}
    order = lambda r: float("inf") if r[0] is None else r[0]
    for r in rows:
        data = (r[1] or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(order(r), first.get(data[i : i + 50], float("inf")))
    want = defaultdict(list)
    for r in rows:
        data = (r[1] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order(r):
                gone[i : i + 50] = b"\1" * 50
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        want[r[0]].append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_phrases_of_a_crowded_trigger_are_sent_at_most_twice():
    text = " ".join(str(k * k) for k in range(3000))  # made up for the test
    p = Phrases(np.array([1]), pa.array([text], pa.large_string()), 1)
    occurrence, first, last = p.unsettled(p.holder, np.full(len(p.holder), CROWDED))
    assert len(occurrence) <= 2 * len(p.holder)
    sent = sorted(x for a, b in zip(first, last, strict=True) for x in range(a, b + 1))
    assert sent == sorted(p.windows(p.sample)[1])


def test_text_held_by_a_task_hardly_grows_with_the_corpus():
    assert chunk_size(10 << 30) < 3 << 20
    assert chunk_size(1 << 40) < 32 << 20


def _near_copies(rng):
    """A base text and copies of it with ever more words changed: many pairs lie on both sides of 0.8."""
    base = _prose(rng, 150).split()
    for i in range(90):
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(len(copy))] = f"w{rng.random()}"
        yield (1000 + i, " ".join(copy), "s", "en", None, None, None)


@pytest.mark.parametrize("block_texts", [256, 8])
def test_near_duplicate_classes_match_brute_force(spark, rows, block_texts, monkeypatch):
    monkeypatch.setattr("sparkwright.llm.near_duplicates.BLOCK_TEXTS", block_texts)
    rows = [*rows, *_near_copies(random.Random(3))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sets = []
    for r in rows:
        words = _words(r[1])
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {x: min((r[0] for r, y in zip(rows, label, strict=True) if y == x and r[0] is not None), default=None) for x in label}
    key = lambda x: tuple((v is None, v or 0) for v in x)
    want = sorted(((r[0], smallest[x]) for r, x in zip(rows, label, strict=True)), key=key)
    assert sorted(((r.doc_id, r.class_id) for r in near_duplicates(docs).collect()), key=key) == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 50)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 50)}


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_passages_match_brute_force(spark, docs, rows, block_bytes):
    long = " ".join(_words(rows[13][1])[100:120])
    items = [(1, rows[8][1]), (2, long.upper()), (3, "123 456"), (4, "one"), (5, None), (6, "..."), (None, "one"), (7, rows[8][1])]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id int, text string"), ["doc_id", "text"], block_bytes)
    for r in found.collect():
        words, hit, names = _words(r.text), set(), set()
        for name, text in items:
            own = _words(text)
            size = min(13, len(own))
            for k in range(len(own) - size + 1) if size and name else ():
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == own[k : k + size]:
                        hit |= set(range(i, i + size))
                        names.add(str(name))
        assert r.n_words == len(words)
        assert {i for s in r.spans for i in range(s.start, s.stop)} == hit and sum(s.stop - s.start for s in r.spans) == len(hit)
        assert r["items"] == sorted(names)


def test_quality_rules_reject_repetition_and_noise(spark, docs):
    rng = random.Random(2)
    noise = " ".join(hashlib.sha512(str(i).encode()).hexdigest().upper() + chr(0x4E00 + rng.randrange(20000)) for i in range(3))
    noise += "".join(chr(rng.randrange(0x4E00, 0x9FFF)) + (" " if i % 9 == 0 else "") for i in range(3000))
    # Texts made up for the test: prose, one phrase over and over, prose with a repeated end, random characters.
    texts = [(1, _prose(rng, 800)), (2, "buy it now " * 300), (3, noise), (4, "word " * 19)]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert {k: r.kept for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False}
    assert not got[3].base_failed and got[2].n_repeat_words == got[2].n_words == 900
    assert quality_rules(docs).where("text is null and not kept and n_words = 0").count() == 2


def test_quality_rules_find_noise_at_the_end_of_good_text(spark):
    rng = random.Random(4)
    # Texts made up for the test: prose, and the same prose before 4096 random letters and digits.
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(800)]
    prose = {n: " ".join(rng.choices(words, k=n))[:n] for n in (4096, 6000, 8192, 11000)}
    noise = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=4096))
    texts = [*((n, text) for n, text in prose.items()), *((-n, text + noise) for n, text in prose.items())]
    got = quality_rules(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {n: n > 0 for n, _ in texts}


def test_ids_read_back_are_not_copied():
    ids = np.arange(10, dtype="<u4")
    found = id_bytes(ids, np.array([0, 3, 3, 10]))
    assert found.to_pylist() == [ids[:3].tobytes(), b"", ids[3:].tobytes()]
    assert found.buffers()[2].address == ids.ctypes.data


def test_token_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(docs, file, str(tmp_path / "ids"))
    found = sorted(read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    model, start = Tokenizer.from_file(file), 0
    want = sorted((-1 if r[0] is None else r[0], model.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows)
    got = []
    for r in found:
        assert r.start == start
        start += r.n_tokens
        got.append((-1 if r.doc_id is None else r.doc_id, [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]))
    assert [x for x, _ in got] == sorted(x for x, _ in got) and sorted(got) == want


@pytest.mark.parametrize("bits", [19, 6])
def test_words_encoded_once_give_the_ids_of_whole_texts(bits):
    import pyarrow as pa
    from tokenizers import Tokenizer

    from sparkwright.llm.idmemory import IdMemory
    from sparkwright.llm.tokens import WordEncoder

    rng, model = random.Random(4), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "a", "Bc", "é", "Ü", "×", "日", "'s", "12", ".", "!?", "<|endoftext|>", "the", "\x85", "\x1c", "e\u0301"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(3000)] + [None]
    encode, got = WordEncoder(model, IdMemory(bits)), []
    for part in (texts[:1000], texts[1000:]):
        for ids, bounds in encode(pa.array(part)):
            got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert got == [model.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_packing_keeps_rules_and_places_everything(spark):
    rng = random.Random(3)
    docs = [(i, rng.choice([0, 5, 300, 999, 2500]) + rng.randrange(200), f"s{rng.choice([0, 0, 0, i % 70])}", f"c{i % 90}" if i % 4 else None) for i in range(900)]
    docs += [(1, 10, None, None), (None, None, "s1", "c1"), (3, -5, "s2", None)]
    placed = pack_documents(spark.createDataFrame(docs, "doc_id bigint, length bigint, source string, cluster string"), 1000, shard_rows=400).collect()
    total, bins, facts = defaultdict(int), defaultdict(list), {d[0]: d for d in docs[:900]}
    for r in placed:
        total[r.doc_id] += r.length
        bins[r.bin].append(r)
    assert sum(total.values()) == sum(max(d[1] or 0, 0) for d in docs)
    for held in bins.values():
        held.sort(key=lambda r: (r.start, r.length))
        assert all(a.start + a.length == b.start for a, b in zip(held, held[1:])) and held[-1].start + held[-1].length <= 1000
        for column in (2, 3):
            values = [facts[r.doc_id][column] for r in held if r.doc_id not in (None, 1, 3) and facts[r.doc_id][column]]
            assert len(values) == len(set(values))


def test_near_copies_lie_in_different_sequences(spark, tmp_path):
    rng = random.Random(6)
    texts = ["***", "***"]
    for _ in range(4):  # each text and a copy with another last word
        text = _prose(rng, 100)
        texts += [text + " one", text + " two"]
    table = spark.createDataFrame([(i, text, f"s{i}") for i, text in enumerate(texts)], "doc_id bigint, text string, source string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    bins = {r.doc_id: r.bin for r in packed_sequences(spark, str(tmp_path)).collect()}
    assert len(bins) == len(texts) and all(bins[i] != bins[i + 1] for i in range(0, len(texts), 2))


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "a.com/x/": "block", "www.a.com/x/": "allow"}
    urls = ["http://a.com/x/1", "https://WWW.A.com/x/1?q=1", "http://b.a.com/x/", "http://a.com/y#x", "http://xa.com/x/", "http://a.com", "http://a.org/x/", "no url", None, ""]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, depth string")
    got = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert {r.depth for r in got.values()} == {"clash"}
    assert [got[i].rule for i in range(10)] == ["a.com/x/", "www.a.com/x/", "a.com/x/", "com/", "com/", None, None, None, None, None]
    assert (got[1].host, got[1].path, got[3].path, got[5].path, got[7].host, got[8].host) == ("www.a.com", "/x/1", "/y", "", "", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())
    assert filter_urls(pages.where("page_id > 5"), rules).where("verdict = 'allow'").count() == 4


def test_classifiers_learn_and_score_odd_rows(spark, docs):
    rng = random.Random(8)
    data = []
    for i in range(400):  # texts made up for the test: an insult, or lines of symbols, tell the labels
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        words = _prose(rng, 60).split(" ")
        words[rng.randrange(60)] = "dolt" if toxic else "fine"
        text = " ".join(words) if good else " ".join(w + "%%%" for w in words)
        data.append((i, text, toxic, good, "aa" if i % 2 else "bb"))
    table = spark.createDataFrame(data, "doc_id int, text string, toxic int, quality int, lang string")
    table = table.withColumn("text", F.when(F.col("lang") == "aa", F.translate("text", "klm", "xyz")).otherwise(F.col("text")))
    learn, held = table.where("doc_id % 10 < 7"), table.where("doc_id % 10 >= 7")
    toxic, field, languages = learn_toxicity(learn), learn_line_quality(learn), learn_languages(learn)
    assert score_toxicity(held, toxic).where("(score >= 0.5) <> (toxic = 1)").count() <= 3
    assert score_line_quality(held, field).where("(score >= 0.3) <> (quality = 1)").count() == 0
    assert identify_language(held, languages).where("lang_pred <> lang").count() == 0
    for scored in (score_toxicity(docs, toxic), score_line_quality(docs, field), identify_language(docs, languages)):
        assert scored.where("score between 0 and 1").count() == docs.count()
    assert identify_language(docs, languages).where("lang_pred = 'und'").count() == 6


def test_trees_tell_url_suffixes_apart(spark):
    urls = [f"http://h{i}.{suffix}/{path}/1" for i in range(40) for suffix in ("com", "moc") for path in "xy"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = filter_urls(pages, {"com/x/": "allow", "moc/x/": "block"}).where("rule is null")
    assert {(r.host[-3:], r.verdict) for r in got.collect()} == {("com", "allow"), ("moc", "block")}


def test_copies_of_a_text_do_not_change_what_is_learnt(spark):
    rng = random.Random(9)
    rows = [(_prose(rng, 30) + " %%%" * (i % 3), i % 2, int(i % 3 == 0), "aa" if i % 2 else "bb") for i in range(300)]
    once = spark.createDataFrame(rows, "text string, toxic int, quality int, lang string")
    first = once.orderBy(F.pmod(F.xxhash64("text"), F.lit(1 << 20))).limit(1)  # in every sample
    copied = once.unionByName(first.select("*", F.explode(F.sequence(F.lit(1), F.lit(200))).alias("copy")).drop("copy"))
    for learn in (lambda x: learn_toxicity(x, 100), lambda x: learn_line_quality(x, 100), lambda x: learn_languages(x, 50)[1:]):
        for a, b in zip(learn(once), learn(copied), strict=True):
            assert np.shape(a) == np.shape(b) and np.allclose(a, b)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert remove_repeated_passages(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert quality_rules(none).count() == 0
    assert pack_documents(none.selectExpr("doc_id", "1 length", "source", "lang cluster"), 10).count() == 0
    assert learn_languages(none) is None and learn_line_quality(none.selectExpr("text", "1 quality")) is None
    assert identify_language(docs, None).where("lang_pred = 'und'").count() == docs.count()
    assert score_toxicity(docs, learn_toxicity(none.selectExpr("text", "1 toxic"))).where("score = 0.5").count() == docs.count()
    assert score_line_quality(none, None).count() == 0
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert find_benchmark_passages(docs, benchmark).where("size(spans) = 0").count() == docs.count()
    write_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
    assert filter_urls(spark.createDataFrame([], "page_id int, url string"), {"com/": "allow"}).count() == 0


def test_pipeline_stages_pass_on_documents(spark, docs, tmp_path):
    import corpus_pipeline

    table = docs.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as bigint) n_chars")
    spark.createDataFrame([(1, "no such passage anywhere")], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, table, str(tmp_path))
        assert after.dtypes == table.dtypes
        assert 0 < after.count() <= table.count()
        table = after
    packed = corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == table.select("doc_id").distinct().count()


def test_pipeline_keeps_documents_of_unknown_language(spark, docs):
    import corpus_pipeline

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.count() == docs.count() - 6 and kept.where("lang is not null").count() == 0


def test_pipeline_keeps_characters_and_columns(spark, tmp_path):
    """Two texts share a passage up to the first byte of a letter; made-up columns are named like results."""
    import corpus_pipeline

    passage = " ".join(_prose(random.Random(k), 1).strip() + str(k) for k in range(30))
    rows = [(1, f"{passage} café one", "en", "a", 0, 7, "x", False), (2, f"something else {passage} cafè two", "en", "b", 0, 8, None, True)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, kept string, n_words boolean")
    spark.createDataFrame([(1, "no such passage anywhere")], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_contaminated):
        after = {r.doc_id: r for r in stage(spark, table, str(tmp_path)).collect()}
        assert {k: (r.score, r.kept, r.n_words) for k, r in after.items()} == {1: (7, "x", False), 2: (8, None, True)}
        assert after[1].text == rows[0][1]
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, table, str(tmp_path)).collect()}
    assert cut[2] == "something else è two"


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(8)
    elements = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    a, b = rng.uniform(0, 4, (2, 300)) * (rng.uniform(size=(2, 300)) < 0.9)
    b = np.where(rng.uniform(size=300) < 0.7, a, b)
    row = np.repeat([0, 1], 300)
    signature = dart_minhash(row, np.tile(elements, 2), np.append(a, b), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_languages_learn_from_a_bounded_number_of_tiny_texts(spark):
    # Texts made up for the test: two letters of one alphabet and a number.
    rows = [(f"{letters} {i}", lang) for i in range(3000) for letters, lang in (("ab", "x"), ("жы", "y"))]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=40)
    docs = spark.createDataFrame([(1, "ab 7777"), (2, "жы 7777")], "doc_id int, text string")
    assert {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()} == {1: "x", 2: "y"}
    assert model.landmarks.shape[1] <= 80
