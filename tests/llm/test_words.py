"""Token round trips, resampling and spelling variants against plain Python, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest

from sparkwright.llm.bpe import decode_ids, encode_texts, places, read_vocabulary
from sparkwright.llm.resampling import kth_key, resample
from sparkwright.llm.spelling import spelling_variants

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = [*"aabce rstlvdm''  \n\t\r12é٣ß中😀.,!-\x1c\x85\u0301", "'s", "'re", " 's", "'ll", "  ", " the", "ing"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    short = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(40))) for _ in range(1500)]
    return [None, "", " ", "x" * 50_000, "ab " * 30_000, *short, *short[:200]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # an extra column has the name of a result
    return spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id bigint, text string, weight string")


def test_token_ids_match_the_library_and_decode_to_the_text(docs, texts):
    import tiktoken

    words = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert sorted(places(words.hashes, words.shifts, len(words.hashes))) == list(range(len(words.ranks)))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    rows = decode_ids(encode_texts(docs, words, ["doc_id", "weight"]), words).collect()
    assert len(rows) == len(texts) and {r.weight for r in rows} == {"mine"}
    for row in rows:
        text = texts[row.doc_id] or ""
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_matches_plain_python(spark, docs, texts):
    target = ["the ab ab", "é the ing ing ring", None, "y" * 100]
    own, wanted = [_features(t) for t in texts], [_features(t) for t in target]
    s, t = (Counter(b for _, found in x for b in found) for x in (own, wanted))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = {}
    for k, (n, found) in enumerate(own):
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((k for k, (n, _) in enumerate(own) if n >= 5), key=lambda k: (-want[k][2], k))
    for place, k in enumerate(long_enough[: 30 * len(long_enough) // 100], 1):
        want[k][3] = place
    got = resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, least_words=5)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == want
    assert resample(docs.limit(0), docs).count() == 0


def test_kth_key_among_ties_and_nulls(spark):
    rng = random.Random(8)
    keys = [(rng.randrange(6), rng.choice([None, *range(9)])) for _ in range(500)]
    order = sorted(keys, key=lambda x: (x[0], x[1] is not None, x[1]))
    rows = spark.createDataFrame(keys, "a int, b int")
    assert [kth_key(rows, ["a", "b"], k) for k in (1, 250, 500)] == [order[0], order[249], order[499]]


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(6)
    base = ["".join(rng.choice("abé") for _ in range(rng.randrange(7, 10))) for _ in range(60)]
    edited = [w[:i] + rng.choice(["", "a", "b", "éa"]) + w[i + 1 :] for w in base for i in (rng.randrange(len(w)), 0)]
    junk = ["z" * 900, "z" * 899, "z" * 901, "short"]
    words = [w for k, w in enumerate([*base, *edited, *junk]) for _ in range(1 + 40 * (k % 5 == 0) + k % 3)]
    rng.shuffle(words)
    texts = [" ".join(words[k : k + 20]).replace("a", "A", 2) for k in range(0, len(words), 20)]
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    form, want = {}, {}
    for word, n in counts.items():
        found = [x for x in counts if near(word, x)]
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
        want[word] = [form[word], n, len(found), counts[best] if form[word] else None]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        want[word].append(root)
    docs = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "日本語日本語日本語"]], "text string, word int")
    assert {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in spelling_variants(docs).collect()} == want
    assert any(form.values()) and spelling_variants(docs.limit(0)).count() == 0
