"""Tokens, fingerprints, quality, toxicity and languages. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from webcells.llm import bpe, langid, simhash, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_tokens_equal_the_public_library(documents, ranks):
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})

    @settings(max_examples=200, deadline=None)
    @given(st.text(max_size=60))
    def same(text):
        table = bpe.parse_ranks(ranks) if not tables else tables[0]
        tables[:] = [table]
        assert [t for piece in bpe.pieces(text) for t in bpe.merge(piece.encode(), table)] == encoding.encode_ordinary(text)

    tables: list = []
    same()
    texts = ["", None, "It's déjà vu 😀\x1c\x1d  \n", "a" * 30_000, "<|endoftext|>"]
    coded = bpe.decode(bpe.encode(documents(texts), ranks), ranks).orderBy("doc_id").collect()
    assert [r.token_ids for r in coded] == [encoding.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in coded] == [t or "" for t in texts]


def test_bit_sliced_pairs_equal_brute_force():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 90, dtype=np.int64).view(np.uint64)
    values = np.unique(np.concatenate([base, base[:40] ^ np.uint64(1 << 40), base[:20] ^ np.uint64(3), base[:9] ^ np.uint64(7)]))
    for radius in (0, 1, 2, 3):
        found = {p for a, b in simhash.near_pairs(values, radius) for p in zip(a.tolist(), b.tolist())}
        assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                         if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_near_duplicate_groups(documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    long = [" ".join(rng.choices(vocabulary, k=900)) for _ in range(6)]
    texts = [None, "", " \n"] + long + [long[0].upper(), long[1] + " one more", long[2]]
    rows = simhash.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    marks = [r.fingerprint & (1 << 64) - 1 for r in rows]
    group = list(range(len(texts)))
    for _ in group:
        for i in group:
            for j in range(len(texts)):
                if (marks[i] ^ marks[j]).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert [r.component for r in rows] == group
    assert group[:3] == [0, 0, 0] and group[9] == 3 and group[11] == 5
    assert simhash.near_duplicates(documents([])).count() == 0


def _repeated(text):
    words = WORDS.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)})


def test_toxicity_finds_document_and_sentence(documents, spark):
    rng = random.Random(4)
    sentence = lambda: " ".join(f"w{rng.choice('abcdefgh') * 3}" for _ in range(8))
    texts, toxic = [], [i % 3 == 0 for i in range(240)]
    for bad in toxic:
        parts = [sentence() for _ in range(5)]
        texts.append(". ".join(parts[:2] + [parts[2] + " you numbskull" * bad] + parts[3:]))
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 5 > 0)
    rows = toxicity.score_documents(docs, model).orderBy("doc_id").collect()
    held_out = [(r.toxicity, t) for r, t in zip(rows, toxic) if r.doc_id % 5 == 0]
    assert all((score.score >= 0.5) == t for score, t in held_out)
    assert all(score.sentence == 2 for score, t in held_out if t)
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 0"), F.lit(True))
    assert all(r.toxicity.score < 0.5 for r in toxicity.score_documents(documents([None, "", "numbskull"]), none).collect())


def test_forward_backward_equals_enumeration():
    from itertools import product

    rng = np.random.default_rng(0)
    scores, moves, lengths = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([4, 1, 2])
    p, _ = langid.forward_backward(scores, moves, langid.Chains(lengths))
    start = 0
    for n in lengths:
        want, total = np.zeros((n, 3)), 0.0
        for path in product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[start + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            for i, k in enumerate(path):
                want[i, k] += weight
        assert np.allclose(p[start:start + n], want / total)
        start += n


def test_languages_of_plain_and_mixed_texts(documents):
    rng = random.Random(6)
    parts = {"xx": ["thing", "with", "other", "shall", "when"], "yy": ["größe", "nicht", "ich", "schön", "durch"]}
    say = lambda lang, n: " ".join(rng.choice(parts[lang]) + rng.choice(["", "er", "en"]) for _ in range(n))
    langs = [("xx", "yy")[i % 2] for i in range(80)]
    model = langid.fit_languages(documents([say(lang, 30) for lang in langs], langs), F.lit(True))
    rows = langid.label_language(documents([say("xx", 9), say("yy", 9), say("yy", 20) + " " + say("xx", 5), None, "12 !"]), model)
    got = [r.language for r in rows.orderBy("doc_id").collect()]
    assert [g.name for g in got] == ["xx", "yy", "yy", "und", "und"] and 0.6 < got[2].share < 0.95
    assert langid.fit_languages(documents([]), F.lit(True)) is None


def test_rare_languages_are_learned(documents):
    rng = random.Random(9)
    parts = {"xx": ["thing", "with", "other", "shall"], "yy": ["größe", "nicht", "schön", "durch"], "zz": ["kuka", "joki", "talo", "yksi"]}
    say = lambda lang: " ".join(rng.choice(parts[lang]) + rng.choice(["", "er", "en"]) for _ in range(20))
    langs = ["zz" if i in (700, 1900) else ("xx", "yy")[i % 2] for i in range(3000)]
    model = langid.fit_languages(documents([say(lang) for lang in langs], langs), F.lit(True), sample_docs=100)
    rows = langid.label_language(documents([say("xx"), say("yy"), say("zz")]), model).orderBy("doc_id").collect()
    assert [r.language.name for r in rows] == ["xx", "yy", "zz"]


def test_rare_toxic_labels_are_learned(documents, spark):
    rng = random.Random(10)
    bad = set(range(0, 4000, 200))
    texts = [" ".join(f"w{rng.choice('abcdefgh') * 3}" for _ in range(8)) + " you numbskull" * (i in bad) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i in bad)) for i in range(4000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(texts), labels, F.lit(True), sample_docs=200)
    rows = toxicity.score_documents(documents(["waaa wbbb you numbskull", "waaa wbbb"]), model).orderBy("doc_id").collect()
    assert [r.toxicity.score >= toxicity.TOXIC for r in rows] == [True, False]


def test_numerals_are_no_words_and_marks_stay_with_their_letters():
    assert langid.WORD.findall("½ ² 2023 Ⅷ _ हिन्दी été") == ["हिन्दी", "été"]
