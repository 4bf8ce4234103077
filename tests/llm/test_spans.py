"""Secrets and personal data. All credentials, names and numbers here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from webcells.llm import jobs, pii, secrets
from webcells.llm.spans import as_text, clear_of, cut, find_spans, greatest_spans, part, redact

HEX = "24be64439e3e49cf46b2d7c90f3602a3"
RANDOM = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYMADEUPKEY0"


def _spans(df, column):
    return [r[0] for r in df.orderBy("doc_id").select(as_text(F.col(column))).collect()]


def test_positions_match_a_plain_search(documents):
    texts = ["", None, "aba", "😀 ab\nab", "x" * 50_000 + "ab", "abab"]
    found = documents(texts).orderBy("doc_id").select(find_spans(F.col("text"), "ab+").alias("s")).collect()
    assert [[(m.start, m.end) for m in r.s] for r in found] == [
        [m.span() for m in re.finditer("ab+", t or "")] for t in texts]


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    some = lambda n: sorted((s, s + draw.choice((1, 3, 9, 60)), draw.randrange(50)) for s in (draw.randrange(400) for _ in range(n)))
    rows = [(i, some(i % 40), some(i * 7 % 30)) for i in range(120)]
    spans = "array<struct<start:int,end:int,score:int>>"
    table = spark.createDataFrame(rows, f"id int, own {spans}, others {spans}")
    got = table.select("id", clear_of(F.col("own"), F.col("others")).alias("clear"), greatest_spans(F.col("own")).alias("greatest")).collect()
    meet = lambda a, b: a[0] < b[1] and b[0] < a[1]
    for r in got:
        _, own, others = rows[r.id]
        assert [tuple(s) for s in r.clear] == [s for s in own if not any(meet(s, o) for o in others)]
        assert [tuple(s) for s in r.greatest] == [s for s in own if not any(meet(s, o) and o > s for o in own)]


def test_parts_and_redaction_of_long_texts(documents, spark):
    text = "".join(random.Random(2).choice("ab😀 \n") for _ in range(3000))
    at = [(0, 0), (0, 5), (510, 514), (512, 1024), (1023, 2990), (2999, 3000), (2990, 3020), (3000, 3024)]
    row = documents([text]).select(*[part(cut(F.col("text")), F.lit(a), F.lit(b)).alias(f"p{a}_{b}") for a, b in at]).first()
    assert list(row) == [text[a:b] for a, b in at]
    ends = [(3, 9, "x"), (5, 700, "y"), (8, 20, "z"), (700, 701, "w"), (2995, 3000, "v")]
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end"), F.lit(k).alias("kind")) for a, b, k in ends])
    assert documents([text]).select(redact(F.col("text"), spans)).first()[0] == f"{text[:3]}[x][w]{text[701:2995]}[v]"


def test_secrets(documents):
    docs = documents([None, "", f'token = "{HEX}"', "api_key=token:abcdef12 Secret:abcdef", "😀 AKIA" + "B" * 16])
    assert _spans(secrets.find_secrets(docs), "secrets") == [
        "", "", "assign:0:41,hex:9:41", "assign:23:36", "access:2:22"]


def test_weak_parts_need_their_counterparts(documents):
    docs = documents([RANDOM, f"user: robin {RANDOM}", f"user: robin{' ' * 400}{RANDOM}",
                      f"user: robin https://s3.example.com/b {RANDOM}", "https://s3.example.com/b user: robin"])
    assert _spans(secrets.find_secrets(docs), "secrets") == [
        "", "linked_identifier:0:11,linked_secret:12:52", "",
        "linked_identifier:0:11,linked_endpoint:12:36,linked_secret:37:77", ""]


def test_parts_inside_other_parts_are_linked(documents):
    key = "AKIA" + "B" * 16
    docs = documents([f"api_key={key} {RANDOM}", f"https://host/?user=robin {RANDOM}", f"user={RANDOM}",
                      "https://host/" + "?user=robin" * 200 + f" {RANDOM}"])
    found = _spans(secrets.find_secrets(docs), "secrets")
    assert found[:3] == ["assign:0:28,access:8:28,linked_secret:29:69",
                         "linked_endpoint:0:24,linked_identifier:14:24,linked_secret:25:65", ""]
    assert found[3].startswith("linked_endpoint:0:2213") and found[3].endswith("linked_secret:2214:2254")


def test_redacted_texts_hold_no_secret(documents):
    docs = secrets.find_secrets(documents([f'a token = "{HEX}" b', None, "plain"]))
    assert [r[0] for r in docs.orderBy("doc_id").select(redact(F.col("text"), F.col("secrets"))).collect()] == [
        'a [assign]" b', None, "plain"]


def test_formal_personal_data(documents):
    docs = documents(["call +1 (743) 555-3824 or 227.5.221.1", "a.b@c.de_f@g.hi", "300.1.2.3 1234 5678 1234 5678",
                      "4465758382889437", "9" * 20_000, None])
    assert _spans(pii.find_personal_data(docs, None), "personal") == [
        "phone:5:22,ip:26:37", "email:0:8,email:8:15", "", "card:0:16", "", ""]


def test_boosted_trees_find_what_formats_miss(documents, spark):
    cards, others = ["4465758382889437", "4785380592391139"], ["1111111111111111", "300.400.1.1"]
    texts = [f"text {i} with {(cards + others)[i % 4]} and 10.0.0.{i} for x{i}@example.com" for i in range(400)]
    model = pii.fit_span_model(documents(texts))
    found = pii.find_personal_data(documents(["4465758382889437 4785380592391139", "in 1984 and 2001"]), model)
    assert _spans(found, "personal") == ["likely_card:0:16,likely_card:17:33", ""]
    assert pii.fit_span_model(documents(["nothing here"])) is None
    assert pii.fit_span_model(documents([])) is None


def test_kinds_missing_in_the_sample_have_thresholds(documents):
    texts = [f"text {i} with 10.0.0.{i % 250} and 300.400.1.1 for x{i}@example.com" for i in range(2000)]
    texts[77] += " card 4465758382889437"
    assert "card" in pii.fit_span_model(documents(texts), sample_docs=200).thresholds


def test_spelled_out_addresses_are_found(documents):
    texts = [f"text {i} with 10.0.0.{i % 250} and me@home for x{i}@mail.example.com or y{i}@example.org" for i in range(400)]
    model = pii.fit_span_model(documents(texts))
    found = pii.find_personal_data(documents(["write robin (at) example (dot) com", "robin[at]example[dot]com", "lunch (at) noon"]), model)
    assert _spans(found, "personal") == ["likely_email:6:34", "likely_email:0:24", ""]


def test_secret_report(documents, tmp_path, spark):
    documents([f"x {HEX}", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.scan_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (rows[0].n_hex, rows[0].base_sha256) == (1, hashlib.sha256(b"hex:2:34").hexdigest())
    assert (rows[1].spans, rows[1].base_sha256) == ("", hashlib.sha256(b"").hexdigest())
