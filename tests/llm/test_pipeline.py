"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from collections import Counter

import corpus_pipeline


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 7) for i, t, s in rows], "doc_id long, text string, lang string, source string, row int")


def test_one_row_of_equal_texts_stays(spark):
    text = "one two three four five six seven eight"
    other = "A quite different text that shares no words at all with its neighbours."
    docs = _docs(spark, [(1, text, "a"), (1, text, "a"), (None, text, "a"), (4, other, "a"), (None, other + " Or so.", "b"), (None, "", "a"), (9, None, "a")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert found == Counter([(1, text), (4, other), (None, other + " Or so."), (9, None)])


def test_mixing_counts_rows_without_or_with_equal_ids(spark):
    rows = [(None if i % 3 else 5, "w " * (1 + i % 7), "ab"[i % 2]) for i in range(400)]
    docs = _docs(spark, rows)
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    size = lambda found: sum(len(t.split()) for _, t in found)
    own = {s: size((i, t) for i, t, source in rows if source == s) for s in "ab"}
    took = {s: size((r.doc_id, r.text) for r in mixed if r.source == s) for s in "ab"}
    # Five parts of seven of the mix exceed twice source a, so b gets what is left.
    target = {"a": min(2 * own["a"], 1.5 * sum(own.values()) * 5 / 7)}
    target["b"] = 1.5 * sum(own.values()) - target["a"]
    assert all(abs(took[s] - target[s]) <= 7 for s in "ab") and any(r.doc_id is None for r in mixed)


def test_stages_take_empty_tables(spark, sf0001):
    empty = _docs(spark, [])
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, empty, sf0001).count() == 0, name
