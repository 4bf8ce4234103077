"""Sharding, mixing, vector search and the pipeline on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from webcells.llm import balltree, hotkeys, mixing, sharding


def _placed(spark, tree):
    return {r.id: r.shard for r in spark.range(4000).select("id", sharding.place(F.col("id"), tree).alias("shard")).collect()}


def test_rows_move_only_where_weights_change(spark):
    tree = sharding.even_tree(16)
    before, grown = _placed(spark, tree), _placed(spark, sharding.with_new_region(tree))
    moved = {k for k in before if before[k] != grown[k]}
    assert {grown[k] for k in moved} == {16} and 0.03 < len(moved) / 4000 < 0.09
    heavier = [s._replace(weight=3.0) if s.shard == 5 else s for s in tree]
    after = _placed(spark, heavier)
    # Shard 5 stands in the first region and its second rack; nothing moves between subtrees that kept their weights.
    assert all(after[k] // 4 == 1 or before[k] // 8 == 1 and after[k] // 8 == 0 for k in before if before[k] != after[k])


def test_shares_follow_weights_in_a_large_tree(spark):
    tree = [s._replace(weight=1.0 + s.shard % 3) for s in sharding.even_tree(3000, per_rack=15, racks=10)]
    counts = [0, 0, 0]
    for shard in _placed(spark, tree).values():
        counts[shard % 3] += 1
    assert [c / 4000 for c in counts] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.03)


def test_groups_of_any_size_are_joined(spark):
    names = ["hub"] * 3000 + [None] * 1500 + [f"g{i % 900}" for i in range(1800)] + ["none"]
    rows = spark.createDataFrame([(i, n, 1) for i, n in enumerate(names)], "id long, name string, share int")
    groups = spark.createDataFrame([(n, f"about {n}") for n in set(names) - {"none"}], "name string, about string")
    busy = {r.name: r.shares for r in hotkeys.busy_groups(rows, ["name"]).collect()}
    assert set(busy) == {"hub", None} and sum(busy.values()) <= 2 * 8
    joined = hotkeys.join_groups(rows, groups, ["name"], "id").collect()
    assert sorted((r.id, r.name or "", r.share, r.about) for r in joined if r.name != "none") == [
        (i, n or "", 1, f"about {n}") for i, n in enumerate(names[:-1])]
    assert [r.about for r in joined if r.name == "none"] == [None]
    assert hotkeys.join_groups(rows.where("false"), groups, ["name"], "id").count() == 0


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i // 2 if i % 7 else None, "x") for i in range(900)], "id long, block string")
    placed = sharding.assign_shards(rows, "id", sharding.even_tree(4)).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == 900
    with pytest.raises(ValueError):
        sharding.place(F.lit(1), [])


def _targets(sizes, weights, share, most):
    left, open_ones, out = share * sum(sizes), dict(enumerate(sizes)), {}
    while open_ones:
        level = left / sum(weights[i % len(weights)] for i in open_ones)
        full = [i for i, size in open_ones.items() if most * size <= level * weights[i % len(weights)]]
        if not full:
            return [out[i] if i in out else level * weights[i % len(weights)] for i in range(len(sizes))]
        for i in full:
            out[i] = most * open_ones.pop(i)
            left -= out[i]
    return [out[i] for i in range(len(sizes))]


def test_targets_equal_step_by_step_sharing(spark):
    sizes = [100, 40, 900, 0, 30, 800]
    rows = spark.createDataFrame([(n, s, 1) for n, s in zip(["a", "b", "c", "d", "e", None], sizes)],
                                 "source string, source_size long, documents long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert [got[n] for n in ["a", "b", "c", "d", "e", None]] == pytest.approx(_targets(sizes, (5, 2, 1), 1.5, 2))


def test_each_source_ends_within_one_document_of_its_target(spark):
    rows = [(i, ["a", "b", None][min(i % 5, 2)], i % 37 if i % 11 else None) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, block=16)
    got = mixed.collect()
    assert len(got) == 1500 and all(0 <= r.copies <= 2 for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 37
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5), block=16).collect()), key=str) == sorted(map(tuple, got), key=str)
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_repeated_rows_are_mixed_one_by_one(spark):
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, id, 7) AS doc_id", "if(id % 2 = 0, 'a', 'b') AS source", "5L AS size")
    mixed = mixing.mix_sources(docs).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")), F.count("*")).collect()
    assert sum(r[3] for r in mixed) == 30_000 and all(abs(r[2] - r.target) <= 5 for r in mixed)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-40, 40, (300, 6)), 2, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    found = balltree.top_inner_products(table, F.col("vec_id") % 50 == 0, 4, shard_rows=150, query_block=5).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    want = {}
    for q in range(0, 600, 50):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)
        want |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(scores[:4])}
    assert got == want
    odd = spark.createDataFrame([([1.5, -0.01],), ([1.0, float("nan")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(balltree.quantized(F.col("v"))).collect()] == [[384, -3], None, None, None]


def test_search_is_exact_for_large_components(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(2**27, 2**27 + 40, (200, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())], "vec_id long, vector array<long>")
    found = balltree.top_inner_products(table, F.col("vec_id") % 50 == 0, 3, shard_rows=70).collect()
    want = set()
    for q in range(0, 200, 50):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:3], 1)}
    assert {tuple(r) for r in found} == want


def test_pipeline_on_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and kept.count() > 0, name
    tokens = corpus_pipeline.run(spark, odd)
    assert "token_ids" in tokens.columns and tokens.count() > 0
