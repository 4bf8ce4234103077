"""Mixing sources to target weights by dependent rounding of copy numbers.

Every source has a target size, a share of the whole mix. The ratio of target
to source size is the number of copies that each of its documents should have
on average. The whole part is taken outright; the fractional part is a
probability that dependent (pivotal) rounding turns into a decision: two
documents meet and one passes size to the other, at random but fair to both,
until one of them is all in or all out. The other goes on to the next meeting.
The size taken from a source never changes by this, so each source ends within
one document of its target, which independent draws could not promise.

Meetings happen in blocks of a few hundred documents. Each block leaves one
undecided document, these form the blocks of the next level, and so on up a
tree until one is left for each source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.llm.hotkeys import join_groups

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
BLOCK = 256
REPEATS_A_TASK = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; null texts have none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target of each source from (source, source_size, documents), one row per source.

    Sources in order of their names, null last, take the weights in turn and
    divide ``share`` of the total size. No target exceeds ``most`` times its
    source; what is cut goes to the others by weight. The limits bind in order
    of limit per weight, so running sums find the level at which they stop.
    """
    every = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    return (sizes.selectExpr("*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS place", f"sum(source_size) OVER () * {share}D AS total")
            .withColumn("weight", turn).withColumn("limit", F.col("source_size") * float(most))
            .selectExpr("*", "limit / weight AS height")
            .selectExpr("*", "(total - coalesce(sum(limit) OVER (ORDER BY height, place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D))"
                        " / sum(weight) OVER (ORDER BY height, place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS level")
            .selectExpr("*", f"max(CASE WHEN height > level THEN level END) OVER (ORDER BY height {every}) AS final")
            .selectExpr("source", "source_size", "documents", "CASE WHEN final IS NULL OR height <= level THEN limit ELSE final * weight END AS target"))


def _meet(state: Column, other: Column) -> Column:
    """One meeting: the undecided document and the next one; one gets decided."""
    one, seen = state["open"], state["done"]
    a, b = one["size"] * one["p"], other["size"] * other["p"]
    # What one could take from the other: all it has, or all that still fits.
    up, down = F.least(one["size"] - a, b), F.least(a, other["size"] - b)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("meet"), one["id"], other["id"]), 11) / float(1 << 53)
    gains = draw * (up + down) < down
    mass_one, mass_other = F.when(gains, a + up).otherwise(a - down), F.when(gains, b - up).otherwise(b + down)
    # The side whose bound was the smaller becomes whole.
    one_done = F.when(gains, one["size"] - a <= b).otherwise(a <= other["size"] - b)
    whole = lambda doc, full: doc.withField("p", F.when(full, 1.0).otherwise(0.0))
    part = lambda doc, mass: doc.withField("p", F.when(doc["size"] > 0, mass / doc["size"]).otherwise(0.0))
    return F.struct(
        F.when(one_done, part(other, mass_other)).otherwise(part(one, mass_one)).alias("open"),
        F.concat(seen, F.array(F.when(one_done, whole(one, gains)).otherwise(whole(other, ~gains)))).alias("done"))


def _meetings(open_docs: DataFrame, level: int, block: int) -> DataFrame:
    """Meetings inside blocks of one source: the decided documents and the one left open in each."""
    blocks = F.ceil(F.col("group")["documents"] / float(block) ** (level + 1))
    order = F.xxhash64(F.lit("order"), F.lit(level), "id", "size")
    grouped = (open_docs.groupBy("group", F.pmod(order, blocks).alias("block"))
               .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "id", "size", "p"))).alias("docs")))
    docs = grouped.select("group", F.transform("docs", lambda d: F.struct(
        d["id"].alias("id"), d["size"].alias("size"), d["p"].alias("p"))).alias("docs"))
    return docs.select("group", F.aggregate(
        F.slice("docs", F.lit(2), F.size("docs")),
        F.struct(F.get("docs", F.lit(0)).alias("open"), F.slice("docs", 1, 0).alias("done")), _meet).alias("met")
    ).select("group", "met.open", "met.done")


def _numbered(rows: DataFrame) -> DataFrame:
    """``id, source, size`` with repeated rows told apart by a number inside ``id``.

    Repeated rows are counted and unfolded again, in portions, so they get the
    same numbers in every run and never meet in one task.
    """
    upto = lambda first, last, step: F.explode(F.sequence(first, last, F.lit(step).cast("long")))
    counted = rows.groupBy("id", "source", "size").agg(F.count("*").alias("n"))
    portions = counted.select("*", upto(F.lit(0).cast("long"), F.col("n") - 1, REPEATS_A_TASK).alias("first"))
    return (portions.repartition("id", "first")
            .select("*", upto(F.col("first"), F.least("n", F.col("first") + REPEATS_A_TASK) - 1, 1).alias("number"))
            .select(F.struct("id", "number").alias("id"), "source", "size"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
                block: int = BLOCK) -> DataFrame:
    """Number of copies of each document: key, source, size, source_size, target, copies.

    One row comes back for each row of ``docs``; repeated rows are decided one
    by one. Null sources are a source of their own, last in order. Documents
    of size 0 (or null) are never taken. Decisions hang on keys and sizes
    alone, so reruns agree.
    """
    rows = _numbered(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                 F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes, weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_docs = (join_groups(rows, targets.withColumn("ratio", ratio), ["source"], "id")
                 .select(F.struct("source", "source_size", "target", "ratio", "documents").alias("group"), "id",
                         F.col("size").cast("double").alias("size"), (F.col("ratio") - F.floor("ratio")).alias("p")))
    left, level, decided = sizes.agg(F.max("documents")).first()[0] or 0, 0, []
    while True:
        # Each level is written once: it holds decisions and the next level's documents.
        met = _meetings(open_docs, level, block).checkpoint()
        decided.append(met.select("group", F.explode("done").alias("doc")))
        open_docs = met.select("group", "open.*")
        left, level = -(-left // block), level + 1
        if left <= 1:
            break
    # One document of each source is still open; a draw settles it.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("last"), "id", "size"), 11) / float(1 << 53)
    last = open_docs.select("group", F.struct("id", "size", F.when(draw < F.col("p"), 1.0).otherwise(0.0).alias("p")).alias("doc"))
    doc, group = F.col("doc"), F.col("group")
    copies = F.when(doc["size"] > 0, F.floor(group["ratio"]) + doc["p"].cast("long")).otherwise(F.lit(0))
    return reduce(DataFrame.unionByName, decided, last).select(
        doc["id"]["id"].alias(key), group["source"].alias(source), doc["size"].cast("long").alias(size),
        group["source_size"].alias("source_size"), group["target"].alias("target"), copies.cast("long").alias("copies"))
