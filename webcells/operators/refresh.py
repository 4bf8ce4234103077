"""Bring ranks up to date after a recrawl by passing on differences instead of ranking anew.

In a settled rank table every URL has its base plus the damped shares of the
URLs that link to it. After a recrawl this still holds everywhere but where
pages changed. The differences there are *pending*: a URL adds its pending
rank to its own and passes the damped shares of it on to its targets, which
then have something pending themselves. What is pending shrinks with every
pass, and URLs that no change reaches are never touched.

A URL holds back what is pending while it is at most ``precision``. As every
base is at least 0.15, ranks end within ``precision / 0.15`` of the settled
ones, relative to their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webcells.operators.graph import BASE, DAMPING, INITIAL_RANK

PRECISION = 1e-6


def rank_bases(links: DataFrame, senders: DataFrame) -> DataFrame:
    """``url, base`` of every URL that the rank steps rank: what it has without any shares.

    ``links`` has ``url, out_degree, dst`` per outlink of a fetched page and
    ``senders`` has ``url, out_degree`` per fetched page. Steps rewrite only
    URLs that receive something. A page with outlinks that only pages without
    a URL link to receives shares in the seed and never again, so it keeps
    its seed rank.
    """
    facts = links.select(
        F.col("dst").alias("url"), F.col("url").isNotNull().alias("receives"), F.lit(False).alias("sends"),
        (F.lit(INITIAL_RANK) / F.col("out_degree")).alias("share"),
    ).unionByName(senders.where(F.col("url").isNotNull()).select(
        "url", F.lit(False).alias("receives"), (F.col("out_degree") > 0).alias("sends"), F.lit(0.0).alias("share")))
    known = facts.groupBy("url").agg(
        F.max("receives").alias("receives"), F.max("sends").alias("sends"), F.sum("share").alias("share"))
    seeded = F.col("sends") & ~F.col("receives")
    return known.select("url", F.when(seeded, F.col("share") * DAMPING + BASE).otherwise(F.lit(BASE)).alias("base"))


def pending_ranks(ranks: DataFrame, old_bases: DataFrame, new_bases: DataFrame,
                  old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """``url, pending`` where the stored ``ranks`` no longer fit the crawl.

    ``old_links`` and ``new_links`` are the rank graphs (``src, dst, n``) of
    at least those URLs whose outlinks changed.
    """
    def sent(links: DataFrame, sign: float) -> DataFrame:
        return (ranks.withColumnRenamed("url", "src").join(links.where(F.col("dst").isNotNull()), "src")
                .select(F.col("dst").alias("url"), (F.lit(sign * DAMPING) * F.col("rank") / F.col("n")).alias("pending")))

    return (new_bases.select("url", F.col("base").alias("pending"))
            .unionByName(old_bases.select("url", (-F.col("base")).alias("pending")))
            .unionByName(sent(new_links, 1.0)).unionByName(sent(old_links, -1.0))
            .groupBy("url").agg(F.sum("pending").alias("pending")).where(F.col("pending") != 0))


def first_moves(first: DataFrame, nodes: DataFrame) -> DataFrame:
    """``url, pending, moved`` to begin the passes with, ``url`` being the number of a URL.

    ``first`` is what is pending at first and ``nodes`` has the numbers of the
    new crawl (:func:`webcells.operators.graph.rank_nodes`). URLs that share a
    number link nowhere, so what is theirs alone is added at the end.
    """
    own = nodes.where(F.col("n").isNull()).select("url", "node")
    return first.join(own, "url").select(F.col("node").alias("url"), "pending", F.lit(0.0).alias("moved"))


def moves_by_url(first: DataFrame, moves: DataFrame, nodes: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``url, moved`` of all URLs whose rank moves, after the last pass."""
    reached = nodes.select("url", "node").join(
        moves.where(F.col("moved") != 0).select(F.col("url").alias("node"), "moved"), "node").select("url", "moved")
    alone = (first.where(is_due(precision)).join(nodes.where(F.col("n").isNotNull()), "url", "left_semi")
             .select("url", F.col("pending").alias("moved")))
    return reached.unionByName(alone).groupBy("url").agg(F.sum("moved").alias("moved"))


def is_due(precision: float = PRECISION):
    """Whether a URL has more pending than it may hold back."""
    return F.abs("pending") > precision


def pass_on(moves: DataFrame, graph: DataFrame, precision: float = PRECISION) -> DataFrame:
    """One pass: URLs that are due take their pending rank and send its shares to their targets.

    Only they are joined with the ``graph``; the result has a row for each URL
    that a change has reached so far.
    """
    due = is_due(precision)
    shares = (moves.where(due).select(F.col("url").alias("src"), "pending")
              .join(graph.where(F.col("dst").isNotNull()), "src")
              .select(F.col("dst").alias("url"), (F.lit(DAMPING) * F.col("pending") / F.col("n")).alias("pending"),
                      F.lit(0.0).alias("moved")))
    kept = moves.select("url", F.when(due, 0.0).otherwise(F.col("pending")).alias("pending"),
                        F.when(due, F.col("moved") + F.col("pending")).otherwise(F.col("moved")).alias("moved"))
    return kept.unionByName(shares).groupBy("url").agg(F.sum("pending").alias("pending"), F.sum("moved").alias("moved"))


def refreshed_ranks(ranks: DataFrame, moves: DataFrame, urls: DataFrame) -> DataFrame:
    """``url, old_rank, rank`` for every URL with an old or a new rank.

    ``moves`` has ``url, moved`` and ``urls`` are those of the new crawl. URLs that nothing moved keep their rank exactly.
    """
    both = (urls.select("url", F.lit(True).alias("ranked"))
            .join(ranks.withColumnRenamed("rank", "old_rank"), "url", "full").join(moves, "url", "left"))
    rank = F.coalesce("old_rank", F.lit(0.0)) + F.coalesce("moved", F.lit(0.0))
    return both.select("url", "old_rank", F.when(F.col("ranked"), rank).alias("rank"))
