"""Link-graph operators: adjacency lists and the rank passes of the indexer.

The rank model is the indexer's own, not textbook PageRank:

* **Seed.** Every fetched page starts at ``initial`` (10). A page with n > 0
  outlinks sends ``initial / n`` to each target; a page with none sends 0 to
  its own URL. Every URL that receives anything gets ``sum * d + b``.
* **Step.** The nodes are the URLs with a rank or an adjacency list. A node
  with both sends ``rank / n`` to each list entry; any other node sends 0 to
  itself. Receivers get ``sum * d + b`` (or the plain sum, undamped); nodes
  that receive nothing keep their rank.

Ranks are not normalised by the page count. ``d = 0.85`` and ``b = 0.15`` are
separate constants because ``1 - 0.85`` is not exactly ``0.15``.

All passes are joins and sums keyed by URL; partial aggregation absorbs
popular targets before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webcells.functions.codec import java_trim

DAMPING = 0.85
BASE = 0.15
INITIAL_RANK = 10.0


def seed_messages(edges_by_row: DataFrame, senders: DataFrame,
                  initial: float = INITIAL_RANK, trim_targets: bool = False) -> DataFrame:
    """Seed messages ``(url, share)``.

    ``edges_by_row`` holds ``dst, out_degree`` per stored outlink and ``senders``
    holds ``row_key, url, out_degree`` per fetched page. Rows sharing a URL
    each send. With ``trim_targets`` each target loses surrounding characters
    at or below U+0020; the out-degree and the zero message are unchanged.
    """
    dst = java_trim(F.col("dst")) if trim_targets else F.col("dst")
    shares = edges_by_row.select(
        dst.alias("url"), (F.lit(initial) / F.col("out_degree")).alias("share")
    )
    zeros = senders.where((F.col("out_degree") == 0) & F.col("url").isNotNull()).select(
        "url", F.lit(0.0).alias("share")
    )
    return shares.unionByName(zeros)


def damped_sum(messages: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """``sum * damping + base`` per receiving URL."""
    return messages.groupBy("url").agg(
        (F.sum("share") * F.lit(damping) + F.lit(base)).alias("rank")
    )


def seed_ranks(edges_by_row: DataFrame, senders: DataFrame, initial: float = INITIAL_RANK,
               trim_targets: bool = False) -> DataFrame:
    """First damped pass: one row per receiving URL."""
    return damped_sum(seed_messages(edges_by_row, senders, initial, trim_targets))


def adjacency(edges: DataFrame) -> DataFrame:
    """Out-degree of every URL with an adjacency list: ``url``, ``n``.

    Pages sharing a URL pool their targets, duplicates kept.
    """
    return edges.groupBy(F.col("src").alias("url")).agg(F.count(F.lit(1)).alias("n"))


def outlink_lists(edges: DataFrame) -> DataFrame:
    """Adjacency list per URL, sorted by UTF-8 bytes, duplicates kept."""
    return edges.groupBy(F.col("src").alias("url")).agg(
        F.array_sort(F.collect_list("dst")).alias("outlinks")
    )


def rank_graph(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Static graph of the rank steps: ``src, dst, n``.

    One row per edge, carrying the sender's list length ``n``, plus one self
    row (``dst`` null) per URL with a list. The self row lets a single join
    with the ranks tell every case apart: a node with a rank and a list, with
    only a rank, or with only a list.
    """
    with_n = edges.join(degrees.select(F.col("url").alias("src"), "n"), "src").select("src", "dst", "n")
    selves = degrees.select(F.col("url").alias("src"), F.lit(None).cast("string").alias("dst"), "n")
    return with_n.unionByName(selves)


def dealt_graph(edges: DataFrame, parts: int) -> DataFrame:
    """The graph of :func:`rank_graph`, hash-partitioned by sender into ``parts``, from one shuffle of ``edges``."""
    by_sender = Window.partitionBy("src")
    listed = edges.select("src", "dst").repartition(parts, "src").select(
        "src", "dst", F.count(F.lit(1)).over(by_sender).alias("n"), F.row_number().over(by_sender.orderBy("src")).alias("place"))
    # The first edge of a sender brings its self row along.
    targets = F.when(F.col("place") == 1, F.array("dst", F.lit(None).cast("string"))).otherwise(F.array("dst"))
    return listed.select("src", F.explode(targets).alias("dst"), "n")


def numbered_lists(senders: DataFrame) -> DataFrame:
    """``url, n, node`` of every URL with an adjacency list: its length and a number for the URL.

    ``senders`` holds ``url, out_degree`` per fetched page. The numbers are
    multiples of four and differ on every run, so they have to be stored.
    """
    listed = senders.where(F.col("url").isNotNull() & (F.col("out_degree") > 0))
    return listed.groupBy("url").agg(F.sum("out_degree").alias("n")).withColumn("node", F.monotonically_increasing_id() * 4)


def numbered_senders(pages: DataFrame, lists: DataFrame) -> DataFrame:
    """``pages`` with ``src``, the number of their URL, and ``n``, the length of its list, where it has one."""
    return pages.join(lists.select("url", F.col("node").alias("src"), "n"), "url", "left")


def rank_nodes(links: DataFrame, senders: DataFrame, lists: DataFrame) -> DataFrame:
    """``url, node, n, rank``: a number for every URL that the steps rank, and its seed rank, if any.

    ``links`` holds ``src, n, out_degree, dst`` per stored outlink, with the
    columns that :func:`numbered_senders` adds to its page. URLs without a list that
    have a single link, from the same page, always rank alike. They share the
    number after that of their page, with its list length ``n``, and are
    ranked once.
    """
    sent = links.select(F.col("dst").alias("url"), "src", "n", "out_degree", (F.lit(INITIAL_RANK) / F.col("out_degree")).alias("share"))
    zeros = senders.where((F.col("out_degree") == 0) & F.col("url").isNotNull()).select("url", F.lit(0.0).alias("share"))
    facts = (sent.unionByName(zeros, allowMissingColumns=True)
             .unionByName(lists.select("url", F.col("node").alias("own")), allowMissingColumns=True)
             .groupBy("url").agg(F.max("own").alias("own"), F.count("out_degree").alias("links"), F.max("src").alias("src"),
                                 F.max("n").alias("n"), F.max("out_degree").alias("out_degree"), F.sum("share").alias("share")))
    # Rows that share a URL may differ in their seed shares, so what they link to is not taken together.
    alike = F.col("own").isNull() & (F.col("links") == 1) & (F.col("out_degree") == F.col("n"))
    node = F.when(F.col("own").isNotNull(), F.col("own")).when(alike, F.col("src") + 1).otherwise(F.monotonically_increasing_id() * 4 + 2)
    return facts.select("url", node.alias("node"), F.when(alike, F.col("n")).alias("n"),
                        (F.col("share") * F.lit(DAMPING) + F.lit(BASE)).alias("rank"))


def numbered_graph(links: DataFrame, nodes: DataFrame, lists: DataFrame, parts: int) -> DataFrame:
    """The graph of :func:`rank_graph` with numbers for URLs, hash-partitioned and sorted by sender.

    ``links`` are those of :func:`rank_nodes`, from which ``nodes`` come.
    """
    shared = F.col("n").isNotNull()
    single = nodes.where(~shared).select(F.col("url").alias("dst"), "node")
    edges = links.where(F.col("src").isNotNull()).select("src", "dst", "n").join(single, "dst").select("src", F.col("node").alias("dst"), "n")
    once = nodes.where(shared).select((F.col("node") - 1).alias("src"), F.col("node").alias("dst"), "n").distinct()
    selves = lists.select(F.col("node").alias("src"), F.lit(None).cast("long").alias("dst"), "n")
    return edges.unionByName(once).unionByName(selves).repartition(parts, "src").sortWithinPartitions("src")


# One step's messages per row of ``ranks FULL JOIN graph ON src``, as SQL so
# that the plan is built from two parsed expressions. Cases: a node with a
# rank and a list sends rank / n per edge; a node with only a rank, or only a
# list, sends 0 to itself; every ranked node also sends its old rank to itself.
_NO_VALUE = "CAST(NULL AS DOUBLE)"
_SHARE_MESSAGE = f"""CASE
  WHEN rank IS NOT NULL AND n IS NOT NULL AND dst IS NOT NULL
    THEN named_struct('url', dst, 'share', rank / n, 'old', {_NO_VALUE})
  WHEN rank IS NOT NULL AND n IS NULL
    THEN named_struct('url', src, 'share', 0.0D, 'old', {_NO_VALUE})
  WHEN rank IS NULL AND dst IS NULL
    THEN named_struct('url', src, 'share', 0.0D, 'old', {_NO_VALUE})
END"""
_OLD_RANK_MESSAGE = f"""CASE WHEN rank IS NOT NULL AND dst IS NULL
  THEN named_struct('url', src, 'share', {_NO_VALUE}, 'old', rank) END"""


def step_messages(ranks: DataFrame, graph: DataFrame) -> DataFrame:
    """All messages of one step from a single full outer join by sender.

    A node with a rank and a list sends ``rank / n`` per entry; any other node
    sends 0 to itself. Every ranked node also sends its old rank to itself,
    so that non-receivers keep it without a second join.
    """
    joined = ranks.selectExpr("url AS src", "rank").join(graph, "src", "full")
    return (
        joined.selectExpr(f"explode(array({_SHARE_MESSAGE}, {_OLD_RANK_MESSAGE})) AS m")
        .where("m IS NOT NULL")
        .selectExpr("m.url AS url", "m.share AS share", "m.old AS old")
    )


def rank_step_with_change(ranks: DataFrame, graph: DataFrame, damped: bool = True,
                          damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One synchronous rank iteration with each URL's absolute ``change``.

    Receivers get ``sum * damping + base`` (or the plain sum, undamped); nodes
    that receive nothing keep their rank; a URL ranked for the first time
    changes by its full rank. One aggregation keyed by URL, combined map-side.
    """
    received = f"sum(share) * {float(damping)!r}D + {float(base)!r}D" if damped else "sum(share)"
    agg = step_messages(ranks, graph).groupBy("url").agg(
        F.expr(received).alias("_new"), F.expr("max(old)").alias("_old")
    )
    # The sum is null where no share came in.
    return agg.selectExpr(
        "url",
        "coalesce(_new, _old) AS rank",
        "abs(coalesce(_new, _old) - coalesce(_old, 0.0D)) AS change",
    )


def rank_step(ranks: DataFrame, graph: DataFrame, damped: bool = True,
              damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One synchronous rank iteration; receivers are rewritten, others kept.

    ``ranks`` is ``url, rank``; ``graph`` comes from :func:`rank_graph`. Both
    may have numbers for URLs, as in :func:`numbered_graph`.
    """
    return rank_step_with_change(ranks, graph, damped, damping, base).select("url", "rank")


def max_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Largest absolute rank change over the union of URLs; a new URL counts fully."""
    return (
        after.withColumnRenamed("rank", "_after")
        .join(before.withColumnRenamed("rank", "_before"), "url", "full")
        .agg(F.max(F.abs(F.coalesce("_after", F.lit(0.0)) - F.coalesce("_before", F.lit(0.0))))
             .alias("delta"))
    )


def host_rollup(ranks: DataFrame, host: Column) -> DataFrame:
    """Rank per host: URLs ranked, total and best rank, and the best URL.

    The best URL is the highest rank, ties broken by URL bytes. All parts are
    partial aggregates, so a large host is combined map-side.
    """
    best = F.min(F.struct((-F.col("rank")).alias("neg"), F.col("url").alias("url")))
    return (
        ranks.select(host.alias("host"), "url", "rank")
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_urls"),
            F.sum("rank").alias("total_rank"),
            F.max("rank").alias("best_rank"),
            best.getField("url").alias("best_url"),
        )
    )


def related_pages(links: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages most often linked together with each page: ``url, position, related_url, n_common``.

    ``links`` has distinct ``src, dst``. Of equally related pages the one with
    fewer links to it comes first. Each pair is counted once, in one order,
    and summed before it is shuffled.
    """
    spread = links.groupBy("dst").agg(F.count("*").alias("n_links"))
    linked = links.join(spread, "dst").select("src", F.struct(F.col("dst").alias("url"), "n_links").alias("page"))
    pairs = (linked.join(linked.withColumnRenamed("page", "other"), "src").where(F.col("page.url") < F.col("other.url"))
             .groupBy("page", "other").agg(F.count("*").alias("n_common")))
    both = pairs.select("n_common", F.inline(F.array(
        F.struct("page", "other"), F.struct(F.col("other").alias("page"), F.col("page").alias("other")))))
    flat = both.select(F.col("page.url").alias("url"), F.col("other.url").alias("related_url"), "other.n_links", "n_common")
    nearest = Window.partitionBy("url").orderBy(F.desc("n_common"), "n_links", "related_url")
    return flat.withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= k).select(
        "url", F.col("position").cast("int").alias("position"), "related_url", "n_common")
