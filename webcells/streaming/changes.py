"""Change notifications and node state from a log of put and delete requests.

Per path, in ascending ``seq``, each path starting absent:

* a put on an absent path is ``created``, on a present path ``changed``;
* a delete of a present path is ``deleted``; of an absent path, nothing;
* ``created`` and ``deleted`` also notify the parent path with
  ``children_changed`` at the same ``seq``.

Whether a path is present before a request depends only on the previous
request to that path. Finding that predecessor needs order within a path, and
one path may hold a large share of the log, so the log is cut into ``seq``
buckets from global quantiles: windows run per ``(path, bucket)``, and the
first request of a bucket takes its predecessor from the last request of the
path's previous non-empty bucket, found on a per-bucket summary that is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webcells.functions.buckets import points_below, quantile_points, shuffle_partitions


def parent_path(path: Column) -> Column:
    """Text before the last ``/``, or ``/`` for top-level paths."""
    parent = F.regexp_extract(path, r"(?s)\A(.*)/[^/]*\z", 1)
    return F.when(parent == "", F.lit("/")).otherwise(parent)


def distinct_requests(log: DataFrame) -> DataFrame:
    """Requests with redelivered copies (same ``seq``) counted once."""
    return log.select("path", "seq", "op", "value").dropDuplicates(["path", "seq"])


def seq_buckets(log: DataFrame, n_buckets: int | None = None) -> Column:
    """Bucket index from global ``seq`` quantiles of ``log``; order-preserving within a path.

    By default there are as many buckets as the session has shuffle partitions.
    """
    return points_below(F.col("seq"), quantile_points(log, "seq", n_buckets or shuffle_partitions(log)))


def with_previous_op(requests: DataFrame, bucket: Column) -> DataFrame:
    """Add ``prev_op``: the op of the path's previous request, null for its first."""
    bucketed = requests.withColumn("bucket", bucket)
    within = bucketed.withColumn(
        "prev_op", F.lag("op").over(Window.partitionBy("path", "bucket").orderBy("seq"))
    )
    carried = (
        bucketed.groupBy("path", "bucket")
        .agg(F.max_by("op", "seq").alias("last_op"))
        .withColumn("carry_op", F.lag("last_op").over(Window.partitionBy("path").orderBy("bucket")))
        .select("path", "bucket", "carry_op")
    )
    return (
        within.join(carried, ["path", "bucket"], "left")
        .withColumn("prev_op", F.coalesce("prev_op", "carry_op"))
        .drop("carry_op", "bucket")
    )


def own_event(op: Column, prev_op: Column) -> Column:
    """What a request does to its path, given the op of the request before it; null for nothing."""
    present, is_put = F.coalesce(prev_op == "put", F.lit(False)), op == "put"
    return F.when(is_put & ~present, "created").when(is_put, "changed").when((op == "delete") & present, "deleted")


def classify(requests_with_prev: DataFrame) -> DataFrame:
    """Own-path events from ``op`` and ``prev_op``, plus parent notifications."""
    event = own_event(F.col("op"), F.col("prev_op"))
    own = requests_with_prev.select("path", "seq", event.alias("event")).where(F.col("event").isNotNull())
    parents = own.where(F.col("event").isin("created", "deleted")).select(
        parent_path(F.col("path")).alias("path"), "seq", F.lit("children_changed").alias("event")
    )
    return own.unionByName(parents)


def change_feed(log: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Notifications ``path, seq, event`` of a whole request log."""
    return classify(with_previous_op(distinct_requests(log), seq_buckets(log, n_buckets)))


def node_snapshot(log: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Nodes present after the whole log, with data and version counters.

    ``created_seq`` is the put that last made the node present (the first put
    after its last delete), ``modified_seq`` its last put, and ``version`` the
    number of puts after ``created_seq``. A path's requests are summed up for
    each ``seq`` bucket on its own, so a busy path spreads over many tasks, and
    only the summaries of a path come together.
    """
    bucketed = distinct_requests(log).withColumn("bucket", seq_buckets(log, n_buckets))
    inside = Window.partitionBy("path", "bucket")
    cleared = F.max(F.when(F.col("op") == "delete", F.col("seq"))).over(inside)
    since = (F.col("op") == "put") & (F.col("cleared").isNull() | (F.col("seq") > F.col("cleared")))
    summaries = bucketed.withColumn("cleared", cleared).groupBy("path", "bucket").agg(
        F.max("cleared").alias("cleared"),
        F.min(F.when(since, F.col("seq"))).alias("first"),
        F.max(F.when(since, F.struct("seq", "value"))).alias("last"),
        F.count_if(since).alias("puts"),
    )
    # Puts count from the bucket of the path's last delete on.
    last_cleared = F.max(F.when(F.col("cleared").isNotNull(), F.col("bucket"))).over(Window.partitionBy("path"))
    return (
        summaries.withColumn("from", F.coalesce(last_cleared, F.lit(0)))
        .where((F.col("bucket") >= F.col("from")) & (F.col("puts") > 0))
        .groupBy("path")
        .agg(F.max("last").alias("last"), F.min("first").alias("created_seq"), F.sum("puts").alias("puts"))
        .select("path", F.col("last.value").alias("value"), "created_seq", F.col("last.seq").alias("modified_seq"),
                (F.col("puts") - 1).cast("int").alias("version"))
    )
