"""Exact search for the highest inner products, by ball trees over shards of the vectors.

Each shard's vectors form a binary tree of balls. For a query q, no vector in
a ball of centre c and radius r can score above q.c + |q| r. A query first
descends to the most promising leaf, which gives it a kth-best score to beat;
then the tree is searched in order of that bound and every ball that cannot
beat the score is left out.

The first search of a query runs in one shard. Its kth score then goes with
the query to all other shards, so they start with a high bar. Queries travel
in blocks, so a task holds one shard and one block however many there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_BLOCK = 4_096
LEAF = 64
LOWEST = -(1 << 62)
HIGHEST = 1 << 62
# Up to here, sums of whole numbers are exact in doubles.
EXACT = 1 << 53
FOUND = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components as longs floor(scale * x); null for vectors that hold a null, NaN or infinity.

    Components beyond the range of a long count as its end.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * float(scale))))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products of all pairs; those beyond 2 ** 62 are cut to it."""
    most = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * queries.shape[1]
    if most < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = lambda rows: np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape)
    return np.clip(whole(queries) @ whole(vectors).T, LOWEST + 1, HIGHEST).astype(np.int64)


class Ball:
    """A ball around some of the vectors, with two halves or, as a leaf, their rows."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows]
        self.centre = own.mean(axis=0)
        away = np.sqrt(((own - self.centre) ** 2).sum(axis=1))
        self.radius, self.rows, self.halves = float(away.max()), rows, ()
        if len(rows) > LEAF and self.radius > 0:
            # Split between two far-apart vectors.
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(own @ (other - one), kind="stable")
            middle = len(rows) // 2
            self.halves = (Ball(vectors, rows[order[:middle]]), Ball(vectors, rows[order[middle:]]))

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Highest score that any vector inside can reach; a little is added for rounding."""
        return queries @ self.centre + norms * self.radius + 1e-6 * (1 + norms * (1 + self.radius))


class Search:
    """The k best vectors of one shard for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 bars: np.ndarray, k: int):
        self.ids, self.vectors, self.query_ids, self.queries, self.k = ids, vectors, query_ids, queries, k
        self.norms = np.sqrt((queries ** 2).sum(axis=1))
        self.bars = bars.astype(np.float64)
        self.scores = np.full((len(queries), k), LOWEST)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.seen: dict[int, np.ndarray] = {}
        root, everyone = Ball(vectors, np.arange(len(ids))), np.arange(len(queries))
        self._descend(root, everyone)
        self._visit(root, everyone)

    def _descend(self, ball: Ball, who: np.ndarray) -> None:
        """Take each query to the leaf with the highest bound, to set its bar."""
        if not len(who):
            return
        if not ball.halves:
            self._scan(ball, who)
            self.seen[id(ball)] = who
            return
        first, second = (half.bound(self.queries[who], self.norms[who]) for half in ball.halves)
        self._descend(ball.halves[0], who[first >= second])
        self._descend(ball.halves[1], who[first < second])

    def _visit(self, ball: Ball, who: np.ndarray) -> None:
        """Search what can still reach the bars; a tie with the bar may win by its smaller id."""
        who = who[ball.bound(self.queries[who], self.norms[who]) >= self.bars[who]]
        if not len(who):
            return
        if not ball.halves:
            self._scan(ball, np.setdiff1d(who, self.seen.get(id(ball), []), assume_unique=True))
            return
        # The half that promises more to these queries comes first.
        for half in sorted(ball.halves, key=lambda h: -h.bound(self.queries[who], self.norms[who]).mean()):
            self._visit(half, who)

    def _scan(self, ball: Ball, who: np.ndarray) -> None:
        if not len(who):
            return
        scores = inner_products(self.queries[who], self.vectors[ball.rows])
        ids = np.broadcast_to(self.ids[ball.rows], scores.shape)
        scores = np.where(ids == self.query_ids[who, None], LOWEST, scores)
        scores, ids = np.hstack([self.scores[who], scores]), np.hstack([self.found[who], ids])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[who], self.found[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        # As a double, a high score can round up; the bar must not.
        kth = self.scores[who, -1].astype(np.float64)
        self.bars[who] = np.maximum(self.bars[who], np.where(np.abs(kth) < EXACT, kth, np.nextafter(kth, -np.inf)))

    def result(self) -> pd.DataFrame:
        row, place = np.nonzero((self.scores > LOWEST) & (self.scores >= self.bars[:, None]))
        return pd.DataFrame({"query_id": self.query_ids[row], "vec_id": self.found[row, place],
                             "score": self.scores[row, place]})


def _search(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Best ``k`` of each query in each shard it is sent to, among those that reach its bar."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        wanted, vectors = rows[rows["bar"].notna()], rows[rows["bar"].isna()]
        if not len(wanted) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return Search(vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype(np.float64),
                      wanted["id"].to_numpy(), np.stack(wanted["vector"]).astype(np.float64),
                      wanted["bar"].to_numpy(), k).result()

    columns = ["length", "shard", "block", "id", "vector", "bar"]
    together = queries.select(*columns).unionByName(stored.withColumn("bar", F.lit(None).cast("double")).select(*columns))
    return together.groupBy("length", "shard", "block").applyInPandas(search, FOUND)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector",
                       shard_rows: int = SHARD_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors: query_id, rank, vec_id, score.

    ``vector`` holds integer components. Ties go to the smaller key. Null and
    empty vectors and null keys take no part; vectors are compared with those
    of their own length. Rows with equal keys count as one, with the least of
    their vectors.
    """
    usable = (vectors.where(is_query.isNotNull() & F.col(key).isNotNull() & (F.size(vector) > 0))
              .select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
              .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")).checkpoint())
    counts = usable.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    shards, blocks = -(-counts["rows"] // shard_rows) or 1, -(-counts["queries"] // query_block) or 1
    part = lambda name, n: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    stored = usable.select("id", "vector", F.size("vector").alias("length"), part("shard", shards).alias("shard"))
    wanted = (usable.where("is_query").select("id", "vector", F.size("vector").alias("length"), part("block", blocks).alias("block"))
              .withColumn("home", F.pmod("block", F.lit(shards))))
    # Each block of queries has a home shard, which it searches before the others.
    at_home = lambda block: F.pmod(block, F.lit(shards)) == F.col("shard")
    first = _search(wanted.withColumn("shard", F.col("home")).withColumn("bar", F.lit(float(LOWEST))),
                    stored.withColumn("block", F.explode(F.filter(upto(blocks), at_home))), k).checkpoint()
    found = first
    if shards > 1:
        bars = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
        # Above that, a double may round the score up, by less than 2 ** 10.
        kth = F.col("kth") - F.when(F.abs("kth") < EXACT, 0).otherwise(1 << 10)
        bar = F.when(F.col("n") >= k, kth.cast("double")).otherwise(float(LOWEST))
        sent = (wanted.join(bars.withColumnRenamed("query_id", "id"), "id", "left").withColumn("bar", bar)
                .withColumn("shard", F.explode(upto(shards))).where("shard <> home"))
        found = first.unionByName(_search(
            sent, stored.withColumn("block", F.explode(F.filter(upto(blocks), lambda b: ~at_home(b)))), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
