"""Laws that hold for any input: rank mass, partition independence, codec and text round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import diff
from webcells.functions import codec
from webcells.operators import crawl as W
from webcells.plans import index_jobs
from webcells.sources.delimited import format_lines, parse_lines


def test_seed_rank_mass(spark, sf001):
    ranks = index_jobs.seed_page_ranks(spark, sf001)
    total, rows = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
    _, pages = index_jobs.crawl_state(spark, sf001)
    senders = W.fetched(pages).where(F.col("out_degree") > 0).count()
    assert abs(total - (8.5 * senders + 0.15 * rows)) < 1e-6 * total


def test_ranks_do_not_depend_on_partition_count(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = index_jobs.pagerank_iterated(spark, sf0001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = index_jobs.pagerank_iterated(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff(three, thirteen)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=50))
def test_int32_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    back = df.select(codec.int32_from_bytes(codec.int32_to_bytes("v")).alias("v")).collect()
    assert [r.v for r in back] == values


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
                          st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=",\n\r"),
                                                       max_size=12).filter(lambda s: s != "\\N"))),
                min_size=1, max_size=40))
def test_delimited_round_trip(spark, rows):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "n int, id int, name string")
    lines = format_lines(df, ["id", "name"], keep=["n"])
    assert lines.where("rejected").count() == 0
    back = parse_lines(lines, schema, keep=["n"]).orderBy("n").collect()
    assert [(r.id, r.name) for r in back] == rows
