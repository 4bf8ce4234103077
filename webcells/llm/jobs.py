"""Corpus jobs over the stored tables, one function of (session, tables folder) for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webcells.llm import balltree, bpe, centroids, langid, mixing, pii, quality, repeats, secrets, sharding, simhash, toxicity
from webcells.llm.spans import as_text, count_kind


def _documents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet").select(*columns)


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the spans of the basic ``kinds``, and all spans as text."""
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[count_kind(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds],
                        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col(spans)).alias("spans"))


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, with linked parts of credentials."""
    found = secrets.find_secrets(_documents(spark, tables, "doc_id", "text"))
    return _span_report(found, "secrets", ("assign", "access", "hex"))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(_documents(spark, tables, "doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def shard_documents(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """Shard of every document, and its shard once one more region joins."""
    docs = _documents(spark, tables, "doc_id", "text")
    tree, text = sharding.even_tree(shards), F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, "doc_id", tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.place(F.col("doc_id"), sharding.with_new_region(tree)).alias("grown_shard"))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = _documents(spark, tables, "doc_id", "text", "source")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    docs = _documents(spark, tables, "doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_span_model(docs))
    return _span_report(found, "personal", pii.KINDS)


def encode_documents(spark: SparkSession, tables: str, rank_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them.

    ``rank_path`` is a rank file; by default byte_bpe_50k.tiktoken in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = bpe.load_ranks(rank_path)
    coded = bpe.decode(bpe.encode(_documents(spark, tables, "doc_id", "text"), ranks), ranks)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-duplicate group."""
    grouped = simhash.near_duplicates(_documents(spark, tables, "doc_id", "text"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                          F.col("component").alias("component_id"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, tables, "doc_id", "text")
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    scored = toxicity.score_documents(docs, toxicity.fit_toxicity(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= toxicity.TOXIC).cast("int").alias("predicted"),
                         "toxicity.sentence", "toxicity.sentence_score")


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _documents(spark, tables, "doc_id", "text", "lang")
    labelled = langid.label_language(docs.select("doc_id", "text"), langid.fit_languages(docs, ~held_out))
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
                           F.col("language.share").alias("score"))


def search_vectors(spark: SparkSession, tables: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by inner product for each vector whose id is a multiple of ``every``."""
    vectors = spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet")
    whole = vectors.select("vec_id", balltree.quantized(F.col("embedding")).alias("vector"))
    return balltree.top_inner_products(whole, F.col("vec_id") % every == 0, k)


def cluster_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every vector, its squared distance to the centroid, and how tight clusters are."""
    vectors = spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet")
    found = centroids.cluster_vectors(vectors.select("vec_id", centroids.quantized(F.col("embedding"), 64).alias("vector")))
    total = found.clusters.agg(F.least(F.sum(F.col("inertia").cast("decimal(38,0)")), F.lit(centroids.LONG_MAX)).cast("long").alias("inertia"))
    # One row for each of the few clusters.
    clusters = found.clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                                     F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return (found.vectors.join(F.broadcast(clusters), "cluster").join(F.broadcast(total))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def remove_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    left = repeats.remove_repeats(_documents(spark, tables, "doc_id", "text"))
    return left.select("doc_id", "unrepeated.n_bytes", "unrepeated.n_removed", "unrepeated.n_spans",
                       F.sha2("unrepeated.kept", 256).alias("kept_sha256"))
