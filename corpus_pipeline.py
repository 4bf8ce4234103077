"""Turn raw documents into tokenized training data, stage by stage.

Each stage takes the documents that its predecessor kept and returns what goes
on: toxic documents leave, of near-duplicates one stays, secrets are cut from
the texts, sources are mixed to their target weights, and texts become tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webcells.llm import bpe, mixing, secrets, simhash, toxicity
from webcells.llm.spans import free_name, redact
from webcells.plans.storage import JobRun


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each row, and its column's name: ids may be null or repeated.

    The numbers are stored, so they stay the same when a lost task runs again.
    """
    row = free_name(docs.columns, "row")
    return docs.withColumn(row, F.monotonically_increasing_id()).checkpoint(), row


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier, fitted to the labels, does not call toxic.

    Every row is judged by its text alone, so repeated rows stay or go alike.
    """
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    score = free_name(docs.columns, "toxicity")
    scored = toxicity.score_documents(docs, toxicity.fit_toxicity(docs, labels, F.lit(True)), into=score)
    return scored.where(F.col(score)["score"] < toxicity.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest id, null ids last.

    Repeated rows are near duplicates like any others, whatever their ids.
    """
    rows, row = _numbered(docs)
    order = free_name(rows.columns, "order")
    ordered = rows.withColumn(order, F.struct(F.col("doc_id").isNull(), "doc_id", row))
    others = (simhash.near_duplicates(ordered, key=order).where(F.col("component") != F.col(order))
              .select(F.col(order)[row].alias(row)))
    return rows.join(others, row, "left_anti").select(*docs.columns)


def cut_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with the kind of secret in brackets where one stood; null texts stay null."""
    spans = free_name(docs.columns, "secrets")
    found = secrets.find_secrets(docs, into=spans)
    cut = found.withColumn("text", redact(F.col("text"), F.col(spans))).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each row as many times as the mix of sources takes it; rows are decided one by one, whatever their ids."""
    rows, row = _numbered(docs)
    number = free_name(rows.columns, "copies")
    sized = rows.select(row, "source", mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.mix_sources(sized, key=row).where("copies > 0").select(row, F.col("copies").alias(number))
    return (rows.join(taken, row).withColumn(number, F.explode(F.array_repeat(F.lit(0), F.col(number).cast("int"))))
            .select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in place of the text, row by row; null texts have no tokens."""
    return bpe.encode(docs, bpe.load_ranks()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", cut_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents; each one is written to the shared folder and read again."""
    job = JobRun(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = job.stage(name, lambda: stage(spark, docs, tables))
    return docs
