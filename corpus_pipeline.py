"""From raw documents to encoded training data, in five stages.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last one adds their tokens. `run` writes every
stage's result to the shared checkpoint folder, so a lost executor or a failed
stage costs that stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushlake.llm import bpe, line_dedup, mixing, ngram_join, queries, toxicity
from pushlake.session import work_dir
from pushlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = queries.toxicity_model(spark, sf_dir)
    scored = toxicity.score_toxicity(docs, model, "__toxicity")
    return scored.where(F.col("__toxicity") < queries.TOXIC_FROM).drop("__toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that had no others go. `n_chars` follows the text."""
    kept = line_dedup.dedup_lines(docs.withColumn("__had_text", F.trim("text") != ""))
    kept = kept.where("__had_text IS NOT TRUE OR trim(text) != ''").drop("__had_text")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without words all stay. Of rows that repeat id and text one stays;
    an id with several texts goes only if all of them repeat smaller ids.
    """
    groups = ngram_join.ngram_join(docs)
    copies = groups.groupBy("doc_id").agg(F.max("component_id").alias("of")).where("of < doc_id")
    kept = docs.join(copies.select("doc_id"), "doc_id", "left_anti")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return kept.withColumn("__copy", F.row_number().over(same)).where("__copy = 1").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources; a document that it takes twice has two rows."""
    own = {c: f"__own_{c}" for c in docs.columns if c in mixing.ADDED}
    taken = mixing.mix_sources(docs.withColumnsRenamed(own)).where("copies > 0")
    repeated = taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).drop(*mixing.ADDED)
    return repeated.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' ids, sources and tokens, and a digest of the text that the tokens decode to."""
    return bpe.encode_documents(
        docs, queries.vocabulary(queries.WORD_VOCABULARY), keep=("doc_id", "lang", "source"), digest=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("encoding", encode),
]


# How many rows Spark hands to a Python worker at a time. Its usual 10,000 whole
# documents, held by the executor and by each of its workers, take much memory.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of the folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        for i, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{i}.parquet"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return docs
