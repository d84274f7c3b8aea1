"""The operators of this package bound to a folder of corpus tables.

Every function takes a session and a folder that holds `documents`, `labels`,
`pages` and `embeddings` as Parquet, and covers the whole table. Vocabulary
files are taken from the folder that the environment variable TOKENIZER_DIR
names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlake.functions.columns import null_safe_key_match
from pushlake.llm import (
    bpe,
    codebooks,
    html_text,
    line_dedup,
    mixing,
    ngram_join,
    quality,
    token_count,
    topk_search,
    toxicity,
    whitening,
)
from pushlake.session import materialize
from pushlake.sources.tables import broadcast_if_small, read_table

TOXIC_FROM = 0.3
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels no model learns from. False for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The classifier fitted on the labels outside the held-out quarter."""
    labels = read_table(spark, root, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.fit(read_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score and decision for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, root), "score")
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_text.extract_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_count.count_tokens(docs, vocabulary(BYTE_VOCABULARY))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many it had and lost."""
    return line_dedup.dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"), counts=True)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners, by integer inner product, of every fiftieth vector."""
    return topk_search.top_k(
        read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, "vec_id", "embedding"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return ngram_join.ngram_join(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    encoded = bpe.encode_documents(read_table(spark, root, "documents"), vocabulary(WORD_VOCABULARY))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every vector, and how far it lies from the mean."""
    found = whitening.whiten(read_table(spark, root, "embeddings"), "vec_id", "embedding", offset=100_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def is_held_out_fifth(doc_id: Column) -> Column:
    """A fixed fifth of all ids, whose quality labels no model learns from. False for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score and decision for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~is_held_out_fifth(F.col("doc_id")))
    return quality.score_quality(docs, quality.fit(docs, labels), "score").select(
        "doc_id",
        is_held_out_fifth(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD_FROM).cast("int").alias("predicted"),
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code, its error, and the error of all vectors with the same label."""
    coded, learned = codebooks.compress(read_table(spark, root, "embeddings"), "vec_id", "embedding", ["label"])
    by_label = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    joined = coded.join(broadcast_if_small(by_label), null_safe_key_match([coded["label"]], [by_label["of"]]))
    return joined.select(
        "vec_id",
        F.concat_ws("", F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest(learned)).alias("codebooks_sha256"),
    )
