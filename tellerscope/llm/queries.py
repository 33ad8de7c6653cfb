"""Each text operator over the standard tables of a folder, with digests of its output.

Every function takes ``(spark, root)``, reads whole tables under ``root`` and
returns one row per result with the columns its docstring names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.llm import chat, divergence, language, leaks, licenses, near_copies, nearest, overlap_join, packing, repeats, sharding, toxicity

TOKENIZER = "word_bpe_49k.json"
SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """A quarter of the ids, by checksum, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens: one row per piece with its place."""
    return packing.packed_pieces(packing.pack_documents(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations given by turn, and digest what is read back from each formatted one.

    Every turn answers the one before, so a conversation is a tree of one branch.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
    messages = messages.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))
    found = chat.format_conversations(messages)
    turns = F.transform(chat.read_turns(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    read = found.select(F.col("tree").alias("conv_id"), "formatted", turns.alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a model that has not seen the held-out quarter."""
    docs = _table(spark, root, "documents")
    held_out = _held_out(F.col("doc_id"))
    model = language.train_language_model(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others, by inner product of components in 64ths."""
    vectors = _table(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    rows = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", terms.alias("terms"))
    return nearest.top_inner_products(rows, rows.where("vec_id % 20 = 0"), 20)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those removed as repeats of 13 words or more, and a digest of those kept."""
    cut = repeats.cut_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats.spans", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    words = F.regexp_replace(F.regexp_replace("repeats.kept", r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return cut.select("doc_id", F.col("repeats.n_words").alias("n_words"), removed.alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = sharding.assign_shards(docs, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", sharding.jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a benchmark window, and the items these are from."""
    found = leaks.benchmark_matches(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    hit = F.aggregate("matches.spans", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    return found.select(
        "doc_id", F.col("matches.n_words").alias("n_words"), hit.alias("n_hit"), F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), F.col("matches.longest").alias("longest_match"),
    )


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document, by pairs of words."""
    return near_copies.near_copy_groups(_table(spark, root, "documents"), width=2)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.license_notices(_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: whether it is toxic, and the probabilities of toxic and of toxic low-quality text."""
    labels = _table(spark, root, "labels")
    labels = labels.withColumn("toxic_junk", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int"))
    docs, categories = _table(spark, root, "documents"), ["toxic", "toxic_junk"]
    found = toxicity.predict_toxicity(docs, toxicity.train_toxicity_chain(docs, labels, categories), categories)
    return found.select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("toxic_score"), F.col("toxic_junk").alias("toxic_junk_score"))


def source_word_use(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of every language differ in their words, and the words that set each source apart."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 of 100 runs of four words, found without missing a pair."""
    return overlap_join.overlap_components(_table(spark, root, "documents"), width=4, percent=85)
