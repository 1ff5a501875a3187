"""The corpus jobs: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtable.llm import (chat, decontaminate, exact_copies, filter_audit, jaccard_join, licences, mixture, pivot_search, quality, sharding,
                           spelling, token_counts, url_rules)
from mendtable.session import table_path

#: Shares of the training mix: curated sources weigh twice as much as the crawl, English twice as much as each other language.
MIX_WEIGHTS = {"domain": {"curated": 2.0}, "lang": {"en": 2.0}}
#: Host, path and verdict of each URL rule.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_domain() -> Column:
    """The domain of a source: src0 is the open crawl, the others are curated collections."""
    return F.when(F.col("source") == "src0", "crawl").when(F.col("source").isNotNull(), "curated")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages of 13 words."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, once for each epoch in which they occur."""
    mixed = mixture.mix(_table(spark, data_dir, "documents"), source_domain(), MIX_WEIGHTS)
    return mixed.select("doc.doc_id", "domain", "lang", "source", "epoch")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best rows by integer inner product for every 50th embedding."""
    return pivot_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for each document, with shards of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def unigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the 50k byte-piece vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.rank_scores(token_counts.read_ranks(path)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles agree by 80% or more."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule that fits its URL best."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(_table(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade (0 toxic, 1 poor, 2 good) of each document, and whether it is kept for training."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_grades(quality.rate(docs, _table(spark, data_dir, "labels")))
    return model.score(docs).withColumn("kept", F.col("top_probability") >= 0.5)


def formatted_chats(records: DataFrame) -> DataFrame:
    """Digests of all chats (conv_id, record) as training reads them after formatting."""
    return chat.chat_digests(chat.format_chats(records))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The words of at least 7 letters in ``docs`` with the commoner words of which they are variants."""
    return spelling.spelling_variants(docs)


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts differ at most in the case of A-Z; the latest of each stays."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"), largest=True)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove in each language, for every order in which they could run.

    A: short; B: repetitive; C: many capitals; D: markup or currency signs; E: copies of earlier documents.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    filters = {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }
    marks = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"),
                                      F.coalesce("lang", F.lit("")), filters, "E", marks)
