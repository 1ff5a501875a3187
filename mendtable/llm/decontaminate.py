"""Find benchmark passages in a training corpus with a positional inverted index.

The index stores one posting (term, document, position) for each corpus word that a benchmark uses.
Each phrase looks up its rarest terms only.  Their lists, shifted by the terms' places in the phrase,
meet at the phrase's possible starts, and the few survivors are compared word by word.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mendtable.llm.common import ascii_lower, small, stored

#: ASCII characters that separate words: all but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | Column) -> Column:
    """The lower-cased words of a text in order; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def phrases(items: DataFrame, length: int = 13) -> DataFrame:
    """(phrase_id, phrase, size, items): each distinct run of ``length`` words of the items (item_id, text).

    An item with fewer words gives one phrase of all its words; one without words gives none.
    ``items`` lists the ids that hold the phrase, as sorted strings.
    """
    runs = items.select(F.col("item_id").cast("string").alias("item"), words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    runs = runs.select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, length), " "))).alias("phrase"))
    return (runs.groupBy("phrase").agg(F.array_sort(F.collect_set("item")).alias("items"))
            .select(F.xxhash64("phrase").alias("phrase_id"), "phrase", F.size(F.split("phrase", " ")).alias("size"), "items"))


def _terms(wanted: DataFrame) -> DataFrame:
    """(phrase_id, offset, term) for each word of each phrase; a term is the word's 64-bit hash."""
    return wanted.select("phrase_id", F.posexplode(F.split("phrase", " ")).alias("offset", "word")).select(
        "phrase_id", "offset", F.xxhash64("word").alias("term"))


def build_index(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(term, doc_id, position): postings of every corpus word that occurs in the ``wanted`` phrases."""
    tokens = docs.select("doc_id", F.posexplode(words("text")).alias("position", "word"))
    tokens = tokens.select("doc_id", "position", F.xxhash64("word").alias("term"))
    return stored(tokens.join(small(_terms(wanted).select("term").distinct()), "term"), "postings")


def _rarest(index: DataFrame, wanted: DataFrame, terms: int) -> DataFrame:
    """(phrase_id, offset, term, lists): the ``terms`` places of each phrase whose words are rarest in the corpus."""
    counts = index.groupBy("term").count()
    order = Window.partitionBy("phrase_id").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = _terms(wanted).join(counts, "term", "left").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms)
    return ranked.select("phrase_id", "offset", "term", F.max("rank").over(Window.partitionBy("phrase_id")).alias("lists"))


def phrase_matches(docs: DataFrame, index: DataFrame, wanted: DataFrame, terms: int = 2) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its word count and exact phrase matches.

    Returns doc_id, n_words and matches, an array of (start, size, items), start counting words from 0.
    Rows with the same or a null doc_id are each compared with their own text.
    """
    lookup = small(_rarest(index, wanted, terms))
    starts = (index.join(lookup, "term").select("doc_id", "phrase_id", "lists", (F.col("position") - F.col("offset")).alias("start"), "offset")
              .groupBy("doc_id", "phrase_id", "start").agg(F.count_distinct("offset").alias("met"), F.first("lists").alias("lists"))
              .where("met = lists and start >= 0"))
    found = (starts.join(small(wanted), "phrase_id").groupBy(F.col("doc_id").alias("found_in"))
             .agg(F.collect_list(F.struct("start", "size", "phrase", "items")).alias("possible")))
    rows = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
    rows = rows.select("doc_id", words("text").alias("w"), "possible")
    same = F.filter("possible", lambda m: F.array_join(F.slice("w", m["start"] + 1, m["size"]), " ") == m["phrase"])
    exact = F.transform(same, lambda m: F.struct(m["start"].alias("start"), m["size"].alias("size"), m["items"].alias("items")))
    return rows.select("doc_id", F.size("w").cast("long").alias("n_words"), F.when(F.col("possible").isNotNull(), exact).otherwise(
        F.array().cast("array<struct<start:int,size:int,items:array<string>>>")).alias("matches"))


def proximity_matches(index: DataFrame, wanted: DataFrame, reach: int = 20, terms: int = 4) -> DataFrame:
    """(doc_id, phrase_id, position): places where a phrase's rarest terms stand near each other in any order.

    A match is an occurrence of the phrase's rarest term with each of its next rarest distinct terms
    (``terms`` in all) at most ``reach`` words away.  It finds reworded passages that exact phrases miss.
    """
    order = Window.partitionBy("phrase_id").orderBy(F.coalesce("count", F.lit(0)), "term")
    picked = (_terms(wanted).select("phrase_id", "term").distinct().join(index.groupBy("term").count(), "term", "left")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms)
              .withColumn("lists", F.max("rank").over(Window.partitionBy("phrase_id"))))
    near = index.join(small(picked), "term").withColumn("cell", F.floor(F.col("position") / (reach + 1)))
    lead = near.where("rank = 1").select("doc_id", "phrase_id", "lists", F.col("position").alias("at"),
                                         F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"))
    return (lead.join(near.drop("lists"), ["doc_id", "phrase_id", "cell"]).where(F.abs(F.col("at") - F.col("position")) <= reach)
            .groupBy("doc_id", "phrase_id", F.col("at").alias("position")).agg(F.count_distinct("term").alias("met"), F.first("lists").alias("lists"))
            .where("met = lists").select("doc_id", "phrase_id", "position"))


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13, percent: int = 5) -> DataFrame:
    """One row per document: how much of it lies in benchmark passages.

    doc_id, n_words, n_hit (words inside any phrase match), n_items and items (benchmark items met, sorted
    as strings), contaminated (n_hit > 0 and at least ``percent`` of the words hit).  Null or empty texts
    have no words and are clean, as is every document if the benchmark is empty.  Extra columns are ignored.
    """
    wanted = stored(phrases(benchmark, length), "phrases")
    rows = phrase_matches(docs, build_index(docs, wanted), wanted)
    places = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["size"] - 1))))
    rows = rows.select("doc_id", "n_words", F.size(places).cast("long").alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten("matches.items"))).alias("items"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                       ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"))
