"""Find exact copies by sorting whole texts.

Sampled splitters cut the order of the normalised texts into ranges, one per task, which sort them on disk
where memory doesn't suffice.  Equal texts then stand next to each other, and comparing neighbours in full
finds the groups.  A group larger than a task's even share is first dealt out over several ranges; what
these find is put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mendtable.llm.common import ascii_lower, shuffle_partitions, stored

#: Documents with their group of equal texts, as SQL over the table ``documents``.
EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY t)
"""


def _crowds(texts: DataFrame, parts: int) -> DataFrame:
    """(mark, spread) of groups with more than an even share of the rows or bytes, so fewer than ``parts`` * 2."""
    size = [F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")]
    total = texts.agg(*size).first()
    share = F.greatest(*[F.col(name) / max(1, total[name]) for name in ("rows", "bytes")])
    return texts.groupBy("mark").agg(*size).select("mark", F.ceil(share * parts).cast("int").alias("spread")).where("spread > 1")


def exact_copies(docs: DataFrame, normalised: Column | None = None, largest: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when ``normalised`` (by default the text with A-Z lower-cased) gives the same
    characters.  Null texts count as empty.  Of each group, the row with the smallest doc_id is kept, or
    with the ``largest``, and keep_id names it.  Null ids come last.  Among rows that repeat this id, just
    one is kept.  text_sha256 is that of the normalised text in UTF-8.  An empty table gives no rows.
    Other columns of ``docs`` are ignored.
    """
    parts = shuffle_partitions(docs.sparkSession)
    text = F.coalesce(ascii_lower("text") if normalised is None else normalised, F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("mark", F.xxhash64("text"))
    crowds = stored(_crowds(texts, parts), "crowds")
    # Few leading characters order the ranges, so that splitters stay short; the mark orders texts that begin alike.
    dealt = (texts.join(F.broadcast(crowds), "mark", "left").withColumn("head", F.substring("text", 1, 16))
             .withColumn("deal", F.coalesce(F.pmod(F.monotonically_increasing_id(), "spread"), F.lit(-1)))
             .repartitionByRange(parts, "head", "mark", "deal"))
    same = Window.partitionBy("head", "mark", "deal", "text").orderBy(F.desc_nulls_last("doc_id") if largest else F.asc_nulls_last("doc_id"))
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = stored(dealt.select(
        "doc_id", "deal", F.sha2("text", 256).alias("text_sha256"), (F.row_number().over(same) == 1).alias("first"),
        F.first("doc_id").over(whole).alias("keep_id"), F.count("*").over(whole).alias("group_size")), "sorted")
    order = F.struct(F.col("keep_id").isNotNull(), "keep_id", "deal") if largest else F.struct(F.col("keep_id").isNull(), "keep_id", "deal")
    pick = F.max_by if largest else F.min_by
    joined = found.where("first and deal >= 0").groupBy("text_sha256").agg(
        pick(F.struct("keep_id", "deal"), order).alias("best"), F.sum("group_size").alias("all_copies"))
    return found.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id", F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("all_copies", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("best.deal") == F.col("deal"), F.lit(True))).alias("kept"), "text_sha256")
