"""Group spelling variants: find all words one edit apart, and lead each rare word to a much commoner one.

One edit inserts, deletes or replaces a character.  Each word gets two disjoint pivots among the rarest
bigrams that form its gram prefix.  The edit falls behind the first pivot, before the second or between
them, so the word's start, its end or both outlast it, with one pivot or both.  That also fixes where the
pivots stand in the other word.  Of two near words, pivots of the one whose prefix ends first in the order
of rarity belong to the other's prefix.  So a join of the pivots' surroundings with those of all prefix
grams meets every near pair, and an exact edit distance verifies what it brings together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtable.llm.common import ascii_lower, stored


def vocabulary(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, and how often they occur."""
    words = F.split(ascii_lower("text"), "[^a-zÀ-ÿ]+")
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How often each bigram occurs in ``words``: at most the square of the alphabet's size."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    return {r["gram"]: r["count"] for r in words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()}


def pivots(word: str, places: Sequence[int], counts: Mapping[str, int], letters: Mapping[str, int]) -> tuple[int, int]:
    """Of the bigrams at ``places``, the two disjoint ones whose surroundings the fewest words should share.

    The share of words with a certain start or end grows bigram by bigram from that of the one before.
    """
    total, n = sum(letters.values()), len(word)
    starts, ends = [1.0] * (n + 1), [1.0] * (n + 1)
    for i in range(2, n + 1):
        starts[i] = starts[i - 1] * counts[word[i - 2:i]] / (letters[word[i - 2]] if i > 2 else total)
    for i in range(n - 2, -1, -1):
        ends[i] = ends[i + 1] * counts[word[i:i + 2]] / (letters[word[i + 1]] if i < n - 2 else total)
    return min((starts[q] + ends[p + 2] + starts[p + 2] * ends[q], p, q) for p in places for q in places if q >= p + 2)[1:]


def _signed(words: DataFrame, prefix_grams: int) -> DataFrame:
    """Add to (word, n): places of the gram prefix, rank of its last gram, and places ``p`` and ``q`` of the pivots."""
    counts = gram_counts(words)
    rank = {gram: i for i, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}
    letters = Counter()
    for gram, n in counts.items():
        letters.update({gram[0]: n, gram[1]: n})

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
                last = sorted(ranks)[:prefix_grams][-1]
                places = [i for i, r in enumerate(ranks) if r <= last]
                rows.append((word, n, places, last, *pivots(word, places, counts, letters)))
            yield pd.DataFrame(rows, columns=["word", "n", "places", "last", "p", "q"])

    return words.mapInPandas(sign, "word string, n long, places array<int>, last int, p int, q int")


def _key(kind: str, length: Column, *texts: Column) -> Column:
    return F.xxhash64(F.lit(kind), length, *texts)


def _start(length: Column) -> Column:
    return F.substring("word", F.lit(1), length)


def _end(place: Column) -> Column:
    return F.substring("word", place + 1, F.length("word"))


def near_pairs(words: DataFrame, prefix_grams: int = 5) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of words in ``words`` (word, n) that are one edit apart.

    Words must be distinct and have at least 4 characters.  A prefix of 3 grams would do; more of them
    give more choice of pivots for more index rows.
    """
    signed = stored(_signed(words, prefix_grams), "signed")
    size, p, q, places = F.length("word"), F.col("p"), F.col("q"), F.col("places")
    around = F.flatten(F.transform(places, lambda a: F.transform(
        F.filter(places, lambda b: b >= a + 2), lambda b: _key("both", size, _start(a + 2), _end(b)))))
    index = F.concat(F.transform(F.sequence(F.array_min(places) + 2, size), lambda i: _key("start", size, _start(i))),
                     F.transform(F.sequence(F.lit(0), F.array_max(places)), lambda i: _key("end", size, _end(i))), around)
    sizes = F.array(size - 1, size, size + 1)
    probes = F.flatten(F.transform(sizes, lambda s: F.array(
        _key("start", s, _start(q)), _key("end", s, _end(p + 2)), _key("both", s, _start(p + 2), _end(q)))))
    left = signed.select("word", "n", "last", F.explode(probes).alias("key"))
    right = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), F.explode(index).alias("key"))
    met = left.join(right, "key").where((F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
    return met.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("x")).select("x.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where the chain of forms ends.  Each step doubles what is followed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of the corpus: word, form, root, n, n_near, form_n.

    Words are letter runs (see :func:`vocabulary`) of at least ``least_length`` characters, 4 or more, that
    occur ``least_count`` times or more.  A word's form is the most frequent word one edit apart, the first
    in code-point order among equals, if it occurs at least ``ratio`` (2 or more) times as often.  Without one, form
    and form_n are null.  ``root`` follows the forms to the last.  Null texts have no words; an empty table
    gives no rows.  Other columns of ``docs`` are ignored.
    """
    words = stored(vocabulary(docs, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    near = near_pairs(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    common = F.col("best.near_n") >= F.col("n") * ratio
    near = stored(near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("best.near_n")).alias("form_n")), "near")
    return (words.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
