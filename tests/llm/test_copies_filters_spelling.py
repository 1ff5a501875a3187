import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from mendtable.llm import exact_copies, filter_audit, jobs, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _copies(rows, largest):
    """Expected (doc_id, keep_id, group_size, text_sha256) rows and the kept ones."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    found, kept = Counter(), Counter()
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        keep = (max if largest else min)(named) if named else None
        row = (keep, len(ids), hashlib.sha256(text.encode()).hexdigest())
        found.update((i, *row) for i in ids)
        kept[(keep, *row)] += 1
    return found, kept


@pytest.mark.parametrize("largest", [False, True])
def test_exact_copies_match_a_scan(spark, largest):
    # A third of the rows are copies of one text, some without an id or with repeated ones.
    texts = [*["Same Text"] * 200, *["same text"] * 100, None, "", None, "É", "é", "long " * 50_000, "LONG " * 50_000, "long " * 50_000 + "er", *map(str, range(500))]
    rows = [(None if i % 11 == 0 else i % 400, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, deal int, mark string").repartition(5)
    found = [(r.doc_id, r.keep_id, r.group_size, r.text_sha256, r.kept) for r in exact_copies.exact_copies(docs, largest=largest).collect()]
    assert (Counter(r[:4] for r in found), Counter(r[:4] for r in found if r[4])) == _copies(rows, largest)
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_exact_copies_match_duckdb(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_root, scale)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        found = jobs.copy_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
        assert Counter(map(tuple, found)) == Counter(con.execute(exact_copies.EXACT_COPIES_SQL).fetchall())


def test_filter_audit_matches_a_replay_of_every_order(spark):
    rng = random.Random(3)
    rows = [(None if i % 17 == 0 else i // 2 if i % 13 == 0 else i, rng.choice(["", None, "a", "b", "ab", "abc", "c", "bc", f"a{i}", f"c{i}"]), rng.choice(["x", "y"])) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None])) for i in range(0, 300, 3) for _ in range(1 + i % 2)]
    filters = {"A": F.col("text").contains("a"), "B": F.col("text").contains("b"), "C": F.length("text") > 1}
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, mask int").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = filter_audit.audit_filters(docs, marks, F.col("lang"), filters, "E", {"good_lost": F.col("quality") == 1}).collect()

    lowest = {}
    for i, text, _ in rows:
        if i is not None:
            lowest[text or ""] = min(i, lowest.get(text or "", i))
    good = {i for i, quality in labels if quality == 1}

    def fails(row):
        text, first = row[1] or "", lowest.get(row[1] or "")
        return {n for n, x in (("A", "a" in text), ("B", "b" in text), ("C", len(text) > 1), ("E", first is not None and first != row[0])) if x}

    expected, shapley = {}, Counter()
    for part in "xy":
        failed = [(fails(r), r[0] in good) for r in rows if r[2] == part]
        for order in permutations("ABCE"):
            left = failed
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                every = sum(name in r[0] for r in failed)
                expected[part, "".join(order), step] = (len(left), len(removed), every - len(removed), sum(r[0] == {name} for r in failed), sum(r[1] for r in removed))
                shapley[part, name] += len(removed)
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) for r in found} == expected
    assert len(found) == len(expected) and all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit.audit_filters(docs.limit(0), marks, F.col("lang"), filters, "E", {}).count() == 0
    unlabelled = filter_audit.audit_filters(docs, marks.limit(0), F.col("lang"), filters, "E", {"good_lost": F.col("quality") == 1})
    assert unlabelled.agg(F.sum("good_lost")).first()[0] == 0


def _one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and (len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
                       or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


@pytest.mark.parametrize("letters,least,prefix", [("abé", 4, 5), ("abcdefgh", 5, 3)])
def test_near_pairs_match_all_pairs(spark, letters, least, prefix):
    rng = random.Random(1)
    words = {"".join(rng.choices(letters, k=rng.randint(least, 9))) for _ in range(250)}
    for word in sorted(words)[:150]:
        at = rng.randrange(len(word))
        words.add(word[:at] + rng.choice(["", rng.choice(letters), word[at] * 2]) + word[at + 1:])
    words = [w for w in words if len(w) >= least]
    found = [(r.word, r.near) for r in spelling.near_pairs(spark.createDataFrame([(w, 2) for w in words], "word string, n long"), prefix).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if _one_edit_apart(a, b)}


def test_rare_spellings_lead_to_the_commonest(spark):
    # One document has a chain of ever rarer spellings, made up for the test.
    texts = [" ".join(["Separate"] * 900 + ["seperate"] * 90 + ["seperite"] * 9), "garden gardens, gardens;gardené GARDENé\nseparates separates", None, "", "x"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert found == {
        "separate": (None, "separate", 900, 2, None), "seperate": ("separate", "separate", 90, 2, 900),
        "seperite": ("seperate", "separate", 9, 1, 90), "separates": ("separate", "separate", 2, 1, 900),
        "gardens": (None, "gardens", 2, 1, None), "gardené": (None, "gardené", 2, 1, None)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
