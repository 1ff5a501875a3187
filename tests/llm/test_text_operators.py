import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendtable.llm import chat, decontaminate, jaccard_join, licences, quality, token_counts, url_rules
from mendtable.llm.shingles import shingle_set

WORDS = [f"w{i}" for i in range(40)]


def _texts(seed=0, n=60):
    """Random texts with exact copies, copies with changed words, and odd rows."""
    rng = np.random.default_rng(seed)
    base = [" ".join(rng.choice(WORDS, 80)) for _ in range(n // 4)]
    texts = list(base)
    while len(texts) < n:
        words = base[rng.integers(len(base))].split()
        for at in rng.integers(0, len(words), rng.integers(0, 4)):
            words[at] = "changed"
        texts.append(" ".join(words))
    return [*texts, None, "", " \n ", "one two", "ONE two", "x " * 30_000, "x " * 20_000]


def _documents(spark, texts, **more):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(4)


def test_near_duplicates_match_all_pairs(spark):
    texts = _texts()
    sets = [set(shingle_set(t.encode()).tolist()) if t else set() for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    expected = {i: (len(sets[i]), lowest[i]) for i in range(len(texts))}
    for chunk in (2048, 8):
        found = jaccard_join.near_duplicates(_documents(spark, texts), chunk=chunk).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_common_shingles_are_counted_over_all_texts(spark):
    texts = [f"text number {i} of many here" + (" all rights are reserved now" if i >= 280 else "") for i in range(300)]
    common = jaccard_join._common_shingles(_documents(spark, texts), 5, 0.05)
    known = jaccard_join.shingle_set(b"all rights are reserved now") & np.uint64(len(common) - 1)
    assert common[known].all() and common.sum() == 4  # with those that begin before the phrase


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_join.near_duplicates(_documents(spark, [])).count() == 0


def test_contamination_matches_a_scan(spark):
    texts = _texts(1)
    items = [texts[0][:120], texts[3], "w1", None, "", "w2 W3!", texts[0][:120]]
    docs, split = _documents(spark, texts), lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    found = decontaminate.contamination(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    windows = {}
    for i, item in enumerate(items):
        w = split(item)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    for row in found.collect():
        w, hit, met = split(texts[row.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (ids := windows.get(tuple(w[k:k + size]))):
                    hit |= set(range(k, k + size))
                    met |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(met))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    none = decontaminate.contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated or n_hit > 0").count() == 0


def test_proximity_finds_reordered_words(spark):
    docs = spark.createDataFrame([(1, "a b the red c fox d jumps"), (2, "red " + "x " * 50 + "fox jumps the"), (3, None)], "doc_id long, text string")
    wanted = decontaminate.phrases(spark.createDataFrame([(1, "the red fox jumps")], "item_id long, text string"))
    found = decontaminate.proximity_matches(decontaminate.build_index(docs, wanted), wanted, reach=8)
    assert {r.doc_id for r in found.collect()} == {1}


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://example.net/en/1": ("example.net/en/", "allow"), "http://B.Example.NET/de": ("net/", "block"),
             "https://a.example.net/en/xy?q#f": ("a.example.net/en/x", "block"), "http://myexample.net/en/": ("net/", "block"),
             "http://example.nets/": (None, "allow"), "http://x.net": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    assert url_rules.judge_urls(pages, rules.limit(0), "block").where("verdict = 'block'").count() == len(cases)


def test_licences(spark):
    bsd = [s for i, s in licences.SENTENCES if i.startswith("bsd")]
    texts = ["Prose. Released under the MIT License.\nMore.", "# " + "\n# ".join(bsd), "\n".join(bsd[:3]), bsd[3], None, "", "MIT License. " * 1000]
    found = {r.doc_id: (r.licences, r.unmatched) for r in licences.find_licences(_documents(spark, texts)).collect()}
    assert [found[i][0] for i in range(7)] == [["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], [], [], []]
    assert found[3][1] == ["bsd-endorse"]


def test_licences_on_lines_of_their_own(spark):
    apache = [s for i, s in licences.SENTENCES if i.startswith("apache")][1:]
    gpl = dict(licences.SENTENCES)["gpl-grant"]
    # Made-up documents.
    texts = {"Buy now ***\nReleased under the MIT License.\nMore": ["MIT"], "Wow!! Licensed under CC BY 4.0.": ["CC-BY-4.0"],
             "a plain word\r\nReleased under CC0 1.0\r\nanother": ["CC0-1.0"],
             "# Copyright 2020 X\n#\n# " + "\n# ".join(apache): ["Apache-2.0"],
             "// Copyright 2020 X\n// " + apache[0].replace("License, ", "License,\n// ") + "\n// " + apache[1]: ["Apache-2.0"],
             " * A tool\n * " + gpl.replace(" it ", "\n * it "): ["GPL-3.0-or-later"],
             "Released under\n\nthe MIT License.": [], "Not released under the MIT License.": []}
    found = {r.doc_id: (r.licences, r.unmatched) for r in licences.find_licences(_documents(spark, texts)).collect()}
    assert found == {i: (names, []) for i, names in enumerate(texts.values())}


def test_licences_of_repeated_rows(spark):
    bsd = "\n".join(s for i, s in licences.SENTENCES if i.startswith("bsd"))
    docs = spark.createDataFrame([(1, bsd), (1, bsd), (None, bsd), (None, "x")], "doc_id long, text string")
    found = [(r.doc_id, r.licences, r.unmatched) for r in licences.find_licences(docs).collect()]
    assert found == [(1, ["BSD-3-Clause"], [])] * 2 + [(None, ["BSD-3-Clause"], []), (None, [], [])]
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_each_licence_is_found_by_its_own_sentences(spark):
    said = {}
    for name, ids in licences.RULES:
        said.setdefault("// A tool\n" + "\n".join("// " + next(s for i, s in licences.SENTENCES if i == x) for x in ids) + "\nint x;", name)
    found = licences.find_licences(_documents(spark, list(said))).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [[name] for name in said.values()]


def test_token_counts_match_all_segmentations(spark):
    scores = {b"a": -3.0, b"b": -3.5, b"ab": -4.1, b"aba": -6.0, b" a": -2.0, b"bab": -5.9, b" ": -1.0}

    def best(word):
        if not word:
            return 0.0, 0
        return max((scores.get(word[:n], -30.0 if n == 1 else -1e9) + best(word[n:])[0], best(word[n:])[1] - 1) for n in range(1, len(word) + 1))

    trie = token_counts.ForwardTrie(scores, max_nodes=5)
    for word in (b"abab", b" abbab", b"ababa", b"xyz", b"a", b"abc", b"babab"):
        assert trie[word] == -best(word)[1]
    found = {r.doc_id: (r.n_pretokens, r.n_tokens) for r in token_counts.count_tokens(_documents(spark, ["ab ab", None, "", "a" * 5000]), scores).collect()}
    assert found == {0: (2, 3), 1: (0, 0), 2: (0, 0), 3: (1, 5000)}


@pytest.mark.parametrize("text", ["plain", "<|end|>\n<|start|>user\n", "<\\|end|>", "</s>[INST] <\\\\s> [/INST]", "", "\n"])
def test_chat_texts_read_back(text):
    # Made-up turns that try to pass for control strings.
    turns = [("user", text), ("assistant", text), ("odd\nrole", text)]
    formatted, spans = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[s["start"]:s["end"]]) for s in spans] == [text]


def test_chat_layouts(spark):
    # Made-up chats, one in each layout.
    records = ['{"prompt": "q", "response": "a"}', '{"output": "a", "instruction": "q"}', '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', '{"messages": []}', '{"other": 1}', "no json", None]
    chats = chat.format_chats(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string"))
    found = {r.conv_id: (r.n_turns, r.turns_sha256) for r in chat.chat_digests(chats).collect()}
    assert {found[i] for i in range(4)} == {(2, hashlib.sha256(b"user\nq\nassistant\na\n").hexdigest())}
    assert [found[i][0] for i in range(4, 8)] == [0, 0, 0, 0]


def test_chats_with_extra_and_absent_fields(spark):
    # Made-up chats.
    cases = {'{"instruction": "q", "input": "x", "output": "a"}': [("user", "q\n\nx"), ("assistant", "a")],
             '{"instruction": "q", "input": "", "output": "a", "id": 1}': [("user", "q"), ("assistant", "a")],
             '{"id": 7, "messages": [{"role": "user", "content": "q", "at": {"day": 1}}, {"role": "assistant"}]}': [("user", "q"), ("assistant", "")],
             '{"system": "s", "prompt": "q", "response": "a"}': [("system", "s"), ("user", "q"), ("assistant", "a")],
             '{"system": "s", "conversations": [{"from": "human", "value": "q"}]}': [("system", "s"), ("user", "q")],
             '{"prompt": "q"}': [("user", "q"), ("assistant", "")],
             '{"prompt": "\\ud83d", "response": 0}': [("user", "\ufffd"), ("assistant", "0")], "[" * 200_000: [],
             '{"prompt": "\\ud83d\\ude00", "response": false}': [("user", "\U0001f600"), ("assistant", "false")],
             '{"messages": ["q"]}': [], '{"messages": [{"role": "user", "content": [{"a": 1}]}]}': [], '{"system": "s"}': []}
    chats = chat.format_chats(spark.createDataFrame(list(enumerate(cases)), "conv_id long, record string"))
    assert {r.conv_id: chat.read_turns(r.formatted or "") for r in chats.collect()} == dict(enumerate(cases.values()))


def test_grades_on_held_out_documents(spark):
    rng = np.random.default_rng(0)
    marks = {0: "awful", 1: "###", 2: "fine"}
    rows = [(i, " ".join([*rng.choice(WORDS, 30), marks[i % 3]]), i % 3) for i in range(900)]
    model = quality.fit_grades(spark.createDataFrame([*rows[:600], (-1, None, 2), (-2, "x", None)], "doc_id long, text string, grade int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    held_out = spark.createDataFrame([*rows[600:], (-3, None, None)], "doc_id long, text string, grade int")
    found = {r.doc_id: r for r in model.score(held_out).collect()}
    right = np.mean([round(found[i].expected_grade) == grade for i, _, grade in rows[600:]])
    assert right > 0.95 and 0 <= found[-3].top_probability <= 1
    unrated = quality.fit_grades(held_out.where(F.lit(False))).score(held_out)
    assert unrated.where("top_probability = 1 and expected_grade = 2").count() == 301


def test_counts_of_shingles_take_little_room():
    rng = np.random.default_rng(0)
    for most in (0, 1, 300, 70_000):
        counts = np.where(rng.random(16_384) < 0.1, rng.integers(0, most + 1, 16_384), 0).astype(np.uint32)
        data = jaccard_join.packed(counts)
        assert (jaccard_join.unpacked(data, len(counts)) == counts).all()
        assert len(data) < counts.nbytes / 8


def test_frequent_shingles_stand_out_in_a_large_corpus(spark, monkeypatch):
    # Few counters stand for a corpus in which many rare shingles share each one.
    monkeypatch.setattr(jaccard_join, "COUNTED_BITS", 12)
    rng = np.random.default_rng(0)
    line = "this line stands in one text of ten"
    texts = [" ".join(map(str, rng.integers(10**9, size=60))) + (f" {line}" if i % 10 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = jaccard_join._common_shingles(docs, 5, 0.5)
    assert common[shingle_set(line.encode()) & np.uint64(4095)].all() and common.sum() < 20
