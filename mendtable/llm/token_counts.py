"""Count the tokens that a unigram vocabulary gives for each text.

A text is cut into pre-tokens (a word with the space before it, or one white-space byte), and each is
segmented into the vocabulary pieces with the highest total score.  Distinct pre-tokens go into a trie.  The best
score of a prefix is computed once, at its node, and serves every pre-token that starts with it.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator, Mapping
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRE_TOKEN = re.compile(rb" ?[^\x00-\x20]+|[\x00-\x20]")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file on the driver: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def rank_scores(ranks: Mapping[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law: the piece of rank r has a chance in proportion to 1 / (r + 1)."""
    total = log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -log(r + 1) - total for piece, r in ranks.items()}


class ForwardTrie(dict):
    """Pre-tokens with the number of tokens in their best segmentation, found when first looked up.

    Node n, reached by the bytes of a prefix, has the prefix's best score and number of tokens at place n of two
    arrays.  Single bytes missing from the vocabulary score ``unknown``, so every pre-token can be segmented.
    Of equal scores, the one with the longest last piece counts.  A trie of ``max_nodes`` starts anew.
    """

    def __init__(self, scores: dict[bytes, float], max_nodes: int = 1_000_000, unknown: float = -30.0):
        super().__init__()
        self.max_nodes = max_nodes
        # Every ending of a piece is a key, so that the search for last pieces stops where no longer one can match.
        self.endings = dict.fromkeys((p[i:] for p in scores for i in range(len(p))), float("-inf"))
        self.endings |= {bytes([b]): unknown for b in range(256)} | scores
        self._plant()

    def _plant(self) -> None:
        self.clear()
        #: The next node for a node and a byte, as node * 256 + byte.
        self.children: dict[int, int] = {}
        self.best, self.tokens = array("d", [0.0]), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        if len(self.best) > self.max_nodes:
            self._plant()
        children, ending, node = self.children, self.endings.get, 0
        path = [0]
        for end, byte in enumerate(word, 1):
            step = node * 256 + byte
            node = children.get(step)
            if node is None:
                top, start, last = float("-inf"), end - 1, end - 1
                while start >= 0 and (score := ending(word[start:end])) is not None:
                    score += self.best[path[start]]
                    if score >= top:
                        top, last = score, start
                    start -= 1
                node = children[step] = len(self.best)
                self.best.append(top)
                self.tokens.append(self.tokens[path[last]] + 1)
            path.append(node)
        self[word] = self.tokens[node]
        return self[word]


def count_tokens(docs: DataFrame, scores: Mapping[bytes, float]) -> DataFrame:
    """One row per document: doc_id, n_pretokens, n_tokens.  Null and empty texts have none.

    Each task keeps one trie for all its documents and starts it anew when it is full, so no data moves
    between tasks.  Other columns are ignored; doc_id may repeat or be null.
    """
    held = docs.sparkSession.sparkContext.broadcast(dict(scores))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = ForwardTrie(held.value)
        for batch in batches:
            words = [PRE_TOKEN.findall(t) if t else [] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_pretokens": [len(w) for w in words],
                                "n_tokens": [sum(map(trie.__getitem__, w)) for w in words]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        count, f"doc_id {kind}, n_pretokens long, n_tokens long")
