"""Token counts of documents under a unigram vocabulary, from a trie of the words seen.

Every distinct word is inserted into a trie once. A node keeps the forward score of the prefix it
stands for: the log-probability of its likeliest split into vocabulary pieces and the number of
pieces in that split. Words with a common beginning share those nodes, so only their new endings are
scored; the count at a word's last node is its number of tokens. A document's count is the sum over
its words. Nothing is shuffled: each process fills a trie of its own, bounded in size, and the counts
do not depend on what a trie already holds.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from chanscope.sources.tables import read_table

WORD_START = "▁"  # how pieces write the space before a word

# Nodes and words that one process keeps; what comes later is scored without being kept.
KEPT_NODES = 600_000
KEPT_WORDS = 600_000

Forward = tuple[float, int]  # (log-probability, minus the number of tokens): ties go to fewer tokens


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece file.

    The files list pieces by falling frequency without stating it, so piece r of n gets the Zipf
    probability 1 / (r * H(n)). Control pieces and raw bytes are no text and left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(pieces, 1)}


class WordCounts(dict):
    """``counts[word]`` is the number of tokens of a word, found by its path through the trie."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores))
        self.byte_score = min(scores.values()) - 1  # of each UTF-8 byte of a character without a piece
        self.root: dict = {}
        self.nodes = 0

    def forward(self, word: str, end: int, before: list[Forward]) -> Forward:
        """Forward score of ``word[:end]``; ``before[i]`` is that of ``word[:i]``."""
        character = word[end - 1]
        best = None
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is not None:
                found = (before[start][0] + score, before[start][1] - 1)
                if best is None or found > best:
                    best = found
        if character not in self.scores:
            size = len(character.encode("utf-8", "surrogatepass"))
            found = (before[end - 1][0] + size * self.byte_score, before[end - 1][1] - size)
            best = max(best, found) if best else found
        return best

    def __missing__(self, word: str) -> int:
        text = WORD_START + word
        node, path = self.root, [(0.0, 0)]
        for end, character in enumerate(text, 1):
            child = node.get(character)
            if child is None:
                child = {"": self.forward(text, end, path)}
                if self.nodes < KEPT_NODES:
                    node[character] = child
                    self.nodes += 1
            path.append(child[""])
            node = child
        count = -path[-1][1]
        if len(self) < KEPT_WORDS:
            self[word] = count
        return count


@cache
def word_counts(model_path: str) -> WordCounts:
    """One trie per process and vocabulary."""
    return WordCounts(piece_scores(model_path))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Words (runs of non-space characters) and tokens of each whole text: doc_id, n_words, n_tokens.

    One row per row of ``docs``, repeated ones included; null and empty texts have no words and no
    tokens. Other columns are ignored.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = word_counts(model_path).__getitem__
        for batch in batches:
            words = [(text or "").split() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(count, w)) for w in words]})

    return docs.select("doc_id", "text").mapInPandas(counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document of the ``documents`` table."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
