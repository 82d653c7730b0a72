"""Token counts of whole documents under a unigram vocabulary.

The best split of a word into vocabulary pieces is found character by
character: the forward score of a prefix is the best forward score of a
shorter prefix plus the score of the piece between them. Distinct words lie
in a trie, so words with a common prefix share its scores, and each node
stores how many tokens its prefix takes.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate
from textloom.session import table

VOCABULARY = "piece_bpe_32k.model"
# A word with the space before it, or any other white-space character.
WORDS = re.compile(r" ?[^\s]+|\s")
# Nodes after which a task starts a new trie.
MAX_NODES = 1_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece in a SentencePiece vocabulary file.

    A vocabulary ordered by merges stores ranks. As frequent pieces are
    merged first, rank ``r`` counts as a Zipf weight, ``1 / (r + 1)``.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if sorted(scores.values(), reverse=True) == [-float(r) for r in range(len(scores))]:
        total = math.log(sum(1 / (r + 1) for r in range(len(scores))))
        return {p: -math.log(1 - s) - total for p, s in scores.items()}
    return scores


class TokenTrie:
    """Remembers the best token count of every prefix of every word added."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # A character without a piece is written as its UTF-8 bytes, each rarer than any piece.
        self.byte = min(scores.values(), default=0.0) - 1.0
        self.clear()

    def clear(self) -> None:
        self.child: dict[tuple[int, str], int] = {}
        self.forward, self.tokens = [0.0], [0]
        self.terminal: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Tokens of the best split of ``word``."""
        if word in self.terminal:
            return self.terminal[word]
        node, path = 0, [0]
        for end, c in enumerate(word, 1):
            below = self.child.get((node, c))
            if below is None:
                n_bytes = len(c.encode())
                best, tokens = self.forward[node] + n_bytes * self.byte, self.tokens[node] + n_bytes
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(word[start:end])
                    if score is not None and (total := self.forward[path[start]] + score) > best:
                        best, tokens = total, self.tokens[path[start]] + 1
                below = self.child[node, c] = len(self.forward)
                self.forward.append(best)
                self.tokens.append(tokens)
            node = below
            path.append(node)
        self.terminal[word] = self.tokens[node]
        return self.tokens[node]


def count_tokens(docs: DataFrame, scores: Mapping[str, float], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``docs``, or those in ``keep``), ``n_tokens`` and ``n_pretokens`` of every document.

    Null and empty texts have none. Texts are counted alone, so repeated
    rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(scores))
    task: list[TokenTrie] = []

    def run(rows: pa.StructArray) -> list[pa.Array]:
        if not task:
            task.append(TokenTrie(shared.value))
        trie, tokens, words = task[0], [], []
        for value in rows.field(text).to_pylist():
            found = WORDS.findall((value or "").replace("▁", " "))
            if len(trie.forward) > MAX_NODES:
                trie.clear()
            for w in set(found).difference(trie.terminal):
                # The vocabulary writes a space as a lower one eighth block.
                trie.terminal[w] = trie.count(w.replace(" ", "▁"))
            tokens.append(sum(map(trie.terminal.__getitem__, found)))
            words.append(len(found))
        return [pa.array(tokens, pa.int64()), pa.array(words, pa.int64())]

    return annotate(docs, run, T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_pretokens", T.LongType())]), keep)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; ``vocabulary`` defaults to a file in the folder that TOKENIZER_DIR names."""
    scores = piece_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    counted = count_tokens(table(spark, data_dir, "documents"), scores, keep=["doc_id"])
    return counted.select(F.col("row.doc_id"), "n_tokens", "n_pretokens")
