"""Toxicity scores by compression distance.

Two Zstandard dictionaries are trained on labelled documents: one from the
segments that mark toxic text, one from ordinary text. Both share the most
common ordinary words. A window that compresses better with the toxic
dictionary looks toxic. Windows are single words, as one insult in a long
window drowns in the noise of the bytes around it.

Half of the training sample makes the dictionaries. The other half, which
they haven't seen, calibrates how many windows beyond which gains make a
document toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textloom.llm.batches import annotate, utf8
from textloom.session import materialize, table

# Bounds of the training sample: documents of each class, and bytes of one text.
FIT_DOCS = 1500
FIT_BYTES = 100_000
SEGMENT_BYTES = (5, 6, 7, 8)
MIN_SEGMENT_DOCS = 8
MIN_EVIDENCE = 30.0
SHARED_WORDS = 50
DICTIONARY_BYTES = 2000
LEVEL = 6
# Bytes saved, and their share of the window's own bytes, beyond which windows are counted.
SAVED = (2, 3, 4)
SAVED_SHARES = (0.3, 0.5)
# Text known to both dictionaries that follows each window, as very short input isn't compressed at all.
TAIL = b"0123456789abcdefghijklmn"
MARKS = b".,;:!?\"()[]%#$&*|"
MAX_REMEMBERED = 400_000
# Largest logit; its probability rounds to neither 0 nor 1.
CERTAIN = 30.0


def windows(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(None, MARKS).split()


def evidence(k: int, n: int, m: int, other: int) -> float:
    """Signed likelihood ratio of a segment in ``k`` of ``n`` toxic and ``m`` of ``other`` ordinary documents."""
    p = (k + m) / (n + other)
    total = sum(x * math.log(x / e) for x, e in ((k, n * p), (n - k, n * (1 - p)), (m, other * p), (other - m, other * (1 - p))) if x)
    return 2 * total if k * other > m * n else -2 * total


def _segments(texts: Sequence[bytes], only: Container[bytes] | None = None) -> Counter:
    """In how many texts each short segment of a word occurs, or each of those in ``only``."""
    known: dict[bytes, list[bytes]] = {}
    found: Counter = Counter()
    for text in texts:
        own: set[bytes] = set()
        for word in set(windows(text)):
            if word not in known:
                w = b" %b " % word
                parts = (w[i : i + n] for n in SEGMENT_BYTES for i in range(len(w) - n + 1))
                known[word] = [p for p in parts if only is None or p in only]
            own.update(known[word])
        found.update(own)
    return found


def train_dictionaries(toxic: Sequence[bytes], ordinary: Sequence[bytes]) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary, equally long."""
    a = {s: k for s, k in _segments(toxic).items() if k >= MIN_SEGMENT_DOCS}
    b = _segments(ordinary, a)
    scored = {s: evidence(k, len(toxic), b[s], len(ordinary)) for s, k in a.items()}
    chosen: list[bytes] = []
    for s in sorted((s for s, v in scored.items() if v >= MIN_EVIDENCE), key=lambda s: (-scored[s], s)):
        if not any(s in c or c in s or s[1:] in c or s[:-1] in c for c in chosen):
            chosen.append(s)
        if sum(map(len, chosen)) > DICTIONARY_BYTES:
            break
    marked = b"".join(chosen)
    counts = Counter(w for t in ordinary for w in set(windows(t)))
    words = sorted(counts, key=lambda w: (-counts[w], w))[: SHARED_WORDS + DICTIONARY_BYTES]
    shared = b" %b " % b" ".join(words[:SHARED_WORDS])
    plain = b" %b" % b" ".join(words[SHARED_WORDS:])
    return shared + marked + TAIL, shared + plain[: len(marked)] + TAIL


def _compressor(content: bytes):
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, level=LEVEL, write_content_size=False, write_dict_id=False).compress


class Distances:
    """Counts a text's windows by how much better the toxic dictionary compresses them."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.least = len(self.ordinary(b"  " + TAIL))
        self.known: dict[bytes, int] = {}

    def passed(self, window: bytes) -> int:
        """A bit for each threshold that the window reaches."""
        framed = b" %b %b" % (window, TAIL)
        ordinary = len(self.ordinary(framed))
        saved = ordinary - len(self.toxic(framed))
        share = saved / max(ordinary - self.least, 4)
        tests = [saved >= s for s in SAVED] + [share >= s for s in SAVED_SHARES]
        return sum(1 << i for i, reached in enumerate(tests) if reached)

    def features(self, text: bytes | None) -> np.ndarray:
        words = windows(text)
        known = self.known
        if len(known) > MAX_REMEMBERED:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.passed(w)
        n = len(SAVED) + len(SAVED_SHARES)
        codes = np.bincount(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), minlength=1 << n)
        counts = np.array([codes[np.arange(1 << n) >> i & 1 == 1].sum() for i in range(n)], float)
        return np.concatenate([np.log1p(counts), np.sqrt(counts / max(1, len(words))), [1.0]])


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of their window counts: a few kilobytes."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def calibrate(features: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic weights by Newton steps with a ridge penalty, which leaves the intercept free."""
    weights = np.zeros(features.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -CERTAIN, CERTAIN)))
        gradient = features.T @ (toxic - p) - ridge * weights
        weights = weights + np.linalg.solve((features.T * (p * (1 - p))) @ features + np.diag(ridge), gradient)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, on: str = "doc_id", text: str = "text", label: str = "toxic",
                 fit_docs: int = FIT_DOCS) -> ToxicityModel:
    """Fit a model on at most ``fit_docs`` different texts of each class, chosen by their hash.

    ``labels`` gives the label of documents by the column ``on``. Only
    hashes of texts are joined and sorted; then the chosen texts are
    fetched. Rows without a text or a label, and texts above ``FIT_BYTES``,
    are not trained on. The share of toxic rows among all labelled ones sets
    the intercept. If a class has no rows, nothing tells the classes apart:
    every text then scores (nearly) 1 if all labelled rows are toxic, else 0.
    """
    content = F.col(text).cast("binary")
    digest = F.xxhash64(content).alias("digest")
    hashed = docs.filter(F.col(text).isNotNull()).select(F.col(on).alias("id"), digest, F.octet_length(content).alias("bytes"))
    known = labels.select(F.col(on).alias("id"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    rows = materialize(hashed.join(known, "id").drop("id"), "toxicity_labels")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        features = len(SAVED) + len(SAVED_SHARES)
        return ToxicityModel(*train_dictionaries([], []), (*[0.0] * (2 * features), CERTAIN if 1 in counts else -CERTAIN))
    sample = rows.filter(F.col("bytes") <= FIT_BYTES)
    chosen = [[r.digest for r in sample.filter(F.col("label") == kind).select("digest").distinct().orderBy("digest").limit(fit_docs).collect()]
              for kind in (0, 1)]
    wanted = docs.sparkSession.createDataFrame([(d,) for d in sorted({*chosen[0], *chosen[1]})], "digest long")
    found = docs.select(digest, content.alias("content")).join(F.broadcast(wanted), "digest")
    texts = {r.digest: bytes(r.content) for r in found.groupBy("digest").agg(F.first("content").alias("content")).collect()}
    halves = [[[texts[d] for d in chosen[kind][half::2]] for kind in (0, 1)] for half in (0, 1)]
    toxic, ordinary = train_dictionaries(halves[0][1], halves[0][0])
    distances = Distances(toxic, ordinary)
    features = np.array([distances.features(t) for kind in (0, 1) for t in halves[1][kind]] or [distances.features(b"")])
    labels = np.repeat([0.0, 1.0], [len(halves[1][0]), len(halves[1][1])]) if any(halves[1]) else np.zeros(1)
    weights = calibrate(features, labels)
    # The classes were sampled alike; the true odds move the intercept.
    weights[-1] += math.log(counts[1] / counts[0]) - math.log(max(1, len(halves[1][1])) / max(1, len(halves[1][0])))
    return ToxicityModel(toxic, ordinary, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``docs``, or those in ``keep``) and ``score``, the probability that a text is toxic.

    Null and empty texts have no window and get the score of a text
    without any toxic sign. Equal texts get equal scores.
    """
    weights = np.array(model.weights)

    task: list[Distances] = []  # made once in each task, so that it remembers windows between batches

    def run(rows: pa.StructArray) -> list[pa.Array]:
        if not task:
            task.append(Distances(model.toxic, model.ordinary))
        logits = np.array([task[0].features(t) @ weights for t in utf8(rows, text)], float)
        return [pa.array(1 / (1 + np.exp(-np.clip(logits, -CERTAIN, CERTAIN))))]

    return annotate(docs, run, T.StructType([T.StructField("score", T.DoubleType())]), keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels were not used.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "row.doc_id",
        F.coalesce(F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
