"""Toxic passages by maximum-scoring segments of word log-odds.

Labelled documents say how much likelier a word, or the stem that it begins with, is in a toxic text
than in a clean one; how common it is in the whole corpus is the prior. Other words cost a little. The stretches of a text with the highest
sums are its toxic passages. How often clean text would hold a passage as good follows an extreme-value
law, and from that expectation comes the probability that the document is toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import lean

#: A-Z become a-z, and ASCII characters other than letters become spaces.
_FOLD = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
#: Bytes of the beginnings of longer words that are counted as stems.
_STEMS = (4, 5, 6, 7)
#: Distinct terms that a task counts before it passes them on, and words whose score it remembers.
_COUNTED, _REMEMBERED = 400_000, 300_000


def words_of(text: bytes | None) -> list[bytes]:
    """The runs of letters in a text, in lower case."""
    return (text or b"").translate(_FOLD).split()


def _stems(word: bytes) -> list[bytes]:
    return [word[:n] + b"*" for n in _STEMS if len(word) > n]


def segments(found: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments (start, end, score) of a text, in linear time.

    `found` holds the places and scores of the telling words; every other word scores -`cost`. No
    segment can be made better by making it longer or shorter, and none overlap.
    """
    kept: list[list] = []  # start, end, sum before it, sum at its end, the last one before it with a smaller sum before
    total, last = 0.0, 0
    for place, score in found:
        total -= cost * (place - last)
        start, before = place, total
        total += score
        last = place + 1
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= total:
                kept.append([start, last, before, total, j])
                break
            start, before = kept[j][0], kept[j][2]
            del kept[j:]
    return [(start, end, high - low) for start, end, low, high, _ in kept]


@dataclass
class ToxicityModel:
    """Log-odds of telling words and stems, the cost of any other word, and what makes passages comparable."""

    log_odds: dict[bytes, float]
    cost: float
    decay: float  # of the number of chance passages by score
    density: float  # of chance passages by word
    intercept: float = 0.0
    slope: float = 0.0

    _known: dict[bytes, float] = field(default_factory=dict)

    def telling(self, words: list[bytes]) -> list[tuple[int, float]]:
        """Places and scores of the telling words; a word scores as its most telling stem, or as itself."""
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        for word in {w for w in words if w not in known}:
            known[word] = max(self.log_odds.get(term, 0.0) for term in (word, *_stems(word)))
        return [(i, odds) for i, odds in enumerate(map(known.__getitem__, words)) if odds]

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        return segments(self.telling(words), self.cost)

    def surprise(self, n_words: int, score: float) -> float:
        """Minus the log of how many passages of this score clean text of this length would hold."""
        return self.decay * score - math.log(self.density * max(n_words, 1))

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * surprise))))


@lean
def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word and stem is: of all, of toxic and of clean ones."""
    counts = Counter(), Counter(), Counter()

    def flush() -> pa.RecordBatch:
        words = list(counts[0])
        columns = [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, names=["word", "n", "n_toxic", "n_clean"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            terms = set(words_of(text.as_py()))
            terms |= {word[:n] + b"*" for word in terms for n in _STEMS if len(word) > n}
            counts[0].update(terms)
            if toxic is not None:
                counts[1 if toxic else 2].update(terms)
            if len(counts[0]) > _COUNTED:
                yield flush()
    yield flush()


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps, with a weak pull to zero."""
    a = np.stack([np.ones_like(x), x], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a.T * (p * (1 - p))) @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), max(0.0, float(w[1]))


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 200_000, least_z: float = 2.0,
          cost: float = 0.1) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic 0 or 1) and the texts of `docs` (doc_id, text).

    At most `most_labels` labels are used, chosen by a hash of the id; texts that repeat exactly count
    once. The prior counts every document. The model keeps all words and stems that point to toxic text by at
    least `least_z` standard errors; they come from the labelled texts, so `most_labels` bounds their number.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    chosen = (labels.filter("doc_id is not null and toxic in (0, 1)")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    # `chosen` has a fixed bound, so it may be broadcast, and so may what is left of it here.
    single = (docs.join(F.broadcast(chosen), "doc_id").groupBy(F.xxhash64("text"))
              .agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*"))
    single = docs.sparkSession.createDataFrame(single.toPandas(), "doc_id long, toxic int")

    counts = (docs.join(F.broadcast(single), "doc_id", "left").select("text", "toxic")
              .mapInArrow(_count_terms, "word binary, n long, n_toxic long, n_clean long")
              .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "n_toxic", "n_clean"))))
    n = docs.count()
    n_toxic, n_clean = (single.filter(F.col("toxic") == t).count() for t in (1, 0))
    if not n_toxic or not n_clean:
        share = (n_toxic + 1) / (n_toxic + n_clean + 20)
        return ToxicityModel({}, cost, 1.0, 1.0, math.log(share / (1 - share)))
    strength = (n_toxic + n_clean) / 2
    prior = F.col("n") / n * strength
    odds = [F.log((F.col(c) + prior) / (total + strength - F.col(c) - prior + 1))
            for c, total in (("n_toxic", n_toxic), ("n_clean", n_clean))]
    error = F.sqrt(1 / (F.col("n_toxic") + prior) + 1 / (F.col("n_clean") + prior))
    telling = (counts.filter("n_toxic > 1")
               .select("word", (odds[0] - odds[1]).alias("odds"), ((odds[0] - odds[1]) / error).alias("z"), "n_clean")
               .filter(F.col("z") >= least_z).orderBy(F.desc("z"), "word").collect())
    model = ToxicityModel({bytes(r.word): r.odds for r in telling}, cost, 1.0, 1.0)

    @lean
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                words = words_of(text.as_py())
                scores = [s for _, _, s in model.passages(words)]
                rows.append((len(words), len(scores), max(scores, default=0.0), len(model.telling(words))))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64())))],
                names=["toxic", "words", "passages", "best", "telling"])

    seen = (docs.join(F.broadcast(single), "doc_id").select("text", "toxic")
            .mapInArrow(best, "toxic int, words long, passages long, best double, telling long").toPandas())
    clean = seen[seen.toxic == 0]
    total = clean.words.sum() + 1
    model.density = (clean.passages.sum() + 1) / total
    # The decay is where chance scores balance: the mean of exp(decay * score) over clean words is 1.
    weights = np.array([r.n_clean + 0.5 / max(1, len(telling)) for r in telling])
    rates = weights / max(weights.sum(), 1) * (clean.telling.sum() + 0.5) / total
    scores = np.array([r.odds for r in telling])
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        balance = (rates * np.exp(middle * scores)).sum() + (1 - rates.sum()) * math.exp(-middle * cost)
        low, high = (middle, high) if balance < 1 else (low, middle)
    model.decay = low
    x = np.array([model.surprise(w, s) for w, s in zip(seen.words, seen.best)])
    model.intercept, model.slope = _fit_logistic(x, seen.toxic.to_numpy(float))
    return model


def score(docs: DataFrame, model: ToxicityModel, least_surprise: float = 3.0) -> DataFrame:
    """Score whole texts of `docs` (doc_id, text).

    Returns doc_id, score (the probability that the document is toxic, 0 to 1) and passages: the word
    ranges `start` to `end` that clean text of this length would hold by chance less than
    exp(-`least_surprise`) times. Null and empty texts score as texts without telling words. There
    is a row for every row of `docs`, repeated ones and those without doc_id included; other columns
    are ignored.
    """
    @lean
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                passages = model.passages(words)
                best = max((s for _, _, s in passages), default=0.0)
                scores.append(model.probability(model.surprise(len(words), best)))
                found.append([{"start": a, "end": b, "score": s} for a, b, s in passages
                              if model.surprise(len(words), s) >= least_surprise])
            passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, pa.list_(passage))],
                                             names=["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        find, "doc_id long, score double, passages array<struct<start:long,end:long,score:double>>")
