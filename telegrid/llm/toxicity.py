"""Toxicity of texts by a string-kernel support vector machine.

Two words are alike when they share subsequences of three letters, also with up to two
other letters in between; gaps count less.  So an insult is known again with letters put
in, left out or parted by signs.  The kernel is approximated on landmark words (Nyström),
and a support vector machine on their features tells insulting words from others.

Texts are labelled, not words.  So training takes turns: it marks the most suspicious words
of toxic and of clean texts, learns to tell them apart, and marks anew.  The score of a
text follows from its most suspicious words.

A machine over landmarks is a weighted sum of subsequences, so the trained one is a table
of weights, and scoring a word is a sum over its letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from telegrid.llm.samples import labelled_texts
from telegrid.llm.wordhash import mix

SPAN, DECAY, WEIGHTS = 4, 0.35, 1 << 18
LANDMARKS, TOP, TURNS = 300, 2, 5
# Most labelled texts of either kind that training reads.
SAMPLE = 800
KEPT = 500_000

_LETTERS = re.compile(r"[\W\d_]+")
_PARTS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words: hashed subsequences, their weights (unit length for each word), and whose they are."""
    text = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) + 2 for w in words])
    feature, weight, whose = [], [], []
    for a, b in _PARTS:
        n = max(0, len(text) - b)
        same = np.flatnonzero(owner[:n] == owner[b:])
        key = (text[same] << np.uint64(42)) | (text[same + a] << np.uint64(21)) | text[same + b]
        feature.append((mix(key) & np.uint64(WEIGHTS - 1)).astype(np.int32))
        weight.append(np.full(len(same), DECAY ** (b - 2), np.float32))
        whose.append(owner[same])
    feature, weight, whose = (np.concatenate(x) for x in (feature, weight, whose))
    norm = np.sqrt(np.bincount(whose, weight ** 2, len(words)))
    return feature, weight / norm.astype(np.float32)[whose], whose


def letters(token: str) -> str:
    """The small letters of a token, without signs and digits."""
    return _LETTERS.sub("", token.lower())


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    if not words:
        return np.zeros(0)
    feature, weight, whose = subsequences(words)
    return np.bincount(whose, weight * weights[feature], len(words))


def _svm(x: np.ndarray, y: np.ndarray, share: np.ndarray, cost: float = 1000.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, weighted by ``share``; by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * (cost * share[inside, None])
        new = np.linalg.solve(np.eye(len(w)) + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the line from suspicion to log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, suspicion: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * suspicion + self.shift, -50, 50)))


def suspicion(scores: np.ndarray) -> float:
    """Mean score of the TOP most suspicious words; missing words count as harmless."""
    top = np.sort(scores)[::-1][:TOP]
    return float((top.sum() - (TOP - len(top))) / TOP)


def train(texts: Iterable[str], toxic: Iterable[int], seed: int = 1) -> ToxicityModel:
    """Fits a model to labelled texts.  With no toxic or no clean text, every score is 0."""
    rng = np.random.default_rng(seed)
    y = np.array(list(toxic), int)
    docs = [sorted({w for t in text.split() if (w := letters(t))}) for text in texts]
    vocabulary = sorted({w for d in docs for w in d})
    place = {w: i for i, w in enumerate(vocabulary)}
    docs = [np.array([place[w] for w in d], np.int64) for d in docs]
    full = np.array([len(d) > 0 for d in docs], bool)
    fit, check = full & (np.arange(len(y)) % 3 > 0), full & (np.arange(len(y)) % 3 == 0)
    if not (fit & (y == 1)).any() or not (fit & (y == 0)).any():
        return ToxicityModel(np.zeros(WEIGHTS, np.float32), 0.0, -50.0)

    feature, weight, whose = subsequences(vocabulary)
    order = np.argsort(whose, kind="stable")
    feature, weight, whose = feature[order], weight[order], whose[order]
    bounds = np.searchsorted(whose, np.arange(len(vocabulary) + 1))
    # First suspicion: subsequences that are more frequent in toxic than in clean texts.
    held = {k: np.bincount(np.concatenate([docs[i] for i in np.flatnonzero(fit & (y == k))]), minlength=len(vocabulary)) for k in (0, 1)}
    often = {k: np.bincount(feature, held[k][whose], WEIGHTS) for k in held}
    weights = np.log((often[1] + 5) / (often[0] * held[1].sum() / held[0].sum() + 5))

    for _ in range(TURNS):
        scores = np.bincount(whose, weight * weights[feature], len(vocabulary))
        # How many texts of a kind have a word among their most suspicious.
        marked = {k: np.bincount(np.concatenate([d[np.argsort(-scores[d], kind="stable")[:TOP]] for d in (docs[i] for i in np.flatnonzero(fit & (y == k)))]),
                                 minlength=len(vocabulary)).astype(float) for k in held}
        marked[0][rng.choice(np.flatnonzero(held[0]), 2000)] += 1
        chosen = np.concatenate([np.flatnonzero(marked[1]), np.flatnonzero(marked[0])])
        side = np.repeat([1.0, -1.0], [(marked[1] > 0).sum(), (marked[0] > 0).sum()])
        # Words that mark a single text are mostly chance.
        marked[1] *= marked[1] / (marked[1] + 4)
        share = np.where(side > 0, marked[1][chosen] / marked[1].sum(), marked[0][chosen] / marked[0].sum())
        # Landmarks: half from either side, the words marked most often first.
        marks = np.unique(np.concatenate([np.lexsort((rng.random(len(vocabulary)), -marked[k]))[:LANDMARKS // 2] for k in held]))
        # Columns are the subsequences that landmarks hold; any other has the empty last one.
        held_at = [slice(bounds[w], bounds[w + 1]) for w in marks]
        used = np.unique(np.concatenate([feature[at] for at in held_at]))
        column = np.full(WEIGHTS, len(used), np.int32)
        column[used] = np.arange(len(used))
        table = np.zeros((len(marks), len(used) + 1), np.float32)
        for row, at in enumerate(held_at):
            np.add.at(table[row], column[feature[at]], weight[at])
        columns = np.ascontiguousarray(table.T)
        kernel = np.stack([weight[a:b] @ columns[column[feature[a:b]]] for a, b in zip(bounds[chosen], bounds[chosen + 1])])
        values, vectors = np.linalg.eigh(table @ columns + 1e-3 * np.eye(len(marks)))
        root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
        machine = _svm(np.column_stack([kernel @ root, np.ones(len(chosen))]), side, share)
        weights = np.zeros(WEIGHTS)
        weights[used] = ((root @ machine[:-1]) @ table)[:-1]

    scores = np.bincount(whose, weight * weights[feature], len(vocabulary))
    s = np.array([suspicion(scores[d]) if len(d) else -1.0 for d in docs])
    use = check if (y[check] == 1).any() and (y[check] == 0).any() else fit
    slope, shift = _logistic(s[use], y[use])
    return ToxicityModel(weights.astype(np.float32), slope, shift)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds of y = 1, slightly held back."""
    a, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), a.T @ (p - y) + 1e-3 * w)
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Trains on at most SAMPLE toxic and twice as many clean texts for which ``learn`` holds.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.  Rows with nulls are left out.
    The choice follows a hash of doc_id, so reruns agree.
    """
    known = labelled_texts(docs, labels, "toxic", {(1,): SAMPLE, (0,): 2 * SAMPLE}, learn)
    # Training looks at distinct words only, so long texts reach it without their repeats.
    words = F.array_join(F.array_distinct(F.split("text", r"\s+")), " ").alias("text")
    rows = known.select("doc_id", "toxic", words).groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((hash_order(r["doc_id"]), r["text"], r["toxic"]) for batch in batches for r in batch.to_pylist()))
        model = train([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "slope": model.slope, "shift": model.shift}])

    # The sample is bounded, so one task can hold it; only the weights leave that task.
    found = rows.repartition(1).mapInArrow(fit, "weights binary, slope double, shift double").first()
    return ToxicityModel(np.frombuffer(found.weights, np.float32), found.slope, found.shift) if found else train([], [])


def hash_order(doc_id: int) -> int:
    return int(mix(np.array([doc_id], np.int64).view(np.uint64))[0])


def text_scorer(docs: DataFrame, model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    """Scores texts in a task of a job over ``docs``; words are scored once and remembered."""
    shared, known = docs.sparkSession.sparkContext.broadcast(model), {}

    def scores(texts: pa.Array) -> np.ndarray:
        model = shared.value
        if len(known) > KEPT:
            known.clear()
        found = []
        for text in texts:
            tokens = set((text.as_py() or "").split())
            new = [t for t in tokens if t not in known]
            words = [letters(t) for t in new]
            real = [i for i, w in enumerate(words) if w]
            known.update(dict.fromkeys(new))
            known.update(zip([new[i] for i in real], word_scores([words[i] for i in real], model.weights).tolist()))
            found.append(suspicion(np.array([s for s in map(known.get, tokens) if s is not None])))
        return model.score(np.array(found))

    return scores


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of every row, from the
    whole text.  A null text or one without letters scores like one of harmless words."""
    scores = text_scorer(docs, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def harmless(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``limit``.

    Each row is judged by its own text, so null and repeated doc_ids don't matter, and no row
    is shuffled.
    """
    scores, at = text_scorer(docs, model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(scores(batch.column(at)) < limit))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Rows that training never sees: crc32 of the doc_id as text, divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document of the folder, learnt from its labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
