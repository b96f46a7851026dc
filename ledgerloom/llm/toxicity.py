"""Toxicity by a subsequence string kernel and a support vector machine.

The kernel compares two words by the letter triples they share in order, gaps
allowed: each skipped character costs a factor.  So an insult stays near itself
when characters are inserted ("id-iot"), and near its inflected forms.  Landmark
words span the kernel's feature space (Nystroem), in which a linear machine is
trained.  A text is as toxic as its most toxic words; labels of whole texts train the
machine through the words that set toxic texts apart, against all words of clean ones.

Once trained, landmarks and weights fold into one table of triple weights, so a word
is scored by summing over its own triples instead of comparing it with landmarks.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import chunks

GAP_COST = 0.6
SPAN = 8
WIDTH = 24
LETTERS = 32
_BORDER = 31
_STEPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a)]
#: Labelled documents that the machine is trained on, at most; taken by a hash of their id.
TRAINING_DOCUMENTS = 4000
LANDMARKS = 256
#: Words of clean texts that each training round adds, those scored most toxic.
HARD_WORDS = 4000
#: Words whose scores a task keeps between chunks, and the text of a chunk; both bound its memory.
KEPT_WORDS = 60_000
TEXT_BYTES = 1 << 18
HIGHEST = 3
PENALTY = 0.2
_SPACED = re.compile(r"(?<!\w)(?:\w[\W_]{1,3}){2,}\w(?!\w)")
_NO_LETTER = re.compile(r"[\W_]+")


def units(text: str) -> set[str]:
    """The distinct words of a text in lower case; letters standing alone in a row also make a word."""
    text = text.lower()
    found = set(text.split())
    found.update(_NO_LETTER.sub("", x) for x in _SPACED.findall(text))
    return found


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of words between borders, and each row's word; long words take several rows."""
    rows, owner = [], []
    room, half = WIDTH - 2, (WIDTH - 2) // 2
    for i, word in enumerate(words):
        word = word.strip(".,;:!?\"'()[]{}<>*#$%&-_/\\|")
        for at in range(0, max(1, len(word) - half), half) if len(word) > room else (0,):
            rows.append("\x01" + word[at : at + room] + "\x01")
            owner.append(i)
    text = np.array(rows, dtype=f"U{WIDTH}").view(np.uint32).reshape(len(rows), WIDTH) if rows else np.zeros((0, WIDTH), np.uint32)
    codes = np.zeros(text.shape, np.int32)
    latin = (text >= 97) & (text <= 122)
    codes[latin] = text[latin] - 96
    # Letters beyond a-z share four codes; digits and signs are gaps.
    other = (text >= 0xAA) & (text != 0xD7) & (text != 0xF7)
    codes[other] = 27 + text[other] % 4
    codes[text == 1] = _BORDER
    return codes, np.array(owner, np.int64)


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps the triples that start at each letter, whether they are whole, and their weight."""
    for a, b in _STEPS:
        x, y, z = codes[:, : WIDTH - a - b], codes[:, a : WIDTH - b], codes[:, a + b :]
        yield (x * LETTERS + y) * LETTERS + z, (x > 0) & (y > 0) & (z > 0), GAP_COST ** (a + b - 2)


def _norms(codes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes))
    for _, whole, weight in _triples(codes):
        total += whole.sum(1) * weight**2
    return np.sqrt(np.maximum(total, 1e-9))


def _features(codes: np.ndarray) -> np.ndarray:
    """The normalised feature vectors of the kernel, one row per word."""
    found = np.zeros((len(codes), LETTERS**3), np.float32)
    row = np.arange(len(codes))[:, None]
    for triple, whole, weight in _triples(codes):
        np.add.at(found, (np.broadcast_to(row, triple.shape)[whole], triple[whole]), weight)
    return found / _norms(codes)[:, None].astype(np.float32)


@dataclass
class Machine:
    """A trained machine: weights of letter triples, and how a text's highest word scores become a probability."""

    weights: np.ndarray
    bias: float
    slopes: np.ndarray
    offset: float
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[str]) -> np.ndarray:
        best = np.full(len(words), -np.inf)
        for start in range(0, len(words), 20_000):
            codes, owner = _letters(words[start : start + 20_000])
            total = np.zeros(len(codes))
            for triple, whole, weight in _triples(codes):
                total += weight * np.where(whole, self.weights[triple], 0).sum(1)
            np.maximum.at(best, owner + start, total / _norms(codes) + self.bias)
        return best

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(highest @ self.slopes + self.offset, -30, 30)))


def _highest(scores: Iterable[float]) -> list[float]:
    """The highest word scores of a text; a word is told from a chance likeness by others beside it."""
    return [min(2.0, max(-2.0, x)) for x in (heapq.nlargest(HIGHEST, scores) + [-2.0] * HIGHEST)[:HIGHEST]]


def _newton(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Linear machine with squared hinge loss; the last column of features is the constant."""
    found = np.zeros(features.shape[1])
    ridge = penalty * np.eye(len(found))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = labels * (features @ found) < 1
        part = features[inside] * weights[inside, None]
        new = np.linalg.solve(ridge + part.T @ features[inside], part.T @ labels[inside])
        if np.allclose(new, found, atol=1e-6):
            break
        found = (new + found) / 2 if _ > 10 else new
    return found


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset that turn scores into probabilities, with Platt's smoothed targets."""
    positive = labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    found, x = np.zeros(values.shape[1] + 1), np.concatenate([values, np.ones((len(values), 1))], 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * found
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(len(found)), slope)
        found -= step / max(1.0, np.abs(step).max())
    return found[:-1], float(found[-1])


def train(texts: Iterable[tuple[str | None, int]], landmarks: int = LANDMARKS, seed: int = 7) -> Machine:
    """Train on texts with labels 1 (toxic) and 0; without both kinds every text scores 0."""
    index: dict[str, int] = {}
    bags, marked = [], []
    for text, label in texts:
        if label is not None:
            bags.append(np.array([index.setdefault(word, len(index)) for word in sorted(units(text or ""))], np.int32))
            marked.append(float(label))
    names, labels = list(index), np.array(marked)
    del index
    toxic, clean = (np.bincount(np.concatenate([np.zeros(0, np.int32), *(x for x, y in zip(bags, marked, strict=True) if y == label)]), minlength=len(names)) for label in (1, 0))
    if not toxic.any() or not clean.any():
        return Machine(np.zeros(LETTERS**3), 0.0, np.zeros(HIGHEST), -30.0)
    # How much better two rates explain a word's texts than one: its log-likelihood ratio.
    t, c = toxic.astype(float), clean.astype(float)
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()

    def fit(k: np.ndarray, n: float, rate: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, 1e-9, 1 - 1e-9)
        return k * np.log(rate) + (n - k) * np.log(1 - rate)

    gain = fit(t, n_toxic, t / n_toxic) + fit(c, n_clean, c / n_clean) - fit(t, n_toxic, (t + c) / len(bags)) - fit(c, n_clean, (t + c) / len(bags))
    gain[t / n_toxic <= 5 * c / n_clean] = 0
    order = np.argsort(-gain, kind="stable")
    telling = order[: int((gain > np.log(len(names)) + 2).sum()) or 20]
    rng = np.random.default_rng(seed)
    others = np.setdiff1d(np.flatnonzero(clean), telling)
    often = others[np.argsort(-clean[others], kind="stable")[: HARD_WORDS // 2]]
    chosen = np.union1d(often, rng.choice(others, min(len(others), HARD_WORDS), replace=False)) if len(others) else others
    marks = telling[: landmarks // 2]
    marks = np.concatenate([marks, rng.choice(chosen, min(len(chosen), landmarks - len(marks)), replace=False)]) if len(chosen) else marks
    marks = [names[i] for i in marks]
    basis = _features(_letters(marks)[0])
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
    whiten = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])

    def mapped(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates of words among the landmarks with a constant, and the word of each row."""
        parts, owners = [np.zeros((0, whiten.shape[1] + 1), np.float32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), 100):
            codes, owner = _letters([names[i] for i in words[start : start + 100]])
            parts.append(np.pad((_features(codes) @ basis.T @ whiten).astype(np.float32), ((0, 0), (0, 1)), constant_values=1))
            owners.append(words[owner + start])
        return np.concatenate(parts), np.concatenate(owners)

    negative = chosen
    for _ in range(3):
        (good, good_word), (bad, bad_word) = mapped(negative), mapped(telling)
        weight = toxic[bad_word] + 1e-9
        y = np.repeat([-1.0, 1.0], [len(good), len(bad)])
        w = np.concatenate([np.sqrt(1.0 + clean[good_word]), weight / weight.sum() * max(1, len(good))])
        found = _newton(np.concatenate([good, bad]), y.astype(np.float32), w.astype(np.float32), PENALTY)
        machine = Machine(basis.T @ (whiten @ found[:-1]), float(found[-1]), np.zeros(HIGHEST), 0.0)
        scores = np.concatenate([machine.word_scores(names[i : i + 20_000]) for i in range(0, len(names), 20_000)])
        negative = np.union1d(negative, others[np.argsort(-scores[others], kind="stable")[:HARD_WORDS]])
    highest = np.array([_highest(scores[words].tolist()) for words in bags])
    machine.slopes, machine.offset = _logistic(highest, labels)
    return machine


_known: dict[str, dict[str, float]] = {}


def score_texts(machine: Machine, texts: list[str | None]) -> np.ndarray:
    """Probability of each whole text to be toxic; scores of words are kept between calls."""
    if machine.name not in _known or len(_known[machine.name]) > KEPT_WORDS:
        _known.clear()
        _known[machine.name] = {}
    known = _known[machine.name]
    bags = [units(text or "") for text in texts]
    new = [word for word in set().union(*bags) if word not in known]
    known.update(zip(new, machine.word_scores(new).tolist(), strict=True))
    return machine.probability(np.array([_highest(map(known.__getitem__, words)) for words in bags]).reshape(-1, HIGHEST))


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = TRAINING_DOCUMENTS) -> Iterator[tuple[str | None, int]]:
    """At most ``limit`` labelled texts for ``train``, chosen by a hash of their id among the usable ones."""
    chosen = labels.select("doc_id", F.col("toxic").alias("label")).where(usable & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id")
    return ((x["text"], x["label"]) for x in rows.toLocalIterator())


def score_documents(docs: DataFrame, machine: Machine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``score`` (0 to 1) of the whole text.

    Null and empty texts hold no toxic word and score lowest.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", TEXT_BYTES):
            scores = score_texts(sent.value, chunk.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"id": chunk.column("id"), "score": pa.array(scores, pa.float64())})
        _known.clear()

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
