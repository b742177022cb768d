"""Toxicity by a linear-chain conditional random field over words.

The field gives each word of a text one of two tags, ordinary or toxic.  Its features are
the word and its beginnings and ending, so it also knows unseen forms of a toxic stem.

Training needs tagged words but the labels mark whole documents.  A word is therefore
tagged toxic where its document is labelled toxic and the word is far more frequent in
toxic than in clean documents.  The field is fitted to windows of tagged words by gradient
ascent on their likelihood, on the driver, over at most ``sample`` labelled documents.

Scoring runs forward-backward over every word of every text.  The marginal probabilities
of the toxic tag add up to a document's expected number and share of toxic words, which a
logistic regression fitted to the same sample turns into a score; runs of words with a
marginal of one half or more are returned as offsets.

Null and empty texts, and texts without a word, get the score of no evidence.  Without
labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.blocks import text_blocks
from mise.llm.rows import without

SAMPLE = 6000
THRESHOLD = 0.3
BUCKETS = 1 << 18
WINDOW = 48
CACHED_WORDS = 500_000

WORD = re.compile(r"\w+")


class Model(NamedTuple):
    weights: np.ndarray      # one per feature bucket, for the toxic tag
    transition: np.ndarray   # log weight of each tag after each tag
    document: np.ndarray     # intercept and weights of the document score


def features(word: str) -> list[int]:
    """Buckets of the word itself, its first three to six letters and its last three."""
    parts = [f"={word}", f"{word[-3:]}$", *(f"^{word[:n]}" for n in range(3, 7) if len(word) >= n)]
    return [0, *(1 + crc32(p.encode()) % (BUCKETS - 1) for p in parts)]


def toxic_words(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Words at least twenty times as frequent in toxic documents as in clean ones."""
    counts = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        counts[label].update(set(WORD.findall(text.lower())))
    share = (toxic == 0).sum() / max(1, (toxic == 1).sum())
    return {w for w, n in counts[1].items() if n >= 3 and n * share >= 20 * (counts[0][w] + 0.5)}


def marginals(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for each word of many sequences laid end to end.

    ``scores`` holds each word's log weight for the toxic tag.  With two tags, forward and
    backward messages reduce to one log ratio each; all sequences advance together, the
    longest first, so the ones still running are always the leading rows.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    (a, b), (c, d) = transition
    forward = scores.astype(float).copy()
    backward = np.zeros(len(scores))
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for t in range(1, longest):
        here = starts[:running[t]] + t
        before = forward[here - 1]
        forward[here] += np.logaddexp(b, d + before) - np.logaddexp(a, c + before)
    for t in range(longest - 1, 0, -1):
        here = starts[:running[t]] + t
        after = backward[here] + scores[here]
        backward[here - 1] = np.logaddexp(c, d + after) - np.logaddexp(a, b + after)
    return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))


def _windows(texts: list[str], toxic: np.ndarray, words: set[str]) -> tuple[list[list[str]], list[list[int]]]:
    """Tagged training windows: those with a toxic word, and every tenth of the others."""
    sequences, tags = [], []
    for text, label in zip(texts, toxic, strict=True):
        found = WORD.findall(text.lower())
        for k in range(0, len(found), WINDOW):
            part = found[k:k + WINDOW]
            tagged = [int(label == 1 and w in words) for w in part]
            if any(tagged) or (k // WINDOW + len(text)) % 10 == 0:
                sequences.append(part)
                tags.append(tagged)
    return sequences, tags


def fit_field(sequences: list[list[str]], tags: list[list[int]], epochs: int = 12,
              rate: float = 0.5, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition weights that maximise the tags' likelihood.

    The gradient is the tags' counts minus the counts that forward-backward expects;
    steps are scaled by each weight's past gradients.
    """
    known = {w: features(w) for s in sequences for w in s}
    index = {w: k for k, w in enumerate(known)}
    rows = np.repeat(np.arange(len(known)), [len(f) for f in known.values()])
    columns = np.concatenate([np.array(f) for f in known.values()])
    weights, transition = np.zeros(BUCKETS), np.zeros((2, 2))
    weights[0] = -2.0
    past, past_t = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(sequences)), max(1, len(sequences) // 2000)):
            ids = np.array([index[w] for k in part for w in sequences[k]])
            y = np.array([t for k in part for t in tags[k]], float)
            lengths = np.array([len(sequences[k]) for k in part])
            emission = np.bincount(rows, weights[columns], len(known))
            scores = emission[ids]
            p = marginals(scores, lengths, transition)
            error = np.bincount(ids, y - p, len(known))
            gradient = np.bincount(columns, error[rows], BUCKETS) / len(part) - decay * weights
            inner = np.ones(len(ids), bool)
            inner[np.cumsum(lengths)[:-1]] = False
            inner[0] = False
            now = np.flatnonzero(inner)
            expected = _expected_steps(p, scores, now, transition)
            seen = np.zeros((2, 2))
            np.add.at(seen, (y[now - 1].astype(int), y[now].astype(int)), 1)
            gradient_t = (seen - expected) / len(part) - 1e-3 * transition
            past += gradient ** 2
            past_t += gradient_t ** 2
            weights += rate * gradient / np.sqrt(past)
            transition += 0.2 * rate * gradient_t / np.sqrt(past_t)
    return weights, transition


def _expected_steps(p: np.ndarray, scores: np.ndarray, now: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Expected number of each step from tag to tag, given both words' marginals.

    The pairwise table has the transition's odds ratio and the two marginals as margins,
    which determine it.
    """
    x, y = p[now - 1], p[now]
    ratio = np.exp(transition[0, 0] + transition[1, 1] - transition[0, 1] - transition[1, 0])
    if abs(ratio - 1) < 1e-9:
        both = x * y
    else:
        s = 1 + (x + y) * (ratio - 1)
        both = (s - np.sqrt(np.maximum(s * s - 4 * ratio * (ratio - 1) * x * y, 0))) / (2 * (ratio - 1))
    return np.array([[(1 - x - y + both).sum(), (y - both).sum()], [(x - both).sum(), both.sum()]])


def evidence(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: log of the expected number of toxic words, and of their share.
    Marginals below 0.25 are noise that long texts would add up."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    total = np.bincount(owner, np.where(p >= 0.25, p, 0), len(lengths))
    return np.stack([np.ones(len(lengths)), np.log1p(total),
                     np.log1p(1000 * total / np.maximum(lengths, 1))], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
    return w


class Tagger:
    """Applies a fitted field to texts; remembers each word's log weight."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, float] = {}

    def _score(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            value = self.known[word] = float(self.model.weights[features(word)].sum())
        return value

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Marginal of every word of every text, and the number of words of each text."""
        score, values, lengths = self._score, [], []
        for text in texts:
            found = WORD.findall(text.lower())
            values.extend(map(score, found))
            lengths.append(len(found))
        sizes = np.array(lengths, np.int64)
        return marginals(np.array(values, float), sizes, self.model.transition), sizes

    def document_scores(self, p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence(p, lengths) @ self.model.document, -30, 30)))


def toxic_spans(text: str, p: np.ndarray) -> list[list[int]]:
    """Start and end (code points) of each run of words with a marginal of 0.5 or more."""
    spans, open_ = [], False
    for match, toxic in zip(_words_in_place(text), p >= 0.5, strict=False):
        if toxic and open_:
            spans[-1][1] = match[1]
        elif toxic:
            spans.append(list(match))
        open_ = toxic
    return spans


def _words_in_place(text: str) -> Iterator[tuple[int, int]]:
    """Offsets in ``text`` of the words of ``text.lower()``; a few letters change their
    number of code points in lower case."""
    lower = text.lower()
    if len(lower) == len(text):
        yield from (m.span() for m in WORD.finditer(lower))
        return
    origin = [k for k, letter in enumerate(text) for _ in letter.lower()] + [len(text)]
    yield from ((origin[m.start()], origin[m.end() - 1] + 1) for m in WORD.finditer(lower))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents, half of each label where there are as
    many, in an order that depends only on the ids; equal texts count once."""
    rows = (docs.where("text is not null").select("doc_id")
            .join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id"))
    chosen = [tuple(r) for label in (0, 1) for r in rows.where(F.col("toxic") == label)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2).collect()]
    picked = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    texts = {r.text: r.toxic for r in docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .orderBy("doc_id").collect()}
    toxic = np.array(list(texts.values()), int)
    if len(set(texts.values())) < 2:
        return Model(np.zeros(BUCKETS), np.zeros((2, 2)), np.array([-30.0, 0, 0]))
    corpus = list(texts)
    weights, transition = fit_field(*_windows(corpus, toxic, toxic_words(corpus, toxic)))
    model = Model(weights, transition, np.zeros(3))
    x = evidence(*Tagger(model).tag(corpus))
    return model._replace(document=fit_logistic(x, toxic))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score, predicted and spans (pairs of offsets) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(shared.value)
        for rows, block in text_blocks(batches):
            texts = block.to_pylist()
            p, lengths = tagger.tag(texts)
            scores = tagger.document_scores(p, lengths)
            ends = np.cumsum(lengths)
            spans = [toxic_spans(t, p[e - n:e]) if (p[e - n:e] >= 0.5).any() else []
                     for t, e, n in zip(texts, ends, lengths, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32)),
                 pa.array(spans, pa.list_(pa.list_(pa.int32())))], names=["doc_id", "score", "predicted", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, predicted int, spans array<array<int>>")


def held_out() -> Column:
    """True for the quarter of the documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents that are not held out."""
    return fit(docs.where(~held_out()), labels)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending offsets of every text of the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score(docs, fit_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model fitted on ``labels`` calls toxic."""
    model = fit_on_labels(docs, labels)
    return without(docs, lambda rows: score(rows, model).where("predicted = 1").select("doc_id"))
