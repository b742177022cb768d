"""Language of a text by a small recurrent network over its bytes.

Two gated recurrent units read a stretch of UTF-8 bytes, one forwards and one backwards;
their states together give each byte a probability for every language.  A text's
probabilities are the mean over all its bytes.  Texts are read whole, as stretches of 96
bytes that each start from a fresh state, so thousands of stretches advance together.

The network is trained here, in NumPy, by backpropagation through time on windows of at most
``sample`` texts per language.

Null and empty texts, and texts without a letter, get ``und`` with a score of 0.  Languages
are the values of ``lang`` in the training rows; without any, every text gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.llm.blocks import text_blocks, utf8

SAMPLE = 400
UNITS, STRETCH, TOGETHER = 8, 96, 2048
STEPS, BATCH, WINDOW, RATE = 500, 128, 48, 0.02
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


class Network(NamedTuple):
    """Weights of both directions (first axis) and of the output layer."""

    byte: np.ndarray     # (2, 256, 3 * UNITS) what each byte adds to the gates and the candidate
    state: np.ndarray    # (2, UNITS, 3 * UNITS) what the state before adds
    output: np.ndarray   # (2, UNITS, languages)
    bias: np.ndarray     # (languages,)


def _step(net: Network, letters: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of both directions: new states and what backpropagation needs.

    Update and reset gates use sigmoid(x) = (1 + tanh(x / 2)) / 2, so one tanh serves both.
    """
    given = np.stack([net.byte[0].take(letters[0], axis=0), net.byte[1].take(letters[1], axis=0)])
    recurrent = before @ net.state
    gates = np.tanh((given[..., :2 * UNITS] + recurrent[..., :2 * UNITS]) * np.float32(0.5))
    gates += 1
    gates *= np.float32(0.5)
    update, reset, inner = gates[..., :UNITS], gates[..., UNITS:], recurrent[..., 2 * UNITS:]
    candidate = np.tanh(given[..., 2 * UNITS:] + reset * inner)
    return candidate + update * (before - candidate), update, reset, inner, candidate


def _both_ways(windows: np.ndarray) -> np.ndarray:
    """(steps, 2, windows): the bytes in reading order, and from the end."""
    return np.stack([windows.T, windows.T[::-1]], axis=1)


def _probabilities(net: Network, states: np.ndarray) -> np.ndarray:
    """(steps, windows, languages) from the states (steps, 2, windows, UNITS)."""
    scores = states[:, 0] @ net.output[0] + states[::-1, 1] @ net.output[1] + net.bias
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def gradients(net: Network, windows: np.ndarray, labels: np.ndarray) -> tuple[float, Network]:
    """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
    letters = _both_ways(windows)
    count, n = len(letters), len(windows)
    states, saved = np.zeros((count + 1, 2, n, UNITS), np.float32), []
    for t in range(count):
        states[t + 1], *rest = _step(net, letters[t], states[t])
        saved.append(rest)
    p = _probabilities(net, states[1:])
    loss = -np.log(np.maximum(p[:, np.arange(n), labels], 1e-12)).mean()
    p[:, np.arange(n), labels] -= 1
    p /= count * n
    both = np.stack([p, p[::-1]], axis=1)
    out = Network(*(np.zeros_like(w) for w in net))
    out.output[:] = np.einsum("tdnu,tdnl->dul", states[1:], both)
    out.bias[:] = p.sum(axis=(0, 1))
    later = np.zeros((2, n, UNITS), np.float32)
    for t in range(count - 1, -1, -1):
        update, reset, inner, candidate = saved[t]
        new = later + both[t] @ net.output.transpose(0, 2, 1)
        d_candidate = new * (1 - update) * (1 - candidate ** 2)
        d_update = new * (states[t] - candidate) * update * (1 - update)
        d_reset = d_candidate * inner * reset * (1 - reset)
        given = np.concatenate([d_update, d_reset, d_candidate], axis=-1)
        recurrent = np.concatenate([d_update, d_reset, d_candidate * reset], axis=-1)
        for d in (0, 1):
            np.add.at(out.byte[d], letters[t, d], given[d])
        out.state[:] += states[t].transpose(0, 2, 1) @ recurrent
        later = new * update + recurrent @ net.state.transpose(0, 2, 1)
    return float(loss), out


def train(texts: list[bytes], labels: np.ndarray, languages: int, steps: int = STEPS) -> Network:
    """Fit a network to random windows of the texts, each language as often as the others."""
    rng = np.random.default_rng(11)
    shapes = ((2, 256, 3 * UNITS), (2, UNITS, 3 * UNITS), (2, UNITS, languages), (languages,))
    net = Network(*((rng.normal(size=s) * 0.3).astype(np.float32) for s in shapes))
    mean, square = ([np.zeros_like(w) for w in net] for _ in range(2))
    by_label = [np.flatnonzero(labels == k) for k in range(languages)]
    for step in range(1, steps + 1):
        chosen = [int(rng.choice(by_label[k])) for k in rng.integers(0, languages, BATCH)]
        windows = np.zeros((BATCH, WINDOW), np.uint8)
        for row, k in zip(windows, chosen, strict=True):
            start = int(rng.integers(0, max(1, len(texts[k]) - WINDOW + 1)))
            part = np.frombuffer(texts[k][start:start + WINDOW], np.uint8)
            row[:len(part)] = part
        _, slope = gradients(net, windows, labels[chosen])
        rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for w, g, m, s in zip(net, slope, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def text_probabilities(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probability of each language over the bytes of each text."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[:-1][owner] + number * STRETCH
    lengths = np.minimum(STRETCH, offsets[1:][owner] - starts)
    total = np.zeros((len(sizes), len(net.bias)))
    padded = np.concatenate([data, np.zeros(STRETCH, np.uint8)])
    order = np.argsort(-lengths, kind="stable")
    for start in range(0, len(order), TOGETHER):
        part = order[start:start + TOGETHER]
        width = int(lengths[part[0]])
        inside = np.arange(width) < lengths[part][:, None]
        windows = np.where(inside, padded[starts[part][:, None] + np.arange(width)], 0)
        states = np.zeros((width + 1, 2, len(part), UNITS), np.float32)
        for t, letters in enumerate(_both_ways(windows)):
            states[t + 1] = _step(net, letters, states[t])[0]
        sums = np.einsum("tnl,nt->nl", _probabilities(net, states[1:]), inside.astype(np.float32))
        np.add.at(total, owner[part], sums)
    return total / np.maximum(sizes, 1)[:, None]


def fit(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], Network | None]:
    """Languages and a network, from at most ``sample`` texts of each language, in an order
    that depends only on the ids."""
    rows = docs.where("text is not null and text <> '' and lang is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = rows.select("lang", "doc_id").withColumn("_place", place).where(F.col("_place") <= sample)
    chosen = docs.sparkSession.createDataFrame([(r.doc_id,) for r in ids.collect()], "doc_id long")
    found = rows.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi").collect()
    found.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    languages = sorted({r.lang for r in found})
    if not languages:
        return [], None
    labels = np.array([languages.index(r.lang) for r in found])
    return languages, train([r.text.encode() for r in found], labels, len(languages))


def identify(docs: DataFrame, languages: list[str], net: Network | None) -> DataFrame:
    """doc_id, lang_pred and score (the language's mean probability) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast((languages, net))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, model = shared.value
        for rows, texts in text_blocks(batches):
            known = np.array([model is not None and LETTER.search(t) is not None for t in texts.to_pylist()])
            p = text_probabilities(model, *utf8(texts)) if known.any() else np.zeros((len(known), 1))
            best = p.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]),
                 pa.array(np.where(known, np.clip(p.max(axis=1), 0, 1), 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """True for the quarter of the documents that the network never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text of the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs, *fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
