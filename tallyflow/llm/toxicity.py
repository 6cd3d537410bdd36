"""Toxicity of documents, scored by the character n-grams of their words.

Every n-gram of a word has an embedding. A text's embeddings are averaged and a
linear softmax turns the average into a probability. Embeddings and softmax are
trained together. A misspelt insult shares most n-grams with the insult, so it
scores like it without having been seen.

Averages are scaled by the root of the text's length, since the chance
differences between them shrink with that root. So a few insults count in a long
text too, and plain words don't in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.labels import labelled_sample
from tallyflow.llm.tables import held_out, utf8

BUCKETS = 1 << 17          # n-grams are hashed into so many embeddings
SIZES = (3, 4, 5)          # bytes in an n-gram; the space before and after a word counts
DIMENSIONS = 8
GAIN = 3.0                 # scale of the averages, so that training settles in few rounds
TRAINING_DOCUMENTS = 8_000
ROUNDS = 100
BLOCK = 256                # documents whose working arrays are in memory at a time while training
TOXIC = 0.7                # predicted as toxic from this score on
NOTHING = (np.zeros(0, np.int32), np.zeros(0, np.float32))


def ngrams(text: bytes) -> np.ndarray:
    """Bucket of every n-gram of the lower-cased words of a text."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    spaces = np.concatenate(([0], np.cumsum(data == 32, dtype=np.int32)))
    letters, out = data.astype(np.uint32), []
    for size in SIZES:
        count = len(data) - size + 1
        if count <= 0:
            continue
        value = np.full(count, size, np.uint32)
        for k in range(size):
            value = value * np.uint32(0x01000193) ^ letters[k:k + count]
        value ^= value >> np.uint32(15)
        whole = spaces[size - 1:size - 1 + count] == spaces[1:1 + count]
        out.append((value * np.uint32(0x85EBCA6B) >> np.uint32(15))[whole])
    return np.concatenate(out or [np.zeros(0, np.uint32)]).astype(np.int64)


def counted(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a text and the weight of each in its scaled average."""
    bag = ngrams(text)
    found, counts = np.unique(bag, return_counts=True)
    return found.astype(np.int32), (GAIN * counts / max(len(bag), 1) ** 0.5).astype(np.float32)


class Block(NamedTuple):
    """Some training documents, one after the other: n-grams, their weights, where each document starts, its label."""

    found: np.ndarray
    shares: np.ndarray
    starts: np.ndarray
    y: np.ndarray


def blocks(bags: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray) -> list[Block]:
    """Pack documents ``BLOCK`` at a time; those without n-grams teach nothing and are left out."""
    full = [i for i, (found, _) in enumerate(bags) if len(found)]
    out = []
    for at in range(0, len(full), BLOCK):
        some = full[at:at + BLOCK]
        lengths = [len(bags[i][0]) for i in some]
        out.append(Block(np.concatenate([bags[i][0] for i in some]), np.concatenate([bags[i][1] for i in some]),
                         np.cumsum([0, *lengths[:-1]]), y[some]))
    return out


def train(data: list[Block], rounds: int = ROUNDS, seed: int = 7) -> np.ndarray:
    """Fit embeddings and softmax to documents; returns the log-odds each n-gram adds, then the bias.

    The average of embeddings meets a linear layer, so both gradients follow
    from one number per n-gram: how far its documents are from their labels.
    Each label weighs the same in total. Every round goes over all documents,
    a block at a time, so that only one block's working arrays are in memory.
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    toxic = sum(int(b.y.sum()) for b in data)
    weight = np.array([0.5 / max(sum(len(b.y) for b in data) - toxic, 1), 0.5 / max(toxic, 1)])
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (table, layer, bias)]
    for step in range(1, rounds + 1):
        side = table @ (layer[:, 1] - layer[:, 0])
        pull, off = np.zeros(BUCKETS), 0.0
        for b in data:
            logit = np.add.reduceat(b.shares * side[b.found], b.starts) + bias[1] - bias[0]
            error = weight[b.y] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - b.y)
            lengths = np.diff(b.starts, append=len(b.found))
            pull += np.bincount(b.found, b.shares * np.repeat(error, lengths), BUCKETS)
            off += error.sum()
        pull = pull.astype(np.float32)
        toward = table.T @ pull
        grads = (np.outer(pull, layer[:, 1] - layer[:, 0]) + 1e-3 * table,
                 np.stack((-toward, toward), 1), np.array([-off, off], np.float32))
        for value, grad, (mean, square) in zip((table, layer, bias), grads, state):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            value -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return np.append(table @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]).astype(np.float32)


def score(text: bytes, model: np.ndarray) -> float:
    """Probability that a text is toxic, over all of its words."""
    bag = ngrams(text)
    logit = model[-1] + (GAIN * len(bag) ** 0.5 * model[bag].mean(dtype=np.float64) if len(bag) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Train on at most ``size`` labelled documents; None without documents of both labels."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [counted(t) for t in utf8(batch["text"])]
            columns = [pa.array([part.tobytes() for part in parts], pa.binary())
                       for parts in (list(zip(*bags)) or [(), ()])]
            yield pa.RecordBatch.from_arrays([*columns, batch["y"]], names=["found", "shares", "y"])

    rows = (labelled_sample(docs, labels, "toxic", size)
            .mapInArrow(count, "found binary, shares binary, y int").toArrow())
    y = rows["y"].to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    bags = [(np.frombuffer(f.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.float32))
            if len(f.as_buffer()) else NOTHING for f, s in zip(rows["found"], rows["shares"])]
    data = blocks(bags, y)
    del rows, bags  # the blocks hold copies
    return train(data)


def toxic_documents(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every document of ``docs``.

    Returns ``doc_id``, ``held_out`` (never used for training), ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.7 on), one row per row of ``docs``. Null and
    empty texts get the model's bias as their score. Without labels of both
    kinds nothing is learnt and every score is 0.
    """
    model = fit(docs, labels, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(t, model) if model is not None else 0.0 for t in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    scored = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
              .mapInArrow(run, "doc_id bigint, score double"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))
