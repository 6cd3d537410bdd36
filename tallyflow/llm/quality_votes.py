"""Quality of documents by the votes of their nearest labelled neighbours.

A text is a profile of its byte pairs and of how its words repeat. Profiles of
labelled documents span a latent semantic space. Every document is compared
with all labelled vectors there, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.labels import labelled_sample
from tallyflow.llm.tables import held_out, utf8

TERMS = 2_048             # most widespread byte pairs kept in a profile
DIMENSIONS = 64
NEIGHBOURS = 15
TRAINING_DOCUMENTS = 6_000
BLOCK = 1_024             # documents multiplied with all labelled vectors at a time
SHAPES = 2                # terms for repeated neighbours and repeated words


def profile(text: bytes, term_of: np.ndarray, terms: int) -> np.ndarray:
    """Share of each term in a text, damped by a square root; ``term_of`` maps byte pairs to terms."""
    data = np.frombuffer(text, np.uint8).astype(np.intp)
    counts = np.bincount(term_of[data[:-1] << 8 | data[1:]], minlength=terms + 1)[:terms]
    words = text.split()
    shape = (sum(map(eq, words, words[1:])), len(words) - len(set(words)))
    return np.sqrt(np.concatenate((counts / max(len(data), 1), np.array(shape) / (4 * max(len(words), 1)))))


class Space:
    """The latent space of labelled profiles: which byte pairs count, the axes, the vectors and their labels."""

    def __init__(self, texts: list[bytes], y: np.ndarray) -> None:
        spread = np.zeros(65_536, np.int64)
        for text in texts:
            data = np.frombuffer(text, np.uint8).astype(np.intp)
            spread[np.unique(data[:-1] << 8 | data[1:])] += 1
        kept = np.argsort(-spread, kind="stable")[:TERMS]
        self.term_of = np.full(65_536, TERMS, np.int32)
        self.term_of[kept] = np.arange(TERMS)
        profiles = np.array([profile(t, self.term_of, TERMS) for t in texts], np.float32)
        self.mean = profiles.mean(0)
        profiles -= self.mean
        self.axes = np.linalg.eigh(profiles.T @ profiles)[1][:, :-DIMENSIONS - 1:-1].astype(np.float32)
        self.vectors, self.y = unit(profiles @ self.axes), y.astype(np.float32)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Share of the neighbours' similarity that speaks for label 1."""
        out = []
        for i in range(0, len(texts), BLOCK):
            own = np.array([profile(t, self.term_of, TERMS) for t in texts[i:i + BLOCK]], np.float32)
            cosines = unit((own - self.mean) @ self.axes) @ self.vectors.T
            near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.y)) - 1, 1)[:, :NEIGHBOURS]
            votes = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6) ** 4
            out.append((votes * self.y[near]).sum(1) / votes.sum(1))
        return np.clip(np.concatenate(out or [np.zeros(0)]), 0, 1).astype(np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> Space | None:
    """The space of at most ``size`` labelled documents; None without any."""
    rows = labelled_sample(docs, labels, "quality", size).toArrow()
    return Space(utf8(rows["text"].combine_chunks()), rows["y"].to_numpy()) if len(rows) else None


def quality_scores(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every document of ``docs``.

    Returns ``doc_id``, ``held_out`` (never used for training), ``score`` (0 to 1,
    higher is better) and ``predicted`` (1 from a score of 0.5 on), one row per row
    of ``docs``. Null and empty texts are compared like others, as empty profiles.
    Without any labels every score is 0.5. The labelled vectors are bounded by
    ``size`` and sent to every task.
    """
    space = fit(docs, labels, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            scores = space.score(texts) if space else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    scored = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
              .mapInArrow(run, "doc_id bigint, score double"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` without the documents whose score is below 0.5; all columns stay as they are."""
    space = fit(docs, labels, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = space.score(utf8(batch["text"])) >= 0.5 if space else np.ones(len(batch), bool)
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
