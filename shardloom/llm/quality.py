"""A text quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning needs no trusted bad examples: the risk on bad texts is what remains of
the unlabelled texts' risk after the good texts' part, weighted by the estimated share of good texts,
is taken away. That share is estimated from the same two samples: among the texts that look best,
unlabelled ones are rarer than good ones by just that factor. Where that remainder would fall below zero, the model has begun to memorise the
sample, and the step instead undoes it (the non-negative risk estimator).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardloom.llm.storage import ship_package
from shardloom.llm.textscan import is_space, segment_hashes, text_slices, word_bounds

# The classifier is fitted on at most this many texts of each kind, chosen by a hash of their ids.
SAMPLE_TEXTS = 20_000

FEATURES = 138
HIDDEN = 24
STEPS = 3000
BATCH = 512
LEARNING_RATE = 3e-3


def text_features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: byte frequencies and word statistics of the whole text."""
    found = []
    for _, data, offsets in text_slices(column):
        texts = len(offsets) - 1
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        # Letters beyond ASCII count together; every ASCII character counts for itself.
        kinds = np.minimum(data, 128)
        bytes_of = np.bincount(owner * 129 + kinds, minlength=texts * 129).reshape(texts, 129).astype(np.float64)
        length = np.maximum(np.diff(offsets), 1)[:, None]
        starts, ends = word_bounds(data, offsets)
        word_owner = np.searchsorted(offsets, starts, "right") - 1
        words = np.bincount(word_owner, minlength=texts)
        some = np.maximum(words, 1)
        hashes = segment_hashes(data, starts, ends)
        repeats = np.zeros(len(starts), bool)
        repeats[1:] = (hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
        order = np.lexsort((hashes, word_owner))
        first = np.ones(len(starts), bool)
        first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (word_owner[order][1:] != word_owner[order][:-1])
        letters = bytes_of[:, 65:91].sum(1) + bytes_of[:, 97:123].sum(1) + bytes_of[:, 128]
        spaces = bytes_of[:, 9:14].sum(1) + bytes_of[:, 32]
        marks = ~is_space(data) & (data < 128) & ~((data >= 48) & (data <= 57)) & ~(((data | 32) >= 97) & ((data | 32) <= 122))
        after_mark = np.zeros(len(data), bool)
        after_mark[1:] = marks[1:] & marks[:-1]
        statistics = np.stack(
            [
                np.log1p(words),
                np.bincount(word_owner, ends - starts, texts) / some / 10,
                np.bincount(word_owner, repeats, texts) / some,
                np.bincount(word_owner[order], first, texts) / some,
                bytes_of[:, 65:91].sum(1) / np.maximum(letters, 1),
                letters / length[:, 0],
                spaces / length[:, 0],
                np.bincount(owner, after_mark, texts) / length[:, 0] * 5,
                bytes_of[:, 10] / some * 5,
            ],
            axis=1,
        )
        found.append(np.hstack((np.sqrt(bytes_of / length), statistics)))
    return np.concatenate(found).astype(np.float32) if found else np.zeros((0, FEATURES), np.float32)


@dataclasses.dataclass
class QualityModel:
    """A small neural network over standardised text features."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The model's confidence, from 0 to 1, that each text is good."""
        hidden_weights, hidden_bias, weights, bias = self.layers
        x = np.clip((features - self.centre) / self.scale, -5, 5)
        margin = np.maximum(x @ hidden_weights + hidden_bias, 0) @ weights + bias
        return 1 / (1 + np.exp(-np.clip(margin[:, 0].astype(np.float64), -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 42, steps: int = STEPS) -> QualityModel:
    """Minimises the non-negative unbiased risk with the sigmoid loss, by Adam steps on small batches."""
    rng = np.random.default_rng(seed)
    centre = unlabelled.mean(0)
    model = QualityModel(centre, unlabelled.std(0) + 1e-3, [])
    width = good.shape[1]
    layers = [
        (rng.normal(size=(width, HIDDEN)) / np.sqrt(width)).astype(np.float32), np.zeros(HIDDEN, np.float32),
        (rng.normal(size=(HIDDEN, 1)) / np.sqrt(HIDDEN)).astype(np.float32), np.zeros(1, np.float32),
    ]
    good, unlabelled = (np.clip((x - model.centre) / model.scale, -5, 5) for x in (good, unlabelled))
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        x = np.concatenate((good[rng.integers(len(good), size=BATCH)], unlabelled[rng.integers(len(unlabelled), size=BATCH)]))
        hidden = np.maximum(x @ layers[0] + layers[1], 0)
        score = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30)))
        slope = score * (1 - score) / BATCH
        # The sigmoid loss is 1 - score for a good text and score for a bad one.
        remainder = score[BATCH:].mean() - prior * score[:BATCH].mean()
        upstream = np.concatenate((-prior * slope[:BATCH], slope[BATCH:]))
        if remainder < 0:
            upstream = -upstream
        else:
            upstream[:BATCH] -= prior * slope[:BATCH]
        back = (upstream @ layers[2].T) * (hidden > 0)
        gradients = [x.T @ back, back.sum(0), hidden.T @ upstream, upstream.sum(0)]
        for i, gradient in enumerate(gradients):
            gradient = gradient + 1e-4 * layers[i]
            mean[i] += 0.1 * (gradient - mean[i])
            square[i] += 0.001 * (gradient**2 - square[i])
            move = (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
            layers[i] = (layers[i] - LEARNING_RATE * move).astype(np.float32)
    model.layers = layers
    return model


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, seed: int = 42) -> float:
    """The share of good texts among the unlabelled ones, from good and unlabelled texts alone.

    Models learn on a part of the good texts each and score the rest. Above any score, the unlabelled texts'
    share is at least the prior times that of good texts; the estimate is the ratio whose upper bound,
    given the number of good texts there, is smallest.
    """
    fold = np.random.default_rng(seed).permutation(len(good)) % 3
    if len(good) < 3:
        return 0.5
    above, mixed_above, counts = [], [], np.linspace(0.2, 1, 81)
    for k in range(3):
        model = fit(good[fold != k], unlabelled, prior=0.5, seed=seed, steps=STEPS // 3)
        kept, mixed = model.score(good[fold == k]), np.sort(model.score(unlabelled))
        limits = np.quantile(kept, 1 - counts)
        above.append([(kept >= limit).mean() for limit in limits])
        mixed_above.append(1 - np.searchsorted(mixed, limits) / len(mixed))
    ratio = np.mean(mixed_above, 0) / np.mean(above, 0)
    best = np.argmin(ratio * (1 + 2 / np.sqrt(counts * len(good))))
    return float(np.clip(ratio[best], 0.01, 0.99))


def _sampled(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` rows, the same on every run; all of them if there are no more."""
    count = rows.count()
    share = min(1.0, size / max(count, 1))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Learns from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Only good labels are used. At most about ``sample_texts`` good and as many unlabelled texts reach the
    driver, as numbers. Without any text that is labelled good, every text will score 0.5.
    """
    ship_package(docs.sparkSession)
    good_ids = _sampled(labels.where("quality = 1").select("doc_id").distinct(), F.col("doc_id"), sample_texts)
    features = []
    for texts in (docs.join(F.broadcast(good_ids), "doc_id", "left_semi"), _sampled(docs, F.col("doc_id"), sample_texts)):
        rows = texts.select("text").mapInArrow(_feature_batches, "features binary").collect()
        features.append(np.concatenate([np.frombuffer(r[0], np.float32).reshape(-1, FEATURES) for r in rows] or [np.zeros((0, FEATURES), np.float32)]))
    good, unlabelled = features
    if not len(good):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    return fit(good, unlabelled, estimate_prior(good, unlabelled))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"features": [text_features(batch.column(0)).tobytes()]})


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, from 0 to 1 and higher for better texts, to every document.

    Only the text counts. Null and empty texts get the model's score for an empty text; a column
    already named ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"])
    place = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    scored = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(score, scored)
