"""Finds secrets such as passwords, access keys and tokens in texts.

Rules find secrets that are named or have a known form. A character network then looks at every other
candidate, a long run of letters, digits and signs, together with the text around it. It learns from what
the rules found: values in a rule's match are secrets, all other candidates are not. In half of the examples
the text before the value is exchanged for another example's, so it also learns what secrets themselves look like.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.llm.storage import ship_package

# Kinds of findings in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "learned")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6

# A candidate is a run of such characters with at least one digit.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_DIGIT = re.compile(r"[0-9]")

# Characters that the network sees at once: some before the value, and the value. Longer values take several windows.
BEFORE, WINDOW = 24, 80

# The network learns from at most this many secrets and as many other candidates, in about this many texts.
# Both are chosen by a hash.
SAMPLE_FINDINGS = 10_000
SAMPLE_TEXTS = 40_000

# Candidates of one shape are only reported if this many held-out secrets have it.
MIN_SECRETS = 5

# Share of the held-out secrets of each shape that a threshold must let through.
RECALL = 0.98

VECTOR, REACH, FILTERS = 16, 5, 32
STEPS, BATCH, LEARNING_RATE = 400, 128, 3e-3


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every match of the rules, in code points."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def _covered(spans: list[tuple[int, int, int]], start: int, end: int) -> bool:
    return any(a < end and start < b for a, _, b in spans)


def shape(value: str) -> int:
    """0 for digits only, 1 for hexadecimal digits, 2 for anything else."""
    return 0 if value.isdigit() else 1 if re.fullmatch("[0-9A-Fa-f]+", value) else 2


def windows(text: str, start: int, end: int) -> list[str]:
    """The value with the text before it, padded with NUL, in pieces of WINDOW characters that cover it all.

    Every piece starts with BEFORE characters of context; later ones see the value's own characters there.
    """
    step = WINDOW - BEFORE
    return [text[max(at - BEFORE, 0) : min(at + step, end)].rjust(min(at + step, end) - at + BEFORE, "\0").ljust(WINDOW, "\0") for at in range(start, end, step)]


def _codes(pieces: list[str]) -> np.ndarray:
    """One row of character numbers per window; all characters beyond ASCII count as one."""
    return np.minimum(np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, WINDOW), 127).astype(np.uint8)


def _vectors() -> np.ndarray:
    """A fixed random vector for each character number; NUL is all zero."""
    table = np.random.default_rng(11).normal(size=(128, VECTOR)).astype(np.float32) / np.sqrt(VECTOR)
    table[0] = 0
    return table


@dataclasses.dataclass
class SecretDetector:
    """One convolution over characters, pooled over the context and over the value, and a logistic unit.

    ``slope`` and ``offset`` turn its output into a probability; ``thresholds`` has one for each shape.
    """

    layers: list[np.ndarray]
    slope: float = 1.0
    offset: float = 0.0
    thresholds: tuple[float, ...] = (2.0, 2.0, 2.0)

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        filters, bias, weights, constant = self.layers
        inside = (np.arange(WINDOW) >= BEFORE) & (codes > 0)
        x = np.concatenate((_vectors()[codes], inside[:, :, None].astype(np.float32)), 2)
        spans = np.lib.stride_tricks.sliding_window_view(x, REACH, 1).reshape(len(codes), WINDOW - REACH + 1, -1)
        hidden = np.maximum(spans @ filters + bias, 0)
        strongest = hidden[:, :BEFORE].argmax(1)
        share = inside[:, : hidden.shape[1], None] / np.maximum(inside[:, : hidden.shape[1]].sum(1), 1)[:, None, None]
        pooled = np.concatenate((np.take_along_axis(hidden, strongest[:, None], 1)[:, 0], (hidden * share).sum(1)), 1)
        return pooled @ weights + constant, (spans, hidden, strongest, share, pooled)

    def step(self, codes: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the logistic loss."""
        output, (spans, hidden, strongest, share, pooled) = self.forward(codes)
        slope = ((1 / (1 + np.exp(-np.clip(output, -30, 30))) - target) / len(codes)).astype(np.float32)
        back = np.outer(slope, self.layers[2])
        upstream = back[:, None, FILTERS:] * share
        at = np.take_along_axis(upstream, strongest[:, None], 1) + back[:, None, :FILTERS]
        np.put_along_axis(upstream, strongest[:, None], at, 1)
        upstream = upstream * (hidden > 0)
        return [np.tensordot(spans, upstream, ((0, 1), (0, 1))), upstream.sum((0, 1)), pooled.T @ slope, slope.sum()]

    def score(self, codes: np.ndarray) -> np.ndarray:
        """The probability that each window shows a secret."""
        output = [self.forward(codes[i : i + 512])[0] for i in range(0, len(codes), 512)]
        margin = self.slope * np.concatenate(output or [np.zeros(0)]).astype(np.float64) + self.offset
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(codes: np.ndarray, secret: np.ndarray, shapes: np.ndarray, seed: int = 7) -> SecretDetector | None:
    """Trains on four fifths of the examples and sets the thresholds on the rest.

    None if either part lacks secrets or other candidates.
    """
    rng = np.random.default_rng(seed)
    held_out = rng.permutation(len(codes)) % 5 == 0
    good, bad = (np.flatnonzero(~held_out & (secret == s)) for s in (True, False))
    if not (len(good) and len(bad) and secret[held_out].any() and not secret[held_out].all()):
        return None
    width = REACH * (VECTOR + 1)
    detector = SecretDetector(
        [(rng.normal(size=s) * scale).astype(np.float32) for s, scale in (((width, FILTERS), width**-0.5), (FILTERS, 0), (2 * FILTERS, 0.1), ((), 0))]
    )
    mean, square = [np.zeros_like(w) for w in detector.layers], [np.zeros_like(w) for w in detector.layers]
    target = np.repeat([1.0, 0.0], BATCH)
    for step in range(1, STEPS + 1):
        batch = codes[np.concatenate((rng.choice(good, BATCH), rng.choice(bad, BATCH)))]
        exchanged = rng.random(len(batch)) < 0.5
        batch[exchanged, :BEFORE] = codes[rng.choice(bad, exchanged.sum()), :BEFORE]
        for i, gradient in enumerate(detector.step(batch, target)):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.999 * square[i] + 0.001 * gradient**2
            move = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
            detector.layers[i] = (detector.layers[i] - LEARNING_RATE * move).astype(np.float32)

    # Secrets that no rule knows have no telling name before them, so all held-out examples come without theirs, too.
    nameless = codes[held_out].copy()
    nameless[:, :BEFORE] = codes[rng.choice(bad, len(nameless)), :BEFORE]
    seen, labels, shapes = np.concatenate((codes[held_out], nameless)), np.tile(secret[held_out], 2), np.tile(shapes[held_out], 2)
    # Calibration: a logistic fit of the held-out labels to the output, kept from extremes by a small penalty.
    output = detector.forward(seen)[0].astype(np.float64)
    line = np.array([1.0, 0.0])
    inputs = np.stack((output, np.ones_like(output)), 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        line -= np.linalg.solve(curve, inputs.T @ (p - labels) + 0.1 * (line - [1.0, 0.0]))
    detector.slope, detector.offset = map(float, line)

    # The highest threshold that lets enough of the known secrets through reports the fewest harmless values.
    scores, found = detector.score(seen), []
    for s in range(3):
        true = np.sort(scores[labels & (shapes == s)])
        found.append(float(true[int((1 - RECALL) * len(true))]) if len(true) >= 2 * MIN_SECRETS else 2.0)
    detector.thresholds = tuple(found)
    return detector


def learn_secrets(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_findings: int = SAMPLE_FINDINGS) -> SecretDetector | None:
    """Trains a detector on what the rules find in ``docs`` (``text``); None if they find too little."""
    ship_package(docs.sparkSession)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                known = rule_spans(text)
                for start, end in candidates(text):
                    rows.append((windows(text, start, end)[0], shape(text[start:end]), _covered(known, start, end)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["window", "shape", "is_secret"]), schema=schema)

    schema = pa.schema([("window", pa.string()), ("shape", pa.int32()), ("is_secret", pa.bool_())])
    share = min(1.0, sample_texts / max(docs.count(), 1))
    sampled = docs.where(F.pmod(F.xxhash64("text", F.lit("secrets")), F.lit(1 << 30)) < int(share * (1 << 30))).where(F.col("text").isNotNull())
    found = sampled.select("text").mapInArrow(label, "window string, shape int, is_secret boolean").distinct()
    # One list for each label, in the order of a hash, so that neither side crowds out the other.
    first = found.groupBy("is_secret").agg(F.count(F.lit(1)).alias("n"))
    counts = dict(map(tuple, first.collect()))
    if len(counts) < 2:
        return None
    kept = F.lit(False)
    for label_value, n in counts.items():
        limit = int(min(1.0, sample_findings / n) * (1 << 30))
        kept = kept | ((F.col("is_secret") == label_value) & (F.pmod(F.xxhash64("window"), F.lit(1 << 30)) < limit))
    rows = found.where(kept).orderBy("window", "shape", "is_secret").collect()
    return fit(_codes([r[0] for r in rows]), np.array([r[2] for r in rows]), np.array([r[1] for r in rows]))


def scan_secrets(docs: DataFrame, detector: SecretDetector | None = None) -> DataFrame:
    """All secrets in every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per text: ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` (in code
    points, end exclusive) by start and then kind. The kinds are ``assign`` (a named value), ``access`` (an
    access key's form), ``hex`` (a long hexadecimal number) and ``learned``: a candidate that no rule matched
    and that the detector takes for a secret. Without a detector only the rules count.

    Matches of one kind do not overlap; those of different kinds may. Null and empty texts have no secrets.
    Repeated rows and ids each give a row of their own; further columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, unknown = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                known = rule_spans(text or "")
                spans.append(known)
                if detector and text:
                    unknown += [(i, a, b, text[a:b], windows(text, a, b)) for a, b in candidates(text) if not _covered(known, a, b)]
            if unknown:
                scores = detector.score(_codes([w for u in unknown for w in u[4]]))
                # A value longer than one window is as suspicious as its most suspicious part.
                first = np.cumsum([0, *(len(u[4]) for u in unknown[:-1])])
                for (i, start, end, value, _), score in zip(unknown, np.maximum.reduceat(scores, first)):
                    if score >= detector.thresholds[shape(value)]:
                        spans[i].append((start, len(KINDS) - 1, end))
            secrets = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, secrets_type)], ["doc_id", "secrets"])

    secrets_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id bigint, secrets array<struct<kind:string,start:bigint,end:bigint>>")
