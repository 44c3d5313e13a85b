"""Quality classifier from weak labels: heuristic votes, their accuracies, a hashed linear scorer.

Several rules of thumb vote good or poor on a text or abstain. Expectation maximisation
estimates how often each is right, from how they agree, and so the chance that a text is
good. These chances then train a linear model over hashed word features, which scores
all texts, also those on which no rule has a view.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.frames import map_slices

BUCKETS = 1 << 14
SAMPLE_TEXTS = 6000
KEEP_FROM = 0.5
_SHAPES = bytes.maketrans(bytes(range(256)), bytes(
    65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256)))


def votes(text: str) -> dict[str, Column]:
    """Labellers as columns: 1 for good, -1 for poor, 0 for no view. A null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    size = F.greatest(F.length(content), F.lit(1))
    words = F.greatest(F.regexp_count(content, F.lit(r"\S+")), F.lit(1))

    def share(letters: str) -> Column:
        return (size - F.length(F.translate(content, letters, ""))) / size

    def vote(poor: Column, good: Column | None = None) -> Column:
        return F.when(poor, -1).when(good if good is not None else F.lit(False), 1).otherwise(0)

    plain = F.regexp_count(content, F.lit(r"(?<!\S)[\p{L}'-]+[.,;:]?(?!\S)")) / words
    return {
        "symbols": vote(share("#*$%&|<>{}[]\\^~=") > 0.03),
        "capitals": vote(share("ABCDEFGHIJKLMNOPQRSTUVWXYZ") > 0.3),
        "marks": vote(share("!?") > 0.04),
        "repeats": vote(F.regexp_like(content, F.lit(r"(?<!\S)(\S+)( \1){3}(?!\S)"))),
        "length": vote(words < 20),
        "plain_words": vote(plain < 0.7, plain > 0.9),
        "sentences": vote(~F.regexp_like(content, F.lit(r"\p{L}[.](\s|$)"))),
    }


@dataclass(frozen=True)
class Labellers:
    """Share of good texts, and of each labeller the share of its votes that are right."""

    good: float
    right: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Chance of being good for each row of votes; a labeller without a view adds nothing."""
        odds = np.log(self.good / (1 - self.good)) + patterns @ np.log(self.right / (1 - self.right))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> Labellers:
    """Estimate the labellers from how often each pattern of votes occurs.

    Every labeller is held to be right in 60 to 98 of 100 votes; that fixes which class is
    the good one and keeps any single labeller from deciding alone.
    """
    model = Labellers(0.5, np.full(patterns.shape[1], 0.75))
    for _ in range(rounds):
        good = model.posterior(patterns)
        agreed = np.where(patterns > 0, good[:, None], 1 - good[:, None]) * (patterns != 0) * counts[:, None]
        votes_cast = ((patterns != 0) * counts[:, None]).sum(0)
        model = Labellers(float(np.clip(good @ counts / counts.sum(), 0.05, 0.95)), np.clip((agreed.sum(0) + 3) / (votes_cast + 4), 0.6, 0.98))
    return model


def word_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and shares of the words' shapes and of words that repeat the one before; bucket 0 is always on."""
    words, shapes = (text or b"").split(), (text or b"").translate(_SHAPES).split()
    kinds: dict[bytes, int] = {b"=": sum(map(eq, words, words[1:]))}
    for shape in shapes:
        key = shape[:2] + shape[-3:]
        kinds[key] = kinds.get(key, 0) + 1
    buckets = [0, *(1 + xxhash.xxh3_64_intdigest(k) % (BUCKETS - 1) for k in kinds)]
    return np.array(buckets), np.array([1.0, *(n / max(1, len(shapes)) for n in kinds.values())])


def fit_scorer(texts: list[bytes | None], chances: np.ndarray, rounds: int = 200, rate: float = 2.0) -> np.ndarray:
    """Weights of a logistic model that reproduces the chances, by gradient descent with momentum."""
    found = [word_features(x) for x in texts]
    owner = np.repeat(np.arange(len(found)), [len(b) for b, _ in found])
    buckets, shares = (np.concatenate(x) for x in zip(*found))
    weights, speed = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(rounds):
        miss = 1 / (1 + np.exp(-np.bincount(owner, weights[buckets] * shares, len(found)))) - chances
        speed = 0.9 * speed - rate * (np.bincount(buckets, miss[owner] * shares, BUCKETS) / len(found) + 1e-5 * weights)
        weights += speed
    return weights


def learn_quality(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", sample: int = SAMPLE_TEXTS) -> np.ndarray:
    """Fit labellers on the votes over all texts and the scorer on about ``sample`` texts, by a hash of id and text."""
    named = votes(text_column)
    counted = docs.select(*(v.alias(k) for k, v in named.items())).groupBy(*named).agg(F.count("*").alias("n")).collect()   # 3^7 rows at most
    if not counted:
        return np.zeros(BUCKETS)
    patterns, counts = np.array([r[:-1] for r in counted]), np.array([r["n"] for r in counted], float)
    labellers = fit_labellers(patterns, counts)
    draw = F.pmod(F.xxhash64(id_column, text_column), F.lit(1_000_000)) < 1e6 * sample / counts.sum()
    drawn = docs.filter(draw).select(F.col(text_column).cast("binary").alias("_text"), *(v.alias(k) for k, v in named.items())).toArrow()
    if not drawn.num_rows:
        return np.zeros(BUCKETS)
    given = np.stack([drawn.column(k).to_numpy() for k in named], 1).astype(int)
    return fit_scorer(drawn.column("_text").to_pylist(), labellers.posterior(given))


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns, ``quality`` (0 to 1) and ``kept`` (at least 0.5).

    A null or empty text has quality 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    texts = docs.select(*keep, F.col(text_column).cast("binary").alias("_text"))
    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        quality = np.zeros(batch.num_rows)
        for at, text in enumerate(batch.column(len(keep)).to_pylist()):
            if text:
                buckets, shares = word_features(text)
                quality[at] = 1 / (1 + np.exp(-np.clip(shared.value[buckets] @ shares, -50, 50)))
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(quality), pa.array(quality >= KEEP_FROM)], names=[*keep, "quality", "kept"])

    return map_slices(texts, scored, f"{schema}, quality double, kept boolean")
