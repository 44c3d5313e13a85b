"""Quality rules: a linear-chain conditional random field labels lines, their shares decide.

Each line is content or boilerplate. The field scores a line by its features and by
the label of the line before it; Viterbi decoding picks the best labelling of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.frames import map_slices
from fleetpulse.llm.shingles import window_hashes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SAMPLE_TEXTS = 800
CHAIN_LINES = 100
_UPPER, _DIGIT = bytes(range(65, 91)), bytes(range(48, 58))
_OTHER_MARKS = b"!?=_~^@[]{}\\/+"
FEATURES = 8


@dataclass(frozen=True)
class LineField:
    """Weights of the field; label 1 is content. ``steps[i][j]`` scores label j after label i."""

    weights: np.ndarray
    steps: np.ndarray


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row for each line: shares of its bytes and words, between 0 and 1."""
    rows = np.zeros((len(lines), FEATURES))
    seen: set[bytes] = set()
    for at, line in enumerate(lines):
        size, words = len(line), line.split()
        count = len(words) or 1
        rows[at] = (
            1.0,
            min(1.0, 5 * (size - len(line.translate(None, SYMBOLS))) / (size or 1)),
            min(1.0, 5 * (size - len(line.translate(None, _OTHER_MARKS))) / (size or 1)),
            (size - len(line.translate(None, _UPPER))) / (size or 1),
            (size - len(line.translate(None, _DIGIT))) / (size or 1),
            1 - len(set(words)) / count,
            line in seen,
            count < 3,
        )
        seen.add(line)
    return rows


def viterbi(scores: np.ndarray, steps: np.ndarray) -> list[bool]:
    """Best labels of a chain, true for content; ``scores`` has the score of content over boilerplate."""
    (stay_bad, to_good), (to_bad, stay_good) = steps.tolist()
    bad = good = 0.0
    back = []
    for score in scores.tolist():
        from_bad, from_good = bad + stay_bad >= good + to_bad, bad + to_good > good + stay_good
        bad, good = max(bad + stay_bad, good + to_bad), max(bad + to_good, good + stay_good) + score
        back.append((not from_bad, not from_good))
    labels, now = [], good >= bad
    for before in reversed(back):
        labels.append(now)
        now = before[now]
    return labels[::-1]


def fit_lines(texts: list[list[np.ndarray]], rounds: int = 150, rate: float = 0.5) -> LineField:
    """Fit a field by gradient ascent on the likelihood.

    ``texts`` holds the line features of texts whose lines are boilerplate, then of texts
    whose lines are content. Texts are cut into chains of up to 100 lines, which advance
    together, line by line. Every text of a group weighs the same, however long it is.
    """
    chains = [(x[at: at + CHAIN_LINES], label, len(x)) for label, group in enumerate(texts) for x in group for at in range(0, len(x), CHAIN_LINES)]
    chains.sort(key=lambda chain: -len(chain[0]))
    longest = len(chains[0][0])
    inputs = np.zeros((longest, len(chains), FEATURES))
    live = np.zeros((longest, len(chains)), bool)
    for at, (rows, *_) in enumerate(chains):
        inputs[: len(rows), at], live[: len(rows), at] = rows, True
    truth = np.array([label for _, label, _ in chains])
    counts = np.array([max(1, sum(len(x) > 0 for x in group)) for group in texts])
    share = 0.5 / counts[truth] / np.array([size for *_, size in chains])
    weights, steps = np.zeros(FEATURES), np.zeros((2, 2))
    for _ in range(rounds):
        scores = inputs @ weights
        ahead = np.zeros((longest, len(chains), 2))
        behind = np.zeros((longest, len(chains), 2))
        for t in range(longest):
            ahead[t, :, 1] = scores[t]
            if t:
                ahead[t] += np.logaddexp(ahead[t - 1, :, :1] + steps[0], ahead[t - 1, :, 1:] + steps[1])
        for t in range(longest - 2, -1, -1):
            after = behind[t + 1].copy()
            after[:, 1] += scores[t + 1]
            on = np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:])
            behind[t] = np.where(live[t + 1][:, None], on, 0)
        both = ahead + behind
        content = 1 / (1 + np.exp(np.clip(both[..., 0] - both[..., 1], -50, 50)))
        slope = np.einsum("tc,tcf->f", np.where(live, (truth - content) * share, 0), inputs)
        pairs = live[1:] * share
        after = behind[1:].copy()
        after[..., 1] += scores[1:]
        joint = ahead[:-1, :, :, None] + steps + after[:, :, None, :]
        joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(2, 3), keepdims=True))
        actual = np.zeros((2, 2))
        actual[0, 0], actual[1, 1] = pairs[:, truth == 0].sum(), pairs[:, truth == 1].sum()
        weights += rate * 10 * (slope - 0.001 * weights)
        steps += rate * (actual - np.einsum("tc,tcij->ij", pairs, joint) - 0.01 * steps)
    return LineField(weights, steps)


def learn_line_field(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     quality_column: str = "quality", sample: int = SAMPLE_TEXTS) -> LineField | None:
    """Learn a field from texts marked good (1) or poor (0).

    About ``sample`` texts of each mark are used, chosen by a hash of the id, with all
    their lines; rows that repeat an id count once. Returns None when a mark has no text.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(quality_column).alias("_mark")).filter("_mark in (0, 1)").distinct()
    sizes = {r["_mark"]: r["n"] for r in known.groupBy("_mark").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < F.when(F.col("_mark") == 0, 1e6 * sample / sizes[0]).otherwise(1e6 * sample / sizes[1])
    drawn = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text")).join(
        F.broadcast(known.filter(draw)), "_id")       # some 2 * sample ids, however many documents there are

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [line_features((x or b"").split(b"\n")).astype(np.float32).tobytes() for x in batch.column(0).to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1), batch.column(2)], names=["lines", "mark", "owner"])

    found = map_slices(drawn.select("_text", F.col("_mark").cast("int"), F.xxhash64("_id")), described, "lines binary, mark int, owner long"
                       ).dropDuplicates(["owner", "mark"]).select("lines", "mark").collect()
    groups = [[np.frombuffer(r["lines"], np.float32).reshape(-1, FEATURES) for r in sorted(found) if r["mark"] == mark] for mark in (0, 1)]
    return fit_lines(groups) if all(groups) else None


def _figures(text: bytes | None, field: LineField | None) -> tuple:
    text = text or b""
    words = text.split()
    lines = text.split(b"\n")
    filled = [x for x in lines if x.strip()]
    covered = np.zeros(len(words), bool)
    if len(words) > 3:
        _, ids, counts = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
        again = np.flatnonzero(counts[ids] > 1)
        for offset in range(3):
            covered[again + offset] = True
    repeated = int(covered.sum())
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    content = len(words)
    if field and words:
        labels = viterbi(line_features(lines) @ field.weights, field.steps)
        content = sum(len(line.split()) for line, good in zip(lines, labels) if good)
    share = content / len(words) if words else 0.0
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(filled) - len(set(filled)), repeated, share, failed, not failed and share >= MIN_CONTENT_SHARE)


def line_quality(docs: DataFrame, field: LineField | None, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Judge every text by plain counts and by the share of its words in content lines.

    Returns the ``keep`` columns, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows that occur again), ``content_share``, ``base_failed`` and
    ``kept``. A null or empty text counts as no words and fails. Without a field
    all lines are content. ``text_column`` may name a field of a kept struct, as in
    ``row.text``; the text is then sent to Python once.
    """
    holder, _, inner = text_column.partition(".")
    nested = bool(inner) and holder in keep
    texts = docs.select(*keep) if nested else docs.select(*keep, F.col(text_column).cast("binary").alias("_text"))
    fields = [(c, texts.schema[c].dataType.simpleString()) for c in keep]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "base_failed", "kept"]
    types = [pa.int64()] * 5 + [pa.float64()] + [pa.bool_()] * 2

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = pc.struct_field(batch.column(keep.index(holder)), inner).cast(pa.binary()) if nested else batch.column(len(keep))
        rows = list(zip(*(_figures(x.as_py(), field) for x in column)))
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *(pa.array(v, t) for v, t in zip(rows, types))],
                                          names=[*keep, *names])

    schema = ", ".join([f"`{c}` {t}" for c, t in fields] + [f"{n} {t}" for n, t in zip(names, ["long"] * 5 + ["double"] + ["boolean"] * 2)])
    return map_slices(texts, judged, schema)
