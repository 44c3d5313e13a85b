"""Toxicity: harmful terms, also misspelled and inflected ones, judged by the words around them.

A lexicon of term beginnings is learnt from labelled texts. A Levenshtein automaton runs over
its trie, so that one pass over a word finds the terms within one edit. Each hit counts by how
much its spelling tells and by its context window: quoted or reported terms count less than
direct abuse. A logistic model turns the sums into a score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.frames import map_slices, stored
from fleetpulse.llm.shingles import shingle_set
from fleetpulse.llm.word_cache import WordCache

SAMPLE_TEXTS = 3_000        # toxic texts to learn from, and three times as many clean ones
SHORTEST, LONGEST = 3, 10   # letters of a term's beginning
LEAST_EVIDENCE = 10.0       # log likelihood ratio of a term
TERMS = 400
EDITED_FROM = 5             # shorter terms must match as written
WINDOW = 40                 # characters on each side of a hit
QUOTED = 0.25               # weight of a hit inside quotation marks or near a word that reports speech
_WORDS = re.compile(r"[^\W\d_]+")
_MARKS = re.compile('["“”„«»‹›]')
REPORTING = frozenset("said says say wrote writes quoted quote called word words term insult insults".split())


class TermAutomaton:
    """Finds the terms that a word begins with, up to one edit.

    A state is a set of trie nodes with the edits spent on the way there. States and their
    transitions are made when a word first needs them and then looked up.
    """

    def __init__(self, terms: list[str], edits: int = 1):
        self.children: list[dict[str, int]] = [{}]
        self.term = [-1]
        self.allowed = [0 if len(t) < EDITED_FROM else edits for t in terms]
        for at, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(-1)
                node = self.children[node][letter]
            self.term[node] = at
        self.edits = edits
        self._reset()

    def _reset(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.members: list[frozenset] = []
        self.starts = {letter: self._state({(node, 0)}) for letter, node in self.children[0].items()}

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        """Number of the state with these nodes and all that follow by leaving out letters of a term."""
        least: dict[int, int] = {}
        todo = list(nodes)
        while todo:
            node, spent = todo.pop()
            if spent <= self.edits and spent < least.get(node, self.edits + 1):
                least[node] = spent
                todo += [(child, spent + 1) for child in self.children[node].values()]
        key = frozenset(least.items())
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.steps.append({})
            self.members.append(key)
            ends = [(spent, self.term[node]) for node, spent in key if self.term[node] >= 0 and spent <= self.allowed[self.term[node]]]
            self.found.append(min(ends) if ends else None)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, spent in self.members[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], spent))
            after.add((node, spent + 1))
            after.update((child, spent + 1) for child in self.children[node].values())
        self.steps[state][letter] = found = self._state(after)
        return found

    def match(self, word: str) -> tuple[int, int, int] | None:
        """Fewest edits, the term, and the letters of the word that stand for it; the first letter must be the term's own."""
        if word[:1] not in self.starts:
            return None
        if len(self.steps) > 50_000:
            self._reset()
        state, best = self.starts[word[0]], None
        for at, letter in enumerate(word):
            if at:
                after = self.steps[state].get(letter)
                state = self._step(state, letter) if after is None else after
            if not self.members[state]:
                break
            found = self.found[state]
            if found and (best is None or found[0] < best[0]):
                best = (*found, at + 1)
        return best


@dataclass
class ToxicityModel:
    """Terms with their weights, weights of misspelt forms seen in texts, and the logistic model."""

    terms: dict[str, float]
    forms: dict[str, float] = field(default_factory=dict)
    logistic: np.ndarray = field(default_factory=lambda: np.array([-20.0, 0.0, 0.0]))
    cache: WordCache | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "cache": None}

    def _hits(self, words: list[str]) -> list[tuple[float, str] | None]:
        """Weight and matched letters of each word, None for most."""
        names, found = [*self.terms], []
        for word in words:
            match = self.automaton.match(word)
            if match:
                edits, term, size = match
                form = word[:size]
                weight = self.terms[names[term]] if not edits else self.forms.get(form, self.terms[names[term]] / 2)
                match = (weight, form if edits else "")
            found.append(match)
        return found

    def read(self, text: str | None) -> tuple[float, int, dict[str, int], set[str]]:
        """Sum of the weights of all hits, number of words, misspelt forms with their counts, and the words that were hit."""
        if self.cache is None:
            self.automaton = TermAutomaton([*self.terms])
            self.cache = WordCache(self._hits)
        text = (text or "").lower()
        words = _WORDS.findall(text)
        distinct = set(words)
        self.cache.learn([distinct])
        hit = {w: h for w in distinct if (h := self.cache[w])}
        total, forms = 0.0, defaultdict(int)
        if hit:
            for match in _WORDS.finditer(text):
                if found := hit.get(match[0]):
                    weight, form = found
                    total += weight * (QUOTED if _reported(text, *match.span()) else 1)
                    if form:
                        forms[form] += 1
        return total, len(words), forms, {w for w, (weight, _) in hit.items() if weight > 0}

    def score(self, total: float, words: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(_inputs(np.array([total]), np.array([words])) @ self.logistic, -50, 50)))[0])


def _inputs(totals: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Inputs of the logistic model; the length of a text only matters where it has hits, as long texts meet some by chance."""
    return np.column_stack([np.ones(len(totals)), np.log1p(totals), np.where(totals > 0, np.log1p(words), 0)])


def _reported(text: str, start: int, end: int) -> bool:
    """Whether a term stands between quotation marks or near a word that reports speech."""
    before, after = text[max(0, start - WINDOW): start], text[end: end + WINDOW]
    return bool(_MARKS.search(before) and _MARKS.search(after)) or not REPORTING.isdisjoint(_WORDS.findall(before) + _WORDS.findall(after))


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Pick beginnings of words that tell toxic texts from clean ones, none inside another.

    ``counts`` has the toxic and clean texts that hold each beginning. The best evidence goes
    first, and of equal ones the longest. A weight is the logarithm of the odds.
    """

    def evidence(t: int, c: int) -> float:
        share = (t + c) / (toxic + clean)
        return t * np.log(t / (share * toxic)) + (c * np.log(c / (share * clean)) if c else 0)

    ranked = sorted(((evidence(t, c), len(p), p, t, c) for p, t, c in counts if t * clean > 5 * c * toxic), reverse=True)
    chosen: dict[str, float] = {}
    inside: set[str] = set()
    for found, _, term, t, c in ranked:
        if found < LEAST_EVIDENCE or len(chosen) == TERMS:
            break
        if term not in inside and not any(term[:n] in chosen for n in range(SHORTEST, len(term))):
            chosen[term] = float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1)))
            inside.update(term[:n] for n in range(SHORTEST, len(term) + 1))
    return chosen


def fit_logistic(inputs: np.ndarray, marks: np.ndarray, weights: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Newton steps with a small ridge; the weights restore how common toxic texts are."""
    found = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weights * (marks - chance)) - 0.01 * found
        bend = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(len(found))
        found = found + np.linalg.solve(bend, slope)
    return found


def learn_toxicity(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id", label_column: str = "toxic",
                   sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn from texts marked toxic (1) or clean (0), null marks left out.

    About ``sample`` toxic texts and three times as many clean ones are used, chosen by a hash
    of the id. Near copies count once. Without texts of both kinds every score is near 0.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("mark")).filter("mark in (0, 1)").distinct().join(
        docs.select(F.col(id_column).alias("_id")).distinct(), "_id", "left_semi")
    sizes = {r["mark"]: r["n"] for r in known.groupBy("mark").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    share = F.when(F.col("mark") == 1, 1e6 * sample / sizes[1]).otherwise(3e6 * sample / sizes[0])
    drawn = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(
        F.broadcast(known.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share)), "_id")      # some 4 * sample ids at most

    def family(batch: pa.RecordBatch) -> pa.RecordBatch:
        least = [int(x[0].view(np.int64)) if len(x := shingle_set((t or "").encode())) else None for t in batch.column(0).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], names=["text", "mark", "family"])

    texts = stored(map_slices(drawn.select("text", "mark"), family, "text string, mark int, family long").dropDuplicates(["family", "mark"]), "labelled")

    def beginnings(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = (defaultdict(int), defaultdict(int))
        for text, mark in zip(*(c.to_pylist() for c in batch.columns)):
            for term in {w[:n] for w in set(_WORDS.findall((text or "").lower())) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}:
                counts[mark][term] += 1
        names = [*{**counts[0], **counts[1]}]
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([counts[m][n] for n in names], pa.int64()) for m in (1, 0))],
                                          names=["term", "toxic", "clean"])

    held = {r["mark"]: r["n"] for r in texts.groupBy("mark").agg(F.count("*").alias("n")).collect()}
    toxic, clean = held.get(1, 0), held.get(0, 0)
    counted = map_slices(texts.select("text", "mark"), beginnings, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = counted.filter((F.col("toxic") >= 3) & (F.col("toxic") * clean > 5 * toxic * F.col("clean"))).orderBy(
        F.desc(F.col("toxic") * F.log((F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean))), "term").limit(50 * TERMS)
    model = ToxicityModel(choose_terms([tuple(r) for r in telling.collect()], toxic, clean))

    def described(given: ToxicityModel, schema: str) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(given)

        def read(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [shared.value.read(t) for t in batch.column(0).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(1), pa.array([f[0] for f in found]), pa.array([f[1] for f in found]),
                                               pa.array([[*f[2]] for f in found], pa.list_(pa.string()))], names=["mark", "total", "words", "forms"])

        return map_slices(texts.select("text", "mark"), read, schema)

    schema = "mark int, total double, words long, forms array<string>"
    seen = described(model, schema).select("mark", F.explode("forms").alias("form")).groupBy("form").agg(
        F.sum("mark").alias("toxic"), F.sum(1 - F.col("mark")).alias("clean")).filter("clean > 0").collect()      # spellings within one edit of a term
    model.forms = {r["form"]: max(0.0, float(np.log((r["toxic"] + 0.5) / (toxic + 1)) - np.log((r["clean"] + 0.5) / (clean + 1)))) for r in seen}
    rows = np.array([(r["mark"], r["total"], r["words"]) for r in described(model, schema).select("mark", "total", "words").collect()], float)
    marks = rows[:, 0]
    weights = np.where(marks == 1, sizes[1] / toxic, sizes[0] / clean) * len(rows) / sum(sizes.values())
    model.logistic = fit_logistic(_inputs(rows[:, 1], rows[:, 2]), marks, weights)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns, ``score`` (0 to 1) and ``terms``, the distinct words that were hit, in order.

    A null or empty text, like any without a hit, scores near 0. Whole texts are read, however
    long. Repeated rows and texts score the same; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(*keep, F.col(text_column).alias("_text"))
    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.read(t) for t in batch.column(len(keep)).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array([shared.value.score(f[0], f[1]) for f in found]),
                                           pa.array([sorted(f[3]) for f in found], pa.list_(pa.string()))], names=[*keep, "score", "terms"])

    return map_slices(texts, scored, f"{schema}, score double, terms array<string>")
