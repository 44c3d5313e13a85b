"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into vocabulary pieces in many ways. Its probability in a language is
the sum over all of them of the product of the piece probabilities, which a forward pass
over the word computes. A text gets the language under which its words are most likely.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.frames import map_slices
from fleetpulse.llm.word_cache import WordCache

UNKNOWN = "und"
SAMPLE_TEXTS = 400
LONGEST_PIECE, LONGEST_WORD = 6, 24      # 24 letters that were never seen still have a chance above the least double
_WORDS = re.compile(r"[^\W\d_]+")
_SCALE = 16.0       # per character, keeps products of probabilities within range


def public_vocabulary(model_path: str) -> list[str]:
    """Lower-case pieces of a SentencePiece model, up to six characters."""
    with open(model_path, "rb") as file:
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    pieces = {library.id_to_piece(i).lower().replace("▁", "") for i in range(library.get_piece_size()) if not library.is_byte(i)}
    return sorted(p for p in pieces if _WORDS.fullmatch(p) and len(p) <= LONGEST_PIECE)


@dataclass
class PieceLanguages:
    """Probability of every piece (and, last, of an unknown letter) in every language."""

    languages: list[str]
    pieces: dict[str, int]
    chances: np.ndarray
    cache: WordCache | None = field(default=None, repr=False)

    def lattice(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """All pieces inside all words as arrays of end, word, start and piece, by end and word."""
        rows = []
        get, unknown = self.pieces.get, len(self.pieces)
        for at, word in enumerate(words):
            for end in range(1, len(word) + 1):
                for start in range(max(0, end - LONGEST_PIECE), end):
                    piece = get(word[start:end])
                    if piece is not None:
                        rows.append((end, at, start, piece))
                    elif start == end - 1:
                        rows.append((end, at, start, unknown))
        ends, owners, starts, pieces = np.array(rows, np.int32).reshape(-1, 4).T
        order = np.lexsort((owners, ends))
        return ends[order], owners[order], starts[order], pieces[order]

    def forward(self, lattice: tuple[np.ndarray, ...], sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Summed probability, by word and position, of everything before that position."""
        ends, owners, starts, pieces = lattice
        reached = np.zeros((len(sizes), int(sizes.max()) + 1, chances.shape[1]))
        reached[:, 0] = 1
        cuts = np.searchsorted(ends, np.arange(1, reached.shape[1]))
        for end, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(ends))), 1):
            who = owners[a:b]
            parts = reached[who, starts[a:b]] * chances[pieces[a:b]] * (_SCALE ** (end - starts[a:b]))[:, None]
            heads = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
            reached[who[heads], end] = np.add.reduceat(parts, heads)
        return reached

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, up to one constant for all languages."""
        sizes = np.array([len(w) for w in words])
        reached = self.forward(self.lattice(words), sizes, self.chances)
        return np.log(reached[np.arange(len(words)), sizes])

    def text_scores(self, texts: list[str | None]) -> np.ndarray:
        """Summed scores of the words of each text; longer words count in stretches of 24 letters."""
        if self.cache is None:
            self.cache = WordCache(self.word_scores)
        cut = [[w for w in _WORDS.findall((t or "").lower())] for t in texts]
        cut = [[w[i: i + LONGEST_WORD] for w in ws for i in range(0, len(w), LONGEST_WORD)] if any(len(w) > LONGEST_WORD for w in ws) else ws for ws in cut]
        self.cache.learn(cut)
        return np.array([np.sum(list(map(self.cache.__getitem__, ws)), axis=0) if ws else np.zeros(len(self.languages)) for ws in cut])

    def __getstate__(self):
        return {**self.__dict__, "cache": None}


def fit_pieces(counts: dict[str, dict[str, int]], vocabulary: list[str], rounds: int = 3) -> PieceLanguages:
    """Estimate piece probabilities by expectation maximisation; ``counts`` has words by language.

    A round adds up how often each piece is used over all segmentations, by the chance of
    each. One more count for every piece keeps unseen ones possible. Longer words count in
    stretches of 24 letters, as they do in scores.
    """
    names = sorted(counts)
    pieces = {p: i for i, p in enumerate(vocabulary)}
    model = PieceLanguages(names, pieces, np.full((len(pieces) + 1, len(names)), 1 / (len(pieces) + 1)))
    for column, name in enumerate(names):
        stretches: Counter[str] = Counter()
        for word, n in counts[name].items():
            for at in range(0, len(word), LONGEST_WORD):
                stretches[word[at: at + LONGEST_WORD]] += n
        words = list(stretches)
        if not words:
            continue
        weights, sizes = np.array([stretches[w] for w in words], float), np.array([len(w) for w in words])
        edges = model.lattice(words)
        ends, owners, starts, used = edges
        back_order = np.lexsort((owners, sizes[owners] - starts))
        mirrored = tuple(x[back_order] for x in (sizes[owners] - starts, owners, sizes[owners] - ends, used))
        for _ in range(rounds):
            chances = model.chances[:, [column]]
            ahead, behind = model.forward(edges, sizes, chances)[..., 0], model.forward(mirrored, sizes, chances)[..., 0]
            share = ahead[owners, starts] * behind[owners, sizes[owners] - ends] * chances[used, 0] * _SCALE ** (ends - starts) / ahead[owners, sizes[owners]]
            total = np.bincount(used, share * weights[owners], len(pieces) + 1) + 0.1
            model.chances[:, column] = total / total.sum()
    return model


def learn_languages(docs: DataFrame, vocabulary: list[str], text_column: str = "text", language_column: str = "lang",
                    id_column: str = "doc_id", sample: int = SAMPLE_TEXTS) -> PieceLanguages:
    """Learn from about ``sample`` texts of each language, chosen by a hash of the id."""
    known = docs.filter(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language_column).agg(F.count("*")).collect()}
    if not sizes:
        return fit_pieces({}, vocabulary)
    total = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col(language_column)]
    drawn = known.filter(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < 1e6 * sample / total)
    words = drawn.select(language_column, F.explode(F.regexp_extract_all(F.lower(text_column), F.lit(r"\p{L}+"), F.lit(0))).alias("_word"))
    counts: dict[str, dict[str, int]] = {name: {} for name in sizes}
    for name, word, n in words.groupBy(language_column, "_word").agg(F.count("*")).collect():
        counts[name][word] = n
    return fit_pieces(counts, vocabulary)


def identify_languages(docs: DataFrame, model: PieceLanguages, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and ``score``, its share of the likelihood over all languages.

    A null text and one without a letter are ``und`` with score 0. Of equally likely
    languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(*keep, F.when(F.regexp_like(text_column, F.lit(r"\p{L}")), F.col(text_column)).alias("_text"))
    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)

    def identified(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, content = shared.value, batch.column(len(keep)).to_pylist()
        names, scores = [UNKNOWN] * len(content), np.zeros(len(content))
        if content and known.languages:
            found = known.text_scores(content)
            best = found.argmax(1)
            chance = 1 / np.exp(found - found.max(1, keepdims=True)).sum(1)
            for at, text in enumerate(content):
                if text is not None:
                    names[at], scores[at] = known.languages[best[at]], chance[at]
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(names), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    return map_slices(texts, identified, f"{schema}, lang_pred string, score double")
