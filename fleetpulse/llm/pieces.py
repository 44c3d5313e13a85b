"""SentencePiece byte-pair encoding and decoding by vectorised merge rounds."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.frames import map_slices, shared_bytes
from fleetpulse.llm.word_cache import WordCache

SPACE = "▁"
_UNITS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_NONE = np.int32(2**30)


def piece_bytes(model: bytes) -> list[bytes]:
    """What each id of a model decodes to."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [b"" if library.is_control(i) else bytes([i - library.piece_to_id("<0x00>")]) if library.is_byte(i)
            else " ⁇ ".encode() if library.is_unknown(i)
            else library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(library.get_piece_size())]


def decode_ids(ids: list[int], pieces: list[bytes]) -> str:
    """Text of ids: pieces and bytes joined, without the space that encoding put in front."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


class PieceModel:
    """Pieces of a byte-pair model and its merges, without the library's encoder.

    Two neighbouring symbols merge if their joined text is a piece; the piece with the
    best score goes first, then the leftmost pair.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.plain = {library.id_to_piece(i): i for i in ids if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))}
        self.first_byte = library.piece_to_id("<0x00>")
        ranks = {s: r for r, s in enumerate(sorted({library.get_score(i) for i in self.plain.values()}, reverse=True))}
        pairs = {}
        for piece, i in self.plain.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in self.plain and piece[cut:] in self.plain:
                    pairs[self.plain[piece[:cut]] << 32 | self.plain[piece[cut:]]] = (ranks[library.get_score(i)], i)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int32)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int32)
        self.letters = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in self.plain.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.words = WordCache(lambda words: self.encode_units([w if w[:1] == "\n" else SPACE + w for w in words]))
        self.units = WordCache(self.encode_units)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbouring symbols; symbols outside the vocabulary are below 0."""
        keys = left.astype(np.int64) << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NONE), self.merged[at]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of every unit as little-endian 32-bit integers.

        All units advance together. In a round each unit merges its best pair: everywhere
        at once, left to right, unless a merge makes a pair that is as good; then only the
        leftmost place merges, so that the order stays that of one merge at a time. Units
        without a pair leave the arrays.
        """
        symbols = self.letters[np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), "<u4")]
        owner = np.repeat(np.arange(len(units), dtype=np.int32), np.fromiter(map(len, units), np.int64, len(units)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        last = np.append(owner[1:] != owner[:-1], True)
        ranks, merged = self._pairs(symbols, np.append(symbols[1:], -1))
        ranks[last] = _NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            open_units = best < _NONE
            if 4 * open_units.sum() < 3 * len(starts):      # finished units leave once they are a quarter
                live = np.repeat(open_units, sizes)
                done.append((owner[~live], symbols[~live]))
                owner, symbols, ranks, merged = owner[live], symbols[live], ranks[live], merged[live]
                continue
            at = np.flatnonzero(ranks == np.repeat(np.where(open_units, best, -1), sizes))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]      # of overlapping pairs, every other one
            leftmost = np.append(True, owner[at[1:]] != owner[at[:-1]])
            if not leftmost.all():
                new = merged[at]
                before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
                joined = np.append(-1, np.where(at[1:] == at[:-1] + 2, new[:-1], -1))   # the neighbour may have merged as well
                near = np.minimum.reduce([
                    np.where(owner[before] == owner[at], self._pairs(symbols[before], new)[0], _NONE),
                    self._pairs(joined, new)[0],
                    np.where((owner[after] == owner[at]) & (at + 2 < len(symbols)), self._pairs(new, symbols[after])[0], _NONE)])
                early = np.zeros(owner[-1] + 1, bool)
                early[owner[at[near <= ranks[at]]]] = True
                at = at[leftmost | ~early[owner[at]]]
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, owner, ranks, merged, changed = symbols[keep], owner[keep], ranks[keep], merged[keep], changed[keep]
            again = np.flatnonzero(changed | np.append(changed[1:], False))
            after = np.minimum(again + 1, len(symbols) - 1)
            fresh, ranks_of = self._pairs(symbols[again], symbols[after]), (again + 1 < len(symbols)) & (owner[after] == owner[again])
            ranks[again], merged[again] = np.where(ranks_of, fresh[0], _NONE), fresh[1]
        if not units:
            return []
        owner, symbols = (np.concatenate(x) for x in zip(*done)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        symbols, ends = symbols[order].astype("<i4"), np.cumsum(np.bincount(owner, minlength=len(units)))
        flat, starts = symbols.tobytes(), np.append(0, ends[:-1])
        unknown = np.zeros(len(units), bool)
        unknown[owner[order][symbols < 0]] = True
        return [self._with_bytes(symbols[a:b]) if odd else flat[4 * a: 4 * b] for a, b, odd in zip(starts.tolist(), ends.tolist(), unknown.tolist())]

    def _with_bytes(self, symbols: np.ndarray) -> bytes:
        """Replace characters outside the vocabulary by the pieces of their UTF-8 bytes."""
        ids = []
        for symbol in symbols.tolist():
            ids += [symbol] if symbol >= 0 else [self.first_byte + b for b in chr(-1 - symbol).encode("utf-8", "replace")]
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts. No piece joins a line break, or a space to what is before it, so texts are cut there."""
        cuts = []
        for text in texts:
            if SPACE in text or "  " in text or text[:1] == " ":     # several spaces belong to the word behind them
                cuts.append((self.units, _UNITS.findall(SPACE + text.replace(" ", SPACE))))
            else:
                cuts.append((self.words, text.replace("\n", " \n").split(" ") if text else []))
        for cache in (self.words, self.units):
            cache.learn([cut for owner, cut in cuts if owner is cache])
        return [b"".join(map(cache.__getitem__, cut)) for cache, cut in cuts]

    def forget(self) -> None:
        """Drop the words learnt so far."""
        self.words.clear()
        self.units.clear()


@lru_cache(maxsize=1)
def _model(content: bytes) -> PieceModel:
    return PieceModel(content)


@lru_cache(maxsize=1)
def _decoder(content: bytes) -> list[bytes]:
    return piece_bytes(content)


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and ``piece_ids`` of every whole text; a null text counts as empty and has none."""
    content = shared_bytes(docs.sparkSession, model_path)
    texts = docs.select(*keep, F.coalesce(text_column, F.lit("")).alias("_text"))
    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _model(content.value).encode(batch.column(len(keep)).to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], ids], names=[*keep, "piece_ids"])

    # Spark keeps Python workers for later tasks, which should not find them full of words.
    return map_slices(texts, encoded, f"{schema}, piece_ids array<int>", done=lambda: _model(content.value).forget())


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``piece_ids``."""
    content = shared_bytes(encoded.sparkSession, model_path)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        pieces = _decoder(content.value)
        return ids.map(lambda x: decode_ids(x, pieces))

    return encoded.withColumn("decoded", decoded("piece_ids"))
