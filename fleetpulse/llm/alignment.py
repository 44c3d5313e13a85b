"""Alignment of the tokens of two tokenizers, and how many texts hold each pair of aligned tokens.

Two token sequences of one text are cut wherever a token of both ends at the same byte. The
pieces between are groups; inside a group every token of one side is linked to every token
of the other.

Any byte range of a text gives a fragment: an open head up to the first common end, closed
groups, and an open tail. Joining neighbouring fragments is associative, so that the ranges
of a very long text are encoded by different tasks and joined in any order, as a tree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.frames import map_slices, shared_bytes, stored
from fleetpulse.llm.word_cache import WordCache

RANGE_CHARS = 65_536        # longer texts are encoded in ranges of about this size
JOINED_RANGES = 16
BROADCAST_PAIRS = 2_000_000
PAIR_BITS = 15              # a pair is one integer: first id << 15 | second id
SMALL_GROUP = 4_096         # links; the pairs of larger groups are counted instead of listed
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""      # where the byte-level tokenizer cuts texts
_CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")       # no token of either tokenizer reaches over these places
_SPACES = re.compile(r"\s\s|\0| \Z")            # without these, every space and line break is such a place
_PARTS = "ok boolean, head string, closed string, tail string, n_a long, n_b long, pairs array<int>, times array<long>"
_DONE = "groups string, n_a long, n_b long, n_groups long, n_links long, pairs array<int>, times array<long>"

Group = tuple[list[int], list[int]]
Pairs = tuple[np.ndarray, np.ndarray]       # distinct pairs in order, and how often each is linked
_NO_PAIRS = (np.empty(0, np.int32), np.empty(0, np.int64))


def group_text(group: Group) -> str:
    return "|".join(",".join(map(str, side)) for side in group)


def group_pairs(group: Group) -> Pairs:
    first, second = (np.unique(np.array(side, np.int32), return_counts=True) for side in group)
    return (first[0][:, None] << PAIR_BITS | second[0]).ravel(), np.outer(first[1], second[1]).ravel().astype(np.int64)


def added(*found: Pairs) -> Pairs:
    """Sum up the times of equal pairs."""
    pairs, times = (np.concatenate(x) for x in zip(*found))
    if not len(pairs):
        return _NO_PAIRS
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order]
    heads = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[heads], np.add.reduceat(times, heads)


@dataclass
class Fragment:
    """Tokens that end in one byte range of a text; without a common end there is only a head."""

    head: Group
    tail: Group | None = None
    closed: str = ""                    # groups between, joined by semicolons
    pairs: Pairs = field(default=_NO_PAIRS)     # links of the closed groups

    def joined(self, after: Fragment) -> Fragment:
        """The fragment of both byte ranges; ``after`` follows directly."""
        if self.tail is None:
            return Fragment(_chain(self.head, after.head), after.tail, after.closed, after.pairs)
        between = _chain(self.tail, after.head)
        if after.tail is None:
            return Fragment(self.head, between, self.closed, self.pairs)
        closed = ";".join(filter(None, [self.closed, group_text(between) if between[0] else "", after.closed]))
        return Fragment(self.head, after.tail, closed, added(self.pairs, group_pairs(between), after.pairs))

    def whole(self) -> Fragment:
        """Close the head and the tail of a complete text, so that ``closed`` has all its groups."""
        edge = Fragment(([], []), ([], []))
        return edge.joined(self).joined(edge)


def _chain(left: Group, right: Group) -> Group:
    return left[0] + right[0], left[1] + right[1]


class TokenPair:
    """Both tokenizers, and what they make of every stretch of text between two cuts."""

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes):
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]        # bytes that byte-level entries write as themselves
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        library = tokenizers.Tokenizer.from_str(byte_tokenizer.decode())
        special = {t.content for t in library.get_added_tokens_decoder().values()}
        entries = {bytes(map(letters.__getitem__, entry)): i for entry, i in library.get_vocab().items() if entry not in special}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=entries, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        name = self.pieces.id_to_piece
        self.spelt = ({i: b for b, i in entries.items()},
                      {i: bytes([int(name(i)[3:5], 16)]) if self.pieces.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.pieces.get_piece_size())})
        self.sizes = [np.array([len(side.get(i, b"")) for i in range(1 + max(side))]) for side in self.spelt]
        self.names = [[np.array([f"{i}{mark}" for i in range(1 + max(side))], object) for mark in (",", end)] for side, end in zip(self.spelt, "|;")]
        self.cache = WordCache(self._aligned, 250_000)

    def _aligned(self, stretches: list[str]) -> list[tuple | None]:
        """Groups, token counts and linked pairs of stretches; None where the bytes of the tokens are not the text."""
        first = [*map(self.byte_level.encode_ordinary, stretches)]
        second = self.pieces.encode([s.removeprefix(" ") for s in stretches], num_threads=1)
        second = [ids[1:] if s[:1] == "\n" else ids for s, ids in zip(stretches, second)]      # less the space that the model adds
        raw = [s.encode() for s in stretches]
        counts = np.array([[*map(len, first)], [*map(len, second)]])
        ids = [np.fromiter(chain.from_iterable(side), np.int32, n) for side, n in zip((first, second), counts.sum(1).tolist())]
        good = self._spells(ids, counts, raw)
        if not good.all():
            ids = [x[np.repeat(good, n)] for x, n in zip(ids, counts)]
            counts = counts * good
        if not len(ids[0]):
            return [None] * len(stretches)
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids)]
        last = [mine[np.minimum(np.searchsorted(mine, own), len(mine) - 1)] == own for own, mine in (ends, ends[::-1])]     # tokens that end a group
        groups = [np.cumsum(x) - x for x in last]
        widths = [np.bincount(g) for g in groups]
        named = np.concatenate([np.where(done, table[1][x], table[0][x]) for table, done, x in zip(self.names, last, ids)])
        named = named[np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")].tolist()
        links = widths[0] * widths[1]
        listed = np.where(links <= SMALL_GROUP, widths[1], 0)[groups[0]]        # partners of each first token
        starts = np.cumsum(widths[1]) - widths[1]
        partner = np.arange(listed.sum()) - np.repeat(np.cumsum(listed) - listed - starts[groups[0]], listed)
        pairs = np.repeat(ids[0], listed) << PAIR_BITS | ids[1][partner]
        text_ends, first_ends = np.cumsum(counts.sum(0)).tolist(), np.cumsum(counts[0])
        pair_ends = np.append(0, np.cumsum(listed))[first_ends].tolist()
        large: dict[int, list[Pairs]] = {}
        for group in np.flatnonzero(links > SMALL_GROUP).tolist():
            owner = int(np.searchsorted(first_ends, np.searchsorted(groups[0], group), "right"))
            large.setdefault(owner, []).append(group_pairs(tuple(x[g == group] for x, g in zip(ids, groups))))
        found, at, start, flat = [], 0, 0, pairs.tobytes()
        for i, (ok, a, b, end, stop) in enumerate(zip(good.tolist(), *counts.tolist(), text_ends, pair_ends)):
            found.append(("".join(named[at:end]), a << 32 | b, flat[4 * start: 4 * stop], large.get(i)) if ok else None)
            at, start = end, stop
        return found

    def _spells(self, ids: list[np.ndarray], counts: np.ndarray, raw: list[bytes]) -> np.ndarray:
        """Whether the tokens of both sides spell each stretch."""
        spelt = [b"".join(map(side.__getitem__, x.tolist())) for side, x in zip(self.spelt, ids)]
        ends = [np.append(0, np.cumsum(size[x]))[np.cumsum(n)] for size, x, n in zip(self.sizes, ids, counts)]
        whole = np.cumsum([*map(len, raw)])
        if spelt[0] == spelt[1] == b"".join(raw) and all((e == whole).all() for e in ends):
            return np.ones(len(raw), bool)
        starts = [np.append(0, e[:-1]).tolist() for e in ends]
        return np.array([spelt[0][a:b] == text == spelt[1][c:d] for text, a, b, c, d in zip(raw, starts[0], ends[0].tolist(), starts[1], ends[1].tolist())])

    def align(self, texts: list[str]) -> list[tuple[str, int, int, np.ndarray, np.ndarray] | None]:
        """Groups, token counts, linked pairs and times of texts that start with a space or line break."""
        cut = [_CUTS.split(text) if _SPACES.search(text) else text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:] for text in texts]
        self.cache.learn(cut)
        found = []
        for stretches in cut:
            parts = [self.cache[s] for s in stretches]
            if None in parts:
                found.append(None)
                continue
            groups, sizes, pairs, large = zip(*parts)
            size, listed = sum(sizes), np.sort(np.frombuffer(b"".join(pairs), np.int32))
            heads = np.flatnonzero(np.append(True, listed[1:] != listed[:-1])) if len(listed) else np.empty(0, np.int64)
            linked = listed[heads], np.diff(np.append(heads, len(listed)))
            if any(large):
                linked = added(linked, *chain.from_iterable(filter(None, large)))
            found.append(("".join(groups)[:-1], size >> 32, size & 0xFFFFFFFF, *linked))
        return found


@lru_cache(maxsize=1)
def _tokenizers(byte_tokenizer: bytes, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_tokenizer, piece_model)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays) if arrays else [], kind))


def _results(found: list[tuple | None]) -> list[pa.Array]:
    found = [x or ("", 0, 0, *_NO_PAIRS) for x in found]
    counts = [[x[1] for x in found], [x[2] for x in found], [x[0].count("|") for x in found], [int(x[4].sum()) for x in found]]
    return [pa.array([x[0] for x in found]), *(pa.array(c, pa.int64()) for c in counts),
            _lists([x[3] for x in found], pa.int32()), _lists([x[4] for x in found], pa.int64())]


def _group(text: str) -> Group:
    return tuple([int(x) for x in side.split(",") if x] for side in text.split("|"))


def _split(found: tuple | None) -> dict:
    """The fragment of one range as a row; its first group stays open, as the range before may end inside it."""
    if not found:
        return {"ok": False}
    head, _, closed = found[0].partition(";")
    pairs, times = group_pairs(_group(head))
    pairs, times = added(found[3:], (pairs, -times))
    return {"ok": True, "head": head, "closed": closed, "tail": "|", "n_a": found[1], "n_b": found[2],
            "pairs": pairs[times > 0], "times": times[times > 0]}


def _fragment(row: dict) -> Fragment:
    return Fragment(_group(row["head"]), None if row["tail"] is None else _group(row["tail"]), row["closed"],
                    (np.array(row["pairs"], np.int32), np.array(row["times"], np.int64)))


def _joined_rows(rows: list[dict]) -> dict:
    """Join the fragments of neighbouring ranges, given in order."""
    if not all(r["ok"] for r in rows):
        return {"ok": False}
    parts = [*map(_fragment, rows)]
    while len(parts) > 1:
        parts = [a.joined(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
    one = parts[0]
    return {"ok": True, "head": group_text(one.head), "closed": one.closed, "tail": None if one.tail is None else group_text(one.tail),
            "n_a": sum(r["n_a"] for r in rows), "n_b": sum(r["n_b"] for r in rows), "pairs": one.pairs[0], "times": one.pairs[1]}


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Align the tokens of every whole text; returns the ``keep`` columns and what is linked.

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2``; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` count tokens, groups and linked occurrences. ``pairs`` has
    every linked pair of ids once, as ``first << 15 | second``, and ``times`` its links.

    The byte-level tokenizer reads the text behind a space, which the piece model adds by
    itself. Null and empty texts, and those whose tokens do not spell the same bytes, have no
    tokens: zeros, an empty text and empty lists. Texts of more than 65,536 characters are
    encoded in ranges by many tasks. Repeated rows each get their result.
    """
    spark = docs.sparkSession
    first, second = shared_bytes(spark, byte_tokenizer), shared_bytes(spark, piece_model)
    texts = docs.select(*keep, F.col(text_column).alias("_text"))
    kept = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    names = [part.split()[0] for part in _DONE.split(", ")]

    def aligned(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(len(keep)).to_pylist()
        found = iter(_tokenizers(first.value, second.value).align([" " + t for t in column if t]))
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *_results([next(found) if t else None for t in column])], names=[*keep, *names])

    long = F.coalesce(F.length("_text") > RANGE_CHARS, F.lit(False))
    short = map_slices(texts.filter(~long), aligned, f"{kept}, {_DONE}", rows=300)

    def ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text, start, part = " " + text, 0, 0
            while start < len(text):
                cut = _CUTS.search(text, start + RANGE_CHARS)
                end = cut.start() if cut else len(text)
                rows.append({"_row": row, "part": part, "stretch": text[start:end]})
                start, part = end, part + 1
        return pa.RecordBatch.from_pylist(rows, pa.schema([("_row", pa.int64()), ("part", pa.int64()), ("stretch", pa.string())]))

    fields = [part.split()[0] for part in _PARTS.split(", ")]
    kinds = pa.schema([("_row", pa.int64()), ("part", pa.int64()), ("ok", pa.bool_()), *((f, pa.string()) for f in fields[1:4]), ("n_a", pa.int64()), ("n_b", pa.int64()),
                       ("pairs", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    def fragments(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _tokenizers(first.value, second.value).align(batch.column(2).to_pylist())
        return pa.RecordBatch.from_pylist([{"_row": r, "part": p, **_split(x)} for r, p, x in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(), found)], kinds)

    def joined(group: pa.Table) -> pa.Table:
        rows = group.sort_by("part").to_pylist()
        return pa.Table.from_pylist([{"_row": rows[0]["_row"], "part": rows[0]["part"] // JOINED_RANGES, **_joined_rows(rows)}], kinds)

    def closed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for r in batch.to_pylist():
            if r["ok"]:
                whole = _fragment(r).whole()
            found.append((whole.closed, r["n_a"], r["n_b"], *whole.pairs) if r["ok"] else None)
        return pa.RecordBatch.from_arrays([batch.column(0), *_results(found)], names=["_row", *names])

    tall = stored(texts.filter(long).withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    cut = stored(map_slices(tall.select("_row", "_text"), ranges, "_row long, part long, stretch string"), "text-ranges")
    parts = map_slices(cut.repartition("_row", "part"), fragments, f"_row long, part long, {_PARTS}")
    last = cut.agg(F.max("part")).first()[0] or 0
    while last:
        parts = parts.groupBy("_row", F.floor(F.col("part") / JOINED_RANGES)).applyInArrow(joined, f"_row long, part long, {_PARTS}")
        last //= JOINED_RANGES
    whole = map_slices(parts, closed, f"_row long, {_DONE}")
    return short.unionByName(tall.drop("_text").join(whole, "_row").drop("_row"))


def with_support(aligned: DataFrame) -> DataFrame:
    """Add how far the links of each text agree with those of all texts.

    The support of a pair is the number of rows that have it linked. ``count_sum`` adds it up
    over the links of a text; ``n_best`` counts the links whose support is the highest that
    their first id has with any second id, ties included. Both are 0 without links.

    ``aligned`` must have ``pairs`` and ``times``; it is written once, and both columns are
    left out of the result.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("support")).withColumn(
        "best", F.col("support") == F.max("support").over(Window.partitionBy(F.shiftright("pair", PAIR_BITS)))), "pairs")
    known = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts        # beyond that size both sides are shuffled
    links = rows.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times"))).join(known, "pair")
    sums = links.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("support")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
