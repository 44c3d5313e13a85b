"""Secrets in texts: a trigram index picks candidates for each rule, expressions find the spans.

Everything here is DataFrame expressions. A rule is a regular expression in the syntax
that Python and Java share; letters in its fixed parts match as written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.frames import stored


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters; others are dropped after matching."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"
BLOCK = 128  # spans handled at once; arrays and texts that grow are copied at every step, so they must stay short
_GAP = "\0"  # stands for text that a pattern leaves open


def _fixed_texts(nodes) -> list[str]:
    """Texts that a parsed pattern can match, with a gap wherever it leaves more than a few choices."""
    found = [""]
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            options = [chr(value)]
        elif name == "SUBPATTERN":
            options = _fixed_texts(value[-1])
        elif name == "BRANCH":
            options = [text for branch in value[1] for text in _fixed_texts(branch)]
        elif name == "IN" and len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value):
            options = [chr(v) for _, v in value]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and len(inner := _fixed_texts(value[2])) == 1:
            options = ["", *inner]
        elif name == "MAX_REPEAT" and value[0] > 0:
            options = [text + _GAP for text in _fixed_texts(value[2])]
        else:
            options = [_GAP]
        found = [a + b for a in found for b in (options if len(found) * len(options) <= 64 else [_GAP])]
    return found


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Boolean query that every match satisfies: all trigrams of at least one list.

    Trigrams are in lower case, like the index. None means that some match has no
    trigram for certain, so the rule has to read all texts.
    """
    query = []
    for text in _fixed_texts(regex_parser.parse(pattern)):
        grams = {run[i: i + 3].lower() for run in text.split(_GAP) for i in range(len(run) - 2)}
        if not grams:
            return None
        query.append(sorted(grams))
    return query


def candidates(texts: DataFrame, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Look the rules up in an inverted index; returns ``text_key, kinds``.

    The index maps a trigram to the keys of the texts that hold it; only trigrams that a
    rule asks for get postings. A text is a candidate if, for one alternative of the rule,
    it is in the postings of all trigrams. The key is a hash of the text, so equal texts
    share their postings; if two texts ever shared a key, both would just be candidates.
    """
    queries = [(r.kind, at, grams) for r in rules for at, grams in enumerate(trigram_query(r.pattern) or [])]
    wanted = sorted({gram for *_, grams in queries for gram in grams})
    asked = texts.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(gram).alias("gram"), F.lit(kind).alias("kind"), F.lit(at).alias("way"),
                 F.lit(1 << bit).cast("long").alias("bit"), F.lit((1 << len(grams)) - 1).cast("long").alias("all_bits"))
        for kind, at, grams in queries for bit, gram in enumerate(grams)))))
    held = texts.select(F.xxhash64(text).alias("text_key"), F.lower(text).alias("_low"))
    postings = held.select("text_key", F.explode(F.array_compact(F.array(*(
        F.when(F.contains("_low", F.lit(gram)), F.lit(gram)) for gram in wanted)))).alias("gram"))
    met = postings.join(F.broadcast(asked), "gram").groupBy("text_key", "kind", "way").agg(
        F.bit_or("bit").alias("bits"), F.first("all_bits").alias("all_bits"))
    return met.filter("bits = all_bits").groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and use it several times, also within lambdas."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` items."""
    return _with(values, lambda all_values: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), F.lit(BLOCK)),
                                                        lambda at: F.slice(all_values, at, F.lit(BLOCK))))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule as structs; positions add up the lengths of the matches and of the texts between."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["all"]), F.lit(0))
        fits = F.length(part["value"]) >= max(1, rule.least)
        return F.struct(end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span(start, end)))).otherwise(done["spans"]).alias("spans"))

    def joined(blocks: Column) -> Column:
        """Move the spans of each block behind the text of the blocks before it."""
        starts = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), lambda done, block: F.struct(
            (done["at"] + block["at"]).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts")), lambda done: done["starts"])
        return F.flatten(F.zip_with(blocks, starts, lambda block, by: F.transform(block["spans"], lambda s: span(s["start"] + by, s["end"] + by))))

    found = _with(F.transform(_blocks(parts), lambda block: F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)), joined)
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: the spans of all rules in order, as structs of start, rank, end and kind.

    Positions count characters from 0 and ends are exclusive. Spans of one rule never
    overlap, those of different rules may. A null text has none.
    """
    hits = stored(candidates(docs, text_column, rules), "candidates")    # a plain table, so that the join can split many equal texts
    joined = docs.withColumn("_key", F.xxhash64(text_column)).join(
        hits.select(F.col("text_key").alias("_key"), F.col("kinds").alias("_kinds")).hint("shuffle_hash"), "_key", "left")
    text = F.coalesce(text_column, F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = [_spans(text, rule, at) if trigram_query(rule.pattern) is None else
             F.when(F.array_contains("_kinds", rule.kind), _spans(text, rule, at)).otherwise(none) for at, rule in enumerate(rules)]
    return joined.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_key", "_kinds")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every span replaced; overlapping spans count as one."""

    def replaced(done: Column, block: Column) -> Column:
        """Add the text from where the last block ended to the end of this one."""
        first = done["at"]

        def step(passed: Column, span: Column, part: Column) -> Column:
            between = F.substring(part, passed["at"] - first + 1, span["start"] - passed["at"])
            out = F.when(span["start"] >= passed["at"], F.concat(passed["out"], between, F.lit(mask))).otherwise(passed["out"])
            return F.struct(out.alias("out"), F.greatest(passed["at"], span["end"]).alias("at"))

        length = F.greatest(F.array_max(F.transform(block, lambda s: s["end"])) - first, F.lit(0))
        here = _with(F.substring(text, first + 1, length), lambda part: F.aggregate(
            block, F.struct(F.lit("").alias("out"), first.alias("at")), lambda passed, span: step(passed, span, part)))
        return _with(here, lambda new: F.struct(F.concat(done["out"], F.array(new["out"])).alias("out"), new["at"].alias("at")))

    whole = F.aggregate(_blocks(spans), F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("at")), replaced,
                        lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
