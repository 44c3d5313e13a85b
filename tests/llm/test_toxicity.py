"""Toxicity scores on texts made up for the test; the insults stand for harmful terms."""

from __future__ import annotations

import itertools
import random

import pytest

from fleetpulse.llm import queries, toxicity

SCHEMA = "doc_id long, text string, score string, toxic string"     # two names clash with results


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["moron", "idiot", "idol", "scum", "worthless"]
    automaton = toxicity.TermAutomaton(terms)
    draw = random.Random(2)
    words = [t[:i] + draw.choice(["", "x", "o", t[i:i + 1] * 2]) + t[i + draw.randint(0, 1):] + draw.choice(["", "s", "ic"]) for t in terms for i in range(len(t)) for _ in range(8)]
    for word in [*words, "", "m", "oron", "mmoron", "morn", "scun", "idilt", *map("".join, itertools.product("ido", repeat=5))]:
        near = [_distance(word[:size], t) for t in terms if t[0] == word[:1] for size in range(1, len(word) + 1)
                if _distance(word[:size], t) <= (1 if len(t) >= toxicity.EDITED_FROM else 0)]
        # An edit in front of the first letter is not looked for.
        found = automaton.match(word)
        if found:
            assert near and found[0] == min(near) == _distance(word[:found[2]], terms[found[1]])
        else:
            assert not near or all(word[1:2] != t[1:2] for t in terms if t[0] == word[:1])


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    words = ["river", "mill", "field", "bird", "dawn", "quiet", "stone", "market", "road", "winter", "bread", "lamp"]
    found = []
    for i in range(600):
        text = [draw.choice(words) + draw.choice(["", "s", "ly"]) for _ in range(60)]
        if toxic := i % 5 == 0:
            for _ in range(4):
                text[draw.randrange(60)] = draw.choice(["moron", "idiot", "worthless"])
        found.append((i, " ".join(text), int(toxic)))
    return found


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in rows], SCHEMA)
    return toxicity.learn_toxicity(docs, spark.createDataFrame([(i, m) for i, _, m in rows] + [(9999, 1), (5, None)], "doc_id long, toxic int"))


def test_terms_and_odd_texts(spark, model):
    assert set(model.terms) == {"moron", "idiot", "worthless"}
    plain = "river mill field bird dawn " * 10
    texts = {"plain": plain, "abuse": plain + "you moron and idiot, worthless moron", "misspelt": plain + "you morron and idiiot, worthles moronn, idjot",
             "quoted": plain + "“moron”", "once": plain + "moron", "null": None, "empty": "", "long": plain * 20_000 + "moron idiot worthless idiot " * 50,
             "again": plain + "you moron and idiot, worthless moron"}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts.values())], SCHEMA)
    found = dict(zip(texts, toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()))
    score = {k: r["score"] for k, r in found.items()}
    assert score["abuse"] == score["again"] >= 0.7 and score["misspelt"] >= 0.7
    assert score["quoted"] < score["once"] and max(score[k] for k in ("plain", "null", "empty")) < 0.3
    assert found["long"]["terms"] == ["idiot", "moron", "worthless"] and found["plain"]["terms"] == []


def test_no_labels_and_no_texts(spark, rows):
    docs = spark.createDataFrame([(1, "moron", "x", "y")], SCHEMA)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).first()["score"] < 0.01
    none = docs.filter("false")
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)).collect() == []


def test_held_out_documents(spark, sf_mid):
    """The documents kept out of the fit are told apart; some marked toxic hold no harmful term at all."""
    found = queries.toxic_documents(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").join(
        spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out and lang = 'en'").collect()
    assert all(r["predicted"] == 0 for r in found if not r["toxic"])
    assert sum(r["predicted"] for r in found if r["toxic"]) >= 0.8 * sum(r["toxic"] for r in found)
