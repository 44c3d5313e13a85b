"""Vector groups against all pairs, components, and the corpus pipeline on made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from fleetpulse.llm import pieces
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.frames import stored
from fleetpulse.llm.small_world import SmallWorld
from fleetpulse.llm.vector_duplicates import near_vectors


def test_vector_groups_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(300, 16))
    near = base[:40].repeat(6, 0) + draw.normal(size=(240, 16)) * 0.12
    vectors = np.concatenate([base, near, base[:5] * 3, base[:3]])
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(50):
        group = np.where(links, group[None, :], 10**6).min(1)
    wanted = {i: (int(links[i].sum()) - 1, int(group[i])) for i in range(len(unit))} | {i: (0, i) for i in range(900, 906)}
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == wanted
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_audit_counts_links_to_other_vectors_only():
    class Narrow(SmallWorld):
        """Finds nothing but the queries themselves with a beam under 64."""

        def within(self, queries, least, beam):
            who, found = super().within(queries, least, beam)
            sure = (beam >= 64) | (np.einsum("nd,nd->n", queries[who], self.vectors[found]) > 0.9999)
            return who[sure], found[sure]

    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 32))
    vectors[300:] = vectors[:300] + draw.normal(size=(300, 32)) * 0.1
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    built = SmallWorld.build(vectors[draw.permutation(600)])
    own = np.arange(600)
    assert built.audited_beam(built.vectors, own, 0.9, 0.99) < 64
    assert Narrow(built.vectors, built.heights, built.links).audited_beam(built.vectors, own, 0.9, 0.99) == 64
    assert built.audited_beam(built.vectors[:50], own[:50], 0.9, 0.99) == 128        # too few links to trust less


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 501), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_pipeline_keeps_one_of_two_documents_from_80_percent_similarity(spark, tmp_path):
    words = [f"word{i}" for i in range(90)]         # 86 shingles; each word changed at the end changes one
    texts = [" ".join(words), " ".join(words[:-9] + [f"new{i}" for i in range(9)]), " ".join(["more"] + words[1:-10] + [f"other{i}" for i in range(10)])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2]      # similarities to the first: 0.81 and 0.77


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    draw = random.Random(6)
    words = [a + b for a in ("ri", "mo", "ta", "len", "bru", "so") for b in ("ver", "ning", "le", "der", "ke", "mi")]
    clean = [" ".join(draw.choice(words) for _ in range(90)) + "." for _ in range(30)]
    secret = "password = notarealone99"     # made up
    rows = [(i, f"{t} {secret}" if i == 3 else t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(clean)]
    rows += [(100, clean[0], "en", "s0", 1), (4, clean[4], "en", "s0", len(clean[4])), (101, "short", "en", None, 5), (102, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        seen[name] = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in seen["near duplicates"]) == list(range(30))
    assert "[SECRET]" in next(r["text"] for r in seen["secrets"] if r["doc_id"] == 3)
    assert len(seen["source mix"]) > 30
    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(last) == len(seen["source mix"]) and all(r["decodes_to_text"] for r in last)


def test_encoding_holds_one_python_worker_a_task_and_leaves_no_words(spark):
    docs = spark.createDataFrame([(i, f"some made-up words {i}", "en", "s") for i in range(40)], "doc_id long, text string, lang string, source string")
    encoded = corpus_pipeline.encode_corpus(spark, docs, "")
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    assert encoded.filter("decodes_to_text").count() == 40
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()

    def known(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(pieces._model(content).words)]})

    assert {r["words"] for r in spark.range(0, 8, 1, 8).mapInArrow(known, "words long").collect()} == {0}
