"""Merkle manifest against a plain version on small rows made up for the test."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from fleetpulse.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, root int"    # two names clash with results


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of the nodes and the joined siblings of each."""
    proofs, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for at in range(0, len(nodes), 2):
            for side in range(at, min(at + 2, len(nodes))):
                other = at + 1 - (side - at)
                for leaf in groups[side]:
                    proofs[leaf] += nodes[other] if other < len(nodes) else ""
            above.append(_hash("".join(nodes[at: at + 2])))
            merged.append([x for g in groups[at: at + 2] for x in g])
        nodes, groups = above, merged
    return nodes[0], proofs


def _expected(rows) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    found, roots = [], []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _hash("".join(map(_field, r[:5])))))
        leaves = [_hash("".join(map(_field, r[:5]))) for r in own]
        subroot, proofs = _tree(leaves)
        roots.append(subroot)
        found.append([(r, leaf, subroot, proof) for r, leaf, proof in zip(own, leaves, proofs)])
    root, above = _tree(roots)
    out = []
    for group, rest in zip(found, above):
        for row, leaf, subroot, proof in group:
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            out.append((row[0], leaf, subroot, root, _hash(proof + rest), not tampered))
    return out


@pytest.fixture(scope="module")
def rows():
    made = [(i * 3 % 41, f"s{i % 4}", ["en", "de", None, "é", "en"][i % 5], i if i % 6 else None, "x" * i, "extra", i) for i in range(41)]
    return [*made, (100, None, "fr", 1, None, None, 0), made[0], made[0], (None, "s", "en", 2, "word " * 50_000, None, 0),
            (7, "s", "en", 2**63 - 1, "", None, 0)]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, rows, levels):
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    proven = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA), fields, levels=levels)
    found = proven.select("doc_id", "leaf", "subroot", "root", "witness", merkle.folded(proven["leaf"], proven["witness"])).collect()
    plain = lambda r: (r[0], r[1], r[2], r[3], _hash("".join(step[1:] for step in r[4])))
    assert sorted(map(plain, found), key=str) == sorted((r[:5] for r in _expected(rows)), key=str)
    assert all(r[5] == r["root"] for r in found)


def test_tampered_rows_are_found_out(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).select("doc_id", "source", "lang", "n_chars", "text").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.merkle_proofs(spark, str(tmp_path)).collect()
    told = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found]
    assert sorted(told, key=str) == sorted(_expected(rows), key=str)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found) and not all(r["verified"] for r in found)


def test_empty_table_has_no_leaves(spark):
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA), ("doc_id", "text")).collect() == []
