"""Token alignment against a plain version with the tokenizers' own libraries, on texts made up for the test."""

from __future__ import annotations

import bisect
import collections
import os
import random
from functools import reduce
from hashlib import sha256
from itertools import chain

import pytest
import sentencepiece
import tokenizers

from fleetpulse.llm import alignment, queries


def _model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def libraries():
    first = tokenizers.Tokenizer.from_file(_model("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    second = sentencepiece.SentencePieceProcessor(model_file=_model("piece_bpe_32k.model"))

    def tokens(text: str):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        return a, b

    return tokens


def _groups(a, b):
    """Groups of two token lists, by the sets of their end offsets."""
    ends = []
    for side in (a, b):
        at, own = 0, []
        for _, raw in side:
            own.append(at := at + len(raw))
        ends.append(own)
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in common]
    for which, (side, own) in enumerate(zip((a, b), ends)):
        for (i, _), end in zip(side, own):
            groups[bisect.bisect_left(common, end)][which].append(i)
    return groups


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    odd = ["".join(draw.choice(["a", "b", "'s", " ", " ", "\n", "\t", "é", "日", "😀", "1", "<|", ".", " ", "\x1c", "The", "ing", "▁"]) for _ in range(draw.randint(1, 40)))
           for _ in range(150)]
    words = ["".join(draw.choice("thandio") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    long = " ".join(draw.choice(words) for _ in range(40_000))       # several ranges
    return [*odd, None, "", " ", "\n", "same text", "same text", "<|endoftext|> </s>", "=" * 5000, "x" * 70_000 + " end", long, long + " ▁ end", long[:65_536], "ab" * 600 + "é"]


def test_alignment_equals_plain_groups(spark, libraries, texts, tmp_path):
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.token_alignment(spark, str(tmp_path)).collect()}
    linked, held, counts = {}, {}, collections.Counter()
    for i, text in enumerate(texts):
        a, b = libraries(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(r for _, r in a) != whole or b"".join(r for _, r in b) != whole:
            a = b = []
        held[i] = (len(a), len(b), _groups(a, b))
        linked[i] = collections.Counter()
        for x, y in held[i][2]:
            for p, n in collections.Counter(x).items():
                for q, m in collections.Counter(y).items():
                    linked[i][p, q] += n * m
        counts.update(linked[i].keys())
    best = {}
    for (p, _), n in counts.items():
        best[p] = max(best.get(p, 0), n)
    for i, (n_a, n_b, groups) in held.items():
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        links = linked[i]
        assert found[i] == (n_a, n_b, len(groups), sum(links.values()), sum(n for pq, n in links.items() if counts[pq] == best[pq[0]]),
                            sum(n * counts[pq] for pq, n in links.items()), sha256(shown.encode()).hexdigest() if shown else ""), texts[i] and texts[i][:60]


def test_a_space_at_the_end_keeps_the_tokens(libraries):
    with open(_model("byte_bpe_50k.json"), "rb") as first, open(_model("piece_bpe_32k.model"), "rb") as second:
        pair = alignment.TokenPair(first.read(), second.read())
    made_up = ["one word ", "a", "two\nlines ", "x\n", "a  b ", "."]
    for text, found in zip(made_up, pair.align([" " + text for text in made_up])):
        sides = libraries(text)
        assert found[:3] == (";".join(map(alignment.group_text, _groups(*sides))), *map(len, sides)), text


def test_fragments_join_in_any_order():
    """Tokens dealt to arbitrary byte ranges give the same groups however the ranges are joined."""
    draw = random.Random(5)
    for _ in range(300):
        size = draw.randint(1, 30)
        sides = [sorted({size, *(draw.randint(1, size) for _ in range(draw.randint(0, 12)))}) for _ in range(2)]
        tokens = [[(draw.randint(0, 5), end) for end in side] for side in sides]
        borders = sorted({0, size, *(draw.randint(0, size) for _ in range(4))})
        parts = []
        for low, high in zip(borders, borders[1:]):
            a, b = ([t for t in side if low < t[1] <= high] for side in tokens)
            cuts = sorted({e for _, e in a} & {e for _, e in b})
            between = [tuple([i for i, e in side if start < e <= end] for side in (a, b)) for start, end in zip([low, *cuts], [*cuts, high])]
            middle = between[1:-1]
            parts.append(alignment.Fragment(between[0], between[-1] if cuts else None, ";".join(map(alignment.group_text, middle)),
                                            alignment.added(alignment.group_pairs(([], [])), *map(alignment.group_pairs, middle))))
        left = reduce(alignment.Fragment.joined, parts).whole()
        while len(parts) > 1:
            at = draw.randrange(len(parts) - 1)
            parts[at: at + 2] = [parts[at].joined(parts[at + 1])]
        ends = [0, *sorted(set(sides[0]) & set(sides[1]))]
        groups = [tuple([i for i, e in side if start < e <= end] for side in tokens) for start, end in zip(ends, ends[1:])]
        pairs = collections.Counter(chain.from_iterable([(p << alignment.PAIR_BITS | q for x, y in groups for p in x for q in y)]))
        for one in (left, parts[0].whole()):
            assert one.closed == ";".join(map(alignment.group_text, groups))
            assert dict(zip(one.pairs[0].tolist(), one.pairs[1].tolist())) == pairs


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_support(alignment.align_tokens(empty, _model("byte_bpe_50k.json"), _model("piece_bpe_32k.model"))).collect() == []
