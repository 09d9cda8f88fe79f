"""Fingerprints against the similarity they estimate (texts made up for the test)."""

import random
from collections import Counter

import pytest

from shelfscope.llm.fingerprints import Sampler, fingerprint_columns, likeness

from test_documents import ODD_TEXTS, odd_documents


def similarity(one, other):
    pairs = [Counter(zip(w, w[1:])) for w in (one.lower().split(), other.lower().split())]
    return sum((pairs[0] & pairs[1]).values()) / sum((pairs[0] | pairs[1]).values())


def test_collision_rate_is_generalised_jaccard():
    draw, sampler = random.Random(3), Sampler(256)
    for share in (0.1, 0.4, 0.7, 0.95):
        rates, true = [], []
        for _ in range(25):
            words = [draw.choice("abcdefgh") + draw.choice("abcdefgh") for _ in range(400)]
            other = [w if draw.random() < share else draw.choice("xyz") for w in words]
            one, two = (sampler.draw(" ".join(t)) for t in (words, other))
            rates.append(sum(one[i : i + 4] == two[i : i + 4] for i in range(0, len(one), 4)) / 256)
            true.append(similarity(" ".join(words), " ".join(other)))
        assert sum(rates) / 25 == pytest.approx(sum(true) / 25, abs=0.02)


def test_pairs_do_not_depend_on_parts_or_spacing():
    draw = Sampler().draw
    text = " ".join(f"w{i % 977}" for i in range(120_000))
    assert draw(text) == draw("  " + text.upper().replace(" ", "\n ") + "\t")
    assert draw("x" * 600_000 + " y") == draw("x" * 600_000 + "  y") != draw("x" * 600_001 + " y")


def test_odd_rows_and_likeness(spark):
    rows = fingerprint_columns(odd_documents(spark), ["doc_id", "text"], {"text": "print"})
    same = rows.select("text", "print", likeness(rows["print"], rows["print"]).alias("same")).collect()
    assert len(same) == len(ODD_TEXTS) and {r.same for r in same} == {1.0}
    assert {r["print"] for r in same if not (r.text or "").strip()} == {"0000" * 64}
    assert len({r["print"] for r in same if r.text == "a"}) == 1
