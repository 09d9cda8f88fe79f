"""Packing against the tokenizer library, and the plan against an exhaustive search. All texts are made up."""

import os
import random
from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfscope.llm.packing import pack_documents, plan_sequences

TEXTS = [None, "", " ", "one two three", "it's  odd \n\n text\t ", "<|endoftext|> inside <|endoftext|>", "naïve 東京 🙂 ½",
         "a" * 30_000, "long text " * 3_000, "\r\n", "1234567 don't DON'T"]


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way to fill them."""
    lengths = tuple(sorted(lengths, reverse=True))

    @lru_cache(None)
    def search(at, rooms):
        if at == len(lengths):
            return len(rooms)
        tries = [search(at + 1, tuple(sorted([*rooms, capacity - lengths[at]])))]
        for i, room in enumerate(rooms):
            if room >= lengths[at] and room not in rooms[:i]:
                tries.append(search(at + 1, tuple(sorted([*rooms[:i], room - lengths[at], *rooms[i + 1 :]]))))
        return min(tries)

    return search(0, ())


def test_plans_hold_every_document_and_need_few_sequences():
    random.seed(3)
    extra = 0
    for _ in range(150):
        capacity = random.choice([10, 17, 30])
        lengths = [random.randint(1, capacity) for _ in range(random.randint(1, 9))]
        plan = plan_sequences(Counter(lengths), capacity)
        placed = Counter()
        for times, content in plan:
            assert times > 0 and sum(size * number for size, number in content.items()) <= capacity
            for size, number in content.items():
                placed[size] += times * number
        assert placed == Counter(lengths)
        extra += sum(times for times, _ in plan) - fewest(lengths, capacity)
    assert extra <= 3


def test_fixed_sets_never_cost_a_sequence():
    from shelfscope.llm.packing import _fix_dominating

    random.seed(4)
    fixed_any = 0
    for _ in range(150):
        capacity = random.choice([12, 20])
        lengths = [random.randint(2, capacity) for _ in range(random.randint(1, 8))]
        left = Counter(lengths)
        fixed = _fix_dominating(left, capacity)
        fixed_any += bool(fixed)
        assert sum(times for times, _ in fixed) + fewest(left.elements(), capacity) == fewest(lengths, capacity)
    assert fixed_any > 100


def test_plan_size_does_not_grow_with_the_documents():
    random.seed(5)
    counts = {length: random.randint(1, 10**9) for length in range(1, 2_049)}
    plan = plan_sequences(counts)
    assert len(plan) < 4 * 2_048
    tokens = sum(length * number for length, number in counts.items())
    assert sum(times for times, _ in plan) < 1.01 * tokens / 2_048


@pytest.mark.parametrize("capacity", [2_048, 64])
def test_documents_are_packed_whole(spark, capacity):
    random.seed(6)
    texts = TEXTS + [" ".join(random.choices(["alpha", "Beta", "12", "été"], k=random.randrange(80))) for _ in range(200)]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(5)
    found = [tuple(r) for r in pack_documents(documents, capacity=capacity).collect()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = set()
    for doc_id, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        first = (len(ids) - 1) % capacity + 1
        cuts = [0, *range(first, len(ids) + 1, capacity)]
        want |= {(doc_id, i, a, b - a, crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert len(found) == len(want) and {row[:5] for row in found} == want
    sequences = defaultdict(list)
    for *_, length, _, sequence, offset in found:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= capacity


def test_no_documents_need_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
