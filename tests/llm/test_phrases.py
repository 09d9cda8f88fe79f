"""Collocations against a plain count of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter

from shelfscope.llm import phrases
from shelfscope.llm.phrases import count_phrases, mine_phrases

SCHEMA = "doc_id long, text string, lang string, phrase int"


def plain_counts(rows, max_words=5):
    """Places of every phrase and number of words, by language."""
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                own.update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def plain_phrases(rows, min_count, top):
    counts, totals = plain_counts(rows)
    out = []
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if a >= min_count and " " in phrase}
        scored = []
        for phrase, a in frequent.items():
            if any(a == b and f" {phrase} " in f" {longer} " for longer, b in frequent.items() if longer != phrase):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, phrase.encode(), phrase, a, left, right, totals[lang], score))
        out += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_rows():
    random.seed(5)
    words = ["the", "THE", "of", "été", "a", "b", "cd", "x1", "naïve-", "of"]
    rows = []
    for i in range(400):
        text = "".join(random.choice(words) + random.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " new york city "])
                       for _ in range(random.randrange(40)))
        rows.append((i, text, random.choice(["en", "fr", None]), i))
    rows += [(1, "hot pair " * 300, "en", 1), (None, None, "en", 1), (2, "", "de", 1), (2, " .,\t", "de", 1),
             (3, "tail", "fr", 1), (3, "tail", "fr", 1), (4, "long " + "word" * 5_000, None, 1)]
    return rows


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain_phrases(rows, 12, 40)
    assert len(want) > 90
    # small groups make common leading words go to groups of their own; with few numbered words, others are spelled
    for group_suffixes, numbered in ((1 << 20, 1 << 18), (60, 3)):
        monkeypatch.setattr(phrases, "_NUMBERED", numbered)
        found = mine_phrases(documents, min_count=12, top=40, group_suffixes=group_suffixes)
        assert sorted(map(tuple, found.collect())) == want


def test_counts_of_all_frequent_phrases(spark):
    rows = made_up_rows()
    counts, totals = plain_counts(rows, 3)
    want = {(lang, phrase, phrase.count(" ") + 1, a, totals[lang])
            for lang, found in counts.items() for phrase, a in found.items() if a >= 7}
    found = count_phrases(spark.createDataFrame(rows, SCHEMA), min_count=7, max_words=3, group_suffixes=100)
    found = [tuple(r) for r in found.select("lang", "phrase", "words", "count", "n").collect()]
    assert len(found) == len(want) and set(found) == want


def test_no_documents_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_phrases(spark.createDataFrame([(1, None, None, 1), (2, "", "en", 1)], SCHEMA)).collect() == []


def test_scores_beyond_64_bits_are_exact(spark):
    rows = [(1, "rare pair", "en", 1)] * 3
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), min_count=3).collect()
    assert [tuple(r) for r in found] == [("en", 1, "rare pair", 3, 3, 3, 6, 2_000)]
