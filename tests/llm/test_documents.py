"""The text operators against brute-force versions and on odd rows (all rows made up for the tests)."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import queries
from shelfscope.llm.decontamination import PassageIndex, find_passages, remove_passages
from shelfscope.llm.language_id import keep_recognised, learn_languages, predict_languages
from shelfscope.llm.license_scan import compile_template, scan_licenses
from shelfscope.llm.near_duplicates import (drop_near_duplicates, link_fingerprints, near_duplicate_groups, simhash)
from shelfscope.llm.private_data import find_private_data, mask_private_data, private_spans
from shelfscope.llm.words import plain_words
from shelfscope.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [None, "", " \n\t ", "?!", "a", "a a a a a a", "ÉCOLE ñandú 日本語 😀", "x" * 70_000, "ab cd. " * 20_000,
             "a", "a", "Visit\u00a0us\u2028now", "\x00\x1f"]


def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, a row without an id, and columns with clashing names."""
    rows = [(i if i != 4 else None, text, None if i % 2 else "en", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint int") \
        .withColumns({"id": F.lit(1), "n_words": F.lit("x"), "score": F.lit(2), "share": F.lit(3), "key": F.lit(4)})


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_plain_words_equal_the_pattern(texts):
    for text in [*texts.values(), *ODD_TEXTS]:
        assert [w.decode() for w in plain_words(text)] == re.findall(WORD, lower(text))


def windows_found(words, items, window):
    """Word positions and items by comparing every window at every place."""
    hit, found = set(), set()
    for item, own in items:
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == own[at : at + size]:
                    hit |= {*range(start, start + size)}
                    found.add(item)
    return hit, found


def test_passages_equal_brute_force():
    draw = random.Random(5)
    for _ in range(400):
        letters = draw.choice(["ab", "abc", "abcdef"])
        make = lambda most: [draw.choice(letters).encode() for _ in range(draw.randint(0, most))]
        items = [(str(i), make(9)) for i in range(draw.randint(0, 5))]
        words, window = make(40), draw.randint(1, 5)
        spans, found = PassageIndex(items, window).passages(words)
        assert ({i for start, end in spans for i in range(start, end)}, found) == windows_found(words, items, window)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_benchmark_passages_of_whole_tables(spark, folder, texts):
    items = [(str(r.item_id), plain_words(r.text)) for r in read_table(spark, folder, "benchmark").collect()]
    rows = queries.benchmark_passages(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        words = plain_words(texts[r.doc_id])
        hit, found = windows_found(words, items, 10) if r.contaminated or r.doc_id % 20 == 0 else (set(), set())
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_benchmark_in_several_blocks_gives_the_same(spark, folder):
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    one, many = (sorted(map(str, find_passages(documents, benchmark, block_words=n).collect())) for n in (10**6, 600))
    assert one == many


def test_removed_passages_leave_none_behind(spark, folder):
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    clean = remove_passages(documents, benchmark, block_words=600)
    assert clean.columns == documents.columns
    assert find_passages(clean, benchmark).where("n_hit > 0").count() == 0
    before = find_passages(documents, benchmark)
    untouched = documents.join(before.where("n_hit = 0"), "doc_id").select(documents.columns)
    assert untouched.exceptAll(clean).count() == 0
    assert clean.count() >= before.where("n_hit <= n_words * 0.5").count()


def test_removed_passages_do_not_depend_on_blocks(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    items = [(1, run("a", 40)), (2, run("b", 25)), (3, run("c", 12))]
    half = run("c", 12).split()
    rows = [(1, f"{run('a', 40)} {run('x', 35)} {run('b', 25)}"),  # 40 and 25 of 100 words
            (2, f"{run('x', 50)} {' '.join(half[:6])} {run('b', 25)} {' '.join(half[6:])} end"),
            (3, f"{run('x', 50)} {' '.join(half[:6])} {run('a', 12)} {' '.join(half[6:])} end"), (4, run("x", 9)), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for order in (items, items[::-1]):
        benchmark = spark.createDataFrame(order, "item_id long, text string").coalesce(1)
        one, many = ({r.doc_id: r.text for r in remove_passages(documents, benchmark, block_words=n).collect()}
                     for n in (10**6, 10))
        assert one == many and {*many} == {2, 3, 4, 5}
        assert " ".join(many[2].split()) == " ".join(many[3].split()) == f"{run('x', 50)} end"


def test_odd_benchmark(spark):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "a a"), (3, "日本語 😀"), (3, "a a")],
                                      "item_id long, text string")
    rows = {r.doc_id: r for r in find_passages(odd_documents(spark), benchmark).collect()}
    assert (rows[5].n_hit, rows[5].items) == (6, ["3"]) and rows[0].n_words == rows[1].n_hit == 0
    assert remove_passages(odd_documents(spark), benchmark).count() == len(ODD_TEXTS) - 1
    empty = benchmark.where("false")
    assert {r.n_hit for r in find_passages(odd_documents(spark), empty).collect()} == {0}


def test_licences_of_whole_table_equal_brute_force(spark, folder, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rows = queries.document_licenses(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        words = re.findall(WORD, lower(texts[r.doc_id]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")} and 0 <= r.score <= 1


def test_template_regions():
    accepts = lambda template, text: compile_template(template, 3).accepts(plain_words(text))
    template = "Copyright <<var;name=holder;match=.+>>. <<beginOptional>>All rights <<beginOptional>>are " \
               "<<endOptional>>reserved. <<endOptional>>Use it freely."
    assert accepts(template, "so: COPYRIGHT Ada L. -- use it, freely!")
    assert accepts(template, "copyright x all rights reserved use it freely")
    assert accepts(template, "copyright copyright x all rights are reserved use it freely")
    assert not accepts(template, "copyright x rights reserved by them use it freely")
    assert not accepts(template, "copyright use it freely")
    assert not accepts(template, "copyright a b c d use it freely")
    with pytest.raises(ValueError):
        compile_template("<<beginOptional>>a<<endOptional>>")


def naive_private(text):
    """The base kinds by their plain patterns."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    luhn = lambda d: sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x)
                         for i, x in enumerate(map(int, reversed(d)))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)]
    return {(kind, *m.span()) for kind, pattern, fits in rules for m in re.finditer(pattern, text) if fits(m[0])}


def test_private_data_equals_plain_patterns(texts):
    draw = random.Random(6)
    made = ["".join(draw.choice(["a@b.c", ".", "@", "_x", "1", "255", "+1", " ", "-", "4111111111111111", "(", "é", "9."])
                    for _ in range(draw.randint(1, 14))) for _ in range(20_000)]
    for text in [*texts.values(), *made]:
        found = {(s.kind, s.start, s.end) for s in private_spans(text) if s.kind in ("email", "ip", "card", "phone")}
        assert found == naive_private(text), text[:200]


def test_private_data_added_kinds_and_context():
    kinds = lambda text: [s.kind for s in private_spans(text)]
    # made-up numbers: the first account's checksum holds, the second's doesn't
    assert "iban" in kinds("Konto DE89 3704 0044 0532 0130 00.") and "iban" not in kinds("DE88 3704 0044 0532 0130 00")
    assert kinds("ssn 078-05-1120") == ["ssn"] and kinds("part 078-05-1120") == []
    assert [s.score for s in private_spans("10.0.0.1 or host 10.0.0.1")] == pytest.approx([0.9, 0.9])
    assert private_spans("a" * 300_000 + "@" + "1" * 300_000) == []


def test_account_numbers_end_at_their_countrys_length():
    # published example numbers, no real accounts, in texts made up for the test
    for number in ("BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332",
                   "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "DE89370400440532013000"):
        for before, after in (("IBAN ", " BIC ABCDEFGH"), ("", " 12 EUR"), ("NO12 3456 7890 ", " A"), ("", "")):
            text = before + number + after
            assert [text[s.start : s.end] for s in private_spans(text) if s.kind == "iban"] == [number], text


def test_masked_texts_hold_no_private_data(spark, folder):
    documents = read_table(spark, folder, "documents")
    masked = mask_private_data(documents)
    assert masked.columns == documents.columns and masked.count() == documents.count()
    assert find_private_data(masked).where(F.size("found") > 0).count() == 0
    touched = find_private_data(documents).where(F.size("found") > 0).count()
    assert documents.exceptAll(masked).count() == touched > 0


def test_private_data_query_digest(spark, folder, texts):
    for r in queries.document_private_data(spark, folder).collect():
        order = ["email", "ip", "card", "phone"]
        spans = sorted(naive_private(texts[r.doc_id]), key=lambda s: (s[1], order.index(s[0])))
        line = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in order]


def test_simhash_of_shingles(spark):
    """Spark's own xxhash64 (seed 42) of the joined words gives the same bits."""
    text = "One two\tTHREE four\u00a0five two three one two three"
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    rows = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()
    bits = sum(1 << b for b in range(64) if 2 * sum((r.h >> b) & 1 for r in rows) > len(rows))
    assert simhash(text) == bits and simhash(None) == simhash(" \n") == 0
    assert simhash("a b") == simhash("A  B") != simhash("a b c")


def components(values, max_bits):
    """Smallest reachable position for each value, comparing all pairs."""
    root = [*range(len(values))]
    for a, b in combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= max_bits:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_fingerprint_links_connect_all_close_pairs(spark, max_bits):
    draw = random.Random(max_bits)
    centres = [draw.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    values = {c ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 4))}) for c in centres for _ in range(25)}
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = link_fingerprints(frame, max_bits).distinct().collect()
    place = {v: i for i, v in enumerate(values)}
    unsigned = [v % 2**64 for v in values]
    expected = components(unsigned, max_bits)
    root = [*range(len(values))]
    for a, b in ((place[r.a], place[r.b]) for r in links):
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    assert root == expected


def test_near_duplicate_groups_of_whole_table(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.document_groups(spark, folder).collect()}
    ids = sorted(texts)
    prints = [simhash(texts[i]) for i in ids]
    assert {i: rows[i].fingerprint for i in ids} == {i: f"{p:016x}" for i, p in zip(ids, prints)}
    assert [rows[i].component_id for i in ids] == [ids[r] for r in components(prints, 2)]
    kept = drop_near_duplicates(read_table(spark, folder, "documents"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows.values()})


def test_near_duplicates_of_odd_rows(spark):
    documents = odd_documents(spark)
    groups = near_duplicate_groups(documents).collect()
    assert len(groups) == len(ODD_TEXTS)
    assert {r.component_id for r in groups if r.fingerprint == 0} == {0}
    kept = drop_near_duplicates(documents.union(documents))
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len({*ids}) and 0 in ids and 1 not in ids and 10 not in ids
    assert near_duplicate_groups(documents.where("false")).count() == 0


def test_held_out_language_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = read_table(spark, folder, "documents").where("lang is not null").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 250 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.98


def test_language_of_odd_rows(spark, folder):
    model = learn_languages(read_table(spark, folder, "documents"), sample=30, rounds=1)
    rows = predict_languages(odd_documents(spark), model).collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert len(rows) == len(ODD_TEXTS) and {found[i] for i in (0, 1, 2, 3, 12)} == {"und"} and found[5] != "und"
    kept = keep_recognised(odd_documents(spark), model)
    assert kept.columns == odd_documents(spark).columns and kept.count() == len(ODD_TEXTS) - 5
    numerals = spark.createDataFrame([(1, "½ ① Ⅳ 12"), (2, "½ a")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in predict_languages(numerals, model).orderBy("doc_id").collect()] == [True, False]
    nothing = learn_languages(odd_documents(spark).where("false"))
    assert {r.lang_pred for r in predict_languages(odd_documents(spark), nothing).collect()} == {"und"}


def test_licence_notices_need_their_mandatory_words(spark):
    texts = {"Do not release it under the MIT License.": "mit", "Released under the terms of the MIT License": "mit,mit-release",
             "It is licensed under the MIT license": "mit,mit-notice",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
             "either version 2.1 of the License": "lgpl-notice",
             "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to "
             "this": "cc0-notice"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(rows).orderBy("doc_id").collect()] == [*texts.values()]


def test_licences_and_private_data_of_odd_rows(spark):
    for scan in (scan_licenses, find_private_data):
        assert scan(odd_documents(spark)).count() == len(ODD_TEXTS)
        assert scan(odd_documents(spark).where("false")).count() == 0
