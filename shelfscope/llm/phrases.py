"""Mine collocations: phrases whose words stand together far more often than their parts explain.

Every word of a text is a pointer to the suffix that starts there, cut to the longest phrase
wanted. Suffixes are routed over the cluster by their leading words, so that all places of a
phrase meet in one group. There a multikey quicksort parts the pointers into smaller, equal
and larger by one word at a time; the size of an equal part is the count of a phrase, and a
part that is too small to hold a frequent phrase is given up at once.

Three tables of bounded size steer this and never change the result: the most frequent words,
which travel as numbers; a bit table of all frequent words, as suffixes end where another word
stands; and the leading words so common that suffixes with them are routed by one word more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import compress, decompress

from shelfscope.llm.documents import slices, stored

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2_000
# Suffixes that one group holds, about; its task needs some 100 bytes for each.
GROUP_SUFFIXES = 1 << 21

# Leading words are called common at the earliest when they start this share of all suffixes,
# which bounds their number.
_COMMON_SHARE = 20_000
_SLOTS = 1 << 24
_NUMBERED = 1 << 18
_SLICE_BYTES = 8_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_BLANK, _STOP = 1, 2
_KIND = np.array([_BLANK if b in b" \t" else _STOP if b in b".,;:!?\n\x0b\x0c\r" else 0 for b in range(256)], np.uint8)


class _Words:
    """The words of many texts: ``words`` are the different ones, ``codes`` their numbers in text order.

    ``pieces`` numbers the stretches between stops; no phrase runs from one into the next.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.string())
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == 0
        fresh = np.zeros(len(data) + 1, bool)  # where a text begins
        fresh[ends - ends[0]] = True
        first = np.nonzero(inside[1:] & (~inside[:-1] | fresh))[0]
        last = np.nonzero(inside[:-1] & (~inside[1:] | fresh))[0]
        offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
        spelled = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets),
                                              pa.py_buffer(_LOWER[data[inside[1:-1]]])).dictionary_encode()
        self.words = spelled.dictionary
        self.codes = spelled.indices.to_numpy(zero_copy_only=False)
        self.pieces = np.cumsum((kind == _STOP) | fresh[:-1], dtype=np.int32)[first]
        self.hashes = np.fromiter((xxh64_intdigest(w, seed=42) for w in self.words.cast(pa.binary()).to_pylist()),
                                  np.uint64, len(self.words))

    def keep(self, wanted: np.ndarray) -> None:
        """Drop all other words; phrases no longer run over their places."""
        kept = wanted[self.codes]
        self.pieces = (self.pieces + np.cumsum(~kept, dtype=np.int32))[kept]
        self.codes = self.codes[kept]

    def suffixes(self, max_words: int) -> np.ndarray:
        """For every word a column of the numbers (from 1) of it and the next words of its piece; 0 after the end."""
        columns = np.zeros((max_words, len(self.codes)), np.int32)
        for k in range(min(max_words, len(self.codes))):
            upto = len(self.codes) - k
            columns[k, :upto] = np.where(self.pieces[:upto] == self.pieces[k:], self.codes[k:] + 1, 0)
        return columns


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """Group and words of texts that share a group, a slice at a time."""
    for batch in batches:
        for group in pc.unique(batch.column(0)):
            for part in slices(batch.filter(pc.equal(batch.column(0), group)), 1, _SLICE_BYTES):
                yield group.as_py(), _Words(part.column(1))


def _append(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD + word_hashes


def _word_counts(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[pa.RecordBatch]:
    """Counts of all words, and of leading words that are common in a slice (by their hash)."""
    for group, found in _read(batches):
        counts = np.bincount(found.codes, minlength=len(found.words))
        yield pa.RecordBatch.from_arrays([pa.repeat(group, len(counts)), found.words,
                                          pa.nulls(len(counts), pa.int64()), pa.array(counts, pa.int64())],
                                         ["lang", "word", "lead", "count"])
        least = max(32, len(found.codes) // _COMMON_SHARE)
        columns = found.suffixes(max_words - 1)
        start = np.nonzero(counts[found.codes] >= least)[0]
        hashes = found.hashes[found.codes[start]]
        for k in range(1, max_words - 1):
            more = columns[k, start] > 0
            start = start[more]
            hashes = _append(hashes[more], found.hashes[columns[k, start] - 1])
            leads, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            common = counts >= least
            yield pa.RecordBatch.from_arrays([pa.repeat(group, int(common.sum())), pa.nulls(int(common.sum()), pa.string()),
                                              pa.array(leads[common].view(np.int64)), pa.array(counts[common], pa.int64())],
                                             ["lang", "word", "lead", "count"])
            start, hashes = start[common[which]], hashes[common[which]]


def _route(batches: Iterator[pa.RecordBatch], max_words: int, groups: int, numbered: pa.Array, frequent: np.ndarray,
           common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffixes of frequent words by the group they go to, equal ones of a slice as one with its count.

    A group is told by the number of words that lead there and their hash. If leading words are
    common, they go to a group of their own, without what follows them, and the suffix is led by one word more.
    """
    for lang, found in _read(batches):
        slot = found.hashes & np.uint64(_SLOTS - 1)
        found.keep(frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0)
        numbers = pc.fill_null(pc.index_in(found.words, value_set=numbered), -1).to_numpy(zero_copy_only=False)
        numbers = np.concatenate([[0], np.where(numbers < 0, len(numbered) + np.arange(len(numbers)), numbers) + 1])
        rows = found.suffixes(max_words)
        rows = rows[:, rows[1] > 0]
        hashes = np.concatenate([np.zeros(1, np.uint64), found.hashes])
        lead = _append(hashes[rows[0]], hashes[rows[1]])
        parts = []
        for words in range(2, max_words + 1):
            on = np.isin(lead, common) & (rows[words] > 0) if words < max_words else np.zeros(len(lead), bool)
            alone = rows[:, on].copy()
            alone[words:] = 0
            for part, its_lead in ((rows[:, ~on], lead[~on]), (alone, lead[on])):
                parts.append((part, (its_lead >> np.uint64(32)) % np.uint64(groups) * np.uint64(max_words)
                              + np.uint64(words - 1)))
            rows = rows[:, on]
            lead = _append(lead[on], hashes[rows[words]]) if words < max_words else lead[on]
        rows = np.concatenate([part for part, _ in parts], axis=1)
        group = np.concatenate([own for _, own in parts])
        if not len(group):
            continue
        # One sort puts groups together, within them equal leading words, which then pack well, and equal suffixes.
        key, whole = group, np.zeros(len(group), np.uint64)
        for column, bits in zip(rows, [14, 14, *[0] * (max_words - 3), 64 - 28 - int(groups * max_words).bit_length()]):
            whole = _append(whole, hashes[column])
            if bits:
                key = (key << np.uint64(bits)) | (whole >> np.uint64(64 - bits))
        order = np.argsort(key)
        rows, group = rows[:, order], group[order]
        fresh = np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0) | (group[1:] != group[:-1])])
        at = np.nonzero(fresh)[0]
        counts = np.diff(np.append(at, len(group)))
        rows, group = rows[:, at], group[at]
        starts = np.nonzero(np.concatenate([[True], group[1:] != group[:-1]]))[0]
        out = []
        for start, end in zip(starts, np.append(starts[1:], len(group))):
            codes = numbers[rows[:, start:end]]
            spelled = codes > len(numbered)  # other words are sent along
            used, codes[spelled] = np.unique(codes[spelled], return_inverse=True)
            codes[spelled] += len(numbered) + 1
            words = " ".join(found.words.take(pa.array(used - len(numbered) - 1)).to_pylist())
            out.append((int(group[start]), compress(words.encode()), _packed(codes), _packed(counts[start:end])))
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(out)), *(pa.array(v, kind) for v, kind in
                                          zip(zip(*out), (pa.int64(), pa.binary(), pa.binary(), pa.binary())))],
            ["lang", "part", "words", "suffixes", "counts"])


def _packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes of the numbers, then all second ones and so on, compressed: high bytes are mostly zero."""
    return compress(numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes())


def _numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(decompress(packed), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def _sort_suffixes(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Multikey three-way quicksort of suffix pointers: every phrase with at least ``least`` places, and their number."""
    waiting: list[tuple[np.ndarray, list[int]]] = [(np.arange(rows.shape[1]), [])]
    while waiting:
        pointers, phrase = waiting.pop()
        if counts[pointers].sum() < least:
            continue
        words = rows[len(phrase)][pointers]
        pivot = int(words[len(words) // 2])
        waiting.append((pointers[words < pivot], phrase))
        waiting.append((pointers[words > pivot], phrase))
        if pivot:
            equal = pointers[words == pivot]
            places = int(counts[equal].sum())
            if places >= least:
                yield [*phrase, pivot], places
                if len(phrase) + 1 < len(rows):
                    waiting.append((equal, [*phrase, pivot]))


def _count_group(table: pa.Table, max_words: int, least: int, numbered: pa.Array) -> pa.Table:
    """Frequent phrases of one group that are at least as long as the words that lead there."""
    lead = table.column("part")[0].as_py() % max_words + 1
    sent = [decompress(words).decode() for words in table.column("words").to_pylist()]
    sent = pa.array([words.split(" ") if words else [] for words in sent], pa.list_(pa.string()))
    spelled = pc.list_flatten(sent).dictionary_encode()
    codes = spelled.indices.to_numpy(zero_copy_only=False) + len(numbered) + 1
    ends = np.cumsum(pc.list_value_length(sent).to_numpy(zero_copy_only=False))
    known = np.arange(len(numbered) + 1)
    rows = np.concatenate([
        np.concatenate([known, codes[start:end]]).astype(np.int32)[_numbers(suffixes)].reshape(max_words, -1)
        for start, end, suffixes in zip([0, *ends], ends, table.column("suffixes").to_pylist())], axis=1)
    counts = np.concatenate([_numbers(c) for c in table.column("counts").to_pylist()]).astype(np.int64)
    words = np.array([None, *numbered.to_pylist(), *spelled.dictionary.to_pylist()], object)
    found = [(" ".join(words[phrase]), len(phrase), places)
             for phrase, places in _sort_suffixes(rows, counts, least) if len(phrase) >= lead]
    phrases, lengths, places = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.repeat(table.column("lang")[0], len(found)), "phrase": pa.array(phrases, pa.string()),
                     "words": pa.array(lengths, pa.int32()), "count": pa.array(places, pa.int64())})


def count_phrases(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """All phrases of up to ``max_words`` words with at least ``min_count`` places in the texts of their ``lang``.

    Columns: ``lang`` (null: ``und``), ``phrase``, ``words`` (their number), ``count``, and ``n``, all
    words of the language's texts. A-Z are lower-cased. Words lie between blanks and tabs, and no
    phrase runs over one of ``.,;:!?`` or a line's end. Null and empty texts have no words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und")).alias("lang"),
                             F.col(f"`{text_column}`").alias("text"))
    counts = stored(texts.mapInArrow(lambda batches: _word_counts(batches, max_words),
                                     "lang string, word string, lead long, count long")
                    .groupBy("lang", "word", "lead").agg(F.sum("count").alias("count")))
    words = counts.where(F.col("word").isNotNull())
    frequent_words = words.where(F.col("count") >= min_count)
    total = words.agg(F.sum("count")).first()[0] or 0
    slot = F.xxhash64("word").bitwiseAND(F.lit(_SLOTS - 1))
    table = np.zeros(_SLOTS // 64, np.uint64)
    bits = frequent_words.groupBy((slot / 64).cast("int").alias("at")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(xxhash64(word) & 63 AS int)))").alias("bits")).toPandas()
    table[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    common = counts.where(F.col("lead").isNotNull()).groupBy("lead").agg(F.sum("count").alias("count")) \
        .where(F.col("count") >= max(group_suffixes, total // _COMMON_SHARE)).select("lead").toPandas()
    numbered = frequent_words.groupBy("word").agg(F.sum("count").alias("count")) \
        .orderBy(F.desc("count"), "word").limit(_NUMBERED).select("word").toArrow().column(0).combine_chunks()
    steer = spark.sparkContext.broadcast((numbered.cast(pa.string()), table, np.sort(common["lead"].to_numpy(np.int64).view(np.uint64))))
    groups = total // group_suffixes + 1

    def route(batches):
        return _route(batches, max_words, groups, *steer.value)

    phrases = texts.mapInArrow(route, "lang string, part long, words binary, suffixes binary, counts binary") \
        .groupBy("lang", "part").applyInArrow(lambda group: _count_group(group, max_words, min_count, steer.value[0]),
                                              "lang string, phrase string, words int, count long")
    single = frequent_words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "count")
    return phrases.unionByName(single).join(words.groupBy("lang").agg(F.sum("count").alias("n")), "lang")


def mine_phrases(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                 min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of ``a`` places is cut in two where that explains it best: parts with ``l`` and ``r``
    places among ``n`` words give the score floor(1000 * a * n / (l * r)), and the lowest score counts.
    A phrase that occurs only inside one longer phrase is left out. See ``count_phrases`` for
    what words and phrases are; without any frequent phrase the result is empty.
    """
    counted = stored(count_phrases(documents, text_column, lang_column, min_count, max_words, group_suffixes))
    parts = F.split("phrase", " ")
    # A longer phrase with as many places makes one with a single word more have as many, too.
    inner = counted.where("words > 2").select("lang", "count", F.explode(F.array(
        F.array_join(F.slice(parts, F.lit(1), F.col("words") - 1), " "),
        F.array_join(F.slice(parts, F.lit(2), F.col("words") - 1), " "))).alias("phrase"))
    cuts = counted.where("words > 1").join(inner, ["lang", "phrase", "count"], "left_anti") \
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .select("lang", "phrase", "n", F.col("count").alias("a"), "cut",
                F.array_join(F.slice(parts, F.lit(1), F.col("cut")), " ").alias("left"),
                F.array_join(F.slice(parts, F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("right"))
    for side, places in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("count").alias(places)), ["lang", side])
    score = F.expr("(1000BD * a * n) div (cast(l AS decimal(19,0)) * r)")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
