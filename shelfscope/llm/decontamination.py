"""Find and remove passages of benchmark items in training texts.

The items together form a generalised suffix automaton over words. A text is streamed
through it once: after each word the automaton knows the longest run of words ending
there that also stands in an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.documents import each, map_column, map_texts, numbered, stored
from shelfscope.llm.words import plain_words

WINDOW = 10
# Words of one automaton, which takes about 100 MB; further items get automata of their own.
BLOCK_WORDS = 150_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

Item = tuple[str | None, list[bytes]]


class PassageIndex:
    """Finds runs of ``window`` words that stand in an item, and whole items that are shorter."""

    def __init__(self, items: Iterable[Item], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners: dict[tuple[bytes, ...], set] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                self.owners.setdefault(tuple(words[at : at + size]), set()).add(item)
        self.sizes = sorted({len(run) for run in self.owners})

    def _add(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of an item's words up to ``word``; ``last`` is that of the words before."""
        if word in self.next[last]:
            return self._exact(last, word)
        state = self._add({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            self.link[state] = self._exact(last, word)
        return state

    def _exact(self, last: int, word: bytes) -> int:
        """The state reached from ``last``, split off if it also stands for longer runs."""
        known, length = self.next[last][word], self.length[last] + 1
        if self.length[known] == length:
            return known
        split = self._add(dict(self.next[known]), self.link[known], length)
        self.link[known] = split
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = split
            last = self.link[last]
        return split

    def passages(self, words: Sequence[bytes]) -> tuple[list[list[int]], set]:
        """Merged [start, end) ranges of words inside a passage, and the items they stand in."""
        spans: list[list[int]] = []
        items: set = set()
        if not self.sizes:
            return spans, items
        follow, link, length, least = self.next, self.link, self.length, self.sizes[0]
        state = size = 0
        for end, word in enumerate(words, 1):
            to = follow[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = follow[state].get(word)
                size = length[state]
                if to is None:
                    continue
            state = to
            size += 1
            if size >= least:
                for run in self.sizes:
                    if run <= size and (found := self.owners.get(tuple(words[end - run : end]))):
                        items |= found
                        start = end - run
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append([start, end])
        return spans, items

    def cut(self, text: str) -> tuple[str, float]:
        """The text without its passages, and the share of its words that stood in them."""
        words, removed = plain_words(text), 0
        total = len(words)
        while spans := self.passages(words)[0]:
            text, cut = cut_spans(text, spans)
            removed += cut
            words = plain_words(text)  # what stood around a passage may now form another
        return text, removed / max(1, total)


def cut_spans(text: str, spans: Iterable[Sequence[int]]) -> tuple[str, int]:
    """The text without the words in [start, end) ranges, which may overlap, and how many words these were."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    at = [m.span() for m in _WORD.finditer(text)]
    for start, end in reversed(merged):
        text = text[: at[start][0]] + text[at[end - 1][1] :]
    return text, sum(end - start for start, end in merged)


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str, most: int) -> Iterator[list[Item]]:
    """The items in blocks of at most ``most`` words (or one longer item), one block at a time."""
    block: list[Item] = []
    size = 0
    for item, text in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        words = plain_words(text)
        if block and size + len(words) > most:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages of every text: ``n_words``, ``n_hit`` (words inside a passage) and ``items``.

    A passage is a run of ``window`` consecutive words of an item, or a whole item that is
    shorter. ``items`` lists the distinct item ids in order; items without an id count as
    passages but aren't listed. Null and empty texts have no words. One row per input row.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.expr("cast(array() as array<array<int>>)").alias("spans"),
                            F.expr("cast(array() as array<string>)").alias("items"))
    blocks = [context.broadcast(block) for block in item_blocks(benchmark, item_id, item_text, block_words)]
    for number, block in enumerate(blocks):
        if number:
            rows = stored(rows)  # so that a task holds one automaton at a time

        def start(block=block):
            index = PassageIndex(block.value, window)

            def look(text):
                words = plain_words(text)
                spans, items = index.passages(words)
                return len(words), spans, [item for item in items if item is not None]

            return each(look)

        more = ["text"] if number + 1 < len(blocks) else []
        found = map_texts(rows, ["id", "spans", "items", *more], ["text"],
                          "n_words long, new_spans array<array<int>>, new_items array<string>", start)
        rows = found.select("id", *more, "n_words", F.concat("spans", "new_spans").alias("spans"),
                            F.array_union("items", "new_items").alias("items"))
    return rows.select(F.col("id").alias(id_column), "n_words", F.expr(_COVERED).alias("n_hit"),
                       F.array_sort("items").alias("items"))


def remove_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = WINDOW, most_share: float = 0.5,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents with benchmark passages cut out of their texts, all columns kept.

    A document with more than ``most_share`` of its words in passages is left out. Texts
    without a passage, null and empty ones too, come back unchanged.
    """
    context = documents.sparkSession.sparkContext
    rows, text = numbered(documents, text_column)
    blocks = [context.broadcast(block) for block in item_blocks(benchmark, item_id, item_text, block_words)]
    if len(blocks) > 1:
        return _remove_in_rounds(rows, text, blocks, window, most_share).toDF(*documents.columns)

    def start(block=blocks[0]):
        index = PassageIndex(block.value, window)
        return each(lambda text: index.cut(text) if text else (text, 0.0))

    cut = map_column(rows, text, f"{text} string, share double", start)
    return cut.where(F.col("share") <= most_share).select(*rows.columns).toDF(*documents.columns)


def _remove_in_rounds(rows: DataFrame, text: str, blocks: list[Broadcast], window: int, most_share: float) -> DataFrame:
    """``remove_passages`` over numbered rows with items in several blocks; the blocks don't affect the result.

    Each round looks for the passages of all blocks before it cuts any. What stood around them
    may form another passage of any block, so texts that were cut go through a further round.
    """
    order, clean = rows.columns, []
    rows = rows.selectExpr("*", "cast(null AS long) AS total", "0L AS removed")
    while True:
        rows = rows.withColumn("spans", F.expr("cast(array() AS array<array<int>>)"))
        for block in blocks:
            def start(block=block):
                index = PassageIndex(block.value, window)

                def look(text):
                    words = plain_words(text)
                    return len(words), index.passages(words)[0]

                return each(look)

            found = map_texts(rows, rows.columns, [text], "n_words long, more array<array<int>>", start)
            rows = stored(found.withColumns({"total": F.coalesce("total", "n_words"), "spans": F.concat("spans", "more")})
                          .drop("n_words", "more"))  # so that a task holds one automaton at a time
        clean.append(rows.where("size(spans) = 0").select(*order))
        rows = rows.where("size(spans) > 0")
        if rows.isEmpty():
            return reduce(DataFrame.unionAll, clean)
        keep = [c for c in rows.columns if c not in (text, "spans")]
        rows = map_texts(rows, keep, [text, "spans"], f"{text} string, cut long",
                         lambda: lambda pairs: (cut_spans(*pair) for pair in pairs)) \
            .withColumn("removed", F.col("removed") + F.col("cut")).drop("cut") \
            .where(F.col("removed") / F.col("total") <= most_share)


# Words covered by ``spans``, counting those in several spans once.
_COVERED = """
    aggregate(array_sort(spans), named_struct('upto', 0, 'words', 0L),
              (sum, span) -> named_struct('upto', greatest(sum.upto, span[1]),
                                          'words', sum.words + greatest(0, span[1] - greatest(sum.upto, span[0]))),
              sum -> sum.words)
"""
