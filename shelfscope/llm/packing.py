"""Pack tokenised documents into as few training sequences of a fixed length as possible.

Which lengths share a sequence depends on the lengths alone, so it is planned from their
counts, a table no longer than a sequence has tokens. First come sets of lengths that
dominate every other way to fill the sequence of a long document (Martello and Toth): they
are fixed for good, which shrinks the task. Best fit, longest first, places the rest. Then
every document looks up its place by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.documents import map_texts, stored

CAPACITY = 2_048
END_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50_256}

# How the byte-level vocabulary cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A way to fill sequences: how many are filled so, and how many documents of each length each one holds.
Filling = tuple[int, Counter]


def read_ranks(path: str | None = None) -> tuple[tuple[bytes, int], ...]:
    """Tokens and their ids, read on the driver; by default from the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return tuple((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines))


@lru_cache(maxsize=1)
def _encoding(ranks: tuple[tuple[bytes, int], ...]):
    from tiktoken import Encoding

    return Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=dict(ranks), special_tokens=SPECIAL)


def _dominating(left: Counter, length: int, capacity: int) -> list[int] | None:
    """Lengths to share a sequence with ``length`` so that no other choice can be better, if that is certain."""
    others = left - Counter([length])
    sizes, rest = sorted(others), capacity - length
    few = [size for size in sizes[:3] for _ in range(min(3, others[size]))][:3]  # the three shortest
    if not few or few[0] > rest:
        return []
    first = sizes[bisect_right(sizes, rest) - 1]
    if first == rest or len(few) < 2 or few[0] + few[1] > rest:
        return [first]
    if len(few) > 2 and sum(few) <= rest:
        return None
    # At most two more fit. The longest one with the longest partner wins, unless two in between fit as well.
    others = others - Counter([first])
    at = bisect_right(sizes, rest - first)
    second = next((size for size in reversed(sizes[:at]) if others[size]), 0)
    between = [size for size in sizes[bisect_right(sizes, second) :][:2] for _ in range(min(2, others[size]))][:2]
    if len(between) == 2 and sum(between) <= rest:
        return None
    return [first, second] if second else [first]


def _fix_dominating(left: Counter, capacity: int) -> list[Filling]:
    """Take sets that dominate all others out of ``left``, until there are none."""
    fixed: list[Filling] = []
    changed = True
    while changed:
        changed = False
        for length in sorted(left, reverse=True):
            while left[length] and (more := _dominating(left, length, capacity)) is not None:
                content = Counter([length, *more])
                times = min(left[size] // number for size, number in content.items())
                fixed.append((times, content))
                for size, number in content.items():
                    left[size] -= times * number
                changed = True
        left += Counter()  # forget lengths that are used up
    return fixed


def _best_fit(left: Counter, capacity: int) -> list[Filling]:
    """Place documents from the longest to the shortest, each where it leaves the least room."""
    open_rooms: list[int] = []
    by_room: dict[int, list[Filling]] = {capacity: [(sum(left.values()) + 1, Counter())]}

    def put(room: int, times: int, content: Counter) -> None:
        if room not in by_room:
            by_room[room] = []
            open_rooms.insert(bisect_left(open_rooms, room), room)
        by_room[room].append((times, content))

    for length in sorted(left, reverse=True):
        number = left[length]
        while number:
            at = bisect_left(open_rooms, length)
            room = open_rooms[at] if at < len(open_rooms) else capacity
            times, content = by_room[room].pop()
            each = min(room // length, number)
            filled = min(times, number // each)
            if times > filled:
                by_room[room].append((times - filled, content))
            elif not by_room[room]:
                del by_room[room]
                open_rooms.pop(at)
            put(room - each * length, filled, content + Counter({length: each}))
            number -= filled * each
    return [filling for fillings in by_room.values() for filling in fillings if filling[1]]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """How to fill sequences with ``counts`` documents of each length up to ``capacity``.

    The number of different fillings depends on the capacity, not on the number of documents.
    """
    left = Counter({length: number for length, number in counts.items() if number})
    return _fix_dominating(left, capacity) + _best_fit(left, capacity)


def _places(plan: list[Filling]) -> np.ndarray:
    """One row for each length in a filling, by length and rank: length, first rank, number in
    a sequence, first sequence, first offset."""
    rows, ranks, sequence = [], Counter(), 0
    for times, content in plan:
        offset = 0
        for length, number in content.items():
            rows.append((length, ranks[length], number, sequence, offset))
            ranks[length] += times * number
            offset += length * number
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(batches, places: np.ndarray):
    """Replace the rank of every piece by its sequence and its offset there."""
    starts = (places[:, 0] << 48) + places[:, 1]
    for batch in batches:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        _, first, number, sequence, offset = places[
            np.searchsorted(starts, (length << 48) + rank, side="right") - 1].T
        nth = rank - first
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + nth // number),
                                          pa.array(offset + nth % number * length)],
                                         [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY, ranks_path: str | None = None) -> DataFrame:
    """Every document's tokens and an end id, placed in sequences of at most ``capacity`` tokens.

    One row for each piece of a document: the id column, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. Only documents longer than a sequence are cut; all their
    pieces but the first fill a sequence each. Null and empty texts are the end id alone. Rows
    that repeat an id are packed like any others; an empty table gives no rows.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encoding = _encoding(ranks.value)
        seen = Counter()  # documents of this task by the length of their first piece

        def measure(text: str | None) -> tuple:
            text = text or ""
            special = any(token in text for token in SPECIAL)
            ids = encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)
            data = np.array([*ids, END_ID], "<u4")
            first = (len(data) - 1) % capacity + 1
            seen[first] += 1
            cuts = [0, *range(first, len(data) + 1, capacity)]
            return first, seen[first] - 1, [crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])]

        return lambda texts: map(measure, texts)

    measured = stored(map_texts(documents, [id_column], [text_column], "first long, nth long, crcs array<long>", start)
                      .toDF("id", "first", "nth", "crcs").withColumn("task", F.spark_partition_id()))
    by_task = measured.groupBy("first", "task").agg(F.count("*").alias("number"))
    before = Window.partitionBy("first").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_task.select("first", "task", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("ahead"))
    counts = by_task.groupBy("first").agg(F.sum("number").alias("number")).collect()
    plan = plan_sequences({row.first: row.number for row in counts}, capacity)
    places = documents.sparkSession.sparkContext.broadcast(_places(plan))
    firsts = measured.join(ahead, ["first", "task"]).select(
        "id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), F.col("first").alias("length"),
        F.col("crcs")[0].alias("ids_crc32"), (F.col("ahead") + F.col("nth")).alias("rank"))
    id_type = documents.schema[id_column].dataType.simpleString()
    columns = f"id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    placed = firsts.mapInArrow(lambda batches: _placed(batches, places.value), columns)
    planned = sum(times for times, _ in plan)
    full = measured.where(F.size("crcs") > 1) \
        .select("id", "first", F.posexplode("crcs").alias("piece", "ids_crc32")).where("piece > 0") \
        .select("id", "piece", (F.col("first") + (F.col("piece") - 1) * F.lit(capacity).cast("long")).alias("start"),
                F.lit(capacity).cast("long").alias("length"), "ids_crc32",
                (F.monotonically_increasing_id() + planned).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full).withColumnRenamed("id", id_column)
