"""Group near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints are seen as rings of equal segments. If two differ in at most ``b`` of all
bits, some chain of consecutive segments keeps to its share of ``b`` at every length, so its
first segments are equal. Those are the join key, and the rest of the chain prunes most
candidates before all bits are compared.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfscope.llm.documents import each, map_texts, numbered, stored
from shelfscope.operators.components import smallest_reachable

SHINGLE_WORDS = 3
MAX_BITS = 2
# With four segments for each bit that may differ, a chain's share stays below one bit for three segments.
_SEGMENTS_PER_BIT, _EQUAL = 4, 3
_COMMON_FINGERPRINTS = 1_000

_hash = partial(xxh64_intdigest, seed=42)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of the word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    count, total = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        upto = min(count, at + 65_536)
        hashes = np.fromiter((_hash(line[starts[i] : ends[i + size - 1]]) for i in range(at, upto)), ">u8", upto - at)
        total += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > count).tobytes(), "big")


def fingerprint_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``fingerprint`` of every text as a signed long."""
    def signed(text):
        value = simhash(text, shingle_words)
        return (value - (1 << 64) if value >> 63 else value,)

    return map_texts(documents, [id_column], [text_column], "fingerprint long", lambda: each(signed))


def _chain_widths(max_bits: int) -> list[tuple[int, list[int]]]:
    """For each segment its first bit, and how many bits it and the next ones hold: of one segment, two, and so on."""
    segments = _SEGMENTS_PER_BIT * max(1, max_bits)
    starts = [64 * i // segments for i in range(2 * segments + 1)]
    return [(starts[i], [starts[i + n] - starts[i] for n in range(1, segments + 1)]) for i in range(segments)]


def _links(batches, max_bits: int):
    """Links among fingerprints, turned so that their chain starts at the top bit, sorted by chain and value.

    Rows with the same chain start and equal first segments stand together. Of each group of
    linked fingerprints every member gets one link, to the smallest, never all pairs.
    """
    chains = _chain_widths(max_bits)

    def heads(turned: np.ndarray, chain: int) -> np.ndarray:
        return turned >> np.uint64(64 - chains[chain][1][_EQUAL - 1])

    def linked(turned: np.ndarray, chain: int) -> pa.RecordBatch:
        turn, widths = chains[chain]
        head = heads(turned, chain)
        root = np.arange(len(turned))
        for apart in range(1, len(turned)):
            first = np.nonzero(head[:-apart] == head[apart:])[0]
            if not len(first):
                break
            differ = turned[first] ^ turned[first + apart]
            for n, width in enumerate(widths[_EQUAL:], _EQUAL + 1):
                fits = np.bitwise_count(differ >> np.uint64(64 - width)) <= n * max_bits // len(widths)
                first, differ = first[fits], differ[fits]
            fresh = root[first] != root[first + apart]
            for a, b in zip(root[first[fresh]].tolist(), root[first[fresh] + apart].tolist()):
                while a != root[a]:
                    a = int(root[a])
                while b != root[b]:
                    b = int(root[b])
                root[max(a, b)] = min(a, b)
            if fresh.any():
                while (root != root[root]).any():
                    root = root[root]
        member = np.nonzero(root != np.arange(len(root)))[0]
        back = turned if not turn else (turned >> np.uint64(turn)) | (turned << np.uint64(64 - turn))
        return pa.RecordBatch.from_arrays([pa.array(back[member].view(np.int64)),
                                           pa.array(back[root[member]].view(np.int64))], ["a", "b"])

    kept, kept_chain = np.zeros(0, np.uint64), 0
    for batch in batches:
        own_chain = batch.column(0).to_numpy(zero_copy_only=False)
        turned = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        for chain in np.unique(own_chain).tolist():
            if chain != kept_chain:
                yield linked(kept, kept_chain)
                kept, kept_chain = np.zeros(0, np.uint64), chain
            kept = np.concatenate([kept, turned[own_chain == chain]])
            head = heads(kept, chain)
            cut = len(head) - int(np.argmax(head[::-1] != head[-1])) if head[0] != head[-1] else 0
            if cut:  # the last group may go on in the next batch
                yield linked(kept[:cut], chain)
                kept = kept[cut:]
    yield linked(kept, kept_chain)


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all within ``max_bits`` bits of each other."""
    chains = []
    for number, (turn, widths) in enumerate(_chain_widths(max_bits)):
        turned = f"(fingerprint << {turn} | shiftrightunsigned(fingerprint, {64 - turn}))" if turn else "fingerprint"
        chains.append(f"struct({number} AS chain, {turned} AS turned, "
                      f"shiftrightunsigned({turned}, {64 - widths[_EQUAL - 1]}) AS head)")
    return fingerprints.select("fingerprint").distinct() \
        .select(F.explode(F.expr(f"array({', '.join(chains)})")).alias("row")).select("row.*") \
        .repartition("chain", "head").sortWithinPartitions("chain", "turned").select("chain", "turned") \
        .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint`` (signed long) and ``component_id`` of every text, one row per input row.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id``
    is the smallest id reachable over such links. Null and empty texts have fingerprint 0 and
    are linked like others. Rows without an id take part but name no group.
    """
    rows = stored(fingerprint_texts(documents, id_column, text_column, shingle_words))
    distinct = rows.groupBy("fingerprint").agg(F.min(id_column).alias("least"), F.count("*").alias("texts"))
    roots = smallest_reachable(link_fingerprints(distinct, max_bits))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left") \
        .select("fingerprint", "least", "texts", F.coalesce("root", "fingerprint").alias("root"))
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    found = stored(grouped.join(named, "root").select("fingerprint", "component_id", "texts"))
    # At most so many fingerprints are this common. Their texts stay where they are, and the others' are spread evenly.
    common = F.broadcast(found.where(F.col("texts") * _COMMON_FINGERPRINTS >= rows.count()))
    return rows.join(common, "fingerprint") \
        .unionByName(rows.join(common, "fingerprint", "left_anti").join(found, "fingerprint")) \
        .select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of each group of near duplicates, all columns kept.

    Rows that repeat an id are one document, of which one row stays. Of rows without an id,
    one of each text stays.
    """
    groups = near_duplicate_groups(documents.select(id_column, text_column), id_column, text_column, shingle_words,
                                   max_bits)
    extra = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).cast("string").alias("key"))
    rows, text = numbered(documents, text_column)
    own_id = F.col(rows.columns[documents.columns.index(id_column)]).cast("string")
    key = F.coalesce(own_id, F.concat(F.lit("text "), F.sha2(F.col(text), 256)), F.lit("text"))
    return rows.withColumn("key", key).dropDuplicates(["key"]).join(extra, "key", "left_anti") \
        .select(*rows.columns).toDF(*documents.columns)
