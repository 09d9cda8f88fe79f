"""Fingerprints whose likeness estimates how similar two texts are.

A text is the multiset of its word pairs. Consistent weighted sampling draws one pair for
each position of the fingerprint, so that two texts draw the same with a probability equal
to their generalised Jaccard similarity (shared occurrences by all occurrences).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.documents import map_texts

SAMPLES = 64
_POOL_BITS = 16
_PART_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_LOWER_WORDS = np.array([0x20 if b <= 0x20 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


class Sampler:
    """Draws ``samples`` word pairs from a text, each weighted by its occurrences.

    For every pair and position the method needs two gamma variates r and c and a uniform
    one b. They are looked up in a fixed pool by a hash of the pair and the position.
    """

    def __init__(self, samples: int = SAMPLES):
        random = np.random.default_rng(20_240_131)
        size = 1 << _POOL_BITS
        self.r = random.gamma(2.0, 1.0, size).astype(np.float32)
        self.b = random.random(size).astype(np.float32)
        self.log_c = np.log(random.gamma(2.0, 1.0, size)).astype(np.float32)
        self.once = self.log_c + self.r * self.b - self.r  # log a of a pair that occurs once
        self.turns = random.integers(1 << 63, size=(samples, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def _words(self, data: np.ndarray) -> np.ndarray:
        """Hashes of the words between blanks; ``data`` ends with a blank."""
        blank = data == 0x20
        ends = np.nonzero(blank[1:] & ~blank[:-1])[0] + 1
        starts = np.nonzero(~blank & np.concatenate([[True], blank[:-1]]))[0]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * self._powers(_ODD, len(data)), dtype=np.uint64)])
        return _mix((sums[ends] - sums[starts]) * self._powers(_INVERSE, len(data))[starts])

    @staticmethod
    @lru_cache(maxsize=2)
    def _table(base: np.uint64, size: int) -> np.ndarray:
        return np.multiply.accumulate(np.full(size, base))

    def _powers(self, base: np.uint64, size: int) -> np.ndarray:
        return self._table(base, max(_PART_BYTES, 1 << size.bit_length()))[:size]

    def pairs(self, text: str) -> np.ndarray:
        """Hashes of all pairs of neighbouring words; of a single word alone."""
        data = _LOWER_WORDS[np.frombuffer(text.encode("utf-8", "surrogatepass") + b" ", np.uint8)]
        parts, start = [], 0
        while start < len(data):  # in parts that end with a blank, so that long texts take little memory
            end = start + _PART_BYTES
            blanks = np.nonzero(data[start:end] == 0x20)[0]
            end = start + int(blanks[-1]) + 1 if len(blanks) else end + int(np.argmax(data[end:] == 0x20)) + 1
            parts.append(self._words(data[start:end]))
            start = end
        words = np.concatenate(parts)
        return _mix(words[:-1] * _ODD + words[1:]) if len(words) > 1 else words

    def draw(self, text: str | None) -> str:
        """The fingerprint: four hexadecimal digits for each sample, all zero without words."""
        pairs, counts = np.unique(self.pairs(text or ""), return_counts=True)
        if not len(pairs):
            return "0000" * len(self.turns)
        least = np.full(len(self.turns), np.inf, np.float32)
        drawn = np.zeros(len(self.turns), np.uint64)
        for start in range(0, len(pairs), 2_048):
            part, count = pairs[start : start + 2_048], counts[start : start + 2_048]
            pool = (part * self.turns) >> np.uint64(64 - _POOL_BITS)
            log_a = self.once[pool]
            steps = np.zeros(pool.shape, np.uint64)
            often = np.nonzero(count > 1)[0]
            if len(often):
                own = pool[:, often]
                r, b = self.r[own], self.b[own]
                step = np.floor(np.log(count[often]).astype(np.float32) / r + b)
                log_a[:, often] = self.log_c[own] - r * (step - b) - r
                steps[:, often] = step
            best = log_a.argmin(axis=1)
            row = np.arange(len(best))
            better = log_a[row, best] < least
            least[better] = log_a[row, best][better]
            drawn[better] = (part[best] + steps[row, best] * _ODD)[better]
        return (_mix(drawn) >> np.uint64(48)).astype(">u2").tobytes().hex()


@lru_cache(maxsize=1)
def _sampler(samples: int) -> Sampler:
    """A Python worker keeps its tables from task to task."""
    return Sampler(samples)


def fingerprint_columns(rows: DataFrame, keep: list[str], texts: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """A fingerprint for each text column: ``texts`` maps its name to that of the new column.

    Equal texts have equal fingerprints, and so have texts with the same word pairs. Null,
    empty and blank texts have the fingerprint of all zeros. One row per input row.
    """
    def start():
        draw = _sampler(samples).draw
        return lambda values: ([*map(draw, value)] if len(texts) > 1 else [draw(value)] for value in values)

    return map_texts(rows, keep, list(texts), ", ".join(f"`{name}` string" for name in texts.values()), start)


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """Share of samples that two fingerprints have in common: 0 for unlike texts, 1 for equal ones."""
    places = F.sequence(F.lit(0), F.lit(samples - 1))
    same = F.filter(places, lambda i: F.substr(one, 4 * i + 1, F.lit(4)) == F.substr(other, 4 * i + 1, F.lit(4)))
    return F.size(same) / F.lit(float(samples))
