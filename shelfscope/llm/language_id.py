"""Recognise the language of texts by the word pieces they are made of.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to split it into pieces, so no single split has to
be right. The piece probabilities are learned by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.documents import map_texts, numbered
from shelfscope.llm.pieces import SPACE, PieceTable, by_length, code_points, read_pieces

UNDETERMINED = "und"
# Texts learned from, for each language.
SAMPLE = 400
ROUNDS = 3
# Words whose scores a Python worker remembers; then it starts anew.
REMEMBERED_WORDS = 300_000

# Letters; longer runs, as in scripts without spaces, are scored in parts.
_WORD = re.compile(r"[^\W\d_]{1,24}")
# Probability of a character without a piece, the same in every language.
_UNKNOWN = 1e-7
# Uses given to every piece beforehand, so that none is impossible.
_UNSEEN = 0.1


def letter_words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def piece_texts(model_path: str | None = None) -> list[str]:
    """The vocabulary: lower-case pieces made of letters, with the mark of a word's start."""
    pieces = read_pieces(model_path)
    return sorted({text for i in pieces.normal for text in [pieces.texts[i]]
                   if text == text.lower() and (text == SPACE or text.removeprefix(SPACE).isalpha())})


class Splits:
    """Sums over all ways to split words into pieces, for several languages at once."""

    def __init__(self, texts: Sequence[str], probabilities: np.ndarray):
        self.table = PieceTable(dict(enumerate(texts)))
        # by piece and language; the last row is for characters without a piece
        self.p = np.vstack([probabilities, np.full(probabilities.shape[1], _UNKNOWN)])

    def _forward(self, words: list[str]) -> tuple[dict[int, np.ndarray], np.ndarray]:
        codes = code_points([SPACE + w for w in words], len(words[0]) + 1)
        found = self.table.find(codes)
        single = found.setdefault(1, np.full(codes.shape, -1, np.int32))
        single[single < 0] = len(self.p) - 1
        sums = np.zeros((codes.shape[1] + 1, len(words), self.p.shape[1]))
        sums[0] = 1.0
        for end in range(1, len(sums)):
            for size, ids in found.items():
                if size <= end:
                    word = np.nonzero(ids[:, end - size] >= 0)[0]
                    sums[end, word] += sums[end - size, word] * self.p[ids[word, end - size]]
        return found, sums

    def scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (all of one length) in each language."""
        return np.log(self._forward(words)[1][-1])

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``words``; ``weights``: occurrences by word and language."""
        found, sums = self._forward(words)
        after = np.zeros_like(sums)
        after[-1] = weights / sums[-1]
        used = np.zeros_like(self.p)
        for start in range(len(sums) - 2, -1, -1):
            for size, ids in found.items():
                if start + size < len(sums):
                    word = np.nonzero(ids[:, start] >= 0)[0]
                    onward = self.p[ids[word, start]] * after[start + size, word]
                    after[start, word] += onward
                    np.add.at(used, ids[word, start], sums[start, word] * onward)
        return used[:-1]


# Share of words taken to come from another language than the rest of their text.
_FOREIGN = 0.2


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    probabilities: np.ndarray = field(compare=False)  # by piece and language
    digest: str = ""  # of the probabilities, so that equal models compare equal


def _word_counts(batches):
    """Occurrences of each word by language within a batch."""
    for batch in batches:
        counts = Counter()
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.update((language, word) for word in letter_words(text))
        keys = list(counts)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array(
            [k[1] for k in keys], pa.string()), pa.array(counts.values(), pa.int64())], ["language", "word", "n"])


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang", sample: int = SAMPLE, rounds: int = ROUNDS,
                    model_path: str | None = None) -> LanguageModel:
    """Learn piece probabilities from about ``sample`` texts of each language, chosen by a hash of their ids.

    Rows without a language or text don't count. The driver gets sums by piece and language only.
    """
    rows = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    total = {r[0]: r[1] for r in rows.groupBy(language_column).count().collect()}
    languages, texts = tuple(sorted(total)), tuple(piece_texts(model_path))
    probabilities = np.full((len(texts), len(languages)), 1.0 / len(texts))
    if not languages:
        return LanguageModel(languages, texts, probabilities)
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(sample / n)) for k, n in total.items()))
    chosen = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share[F.col(language_column)] * 1_000_000
    words = rows.where(chosen).select(language_column, text_column) \
        .mapInArrow(_word_counts, "language string, word string, n long") \
        .groupBy("word", "language").agg(F.sum("n").alias("n")).persist()
    for _ in range(rounds):
        model = labelled.sparkSession.sparkContext.broadcast(LanguageModel(languages, texts, probabilities))
        used = words.mapInArrow(lambda batches, model=model: _expected_use(model.value, batches),
                                "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n"))
        table = np.full(probabilities.shape, _UNSEEN)
        for piece, language, n in used.collect():  # at most one row for each piece and language
            table[piece, language] += n
        probabilities = table / table.sum(axis=0)
    words.unpersist()
    return LanguageModel(languages, texts, probabilities, sha256(probabilities.tobytes()).hexdigest())


def _expected_use(model: LanguageModel, batches):
    """Sums of expected uses by piece and language over the word counts of a task."""
    splits = Splits(model.pieces, model.probabilities)
    used = np.zeros(model.probabilities.shape)
    column = {language: i for i, language in enumerate(model.languages)}
    for batch in batches:
        counts: dict[str, list] = {}
        for word, language, n in zip(*(c.to_pylist() for c in batch.columns)):
            counts.setdefault(word, [0.0] * len(column))[column[language]] += n
        for words in by_length([*counts]):
            used += splits.expected(words, np.array([counts[w] for w in words]))
    piece, language = np.nonzero(used)
    yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(language, pa.int32()),
                                      pa.array(used[piece, language])], ["piece", "language", "n"])


class Recogniser:
    """Scores texts word by word and remembers the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.splits = Splits(model.pieces, model.probabilities)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages)))

    def _learn(self, words: set[str]) -> None:
        if len(self.rows) > REMEMBERED_WORDS:
            self._forget()
        groups = by_length([*words.difference(self.rows)], cells=100_000)
        for group in groups:
            self.rows.update(zip(group, range(len(self.rows), len(self.rows) + len(group))))
        self.scores = np.concatenate([self.scores, *(self._votes(self.splits.scores(g)) for g in groups)])

    @staticmethod
    def _votes(scores: np.ndarray) -> np.ndarray:
        """Log share of each language, kept from falling near zero: a foreign passage can't outweigh the rest."""
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        return np.log((1 - _FOREIGN) * shares + _FOREIGN / shares.shape[1])

    def predict(self, texts):
        """The most probable language of each text, and its probability among all languages."""
        split = [*map(letter_words, texts)]
        if not self.languages:
            return [(UNDETERMINED, 0.0) for _ in texts]
        self._learn({*chain.from_iterable(split)})
        return [self._best(words) for words in split]

    def _best(self, words: list[str]) -> tuple[str, float]:
        if not any(char.isalpha() for word in words for char in word):  # numerals such as ½ are no letters
            return UNDETERMINED, 0.0
        total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1.0 / np.exp(total - total[best]).sum())


@lru_cache(maxsize=1)
def _recogniser(model: LanguageModel) -> Recogniser:
    """A Python worker keeps the words it knows from task to task."""
    return Recogniser(model)


def predict_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every text, from the text alone.

    A null text or one without letters gets ``und`` and 0, as does every text if no
    language was learned. One row per input row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents, [id_column], [text_column], "lang_pred string, score double",
                     lambda: _recogniser(shared.value).predict)


def keep_recognised(documents: DataFrame, model: LanguageModel, text_column: str = "text",
                    language_column: str = "lang") -> DataFrame:
    """The documents whose text shows a language, which replaces that in ``language_column``; other columns stay.

    Null texts and texts without letters are left out, as is every text if no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows, text = numbered(documents, text_column)
    language = rows.columns[documents.columns.index(language_column)]
    found = map_texts(rows, rows.columns, [text], "lang_pred string, score double",
                      lambda: _recogniser(shared.value).predict)
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn(language, F.col("lang_pred")) \
        .select(*rows.columns).toDF(*documents.columns)
