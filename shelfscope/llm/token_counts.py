"""Count the tokens of texts without making them."""

from __future__ import annotations

from functools import lru_cache
from math import inf

import ahocorasick
from pyspark.sql import DataFrame

from shelfscope.llm.documents import each, map_texts
from shelfscope.llm.pieces import SPACE, Pieces, read_pieces, spaced_words

# Words whose counts a Python worker remembers; then it starts anew. Longer ones are counted each time.
REMEMBERED_WORDS = 600_000
REMEMBERED_LENGTH = 40


class TokenCounter(dict):
    """Word to number of tokens, worked out when first asked for.

    An Aho-Corasick automaton lists the pieces that end at each character. The best score
    up to there and its number of pieces are all that is carried on. Of equal scores the
    one with the longest last piece wins, as in the tokenizer.
    """

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.unknown = pieces.unknown_score
        self.automaton = ahocorasick.Automaton()
        for char in {*"".join(pieces.texts[i] for i in pieces.normal)}:
            self.automaton.add_word(char, (1, self.unknown, len(char.encode())))
        for i in pieces.normal:
            self.automaton.add_word(pieces.texts[i], (len(pieces.texts[i]), pieces.scores[i], 1))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        text = SPACE + word.replace(" ", SPACE)
        scores, counts = [0.0], [0]  # best score and its tokens up to each character
        best, count = -inf, 0
        for end, (length, score, tokens) in self.automaton.iter(text):
            if end > len(scores) - 1:
                self._add_unknown(text[len(scores) - 1 : end], scores, counts)
            # pieces ending here come longest first; the character alone is the last
            if scores[-length] + score > best:
                best, count = scores[-length] + score, counts[-length] + tokens
            if length == 1:
                scores.append(best)
                counts.append(count)
                best = -inf
        self._add_unknown(text[len(scores) - 1 :], scores, counts)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = counts[-1]
        return counts[-1]

    def _add_unknown(self, characters: str, scores: list[float], counts: list[int]) -> None:
        """Characters that are in no piece count as their UTF-8 bytes."""
        for char in characters:
            scores.append(scores[-1] + self.unknown)
            counts.append(counts[-1] + len(char.encode("utf-8", "replace")))

    def count(self, text: str | None) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, spaced_words(text or "")))


@lru_cache(maxsize=1)
def _counter(pieces: Pieces) -> TokenCounter:
    """A Python worker keeps its counter, and the words it knows, from task to task."""
    return TokenCounter(pieces)


def count_tokens(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 model_path: str | None = None) -> DataFrame:
    """``n_tokens`` of every text under the model file's pieces; 0 for null and empty texts."""
    pieces = documents.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def start():
        counter = _counter(pieces.value)
        return each(lambda text: (counter.count(text),))

    return map_texts(documents, [id_column], [text_column], "n_tokens long", start)
