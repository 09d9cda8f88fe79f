"""Encode texts as token ids and decode them back."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from shelfscope.llm.documents import each, map_texts
from shelfscope.llm.pieces import SPACE, Pieces, PieceTable, by_length, code_points, read_pieces, spaced_words

# Words whose tokens a Python worker remembers; then it starts anew. Longer ones are split each time.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40


class Codec:
    """Splits words into the pieces with the largest sum of scores, many words at a time."""

    def __init__(self, pieces: Pieces):
        self.table = PieceTable({i: pieces.texts[i] for i in pieces.normal})
        self.scores = np.array([*pieces.scores, pieces.unknown_score])  # the last is for unknown characters
        self.unknown = len(pieces.scores)
        self.lengths = np.array([*map(len, pieces.texts), 1], np.int64)
        self.byte_ids = pieces.byte_ids
        self.surfaces = [text.replace(SPACE, " ").encode() for text in pieces.texts]
        for byte, i in enumerate(pieces.byte_ids):
            self.surfaces[i] = bytes([byte])
        self.known: dict[str, bytes] = {}

    def _split(self, words: list[str]) -> list[bytes]:
        """Ids (as int32 bytes) of words of similar length, which advance together character by character."""
        texts = [SPACE + word.replace(" ", SPACE) for word in words]
        lengths = np.array([*map(len, texts)])
        codes = code_points([text.ljust(lengths.max(), "\0") for text in texts], lengths.max())
        count, length = codes.shape
        found = self.table.find(codes)
        single = found.setdefault(1, np.full(codes.shape, -1, np.int32))
        single[single < 0] = self.unknown
        used = {size: (ids >= 0).any(axis=0).tolist() for size, ids in found.items()}
        sizes = sorted(found, reverse=True)
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0.0
        last = np.zeros((length + 1, count), np.int32)
        for end in range(1, length + 1):
            for size in sizes:  # longest first: of equal scores it wins, as in the tokenizer
                if size <= end and used[size][end - size]:
                    ids = found[size][:, end - size]
                    score = np.where(ids >= 0, best[end - size] + self.scores[ids], -np.inf)
                    better = score > best[end]
                    best[end][better] = score[better]
                    last[end][better] = ids[better]
        at, rows = lengths, np.arange(count)  # each word ends at its own length
        steps = []
        while at.any():
            ids = np.where(at > 0, last[at, rows], -1)
            steps.append(ids)
            at = at - np.where(ids >= 0, self.lengths[ids], 0)
        tokens = np.stack(steps[::-1], axis=1)
        ends = np.cumsum((tokens >= 0).sum(axis=1)).tolist()
        flat = tokens[tokens >= 0].astype(np.int32).tobytes()
        encoded = [flat[4 * start : 4 * end] for start, end in zip([0, *ends], ends)]
        for row in np.nonzero((tokens == self.unknown).any(axis=1))[0]:
            encoded[row] = self._with_bytes(texts[row], np.frombuffer(encoded[row], np.int32))
        return encoded

    def _with_bytes(self, text: str, tokens: np.ndarray) -> bytes:
        """Write unknown characters as the ids of their UTF-8 bytes."""
        out, at = [], 0
        for i in tokens.tolist():
            out += [self.byte_ids[b] for b in text[at].encode("utf-8", "replace")] if i == self.unknown else [i]
            at += int(self.lengths[i])
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray | None]:
        """Token ids of every text; none for an empty text, null for null."""
        split = [spaced_words(text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = {*chain.from_iterable(split)}.difference(self.known)
        for group in by_length([*new], similar=True):
            self.known.update(zip(group, self._split(group)))
        found = [None if text is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
                 for text, words in zip(texts, split)]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return found

    def decode(self, tokens: Sequence[int] | None) -> str | None:
        """The text of token ids: bytes that aren't UTF-8 become replacement characters."""
        if tokens is None:
            return None
        ids = tokens.tolist() if isinstance(tokens, np.ndarray) else tokens
        return b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _codec(pieces: Pieces) -> Codec:
    """A Python worker keeps its codec, and the words it knows, from task to task."""
    return Codec(pieces)


def encode_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 model_path: str | None = None) -> DataFrame:
    """``token_ids`` and ``n_tokens`` of every text, and whether decoding them gives the text back (``restored``).

    Null texts have null ids and count as restored; empty texts have no ids. Only a text
    that itself contains the space mark ``▁`` isn't restored: it reads as a space.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def start():
        codec = _codec(pieces.value)

        def work(texts):
            for text, ids in zip(texts, codec.encode(texts)):
                yield ids, 0 if ids is None else len(ids), codec.decode(ids) == text

        return work

    return map_texts(documents, [id_column], [text_column], "token_ids array<int>, n_tokens long, restored boolean",
                     start)


def decode_texts(tokens: DataFrame, id_column: str = "doc_id", ids_column: str = "token_ids",
                 model_path: str | None = None) -> DataFrame:
    """``text`` of every row of token ids; null ids give a null text."""
    pieces = tokens.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def start():
        codec = _codec(pieces.value)
        return each(lambda ids: (codec.decode(ids),))

    return map_texts(tokens, [id_column], [ids_column], "text string", start)
