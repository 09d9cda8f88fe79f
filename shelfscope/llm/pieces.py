"""A public vocabulary of word pieces, read from a SentencePiece model file.

Pieces and their scores are used as a unigram vocabulary: a text is split so that the
scores of its pieces have the largest sum. Spaces are written as the mark ``▁``, one more
stands before the text, and a character without a piece is written as its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

_SPACED = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Pieces:
    """``texts`` and ``scores`` by id; ``normal`` ids stand for their text, ``byte_ids`` for the 256 bytes."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    normal: tuple[int, ...]
    byte_ids: tuple[int, ...]

    @property
    def unknown_score(self) -> float:
        """Score of a character without a piece: 10 below the lowest of all pieces."""
        return min(self.scores[i] for i in self.normal) - 10.0


def read_pieces(path: str | None = None) -> Pieces:
    """Read a model file on the driver; by default the one in the folder named by TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    texts = tuple(model.id_to_piece(i) for i in ids)
    normal = tuple(i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                          or model.is_unused(i)))
    byte_ids = tuple(i for i in ids if model.is_byte(i))
    if len(byte_ids) != 256 or any(SPACE in texts[i].lstrip(SPACE) for i in normal):
        raise ValueError("the vocabulary needs all 256 bytes, and no piece that runs on into the next word")
    return Pieces(texts, tuple(model.get_score(i) for i in ids), normal, byte_ids)


def spaced_words(text: str) -> list[str]:
    """Cut a text at its spaces, without the one space (or start) before each word.

    Further spaces stay with the word behind them. No piece crosses these cuts, so every
    word can be split into pieces by itself.
    """
    if not text:
        return []
    return [w[1:] for w in _SPACED.findall(" " + text)] if "  " in text or text[0] == " " or text[-1] == " " \
        else text.split(" ")


class PieceTable:
    """Finds the pieces inside many words of equal length at once.

    Hashes of all substrings of one length probe the sorted hashes of the pieces of that
    length, after a table of their top bits has ruled out most; characters are compared
    where a hash is found.
    """

    _BASE = np.uint64(0x9E3779B97F4A7C15)
    _TOP = np.uint64(64 - 18)

    def __init__(self, texts: dict[int, str]):
        by_length: dict[int, list[int]] = {}
        for number, text in texts.items():
            by_length.setdefault(len(text), []).append(number)
        self.lengths = sorted(by_length)
        self.keys, self.ids, self.codes, self.filters = {}, {}, {}, {}
        for length, ids in by_length.items():
            codes = code_points([texts[i] for i in ids], length)
            keys = 0
            for size in range(1, length + 1):
                keys = self._longer(keys, codes, size)
            order = np.argsort(keys[:, 0])
            self.keys[length], self.codes[length] = keys[order, 0], codes[order]
            self.ids[length] = np.array(ids, np.int32)[order]
            self.filters[length] = np.zeros(1 << 18, bool)
            self.filters[length][keys[:, 0] >> self._TOP] = True

    def _longer(self, hashes: np.ndarray | int, codes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all substrings of ``length`` characters from those one character shorter."""
        shorter = hashes[:, : codes.shape[1] - length + 1] if length > 1 else np.uint64(0)
        return (shorter ^ (shorter >> np.uint64(29)) ^ codes[:, length - 1 :]) * self._BASE + np.uint64(length)

    def find(self, codes: np.ndarray) -> dict[int, np.ndarray]:
        """For each piece length the id of the piece at every word and start, -1 for none."""
        found, hashes = {}, 0
        for length in range(1, min(self.lengths[-1], codes.shape[1]) + 1):
            hashes = self._longer(hashes, codes, length)
            if length in self.keys:
                ids = np.full(hashes.shape, -1, np.int32)
                word, start = np.nonzero(self.filters[length][hashes >> self._TOP])
                wanted = hashes[word, start]
                at = np.minimum(np.searchsorted(self.keys[length], wanted), len(self.keys[length]) - 1)
                same = self.keys[length][at] == wanted
                word, start, at = word[same], start[same], at[same]
                window = np.lib.stride_tricks.sliding_window_view(codes, length, axis=1)[word, start]
                same = (window == self.codes[length][at]).all(axis=1)
                ids[word[same], start[same]] = self.ids[length][at[same]]
                found[length] = ids
        return found


def code_points(words: list[str], length: int) -> np.ndarray:
    """Characters of words of one length as numbers, a row for each word."""
    characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return characters.reshape(len(words), length).astype(np.uint64)


def by_length(words: list[str], cells: int = 400_000, similar: bool = False) -> list[list[str]]:
    """Group words of equal length, at most ``cells`` characters (or one longer word) in a group.

    With ``similar``, words of over 32 characters share a group if their lengths differ by an eighth at most.
    """
    groups: dict[int, list[str]] = {}
    for word in words:
        length = len(word)
        if similar and length > 32:
            step = 1 << (length.bit_length() - 4)
            length = -(-length // step) * step
        groups.setdefault(length, []).append(word)
    return [group[i : i + max(1, cells // max(1, length))] for length, group in groups.items()
            for i in range(0, len(group), max(1, cells // max(1, length)))]
