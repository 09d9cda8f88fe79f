"""Review tokenisation: lower-case words of three or more ASCII letters.

A word is a run of ``a``–``z`` of length three or more with no letter or digit of
any script, and no underscore, directly before or after it. So ``don't`` gives
``don``, ``usb-c`` gives ``usb``, and ``café``, ``usb3``, ``cable²`` give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"(?<![\p{L}\p{N}_])[a-z]{3,}(?![\p{L}\p{N}_])"

# Default stop words of the review word count: the marketplace name and common
# English and shopping words, as the product API filters them.
STOP_WORDS = (
    "amazon",
    "after", "all", "also", "and", "are", "been", "best", "but", "buy", "can", "could",
    "did", "for", "from", "get", "good", "got", "great", "had", "has", "have", "her",
    "his", "item", "its", "just", "like", "money", "more", "nice", "not", "one", "our",
    "price", "product", "quality", "she", "than", "that", "the", "their", "they", "this",
    "time", "use", "used", "using", "value", "very", "was", "well", "when", "which",
    "will", "with", "would", "you", "your",
)


def words(text: Column) -> Column:
    """Array of the words of a text, in order, stop words included."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def not_stop_word(word: Column, stop_words=STOP_WORDS) -> Column:
    """True for a word outside the stop list. With more than ten entries Spark tests
    membership in a hash set, which is far cheaper than scanning an array per word."""
    if not stop_words:
        return F.lit(True)
    return ~word.isin(*sorted(set(stop_words)))


def explode_words(df: DataFrame, text: str, keep: list[str], stop_words=STOP_WORDS) -> DataFrame:
    """One row per word occurrence of ``text`` (NULL texts give none), with the ``keep``
    columns and the word as ``word``; stop words removed after exploding."""
    rows = df.where(F.col(text).isNotNull()).select(*keep, F.explode(words(F.col(text))).alias("word"))
    return rows.where(not_stop_word(F.col("word"), stop_words))
