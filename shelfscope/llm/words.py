"""Words of a text as UTF-8 bytes: runs of ASCII letters and digits and all non-ASCII characters."""

from __future__ import annotations

# A-Z become a-z; every other ASCII character except a-z and 0-9 becomes a space.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
                  for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words in order, A-Z lower-cased; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if text else []
