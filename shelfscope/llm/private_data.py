"""Find and mask personal data: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import DataFrame

from shelfscope.llm.documents import each, map_column, map_texts, numbered


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


# A local part or a number starts where the characters before it end. Stating that, and never
# giving characters back, keeps the search linear on endless runs of letters or digits.
_LOCAL = "A-Za-z0-9._%+-"
_EMAIL_HERE = re.compile(rf"[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(rf"(?<![{_LOCAL}]){_EMAIL_HERE.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])")

# Countries by the length of their account numbers, also those that use them without being in the registry.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"


# The number ends at its country's length, whatever follows.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})"
                   rf"(?:{'|'.join(starmap(_iban_pattern, IBAN_COUNTRIES.items()))})")

# Words that make a number nearby more likely to be personal, by kind.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|mailto)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|login|client)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security|insurance number)\b", re.I),
}
CONTEXT_CHARS = 40

# Score of a confirmed pattern by itself; a context word adds 0.3. Only what scores 0.5 or
# more counts, so a bare 3-2-4 digit number needs a word beside it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.7, "ssn": 0.3}
LEAST_SCORE = 0.5


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while found := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
        yield found
        at = found.end()


def _ibans(text: str) -> Iterator[re.Match]:
    at = 0
    while found := _IBAN.search(text, at):
        valid = mod97(found[0].replace(" ", ""))
        if valid:
            yield found
        at = found.end() if valid else found.start() + 1  # a number may begin within what only looked like one


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _proposals(text: str) -> Iterator[tuple[str, re.Match]]:
    """Pattern matches whose checks pass, by kind and then position."""
    if "@" in text:
        yield from (("email", m) for m in _emails(text))
    yield from (("ip", m) for m in _IP.finditer(text)
                if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")))
    yield from (("card", m) for m in _CARD.finditer(text) if m.end() - m.start() >= 12
                and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits))
    if "+" in text:
        yield from (("phone", m) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    yield from (("iban", m) for m in _ibans(text))
    yield from (("ssn", m) for m in _NUMBER.finditer(text))


def private_spans(text: str | None) -> list[Span]:
    """Personal data in a text by start, then kind in the order of SCORES; spans of different kinds may overlap."""
    found = []
    for kind, match in _proposals(text or ""):
        start, end = match.span()
        near = CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS) : start]) \
            or CONTEXT[kind].search(text[end : end + CONTEXT_CHARS])
        score = min(1.0, SCORES[kind] + (0.3 if near else 0.0))
        if score >= LEAST_SCORE:
            found.append(Span(kind, start, end, score))
    kinds = list(SCORES)
    return sorted(found, key=lambda s: (s.start, kinds.index(s.kind)))


def find_private_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``found``: the personal data of every text as kind, start, end (code points, end exclusive) and score.

    One row per input row; null and empty texts have none.
    """
    return map_texts(documents, [id_column], [text_column],
                     "found array<struct<kind:string,start:int,end:int,score:double>>",
                     lambda: each(lambda text: ([vars(span) for span in private_spans(text)],)))


def mask(text: str | None) -> str | None:
    """The text with each personal span replaced by its kind in brackets, overlapping ones by the first's."""
    parts, at = [], 0
    for span in private_spans(text):
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:] if parts else text


def mask_private_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with personal data masked in their texts; every other column and text is unchanged."""
    rows, text = numbered(documents, text_column)
    masked = map_column(rows, text, f"{text} string", lambda: each(lambda value: (mask(value),)))
    return masked.select(*rows.columns).toDF(*documents.columns)
