"""Find licence names and licence notices in texts.

A notice is described by a template: mandatory words, optional regions and replaceable
regions. Each template is compiled into an automaton over words, which then reads a text
once and accepts wherever all mandatory words stand in order, with nothing between them
but what the template allows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfscope.llm.documents import each, map_texts
from shelfscope.llm.license_templates import PHRASES, TEMPLATES
from shelfscope.llm.words import plain_words

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)[^>]*>>")

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


@dataclass(frozen=True)
class TemplateAutomaton:
    """States 0..n; ``step[s]`` maps a word to the state behind it, ``skips[s]`` are reached without a word."""

    step: tuple[dict[bytes, int], ...]
    skips: tuple[tuple[int, ...], ...]
    anchor: bytes  # the longest run of mandatory words, which every accepted text contains

    def _reach(self, states: set[int]) -> set[int]:
        open_, reached = list(states), set(states)
        while open_:
            for other in self.skips[open_.pop()]:
                if other not in reached:
                    reached.add(other)
                    open_.append(other)
        return reached

    def accepts(self, words: list[bytes]) -> bool:
        """Whether the notice stands anywhere in the words: one pass, whatever the number of starts."""
        last, begin = len(self.step) - 1, self._reach({0})
        active: set[int] = set()
        for word in words:
            active = self._reach({to for s in active | begin
                                  if (to := self.step[s].get(word, self.step[s].get(b""))) is not None})
            if last in active:
                return True
        return False


def compile_template(template: str, most_replaced: int = 8) -> TemplateAutomaton:
    """Compile template markup; ``<<var>>`` matches 1 to ``most_replaced`` words of any kind.

    In ``step`` the empty word stands for any word.
    """
    step: list[dict[bytes, int]] = [{}]
    skips: list[list[int]] = [[]]
    optional: list[int] = []
    runs: list[list[bytes]] = [[]]

    def add(word: bytes) -> None:
        step[-1][word] = len(step)
        step.append({})
        skips.append([])

    at = 0
    for mark in [*_MARKUP.finditer(template), None]:
        for word in plain_words(template[at : mark.start() if mark else len(template)]):
            add(word)
            if not optional:
                runs[-1].append(word)
        if mark is None:
            break
        at = mark.end()
        runs.append([])
        if mark[1] == "var":
            first = len(step)
            for _ in range(most_replaced):
                add(b"")
            for state in range(first, len(step) - 1):
                skips[state].append(len(step) - 1)
        elif mark[1] == "beginOptional":
            optional.append(len(step) - 1)
        else:
            skips[optional.pop()].append(len(step) - 1)
    if optional or not any(runs):
        raise ValueError("a template needs mandatory words, and an end for each optional region")
    return TemplateAutomaton(tuple(step), tuple(map(tuple, skips)), b" ".join(max(runs, key=len)))


def license_scanner(phrases: dict[str, str], templates: dict[str, str]):
    """A function from a text to the values of SCHEMA."""
    named = [(b" " + b" ".join(plain_words(phrase)) + b" ", label) for phrase, label in phrases.items()]
    automata = [(b" " + a.anchor + b" ", a, label) for label, t in templates.items() for a in [compile_template(t)]]

    def scan(text: str | None) -> tuple:
        words = plain_words(text)
        spaced = b" " + b" ".join(words) + b" "
        places, base = [], set()
        for phrase, label in named:
            at = spaced.find(phrase)
            while at >= 0:
                places.append(at)
                base.add(label)
                at = spaced.find(phrase, at + 1)
        notices = {label for anchor, automaton, label in automata if anchor in spaced and automaton.accepts(words)}
        first, last = (spaced.count(b" ", 0, f(places)) for f in (min, max)) if places else (None, None)
        return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | notices)),
                1.0 if notices else 0.5 if base else 0.0)

    return scan


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence names and notices of every text, one row per input row.

    ``n_base`` counts all places of the phrases, ``first_word`` and ``last_word`` are the
    positions of the first and last (null without any). ``labels`` adds the notices accepted
    by a template. ``score`` is 1 with a whole notice, 0.5 with a name alone, else 0. A null
    or empty text has no words and no labels; repeated rows each get their own row.
    """
    return map_texts(documents, [id_column], [text_column], SCHEMA, lambda: each(license_scanner(phrases, templates)))
