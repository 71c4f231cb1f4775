"""License scan: license templates with markup, compiled into one token automaton.

A template is the wording of a license notice. Plain words are mandatory and
must match exactly; ``<<beginOptional>> ... <<endOptional>>`` encloses wording
that may be absent; ``<<var;words=A-B>>`` stands for A to B words of any kind,
such as a holder's name. All templates run as one automaton from every word
that can begin one, so a text is read once whatever their number. Of the notices
that begin at the same word, only the longest counts.

Words are runs of ASCII letters and digits and of all characters beyond
ASCII; A-Z count as lower case. A null text counts as empty: it has no words,
no labels and score 0. Repeated rows are scanned one by one. An input column
that bears the name of the result column is replaced.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # after bytes.lower(), which changes A-Z only
MARKUP = re.compile(r"<<(beginOptional|endOptional|var)(?:;words=(\d+)-(\d+))?>>|([^<]+)")

#: Mentions: (label, phrase). They are counted apart from the notices.
MENTIONS = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: With straight quotes, which are no part of a word, or with curly ones, which are.
AS_IS = "<<beginOptional>>as is<<endOptional>><<beginOptional>>“as is”<<endOptional>>"

MIT_OPENING = (
    "permission is hereby granted free of charge to any person obtaining a copy of"
    " this <<var;words=1-4>> and associated documentation files the <<var;words=1-4>> to deal in"
    " the <<var;words=1-4>> without restriction")
MIT_TEXT = MIT_OPENING + (
    " including without limitation the rights to use copy modify merge publish distribute"
    " sublicense and or sell copies of the software and to permit persons to whom the software is"
    " furnished to do so subject to the following conditions"
    " the above copyright notice and this permission notice"
    " <<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies"
    " or substantial portions of the software"
    f" the software is provided {AS_IS} without warranty of any kind express or implied including but"
    " not limited to the warranties of merchantability fitness for a particular purpose and"
    " noninfringement in no event shall <<var;words=1-20>> be liable for any claim damages or other"
    " liability whether in an action of contract tort or otherwise arising from out of or in"
    " connection with the software or the use or other dealings in the software")

BSD_OPENING = (
    "redistribution and use in source and binary forms with or without modification"
    " are permitted provided that the following conditions are met")


def bsd_text(*clauses: str) -> str:
    """The BSD license with these clauses after the two on redistribution."""
    conditions = (
        "redistributions of source code must retain the above copyright notice this list of"
        " conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of"
        " conditions and the following disclaimer in the documentation and or other materials"
        " provided with the distribution", *clauses)
    # Clauses are numbered, lettered or only set apart by signs.
    listed = "".join(
        f" <<beginOptional>>{number}<<endOptional>><<beginOptional>>{letter}<<endOptional>> {clause}"
        for number, letter, clause in zip("1234", "abcd", conditions))
    return BSD_OPENING + listed + (
        f" this software is provided by <<var;words=1-20>> {AS_IS} and any express or implied"
        " warranties including but not limited to the implied warranties of merchantability and"
        " fitness for a particular purpose are disclaimed in no event shall <<var;words=1-20>> be"
        " liable for any direct indirect incidental special exemplary or consequential damages"
        " including but not limited to procurement of substitute goods or services loss of use data"
        " or profits or business interruption however caused and on any theory of liability whether"
        " in contract strict liability or tort including negligence or otherwise arising in any way"
        " out of the use of this software even if advised of the possibility of such damage")


ADVERTISING = (
    "all advertising materials mentioning features or use of this software must display the"
    " following <<beginOptional>>acknowledgement<<endOptional>>"
    "<<beginOptional>>acknowledgment<<endOptional>> this product includes software developed by"
    " <<var;words=1-30>>")
ENDORSEMENT = (
    "neither the <<beginOptional>>name<<endOptional>><<beginOptional>>names<<endOptional>>"
    " <<beginOptional>>of<<endOptional>> <<var;words=1-20>> nor the names of <<var;words=1-6>> may be"
    " used to endorse or promote products derived from this software without specific prior written"
    " permission")
AUTHOR_ENDORSEMENT = (
    "the name of <<var;words=1-20>> may not be used to endorse or promote products derived from"
    " this software without specific prior written permission")

#: Notices: (label, template). An opening is reported where the whole text does not follow.
NOTICES = (
    ("apache-2.0", "licensed under the apache license <<beginOptional>>version<<endOptional>> 2 0"
     "<<beginOptional>> the license <<beginOptional>>you may not use this file except in"
     " compliance with the license<<endOptional>><<endOptional>>"),
    ("mit-notice", "<<beginOptional>>this <<var;words=1-3>> is<<endOptional>>"
     " <<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>>"
     " under the <<beginOptional>>terms of the<<endOptional>> mit license"),
    ("mit-opening", MIT_OPENING),
    ("mit-text", MIT_TEXT),
    ("gpl-notice", "licensed under the <<beginOptional>>terms of the<<endOptional>> gnu"
     " <<beginOptional>>lesser<<endOptional>> <<beginOptional>>affero<<endOptional>>"
     " general public license <<beginOptional>>version <<var;words=1-1>><<endOptional>>"),
    ("gpl-text", "is free software you can redistribute it and or modify it under the terms of the"
     " gnu general public license as published by the free software foundation"),
    ("cc", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>>"
     " creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc <<beginOptional>><<var;words=2-2>><<endOptional>>"),
    ("cc-by", "licensed under cc by <<beginOptional>>sa<<endOptional>> 4 0"),
    ("bsd-opening", BSD_OPENING),
    ("bsd-2-clause", bsd_text()),
    ("bsd-3-clause", bsd_text(ENDORSEMENT)),
    ("bsd-3-clause", bsd_text(AUTHOR_ENDORSEMENT)),
    ("bsd-4-clause", bsd_text(ADVERTISING, ENDORSEMENT)),
    ("reserved", "<<beginOptional>>copyright <<var;words=1-8>><<endOptional>> all rights reserved"),
)


class TokenAutomaton:
    """Finds all templates that match from a given word; built as needed from their states."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.steps: list[dict[bytes | None, int]] = []  # by state; None: any word
        self.skips: list[list[int]] = []
        self.ends: dict[int, int] = {}
        starts = []
        for number, (_, template) in enumerate(templates):
            starts.append(at := self._state())
            opened = []
            for tag, least, most, wording in MARKUP.findall(template):
                if tag == "beginOptional":
                    opened.append(at)
                elif tag == "endOptional":
                    self.skips[opened.pop()].append(at)
                elif tag:
                    after = self._state()
                    for used in range(int(most)):
                        if used >= int(least):
                            self.skips[at].append(after)
                        at = self._step(at, None)
                    self.skips[at].append(after)
                    at = after
                for word in WORD.findall(wording.encode().lower()):
                    at = self._step(at, word)
            self.ends[at] = number
        self.known: dict[frozenset[int], tuple[dict, list[int]]] = {}
        self.start = self._closed(starts)
        self.first_words = frozenset(w for s in self.start for w in self.steps[s])
        if None in self.first_words:
            raise ValueError("a template can't begin with replaceable words")
        self.vocabulary = frozenset(w for step in self.steps for w in step)

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    def _step(self, at: int, word: bytes | None) -> int:
        # A state of its own for each word: an optional part can't return into it.
        self.steps[at][word] = after = self._state()
        return after

    def _closed(self, states) -> frozenset[int]:
        found, todo = set(), list(states)
        while todo:
            if (state := todo.pop()) not in found:
                found.add(state)
                todo += self.skips[state]
        return frozenset(found)

    def next(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        moves = self.known.setdefault(states, {})
        key = word if word in self.vocabulary else None
        if key not in moves:
            moves[key] = self._closed(
                to for s in states for w in {key, None} if (to := self.steps[s].get(w)) is not None)
        return moves[key]

    def matches(self, words: list[bytes], at: int) -> dict[int, int]:
        """By template, the end of its longest match that begins at word ``at``."""
        states, found = self.start, {}
        while at < len(words) and (states := self.next(states, words[at])):
            at += 1
            for state in states & self.ends.keys():
                found[self.ends[state]] = at
        return found


@lru_cache(maxsize=4)
def automaton(templates: tuple[tuple[str, str], ...]) -> TokenAutomaton:
    return TokenAutomaton(templates)


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string,"
          " labels string, score double, spans array<struct<label: string, start: long, end: long>>")


def scan(text: bytes | None, mentions: tuple, notices: tuple) -> tuple:
    """The values of RESULT for one text in UTF-8."""
    words = WORD.findall((text or b"").lower())
    both = automaton((*mentions, *notices))
    spans = []
    for at in (i for i, word in enumerate(words) if word in both.first_words):
        found = both.matches(words, at)
        longest = max((end for number, end in found.items() if number >= len(mentions)), default=0)
        spans += [(number, at, end) for number, end in found.items()
                  if number < len(mentions) or end == longest]
    labels = [label for label, _ in (*mentions, *notices)]
    base = [(labels[n], start) for n, start, _ in spans if n < len(mentions)]
    covered = reached = 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        covered += max(0, end - max(start, reached))
        reached = max(reached, end)
    starts = [start for _, start in base]
    join = lambda found: ",".join(sorted(set(found)))
    return (len(words), len(base), min(starts, default=None), max(starts, default=None),
            join(label for label, _ in base), join(labels[n] for n, _, _ in spans),
            covered / max(len(words), 1),
            [{"label": labels[n], "start": start, "end": end} for n, start, end in spans])


def find_licenses(docs: DataFrame, text: str = "text", into: str = "licenses",
                  mentions: tuple = MENTIONS, notices: tuple = NOTICES) -> DataFrame:
    """Add the struct column ``into``.

    It holds the number of words; the number, first and last place of the
    mentions; the labels of the mentions and of all matches; the share of the
    words that the matches cover (``score``); and the matches themselves.
    """
    names = [field.split()[0] for field in RESULT.split(", spans")[0].split(",")] + ["spans"]

    @F.pandas_udf(RESULT)
    def find(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(x, mentions, notices) for x in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(into, find(F.col(text).cast("binary")))
