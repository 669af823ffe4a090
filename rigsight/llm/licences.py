"""Licence notices in texts, whole or in part.

All licence templates go into suffix automata over words, notices and whole texts
apart, so that a long match with a text doesn't hide a notice inside it.  Reading a text
through it gives, at every word, the longest stretch ending there that occurs
in some template.  Long stretches that follow each other in the same template
are chained, across small changes, into a span that covers a share of it.  The
templates are short notices and whole licence texts, of which excerpts count too.
Where licences share a passage, the one that covers more of the text counts.

Only words in an unbroken row of word pairs known from the templates are read;
no match of the least length can lie elsewhere.

Null and empty texts have no words and no licences.  Repeated rows are scanned
alike.
"""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.words import LOWER, NOT_ALNUM, map_texts, mix, split_words, text_bytes

#: Phrases that name a licence wherever their words stand together, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening or header notices of common licences, and clauses that only they have, by label.
TEMPLATES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "gpl-3": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "gpl-2": [
        "licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "lgpl": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "agpl-3": [
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        # Section 13, which sets this licence apart from gpl-3.
        "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the "
        "Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version "
        "supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding "
        "Source from a network server at no charge, through some standard or customary means of facilitating copying of software. This Corresponding "
        "Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated "
        "pursuant to the following paragraph. Notwithstanding any other provision of this License, you have permission to link or combine any covered "
        "work with a work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work. "
        "The terms of this License will continue to apply to the part which is the covered work, but the work with which it is combined will remain "
        "governed by version 3 of the GNU General Public License.",
    ],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        # The clause that stands in place of share-alike.
        "If You Share Adapted Material You produce, the Adapter's License You apply must not prevent recipients of the Adapted Material from complying with this Public License",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        # The share-alike clause.
        "License You apply must be a Creative Commons license with the same License Elements, this version or later, or a BY-SA Compatible License",
    ],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

LEAST_MATCH = 4
#: Templates of this many words are whole texts; shorter matches with them are common phrases.
LONG_TEMPLATE = 100
LEAST_LONG_MATCH = 8
WIDEST_GAP = 12
#: A span counts if it covers this share of its template, or this many words.
LEAST_SHARE = 0.75
LEAST_EXCERPT = 30
_PAIR_BITS = 20


class Span(NamedTuple):
    """Words of a text (end exclusive) that follow a template, and the share of the template they cover."""

    label: str
    first_word: int
    end_word: int
    share: float


def known_templates() -> dict[str, list[str]]:
    """The notices and the whole texts of all licences, by label."""
    found = {label: list(texts) for label, texts in TEMPLATES.items()}
    for file in sorted(files("rigsight.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        found[file.name.split(".")[0]].append(" ".join(file.read_text("utf-8").split()))
    return found


def _words(texts: list[str]) -> list[np.ndarray]:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words = split_words(LOWER[data], offsets, NOT_ALNUM)
    return np.split(words.hash, words.first[1:-1])


def _pairs(words: np.ndarray) -> np.ndarray:
    return (mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


class SuffixAutomaton:
    """Every stretch of every given word sequence is a path from state 0."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]  # (sequence, word index) where a state's stretches end
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].append((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state for the sequence so far plus ``word``."""
        old = self.next[last].get(word)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def _split(self, last: int, word: int, old: int) -> int:
        """Give the shorter stretches of ``old`` a state of their own."""
        new = self._state(self.length[last] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = new
            last = self.link[last]
        return new

    def read(self, words: list[int]):
        """After each word: the state, and the length of the longest known stretch that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and template spans in the words of one text after another."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.labels = [*phrases.values(), *(label for label, texts in templates.items() for _ in texts)]
        # Phrases come first in ``labels`` and ``sizes``; a template's number is at least ``phrases``.
        sequences = _words([*phrases, *(text for texts in templates.values() for text in texts)])
        self.sizes, self.phrases = [len(s) for s in sequences], len(phrases)
        self.automaton = SuffixAutomaton([s.tolist() if len(s) < LONG_TEMPLATE else [] for s in sequences])
        self.long = SuffixAutomaton([s.tolist() if len(s) >= LONG_TEMPLATE else [] for s in sequences])
        self.least = min([LEAST_MATCH, *self.sizes[: self.phrases]])
        self.heard: list[list[int]] = [[] for _ in self.automaton.next]  # phrases that end where a state's stretches end
        for number, sequence in enumerate(sequences[: self.phrases]):
            *_, (state, _) = self.automaton.read(sequence.tolist())
            self.heard[state].append(number)
        for state in sorted(range(1, len(self.heard)), key=self.automaton.length.__getitem__):
            self.heard[state] = self.heard[state] + self.heard[self.automaton.link[state]]
        self.known = np.zeros(1 << _PAIR_BITS, bool)
        for sequence in sequences:
            self.known[_pairs(sequence)] = True

    def stretches(self, words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
        """Longest runs of words of one text in which every pair is known, if long enough to matter."""
        if len(words) < 2:
            return [(0, len(words))] if self.least <= len(words) else []
        breaks = np.flatnonzero(~self.known[_pairs(words)] | (text[1:] != text[:-1])) + 1
        start, end = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(words)]])
        long = end - start >= self.least
        return list(zip(start[long].tolist(), end[long].tolist(), strict=True))

    def scan(self, words: list[int], offset: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Phrase places (phrase, first word) and maximal matches (template, its word, first word, length) in a stretch."""
        places, matches = [], []
        for automaton, least in ((self.automaton, LEAST_MATCH), (self.long, LEAST_LONG_MATCH)):
            steps = list(automaton.read(words)) if automaton is self.automaton or len(words) >= least else []
            for at, (state, length) in enumerate(steps):
                if automaton is self.automaton:
                    places += [(n, offset + at - self.sizes[n] + 1) for n in self.heard[state] if self.sizes[n] <= length]
                if length >= least and not (at + 1 < len(steps) and steps[at + 1][1] == length + 1):
                    found = [(n, end - length + 1) for n, end in automaton.ends[state] if n >= self.phrases]
                    matches += [(n, there, offset + at - length + 1, length) for n, there in found]
        return places, matches

    def chain(self, matches: list[tuple[int, int, int, int]]) -> list[Span]:
        """Join matches that follow each other both in the text and in a template."""
        spans, open_ = [], {}
        for number, there, here, length in sorted(matches, key=lambda m: (m[2], m[1])):
            size = self.sizes[number]
            first, end, reached, covered = open_.get(number, (here, here, there, 0))
            skip = max(0, end - here, reached - there)  # words that the chain has already
            if covered and (here - end > WIDEST_GAP or skip >= length or there + skip - reached > min(size, LONG_TEMPLATE) // 2):
                if skip >= length and here < end:
                    continue
                spans.append((number, first, end, covered))
                first, covered, skip = here, 0, 0
            open_[number] = first, here + length, there + length, covered + length - skip
        spans += [(number, first, end, covered) for number, (first, end, _, covered) in open_.items()]
        return self._best([(first, end, covered, n) for n, first, end, covered in spans if covered >= min(LEAST_SHARE * self.sizes[n], LEAST_EXCERPT)])

    def _best(self, spans: list[tuple[int, int, int, int]]) -> list[Span]:
        """One span per licence and place, without those that lie mostly in a span of another licence that covers more."""
        spans.sort()
        beaten = set()
        for i, (_, end, covered, number) in enumerate(spans):
            for j in range(i + 1, len(spans)):
                first, other_end, other_covered, other = spans[j]
                if first >= end:
                    break
                less = i if covered < other_covered else j
                if self.labels[number] != self.labels[other] and covered != other_covered and 2 * (min(end, other_end) - first) > spans[less][1] - spans[less][0]:
                    beaten.add(less)
        merged: dict[str, list[Span]] = {}
        for i, (first, end, covered, number) in enumerate(spans):
            if i in beaten:
                continue
            label, share = self.labels[number], covered / self.sizes[number]
            known = merged.setdefault(label, [])
            if known and first < known[-1].end_word:
                last = known.pop()
                first, end, share = last.first_word, max(end, last.end_word), max(share, last.share)
            known.append(Span(label, first, end, share))
        return sorted((s for known in merged.values() for s in known), key=lambda s: (s.first_word, s.label))


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_words``, ``places`` of the phrases, and ``spans`` that follow a template."""
    phrases, templates = PHRASES if phrases is None else phrases, known_templates() if templates is None else templates
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(phrases, templates))
    place = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("share", pa.float64())])

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        scanner = shared.value
        data, offsets = text_bytes(part["text"])
        words = split_words(LOWER[data], offsets, NOT_ALNUM)
        places, matches = [[] for _ in range(len(part))], {}
        text = words.text
        for start, end in scanner.stretches(words.hash, text):
            row = int(text[start])
            found, more = scanner.scan(words.hash[start:end].tolist(), start - int(words.first[row]))
            places[row] += [{"label": scanner.labels[n], "first_word": at} for n, at in found]
            if more:
                matches.setdefault(row, []).extend(more)
        spans = [[s._asdict() for s in scanner.chain(matches[row])] if row in matches else [] for row in range(len(part))]
        return pa.record_batch({"id": part["id"], "n_words": words.counts, "places": pa.array(places, pa.list_(place)), "spans": pa.array(spans, pa.list_(span))})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, places array<struct<label string, first_word long>>, spans array<struct<label string, first_word long, end_word long, share double>>"
    return map_texts(texts, "text", run, schema).withColumnRenamed("id", id_col)
