"""Licence notices in texts, by an exact set-similarity join with known wordings.

A block of text matches a template when it holds at least a given share of the
template's distinct words. Blocks are the lines and, as notices are often
wrapped, all runs of consecutive words that are as long as the template,
whatever line ends they cross. To find all such pairs without comparing every
block with every template, words are put in one order, rarest in the whole
corpus first. A matching block must then share one of the template's first few
words (prefix filter), hold enough template words at all (length filter) and
have enough of them left after the first shared one (positional filter). Only
pairs that pass are counted in full.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import with_python_columns

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wordings of notices by label: sentences of the public licence texts.
TEMPLATES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "apache-work": "Licensed under the Apache License, Version 2.0",
    "bsd-terms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-notice": "This work is licensed under a Creative Commons Attribution International License",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-work": "This work is licensed under the GNU General Public License, version 3",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "mit-release": "Released under the MIT License",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Bytes of words (digits, letters, all beyond ASCII) as themselves, A-Z in lower case, others as spaces.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


def template_word_counts(df: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all texts."""
    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(filter(vocabulary.__contains__, license_words(value)))
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())},
                                         pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    rows = (df.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(row.word): row.n for row in rows}


@dataclass
class TemplateJoin:
    """Matches blocks of text with templates that they hold to a share of ``threshold`` or more."""

    templates: dict[str, str]
    counts: dict[bytes, int]
    threshold: float

    def __post_init__(self):
        sets = {label: set(license_words(text)) for label, text in self.templates.items()}
        vocabulary = set().union(*sets.values())
        self.rank = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (self.counts.get(w, 0), w)))}
        self.ordered = {label: sorted(words, key=self.rank.get) for label, words in sets.items()}
        self.sets = sets
        self.lengths = {label: len(license_words(text)) for label, text in self.templates.items()}
        self.least = {label: math.ceil(self.threshold * len(words) - 1e-9) for label, words in sets.items()}
        self.prefixes: dict[bytes, list[tuple[str, int]]] = {}
        for label, words in self.ordered.items():
            for place, word in enumerate(words[:len(words) - self.least[label] + 1]):
                self.prefixes.setdefault(word, []).append((label, place))

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that a line's words match, with the shares found."""
        known = sorted(self.rank.keys() & words, key=self.rank.get)
        found: dict[str, float] = {}
        tried = set()
        for i, word in enumerate(known):
            for label, place in self.prefixes.get(word, ()):
                size, least = len(self.ordered[label]), self.least[label]
                if label in tried or len(known) < least:
                    continue
                tried.add(label)  # this is the first word that they share
                if 1 + min(len(known) - i - 1, size - place - 1) >= least:
                    shared = len(self.sets[label].intersection(known))
                    if shared >= least:
                        found[label] = shared / size
        return found

    def match_runs(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates that some run of a text's words matches, with the largest shares found."""
        found: dict[str, float] = {}
        for at, word in enumerate(words):
            for label, place in self.prefixes.get(word, ()):
                length, least, own = self.lengths[label], self.least[label], self.sets[label]
                if found.get(label) == 1:
                    continue
                first = max(0, at - length + 1)
                near = own.intersection(words[first:at + length])  # all runs that hold this word
                # runs with a rarer word of the template are tried at that word
                if len(near) >= least and len(near.intersection(self.ordered[label][place:])) >= least:
                    shared = max(len(own.intersection(words[start:start + length])) for start in range(first, at + 1))
                    if shared >= least:
                        found[label] = max(shared / len(own), found.get(label, 0))
        return found


def phrase_places(words: list[bytes], phrases: list[tuple[bytes, ...]], lasts: set[bytes]) -> list[tuple[int, int]]:
    """(first word's number, phrase's number) wherever a phrase's words stand side by side."""
    places = []
    if lasts.isdisjoint(words):
        return places
    for number, phrase in enumerate(phrases):
        size, at = len(phrase), -1
        while True:
            try:
                at = words.index(phrase[-1], at + 1)
            except ValueError:
                break
            if at + 1 >= size and tuple(words[at + 1 - size:at + 1]) == phrase:
                places.append((at + 1 - size, number))
    return sorted(places)


def find_licenses(df: DataFrame, text: str = "text", threshold: float = 0.8,
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``df`` with the licences that each whole text names or quotes.

    Adds n_words; n_phrases, first_phrase and last_phrase (places of the
    phrases, in words from 0; null if there is none); phrase_labels and
    license_labels (sorted, joined by commas; the latter with those of
    templates that a line, or a run of words as long as the template, holds to
    ``threshold`` or more); and
    license_score, the largest share found, where a phrase counts as 1. A null
    or empty text has no words and a score of 0.
    """
    vocabulary = {word for template in templates.values() for word in license_words(template)}
    counts = template_word_counts(df, text, vocabulary)
    split = [tuple(license_words(phrase)) for phrase in phrases]
    names, lasts = list(phrases.values()), {phrase[-1] for phrase in split}

    def make():
        join = TemplateJoin(templates, counts, threshold)
        rare = set(join.prefixes)

        def one(value):
            words = license_words(value)
            places = phrase_places(words, split, lasts)
            base = {names[number] for _, number in places}
            found: dict[str, float] = {}
            if not rare.isdisjoint(words):
                for block in [join.match_runs(words), *(join.match(license_words(line)) for line in value.split("\n"))]:
                    for label, share in block.items():
                        found[label] = max(share, found.get(label, 0))
            return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                    ",".join(sorted(base)), ",".join(sorted(base | set(found))),
                    1.0 if base else max(found.values(), default=0.0))

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return with_python_columns(df, text, [
        ("n_words", "long"), ("n_phrases", "long"), ("first_phrase", "long"), ("last_phrase", "long"),
        ("phrase_labels", "string"), ("license_labels", "string"), ("license_score", "double")], make)
