"""Finding license notices with an exact set-similarity join against notice templates.

A text's words, across line ends, are cut into overlapping blocks of twice a template's
length and joined with a small table of templates: a pair matches if the block holds at
least a given share of the template's distinct words. Words are ordered by how many
documents hold them, rarest first. A matching block must hold one of the first few words of
the template (prefix filter), must have enough distinct words (length filter), and on both
sides enough words must lie behind the first shared one (positional filter). The filters
lose no match; what passes is counted exactly.

Notices of different licenses are often alike but for a name. So a match counts only if the
block holds every license name of the template, and gives way to an overlapping match whose
template has the same names and more.

Besides, fixed phrases are found wherever their words stand next to each other.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.frames import map_columns, with_text_results

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Notices by which texts declare a license, with the label of each.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("bsd", "Released under the BSD License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mpl", "Licensed under the Mozilla Public License, Version 2.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((label, f"This work is licensed under the GNU {name} License, version 3") for label, name in (
        ("gpl", "General Public"), ("lgpl", "Lesser General Public"), ("agpl", "Affero General Public"))),
    *((label, f"you can redistribute it and/or modify it under the terms of the GNU {name} License") for label, name in (
        ("gpl", "General Public"), ("lgpl", "Lesser General Public"), ("agpl", "Affero General Public"))),
    *((f"cc-{code}", f"Licensed under CC {code} 4.0") for code in CREATIVE_COMMONS),
    *((f"cc-{code}", f"licensed under a Creative Commons {name} 4.0 International License")
      for code, name in CREATIVE_COMMONS.items()),
)
# Words that tell one license from another.
NAMES = frozenset(b"mit bsd apache mozilla gnu lesser affero cc by sa nd nc creative commons attribution sharealike "
                  b"noderivatives noncommercial".split())
# A-Z to lower case; ASCII signs other than letters and digits to spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
             for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class TemplateJoin:
    """Templates as word sets in rarest-first order, with their filters' bounds."""

    def __init__(self, templates: Sequence[tuple[str, str]], documents_with: Mapping[bytes, int], threshold: float):
        order = lambda word: (documents_with.get(word, 0), word)
        self.order, self.templates, self.starts = order, [], {}
        for label, text in templates:
            words = sorted(set(words_of(text)), key=order)
            if not words:
                continue
            least = max(1, math.ceil(threshold * len(words) - 1e-9))
            k = len(self.templates)
            self.templates.append((label, words, least))
            for place, word in enumerate(words[:len(words) - least + 1]):
                self.starts.setdefault(word, []).append((k, place))

        self.known = {w for _, words, _ in self.templates for w in words}

    def candidates(self, block: set[bytes]) -> Iterator[int]:
        """Places of the templates that pass all filters."""
        first: dict[int, tuple[int, bytes]] = {}
        for word in block & self.starts.keys():
            for k, place in self.starts[word]:
                first[k] = min((place, word), first.get(k, (place, word)))
        if first:
            # Words of no template are never shared, so they take no place in the block.
            places = {w: j for j, w in enumerate(sorted(block & self.known, key=self.order))}
            for k, (place, word) in first.items():
                _, words, least = self.templates[k]
                if len(places) >= least and min(len(words) - place, len(places) - places[word]) >= least:
                    yield k

    def match(self, block: set[bytes]) -> Iterator[tuple[str, float]]:
        """Labels and containment of the templates that ``block`` matches."""
        for k in self.candidates(block):
            label, words, least = self.templates[k]
            shared = len(block.intersection(words))
            if shared >= least:
                yield label, shared / len(words)


def blocks_of(words: list[bytes], most: int) -> Iterator[list[bytes]]:
    """The words of a text, whole or in blocks of ``most`` that overlap by half."""
    yield words[:most]
    for start in range(most // 2, len(words) - most // 2, most // 2):
        yield words[start:start + most]


class NoticeFinder:
    """Finds the best template for each place of a text that resembles a license notice."""

    def __init__(self, templates: Sequence[tuple[str, str]], documents_with: Mapping[bytes, int], threshold: float):
        self.labels = [label for label, _ in templates]
        words = [words_of(text) for _, text in templates]
        self.sizes = [2 * len(w) for w in words]
        self.names = [NAMES.intersection(w) for w in words]
        self.closer = [[m for m, more in enumerate(self.names) if names and names < more] for names in self.names]
        by_size: dict[int, list[tuple[int, str]]] = {}
        for k, (_, text) in enumerate(templates):
            if self.sizes[k]:
                by_size.setdefault(self.sizes[k], []).append((k, text))
        # Templates are joined under their place in the list, so that a match leads back to its template.
        self.joins = {size: TemplateJoin(some, documents_with, threshold) for size, some in by_size.items()}
        self.known = {w for join in self.joins.values() for w in join.known}

    def find(self, words: list[bytes], present: set[bytes]) -> dict[str, float]:
        """Labels found in ``words``, each with the largest share of a template; ``present`` are the known words."""
        found: dict[int, dict[int, float]] = {}
        for size, join in self.joins.items():
            if present & join.starts.keys():
                for number, block in enumerate(blocks_of(words, size)):
                    held = present.intersection(block)
                    for k, share in join.match(held):
                        if self.names[k] <= held:
                            found.setdefault(k, {})[number * (size // 2)] = share
        starts, labels = {k: list(places) for k, places in found.items()}, {}
        for k, places in found.items():
            for start, share in places.items():
                if not any(self._overlaps(start, self.sizes[k], starts.get(m, []), self.sizes[m]) for m in self.closer[k]):
                    labels[self.labels[k]] = max(share, labels.get(self.labels[k], 0.0))
        return labels

    @staticmethod
    def _overlaps(start: int, size: int, others: list[int], other_size: int) -> bool:
        at = bisect_right(others, start - other_size)
        return at < len(others) and others[at] < start + size


def template_word_counts(docs: DataFrame, templates: Sequence[tuple[str, str]]) -> dict[bytes, int]:
    """In how many texts of ``docs`` each word of the templates occurs."""
    wanted = {w for _, text in templates for w in words_of(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total: dict[bytes, int] = {}
        for batch in batches:
            for text in batch.column(0):
                for word in wanted.intersection(words_of(text.as_py())):
                    total[word] = total.get(word, 0) + 1
        yield {"word": list(total), "n": list(total.values())}

    found = map_columns(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in found.collect()}


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, threshold: float = 0.8,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the licenses each text names.

    ``n_words``; ``n_base``, the places where a phrase stands; ``first_word`` and
    ``last_word``, the least and greatest of them in words from 0, or null; ``base_labels``,
    the phrases' labels; ``labels``, those and the matched templates'; ``score``, the largest
    share of a template found in a block, 1 if a phrase stands there and 0 if nothing does.
    Null and empty texts have no words and no labels.
    """
    notices = NoticeFinder(templates, template_word_counts(docs, templates), threshold)
    spelled = [(words_of(p), label) for p, label in phrases.items()]
    last_words = {p[-1] for p, _ in spelled}
    watched = notices.known | last_words

    def scan(texts: list[str | None]) -> dict:
        rows = []
        for text in texts:
            words = words_of(text)
            places, base = [], set()
            present = watched.intersection(words)
            if present & last_words:
                for k, word in enumerate(words):
                    if word in last_words:
                        for phrase, label in spelled:
                            if k + 1 >= len(phrase) and words[k + 1 - len(phrase):k + 1] == phrase:
                                places.append(k + 1 - len(phrase))
                                base.add(label)
            labels = notices.find(words, present)
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | labels.keys())), 1.0 if base else max(labels.values(), default=0.0)))
        return dict(zip(("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"), zip(*rows)))

    return with_text_results(docs, scan, "n_words long, n_base long, first_word long, last_word long, "
                                         "base_labels string, labels string, score double", keep)
