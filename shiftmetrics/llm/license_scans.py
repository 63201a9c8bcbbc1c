"""Recognise licence notices by word-pair overlap with known templates.

Every run of words in a text is compared with every template by the Dice
coefficient of their sets of adjacent word pairs, wherever the run stands in its
line. A run shorter than the template also counts the words around it, up to the
ends of its sentence or line or the template's length: a notice that goes on
differently is another notice. Only runs between pairs of the template can be the
best ones, and the coefficient bounds their size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

# Public licence identifiers with the notices that name them in running text.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("reserved", "All rights reserved."),
)


WORD = re.compile(r"[^\W_]+")
# Between two words: the end of a line or sentence.
BREAK = re.compile(r"[\r\n]|[.!?][^\w\s]*\s")

Pair = tuple[str, str]


def word_pairs(text: str) -> list[Pair]:
    """Adjacent words of a lower-cased text, whatever stands between them."""
    words = WORD.findall(text)
    return list(zip(words, words[1:]))


class Notices:
    """Finds the templates that a text holds."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_dice: float):
        self.min_dice = min_dice
        self.templates = [(name, pairs) for name, text in templates if (pairs := frozenset(word_pairs(text.lower())))]
        self.known = frozenset().union(*[pairs for _, pairs in self.templates])

    def __call__(self, text: str) -> dict[str, float]:
        """Matched licences with the coefficient of their closest run."""
        text = text.lower()
        pairs = word_pairs(text)
        hits = [k for k, pair in enumerate(pairs) if pair in self.known]
        present = {pairs[k] for k in hits}
        found: dict[str, float] = {}
        gaps = None
        for name, template in self.templates:
            shared = len(present & template)
            if 2 * shared < self.min_dice * (shared + len(template)):
                continue
            if gaps is None:
                words = list(WORD.finditer(text))
                gaps = [(a.end(), b.start()) for a, b in zip(words, words[1:])]
            dice = self._closest(text, pairs, gaps, [k for k in hits if pairs[k] in template], template)
            if dice >= self.min_dice:
                found[name] = max(dice, found.get(name, 0.0))
        return found

    def _closest(self, text: str, pairs: list[Pair], gaps: list[tuple[int, int]], hits: list[int],
                 template: frozenset[Pair]) -> float:
        n, best = len(template), 0.0
        most = n * (2 - self.min_dice) / self.min_dice
        for a, first in enumerate(hits):
            run, shared, at = set(), 0, first
            for last in hits[a:]:
                # From the next copy of its first pair on, a run does as well without that pair.
                if last > first and pairs[last] == pairs[first]:
                    break
                shared += pairs[last] not in run
                run.update(pairs[at:last + 1])
                at = last + 1
                if len(run) > most:
                    break
                if 2 * shared / (len(run) + n) >= max(self.min_dice, best):
                    size = len(run) if len(run) >= n else self._size_around(text, pairs, gaps, first, last, n)
                    best = max(best, 2 * shared / (size + n))
            if best == 1:
                break
        return best

    @staticmethod
    def _size_around(text: str, pairs: list[Pair], gaps: list[tuple[int, int]], first: int, last: int, n: int) -> int:
        """Distinct pairs of a run with the rest of its sentence or line, at most ``n``."""
        low, high = first, last
        while low > max(0, first - n) and not BREAK.search(text, *gaps[low - 1]):
            low -= 1
        while high < min(len(pairs) - 1, last + n) and not BREAK.search(text, *gaps[high + 1]):
            high += 1
        return min(n, len(set(pairs[low:high + 1])))


def license_matches(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                    min_dice: float = MIN_DICE) -> DataFrame:
    """Best licence and all licences of every document.

    Returns ``doc_id, license, dice, licenses``: the closest template's licence
    (ties: first by name), its coefficient, and the sorted list of all matched
    ones. Texts that are null, empty or match nothing have a null licence, a
    coefficient of 0 and an empty list. Each input row gives one row. Templates
    of a single word have no pairs and never match.
    """
    @F.pandas_udf("license string, dice double, licenses array<string>")
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        notices = Notices(templates, min_dice)
        for texts in batches:
            found = [notices(text) for text in texts]
            best = [min(f, key=lambda name: (-f[name], name), default=None) for f in found]
            yield pd.DataFrame({"license": pd.Series(best, dtype=object), "dice": [f.get(b, 0.0) for f, b in zip(found, best)],
                                "licenses": [sorted(f) for f in found]})

    return docs.select("doc_id", matched(F.coalesce("text", F.lit(""))).alias("x")).select("doc_id", "x.*")
