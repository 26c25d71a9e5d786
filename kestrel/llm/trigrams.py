"""Finding the texts in which a regular expression can match at all.

A trigram query says which three-letter sequences every match holds. It is a
list of clauses that must all hold; a clause lists alternatives; an
alternative is a set of trigrams that must all occur. An index of a block of
texts lists, for each trigram that some query names, the texts that hold it.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser as regex_parser

import numpy as np

Query = list[list[frozenset[bytes]]]

#: Alternatives followed side by side before a clause is closed.
MOST_ALTERNATIVES = 64


def _choices(op, arg) -> set[str] | None:
    """All strings that one piece of a pattern matches, if they are few; else None."""
    if op is ops.LITERAL:
        return {chr(arg)}
    if op is ops.AT:
        return {""}
    if op is ops.IN:
        chars = set()
        for kind, value in arg:
            if kind is ops.LITERAL:
                chars.add(chr(value))
            elif kind is ops.RANGE and value[1] - value[0] < 12:
                chars.update(map(chr, range(value[0], value[1] + 1)))
            else:
                return None
        return chars
    if op is ops.SUBPATTERN:
        return _strings(arg[-1])
    if op is ops.BRANCH:
        parts = [_strings(part) for part in arg[1]]
        return None if None in parts else set().union(*parts)
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        least, most, inner = arg
        once = _strings(inner)
        if once is None or most > 3:
            return None
        found, grown = {""} if least == 0 else set(), {""}
        for n in range(1, most + 1):
            grown = {a + b for a in grown for b in once}
            found |= grown if n >= least else set()
        return found
    return None


def _strings(parsed) -> set[str] | None:
    found = {""}
    for op, arg in parsed:
        choices = _choices(op, arg)
        if choices is None or len(found) * len(choices) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a in found for b in choices}
    return found


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` must hold, in lower case; [] if nothing is mandatory."""
    clauses, found = [], {""}
    for op, arg in regex_parser.parse(pattern):
        choices = _choices(op, arg)
        if choices and len(found) * len(choices) <= MOST_ALTERNATIVES:
            found = {a + b for a in found for b in choices}
            continue
        clauses.append(found)
        found = {""}
        if choices:
            found = choices
        elif op is ops.SUBPATTERN or op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] > 0:
            clauses += [{s} for s in _literal_runs(arg[-1])]
    clauses.append(found)
    query = []
    for clause in clauses:
        folded = {text.lower().encode() for text in clause}
        if min(map(len, folded)) >= 3:
            query.append([frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in sorted(folded)])
    return query


def _literal_runs(parsed) -> list[str]:
    """Literal characters that stand side by side at the top of a pattern part."""
    runs = [""]
    for op, arg in parsed:
        if op is ops.LITERAL:
            runs[-1] += chr(arg)
        else:
            runs.append("")
    return runs


class TrigramIndex:
    """Postings, over a block of texts, of the trigrams that some query names."""

    def __init__(self, queries: list[Query]):
        self.trigrams = sorted({t for query in queries for clause in query for one in clause for t in one})
        self.numbers = np.zeros(1 << 24, np.uint16)
        for number, trigram in enumerate(self.trigrams, 1):
            self.numbers[int.from_bytes(trigram, "big")] = number

    def postings(self, texts: list[bytes]) -> dict[bytes, set[int]]:
        """Numbers of the texts that hold each trigram; ASCII letters match in either case."""
        data = np.frombuffer(b"\0\0".join([*texts, b"\0\0"]).lower(), np.uint8).astype(np.uint32)
        found = self.numbers[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        places = np.flatnonzero(found)
        starts = np.cumsum([0] + [len(text) + 2 for text in texts])
        owners = np.searchsorted(starts, places, "right") - 1
        pairs = np.unique(found[places].astype(np.int64) << 32 | owners)
        postings: dict[bytes, set[int]] = {trigram: set() for trigram in self.trigrams}
        for number, owner in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True):
            postings[self.trigrams[number - 1]].add(owner)
        return postings


def candidates(query: Query, postings: dict[bytes, set[int]], texts: int) -> set[int]:
    """The texts that fulfil ``query``; all of them if it has no clause."""
    found = set(range(texts))
    for clause in query:
        found &= set().union(*(set.intersection(*(postings[t] for t in one)) for one in clause))
    return found


def compiled(pattern: str, any_case: bool = False) -> re.Pattern:
    """``pattern`` with ASCII classes; ``any_case``: ASCII letters match in either case."""
    return re.compile(pattern, re.ASCII | (re.IGNORECASE if any_case else 0))
