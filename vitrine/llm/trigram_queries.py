"""Boolean trigram queries: what a text must hold for a regular expression to match it.

``needed(pattern)`` is a conjunction of disjunctions of conjunctions of lower-case trigrams. A text
without them cannot match. An empty conjunction says that any text may match.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

# Most strings that are followed side by side before a part of a pattern is closed off.
MAX_STRINGS = 12
OPEN = None  # a part that can be infinitely many or too many strings


def _strings(node: tuple) -> set[str] | None:
    """All lower-case strings that one part of a parsed pattern can match, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        found = {chr(v).lower() for _, v in value}
    elif kind is op.SUBPATTERN:
        return _sequence_strings(value[-1])
    elif kind is op.BRANCH:
        parts = [_sequence_strings(p) for p in value[1]]
        found = OPEN if OPEN in parts else set().union(*parts)
    elif kind is op.MAX_REPEAT and value[1] <= 4:
        once, low, high = _sequence_strings(value[2]), *value[:2]
        if once is OPEN:
            return OPEN
        found, longer = ({""} if low == 0 else set()), {""}
        for n in range(1, high + 1):
            longer = {a + b for a in longer for b in once}
            found |= longer if n >= low else set()
            if len(found) > MAX_STRINGS:
                return OPEN
    else:
        return OPEN
    return found if found is not OPEN and len(found) <= MAX_STRINGS else OPEN


def _sequence_strings(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        found = _strings(node)
        if found is OPEN or len(out) * len(found) > MAX_STRINGS:
            return OPEN
        out = {a + b for a in out for b in found}
    return out


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def needed(pattern: str) -> list[set[frozenset[str]]]:
    """For ``pattern``: clauses that must all hold; of a clause's trigram sets, one must be there whole."""
    clauses, run = [], {""}

    def close() -> None:
        sets = {_trigrams(s) for s in run}
        if all(sets):
            least = {a for a in sets if not any(b < a for b in sets)}
            if least not in clauses:
                clauses.append(least)

    for node in parser.parse(pattern):
        found = _strings(node)
        if found is not OPEN and len(run) * len(found) <= MAX_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        close()
        run = found if found is not OPEN else {""}
    close()
    return clauses
