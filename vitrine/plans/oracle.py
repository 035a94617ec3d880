"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``sql/<job>.sql`` file computes the same result as the job of that name
over the raw tables registered as views under their table names. A file may
embed another job's SQL with ``{job_name}``. Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

from vitrine.functions.geo import geodesic_sql

SQL_DIR = Path(__file__).with_name("sql")


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _mean_half_up(m: re.Match) -> str:
    """``MEAN_HALF_UP[total | count | scale]``: exact mean rounded half up (away
    from zero), in integer arithmetic so no binary fraction blurs the half."""
    total, count, scale = (x.strip() for x in m.groups())
    k = 10 ** int(scale)
    s = f"(({total}) * {k})::HUGEINT"
    n = f"nullif(({count}), 0)"
    return f"(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / {k}.0)"


class _Call:
    """Arguments of one macro call, split on top-level ' | ' separators."""

    def __init__(self, body: str):
        self.body = body

    def group(self, i: int) -> str:
        return self.body

    def groups(self) -> tuple[str, ...]:
        return tuple(_split_top(self.body))


def _split_top(body: str) -> list[str]:
    parts, depth, start, i = [], 0, 0, 0
    while i < len(body):
        ch = body[i]
        if ch in "([":
            depth += 1
        elif ch in ")]":
            depth -= 1
        elif depth == 0 and body.startswith(" | ", i):
            parts.append(body[start:i])
            start = i + 3
            i += 3
            continue
        i += 1
    parts.append(body[start:])
    return [p.strip() for p in parts]


def _expand(text: str, name: str, fn) -> str:
    """Replace every ``NAME[...]`` (brackets balanced) with ``fn(call)``, innermost arguments first."""
    out, i = [], 0
    token = name + "["
    while True:
        j = text.find(token, i)
        if j < 0:
            out.append(text[i:])
            return "".join(out)
        depth, k = 0, j + len(name)
        while True:
            if text[k] == "[":
                depth += 1
            elif text[k] == "]":
                depth -= 1
                if depth == 0:
                    break
            k += 1
        out.append(text[i:j])
        out.append(fn(_Call(text[j + len(token):k])))
        i = k + 1


def _args(m) -> list[str]:
    return list(m.groups()) if isinstance(m, _Call) else _split_top(m.group(1))


def _sphere_m(m: re.Match) -> str:
    """``SPHERE_M[lat1 | lng1 | lat2 | lng2 | radius]``: haversine metres."""
    la1, lo1, la2, lo2, r = _args(m)
    h = (f"(pow(sin((radians({la2}) - radians({la1})) / 2), 2) + cos(radians({la1})) * cos(radians({la2}))"
         f" * pow(sin((radians({lo2}) - radians({lo1})) / 2), 2))")
    return f"({r} * 2 * asin(sqrt(least(1.0, {h}))))"


def _geodesic_m(m: re.Match) -> str:
    """``GEODESIC_M[lat1 | lng1 | lat2 | lng2]``: WGS84 geodesic metres."""
    return "(" + geodesic_sql(
        *_args(m), lambda name, value, body: f"list_transform([CAST({value} AS DOUBLE)], lambda {name}: {body})[1]",
        lambda name, first, following: f"list_reduce([{first}] || [0e0 for i in range(10)], lambda {name}, i: {following})") + ")"


def _trigrams(m: re.Match) -> str:
    """``TRIGRAMS[text]``: distinct trigrams of the words (non-alphanumerics split) padded '  w '."""
    x = _args(m)[0]
    words = f"list_filter(regexp_split_to_array(lower({x}), '[^\\p{{L}}\\p{{N}}]+'), lambda w: len(w) > 0)"
    grams = (f"list_transform({words}, lambda w: list_transform(range(1, len('  ' || w || ' ') - 1), "
             f"lambda i: substring('  ' || w || ' ', i, 3)))")
    return f"list_distinct(flatten({grams}))"


def _trigram_sim(m: re.Match) -> str:
    """``TRIGRAM_SIM[a | b]``: shared trigrams over all distinct trigrams (0 when both are empty)."""
    a, b = _args(m)
    return (f"(CASE WHEN len(list_distinct(list_concat({a}, {b}))) = 0 THEN 0.0 ELSE "
            f"len(list_intersect({a}, {b}))::DOUBLE / len(list_distinct(list_concat({a}, {b}))) END)")


def reference_sql(name: str) -> str:
    """The statement for ``name`` with embedded jobs and mean macros expanded."""
    text = "\n".join(line for line in _raw(name).splitlines() if not line.startswith("--"))
    text = re.sub(r"\{([a-z][a-z_]*)\}", lambda m: reference_sql(m.group(1)), text)
    text = re.sub(r"MEAN_HALF_UP\[([^|\]]+)\|([^|\]]+)\|\s*(\d+)\s*\]", _mean_half_up, text)
    for name, fn in (("TRIGRAM_SIM", _trigram_sim), ("TRIGRAMS", _trigrams), ("SPHERE_M", _sphere_m),
                     ("GEODESIC_M", _geodesic_m)):
        text = _expand(text, name, fn)
    return text.strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
