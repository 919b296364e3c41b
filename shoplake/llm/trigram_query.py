"""Which trigrams a text must hold for a regular expression to match it."""

from __future__ import annotations

from re import _constants as kinds, _parser

from pyspark.sql import Column

#: A trigram, ("and" | "or", [queries]), or None where nothing is certain.
Query = str | tuple[str, list] | None


def both(kind: str, parts: list[Query]) -> Query:
    """Join queries; one unknown part makes an alternative unknown, but not a conjunction."""
    if kind == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(str(p) if isinstance(p, str) else (p[0], tuple(p[1])) for p in parts if p))
    return None if not parts else parts[0] if len(parts) == 1 else (kind, parts)


def query_of(pattern: str) -> Query:
    """Boolean query of lower-case trigrams, all of them from characters that every match holds."""

    def sequence(items) -> Query:
        found, text = [], ""
        for op, value in [*items, (None, None)]:
            if op is kinds.LITERAL:
                text += chr(value).lower()
                continue
            found += [text[i: i + 3] for i in range(len(text) - 2)]
            text = ""
            if op is kinds.SUBPATTERN:
                found.append(sequence(value[-1]))
            elif op is kinds.BRANCH:
                found.append(both("or", [sequence(way) for way in value[1]]))
            elif op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0] > 0:
                found.append(sequence(value[2]))
        return both("and", found)

    return sequence(_parser.parse(pattern))


def trigrams(query: Query) -> set[str]:
    if not query:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


def holds(query: Query, has: dict[str, Column]) -> Column:
    """Evaluate a query over one boolean column per trigram."""
    if isinstance(query, str):
        return has[query]
    parts = [holds(q, has) for q in query[1]]
    out = parts[0]
    for part in parts[1:]:
        out = out & part if query[0] == "and" else out | part
    return out
