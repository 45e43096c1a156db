"""Which three-letter strings a text must hold for a regular expression to match in it."""

from __future__ import annotations

import re

_GAP = "\0"  # anything, or nothing
_MOST = 256  # ways to match that are told apart; beyond these a part of the pattern counts as a gap

_GROUP = re.compile(r"\?(<\w+>|<?[=!]|>|[a-z-]*:?)")
_ESCAPE = re.compile(r"x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|[pP](?:\{\w+\}|\w)|k<\w+>|[0-9]+|.", re.DOTALL)
_TIMES = re.compile(r"(?:([*+?])|\{(\d+)(,\d*)?\})[+?]?")


class _Reader:
    """Reads a pattern from left to right into the ways it can match.

    A way is a string of the letters that are certain, in lower case and in
    order, with gaps between them.
    """

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0

    def take(self, expected: re.Pattern) -> re.Match | None:
        found = expected.match(self.pattern, self.at)
        self.at = found.end() if found else self.at
        return found

    def next(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def choice(self) -> set[str]:
        ways = self.sequence()
        while self.pattern[self.at:self.at + 1] == "|":
            self.at += 1
            ways |= self.sequence()
        return ways

    def sequence(self) -> set[str]:
        ways = {""}
        while self.at < len(self.pattern) and self.pattern[self.at] not in "|)":
            part = self.times(self.item())
            ways = {a + b for a in ways for b in (part if len(ways) * len(part) <= _MOST else {_GAP})}
        return ways

    def item(self) -> set[str]:
        letter = self.next()
        if letter == "(":
            return self.group()
        if letter == "[":
            depth = 1
            while depth:
                inside = self.next()
                self.at += inside == "\\"
                depth += (inside == "[") - (inside == "]")
            return {_GAP}
        if letter == "\\":
            escape = self.take(_ESCAPE)[0]
            if escape in ("Q", "c"):
                raise ValueError(f"\\{escape} is not supported: {self.pattern}")
            if escape[0].isalnum():
                letter = chr(int(escape[1:], 16)) if escape[0] in "xu" else _GAP
            else:
                letter = escape
        elif letter in ".^$":
            return {_GAP}
        return {letter.lower() if letter.isascii() else _GAP}

    def group(self) -> set[str]:
        opening = self.take(_GROUP)
        kind = opening[1] if opening else ":"
        if not kind.startswith("<") and set(kind) & set("ux"):
            raise ValueError(f"the flags u and x are not supported: {self.pattern}")
        ways = self.choice()
        self.at += 1
        return {_GAP} if kind[-1] in "=!" else ways

    def times(self, ways: set[str]) -> set[str]:
        count = self.take(_TIMES)
        if not count or count[2] == "1" and not count[3]:
            return ways
        if count[1] == "?":
            return ways if _GAP in ways else ways | {""}
        return {_GAP} if count[1] == "*" or count[2] and int(count[2]) == 0 else {way + _GAP for way in ways}


def needed_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives, one of which every match fulfils: its trigrams all stand in the match, in lower case.

    Empty if the pattern can match without any.  Takes the syntax of Java
    without quoting, control characters and the flags u and x, which raise
    ValueError.
    """
    needs = {frozenset(run[i:i + 3] for run in way.split(_GAP) for i in range(len(run) - 2))
             for way in _Reader(pattern).choice()}
    least = [need for need in needs if not any(other < need for other in needs)]
    return sorted(least, key=sorted) if all(least) else []
