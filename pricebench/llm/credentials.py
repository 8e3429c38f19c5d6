"""Secret scans with one automaton for all rules.

All rule patterns are compiled by subset construction and minimisation into a
single transition table. One pass over the bytes of a text, from its end,
marks every place where a match of some rule begins. From the leftmost such
place a second table runs forward to the end of the longest match; the search
for that rule goes on behind it. Matches that are too short are then dropped,
so a short one still hides what lies inside it.

Defined cases: a null or empty text has no secrets; offsets are code points
with an exclusive end; equal rows give equal spans; any further columns of the
table are kept by callers, as the scan is a function of the text column only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column

from pricebench.llm.automaton import compile_rules
from pricebench.llm.batches import text_function


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``least`` characters at least, counted from the end of ``prefix`` (a regular expression) if given.
    ``rest`` is what belongs to the secret too where it follows ``pattern``."""

    kind: str
    pattern: str
    least: int
    ignore_case: bool = False
    prefix: str = ""
    rest: str = ""


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: A private key up to its end line; if that is missing, its header fields and all key characters, on
#: lines of their own or with the line breaks written as spaces or escapes.
KEY_END = r"(-{0,4}[\x00-\x2c\x2e-\xff])*-----END [A-Z ]*PRIVATE KEY-----"
KEY_BREAK = r"""([\x09\x0a\x0d\x20\\"'>#*|,]|\\n|\\r)+"""
KEY_LINES = (
    rf"({KEY_BREAK}(Proc-Type:\x20*4,[A-Z-]+|DEK-Info:\x20*[A-Z0-9-]+(,[0-9A-Fa-f]+)?))*"
    rf"(({KEY_BREAK}[A-Za-z0-9+/=]{{16,}})+((\x0d?\x0a|\x20|\\n)[A-Za-z0-9+/=]+)?|\x0d?\x0a[A-Za-z0-9+/=]+)?"
)

#: The first three are the base kinds; the rest are well-known credential formats.
RULES = (
    # The keyword matches in either case; the classes of its value hold both cases already.
    Rule("assign", ASSIGNED + r"[A-Za-z0-9+/_.=-]+", 12, True, ASSIGNED),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27, rest=f"{KEY_END}|{KEY_LINES}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15),
)
BASE_KINDS = ("assign", "access", "hex")


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]):
    patterns = [(r.pattern, r.ignore_case) for r in rules]
    ends = compile_rules([(f"({r.pattern})({r.rest})?" if r.rest else r.pattern, r.ignore_case) for r in rules])
    prefixes = [re.compile(r.prefix.encode(), re.IGNORECASE * r.ignore_case) for r in rules]
    return compile_rules(patterns, backward=True, anywhere=True).linked(), ends, prefixes


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then kind as listed."""
    data = (text or "").encode()
    row, ends, prefixes = _compiled(rules)
    begins = []
    for at, byte in enumerate(data[::-1], 1):
        row = row[byte]
        if row[256]:
            begins.append((at, row[256]))
    if not begins:
        return []
    found, free = [], [0] * len(rules)
    for at, mask in reversed(begins):
        start = len(data) - at
        for k, rule in enumerate(rules):
            if not mask >> k & 1 or start < free[k]:
                continue
            state, end = 0, start
            for i in range(start, len(data)):
                state = ends.table[state][data[i]]
                if ends.accepts[state] >> k & 1:
                    end = i + 1
                elif state == ends.dead:
                    break
            free[k] = end
            if end - (prefixes[k].match(data, start).end() if rule.prefix else start) >= rule.least:
                found.append((start, k, end))
    if len(data) == len(text):
        return [(rules[k].kind, start, end) for start, k, end in sorted(found)]
    chars, count, last = {}, 0, 0
    for offset in sorted({x for start, _, end in found for x in (start, end)}):
        count += len(data[last:offset].decode())
        chars[offset], last = count, offset
    return [(rules[k].kind, chars[start], chars[end]) for start, k, end in sorted(found)]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text column: ``spans array<struct<kind, start, end>>``, start and end in code points."""
    spans = text_function(
        "spans array<struct<kind:string,start:long,end:long>>",
        lambda: lambda t: ([{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, rules)],),
    )
    return spans(text)["spans"]


def mask_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by its kind in angle brackets; of overlapping secrets the first names the whole stretch. Null stays null."""

    def masked(t: str | None) -> tuple[str | None]:
        parts, done = [], 0
        for kind, start, end in find_secrets(t, rules):
            if start >= done:
                parts += [t[done:start], f"<{kind}>"]
            done = max(done, end)
        return ("".join(parts) + t[done:] if parts else t,)

    return text_function("text string", lambda: masked)(text)["text"]
