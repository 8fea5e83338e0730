"""Search for credentials in texts.

All rules are compiled into one automaton, which finds the possible starts of
every rule in one pass over the bytes of a text.  The matches at these starts
are then measured one by one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.automaton import StartFinder
from depotline.llm.text import utf8_values


@dataclass(frozen=True)
class Rule:
    """A secret: what leads up to it, the secret itself and its fewest characters.

    ``search`` may name a stricter pattern of the secret for the automaton if
    most matches would be too short.
    """

    kind: str
    lead: str
    secret: str
    least: int
    either_case: bool = False
    search: str | None = None


#: Assigned passwords, access keys and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8, either_case=True),
    Rule("access", r"AKIA", r"[A-Z0-9]+", 12),
    Rule("hex", r"", r"[0-9a-f]+", 32, search=r"[0-9a-f]{32,}"),
)
#: Published formats of further credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN ", r"[A-Z ]*PRIVATE KEY-----", 16),
    Rule("github", r"gh[opsru]_", r"[A-Za-z0-9]+", 36),
    Rule("slack", r"xox[abprs]-", r"[A-Za-z0-9-]+", 10),
    Rule("google", r"AIza", r"[A-Za-z0-9_-]+", 35),
    Rule("web_token", r"eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 20),
)


class SecretFinder:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.finder = StartFinder({r.kind: r.lead + (r.search or r.secret) for r in rules}, frozenset(r.kind for r in rules if r.either_case))
        self.rules = [(r.kind, re.compile(f"{r.lead}({r.secret})".encode(), re.IGNORECASE if r.either_case else 0), r.least) for r in rules]

    def spans(self, text: bytes) -> list[tuple[int, int, str]]:
        """Start, end and kind of each secret, in code points, by start and then by order of the rules.

        Matches of one rule are the leftmost ones that don't overlap; one with
        too short a secret is dropped but still covers its characters.
        """
        starts = self.finder.starts(text)
        if not starts:
            return []
        found = []
        for order, (kind, pattern, least) in enumerate(self.rules):
            end = 0
            for start, kinds in starts:
                if start >= end and kind in kinds:
                    match = pattern.match(text, start)
                    end = match.end()
                    if end - match.start(1) >= least:
                        found.append((start, order, end, kind))
        found.sort()
        if text.isascii():
            return [(start, end, kind) for start, _, end, kind in found]
        chars, at, place = {}, 0, 0
        for cut in sorted({x for start, _, end, _ in found for x in (start, end)}):
            place += len(text[at:cut].decode())
            chars[cut], at = place, cut
        return [(chars[start], chars[end], kind) for start, _, end, kind in found]


@cache
def finder_for(rules: tuple[Rule, ...]) -> SecretFinder:
    """The compiled rules, once per Python worker."""
    return SecretFinder(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The secrets in every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id
    and spans, an array of start, end (exclusive) and kind in code points, one
    row per input row; null and empty texts have none.
    """

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        finder = finder_for(rules)
        found = [[dict(zip(("start", "end", "kind"), span)) for span in finder.spans(text)] for text in utf8_values(texts)]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return docs.select("doc_id", spans.asNondeterministic()("text").alias("spans"))
