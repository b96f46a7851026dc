"""Find secrets by regular expressions behind a trigram inverted index.

Each rule's expression yields a Boolean query over the trigrams that any match
must contain.  A task indexes its documents a few megabytes at a time: for each
trigram that some rule asks for, the sorted list of documents holding it.
Intersecting and joining these lists leaves the candidates, which the expression
then verifies.  Rules without mandatory trigrams scan every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import chunks, fold_ascii, text_buffer

#: At most so many spellings of a stretch of an expression become a query.
MOST_SPELLINGS = 64
_FOLD = fold_ascii([])


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits is matched from its first digit on, so the length can stand in the pattern.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: All of these must hold; each is a choice of trigram sets, one of which must be in the text.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a match of ``pattern`` must contain; empty if there are none."""
    clauses: Query = []
    _collect(parser.parse(pattern), clauses)
    return clauses


def _spellings(code, value) -> set[str] | None:
    """All texts that a part of an expression matches, in lower case, or None if they are too many."""
    if code is op.LITERAL:
        return {chr(value).lower()}
    if code is op.IN:
        letters = {chr(v).lower() for c, v in value if c is op.LITERAL}
        return letters if all(c is op.LITERAL for c, _ in value) and len(letters) <= 4 else None
    if code is op.SUBPATTERN:
        return _sequence(value[-1])
    if code is op.BRANCH:
        options = [_sequence(x) for x in value[1]]
        return None if any(x is None for x in options) else set().union(*options)
    if code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] != op.MAXREPEAT and value[1] <= 4:
        inner = _sequence(value[2])
        if inner is None:
            return None
        found, power = set(), {""}
        for times in range(value[1] + 1):
            found |= power if times >= value[0] else set()
            power = {a + b for a in power for b in inner}
            if len(power) > MOST_SPELLINGS:
                return None
        return found
    if code is op.AT:
        return {""}
    return None


def _sequence(parts) -> set[str] | None:
    whole = {""}
    for code, value in parts:
        more = _spellings(code, value)
        if more is None or len(whole) * len(more) > MOST_SPELLINGS:
            return None
        whole = {a + b for a in whole for b in more}
    return whole


def _collect(parts, clauses: Query) -> None:
    run = {""}

    def close() -> None:
        if all(len(x) >= 3 for x in run):
            clauses.append([frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in sorted(run)])

    for code, value in parts:
        more = _spellings(code, value)
        if more is not None and len(run) * len(more) <= MOST_SPELLINGS:
            run = {a + b for a in run for b in more}
            continue
        close()
        run = more if more is not None else {""}
        if more is None and code is op.SUBPATTERN:
            _collect(value[-1], clauses)
        elif more is None and code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
            _collect(value[2], clauses)
    close()


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "big")


class Scanner:
    """Rules with their queries, and the trigrams that any of them asks for."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule.pattern)) for rule in rules]
        # Trigrams of ASCII characters are three bytes.
        self.rules = [(r, p, [c for c in q if all(t.isascii() for choice in c for t in choice)]) for r, p, q in self.rules]
        codes = sorted({_code(t) for _, _, query in self.rules for clause in query for choice in clause for t in choice})
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[codes] = True

    def postings(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """For each wanted trigram the sorted numbers of the texts that hold it."""
        data, offsets = text_buffer(texts)
        folded = _FOLD[data].astype(np.int32)
        if len(folded) < 3:
            return {}
        codes = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
        at = np.flatnonzero(self.wanted[codes])
        pairs = np.unique(codes[at].astype(np.int64) * len(texts) + np.searchsorted(offsets, at, "right") - 1)
        trigram, text = pairs // len(texts), pairs % len(texts)
        found, begins = np.unique(trigram, return_index=True)
        return dict(zip(found.tolist(), np.split(text, begins[1:]), strict=True)) if len(pairs) else {}

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text its secrets as (start, number of the rule, end), sorted."""
        index, nothing = self.postings(texts), np.zeros(0, np.int64)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for number, (rule, pattern, query) in enumerate(self.rules):
            candidates = np.arange(len(texts))
            for clause in query:
                either = nothing
                for choice in clause:
                    lists = sorted((index.get(_code(t), nothing) for t in choice), key=len)
                    both = lists[0]
                    for other in lists[1:]:
                        both = np.intersect1d(both, other, assume_unique=True)
                    either = np.union1d(either, both)
                candidates = np.intersect1d(candidates, either, assume_unique=True)
            for i in candidates.tolist():
                for match in pattern.finditer(texts[i].as_py() or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(), number, match.end()))
        return [sorted(x) for x in found]


_SECRET = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every whole text: one row per input row with its id and ``secrets``.

    ``secrets`` lists kind, start and end (code points, end exclusive) of each match,
    by start and then by the order of the rules.  Matches of one rule do not overlap;
    those of different rules may.  Null and empty texts have none.
    """
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, secrets array<struct<kind:string,start:bigint,end:bigint>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for chunk in chunks(batches, "text"):
            secrets = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in x] for x in scanner.scan(chunk.column("text"))]
            yield pa.RecordBatch.from_pydict({"id": chunk.column("id"), "secrets": pa.array(secrets, pa.list_(_SECRET))})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
