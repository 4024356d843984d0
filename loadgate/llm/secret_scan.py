"""Find credentials in whole texts with one combined automaton.

All rules are compiled into a single deterministic automaton, which reads each
text once, byte by byte, whatever the number of rules.  Where it reports that a
rule matches up to a byte, small automata of that rule find the match's start
(reading backwards) and its greatest extent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.automaton import Automaton, backwards, parse
from loadgate.llm.common import give_back_memory
from loadgate.sources.tables import read_table

#: Bytes that are read at once before looking whether any rule matched.
BLOCK = 1024


@dataclass(frozen=True)
class Rule:
    """Matches are leftmost, longest and do not overlap within a kind.  A match
    is reported if at least ``least`` bytes follow its ``head``."""

    kind: str
    pattern: str
    head: str = ""
    least: int = 0
    either_case: bool = False


_KEY_AND_SIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: Assigned values, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _KEY_AND_SIGN + r"[A-Za-z0-9+/_.=-]+", _KEY_AND_SIGN, 8, either_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", "AKIA", 12),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Private key headers, source-hosting and chat tokens, signed web tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY-----"),
    Rule("hosting", r"gh[oprsu]_[A-Za-z0-9]+", r"gh[oprsu]_", 30),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


class Scanner:
    """The combined automaton and each rule's own ones."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        parsed = [parse(r.pattern, r.either_case) for r in rules]
        together = Automaton(parsed, anywhere=True)
        self.accepts = together.accepts
        self.numbered = together.rows
        # For the first look, a row of the table is the list of the next rows, then
        # its own number; all that matches leads to one row that is never left.
        self.matched: list = []
        self.matched += [self.matched] * 257
        self.quick = [[] for _ in together.rows]
        for state, (row, targets) in enumerate(zip(self.quick, together.rows)):
            row += [self.matched if self.accepts[t] else self.quick[t] for t in targets]
            row.append(state)
        self.search = [Automaton([p], anywhere=True) for p in parsed]
        self.forward = [Automaton([p]) for p in parsed]
        self.backward = [Automaton([backwards(p)]) for p in parsed]
        self.heads = [Automaton([parse(r.head, r.either_case)]) for r in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, place of the rule, end) of every match, sorted; in bytes."""
        found: list[tuple[int, int, int]] = []
        done = [0] * len(self.rules)
        state = 0
        for begin in range(0, len(data), BLOCK):
            block = data[begin : begin + BLOCK]
            row = reduce(getitem, block, self.quick[state])
            if row is not self.matched:
                state = row[256]
                continue
            for place, byte in enumerate(block, begin + 1):
                state = self.numbered[state][byte]
                for rule in self.accepts[state]:
                    if place > done[rule]:
                        done[rule] = self._take(data, rule, done[rule], place, found)
        return sorted(found)

    def _take(self, data: bytes, rule: int, after: int, end: int, found: list) -> int:
        """Record the rule's next match from ``after`` on; return where it ends."""
        start = self.backward[rule].longest(data, end, after, -1)
        if start < 0:  # what matches here began inside the match before
            end = self.search[rule].first_end(data, after)
            if end < 0:
                return len(data)
            start = self.backward[rule].longest(data, end, after, -1)
        end = self.forward[rule].longest(data, start, len(data))
        if end - self.heads[rule].longest(data, start, end) >= self.rules[rule].least:
            found.append((start, rule, end))
        return end


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """array<struct<kind, start, end>> of the secrets in a text column, by start
    and then by the rules' order; positions count code points, the end excluded.
    Null and empty texts give an empty array."""
    scanners: list[Scanner] = []
    spans_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        if not scanners:
            scanners.append(Scanner(rules))
        results = []
        for text in texts.cast(pa.binary()):
            data = text.as_py() or b""
            spans, at, passed = [], 0, 0
            for start, rule, end in scanners[0].spans(data):
                passed += len(data[at:start].decode())
                at = start
                # Matches are ASCII, so their bytes are code points.
                spans.append({"kind": rules[rule].kind, "start": passed, "end": passed + end - start})
            results.append(spans)
        return pa.array(results, spans_type)

    return scan(text)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by ``[kind]``; a secret that overlaps
    an earlier one is removed with it.  Null texts stay null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for text, found in zip(texts, spans):  # one text at a time, not a copy of all
            text, parts, at = text.as_py(), [], 0
            for span in found.as_py() or ():
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            results.append(text if not parts else "".join(parts) + text[at:])
        clean = pa.array(results, pa.string())
        results.clear()
        give_back_memory()
        return clean

    return redact(text, spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts of the base kinds, a digest of
    the base spans, by which two scans can be compared, and all spans as
    ``kind:start:end`` joined by commas.  Other columns are ignored; repeated
    rows are scanned one by one; an empty table gives an empty result."""
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    kinds = [r.kind for r in BASE_RULES]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the whole ``documents`` table; see ``scan_documents``."""
    return scan_documents(read_table(spark, tables_dir, "documents"))
