"""Find credentials in texts with one automaton for all rules.

All rules are compiled into a single transition table, so a text is read once,
byte by byte, however many rules there are. Only where that pass meets a rule is
the match's exact span worked out, with automata of that rule alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.automaton import compile_patterns
from folio.session import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds leftmost-longest matches that don't overlap; a match
    counts only if it also fits ``keep`` (by default all do)."""

    kind: str
    pattern: str
    keep: str = ""
    ignore_case: bool = False


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

RULES = (
    Rule("assign", ASSIGNED + "+", ASSIGNED + "{12,}", ignore_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]+", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.all_rules = compile_patterns([(r.pattern, r.ignore_case) for r in rules], anywhere=True)
        #: For each rule: where a match ends, where it began, how far it goes.
        self.single = [(compile_patterns([(r.pattern, r.ignore_case)], anywhere=True),
                         compile_patterns([(r.pattern, r.ignore_case)], backwards=True),
                         compile_patterns([(r.pattern, r.ignore_case), (r.keep or r.pattern, r.ignore_case)]))
                       for r in rules]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` in characters, by start, then rule."""
        data = text.encode("utf-8", "surrogatepass")
        found = []
        for rule, end in self.all_rules.first_ends(data).items():
            search, backwards, forwards = self.single[rule]
            position = 0
            while end >= 0:
                start = backwards.longest(data, end - 1, position - 1, -1)[0] + 1
                end, labels = forwards.longest(data, start, len(data))
                if labels & 2:
                    found.append((start, end, rule))
                position = end
                end = search.first_end(data, position)
        if len(data) != len(text):
            found = [(_characters(data, a), _characters(data, b), r) for a, b, r in found]
        return sorted(found, key=lambda x: (x[0], x[2]))


def _characters(data: bytes, end: int) -> int:
    """Characters before byte ``end``: all bytes but UTF-8's continuation bytes."""
    return len(data[:end].decode("utf-8", "surrogatepass"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Spans of credentials in every text.

    Returns ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` by start,
    then by the order of ``rules``; offsets count characters and ``end`` is
    exclusive. A null text counts as empty and has no spans; repeated rows each
    give a row; other columns are ignored.
    """
    scanner, kinds = Scanner(rules), [r.kind for r in rules]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": kinds[r], "start": a, "end": b} for a, b, r in scanner.spans(t or "")] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(scan, f"doc_id {doc_id}, spans array<struct<kind:string,start:bigint,end:bigint>>"))


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts of the three base kinds, a digest of their
    spans and all spans as text."""
    base = ("assign", "access", "hex")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return (find_secrets(read_table(spark, tables_dir, "documents"))
            .select("doc_id", *(count(k).alias(f"n_{k}") for k in base),
                    F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                    written(F.col("spans")).alias("spans")))
