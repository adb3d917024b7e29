"""Secrets in texts: passwords, access keys and tokens, found in one pass for all rules.

An automaton compiled from all rules reads every byte once and names the
stretches of text where some rule matches.  Only there does the rule's own
expression read the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.llm.automaton import Automaton
from helixmart.llm.shingles import slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` and, behind it, a value of at least ``least`` characters of ``value``.

    Matches are as long as they can be, from left to right; one with a shorter value is no secret, and the
    search goes on behind it.
    """

    kind: str
    pattern: str
    value: str
    least: int

    def expression(self) -> re.Pattern[bytes]:
        return re.compile(f"{self.pattern}({self.value}+)".encode())

    def sign(self) -> bytes:
        return f"{self.pattern}{self.value}{{{self.least},}}".encode()


#: Kinds that every scan reports.
GENERAL = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
)
#: Published formats of single services.
SERVICES = (
    Rule("github", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("gitlab", "glpat-", "[A-Za-z0-9_-]", 20),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("npm", "npm_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abeoprs]-", "[A-Za-z0-9-]", 10),
    Rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
    Rule("jwt", "eyJ", "[A-Za-z0-9_.-]", 40),
    Rule("private_key", "-----BEGIN (?:DSA |EC |OPENSSH |RSA )?PRIVATE KEY", "-", 5),
)
RULES = GENERAL + SERVICES

SPANS = "array<struct<kind:string,start:long,end:long>>"


class SecretScanner:
    """The automaton and the expressions of some rules; made once and sent to all tasks."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        self.automaton = Automaton([rule.sign() for rule in rules])

    def secrets_in(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text its secrets as (start, number of the rule, end), in code points and in that order."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0]
        if bounds[-1] == bounds[0]:
            return found
        text = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts, ends, hits = self.automaton.scan(text, np.unique(bounds[:-1]))
        if not len(starts):
            return found
        points = np.concatenate([[0], np.cumsum(text & 0xC0 != 0x80)])
        owners = np.searchsorted(bounds, starts, "right") - 1
        for number, rule in enumerate(self.rules):
            expression = rule.expression()
            for at in np.flatnonzero(hits >> number & 1):
                start, first = starts[at], points[bounds[owners[at]]]
                found[owners[at]] += [
                    (int(points[start + m.start()] - first), number, int(points[start + m.end()] - first))
                    for m in expression.finditer(text[start:ends[at]].tobytes()) if len(m[m.lastindex]) >= rule.least]
        return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets in every text of ``docs`` (doc_id, text; other columns are ignored).

    One row for each row of ``docs``: doc_id and ``secrets``, a list of kind, start and
    end (code points, the end exclusive) by start, then in the order of ``rules``.  A null or
    empty text has an empty list; repeated rows are reported as often as they come.
    """
    scanner, kinds = SecretScanner(rules), [rule.kind for rule in rules]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                secrets = [[{"kind": kinds[number], "start": start, "end": end} for start, number, end in spans]
                           for spans in scanner.secrets_in(batch["text"])]
                kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(secrets, pa.list_(kind))],
                                                 names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def _of_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the secrets of each general kind in all documents and list all spans."""
    kinds = [rule.kind for rule in GENERAL]
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(_of_kind(*kinds)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
