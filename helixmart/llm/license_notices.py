"""Find short licence notices in running text, also with small spelling errors.

A phrase that may differ in ``k`` places is cut into ``k + 1`` parts, one of which
must stand unchanged.  These seeds are looked for as plain substrings; only
around a seed does the regex library match the whole phrase with bounded errors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that must stand word for word, and their labels.
EXACT_PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Notices that are also found with up to so many letters changed, added or left out.
FUZZY_NOTICES = (
    ("under the mit license", "mit", 2),
    ("the apache license version 2", "apache-2", 2),
    ("under the gnu general public license", "gpl", 3),
    ("gnu lesser general public license", "lgpl", 3),
    ("mozilla public license", "mpl", 2),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("creative commons attribution noncommercial", "cc-by-nc", 3),
    ("creative commons attribution sharealike", "cc-by-sa", 3),
    ("all rights reserved", "all-rights-reserved", 1),
)

_LETTER = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Lower-cases A-Z and turns every byte that is not part of a word into a space.
_TO_WORDS = bytes(b if _LETTER.match(bytes([b])) else 32 for b in bytes(range(256)).lower())

FOUND = "label string, first_word int, last_word int, errors int"


@dataclass(frozen=True)
class Notice:
    """One phrase with its label, most errors, seeds (offset and text) and pattern."""

    phrase: bytes
    label: str
    errors: int

    @property
    def seeds(self) -> list[tuple[int, bytes]]:
        cuts = [len(self.phrase) * k // (self.errors + 1) for k in range(self.errors + 2)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    @property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rb"(?<![^ ])(?:" + regex.escape(self.phrase) + rb"){e<=%d}(?![^ ])" % self.errors,
                             regex.BESTMATCH)


@cache
def _compiled(notices: tuple[tuple[str, str, int], ...]) -> list[tuple[Notice, list[tuple[int, bytes]], regex.Pattern]]:
    made = [Notice(phrase.encode(), label, errors) for phrase, label, errors in notices]
    return [(notice, notice.seeds, notice.pattern) for notice in made]


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def find_notices(text: bytes, notices: tuple[tuple[str, str, int], ...]) -> list[tuple[str, int, int, int]]:
    """(label, start, end, errors) of each notice in ``text``, words parted by single spaces."""
    found = []
    for notice, seeds, pattern in _compiled(notices):
        size, slack = len(notice.phrase), notice.errors
        starts = sorted({at - offset for offset, seed in seeds for at in _places(text, seed)})
        done = 0
        for start in starts:
            # The phrase begins within ``slack`` of where the seed puts it; one more byte shows if a word goes on.
            low, high = max(start - slack, done, 0), start + slack + size + slack + 1
            while match := pattern.search(text, low, min(high, len(text))):
                edits = sum(match.fuzzy_counts)
                found.append((notice.label, match.start(), match.end(), edits))
                low = done = max(match.end(), low + 1)
    return found


def find_licences(docs: DataFrame, exact: tuple[tuple[str, str], ...] = EXACT_PHRASES,
                  fuzzy: tuple[tuple[str, str, int], ...] = FUZZY_NOTICES) -> DataFrame:
    """All licence notices of each of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, ``exact`` and ``fuzzy``: arrays of the notices with their
    label, first and last word (counted from 0) and errors.  A null or empty text
    has no words and no notices.
    """
    as_exact = tuple((phrase, label, 0) for phrase, label in exact)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()),
                                   ("errors", pa.int32())]))
        for batch in batches:
            counts, columns = [], ([], [])
            for value in batch["text"].cast(pa.large_binary()):
                words = (value.as_py() or b"").translate(_TO_WORDS).split()
                counts.append(len(words))
                text, starts = b" ".join(words), None
                for column, notices in zip(columns, (as_exact, fuzzy), strict=True):
                    found = find_notices(text, notices)
                    if found and starts is None:
                        starts = np.flatnonzero(np.frombuffer(b" " + text, np.uint8) == 32)
                    column.append([(label, int(np.searchsorted(starts, start, "right")) - 1,
                                    int(np.searchsorted(starts, end - 1, "right")) - 1, errors)
                                   for label, start, end, errors in found])
            rows = [[dict(zip(("label", "first_word", "last_word", "errors"), f, strict=True)) for f in found]
                    for column in columns for found in column]
            half = len(counts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(rows[:half], kind), pa.array(rows[half:], kind)],
                names=["doc_id", "n_words", "exact", "fuzzy"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, n_words long, exact array<struct<{_fields()}>>, fuzzy array<struct<{_fields()}>>")


def _fields() -> str:
    return ", ".join(field.replace(" ", ": ") for field in FOUND.split(", "))


def licence_labels(found: DataFrame) -> DataFrame:
    """One line for each document of ``find_licences``: its exact notices, all labels and a score.

    The score is 1 for an exact notice, less by a tenth for each error of the best
    fuzzy one, and 0 without any.
    """
    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    best = F.array_min(F.transform("fuzzy", lambda notice: notice["errors"]))
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first_word").cast("long").alias("first_word"),
        F.array_max("exact.first_word").cast("long").alias("last_word"),
        joined(F.col("exact.label")).alias("base_labels"),
        joined(F.concat("exact.label", "fuzzy.label")).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).when(F.size("fuzzy") > 0, 1 - best / 10).otherwise(0.0).alias("score"),
        "fuzzy")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_labels(find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet")))
