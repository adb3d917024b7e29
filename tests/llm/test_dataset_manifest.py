"""The manifest's digests, proofs and roots against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helixmart.llm import dataset_manifest
from helixmart.session import new_run_folder

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, root string"
# Invented rows: nulls, an empty source and text, a repeated row, a repeated and a missing id, clashing column names.
ROWS = [(3, "web", "en", 5, "Hello", "x", "y"), (1, "web", None, None, None, "x", "y"), (2, "", "de", 0, "", "x", "y"),
        (3, "web", "en", 5, "Hello", "x", "y"), (3, "web", "en", 5, "other", "x", "y"), (None, None, None, None, "né", "x", "y"),
        *[(n, "books", "en", n, f"Text {n}", "x", "y") for n in range(40, 0, -1)]]


def hashed(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    values = [*row[:4], text]
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The root over ``nodes`` and, for each of them, its siblings from the bottom to the top."""
    beside, under = [""] * len(nodes), [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    beside[leaf] += "".join(nodes[other] for other in run if other != node)
        under = [[leaf for node in run for leaf in under[node]] for run in runs]
        nodes = [hashed("".join(nodes[node] for node in run)) for run in runs]
    return nodes[0], beside


def expected(rows):
    """Sorted (doc_id, leaf, subroot, root, proof) of all rows."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        ordered = sorted((row[0] is not None, row[0] or 0, leaf_of(row, row[4])) for row in groups[source])
        trees.append((ordered, *grow([leaf for *_, leaf in ordered])))
    root, above = grow([subroot for _, subroot, _ in trees])
    return sorted((str(doc_id) if known else "", leaf, subroot, root, own + top)
                  for (ordered, subroot, proofs), top in zip(trees, above, strict=True)
                  for (known, doc_id, leaf), own in zip(ordered, proofs, strict=True))


def found(rows):
    return sorted(("" if r.doc_id is None else str(r.doc_id),
                   *(bytes(r[c]).hex() for c in ("leaf", "subroot", "root", "proof"))) for r in rows)


def test_proofs_equal_plain_trees(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = dataset_manifest.prove_documents(docs, new_run_folder(spark, "manifest")).collect()
    assert found(rows) == expected(ROWS)
    assert all(r.folded_root == r.root for r in rows)


def test_a_changed_copy_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    copy = F.when(F.col("doc_id") == 3, F.lower("text")).otherwise(F.col("text"))
    rows = dataset_manifest.prove_documents(docs, new_run_folder(spark, "manifest"), copy).collect()
    assert all((r.folded_root == r.root) == (bytes(r.leaf) == bytes(r.received)) for r in rows)
    assert sorted(leaf_of(r, r[4]) for r in ROWS if r[0] == 3 and r[4] != r[4].lower()) == sorted(
        bytes(r.leaf).hex() for r in rows if r.folded_root != r.root)


def test_a_source_larger_than_one_segment(spark):
    rows = [(n, "large", None, None, f"Text {n}") for n in range(dataset_manifest.SEGMENT_LEAVES + 300)]
    docs = spark.createDataFrame(rows + [(1, "small", None, None, "one")], "doc_id long, source string, lang string, "
                                 "n_chars int, text string")
    proved = dataset_manifest.prove_documents(docs, new_run_folder(spark, "manifest")).collect()
    assert found(proved) == expected(rows + [(1, "small", None, None, "one")])
    assert all(r.folded_root == r.root for r in proved)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert dataset_manifest.prove_documents(docs, new_run_folder(spark, "manifest")).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 257, 300, 4096])
def test_positions_in_the_log(leaves):
    digests = [hashlib.sha256(b"%d" % n).digest() for n in range(leaves)]
    levels = dataset_manifest.height(leaves)
    log = dataset_manifest.append_log(digests, levels)
    row = digests
    for level in range(levels + 1):
        at = [dataset_manifest.log_position(level, index, leaves) * 32 for index in range(len(row))]
        assert [log[x:x + 32] for x in at] == row
        row = [dataset_manifest.parent(b"".join(row[n:n + 16])) for n in range(0, len(row), 16)]
