"""The whole pipeline on small invented documents, with nulls, repeated rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline
from helixmart.llm.contamination import clean_documents
from helixmart.llm.near_duplicates import one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, gone_id long, twice_id long, found_id long, part int"


def sentences(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrst", k=rng.randrange(2, 9))) for _ in range(n)) + "."


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(4)
    texts = [sentences(rng, 60) for _ in range(60)]
    item = sentences(rng, 40)
    texts += [texts[0]] * 30  # a group of copies that holds a third of the rows
    texts += [f"{texts[1]} {item} {texts[2]}", "we say blue moon rising here " + texts[3], None, "", texts[5]]
    rows = [(n, text, "en", None if n % 7 == 0 else "web", len(text or ""), n, n, n, n) for n, text in enumerate(texts)]
    rows += [rows[7], (None, texts[9], None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(1, item, 1), (2, "Blue moon rising", 2), (3, None, 3), (4, "", 4)], "item_id long, text string, doc_id long")

    clean = clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {90, 91}
    single = one_of_each_group(docs)
    assert single.columns == docs.columns
    left = [r.doc_id for r in single.collect()]
    assert left.count(0) == 1 and left.count(7) == 1 and not set(left) & set(range(60, 90)) and 94 not in left
    assert {None, 92, 93} <= set(left)

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} <= set(range(60)) | {None}
    assert len({p.doc_id for p in packed}) > 50
