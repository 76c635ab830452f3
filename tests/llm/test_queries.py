"""The corpus jobs over a folder of tables: complete results in the documented form."""

from __future__ import annotations

import hashlib
import os

import pytest

import corpus_pipeline
from eventlake.llm import queries
from eventlake.llm.personal_data import PATTERN_KINDS, find_spans

from .conftest import sentence


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_personal_data_report(spark, folder):
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.corpus_personal_data(spark, folder).collect()
    assert len(rows) == len(texts) and sum(row.n_email for row in rows) > 0
    for row in rows:
        spans = find_spans(texts[row.doc_id] or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        base = ",".join(text for text, span in zip(listed, spans, strict=True) if span[0] in PATTERN_KINDS)
        assert row.spans == ",".join(listed) and row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]


def test_pipeline_packs_what_its_stages_keep(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_filters_tell_rows_with_the_same_id_apart(spark, folder):
    good, other, third = sentence(1, 80), sentence(2, 80), sentence(3, 80)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 100").first().text
    rows = [(1, good), (1, good), (2, good), (2, other), (2, "too short"), (None, third), (None, third), (3, None), (4, f"{sentence(4, 30)} {item}"), (4, sentence(5, 80))]
    docs = spark.createDataFrame([(*row, None, "s", 7) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")

    def left(stage, docs):
        made = stage(spark, docs, folder)
        assert made.columns == docs.columns
        return made, sorted(((row.doc_id or 0, row.text) for row in made.collect()))

    docs, found = left(corpus_pipeline.reject_poor_quality, docs)
    assert found == sorted((i or 0, text) for i, text in rows if text not in (None, "too short"))
    docs, found = left(corpus_pipeline.drop_near_duplicates, docs)
    assert found == sorted([(1, good), (2, other), (0, third), *rows[-2:]])
    _, found = left(corpus_pipeline.drop_benchmark_leaks, docs)
    assert found == sorted([(1, good), (2, other), (0, third), rows[-1]])
