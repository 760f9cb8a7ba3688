"""The corpus pipeline from documents to shards."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.rows import documents, prose


def test_every_stage_takes_effect(spark):
    folder = f"{data_root()}/sf0.001"
    final = corpus_pipeline.run(spark, folder)
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    assert final.columns == [*raw.columns, "shard", "slot"]
    assert 0 < final.select("doc_id").distinct().count() <= raw.count()


def test_stages_on_odd_rows(spark):
    folder = f"{data_root()}/sf0.001"
    rows = [(1, None), (2, ""), (3, "12"), (4, prose(1, 50), "en", "a"), (4, prose(1, 50), "en", "a"), (None, prose(2, 50), "en", None), (6, prose(3, 50), None, "b")]
    docs = documents(spark, rows, "score size hash row row_key data copy copies component_id")
    columns = docs.columns
    left = [4, 4, None, 6]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        ids = [row.doc_id for row in docs.collect()]
        if name == "near-duplicate removal":
            left = [4, None, 6]
        if name != "source mix" and name != "sharding":
            assert sorted(ids, key=str) == sorted(left, key=str), name
        assert docs.columns[: len(columns)] == columns
        assert docs.where("concat_ws(' ', score, row, row_key, data, copy, copies) <> 'own own own own own own'").count() == 0
    assert corpus_pipeline.in_shards(spark, docs.limit(0), folder).count() == 0


def test_documents_stay_if_none_has_a_language(spark):
    docs = documents(spark, [(1, prose(1, 50)), (2, "12 34"), (3, None), (4, prose(4, 50))])
    assert sorted(row.doc_id for row in corpus_pipeline.in_known_language(spark, docs, "").collect()) == [1, 4]
