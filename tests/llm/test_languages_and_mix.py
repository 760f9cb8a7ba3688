"""Language identification, source mixing and sharding on small rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from stylepulse.llm import language_id, sharding, source_mix
from tests.conftest import data_root
from tests.llm.rows import SCHEMA, documents, prose


def test_languages_are_told_apart_on_held_out_documents(spark):
    folder = f"{data_root()}/sf0.01"
    found = language_id.document_languages(spark, folder)
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    share, = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert share > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None), (5, "123 !?", "de"), (6, "the dog", None), (6, "the dog", None)], "score lang_pred row language")
    found = language_id.predict(docs, language_id.train(docs))
    assert found.columns.count("score") == 1
    got = sorted((row.doc_id, row.lang_pred) for row in found.collect())
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")]
    assert all(0 <= row.score <= 1 for row in found.collect())


def test_nothing_labelled_means_no_language(spark):
    docs = documents(spark, [(1, "the cat")])
    row = language_id.predict(docs, language_id.train(docs)).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert language_id.predict(docs.limit(0), language_id.train(docs)).count() == 0


def test_a_very_long_text_is_read_to_its_end(spark):
    docs = documents(spark, [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")])
    long_text = documents(spark, [(3, "the dog " * 9 + "und die Katze der Hund " * 60_000)])
    assert language_id.predict(long_text, language_id.train(docs)).first().lang_pred == "de"


def _mix(spark, rows):
    sized = source_mix.sized_documents(documents(spark, rows))
    return source_mix.mix(sized, source_mix.source_targets(sized))


def test_the_mix_meets_its_targets(spark):
    rows = [(n, prose(n, 20 + n % 30), None, source) for n, source in enumerate(["a"] * 300 + ["b"] * 500 + ["c"] * 300 + [None] * 20)]
    mixed = _mix(spark, rows)
    by_source = {row.source: row for row in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.max("copies").alias("copies")).collect()}
    total = sum(row.size for row in by_source.values())
    assert by_source[None].target == 3 * by_source[None].size
    rest = total - by_source[None].target
    for source, weight in (("a", 5), ("b", 2), ("c", 1)):
        assert abs(by_source[source].target - rest * weight / 8) < 1e-6
    assert all(abs(row.taken - row.target) <= 30 and row.copies <= 3 for row in by_source.values())
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, _mix(spark, rows).collect()), key=str)


def test_the_mix_is_the_same_without_broadcast(spark, monkeypatch):
    rows = [(n, prose(n, 20 + n % 30), None, source) for n, source in enumerate(["a"] * 200 + ["b"] * 50 + [None] * 20)]
    sent = _mix(spark, rows)
    monkeypatch.setattr(source_mix, "BROADCAST_BYTES", 0)
    assert sorted(map(tuple, sent.collect()), key=str) == sorted(map(tuple, _mix(spark, rows).collect()), key=str)


def test_the_mix_of_odd_rows(spark):
    assert _mix(spark, []).count() == 0
    found = _mix(spark, [(1, None, None, "a"), (2, "", None, "b"), (3, "one two", None, None), (3, "one two", None, None), (None, "x", None, "c")])
    assert found.count() == 5
    assert {row.copies for row in found.where("size = 0").collect()} <= {0, 1, 2, 3}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(n, prose(n if n % 3 else 0, 30)) for n in range(2000)]
    docs = documents(spark, rows + rows[:50], "shard slot key size range")
    found = sharding.shard(docs, 7, ranges=20)
    assert sorted(found.columns) == sorted(docs.columns)
    by_shard = found.groupBy("shard").agg(F.sum(sharding.text_size(F.col("text"))).alias("bytes"), F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    sizes = [row.bytes for row in by_shard]
    assert len(sizes) == 7 and max(sizes) - min(sizes) < 1000
    assert all(row.n == row.slots == row.last + 1 for row in by_shard)
    place = lambda df: sorted((row.doc_id, row.shard, row.slot) for row in df.collect())
    assert place(found) == place(sharding.shard(docs, 7, ranges=3))


def test_shards_of_odd_rows(spark):
    assert sharding.shard(spark.createDataFrame([], SCHEMA), 4).count() == 0
    found = sharding.shard(documents(spark, [(None, None), (1, ""), (1, ""), (2, "x" * 100_000)]), 4)
    assert found.count() == 4 and found.where("shard between 0 and 3").count() == 4
