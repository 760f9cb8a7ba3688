"""The corpus pipeline: from raw documents to the shards a training run reads.

Each stage takes the documents the one before it kept. Between stages they are written to the
session's shared folder, so a lost executor never costs more than the stage at work.

Null and empty texts go in the first stage, and repeated rows become one in the second.
Very long texts are judged whole, null ids and sources are kept, columns of any name stay as they are,
and an empty table passes through every stage.

    python corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from stylepulse.llm import decontamination, language_id, sharding, simhash, source_mix
from stylepulse.llm.corpus import checkpointed, read, row_key
from stylepulse.runtime import fresh_dir

SHARDS = 40
#: Benchmark items of fewer words stand in clean documents by chance.
SHORTEST_ITEM = 5


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``data``, with a key of id and text that tells rows apart even if ids are null or repeated."""
    return docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), F.struct("*").alias("data"))


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go.

    If no language can be learned because no document is labelled, all with letters stay.
    """
    model = language_id.train_on_documents(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.predict(docs.select(F.struct("*").alias("data"), "text"), model)
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED).select("data.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select("row_key", "data.text"), doc_id="row_key")
    firsts = groups.select(F.col("component_id").alias("row_key")).distinct()
    return keyed.join(firsts, "row_key", "left_semi").dropDuplicates(["row_key"]).select("data.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    found = decontamination.overlaps(keyed.select(F.col("row_key").alias("doc_id"), "data.text"), read(spark, folder, "benchmark"), shortest=SHORTEST_ITEM)
    return keyed.join(found.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("data.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn, some more than once, so that every source has its target share of words."""
    keyed = _keyed(docs)
    sized = checkpointed(source_mix.sized_documents(keyed.select(F.col("row_key").alias("doc_id"), "data.text", "data.source")))
    mixed = source_mix.mix(sized, source_mix.source_targets(sized)).where("copies > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("row_key")).agg(F.sum("copies").alias("copies"))
    drawn = keyed.dropDuplicates(["row_key"]).join(copies, "row_key")
    return source_mix.repeat_rows(drawn, F.col("copies")).select("data.*")


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.shard(docs, SHARDS)


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_by_source),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded corpus made from the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, "corpus", str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
