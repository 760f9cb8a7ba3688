"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. A document first gets the whole copies that are
certain (a target of 2.3 times the source means two of each); the rest of the target is a
sample without replacement. There every document has an inclusion probability, tilted
towards preferred documents, and a fixed random number. Documents are ranked by their random
odds divided by their inclusion odds, and the first ones are taken up to the target.

The ranking is cut by a histogram: words are summed per source and range of ranks, so only
the one range that holds the cut is sorted. No source has to fit one task.

Null sources form a source of their own. Texts without words have size 0 and are never
taken. Repeated rows take part each by itself. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stylepulse.llm.corpus import checkpointed, read, words

#: How often a document may occur in the mix.
MAX_COPIES = 3
_BINS = 4096
#: Figures of sources and of their ranges are sent to all tasks up to this many bytes, and joined by source beyond.
BROADCAST_BYTES = 20_000_000
#: What a row of such figures takes besides the source's name.
_ROW_BYTES = 64


def _sent(figures: DataFrame, source: str) -> DataFrame:
    """``figures`` computed once, and sent to all tasks if small: then documents aren't shuffled by source, which may hold most of them."""
    stored = checkpointed(figures)
    size = stored.agg(F.sum(F.coalesce(F.octet_length(source), F.lit(0)) + _ROW_BYTES)).first()[0] or 0
    return F.broadcast(stored) if size <= BROADCAST_BYTES else stored


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = MAX_COPIES) -> DataFrame:
    """The words that each source of ``sized`` (source, size) contributes to a mix as large as the input.

    Sources, in code point order with null last, have the weights in turn. A target ends at
    ``max_copies`` times its source, and the others share the excess by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * float(max_copies))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total, all_weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    share = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (all_weights - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = sources.withColumn("total", total).withColumn("full", F.col("most") <= share * F.col("weight"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    of = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / of)
    return full.select("source", "source_size", target.alias("target"), F.coalesce(F.try_divide("preferred", "source_size"), F.lit(0.0)).alias("usual"))


def mix(sized: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """Copies of each document of ``sized`` (doc_id, source, size, preference) that meet ``targets``.

    ``preference`` (0 to 1) tilts the inclusion probabilities within a source and leaves the
    expected number of words as it is. The same input and seed give the same mix.
    """
    targets = _sent(targets, "source")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    part = F.col("part")
    chance = part + part * (1 - part) * (F.col("preference") - F.col("usual"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    odds = (uniform / (1 - uniform)) * ((1 - F.col("chance")) / F.col("chance"))
    ranked = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("certain", F.floor(ratio + 1e-9)).withColumn("part", F.greatest(ratio - F.col("certain"), F.lit(0.0)))
        .withColumn("chance", chance)
        .withColumn("rank", F.when((part > 0) & (F.col("size") > 0), odds))
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * _BINS))
        .withColumn("wanted", part * F.col("source_size"))
    )
    bins = ranked.where("rank is not null").groupBy("source", "bin").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(F.col("source").alias("bin_source"), F.col("bin").alias("of_bin"), "words", F.coalesce(F.sum("words").over(up_to), F.lit(0)).alias("before"))
    bins = _sent(bins, "bin_source")
    placed = ranked.join(bins, ranked["source"].eqNullSafe(F.col("bin_source")) & (ranked["bin"] == F.col("of_bin")), "left")
    decided = (F.col("before") + F.col("words") <= F.col("wanted")) | (F.col("before") >= F.col("wanted")) | F.col("rank").isNull()
    result = ["doc_id", "source", "size", "source_size", "target", "copies"]
    sure = placed.where(decided).withColumn(
        "copies", F.col("certain") + F.when(F.col("before") + F.col("words") <= F.col("wanted"), 1).otherwise(0)
    )
    within = Window.partitionBy("source", "bin").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    cut = placed.where(~decided).withColumn("reached", reached).withColumn(
        "copies", F.col("certain") + F.when(F.col("reached") <= F.col("wanted"), 1).otherwise(0)
    )
    return sure.select(*result).unionByName(cut.select(*result))


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, source, number of words and preference of documents: longer ones are preferred a little."""
    size = F.size(words(F.col("text"))).cast("long")
    return docs.select("doc_id", "source", size.alias("size")).withColumn("preference", F.col("size") / (F.col("size") + 300.0))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighted 5, 2, 1 in turn."""
    sized = checkpointed(sized_documents(read(spark, folder, "documents")))
    mixed = mix(sized, source_targets(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_rows(docs: DataFrame, copies: Column) -> DataFrame:
    """Each row of ``docs`` as often as ``copies`` says."""
    copy = F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy")
    return docs.where(copies > 0).select(F.struct("*").alias("row"), copy).select("row.*")
