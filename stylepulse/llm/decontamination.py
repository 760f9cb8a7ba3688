"""Benchmark decontamination by spaced seeds.

A seed is a fixed mask over a run of words: only some positions count, so a run still matches
if words at the others were replaced. Hashes of the masked runs of benchmark items and
documents are joined. Each hit puts an item against a document at one offset; there the
words are compared one by one. A word put in or left out moves the rest of an item to another
offset, so words that agree in places where most do are added up over neighbouring offsets.
The document holds the item if most of its words agree, or as many as make a long quotation.

Items too short for seeds are found where a document holds them whole, word for word. The
shorter an item, the more documents hold it by chance: ``shortest`` leaves out items below
a number of words, and counting the result by item tells how many documents each one matches.

Null and empty texts match nothing, and an empty table gives no rows. Very long texts are searched whole. Words are compared in
lower case without punctuation. Equal benchmark texts count once, under their smallest id.
Repeated document rows are found together. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stylepulse.llm.corpus import checkpointed, read, row_key

#: Positions of a run that count. If words are replaced at a regular distance, or in any pattern that
#: comes again after at most seven words and leaves 60 % of them, some mask has only words that are left.
SEEDS = [
    (0, 1, 3, 4, 6, 8), (0, 2, 3, 5, 7, 8), (0, 1, 3, 4, 6, 7), (0, 1, 2, 4, 5, 6),
    (0, 1, 2, 5, 6, 7), (0, 1, 3, 5, 6, 8), (0, 1, 2, 4, 6, 8),
]
SPAN = 9
#: Rows of seeds or hits that are sent to every task; if there are more, they are shuffled.
MOST_BROADCAST = 1_000_000


def tokens(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def _seeded(texts: DataFrame, key: str) -> DataFrame:
    """``hash`` and ``start`` of every run of the word ``hashes`` under every mask; none for a text shorter than a seed."""
    starts = F.when(F.size("hashes") >= SPAN, F.sequence(F.lit(0), F.size("hashes") - SPAN))
    masked = (F.xxhash64(F.lit(number), *(F.get("hashes", F.col("start") + place) for place in mask)) for number, mask in enumerate(SEEDS))
    return texts.select(key, "hashes", F.explode(starts).alias("start")).select(key, "start", F.explode(F.array(*masked)).alias("hash"))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _held(agree: Column) -> Column:
    """Places of the agreeing words around which, as far as a seed reaches, more than half agree."""
    side = SPAN // 2

    def dense(at: Column) -> Column:
        around = F.slice(agree, F.greatest(at - side, F.lit(0)) + 1, F.least(at, F.lit(side)) + side + 1)
        return F.get(agree, at) & (2 * F.size(F.filter(around, lambda same: same)) > F.size(around))

    return F.filter(F.sequence(F.lit(0), F.size(agree) - 1), dense)


def _sent(rows: DataFrame) -> DataFrame:
    """Stored ``rows``, sent to every task if they are few enough."""
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def _whole(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold one of the short ``items`` (item_id, item_words) word for word."""
    phrases = checkpointed(items.select("item_id", F.size("item_words").alias("n_words"), F.array_join("item_words", " ").alias("phrase")))
    # At most as many as a short item has words.
    lengths = [row.n_words for row in phrases.select("n_words").distinct().collect()]
    if not lengths:
        return phrases.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id", F.col("n_words").alias("matched"), "n_words")

    def windows(length: int) -> Column:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1))
        return F.coalesce(F.transform(starts, lambda start: F.array_join(F.slice("words", start, length), " ")), F.array().cast("array<string>"))

    found = docs.select("doc_id", tokens(F.col("text")).alias("words")).select("doc_id", F.explode(F.array_distinct(F.concat(*map(windows, lengths)))).alias("phrase"))
    return found.join(_sent(phrases), "phrase").select("doc_id", "item_id", F.col("n_words").alias("matched"), "n_words")


def overlaps(
    docs: DataFrame, benchmark: DataFrame, *, least_share: float = 0.6, least_words: int = 10, long_quote: int = 13, shortest: int = 1
) -> DataFrame:
    """Each document (doc_id, text) that holds a benchmark item (item_id, text), with the best overlap.

    ``matched`` words of the item's ``n_words`` agree in one place of the document: at least
    ``least_words``, and either ``least_share`` of the item or ``long_quote`` words. Items with
    fewer words than that, but ``shortest`` at least, must be there whole.
    """
    every = checkpointed(
        benchmark.groupBy(tokens(F.col("text")).alias("item_words")).agg(F.min("item_id").alias("item_id"))
        .where(F.size("item_words") >= max(shortest, 1)).withColumn("item", F.xxhash64("item_words"))
    )
    long = F.size("item_words") >= max(least_words, SPAN)
    items = every.where(long)
    seeds = checkpointed(_seeded(items.select("item", _hashes(F.col("item_words")).alias("hashes")), "item").withColumnRenamed("start", "item_start"))
    keyed = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("row"))
    probes = _seeded(keyed.select("row", _hashes(tokens(F.col("text"))).alias("hashes")), "row")
    hits = probes.join(_sent(seeds), "hash").select("row", "item", (F.col("start") - F.col("item_start")).alias("offset")).distinct()
    first = F.greatest(-F.col("offset"), F.lit(0))
    there = F.slice(F.col("words"), F.greatest(F.col("offset"), F.lit(0)) + 1, F.size("item_words") - first)
    here = F.slice(F.col("item_words"), first + 1, F.size("item_words"))
    compared = (
        keyed.join(_sent(checkpointed(hits)), "row").join(items, "item").withColumn("words", tokens(F.col("text")))
        .select("doc_id", "row", "item_id", "offset", first.alias("first"), F.size("item_words").alias("n_words"), F.zip_with(here, there, lambda a, b: a.eqNullSafe(b)).alias("agree"))
        .select(
            "doc_id", "row", "item_id", "offset", "n_words", F.size(F.filter("agree", lambda same: same)).alias("aligned"),
            F.transform(_held(F.col("agree")), lambda at: at + F.col("first")).alias("held"),
        )
    )
    in_order = Window.partitionBy("row", "item_id").orderBy("offset")
    apart = F.coalesce(F.col("offset") - F.lag("offset").over(in_order) > F.col("n_words"), F.lit(False))
    places = (
        compared.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(in_order))
        .groupBy("doc_id", "row", "item_id", "place").agg(
            F.max("n_words").alias("n_words"), F.max("aligned").alias("aligned"), F.size(F.array_distinct(F.flatten(F.collect_set("held")))).alias("held"),
        )
    )
    whole = lambda matched: (matched >= least_words) & (matched >= least_share * F.col("n_words"))
    matched = F.when(whole(F.col("aligned")), F.greatest("aligned", "held")).otherwise(F.col("held"))
    found = places.withColumn("matched", matched).where(whole(F.col("matched")) | (F.col("matched") >= long_quote))
    found = found.select("doc_id", "item_id", "matched", "n_words").unionByName(_whole(docs, every.where(~long)))
    return found.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("n_words").alias("n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row per pair."""
    return overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
