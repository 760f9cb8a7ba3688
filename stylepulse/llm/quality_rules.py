"""Quality rules: counts of junk and repetition, and divergence from a text's language.

The distribution of a document's characters over classes and that of its words over common
ones are compared with the same distributions of all documents of its language, by the
Jensen-Shannon distance. The fewer words a text has, the further chance takes it from the usual
shares of common words, so the limit there falls with the root of its length.

Null texts count as empty. Documents without a language are compared with all that have none.
Repeated rows are judged each by itself, very long texts whole, and an empty table gives no rows.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stylepulse.llm.corpus import checkpointed, read, words

#: Function words of English, French, German and Spanish whose shares tell running text from lists and noise.
COMMON_WORDS = (
    "the of and to in that is for with this on as it was by are be at from or an not "
    "le la les des du de et en un une que qui dans pour pas sur au par est "
    "der die das und den von zu mit sich ist im dem nicht ein eine auf für "
    "el los las del y se no una por con para su al lo como más"
).split()
#: Patterns of the characters that do not belong to a class.
_OTHER_THAN = {"lower": "[^a-z]+", "upper": "[^A-Z]+", "digits": "[^0-9]+", "beyond_ascii": r"[\x00-\x7F]+"}
_REPEAT_WINDOW = 5


def _left(text: Column, removed: str) -> Column:
    return F.char_length(F.regexp_replace(text, removed, ""))


def _repeated_starts(hashes: Column) -> Column:
    """Pairs (hash, start) in order of the hash; those whose neighbour has the same hash are repeats."""
    return F.array_sort(F.transform(hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("start"))))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each document (doc_id, text, lang) that the rules use."""
    width = _REPEAT_WINDOW
    text, found, pairs = F.col("text"), F.col("words"), F.col("pairs")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "lang", F.coalesce(text, F.lit("")).alias("text")).withColumn("words", words(text)).withColumn("lines", lines)
    common = F.filter(F.transform(found, F.lower), lambda word: word.isin(COMMON_WORDS))
    counted = split.select(
        "doc_id", "lang", F.size(found).cast("long").alias("n_words"),
        _left(text, r"[\x20\x09-\x0D]+").cast("long").alias("word_chars"),
        _left(text, r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.char_length(text).alias("n_chars"),
        F.array(*(_left(text, pattern) for pattern in _OTHER_THAN.values())).alias("classes"),
        common.alias("common"),
        F.when(F.size(found) > width, F.transform(F.sequence(F.lit(1), F.size(found) - width + 1), lambda start: F.xxhash64(F.slice(found, start, width)))).alias("hashes"),
    ).withColumn("pairs", F.when(F.size("hashes") > F.size(F.array_distinct("hashes")), _repeated_starts(F.col("hashes"))))
    same = lambda pair, other: F.coalesce(F.get(pairs, other)["hash"] == pair["hash"], F.lit(False))
    starts = F.array_sort(F.transform(F.filter(pairs, lambda pair, at: same(pair, at - 1) | same(pair, at + 1)), lambda pair: pair["start"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("words")),
        lambda state, start: F.struct(start.alias("last"), (state["words"] + F.least(start - state["last"], F.lit(width))).alias("words")),
        lambda state: state["words"],
    )
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.concat("classes", F.array((F.col("n_chars") - F.col("word_chars")).cast("int"))).alias("classes"), "n_chars",
        F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda word: F.size(F.filter("common", lambda other: other == word))).alias("common"),
    )


def _with_rest(counts: Column, total: Column) -> Column:
    """Shares of a total, with a last one for what the counts leave."""
    left = total - F.aggregate(counts, F.lit(0).cast("long"), lambda sum_, count: sum_ + count)
    return F.transform(F.concat(F.transform(counts, lambda count: count.cast("long")), F.array(left)), lambda count: count / F.greatest(total, F.lit(1)))


def divergence(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance of two distributions, 0 to 1."""
    part = lambda share, other: F.when(share > 0, share * F.log2(2 * share / (share + other)) / 2).otherwise(0.0)
    terms = F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), F.lit(0.0)))


def judge(docs: DataFrame, *, least_chars: int = 200, most_class: float = 0.25, most_common: float = 0.15, by_chance: float = 1.5) -> DataFrame:
    """The counts of ``docs`` with both distances, ``base_failed`` and ``kept``.

    Documents with a distance above the limits are not kept. The class distance is null below
    ``least_chars`` characters. The limit of the common-word distance is ``most_common`` and
    ``by_chance`` over the root of the number of words. Documents without a language are compared
    with a mixture of languages, from which good ones differ too: they have a fixed limit, and
    no such distance below 200 words.
    """
    measured = checkpointed(measure(docs))
    sums = lambda name, size: F.array(*(F.sum(F.get(name, F.lit(i)).cast("long")) for i in range(size)))
    references = measured.groupBy("lang").agg(
        sums("classes", len(_OTHER_THAN) + 1).alias("classes"), sums("common", len(COMMON_WORDS)).alias("common"),
        F.sum("n_chars").alias("n_chars"), F.sum("n_words").alias("n_words"),
    ).select(F.col("lang").alias("of"), _with_rest(F.col("classes"), F.col("n_chars")).alias("usual_classes"), _with_rest(F.col("common"), F.col("n_words")).alias("usual_common"))
    compared = measured.join(references, F.col("lang").eqNullSafe(F.col("of")), "left").withColumns({
        "class_distance": F.when(F.col("n_chars") >= least_chars, divergence(_with_rest(F.col("classes"), F.col("n_chars")), F.col("usual_classes"))),
        "common_distance": F.when(F.col("n_words") >= F.when(F.col("lang").isNull(), 200).otherwise(10), divergence(_with_rest(F.col("common"), F.col("n_words")), F.col("usual_common"))),
    })
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    most = F.when(F.col("lang").isNull(), 0.3).otherwise(most_common + by_chance / F.sqrt("n_words"))
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= most_class) & (F.col("common_distance").isNull() | (F.col("common_distance") <= most))
    return compared.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual).alias("kept"), "class_distance", "common_distance",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(read(spark, folder, "documents"))
