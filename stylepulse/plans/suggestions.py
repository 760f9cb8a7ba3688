"""Catalog styles that a sold but unlisted style id may stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions.text import utrim
from stylepulse.operators.audit import uncatalogued_styles


def _brief(text: Column) -> Column:
    """The text, or its digest if that is shorter; a digest has 32 characters, so the two can't be confused."""
    return F.when(F.char_length(text) < 32, text).otherwise(F.md5(text))


def _shortened(key: str) -> Column:
    """A key as it is, at place 0, and without each of its characters: brief text, place and the character left out."""
    text = F.col(key)
    whole = F.struct(_brief(text).alias("rest"), F.lit(0).alias("place"), F.lit("").alias("letter"))
    without = F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda place: F.struct(
            _brief(F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.char_length(text)))).alias("rest"),
            place.alias("place"), F.substring(text, place, F.lit(1)).alias("letter"),
        ),
    )
    return F.inline(F.concat(F.array(whole), without))


def near_keys(keys: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of ``style_key`` and ``suggested_key`` that one typing error turns into each other.

    That is one character added, removed or replaced, or two neighbours swapped. Such keys are equal
    once the right character is left out of one or both, so only keys that share a shortened
    spelling meet; the places of the characters left out tell whether a single error explains them. Few
    keys share one: they differ from it by one character.
    """
    left = keys.where("style_key <> ''").select("style_key", _shortened("style_key"))
    right = others.where("style_key <> ''").select(F.col("style_key").alias("suggested_key")).distinct()
    right = right.select("suggested_key", _shortened("suggested_key")).withColumnsRenamed({"place": "other_place", "letter": "other_letter"})
    place, other = F.col("place"), F.col("other_place")
    longer = (place == 0) != (other == 0)
    replaced = place == other
    swapped = (F.abs(place - other) == 1) & (F.col("letter") == F.col("other_letter"))
    # There are many times more spellings than keys. Spark judges by the keys and would send them all through the driver.
    pairs = left.join(right.hint("merge"), "rest").where((longer | replaced | swapped) & (F.col("style_key") != F.col("suggested_key")))
    return pairs.select("style_key", "suggested_key").distinct()


def _brands(rows: DataFrame, key: str) -> DataFrame:
    """The brands that occur with each style key, without case and outer white space."""
    return rows.select(F.col("style_key").alias(key), F.lower(utrim(F.col("brand"))).alias("brand")).where("brand <> ''").distinct()


def style_id_suggestions(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each sold style missing from the catalog the listed ones that one typing error makes of it.

    ``orders`` are those of the missing style; ``same_brand`` says whether both occur with a common brand.
    """
    missing = uncatalogued_styles(sales, catalog).select("style_key", "orders")
    pairs = near_keys(missing, catalog)
    sold = pairs.join(_brands(sales, "style_key"), "style_key")
    agreed = sold.join(_brands(catalog, "suggested_key"), ["suggested_key", "brand"]).select("style_key", "suggested_key", F.lit(True).alias("same_brand")).distinct()
    both = pairs.join(missing, "style_key").join(agreed, ["style_key", "suggested_key"], "left")
    return both.select("style_key", "suggested_key", "orders", F.coalesce("same_brand", F.lit(False)).alias("same_brand"))
