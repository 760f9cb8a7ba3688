"""What the corpus operators share: reading tables, splitting words, hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stylepulse.runtime import ensure_checkpoint_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
_SLICE = 1 << 20
_MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, where it survives lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def words(text: Column) -> Column:
    """The words of a text, unchanged; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda word: word != "")


def row_key(*columns: Column) -> Column:
    """A key by which rows with equal values in ``columns`` meet again, nulls included."""
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


def hashed_ngrams(
    texts: Iterable[str], sizes: tuple[int, ...], buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed character n-grams of texts, in portions of about a million characters.

    Yields (text number, start of its n-grams, n-grams) per portion and size. Letters
    count in lower case, everything else as a space. An n-gram of spaces alone, or one
    that would reach into the next text, has the number ``buckets``.
    """
    pad = max(sizes) - 1
    numbers: list[int] = []
    parts: list[str] = []
    held = 0

    def portion() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        lengths = np.array([len(part) for part in parts])
        starts = np.cumsum(lengths) - lengths
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = _letters()[codes]
        beyond = (starts + lengths)[:, None] - np.arange(1, pad + 1)
        for size in sizes:
            count = len(codes) - size + 1
            grams = np.zeros(count, dtype=np.uint32)
            spaces = np.ones(count, dtype=bool)
            for offset in range(size):
                part = codes[offset : offset + count]
                grams += part * _MIXERS[offset]
                spaces &= part == 32
            grams ^= grams >> 15
            grams *= _MIXERS[size - 1]
            grams = (grams >> 7) % buckets
            grams[spaces] = buckets
            grams[beyond[beyond < count]] = buckets
            yield np.array(numbers), starts, grams

    for number, text in enumerate(texts):
        padded = text.lower() + " " * pad
        for start in range(0, max(len(padded) - pad, 1), _SLICE):
            numbers.append(number)
            parts.append(padded[start : start + _SLICE + pad])
            held += len(parts[-1])
            if held >= _SLICE:
                yield from portion()
                numbers, parts, held = [], [], 0
    if parts:
        yield from portion()


_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Each code point that is a letter, or 32 for any other."""
    if not _LETTERS:
        points = range(0x110000)
        _LETTERS.append(np.array([p if chr(p).isalpha() else 32 for p in points], dtype=np.uint32))
    return _LETTERS[0]
