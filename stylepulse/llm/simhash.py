"""Near-duplicates by SimHash, compared through tables of distances to reference fingerprints.

A text's fingerprint has a bit set where more than half of its shingles' hashes have it. Two
fingerprints that differ in at most d bits agree on all but d of a few blocks of bits, so only
fingerprints that share such blocks are compared. For these, the distances to fixed reference
fingerprints are looked up: by the triangle inequality two fingerprints whose distances to any
reference differ by more than d can't be within d bits. The pairs that are left are verified.

Equal fingerprints are compared once. A crowded group of blocks is divided into parts, every
two of which meet in a task of their own, and a group returns only the links that join its
members, not all its pairs. Links become components by repeated stars.

Texts without words have the fingerprint zero. Null ids are allowed; a component's id is its
smallest id that isn't null. Repeated rows are returned each with the same component. Very long texts
count with all their shingles, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stylepulse.llm.components import components
from stylepulse.llm.corpus import checkpointed, read

HASH_SEED = 42
_BITS = 64
_REFERENCES = np.array([(n * 0x9E3779B97F4A7C15) % (1 << 64) for n in range(1, 17)], dtype=np.uint64)
_CROWD = 2048


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text's word shingles, as a signed long. ASCII letters count in lower case."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
        return pd.Series([_majority(text, shingle, digest) for text in texts], dtype=np.int64)

    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def _majority(text: bytes, shingle: int, digest: Callable[[bytes], int]) -> int:
    found = text.lower().split()
    if not found:
        return 0
    size = min(shingle, len(found))
    grams = map(b" ".join, zip(*(found[offset:] for offset in range(size))))
    hashes = np.fromiter(map(digest, grams), dtype=">u8", count=len(found) - size + 1)
    counts = np.zeros(_BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8)).reshape(-1, _BITS)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct values of ``fingerprints`` (fingerprint) within ``distance`` bits.

    Fingerprints linked directly or through others are so here too; of several ways between
    them not every one is kept.
    """
    blocks = distance + 2
    edges = [_BITS * block // blocks for block in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen) for chosen in combinations(range(blocks), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    value = F.col("fingerprint")
    shared = fingerprints.select(
        value, F.explode(F.array(*(F.struct(F.lit(n).alias("n"), value.bitwiseAND(F.lit(mask)).alias("bits")) for n, mask in enumerate(signed)))).alias("blocks")
    ).select("fingerprint", "blocks.*")
    crowds = shared.groupBy("n", "bits").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / _CROWD).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")),
    )
    grouped = (
        shared.join(crowds, ["n", "bits"]).withColumn("parts", parts).withColumn("part", part)
        .select("n", "bits", "fingerprint", F.explode(meetings).alias("meeting"))
        .select(F.xxhash64("n", "bits", "meeting").alias("crowd"), "fingerprint")
    )
    return (
        grouped.repartition("crowd").sortWithinPartitions("crowd")
        .mapInPandas(partial(_compare, distance=distance), "a long, b long").distinct()
    )


def _compare(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links within each run of equal ``crowd``; a run may go on in the next frame."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = frame["crowd"].to_numpy() == frame["crowd"].iloc[-1]
        rest = frame[last]
        yield _linked(frame[~last], distance)
    if rest is not None:
        yield _linked(rest, distance)


def _linked(frame: pd.DataFrame, distance: int) -> pd.DataFrame:
    values = frame["fingerprint"].to_numpy().view(np.uint64)
    crowd = frame["crowd"].to_numpy()
    table = np.bitwise_count(values[:, None] ^ _REFERENCES).astype(np.int8)
    order = np.lexsort((table[:, 0], crowd))
    values, crowd, table = values[order], crowd[order], table[order]
    group = np.arange(len(values))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    left = np.arange(len(values))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(values)]
        right = left + step
        near = (crowd[left] == crowd[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        new = group[left] != group[right]
        a, b = left[new], right[new]
        for reference in range(1, len(_REFERENCES)):
            close = np.abs(table[a, reference] - table[b, reference]) <= distance
            a, b = a[close], b[close]
        close = np.bitwise_count(values[a] ^ values[b]) <= distance
        a, b = a[close], b[close]
        if len(a):
            found.append((a, b))
            group = _merged(group, a, b)
    a = np.concatenate([pair[0] for pair in found]) if found else np.empty(0, dtype=np.int64)
    b = np.concatenate([pair[1] for pair in found]) if found else np.empty(0, dtype=np.int64)
    return pd.DataFrame({"a": values[a].view(np.int64), "b": values[b].view(np.int64)})


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after joining the groups of ``a`` and ``b``: each the smallest of its members."""
    while (group[a] != group[b]).any():
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        parent = np.arange(len(group))
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent = parent[parent]
        group = parent[group]
    return group


def near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every row of ``docs``."""
    prints = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    joined = components(links(distinct.select("fingerprint"), distance))
    labelled = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
