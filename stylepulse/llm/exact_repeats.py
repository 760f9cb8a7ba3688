"""Removal of passages that occur more than once, anchored at fixed blocks.

Every text is cut into blocks of words, one after the other, and the blocks are indexed. Windows
of the same length at every word probe the index. A passage of twice the block length less one
word holds a whole block wherever it occurs, so each repeated passage is hit somewhere in each
of its places. Around the hits the windows of full length are compared, which extends them to
the longest exact repeats.

Only hashes travel, packed per task and part of the hash range: words become 64-bit hashes, and
windows combine those of their words. Windows that repeat within one task's portion are settled there, so a very common passage
reaches the others once per portion.

Null texts have no words, very long ones are compared whole, and an empty table gives no rows. Repeated
rows count as repeats of each other. Rows keep their own results if ids are null or occur with several texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from stylepulse.llm.corpus import read, row_key

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PORTION = 1 << 20
_PART_BYTES = 24 << 20
#: Parts have tasks of their own up to this number, and share them beyond.
_MOST_TASKS = 20_000
_PACKED = "part int, rows binary, starts binary, places binary, hashes binary"


def _word_hashes(text: bytes) -> np.ndarray:
    found = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))


def _windows(hashes: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all windows of ``width`` words that lie within one text."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    combined = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        combined *= _FACTOR
        combined += hashes[offset : offset + count]
    ends = np.repeat(np.cumsum(lengths), lengths)[:count]
    places = np.flatnonzero(np.arange(count) + width <= ends)
    return places, combined[places]


def _planes(numbers: np.ndarray) -> bytes:
    """Increasing numbers as the bytes of their steps, equal places together, which compress well."""
    steps = np.diff(numbers, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplaned(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4")
    return np.cumsum(steps.ravel(), dtype=np.int64)


def _pack(
    keys: np.ndarray, lengths: np.ndarray, places: np.ndarray, hashes: np.ndarray, parts: int, every: int, kind: str
) -> pd.DataFrame:
    """Windows dealt by hash into ``parts``, with the rows and starts of the texts they are in.

    Of windows that occur twice in this portion one goes on, from a block if possible; all of
    them are known repeats already and travel without hashes.
    """
    starts = np.cumsum(lengths) - lengths
    text = np.searchsorted(starts, places, side="right") - 1
    blocks_first = np.argsort((places - starts[text]) % every != 0, kind="stable")
    _, first, inverse, counts = np.unique(hashes[blocks_first], return_index=True, return_inverse=True, return_counts=True)
    repeated = np.sort(blocks_first[counts[inverse] > 1])
    sent = np.sort(blocks_first[first])
    part = ((hashes[sent] >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    dealt = [(number, sent[order[cuts[number] : cuts[number + 1]]], True) for number in range(parts)]
    if len(repeated):
        dealt.append((int(keys[text[repeated[0]]] % parts), repeated, False))
    records = []
    for number, chosen, open_question in dealt:
        if len(chosen):
            inside = np.unique(text[chosen])
            sent_hashes = hashes[chosen].astype(kind).tobytes() if open_question else b""
            records.append((number, keys[inside].tobytes(), _planes(starts[inside]), _planes(places[chosen]), sent_hashes))
    return pd.DataFrame(records, columns=["part", "rows", "starts", "places", "hashes"])


def _portions(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Row keys, numbers of words, word hashes and hits of about a million words at a time."""
    keys, hashes, hits, held = [], [], [], 0
    for frame in frames:
        for key, text, places in zip(frame["row"], frame["text"], frame.get("places", [None] * len(frame))):
            found = _word_hashes(text)
            keys.append(key)
            hashes.append(found)
            hits.append(places)
            held += len(found)
            if held >= _PORTION:
                yield np.array(keys), np.array([len(h) for h in hashes]), np.concatenate(hashes), hits
                keys, hashes, hits, held = [], [], [], 0
    if held:
        yield np.array(keys), np.array([len(h) for h in hashes]), np.concatenate(hashes), hits


def _probes(frames: Iterator[pd.DataFrame], block: int, parts: int) -> Iterator[pd.DataFrame]:
    """Every window of a block's length. The low half of the hash is enough beside the part."""
    for keys, lengths, hashes, _ in _portions(frames):
        yield _pack(keys, lengths, *_windows(hashes, lengths, block), parts, block, "<u4")


def _extended(frames: Iterator[pd.DataFrame], block: int, window: int, parts: int) -> Iterator[pd.DataFrame]:
    """The windows of full length that hold a hit."""
    for keys, lengths, hashes, hits in _portions(frames):
        places, combined = _windows(hashes, lengths, window)
        reach = np.zeros(len(hashes) + 1, dtype=np.int64)
        for start, found in zip(np.cumsum(lengths) - lengths, hits):
            at = start + np.frombuffer(found, dtype="<i4")
            reach[at + 1] = 1
        reach = np.cumsum(reach)
        near = reach[places + window - block + 1] > reach[places]
        yield _pack(keys, lengths, places[near], combined[near], parts, 1, "<u8")


def _repeated(records: pd.DataFrame, every: int, parts: int) -> pd.DataFrame:
    """Places in each text whose window equals a block (every ``every``-th word) found elsewhere.

    They are packed by ``home``, the part in which all places of a text meet.
    """
    kind = "<u4" if every > 1 else "<u8"
    keys, texts, offsets, hashes, known = [], [], [], [], []
    for record in records.itertuples(index=False):
        starts, places = _unplaned(record.starts), _unplaned(record.places)
        text = np.searchsorted(starts, places, side="right") - 1
        texts.append(text + sum(map(len, keys)))
        keys.append(np.frombuffer(record.rows, dtype=np.int64))
        offsets.append((places - starts[text]).astype("<i4"))
        known.append(np.full(len(places), not record.hashes))
        hashes.append(np.frombuffer(record.hashes, dtype=kind) if record.hashes else np.zeros(len(places), dtype=kind))
    key, text, offset, value, sure = map(np.concatenate, (keys, texts, offsets, hashes, known))
    block = (offset % every == 0) & ~sure
    index, counts = np.unique(value[block], return_counts=True)
    if len(index):
        at = np.minimum(np.searchsorted(index, value), len(index) - 1)
        sure |= (index[at] == value) & (counts[at] > block)
    row, offset = key[text[sure]], offset[sure]
    home = row % parts
    order = np.argsort(home, kind="stable")
    homes, firsts = np.unique(home[order], return_index=True)
    packed = [(part.tobytes(), place.tobytes()) for part, place in zip(np.split(row[order], firsts[1:]), np.split(offset[order], firsts[1:]))]
    return pd.DataFrame([(home, *pair) for home, pair in zip(homes, packed)], columns=["home", "rows", "places"])


def _by_text(packed: pd.DataFrame) -> pd.DataFrame:
    """All places of each text, in order."""
    row = np.frombuffer(b"".join(packed["rows"]), dtype=np.int64)
    place = np.frombuffer(b"".join(packed["places"]), dtype="<i4")
    order = np.lexsort((place, row))
    rows, firsts = np.unique(row[order], return_index=True)
    return pd.DataFrame({"row": rows, "places": [np.unique(part).tobytes() for part in np.split(place[order], firsts[1:])]})


def _kept(frames: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        n_words, n_removed, kept = [], [], []
        for text, places in zip(frame["text"], frame["places"]):
            found = text.split()
            if places is not None:
                change = np.zeros(len(found) + 1, dtype=np.int64)
                starts = np.frombuffer(places, dtype="<i4")
                change[starts] += 1
                change[starts + window] -= 1
                stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                rest = [found[place] for place in stay]
            else:
                rest = found
            n_words.append(len(found))
            n_removed.append(len(found) - len(rest))
            kept.append(b" ".join(rest))
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": n_words, "n_removed": n_removed, "kept": kept})


def remove_repeats(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", window: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text without its repeated passages.

    A word goes if it is in a run of ``window`` words that also starts anywhere else. The words
    that stay are joined by single spaces.
    """
    block = (window + 1) // 2
    keyed = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), row_key(F.col(doc_id), F.col(text)).alias("row"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(12, size // _PART_BYTES)

    def places(packed: DataFrame, every: int) -> DataFrame:
        # As many tasks as parts: however large the table is, a task reads no more than its part.
        tasks = min(parts, _MOST_TASKS)
        repeated = packed.repartitionById(tasks, "part").groupBy("part").applyInPandas(partial(_repeated, every=every, parts=parts), "home int, rows binary, places binary")
        return repeated.repartitionById(tasks, "home").groupBy("home").applyInPandas(_by_text, "row long, places binary")

    hits = places(keyed.select("row", "text").mapInPandas(partial(_probes, block=block, parts=parts), _PACKED), block)
    extended = keyed.join(hits, "row").mapInPandas(partial(_extended, block=block, window=window, parts=parts), _PACKED)
    return (
        keyed.join(places(extended, 1), "row", "left")
        .mapInPandas(partial(_kept, window=window), "doc_id long, n_words long, n_removed long, kept binary")
        .withColumn("kept", F.col("kept").cast("string"))
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words left after removing passages of 35 words or more that occur elsewhere."""
    kept = remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
