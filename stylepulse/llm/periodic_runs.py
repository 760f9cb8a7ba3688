"""Periodic stretches of texts, such as a phrase said over and over, found and collapsed to one period.

A run is a longest stretch of words with a period of at most half its length. Every run ends in
exactly one square of its period (a phrase said twice) that can't be moved a word to the right.
These squares are found in an enhanced suffix array: where the two sides of an interval of
suffixes that share ``depth`` words part, the suffixes of the smaller side are looked up ``depth``
words further on and back; if that place lies on the other side, a square starts there. Moved to
the left as far as they stay squares, they give the runs. Intervals are read from the array of
shared lengths; no tree is built.

Texts are independent, so Spark deals them out and each is handled whole. A text needs
memory in proportion to its words, times the logarithm of their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Runs are at least this many words long, and twice their period.
SHORTEST = 12
#: Texts are searched together up to about this many words.
_TOGETHER = 1 << 17


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _refined(order: np.ndarray, rank: np.ndarray, second: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of equal rank at ``places`` of ``order``, sorted by their second rank, and the places where ties are left."""
    members = order[places]
    members = members[np.lexsort((second[members], rank[members]))]
    order[places] = members
    new = np.ones(len(members), dtype=bool)
    new[1:] = (rank[members[1:]] != rank[members[:-1]]) | (second[members[1:]] != second[members[:-1]])
    finer = rank.copy()
    finer[members] = places[np.maximum.accumulate(np.where(new, np.arange(len(members)), 0))]
    tied = ~new
    tied[:-1] |= ~new[1:]
    return order, finer, places[tied]


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted suffixes, their places, and how many symbols each shares with the one before it."""
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ties = symbols[order]
    new = np.ones(count, dtype=bool)
    new[1:] = ties[1:] != ties[:-1]
    rank = np.empty(count, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    tied = ~new
    tied[:-1] |= ~new[1:]
    places, width, ranks = np.flatnonzero(tied), 1, [rank]
    while len(places):
        second = np.full(count, -1, dtype=np.int64)
        second[: max(count - width, 0)] = rank[width:]
        order, rank, places = _refined(order, rank, second, places)
        ranks.append(rank)
        width *= 2
    shared = np.zeros(count, dtype=np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks) - 1)):
        inside = np.flatnonzero((left < count) & (right < count))
        same = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        for side in (left, right):
            side[same] += 1 << level
        shared[same + 1] += 1 << level
    return order, rank, shared


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between sorted suffixes, where the interval that it parts starts, and where it ends."""
    starts, ends, open_borders = [0] * len(shared), [len(shared)] * len(shared), [0]
    depths = shared.tolist()
    for place in range(1, len(depths)):
        while depths[open_borders[-1]] > depths[place]:
            ends[open_borders.pop()] = place
        starts[place] = open_borders[-1]
        open_borders.append(place)
    return np.array(starts), np.array(ends)


def last_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the squares that can't be moved to the right."""
    order, place, shared = suffix_array(symbols)
    starts, ends = _sides(shared)
    borders = np.flatnonzero(shared)
    starts, ends, depth = starts[borders], ends[borders], shared[borders]
    left_smaller = borders - starts <= ends - borders
    first, size = np.where(left_smaller, starts, borders), np.where(left_smaller, borders - starts, ends - borders)
    other, beyond = np.where(left_smaller, borders, starts), np.where(left_smaller, ends, borders)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    taken = np.cumsum(size)
    cuts = np.searchsorted(taken, np.arange(1, taken[-1] // _TOGETHER + 1) * _TOGETHER) if len(taken) else []
    for part in np.split(np.arange(len(borders)), cuts):
        sizes = size[part]
        border = np.repeat(part, sizes)
        suffix = order[np.arange(len(border)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[border]]
        for step in (depth[border], -depth[border]):
            partner = suffix + step
            inside = np.flatnonzero((partner >= 0) & (partner < len(symbols)))
            at = place[partner[inside]]
            square = inside[(at >= other[border[inside]]) & (at < beyond[border[inside]])]
            found.append((np.minimum(suffix[square], partner[square]), depth[border[square]]))
    return tuple(np.concatenate(values) for values in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _moved_left(symbols: np.ndarray, start: int, period: int) -> int:
    """The first start to which a square can be moved a word at a time."""
    reach = 16
    while start:
        low = max(0, start - reach)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, reach = low, 4 * reach
    return 0


def find_runs(symbols: np.ndarray, shortest: int = SHORTEST) -> list[Run]:
    """All runs, by start and period."""
    starts, periods = last_squares(symbols)
    # A run that is longer than two short periods needs words before its last square.
    for back in range(1, shortest):
        short = np.flatnonzero(2 * periods + back <= shortest)
        begin = starts[short] - back
        gone = short[(begin < 0) | (symbols[begin] != symbols[begin + periods[short]])]
        starts, periods = np.delete(starts, gone), np.delete(periods, gone)
    by_end: dict[int, list[Run]] = {}
    for period, start in sorted(zip(periods.tolist(), starts.tolist())):
        runs = by_end.setdefault(start + 2 * period, [])
        # Squares of a multiple of the period belong to the same run.
        if not any(period % run.period == 0 and run.start <= start for run in runs):
            first = _moved_left(symbols, start, period)
            runs.append(Run(first, start + 2 * period - first, period))
    return sorted((run for runs in by_end.values() for run in runs), key=lambda run: (run.start, run.period))


def _may_repeat(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """Places whose next few words stand elsewhere too: every run has some, at a distance of its period."""
    hashes = np.zeros(max(len(symbols) - shortest // 2 + 1, 0), dtype=np.uint64)
    for offset in range(shortest // 2):
        hashes = (hashes ^ symbols[offset : offset + len(hashes)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    return order[same]


def runs_of_texts(texts: list[list[bytes]], shortest: int = SHORTEST) -> list[list[Run]]:
    """The runs of each text, given as its words."""
    found: list[list[Run]] = [[] for _ in texts]
    lengths = np.array([len(words) + 1 for words in texts])
    # Each text ends in an empty word and has numbers of its own, so that texts share nothing.
    numbers = pd.factorize(np.array([word for words in texts for word in (*words, b"")], dtype=object))[0]
    owner = np.repeat(np.arange(len(texts)), lengths)
    symbols = owner * (numbers.max(initial=0) + 1) + numbers
    likely = np.unique(owner[_may_repeat(symbols, shortest)])
    places = np.cumsum(lengths[likely]) - lengths[likely]
    for run in find_runs(symbols[np.isin(owner, likely)], shortest) if len(likely) else []:
        text = int(np.searchsorted(places, run.start, side="right")) - 1
        found[likely[text]].append(run._replace(start=run.start - int(places[text])))
    return found


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[n] for n in np.flatnonzero(keep)] if runs else words


def _portions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose texts hold about ``_TOGETHER`` words, or one longer text."""
    for frame in frames:
        size = np.array(list(map(len, frame["text"])), dtype=np.int64)
        for _, rows in frame.groupby(np.cumsum(size) // (6 * _TOGETHER)):
            yield rows


def collapse(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` without repeated periods for each row of ``docs``.

    ``runs`` holds start, length and period in words, by start and period. ``text`` is the words
    left, joined by one space. Null and empty texts have no runs and an empty text; very long ones
    are handled whole; repeated rows stay, other columns don't matter, and a table without rows
    gives none.
    """

    def of_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _portions(frames):
            texts = [value.split() for value in rows["text"]]
            runs = runs_of_texts(texts, shortest)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "n_words": list(map(len, texts)),
                "runs": [[run._asdict() for run in found] for found in runs],
                "text": [b" ".join(collapsed(words, found)).decode() for words, found in zip(texts, runs)],
            })

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return rows.mapInPandas(of_frames, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and checksums of all runs and of the collapsed text.

    The longest run is the first one among equals; ``exponent_milli`` says how often it holds its
    period, in thousandths. Without a run these columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    found = collapse(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
    return found.select(
        "doc_id", "n_runs", "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
