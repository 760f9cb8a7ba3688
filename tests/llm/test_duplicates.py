"""Near-duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from stylepulse.llm import components, decontamination, exact_repeats, simhash
from tests.llm.rows import SCHEMA, documents, prose


def _fingerprint(text: str | None) -> int:
    found = (text or "").lower().split()
    grams = [" ".join(found[start : start + 3]) for start in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_CROWD", 5)
    base = prose(1, 300).split()
    rows = [(n, " ".join(base[:n] + ["changed"] + base[n + 1 :])) for n in range(60)]
    rows += [(100 + n, prose(n, 40)) for n in range(60)] + [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one TWO"), (204, "one TWO")]
    prints = {(doc_id, text): _fingerprint(text) for doc_id, text in rows}
    label = {row: row[0] for row in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] < label[b]:
                    label[b], changed = label[a], True
    found = simhash.near_duplicates(documents(spark, rows, "fingerprint component_id")).collect()
    assert len(found) == len(rows)
    expected = {row[0]: (prints[row], label[row]) for row in prints}
    assert all((row.fingerprint % (1 << 64), row.component_id) == expected[row.doc_id] for row in found)
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(n, n + 1) for n in range(1, 200)] + [(1000, 1000 + n) for n in range(1, 100)] + [(5000, 5000)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert sorted((row.component, row.n) for row in found) == [(1, 199), (1000, 99)]


def test_repeated_passages_match_brute_force(spark):
    passage = prose(5, 12)
    rows = [(n, f"{prose(10 + n, n % 9)} {passage} {prose(40 + n, 20)}") for n in range(12)]
    rows += [(20, prose(70, 30)), (21, f"{prose(71, 3)}\n{prose(70, 30)}"), (22, "la " * 50), (23, None), (24, ""), (25, prose(72, 6)), (25, prose(72, 6)), (None, prose(73, 9))]
    window = 7
    places = Counter(" ".join(found[start : start + window]) for _, text in rows for found in [(text or "").split()] for start in range(len(found) - window + 1))
    expected = []
    for doc_id, text in rows:
        found = (text or "").split()
        gone = {start + place for start in range(len(found) - window + 1) if places[" ".join(found[start : start + window])] > 1 for place in range(window)}
        expected.append((doc_id, len(found), len(gone), " ".join(word for place, word in enumerate(found) if place not in gone)))
    got = [tuple(row) for row in exact_repeats.remove_repeats(documents(spark, rows, "row places"), window=window).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert exact_repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_items_are_found_despite_replaced_words(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 12)), (3, None), (4, "too short"), (5, prose(1, 30))]
    changed = prose(1, 30).split()
    changed[7], changed[19] = "other", "words"
    rows = [
        (1, f"{prose(8, 50)} {prose(1, 30).upper()}. {prose(9, 50)}"), (2, " ".join(changed)), (3, prose(10, 200)),
        (4, prose(2, 12)), (5, None), (6, ""), (7, " ".join(prose(1, 30).split()[:11])), (4, prose(2, 12)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda docs: sorted((row.doc_id, row.item_id, row.matched) for row in decontamination.overlaps(docs, benchmark).collect())
    found = find(documents(spark, rows, "item_id row"))
    assert found == [(1, 1, 30), (2, 1, 28), (4, 2, 12)]
    assert find(spark.createDataFrame([], SCHEMA)) == []


def test_benchmark_items_of_any_length_are_found_whole(spark):
    items = [(n, prose(200 + n, n)) for n in range(1, 41)] + [(50, None), (51, " - "), (52, prose(203, 3).upper() + "!")]
    rows = [(n, f"{prose(300 + n, 25)} {text}, {prose(400 + n, 25)}") for n, text in items[:40]] + [(60, prose(205, 5)), (61, prose(500, 60)), (62, None), (63, "")]
    tokens = lambda text: ["".join(filter(str.isalnum, word)) for word in (text or "").lower().split() if any(map(str.isalnum, word))]
    found = [(doc_id, f" {' '.join(tokens(text))} ") for doc_id, text in rows]
    expected = {(doc_id, item) for doc_id, text in found for item, phrase in items[:40] if f" {' '.join(tokens(phrase))} " in text}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    overlaps = lambda **how: {(row.doc_id, row.item_id) for row in decontamination.overlaps(documents(spark, rows, "phrase words"), benchmark, **how).collect()}
    assert overlaps() == expected >= {(n, n) for n in range(1, 41)}
    assert overlaps(shortest=6) == {pair for pair in expected if pair[1] >= 6}


def test_a_large_benchmark_is_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST", 0)
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert decontamination.overlaps(documents(spark, [(1, prose(1, 30)), (2, prose(3, 30))]), benchmark).count() == 1


def test_interrupted_and_partly_quoted_benchmark_items_are_found(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 37)), (2, prose(2, 70))], "item_id long, text string")
    short, long = prose(1, 37).split(), prose(2, 70).split()
    rows = [
        (1, " ".join([prose(3, 40), *short[:18], "inserted", *short[18:], prose(4, 40)])), (2, " ".join(short[:18] + short[19:])),
        (3, " ".join([prose(5, 40), *long[20:55], prose(6, 40)])), (4, " ".join([prose(7, 40), *long[20:29], prose(8, 40)])),
        (5, " ".join([*short[:9], prose(9, 200), *short[9:18]])),
    ]
    found = decontamination.overlaps(documents(spark, rows), benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.matched) for row in found) == [(1, 1, 37), (2, 1, 36), (3, 2, 35)]


@pytest.mark.parametrize("pattern", ["110", "1110", "11100", "11010", "111010", "1111100"])
def test_benchmark_items_with_regularly_replaced_words_are_found(spark, pattern):
    benchmark = spark.createDataFrame([(1, prose(1, 60))], "item_id long, text string")
    kept = [word if pattern[place % len(pattern)] == "1" else f"other{place}" for place, word in enumerate(prose(1, 60).split())]
    assert decontamination.overlaps(documents(spark, [(1, " ".join(kept))]), benchmark).count() == 1
