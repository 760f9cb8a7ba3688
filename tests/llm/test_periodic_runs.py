"""Periodic runs against brute force."""

from __future__ import annotations

import random

from hypothesis import given, settings, strategies as st

from stylepulse.llm import periodic_runs
from tests.llm.rows import SCHEMA, documents, prose


def _brute(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every longest stretch with a period, with its smallest one."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _without_repeats(words: list, runs: list) -> str:
    gone = {place for start, length, period in runs for place in range(start + period, start + length)}
    return " ".join(word for place, word in enumerate(words) if place not in gone)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", min_size=1, max_size=1), max_size=70), st.integers(2, 14))
def test_runs_of_any_words_match_brute_force(words, shortest):
    expected = _brute(words, shortest)
    again = [word.encode() for word in words]
    assert periodic_runs.runs_of_texts([again, [], again], shortest) == [expected, [], expected]


def test_documents_match_brute_force(spark):
    chosen = random.Random(5)
    texts = [None, "", " \n ", "la " * 60, "one two " * 4, "one two " * 6, prose(1, 30), f"{prose(2, 9)}\t{(prose(3, 7) + ' ') * 3}{prose(2, 9)}"]
    texts += ["a b a b a b a b a b a b c a b a b a b a b a b a b c", f"{prose(4, 400)} {prose(4, 400)} x {prose(4, 400)} {prose(4, 400)}"]
    texts += [" ".join(chosen.choices("ab", k=chosen.randint(10, 200))) for _ in range(60)]
    rows = [(n, text) for n, text in enumerate(texts)] + [(3, texts[3]), (None, texts[4])]
    found = periodic_runs.collapse(documents(spark, rows, "runs period")).collect()
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, rows):
        words = (text or "").split()
        runs = _brute(words, periodic_runs.SHORTEST)
        assert (row.doc_id, row.n_words, [tuple(run) for run in row.runs]) == (doc_id, len(words), runs)
        assert row.text == _without_repeats(words, runs)
    assert periodic_runs.collapse(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_text_is_handled_whole(spark):
    text = " ".join([prose(8, 50)] * 4000 + ["end"] + ["la"] * 100000)
    (row,) = periodic_runs.run_digests(documents(spark, [(1, text)])).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 200000, 50, 4000000)


def test_the_first_of_the_longest_runs_is_reported(spark):
    rows = [(1, "a b " * 6 + "x " + "c d e " * 4 + "y " + "f " * 12), (2, "no run")]
    first, second = periodic_runs.run_digests(documents(spark, rows)).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 3, 0, 12, 2, 6000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
