"""Every operator on documents with odd rows, and counts and rules against plain versions. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stylepulse.llm import (
    decontamination, exact_repeats, language_id, license_scan, periodic_runs, quality_rules, sharding, simhash, source_mix, surrogates, url_filter,
)
from tests.llm.rows import SCHEMA, documents, prose

#: Names that operators use for columns of their own.
TAKEN = "row row_key key hash hashes words size rank bin part chance copies places start pairs data lines label found score component fingerprint kept shard slot range names usual"
#: A passage at the end of a very long text.
LAST = f"{prose(1, 40)} under the MIT License, call 017-555-7713"
ROWS = [(1, None), (2, ""), (3, " \n"), (4, prose(2, 60), "en", "a"), (4, prose(2, 60), "en", "a"), (4, "another text", "de", "b"), (None, prose(3, 9)), (5, f"{prose(4, 150_000)} {LAST}"), (6, prose(1, 40))]


def _mixed(docs):
    sized = source_mix.sized_documents(docs)
    return source_mix.mix(sized, source_mix.source_targets(sized))


OPERATORS = {
    "language_id": lambda docs: language_id.predict(docs, language_id.train(docs)),
    "source_mix": _mixed,
    "sharding": lambda docs: sharding.shard(docs, 4),
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, "a key"),
    "exact_repeats": exact_repeats.remove_repeats,
    "license_scan": license_scan.scan,
    "simhash": simhash.near_duplicates,
    "quality_rules": quality_rules.judge,
    "periodic_runs": periodic_runs.collapse,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_all_returned(spark, name):
    docs = documents(spark, ROWS, TAKEN)
    rows = OPERATORS[name](docs).collect()
    found = {row.doc_id: row for row in rows}
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    assert OPERATORS[name](docs.limit(0)).count() == 0
    # The end of the long text counts like any other part.
    long = found[5]
    n_words = len(ROWS[7][1].split())
    if name == "surrogates":
        assert "017-555-7713" not in long.text and len(long.text) == len(ROWS[7][1])
    if name == "exact_repeats":
        assert (long.n_words, long.n_removed, found[6].n_removed) == (n_words, 40, 40)
    if name == "license_scan":
        assert (long.n_words, long.n_base) == (len(re.findall("[a-z0-9]+", ROWS[7][1].lower())), 1) and long.first_word > 150_000
    if name == "quality_rules":
        assert long.n_words == n_words
    if name == "source_mix":
        assert long["size"] == n_words


def test_benchmark_items_at_the_end_of_a_long_text_are_found(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 40)), (2, "017 555"), (3, None), (4, "")], "item_id long, text string")
    docs = documents(spark, ROWS, TAKEN)
    assert sorted((row.doc_id, row.item_id) for row in decontamination.overlaps(docs, benchmark).collect()) == [(5, 1), (5, 2), (6, 1)]
    assert decontamination.overlaps(docs, benchmark.limit(0)).count() == 0


def _texts(pieces: list[str], n_texts: int) -> list[tuple[int, str]]:
    chosen = random.Random(9)
    return [(n, "".join(chosen.choices(pieces, k=chosen.randint(0, 60)))) for n in range(n_texts)]


def test_quality_counts_match_brute_force(spark):
    rows = _texts(["a ", "b ", "a b\n", "# ", "x$% ", "é😀 ", "\n", "\t", " ", "a b a b a "], 200)
    found = {row.doc_id: tuple(row)[1:7] for row in quality_rules.judge(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = len({start + place for start, window in enumerate(windows) if seen[window] > 1 for place in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert found[doc_id] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed), text


def test_license_phrases_match_brute_force(spark):
    rows = _texts(["mit ", "MIT-", "license ", "License. ", "apache ", "general ", "public ", "é", "general public license "], 200)
    found = {row.doc_id: tuple(row)[1:6] for row in license_scan.scan(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = {
            (start, label) for phrase, label in license_scan.PHRASES.items() for start in range(len(words)) if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        starts = [start for start, _ in places]
        assert found[doc_id] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))), text


def test_url_rules_match_brute_force(spark):
    hosts = ["com", "net", "a.net", "example.com", "www.example.com", "a.www.example.com", "xexample.com", "www.xexample.com", "example.com.org", ""]
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "") for host in hosts for path in ("", "/", "/en", "/en/", "/en/1?a=/es/", "/es/", "/fr/x", "?/en/", "#/en/")]
    pages = spark.createDataFrame(list(enumerate([*urls, None, "http://net/es/" + "x" * 300_000])), "page_id long, url string").selectExpr("*", "'own' path", "'own' rule", "'own' verdict")
    found = url_filter.judge(pages, url_filter.RULES).collect()
    assert len(found) == len(urls) + 2 and url_filter.judge(pages.limit(0), url_filter.RULES).count() == 0
    for row in found:
        fitting = [
            (len(host + start), host + start, verdict) for verdict, host, start in url_filter.RULES
            if (row.host == host or row.host.endswith(f".{host}")) and row.path.startswith(start)
        ]
        assert row.rule == (max(fitting)[1] if fitting else None) and (not fitting or row.verdict == max(fitting)[2]), row


def test_targets_match_brute_force(spark):
    chosen = random.Random(5)
    for _ in range(3):
        sizes = {source: chosen.choice([0, 5, 40, 300, 2000]) for source in [*"abcdefg", None]}
        rows = [(source, size, 0.5) for source, size in sizes.items()]
        found = source_mix.source_targets(spark.createDataFrame(rows, "source string, size long, preference double")).collect()
        weights = {source: (5, 2, 1)[place % 3] for place, source in enumerate([*"abcdefg", None])}
        # Sources above their limit are set to it, one after the other, until none is left.
        full: dict[str | None, float] = {}
        while True:
            left, of = sum(sizes.values()) - sum(full.values()), sum(weight for source, weight in weights.items() if source not in full)
            above = [source for source, weight in weights.items() if source not in full and left * weight / of > 3 * sizes[source]]
            if not above:
                break
            full |= {source: 3.0 * sizes[source] for source in above}
        for row in found:
            assert row.target == pytest.approx(full.get(row.source, left * weights[row.source] / of), abs=1e-6), (row, sizes)
