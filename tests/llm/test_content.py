"""Personal data, licenses, URLs and quality rules. Names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stylepulse.llm import license_scan, quality_rules, surrogates, url_filter
from tests.llm.rows import SCHEMA, documents, prose


def test_surrogates_keep_type_format_and_identity(spark):
    texts = {
        1: "Mrs. Ada Byron met Mr. Byron. Call (017) 555-7713 or 017-555-7713.",
        2: "ADA@X.com, ada@x.com from 10.20.30.40",
        3: "4111 1111 1111 1111 and 4111111111111111", 4: None, 5: "", 6: "nothing here, 3.5 of 12", 7: "Госпожа Иванова",
    }
    docs = documents(spark, [*texts.items(), (6, texts[6]), (7, texts[7])], "n_replaced surface written data")
    found = surrogates.replace_personal_data(docs, "a key").collect()
    new = {row.doc_id: row.text for row in found}
    assert len(found) == 9 and new[4] is None and new[5] == "" and new[6] == texts[6]
    ada, byron, again = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+)\. Call .*", new[1]).groups()
    assert ada in surrogates.NAMES["female latin"].split() and byron == again != "Byron"
    first, second = re.search(r"Call (\(\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})\.$", new[1]).groups()
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second) != "0175557713"
    upper, lower = re.fullmatch(r"([A-Z]{3}@[A-Z]\.com), (\w{3}@\w\.com) from (?:\d+\.){3}\d+", new[2]).groups()
    assert upper.lower() == lower != "ada@x.com" and "10.20.30.40" not in new[2]
    spaced, plain = re.fullmatch(r"(\d{4} \d{4} \d{4} \d{4}) and (\d{16})", new[3]).groups()
    digits = [int(digit) for digit in reversed(plain)]
    assert spaced.replace(" ", "") == plain and (sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"Госпожа \p{1}[а-я]+".replace(r"\p{1}", "[А-Я]"), new[7]) and new[7] != texts[7]


def test_names_are_replaced_throughout_a_document(spark):
    # Made-up people.
    texts = [
        "Mrs Ada Byron came. Later Byron said no. Ada left, and BYRON's hat stayed.", "Mr John Paul Smith", "Dr Smith", "Mr. J. Smith",
        "Prof. Dr. Ada von Byron-Jones met Dr O'Neil", "Byron isn't named here, nor is Ada.", "Mr McGregor and Ms Ada Smith. Smith?",
    ]
    found = surrogates.replace_personal_data(documents(spark, list(enumerate(texts)), "names"), "a key")
    new = {row.doc_id: row.text for row in found.collect()}
    ada, byron = re.match(r"Mrs (\w+) (\w+) came", new[0]).groups()
    assert new[0] == f"Mrs {ada} {byron} came. Later {byron} said no. {ada} left, and {byron.upper()}'s hat stayed."
    smith = new[2].removeprefix("Dr ")
    assert re.fullmatch(rf"Mr \w+ \w+ {smith}", new[1]) and new[3] == f"Mr. {smith}" and new[5] == texts[5]
    assert re.fullmatch(rf"Prof\. Dr\. {ada} \w+ met Dr \w+", new[4]) and new[6].endswith(f"Ms {ada} {smith}. {smith}?")
    left = " ".join(text for doc_id, text in new.items() if doc_id != 5)
    assert not re.search(r"Ada|Byron|John|Paul|Smith|Jones|Neil|Gregor", left, re.IGNORECASE)
    assert "a key" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("text", ["2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:FE23:4567", "2001:db8::", "ab12" * 60, "AB12" * 60])
def test_long_keys_and_newer_addresses_are_replaced(spark, text):
    row = surrogates.replace_personal_data(documents(spark, [(1, f"at {text}, 12:30:45 std::vector a::b")]), "a key").first()
    assert row.n_replaced == 1 and text not in row.text and row.text.endswith(", 12:30:45 std::vector a::b")
    assert re.sub("[0-9]", "0", re.sub("[a-f]", "a", re.sub("[A-F]", "A", row.text[3:][: len(text)]))) == re.sub("[0-9]", "0", re.sub("[a-f]", "a", re.sub("[A-F]", "A", text)))


@pytest.mark.parametrize("token", ["9233A8EC" * 5, "C0FFEE12" * 5, "ABCDEFAB" * 4])
def test_upper_case_access_keys_are_replaced(spark, token):
    row = surrogates.replace_personal_data(documents(spark, [(1, f'TOKEN = "{token}"')]), "a key").first()
    assert row.n_replaced == 1 and token not in row.text and re.fullmatch(rf'TOKEN = "[0-9A-F]{{{len(token)}}}"', row.text)


def test_more_names_than_the_pool_holds_stay_distinct(spark):
    found = surrogates.dictionary(spark.createDataFrame([("family latin", f"name{n}") for n in range(200)], "type string, identity string"), "key")
    assert found.count() == found.select("surrogate").distinct().count() == 200
    assert surrogates.replace_personal_data(spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_licenses(spark):
    rows = [
        (1, "Released under the MIT License."), (2, "the gnu LESSER general public license version 3, see MIT  license"), (3, None), (4, ""),
        (5, "submit licenses, mit-license"), (6, "All rights reserved"), (6, "All rights reserved"),
    ]
    found = {row.doc_id: tuple(row)[1:] for row in license_scan.scan(documents(spark, rows, "labels score")).collect()}
    assert found[1] == (5, 1, 3, 3, "mit", "mit", 1.0)
    assert found[2][:5] == (11, 2, 3, 9, "gpl,mit") and found[2][5] == "gpl,lgpl-3.0,mit"
    assert found[3] == found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][:5] == (4, 1, 2, 2, "mit")
    assert found[6] == (3, 0, None, None, "", "all-rights-reserved", 0.4)
    assert license_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0


def test_license_detections_within_others_are_left_out():
    found = license_scan.detections(b"see the mit license and under the terms of the gnu lesser general public license version 3")
    assert [(rule.label, rule.priority) for _, _, rule in found] == [("mit", 3), ("lgpl-3.0", 4)]
    assert len(license_scan.detections(b" ".join([b"licensed under the mit license"] * 20_000))) == 20_000


def _example(expression: str, optional: bool) -> bytes:
    """A text that the expression of a license rule matches, with or without its optional parts."""
    expression = expression.replace("( [a-z0-9]+){1,8}?", " word")
    text = re.sub(r"\[(?:.-.)*(.)[^]]*\](?:\{(\d)\})?", lambda found: ("5" if "-" in found[0] else found[1]) * int(found[2] or 1), expression)
    while "(" in text:
        text = re.sub(r"\(([^()|]*)[^()]*\)(\??)", lambda found: found[1] if optional or not found[2] else "", text)
    return re.sub(r"(.)\?", r"\1" if optional else "", text).encode()


def test_license_rules_are_tried_on_their_own_examples():
    for rule in license_scan.rules():
        expression = rule.pattern.pattern.decode().removeprefix("(?<![^ ])(?:").removesuffix(")(?![^ ])")
        for example in (_example(expression.strip("^$"), True), _example(expression.strip("^$"), False)):
            assert rule.pattern.search(example) and all(word in example for word in rule.keywords), (expression, example)
    assert [rule.label for _, _, rule in license_scan.detections(b"copyright c 2015")] == ["copyright-notice"]
    assert [rule.label for _, _, rule in license_scan.detections(b"epl 2 0")] == ["epl"]


@pytest.mark.parametrize("identifier, label", [
    ("Apache-2.0", "apache-2.0"), ("Apache-1.1", "apache-1.1"), ("MIT", "mit"), ("MIT-0", "mit-0"), ("GPL-2.0", "gpl-2.0"), ("GPL-2.0-only", "gpl-2.0"),
    ("GPL-3.0-or-later", "gpl-3.0"), ("GPL version 2", "gpl-2.0"), ("GPLv3", "gpl-3.0"), ("LGPL-2.0", "lgpl-2.0"), ("LGPL-2.1", "lgpl-2.1"), ("LGPL-3.0", "lgpl-3.0"),
    ("AGPL-3.0", "agpl-3.0"), ("BSD-2-Clause", "bsd-2-clause"), ("BSD-3-Clause", "bsd-3-clause"), ("MPL-2.0", "mpl-2.0"), ("MPL-1.1", "mpl-1.1"),
    ("EPL-1.0", "epl"), ("EPL-2.0", "epl"), ("CDDL-1.0", "cddl"), ("ISC", "isc"), ("Zlib", "zlib"), ("Unlicense", "unlicense"), ("Artistic-2.0", "artistic"),
    ("BSL-1.0", "boost"), ("CC0-1.0", "cc0"), ("CC-BY-4.0", "cc-by"), ("CC-BY-SA-4.0", "cc-by-sa"), ("CC-BY-ND-4.0", "cc-by-nd"), ("CC-BY-NC-4.0", "cc-by-nc"),
    ("CC-BY-NC-SA-4.0", "cc-by-nc-sa"), ("CC-BY-NC-ND-4.0", "cc-by-nc-nd"), ("OFL-1.1", "ofl"), ("GFDL-1.3", "gfdl"), ("WTFPL", "wtfpl"),
])
def test_license_identifiers(identifier, label):
    words = " ".join(re.findall("[a-z0-9]+", identifier.lower()))
    for text in (words, f"spdx license identifier {words}", f"some words license {words} and more"):
        assert {rule.label for _, _, rule in license_scan.detections(text.encode())} == {label}, text


def test_short_license_names_need_a_license_beside_them():
    labels = lambda text: {rule.label for _, _, rule in license_scan.detections(text)}
    assert labels(b"er kommt mit zlib compression") == set()
    assert labels(b"spdx license identifier apache 2 0 or mit") == {"apache-2.0", "mit"}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://WWW.Example.com/en/1?q=/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://m.example.com/en/1#top", "m.example.com", "/en/1", "example.com/en/", "block"),
    ("https://anexample.com/en/1", "anexample.com", "/en/1", "com/", "allow"),
    ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
    ("http://library.net/de/2", "library.net", "/de/2", None, "allow"),
    ("http://best-casino-bets.org/play", "best-casino-bets.org", "/play", None, "block"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "own")], "page_id long, url string, host string")
    row = url_filter.judge(pages, url_filter.RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_quality_counts_and_verdicts(spark):
    usual = [(n, "The " + " the ".join(prose(20 * n + part, 2) for part in range(100)), "en") for n in range(20)]
    noise = (50, " ".join(f"{word}#$%&" for word in prose(7, 300).split()), "en")
    rows = [*usual, noise, (51, None, "en"), (52, "", None), (53, "a b c d e a b c d e\n#x\n\n#x", "de"), (54, prose(3, 12), None), (54, prose(3, 12), None)]
    found = {row.doc_id: row for row in quality_rules.judge(documents(spark, rows, "words pairs common")).collect()}
    assert all(found[n].kept for n in range(20)) and not found[50].kept and not found[50].base_failed
    assert tuple(found[53])[1:8] == (12, 14, 2, 1, 10, True, False)
    assert tuple(found[51])[1:8] == (0, 0, 0, 0, 0, True, False) and found[54].kept
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_texts_without_common_words_are_not_kept(spark):
    usual = [(n, " ".join(f"the {word} of" for word in prose(n, 40).split()), "en") for n in range(20)]
    found = {row.doc_id: row.kept for row in quality_rules.judge(documents(spark, [*usual, (50, prose(50, 100), "en"), (51, prose(51, 100), None)])).collect()}
    assert all(found[n] for n in range(20)) and not found[50] and found[51]


def test_divergence_of_distributions(spark):
    row = spark.range(1).select(*(
        quality_rules.divergence(F.array(*map(F.lit, left)), F.array(*map(F.lit, right))) for left, right in [([1.0, 0.0], [0.0, 1.0]), ([0.3, 0.7], [0.3, 0.7])]
    )).first()
    assert row[0] == 1 and row[1] < 1e-6
