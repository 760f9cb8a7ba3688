"""License texts that don't name their license, and URLs kept out of the classifier's training."""

from __future__ import annotations

import pytest

from stylepulse.llm import license_scan, url_filter

MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""


@pytest.mark.parametrize(("text", "label"), [
    (MIT, "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above", "isc"),
    ("2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.", "zlib"),
    (f"{REDISTRIBUTION}: {BINARY}\n{DISCLAIMER}", "bsd-2-clause"),
    (f"{REDISTRIBUTION}: {BINARY}\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
     f"from this software without specific prior written permission.\n{DISCLAIMER}", "bsd-3-clause"),
    ("you may not use this file except in compliance with the License.", "apache-2.0"),
    ("Copyright © 2015 Someone", "copyright-notice"), ("Copyright ©2015 Someone", "copyright-notice"),
])
def test_texts_tell_their_license(spark, text, label):
    row = license_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert set(row.labels.split(",")) - {"redistribution-notice", "warranty-disclaimer"} == {label}


def test_urls_kept_out_of_training_are_judged_right():
    labels = url_filter.built_in_labels()
    right = 0
    for fold in range(5):
        kept_out = {url: label for n, (url, label) in enumerate(labels.items()) if n % 5 == fold}
        weights, intercept = url_filter.fit({url: label for url, label in labels.items() if url not in kept_out})
        scores = url_filter._shares([url_filter._signs(*url.split("/", 1)) for url in kept_out]).scores(weights) + intercept
        right += sum((score > 0) == label for score, label in zip(scores, kept_out.values()))
    assert len(labels) > 400 and right / len(labels) > 0.95


def test_the_classifier_learns_from_a_table_of_its_user(spark):
    # Made-up labels that turn the usual judgement round.
    labelled = spark.createDataFrame(
        [(f"https://{word}{n}.test/{word}", word == "museum") for word in ("museum", "casino") for n in range(9)] + [(None, True), ("x", None)], "url string, unwanted boolean"
    )
    pages = spark.createDataFrame([(1, "http://my-museum.test/a"), (2, "http://my-casino.test/a"), (2, "http://my-casino.test/a"), (3, None), (4, "http://a.test/" + "casino/" * 50_000)], "page_id long, url string")
    verdicts = lambda rows: sorted({(row.page_id, row.verdict) for row in rows.collect() if row.page_id != 3})
    assert verdicts(url_filter.judge(pages, [], labelled)) == [(1, "block"), (2, "allow"), (4, "allow")]
    assert verdicts(url_filter.judge(pages, [])) == [(1, "allow"), (2, "block"), (4, "block")]
    assert url_filter.judge(pages.limit(0), []).count() == 0
