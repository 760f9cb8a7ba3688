"""License scan: ordered signature rules behind a keyword filter.

Each rule is a regular expression over a text's words with a label and a priority. A rule is
tried only on texts that hold all the words it can't do without. Where detections overlap, one that
lies within another of the same or a higher priority is suppressed, so "GNU Lesser General
Public License" isn't also reported by the rules for its parts. Plain phrases are looked for
besides; their labels always stay. License texts are known by a passage of their own, also where they
don't name the license.

Null texts count as empty, very long ones are scanned whole, and an empty table gives no rows. Repeated
rows are scanned each by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stylepulse.llm.corpus import read

#: Phrases whose every place counts, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: License label: its names as regular expressions over lower-case words, most specific first.
NAMES = {
    "apache-2.0": ["apache license version 2( 0)?", "apache (license )?2 0", "apache 2", "apache (license )?v ?2( 0)?"],
    "apache-1.1": ["apache software license version 1 1", "apache (license )?1 1"],
    "mit": ["mit license", "expat license", "mit x11 license", "x11 license"],
    "mit-0": ["mit no attribution( license)?", "mit 0"],
    "gpl-2.0": ["gnu general public license( as published by the free software foundation)?( either)? version 2( 0)?", "gpl ?v ?2( 0)?", "gplv2", "gpl (version )?2( 0)?"],
    "gpl-3.0": ["gnu general public license( as published by the free software foundation)?( either)? version 3( 0)?", "gpl ?v ?3( 0)?", "gplv3", "gpl (version )?3( 0)?"],
    "gpl": ["gnu general public license", "gnu gpl"],
    "lgpl-2.0": ["gnu (lesser|library) general public license version 2( 0)?", "lgpl ?v?2( 0)?", "lgpl version 2( 0)?"],
    "lgpl-2.1": ["gnu (lesser|library) general public license version 2 1", "lgpl ?v?2 1", "lgpl version 2 1"],
    "lgpl-3.0": ["gnu lesser general public license version 3( 0)?", "lgpl ?v?3( 0)?", "lgpl version 3( 0)?"],
    "lgpl": ["gnu (lesser|library) general public license", "gnu lgpl"],
    "agpl-3.0": ["gnu affero general public license( version 3( 0)?)?", "agpl ?v?3( 0)?", "agpl version 3( 0)?"],
    "bsd-2-clause": ["bsd 2 clause( license)?", "2 clause bsd( license)?", "(simplified|freebsd) bsd license"],
    "bsd-3-clause": ["bsd 3 clause( license)?", "3 clause bsd( license)?", "(new|revised|modified) bsd license"],
    "bsd": ["bsd license", "bsd style license"],
    "mpl-2.0": ["mozilla public license( version| v)? 2 0", "mpl 2 0"],
    "mpl-1.1": ["mozilla public license( version| v)? 1 1", "mpl 1 1"],
    "epl": ["eclipse public license( version| v)?( [12] 0)?", "epl [12] 0"],
    "cddl": ["common development and distribution license", "cddl( 1 [01])?"],
    "isc": ["isc license"],
    "zlib": ["zlib license", "zlib libpng license"],
    "unlicense": ["unlicense", "unlicense org"],
    "artistic": ["artistic license( 2 0)?", "artistic [12] 0"],
    "boost": ["boost software license( version 1 0)?", "bsl 1 0"],
    "cc0": ["creative commons zero", "cc0( 1 0)?( universal)?"],
    "cc-by": ["creative commons attribution( [1234] [05])?( international)?( license)?", "cc by( [1234] [05])?"],
    "cc-by-sa": ["creative commons attribution share ?alike( [1234] [05])?", "cc by sa( [1234] [05])?"],
    "cc-by-nd": ["creative commons attribution no ?deriv(ative)?s( [1234] [05])?", "cc by nd( [1234] [05])?"],
    "cc-by-nc": ["creative commons attribution non ?commercial( [1234] [05])?", "cc by nc( [1234] [05])?"],
    "cc-by-nc-sa": ["creative commons attribution non ?commercial share ?alike( [1234] [05])?", "cc by nc sa( [1234] [05])?"],
    "cc-by-nc-nd": ["creative commons attribution non ?commercial no ?deriv(ative)?s( [1234] [05])?", "cc by nc nd( [1234] [05])?"],
    "ofl": ["sil open font license( version)?( 1 1)?", "open font license", "ofl( 1 1)?"],
    "gfdl": ["gnu free documentation license( version 1 [123])?", "gfdl"],
    "wtfpl": ["do what the fuck you want to public license", "wtfpl"],
    "proprietary": ["proprietary license", "commercial license", "end user license agreement"],
}
#: Ways of naming a license: expression around the name, score, priority.
FORMS = [
    (r"(is |are |be )?licensed under (the |a |an )?(terms of the )?{name}", 1.0, 5),
    (r"(released|distributed|available|published|provided) under (the |a |an )?(terms of the )?{name}", 1.0, 5),
    (r"spdx license identifier {name}", 1.0, 6),
    (r"under the terms (and conditions )?of the {name}", 0.9, 4),
    (r"(see|read) the {name}", 0.7, 3),
    (r"license {name}", 0.7, 3),
    (r"{name}", 0.5, 1),
]
#: Short names that are also words or names of other things, so they count only where a license is named.
SHORT_NAMES = {"mit": "mit", "isc": "isc", "zlib": "zlib"}
SHORT_FORMS = [
    *(form for form in FORMS if form[0] not in ("(see|read) the {name}", "{name}")),
    (r"{name} licensed", 0.7, 3),
    (r"^{name}$", 0.5, 1),
    (r"spdx license identifier( [a-z0-9]+){1,8}? (or|and) {name}", 1.0, 0),
]
#: Passages that only one license's text has, in lower-case words.
TEXTS = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mit-0": ["to permit persons to whom the software is furnished to do so the software is provided as is"],
    "isc": ["permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that"],
    "0bsd": ["permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"],
    "zlib": ["altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
    "bsd-2-clause": ["in the documentation and or other materials provided with the distribution this software is provided by"],
    "bsd-3-clause": ["neither the names? of( [^ ]+){1,20}? may be used to endorse or promote products derived from this software without specific prior written permission"],
    "bsd-4-clause": ["all advertising materials mentioning features or use of this software must display the following acknowledge?ment"],
    "apache-2.0": ["you may not use this file except in compliance with the license", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"],
    "boost": ["to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "gpl-2.0": ["the licenses for most software are designed to take away your freedom to share and change it"],
    "gpl-3.0": ["the licenses for most software and other practical works are designed to take away your freedom to share and change the works the gnu general public license"],
    "agpl-3.0": ["specifically designed to ensure cooperation with the community in the case of network server software"],
    "lgpl-3.0": ["this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "artistic": ["the intent is that the copyright holder maintains some artistic control over the development of that package"],
    "ofl": ["to stimulate worldwide development of collaborative font projects"],
}
#: Other signs of a license or of reserved rights.
NOTICES = {
    "permissive-notice": "permission is hereby granted free of charge",
    "warranty-disclaimer": "(software|work) is provided as is without warranty",
    "redistribution-notice": "redistribution and use in source and binary forms",
    "all-rights-reserved": "all rights reserved",
    "public-domain": "(released|dedicated|placed) (in|to|into) the public domain",
    "copyright-notice": "copyright( c)?( ©)? ?(19|20)[0-9]{2}",
}
_WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """A signature: what it says about a text, and how much it counts against overlapping ones."""

    label: str
    pattern: re.Pattern[bytes]
    keywords: tuple[bytes, ...]
    score: float
    priority: int


def _rule(label: str, expression: str, score: float, priority: int) -> Rule:
    """A rule with its keywords: the words that every match has, those outside of groups and sets of characters."""
    fixed = re.sub(r"\[[^]]*\]|\{[^}]*\}", " ", expression)
    while "(" in fixed:
        fixed = re.sub(r"\([^()]*\)\??", " ", fixed)
    keywords = tuple(sorted((word.encode() for word in re.findall(r"[a-z0-9]+\b(?!\?)", fixed)), key=len, reverse=True))
    return Rule(label, re.compile(rb"(?<![^ ])(?:" + expression.encode() + rb")(?![^ ])"), keywords, score, priority)


@lru_cache
def rules() -> list[Rule]:
    """All signature rules, those of the highest priority first."""
    found = [
        _rule(label, form.replace("{name}", name), score, priority)
        for label, names in NAMES.items() for name in names for form, score, priority in FORMS
    ]
    found += [_rule(label, form.replace("{name}", name), score, priority) for label, name in SHORT_NAMES.items() for form, score, priority in SHORT_FORMS]
    found += [_rule(label, expression, 0.95, 4) for label, passages in TEXTS.items() for expression in passages]
    found += [_rule(label, expression, 0.4, 2) for label, expression in NOTICES.items()]
    return sorted(found, key=lambda rule: -rule.priority)


@lru_cache
def _by_longest_word() -> dict[bytes, list[Rule]]:
    """Rules by the longest word they need, so each such word is looked for once."""
    groups: dict[bytes, list[Rule]] = {}
    for rule in rules():
        groups.setdefault(rule.keywords[0], []).append(rule)
    return groups


def detections(spaced: bytes) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of each detection in lower-case words joined by spaces, in order of place.

    Detections that lie within another one of the same or a higher priority are left out.
    """
    likely = (rule for longest, group in _by_longest_word().items() if longest in spaced for rule in group)
    present = [rule for rule in likely if all(word in spaced for word in rule.keywords)]
    found = [(match.start(), match.end(), rule) for rule in present for match in rule.pattern.finditer(spaced)]
    found.sort(key=lambda hit: (hit[0], -hit[1], -hit[2].priority))
    reach: dict[int, int] = {}
    kept: list[tuple[int, int, Rule]] = []
    for start, end, rule in found:
        if all(last < end for priority, last in reach.items() if priority >= rule.priority):
            kept.append((start, end, rule))
        reach[rule.priority] = max(end, reach.get(rule.priority, 0))
    return kept


def _scanned(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    spaced = b" ".join(text.lower().translate(_WORD_BYTES).split())
    n_words = spaced.count(b" ") + 1 if spaced else 0
    starts, base = [], set()
    for phrase, label in _phrases():
        if b"license" in spaced:
            places = [match.start() for match in phrase.finditer(spaced)]
            starts += places
            base |= {label} if places else set()
    found = detections(spaced)
    places = [spaced.count(b" ", 0, start) for start in (min(starts), max(starts))] if starts else [None, None]
    labels = base | {rule.label for _, _, rule in found}
    score = max([1.0 if base else 0.0, *(rule.score for _, _, rule in found)])
    return n_words, len(starts), *places, ",".join(sorted(base)), ",".join(sorted(labels)), score


@lru_cache
def _phrases() -> list[tuple[re.Pattern[bytes], str]]:
    return [(re.compile(rb"(?<![^ ])" + phrase.encode() + rb"(?![^ ])"), label) for phrase, label in PHRASES.items()]


def scan(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licenses found in each text of ``docs``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: the number of places of the plain
    phrases, and their smallest and largest starts counted in words; ``base_labels`` and
    ``labels``: those of the phrases, and of phrases and rules, sorted and joined by commas;
    ``score``: how sure the best detection is, 0 for none.
    """
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def of_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([_scanned(value) for value in frame["text"]], columns=columns)
            found.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInPandas(of_frames, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names."""
    return scan(read(spark, folder, "documents"))
