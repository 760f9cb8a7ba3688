"""URL filter: allow and block rules, and a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted
on a small table of labelled URLs: the caller's, or the one below. URLs that no rule decides are blocked if their
probability of being unwanted is a half or more.

Null URLs and those without ``://`` have an empty host and path, very long ones are judged whole.
Repeated rows are judged each by itself; an empty table gives no rows.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stylepulse.llm.corpus import hashed_ngrams, read

#: Rules as (verdict, host, start of the path). They hold for subdomains too; the longest one decides.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: URLs that were judged by hand, without scheme. Hosts are made up after common kinds of sites.
UNWANTED = """
casino-royal.test/en/12 best-casino.test/play online-casino-bonus.test/de/3 casino-win-big.test/slots m.casino-games.test/es/44
free-bets.test/en/7 bets-today.test/odds sports-bets-live.test/fr/9 www.betting-tips.test/en/81 free-spins-slots.test/en/2
poker-win.test/join jackpot-win.test/en/5 lucky-slots.test/bonus ads-track.test/en/1 track-clicks-ads.test/pixel ads.banner-farm.test/r/9
ad-tracker.test/redirect popads-server.test/en/3 adult-cams.test/live free-porn-videos.test/en/8 xxx-movies.test/fr/6 sexy-dates.test/chat
hot-singles-dating.test/en/4 cheap-pills-online.test/buy viagra-discount.test/de/2 pharma-pills.test/order payday-loans-fast.test/apply
quick-cash-loans.test/en/77 replica-watches-cheap.test/shop free-followers.test/get crack-keygen-download.test/en/31
warez-torrents.test/top free-iphone-winner.test/claim crypto-double-profit.test/en/6 miracle-diet-pills.test/fr/8 get-rich-fast.test/start
""".split()
WANTED = """
www.citynews.test/en/2041 morning-herald.test/politics/8812 blog.gardening.test/en/36 www.university.test/research/12 museum.test/fr/334
weather-report.test/de/77 recipes.kitchen.test/soup en.encyclopedia.test/wiki/Ocean docs.python-guide.test/library m.publiclibrary.test/en/91
www.hospital.test/es/patients national-parks.test/trails history-society.test/en/1066 school.test/calendar/2 blog.theatre.test/fr/87
science-today.test/articles/5 www.railways.test/timetable open-data.test/en/12 translation-forum.test/threads/7 evening-post.test/en/305
local-council.test/meetings/3 books.publisher.test/novel/18 www.orchestra.test/de/concerts astronomy.test/es/planets m.radio-north.test/en/20
health-service.test/advice/9 www.fire-brigade.test/en/4 engineering-notes.test/bridges travel-diary.test/fr/61 www.carpentry.test/en/105
blog.cycling-club.test/en/73 language-school.test/es/28 farming-weekly.test/en/61 www.court-records.test/cases m.repair-manuals.test/de/15
parliament.test/debates/2019 www.chessclub.test/en/64 aviation-history.test/fr/747 philosophy.test/essays/14 blog.birdwatching.test/en/19
""".split()
#: Words that hosts and paths of either kind are made of. The labelled URLs below join each with others of its kind.
UNWANTED_WORDS = """
casino bets betting slots jackpot poker roulette bingo lottery gambling spins bonus adult porn xxx cams escorts nude sexy hookup dating singles viagra cialis
pills pharmacy steroids discount replica fake cheap loans payday cash crypto forex profit millionaire rich winner prize giveaway claim free download crack keygen
warez torrent serial hack cheats followers likes clicks traffic popup banner adserver tracker pixel affiliate redirect offer deals miracle diet detox
""".split()
WANTED_WORDS = """
news herald gazette weather politics science research university school library museum gallery history geography travel gardening recipes kitchen cooking health
hospital clinic nature wildlife forest ocean astronomy physics chemistry biology mathematics engineering architecture railway aviation bicycle football chess
orchestra theatre literature poetry novel dictionary encyclopedia wiki language translation grammar parliament council court law justice economy business
agriculture farming weekly journal magazine review article essay interview report guide manual docs tutorial blog forum community society church charity
""".split()
#: Labelled URLs the classifier takes at most; a larger table is cut down to those with the smallest hashes.
MOST_LABELLED = 20_000
_SIZES, _BUCKETS = (3, 4, 5), 1 << 14


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it has no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def built_in_labels() -> dict[str, bool]:
    """Some hundred labelled URLs without scheme: whether each is unwanted."""
    forms = ["{0}-{1}.test/{2}", "www.{0}{1}.test/en/{2}", "{0}.{1}.test/{2}/7"]
    joined = lambda words: (form.format(word, words[n - 3], words[n - 7]) for n, word in enumerate(words) for form in forms)
    return dict.fromkeys([*WANTED, *joined(WANTED_WORDS)], False) | dict.fromkeys([*UNWANTED, *joined(UNWANTED_WORDS)], True)


class _Shares(NamedTuple):
    """N-gram counts of URLs, each URL's of length 1: URL, n-gram and share of every count."""

    url: np.ndarray
    gram: np.ndarray
    share: np.ndarray
    count: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.url, self.share * weights[self.gram], self.count)


def _shares(urls: list[str]) -> _Shares:
    """The n-grams of URLs. The last part of a host, its top-level domain, doesn't count."""
    keys = [np.zeros(0, dtype=np.int64)]
    for number, starts, grams in hashed_ngrams(urls, _SIZES, _BUCKETS):
        owner = number[np.searchsorted(starts, np.arange(len(grams)), side="right") - 1]
        keys.append((owner * (_BUCKETS + 1) + grams)[grams < _BUCKETS])
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    url, gram = np.divmod(found, _BUCKETS + 1)
    lengths = np.sqrt(np.bincount(url, counts.astype(float) ** 2, len(urls)))
    return _Shares(url, gram, counts / lengths[url], len(urls))


def _signs(host: str, path: str) -> str:
    return f"{host.rpartition('.')[0]} {path}"


def fit(labels: dict[str, bool], steps: int = 400, rate: float = 4.0, penalty: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of the classifier, fitted by gradient descent to URLs without scheme; both labels count alike."""
    rows, wrong = _shares([_signs(*f"{url}/".split("/", 1)) for url in labels]), np.array(list(labels.values()), dtype=float)
    share = np.where(wrong == 1, 0.5 / max(wrong.sum(), 1), 0.5 / max((1 - wrong).sum(), 1))
    weights, intercept = np.zeros(_BUCKETS + 1), 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(rows.scores(weights) + intercept))) - wrong) * share
        weights -= rate * (np.bincount(rows.gram, rows.share * error[rows.url], len(weights)) + penalty * weights)
        intercept -= rate * error.sum()
    return weights, intercept


def labels_of(table: DataFrame) -> dict[str, bool]:
    """Labelled URLs of a table with ``url`` and ``unwanted``; rows with a null are left out, as are all but ``MOST_LABELLED``."""
    known = table.select(F.regexp_replace("url", "^.*?://", "").alias("url"), "unwanted").where("url IS NOT NULL AND unwanted IS NOT NULL")
    return {row.url: row.unwanted for row in known.orderBy(F.xxhash64("url"), "url", "unwanted").limit(MOST_LABELLED).collect()}


@lru_cache
def _built_in() -> tuple[np.ndarray, float]:
    return fit(built_in_labels())


def unwanted(host: Column, path: Column, model: tuple[np.ndarray, float] | None = None) -> Column:
    """The probability that a URL is unwanted, by ``model`` or that of the built-in table."""
    weights, intercept = model or _built_in()

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-(_shares(list(map(_signs, hosts, paths))).scores(weights) + intercept))))

    return score(host, path)


def judge(
    pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None, *, url: str = "url", page_id: str = "page_id"
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``score`` of every row.

    ``rules`` are a short list that becomes one expression. The classifier learns from ``labelled``
    (url, unwanted), if given.
    """
    model = None if labelled is None else fit(labels_of(labelled))
    host, path = split_url(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    fits = lambda rule: F.concat(F.lit("."), "host").endswith(f".{rule[1]}") & F.col("path").startswith(rule[2])
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    decided = lambda value: reduce(lambda rest, rule: F.when(fits(rule), value(rule)).otherwise(rest), reversed(longest_first), F.lit(None).cast("string"))
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return (
        rows.withColumn("rule", decided(lambda rule: F.lit(rule[1] + rule[2]))).withColumn("score", unwanted(F.col("host"), F.col("path"), model))
        .select("page_id", "host", "path", "rule", F.coalesce(decided(lambda rule: F.lit(rule[0])), by_model).alias("verdict"), "score")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge(read(spark, folder, "pages"), RULES)
