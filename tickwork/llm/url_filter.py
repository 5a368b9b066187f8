"""Allow or block web pages by their address.

Explicit rules come first: a rule names a host and the start of a path, and the longest one
that fits decides. Every other address is judged by a logistic regression on the hashed
character n-grams of host and path, trained on the small labelled table below.

A null address, or one without ``://``, has an empty host and path. No rule fits it, and
the model judges the empty address.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Addresses of the kinds that a training corpus should leave out. Invented examples.
BLOCKED = """
casino-royal.test/en/ best-casino.test/play online-casino.test/bonus casinobonus.test/spin www.casino-club.test/
poker-room.test/join free-poker.test/table slots-jackpot.test/spin mega-jackpot.test/win lucky-slots.test/
bet-now.test/odds sportsbet.test/live betting-tips.test/today roulette-win.test/ win-cash.test/prize win-big.test/en/
free-porn.test/video porn-tube.test/watch xxx-movies.test/hd xxxcams.test/ sex-chat.test/room sexvideos.test/new
adult-cams.test/live blog.adult-fun.test/en/3 m.adult-videos.test/de/12 www.adult-site.test/fr/8 adult-zone.test/es/40
nude-pics.test/gallery escort-girls.test/city hot-singles.test/near adult-dating.test/join
cheap-viagra.test/buy viagra-online.test/ cialis-pills.test/order diet-pills.test/offer cheap-meds.test/pharmacy
payday-loan.test/apply fast-loans.test/cash quick-cash.test/loan free-money.test/claim crypto-doubler.test/
torrent-movies.test/download free-torrents.test/ warez-zone.test/crack keygen-crack.test/serial cracked-apps.test/
replica-watches.test/shop fake-designer.test/sale buy-followers.test/cheap buy-likes.test/instant click-here.test/winner
""".split()

#: Addresses of ordinary pages. Invented examples.
ALLOWED = """
www.daily-news.test/world/ local-news.test/2024/05/story.html news.city-times.test/en/politics morning-post.test/article
library.university.test/catalog www.university.test/research physics.college.test/courses school.test/term-dates
en.encyclopedia.test/wiki/Rivers encyclopedia.test/history dictionary.test/define/word grammar.test/lessons
docs.software.test/guide/install developer.test/reference/api blog.engineer.test/posts/42 forum.linux.test/thread/77
museum.test/exhibitions gallery-of-art.test/paintings theatre.test/programme orchestra.test/season
weather.test/forecast/today climate.test/data maps.test/city/streets rail-times.test/timetable
health-service.test/advice hospital.test/departments medicine-journal.test/issue/3 nutrition.test/articles
recipes.test/soup/tomato gardening.test/spring cooking-at-home.test/bread travel-notes.test/fr/lyon
parliament.test/debates city-council.test/minutes courts.test/judgments statistics-office.test/tables
blog.thoughts.test/en/1204 m.stories.test/de/873.html www.essays.test/fr/4410 notes.test/es/912 letters.test/en/77/
blog.gardeners.test/en/61 m.city-guide.test/en/25 m.newsroom.test/fr/640 www.teachers.test/en/9 blog.walking.test/de/31
m.readers.test/es/218 www.harbour.test/de/44 blog.kitchen.test/fr/5 m.orchard.test/en/3302 www.theatre-club.test/es/71
science.test/biology/cells astronomy-club.test/observing mathematics.test/proofs history-society.test/articles/9
""".split()

N_GRAM, FEATURES = 4, 1 << 14


@dataclass(frozen=True)
class Rule:
    """``action`` is ``allow`` or ``block``; it holds for ``host``, its subdomains and paths from ``path`` on."""

    action: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


#: What the pages job applies. Rules for one section of a site override those for the whole.
PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path, without query and fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def n_grams(address: Column) -> Column:
    """The character n-grams of an address, with marks at its ends and digits alike."""
    marked = F.regexp_replace(F.concat(F.lit("^"), F.lower(address), F.lit("$$$")), "[0-9]+", "0")
    return F.transform(F.sequence(F.lit(1), F.length(marked) - (N_GRAM - 1)), lambda i: F.substring(marked, i, F.lit(N_GRAM)))


def _features(addresses: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(addresses.withColumn("grams", n_grams(F.col("address"))))


def train(spark: SparkSession) -> LogisticRegressionModel:
    """The model of blocked (1) against ordinary (0) addresses."""
    labelled = [(a, 1.0) for a in BLOCKED] + [(a, 0.0) for a in ALLOWED]
    rows = F.inline(F.array([F.struct(F.lit(a).alias("address"), F.lit(y).alias("label")) for a, y in labelled]))
    examples = _features(spark.range(1).select(rows))
    return LogisticRegression(regParam=0.005, maxIter=50).fit(examples)


def judge(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decided (else null), ``verdict`` and the model's ``score``.

    ``score`` (0 to 1) is how likely the address belongs to the blocked kinds.
    """
    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    addresses = addresses.withColumn("address", F.concat("host", "path"))
    scored = train(pages.sparkSession).transform(_features(addresses))

    longest_first = sorted(rules, key=lambda r: -len(r.name))
    fitting = [
        F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.name).alias("name"), F.lit(r.action).alias("action")))
        for r in longest_first
    ]
    rule = F.coalesce(*fitting, F.lit(None).cast("struct<name:string,action:string>"))
    score = vector_to_array("probability")[1]
    learned = F.when(score > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", rule.alias("fit"), score.alias("score"), learned.alias("learned")).select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.action", "learned").alias("verdict"), "score",
    )
