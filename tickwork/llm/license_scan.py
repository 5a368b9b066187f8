"""Find license notices in texts with ordered signature rules.

A text becomes a list of words. A keyword, the first word of some rule, marks a place where
a notice may start, and only there are the rules of that keyword tried, each a regular
expression over the next words. Texts that cannot hold a notice are passed over unread.

Detections overlap: ``licensed under the gnu general public license version 3`` holds four.
One that lies within another is dropped, and of two at the same place the rule that comes
first wins. The base phrases are exempt and always reported.

A null text counts as empty and has no words. Every row is a document of its own, also where a
``doc_id`` is repeated or null.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.sources.store import run_folder, table_path, write_table

#: Letters, digits and everything beyond ASCII make up words.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: Phrases that are reported wherever they stand, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licenses: label, versions, and the names they go by, as words.
LICENSES = [
    ("gpl", "1 2 3", ["gnu general public licen[cs]e", "gnu gpl", "gpl"]),
    ("lgpl", "2 2.1 3", ["gnu lesser general public licen[cs]e", "gnu library general public licen[cs]e", "gnu lgpl", "lgpl"]),
    ("agpl", "1 3", ["gnu affero general public licen[cs]e", "affero general public licen[cs]e", "agpl"]),
    ("gfdl", "1.1 1.2 1.3", ["gnu free documentation licen[cs]e", "gfdl"]),
    ("apache", "1.0 1.1 2.0", ["apache software licen[cs]e", "apache licen[cs]e", "apache"]),
    ("mpl", "1.0 1.1 2.0", ["mozilla public licen[cs]e", "mpl"]),
    ("epl", "1.0 2.0", ["eclipse public licen[cs]e", "epl"]),
    ("eupl", "1.0 1.1 1.2", ["european union public licen[cs]e", "eupl"]),
    ("cddl", "1.0 1.1", ["common development and distribution licen[cs]e", "cddl"]),
    ("cpl", "1.0", ["common public licen[cs]e"]),
    ("artistic", "1.0 2.0", ["artistic licen[cs]e"]),
    ("bsl", "1.0", ["boost software licen[cs]e"]),
    ("busl", "1.1", ["business source licen[cs]e", "busl"]),
    ("sspl", "1", ["server side public licen[cs]e", "sspl"]),
    ("osl", "2.1 3.0", ["open software licen[cs]e"]),
    ("afl", "2.1 3.0", ["academic free licen[cs]e"]),
    ("ofl", "1.0 1.1", ["sil open font licen[cs]e", "open font licen[cs]e"]),
    ("odbl", "1.0", ["open database licen[cs]e", "odbl"]),
    ("odc-by", "1.0", ["open data commons attribution licen[cs]e"]),
    ("pddl", "1.0", ["public domain dedication and licen[cs]e"]),
    ("ogl", "1.0 2.0 3.0", ["open government licen[cs]e"]),
    ("php", "3.0 3.01", ["php licen[cs]e"]),
    ("python", "2.0", ["python software foundation licen[cs]e", "psf licen[cs]e"]),
    ("openssl", "", ["openssl licen[cs]e"]),
    ("zlib", "", ["zlib licen[cs]e", "zlib libpng licen[cs]e"]),
    ("isc", "", ["isc licen[cs]e"]),
    ("ncsa", "", ["university of illinois ncsa open source licen[cs]e"]),
    ("wtfpl", "", ["wtfpl"]),
    ("unlicense", "", ["the unlicense", "this is free and unencumbered software released into the public domain"]),
    ("public-domain", "", ["released into the public domain", "dedicated to the public domain"]),
    ("mit", "", ["mit licen[cs]e", "mit x11 licen[cs]e", "expat licen[cs]e",
                 "permission is hereby granted free of charge to any person obtaining a copy"]),
    ("bsd", "", ["bsd licen[cs]e", "redistribution and use in source and binary forms"]),
    ("bsd-2-clause", "", ["bsd 2 clause", "2 clause bsd", "simplified bsd licen[cs]e"]),
    ("bsd-3-clause", "", ["bsd 3 clause", "3 clause bsd", "new bsd licen[cs]e", "modified bsd licen[cs]e"]),
    ("cc0", "1.0", ["creative commons zero", "cc0"]),
    ("cc-by", "1.0 2.0 2.5 3.0 4.0", ["cc by", "creative commons attribution"]),
    ("cc-by-sa", "1.0 2.0 2.5 3.0 4.0", ["cc by sa", "creative commons attribution share ?alike"]),
    ("cc-by-nd", "1.0 2.0 2.5 3.0 4.0", ["cc by nd", "creative commons attribution no ?deriv(?:ative)?s"]),
    ("cc-by-nc", "1.0 2.0 2.5 3.0 4.0", ["cc by nc", "creative commons attribution non ?commercial"]),
    ("cc-by-nc-sa", "1.0 2.0 2.5 3.0 4.0", ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"]),
    ("cc-by-nc-nd", "1.0 2.0 2.5 3.0 4.0", ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"]),
    ("proprietary", "", ["all rights reserved", "proprietary and confidential"]),
]

#: Phrases that turn the name after them into a notice.
LEADS = ["spdx license identifier", "licensed under", "licensed under the", "released under the", "distributed under the"]

#: A text holds a notice only if one of these is found in it, in lower case. Words may be any separators apart, such as line breaks.
HINTS = ("licen", "gpl", "cc[^0-9a-z]+by", "cc0", "public[^0-9a-z]+domain", "redistribution", "permission", "reserved", "proprietary", "apache", "mpl",
         "epl", "eupl", "cddl", "busl", "sspl", "odbl", "gfdl", "wtfpl", "bsd", "creative[^0-9a-z]+commons")

#: Words that the longest rule spans, at most.
REACH = 20


def signatures() -> list[tuple[int, str, str, str, float, bool]]:
    """All rules in order: priority, keyword, pattern, label, confidence, and whether it is a base phrase."""
    rules = [(phrase.split()[0], phrase, label, 0.8, True) for phrase, label in BASE_PHRASES.items()]
    for lead, sure in [*((lead, 0.95) for lead in LEADS), ("", 0.8)]:
        for label, versions, names in LICENSES:
            for name in names:
                full = f"{lead} {name}".strip()
                for version in versions.split():
                    number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
                    pattern = rf"{full}(?: (?:version|v|only))?(?: | v|v){number}(?: only| or later)?"
                    rules.append((full.split()[0], pattern, f"{label}-{version}", min(1.0, sure + 0.05), False))
                rules.append((full.split()[0], full, label, sure, False))
    return [(priority, *rule) for priority, rule in enumerate(rules)]


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules as a small table."""
    schema = "priority int, keyword string, pattern string, label string, confidence double, base boolean"
    names = [field.split()[0] for field in schema.split(", ")]
    rows = json.dumps([dict(zip(names, rule)) for rule in signatures()])
    return spark.range(1).select(F.inline(F.from_json(F.lit(rows), f"array<struct<{schema}>>")))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it for every element."""
    return F.transform(F.array(value), use)[0]


def _places(words: Column, keywords: list[str]) -> Column:
    """Where a keyword stands: its position and the words from it on, in lower case."""
    starts = rf"(?i)^(?:{'|'.join(keywords)})\z"
    marked = F.filter(F.transform(words, lambda w, i: F.when(w.rlike(starts), i)), lambda i: i.isNotNull())
    ahead = lambda i: F.translate(
        F.array_join(F.slice(words, i + 1, REACH), " "), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.transform(marked, lambda i: F.struct(i.alias("start"), ahead(i).alias("ahead")))


def scan(documents: DataFrame) -> DataFrame:
    """The license notices of every document.

    Returns ``doc_id``, ``n_words``, the count ``n_base`` of base phrases with the positions
    ``first_word`` and ``last_word`` of the first and last one (null without any), their
    ``base_labels``, all ``labels``, both sorted and comma-joined, and ``score``, the
    confidence of the surest detection (0 without any).
    """
    rules = rule_table(documents.sparkSession)
    keywords = sorted({rule[1] for rule in signatures()})
    hinted = F.lower(F.col("text")).rlike("|".join(HINTS))
    none = F.array().cast("array<struct<start:int,ahead:string>>")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        _bound(
            F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.when(hinted, _places(words, keywords)).otherwise(none).alias("places"),
            ),
        ).alias("of"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Row numbers are written before rows are told apart by them: a task that runs again could number them anew.
    rows = write_table(rows, table_path(run_folder(documents, "license_scan"), "places"))
    # A place without words stands for the document itself, so that none is lost.
    itself = F.array(F.struct(F.lit(-1).alias("start"), F.lit("").alias("ahead")))
    places = rows.select("row", "doc_id", F.col("of.n_words").alias("n_words"), F.explode(F.concat(itself, "of.places")).alias("at"))
    places = places.select("row", "doc_id", "n_words", "at.*").withColumn("keyword", F.substring_index("ahead", " ", 1))
    found = places.join(F.broadcast(rules), "keyword", "left").withColumn(
        "notice", F.expr("regexp_extract(ahead, concat('^(', pattern, ')(?: |\\\\z)'), 1)")
    ).where((F.col("start") < 0) | (F.col("notice") != ""))
    found = found.select(
        "row", "doc_id", "n_words", F.when(F.col("start") >= 0, F.col("start")).alias("start"), "label", "confidence", "priority",
        (F.col("start") + F.size(F.split("notice", " "))).alias("end"), F.coalesce("base", F.lit(False)).alias("base"),
    )
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "priority").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(~F.col("base"), F.col("end"))).over(earlier)
    found = found.withColumn("kept", F.col("base") | (F.col("end") > F.coalesce(reached, F.lit(0))))
    base, kept = F.col("base"), F.col("kept")
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(kept).alias("labels"),
        F.coalesce(F.max(F.when(kept, F.col("confidence"))), F.lit(0.0)).alias("score"),
    ).drop("row")
