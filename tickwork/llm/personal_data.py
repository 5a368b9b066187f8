"""Find personal data in texts: candidates from generous patterns, judged by boosted trees.

Every kind has a pattern. The **base kinds** (e-mail and IP addresses, card numbers and
international phone numbers) are strict enough to be reported wherever they stand. The other
patterns take in much that is harmless, such as order numbers and dates. For them, boosted trees
weigh how a candidate is written and which words stand around it, and it is reported if its score
reaches the threshold of its kind. A threshold is calibrated on examples that the trees have
not seen: the lowest at which at least ``PRECISION`` of what is reported is personal.

Spans of different kinds may overlap. A judged one that lies within another reported span of its
text is dropped, and base spans never are. Places count code points from 0, ends are exclusive.

A null text counts as empty. Every row is a document of its own, also where a ``doc_id`` is
repeated or null, and other columns are ignored. An empty table gives an empty result. A text
is scanned as a whole, whatever its length; the patterns take time in proportion to it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwork.sources.store import run_folder, table_path, write_table

#: Patterns of the kinds that are always reported. They never try a place twice, so long runs of
#: letters or digits take linear time. Of digit groups, only runs that can be a card are matched.
BASE_KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Patterns of the kinds that the trees judge.
JUDGED_KINDS = {
    "number": r"(?<![\w.,:/+-])\(?[0-9]{2,5}\)?(?:[ ./-]{0,2}[0-9]{2,5}){1,5}(?![\w/:-]|[.,][0-9])",
    "account": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "written_email": r"(?i)(?<![\w.])[a-z][\w.-]{1,30} ?[\[( ] ?at ?[\]) ] ?[a-z][\w-]{1,30} ?[\[( ] ?dot ?[\]) ] ?[a-z]{2,6}(?!\w)",
}

KINDS = [*BASE_KINDS, *JUDGED_KINDS]

#: An address whose four numbers are at most 255.
IP_ADDRESS = r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}$"

#: Words around personal data, and around numbers that are not.
PERSONAL_WORDS = (r"\b(?:phone|telephone|tel|cell|mobile|fax|call|text|ring|dial|reach|contact|whatsapp|ssn|social security|passport|"
                  r"licen[cs]e no|tax id|insurance|patient|born|birth|birthday|dob|iban|bank|transfer|account|write|e?mail|address|me|my|her|his)\b")
NEUTRAL_WORDS = (r"\b(?:order|invoice|item|part|model|serial|version|isbn|issn|page|pages|figure|table|chapter|room|lot|sku|ticket|reference|"
                 r"between|from|until|since|year|years|population|total|about|score|won|lost|article|section|log|build|code)\b")

#: Lines with a place for a value. They and the values below are made up for training.
PERSONAL_LINES = """
call me on {}|phone: {}|my number is {} after six|tel. {} (home)|mobile {}|you can reach her at {}|fax {} or letter
contact: Ann Example, {}|whatsapp {}|please ring {} today|his ssn is {}|social security {}|passport {} of the applicant
patient 7, born {}|date of birth: {}|dob {}|tax id {} of the owner|text {} for a lift|my address is {}|mail me: {}
bank transfer to {}|iban {}|send it to account {}|write to {}|emergency contact {}|dial {} and ask for Tom
""".replace("\n", "|").strip("|").split("|")
NEUTRAL_LINES = """
order {} has shipped|invoice {} is due|part no {}|model {} in black|serial {}|isbn {}|see page {}|figure {} shows
between {} and later|version {} fixes this|the score was {}|population {} at the last count|room {} upstairs|lot {} sold
about {} people came|total {} units|item {} is sold out|build {} failed|reference {}|article {} of the law|ticket {} closed
since {} the town has grown|table {} lists them|sku {}|the code {} was printed on it|log {} rotated|it measured {} in all
""".replace("\n", "|").strip("|").split("|")
PERSONAL_VALUES = {
    "number": ["(555) 010-4477", "555-010-9921", "020 7946 0958", "030 901820", "078-05-1120", "219-09-9999", "1984-03-12", "12/05/1971",
               "0171 555 0134", "555.010.3388"],
    "account": ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "FR7630006000011234567890189"],
    "written_email": ["ann (at) example (dot) org", "tom [at] mail [dot] example", "jo.lee at example dot com"],
}
NEUTRAL_VALUES = {
    "number": ["1200-1350", "2021-04-30", "978-3-16", "10.50", "12 500", "4711", "300 000 000", "55-1000-22", "1999 2001 2004", "00123456",
               "77/2020", "44.1000.33"],
    "account": ["AB12 CDEF 3456 GH78", "XX00TEST0000MODEL00", "RF18 5390 0754 7034"],
    "written_email": ["look at home dot matrix", "arrived at noon dot dot", "point (at) line (dot) end"],
}

#: Share of what is reported on unseen examples that must be personal.
PRECISION = 0.9

TREES, DEPTH = 15, 3

#: Characters before and after a candidate that its context is read from.
BEFORE, AFTER = 40, 20


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last of up to 19 digits is the check digit of the others."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise((2 * digit.cast("int")) % 10 + (digit >= "5").cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def holds(kind: Column, text: Column) -> Column:
    """Whether a match of a base pattern is of its kind; the other kinds are left to the trees."""
    digits = F.length(digits_of(text))
    return (
        F.when(kind == "ip", text.rlike(IP_ADDRESS))
        .when(kind == "card", passes_luhn(digits_of(text)))
        .when(kind == "phone", digits.between(9, 15))
        .otherwise(True)
    )


def features() -> Column:
    """What the trees see of a candidate: its format, from ``text``, and its context, from ``before`` and ``after``."""
    text, digits = F.col("text"), digits_of(F.col("text"))
    groups = F.filter(F.split("text", "[^0-9]+"), lambda group: group != "")
    near = F.substring_index(F.lower("before"), "\n", -1)
    flags = [
        *(F.col("kind") == kind for kind in JUDGED_KINDS),
        text.contains("("), text.contains("-"), text.contains("."), text.contains("/"), text.contains(" "),
        digits.startswith("0"),
        text.rlike(r"^(?:(?:19|20)\d\d[-/.](?:0?[1-9]|1[0-2])[-/.]\d{1,2}|\d{1,2}[-/.]\d{1,2}[-/.](?:19|20)\d\d)$"),
        text.rlike(r"^\d{3}-\d{2}-\d{4}$"), near.rlike(PERSONAL_WORDS), near.rlike(NEUTRAL_WORDS),
        F.lower("after").rlike(NEUTRAL_WORDS), F.col("after").rlike(r"^ ?[%°€$£a-z]{1,2}\b"),
    ]
    counts = [F.length(digits), F.size(groups), F.length(F.try_element_at(groups, F.lit(-1))), F.length("text")]
    return F.array(*(F.coalesce(value.cast("double"), F.lit(0.0)) for value in [*flags, *counts]))


def examples(spark: SparkSession) -> DataFrame:
    """Labelled candidates: values of both sorts in lines of both sorts. Only personal values in personal lines are personal."""
    rows = []
    for lines, personal_line in ((PERSONAL_LINES, True), (NEUTRAL_LINES, False)):
        for values, personal_value in ((PERSONAL_VALUES, True), (NEUTRAL_VALUES, False)):
            for at, line in enumerate(lines):
                before, after = line.split("{}")
                for kind, texts in values.items():
                    rows += [
                        {"fold": (at + i) % 3, "kind": kind, "before": before, "text": text, "after": after,
                         "label": float(personal_line and personal_value)}
                        for i, text in enumerate(texts)
                    ]
    schema = "array<struct<fold: int, kind: string, before: string, text: string, after: string, label: double>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


@dataclass(frozen=True)
class Judge:
    """Boosted trees and the score from which each kind is reported."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]

    def score(self, candidates: DataFrame) -> DataFrame:
        """The candidates with a ``score`` from 0 to 1: how likely they are personal."""
        marked = self.trees.transform(candidates.withColumn("features", array_to_vector(features())))
        return marked.withColumn("score", vector_to_array("probability")[1]).select(*candidates.columns, "score")

    def accepts(self) -> Column:
        """Whether the ``score`` of a judged candidate reaches the threshold of its ``kind``."""
        return reduce(
            lambda rest, kind: F.when(F.col("kind") == kind, F.col("score") >= self.thresholds[kind]).otherwise(rest),
            self.thresholds, F.lit(False),
        )


def learn(spark: SparkSession) -> Judge:
    """Trees from two thirds of the examples, and thresholds from the rest."""
    rows = examples(spark).withColumn("features", array_to_vector(features()))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows.where("fold > 0"))
    judge = Judge(trees, {})
    unseen = judge.score(examples(spark).where("fold = 0"))
    from_here = Window.partitionBy("kind").orderBy(F.desc("score"))
    reached = unseen.withColumn("precision", F.avg("label").over(from_here)).where(F.col("precision") >= PRECISION)
    lowest = {row["kind"]: row["least"] for row in reached.groupBy("kind").agg(F.min("score").alias("least")).collect()}
    return Judge(trees, {kind: lowest.get(kind, 1.1) for kind in JUDGED_KINDS})


def matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern, in order, each with the length of the ``gap`` before it and its context."""
    gaps = F.split(text, pattern, -1)
    # The last gap has no match. What follows a match is the start of the next gap.
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), gaps.alias("gap"), F.slice(gaps, 2, 2**31 - 1).alias("next")
    )
    rows = F.transform(F.filter(parts, lambda part: part.hit.isNotNull()), lambda part, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(part.gap).alias("gap"), part.hit.alias("text"),
        F.right(part.gap, F.lit(BEFORE)).alias("before"), F.left(part.next, F.lit(AFTER)).alias("after"),
    ))
    none = F.array().cast("array<struct<kind:string,nth:int,gap:int,text:string,before:string,after:string>>")
    return F.when(text.rlike(pattern), rows).otherwise(none)


def scan(documents: DataFrame, judge: Judge) -> DataFrame:
    """``doc_id`` and its ``findings``, by kind in the order of ``KINDS`` and then by place.

    A finding has its ``kind``, ``start``, ``end`` and ``text``, its ``score`` (1 for base kinds), and
    whether it is of a ``base`` kind.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = BASE_KINDS | JUDGED_KINDS
    found = F.concat(*(matches(text, kind, pattern) for kind, pattern in patterns.items()))
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    # Row numbers are written before rows are told apart by them: a task that runs again could number them anew.
    rows = write_table(rows, table_path(run_folder(documents, "personal_data"), "candidates"))
    candidates = rows.select("row", F.inline("found"))
    earlier = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.sum(F.col("gap") + F.length("text")).over(earlier)
    placed = candidates.withColumn("end", ends).withColumn("start", F.col("end") - F.length("text"))
    base = F.col("kind").isin(*BASE_KINDS)
    sure = placed.where(base & holds(F.col("kind"), F.col("text"))).withColumn("score", F.lit(1.0))
    judged = judge.score(placed.where(~base)).where(judge.accepts())
    spans = sure.unionByName(judged).withColumn("base", base)

    wider = Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("base"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("reached", F.max("end").over(wider)).where(base | (F.col("end") > F.coalesce("reached", F.lit(0))))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    finding = F.struct(rank.alias("rank"), "start", "end", "kind", "text", "score", "base")
    grouped = spans.groupBy("row").agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    none = F.array().cast(grouped.schema["findings"].dataType)
    return rows.select("doc_id", "row").join(grouped, "row", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def redact(text: Column, findings: Column) -> Column:
    """The text with each finding's characters replaced by its kind in brackets; overlapping ones by the first."""
    part = lambda start, end: F.substring(text, start.cast("int") + 1, (end - start).cast("int"))
    state = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, f: Column) -> Column:
        replaced = F.concat(part(done.at, f.start), F.lit("["), f.kind, F.lit("]"))
        return F.struct(
            F.concat(done.out, F.when(f.start >= done.at, replaced).otherwise("")).alias("out"), F.greatest(done.at, f.end).alias("at")
        )

    by_place = F.array_sort(findings, lambda a, b: (a.start - b.start).cast("int"))
    return F.aggregate(by_place, state, step, lambda done: F.concat(done.out, part(done.at, F.length(text))))
