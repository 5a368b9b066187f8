"""Personal data: base spans against plain regular expressions, judged spans against labelled lines.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tickwork.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if fits(kind, m.group())]


@pytest.fixture(scope="module")
def judge(spark):
    return personal_data.learn(spark)


def test_base_spans_match_plain_patterns(spark, judge):
    random.seed(4)
    pieces = ["a@b.cc", "_x@y.zz", "@", ".", " ", "-", "+1", "0", "255", "256.", "1.2.3.4", "5", "4111 1111 1111 1111", "4111-1111", "\U0001f600é",
              "+49 (30) 901820-11", "\n", "(", "x", "6011000990139424", "%", "  "]
    texts = ["".join(random.choices(pieces, k=random.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "7" * 2000, "a" * 2000, "a@b.cc " * 2000, "1.2.3.4.5.6.7.8 a@b.c_d@e.f", "a@b.cc"]
    table = spark.createDataFrame([(i % 1504, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, findings string")
    base = F.filter("findings", lambda f: f.base)
    found = personal_data.scan(table, judge).select("doc_id", F.transform(base, lambda f: F.struct(f.kind, f.start, f.end)).alias("spans"))
    spans = sorted((row.doc_id, [tuple(span) for span in row.spans]) for row in found.collect())
    assert spans == sorted((i % 1504, plain_spans(text)) for i, text in enumerate(texts))
    assert personal_data.scan(table.limit(0), judge).count() == 0


def test_very_long_texts_take_linear_time(spark, judge):
    texts = [(1, "a" * 2_000_000), (2, "7" * 2_000_000), (3, "a@b.cc " * 100_000)]
    found = personal_data.scan(spark.createDataFrame(texts, "doc_id long, text string"), judge)
    assert {row.doc_id: row.n for row in found.select("doc_id", F.size("findings").alias("n")).collect()} == {1: 0, 2: 0, 3: 100_000}


def test_unseen_examples_are_judged_right(spark, judge):
    scored = judge.score(personal_data.examples(spark).where("fold = 0")).select((F.col("label") == 1).alias("label"), judge.accepts().alias("found"))
    rows = scored.collect()
    assert sum(row.found and row.label for row in rows) >= 0.95 * sum(row.label for row in rows)
    assert sum(row.found and not row.label for row in rows) <= 0.05 * len(rows)


def test_context_decides_and_texts_are_redacted(spark, judge):
    texts = [
        (1, "Her phone: 555-010-4471, or ann (at) example (dot) org."), (2, "Order 555-010-4471 left. Invoice 2021-04-30 is due."),
        (None, "mail a@b.cc now"), (None, None),
    ]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = personal_data.scan(table, judge)
    kinds = {row.doc_id: [f.kind for f in row.findings] for row in found.where("doc_id is not null").collect()}
    assert kinds == {1: ["number", "written_email"], 2: []}
    redacted = found.join(table, "doc_id").select(personal_data.redact(F.col("text"), F.col("findings")).alias("text"))
    assert sorted(row.text for row in redacted.collect()) == sorted(["Her phone: [number], or [written_email].", texts[1][1]])
    assert sorted(len(row.findings) for row in found.where("doc_id is null").collect()) == [0, 1]
