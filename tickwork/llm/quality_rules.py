"""Score the quality of texts with a sparse ensemble of readable rules.

1. Every text gets a few **statistics**: its length, how much of it is symbols, capitals or
   digits, and how often its words and lines repeat.
2. A forest of shallow trees is trained on labelled texts, and every path from a root
   becomes a **rule**, a conjunction of thresholds such as
   ``symbols > 0.08 and words > 40``.
3. A logistic regression with lasso penalty weighs the rules and drops most of them.
4. The remaining rules are compiled into one **column expression** over the statistics.

A null text counts as empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled texts that the rules are learned from, about, however many there are.
LABELLED_TEXTS = 12_000

TREES, DEPTH, PENALTY = 10, 3, 0.002

STATISTICS = (
    "words", "word_length", "distinct_words", "top_word", "distinct_lines", "line_words",
    "symbols", "marks", "capitals", "digits",
)
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
MARKS = b"!\"'(),-.:;?"
CAPITALS, SMALL, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"

Rule = tuple[tuple[int, str, float], ...]  # statistic, "<=" or ">", threshold


def measure(text: str) -> tuple[float, ...]:
    """The ``STATISTICS`` of one text; shares are of its bytes, words or lines."""
    data, words, lines = text.encode("utf-8", "replace"), text.split(), text.splitlines()
    size, n = max(1, len(data)), max(1, len(words))
    part = lambda chars: len(data) - len(data.translate(None, chars))
    capitals = part(CAPITALS)
    counts = Counter(words)
    return (
        float(len(words)), len(text) / n, len(counts) / n, max(counts.values(), default=0) / n,
        len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
        part(SYMBOLS) / size, part(MARKS) / size, capitals / max(1, capitals + part(SMALL)), part(DIGITS) / size,
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS]))
def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=list(STATISTICS), dtype=float)


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every document."""
    rows = documents.select("doc_id", statistics(F.coalesce("text", F.lit(""))).alias("of"))
    return rows.select("doc_id", "of.*")


def tree_paths(debug_string: str) -> set[Rule]:
    """A rule for every node below the root of every tree, from a forest's printed form."""
    rules, path = set(), []
    for indent, condition in re.findall(r"^( *)(?:If|Else) \((.*)\)$", debug_string, re.MULTILINE):
        feature, sign, threshold = re.fullmatch(r"feature (\d+) (<=|>) (\S+)", condition).groups()
        path = [*(step for step in path if step[0] < len(indent)), (len(indent), (int(feature), sign, float(threshold)))]
        rules.add(tuple(step for _, step in path))
    return rules


def holds(rule: Rule) -> Column:
    """The rule as a boolean column over the statistics."""
    out = F.lit(True)
    for feature, sign, threshold in rule:
        value = F.col(STATISTICS[feature])
        out &= value <= threshold if sign == "<=" else value > threshold
    return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; without any, every text scores what the ``intercept`` says."""

    weights: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """How likely the text is a good one (0 to 1), over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total += F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def learn(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Rules from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts they mark.

    About ``LABELLED_TEXTS`` labels are drawn by hash. With labels of one kind only, or
    none, there is nothing to tell apart, and all texts score alike.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, LABELLED_TEXTS / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    examples = measured(documents.join(F.broadcast(drawn), "doc_id", "left_semi")).join(F.broadcast(drawn), "doc_id")
    examples = examples.toPandas().sort_values("doc_id").drop(columns="doc_id")
    if examples["label"].nunique() < 2:
        return RuleEnsemble((), 4.0 if examples["label"].mean() != 0 else -4.0)
    examples = documents.sparkSession.createDataFrame(examples)

    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, subsamplingRate=0.5).fit(assembled)
    rules = sorted(tree_paths(forest.toDebugString))
    indicators = array_to_vector(F.array([holds(rule).cast("double") for rule in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False)
    model = lasso.fit(examples.select("label", indicators.alias("features")))
    kept = [(rule, float(weight)) for rule, weight in zip(rules, model.coefficients) if weight]
    return RuleEnsemble(tuple(kept), float(model.intercept))


def score_documents(documents: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """``doc_id``, ``score`` and the statistics of every document."""
    return measured(documents).withColumn("score", rules.score()).select("doc_id", "score", *STATISTICS)


def keep_good(documents: DataFrame, rules: RuleEnsemble, least: float) -> DataFrame:
    """The rows of ``documents`` whose texts score at least ``least``."""
    rows = documents.select(F.struct("*").alias("document"), statistics(F.coalesce("text", F.lit(""))).alias("of"))
    return rows.select("document", "of.*").where(rules.score() >= least).select("document.*")
