"""Exact and near copies against brute force over small invented texts."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from tickwork.llm import exact_dedup, shingle_join


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def edited_texts(seed):
    rng = random.Random(seed)
    words, texts = [f"w{i}" for i in range(300)], []
    for _ in range(30):
        base = rng.choices(words, k=rng.choice([1, 2, 5, 9, 12, 19, 20, 24, 45, 60, 200]))
        for _ in range(rng.choice([1, 4, 9])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                at = rng.randrange(len(text))
                text[at : at + rng.choice([0, 1])] = rng.choices(words, k=rng.choice([0, 1])) or text[at : at + 1]
            texts.append(" ".join(text))
    return [*texts, "", None, " \t\n", "A b", "a B"]


def sets_of(texts, size):
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        out.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    return out


@pytest.mark.parametrize("size, percent", [(3, 90), (1, 80)])
def test_near_copies_match_all_pairs(spark, size, percent):
    texts = edited_texts(size)
    sets, root = sets_of(texts, size), list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_copies(table(spark, texts), size, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_that_just_link_share_a_key_and_unrelated_ones_do_not(percent):
    link, rng = shingle_join.Threshold(percent), np.random.default_rng(percent)
    keys = lambda items: set(shingle_join.keys(np.unique(items), link, link.boundary()).tolist())
    for size in [*range(1, 60), 100, 333, 1000, 4000, 20_000]:
        gone = size * (100 - percent) // (100 + percent)  # as many of either set may be replaced
        items = rng.integers(0, 2**64, size + gone, np.uint64)
        first = keys(items[:size])
        assert first & keys(items[gone:])
        assert first & keys(items[: size - link.lacking(size)])
        assert not first & keys(rng.integers(0, 2**64, size, np.uint64))


def test_near_copies_of_an_empty_table(spark):
    assert shingle_join.near_copies(table(spark, ["a"]).where("false")).count() == 0


@pytest.mark.parametrize("repeats", [1, 400])
def test_exact_copies(spark, repeats):
    """Also with one text that is most of the table, and with other columns named like the result's."""
    texts = ["Same Text", "same text", "É", "é", None, ""] + [f"own {i}" for i in range(40)] + ["Hot"] * repeats
    folded = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    rows = exact_dedup.copies(table(spark, texts).selectExpr("*", "1 AS keep_id", "'x' AS body"), keep_largest=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        group = [i for i, t in enumerate(folded) if t == folded[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(folded[row.doc_id].encode()).hexdigest()
        assert row.document.text == texts[row.doc_id]


@pytest.mark.parametrize("repeats", [2, 400])
@pytest.mark.parametrize("keep_largest", [True, False])
def test_one_row_of_equal_texts_is_kept_whatever_their_ids(spark, repeats, keep_largest):
    """Also where rows are repeated with their ids, or have none, in rare and in common texts."""
    rows = [(7, "twice"), (7, "Twice"), (None, "alone"), (None, "both"), (3, "both"), (4, "both"), (None, "none"), (None, "none")]
    rows += [(9, "Hot"), (9, "hot"), (None, "hot"), (8, "hot")] * repeats + [(None, "lost")] * repeats
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = exact_dedup.copies(documents, keep_largest).collect()
    assert len(got) == len(rows)
    kept = sorted((r.document.text.lower(), r.doc_id, r.keep_id) for r in got if r.kept)
    both, hot = (4, 9) if keep_largest else (3, 8)
    assert kept == [("alone", None, None), ("both", both, both), ("hot", hot, hot), ("lost", None, None), ("none", None, None), ("twice", 7, 7)]


def test_documents_without_an_id_pass_both_searches_for_copies(spark):
    texts = [f"{word} " * 3 + "is a text of its own" for word in ("one", "two", "three")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, documents, ""), "")
    assert sorted(r.text for r in left.collect()) == sorted(texts)


def test_joins_of_a_large_group_grow_with_its_size(spark, monkeypatch):
    """200 edited copies of one text, many of them just too far apart to link, leave few pairs to compare at the end."""
    rng = random.Random(8)
    base, texts = [f"w{i}" for i in range(400)], []
    for _ in range(200):
        text = list(base)
        for at in rng.sample(range(400), rng.randrange(2, 14)):
            text[at] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(text))
    joined, pairs_apart = [], shingle_join.pairs_apart
    monkeypatch.setattr(shingle_join, "pairs_apart", lambda *of: joined.append(pairs_apart(*of)) or joined[-1])
    groups = {row.doc_id: row.component_id for row in shingle_join.near_copies(table(spark, texts)).collect()}
    assert joined[0].distinct().count() <= len(texts) and joined[0].count() <= 50 * len(texts)
    sets, root = sets_of(texts, 5), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert groups == dict(enumerate(root))


def test_near_copies_go_by_row_and_not_by_id(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (5, text + " end"), (5, "a text of its own"), (None, "another one"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert len(texts) == 5 and {"a text of its own", "another one", None, ""} <= set(texts)


def test_thresholds_that_parts_cannot_decide_are_refused(spark):
    with pytest.raises(ValueError, match="percent"):
        shingle_join.near_copies(table(spark, ["a b c"]), percent=60)
