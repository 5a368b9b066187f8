"""Tokens, fingerprints, scans, models and mixing over small invented texts."""

import os
import random
import re
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tickwork.llm import (
    bpe, fingerprints, language_id, license_scan, quality_rules, secret_scan, source_mixing, url_filter,
)

ODD_TEXTS = [None, "", " ", "I'll go, don't wait!\n\n  ok", "naïve 日本語 🙂", "<|endoftext|> a<|endoftext|>", "!" * 5000, "ab" * 4000, "x\x1c\x85y​"]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = bpe.decode(bpe.encode(table(spark, ODD_TEXTS), file), file).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_prefix_hashes_find_common_extensions():
    left, right = b"abcabcabd--tail", b"zabcabcabx--tail"
    a, b = fingerprints.PrefixHashes(left), fingerprints.PrefixHashes(right)
    for i in range(len(left) + 1):
        for j in range(len(right) + 1):
            want = len(os.path.commonprefix([left[i:], right[j:]]))
            assert a.common_extension(i, b, j) == want


def test_fingerprints_tell_how_much_of_a_text_stayed():
    text = "".join(chr(97 + i * i % 23) for i in range(6000))
    mark = fingerprints.fingerprint
    assert fingerprints.likeness(mark(text), mark(text)) == 1
    assert fingerprints.likeness(mark(text), mark(text[:4000] + "#" * 2000)) == pytest.approx(2 / 3, abs=0.05)
    assert fingerprints.likeness(mark(text), mark("#" * 900)) == 0
    assert fingerprints.likeness(mark(""), mark("a")) == 0


def test_likeness_counts_what_agrees_between_edits():
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=6000))
    like = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    assert like(text, text[:200] + "#" + text[201:5800] + "#" + text[5801:]) > 0.95
    assert like(text, text[:200] + "#" + text[201:3000] + "##" + text[3000:5800] + "#" + text[5801:]) > 0.9
    assert like(text, text[:3000]) == pytest.approx(0.5, abs=0.03)
    assert like("a" * 6000, "a" * 3000) == pytest.approx(0.5, abs=0.03)
    assert like(text, text[::-1]) < 0.01


def test_likeness_is_the_share_of_bytes_in_equal_blocks():
    rng = random.Random(6)
    for _ in range(300):
        a = bytes(rng.choices(b"ab", k=rng.randrange(400)))
        b = bytes(c if rng.random() < 0.9 else 99 for c in a[rng.choice([0, 0, 3]) :]) + a[: rng.choice([0, 5, 90])]
        step = max(fingerprints.step_of(len(a)), fingerprints.step_of(len(b)))
        in_a, in_b = set(), set()
        for k in range(0, min(len(a), len(b)) // step * step, step):
            for i, j in ((k, k), (len(a) - k - step, len(b) - k - step)):
                if a[i : i + step] == b[j : j + step]:
                    in_a.update(range(i, i + step))
                    in_b.update(range(j, j + step))
        want = 1 if a == b else min(len(in_a), len(in_b)) / max(len(a), len(b), 1)
        assert fingerprints.likeness(*(fingerprints.fingerprint(t.decode()) for t in (a, b))) == pytest.approx(want)


def test_license_notices(spark):
    texts = [None, "", "Under the MIT  License; see CC-BY 4.0. mit license", "licensed under the GNU General Public License, version 3", "with no notice"]
    rows = {r.doc_id: r for r in license_scan.scan(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (0, 0, None, "", 0.0)
    assert (rows[2].n_words, rows[2].n_base, rows[2].first_word, rows[2].last_word) == (11, 3, 2, 9)
    assert (rows[2].base_labels, rows[2].labels) == ("cc-by,mit", "cc-by,cc-by-4.0,mit")
    assert (rows[3].base_labels, rows[3].labels) == ("gpl", "gpl,gpl-3")


def test_license_notices_of_rows_without_an_id_of_their_own(spark):
    rows = [(7, "the MIT License"), (7, "the MIT License"), (7, "GPL v3 or"), (None, "see the Apache License 2.0"), (None, None)]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(((r.doc_id or 0, r.n_words, r.n_base, r.labels) for r in found)) == [
        (0, 0, 0, ""), (0, 6, 1, "apache,apache-2.0"), (7, 3, 0, "gpl-3"), (7, 3, 1, "mit"), (7, 3, 1, "mit"),
    ]


def test_every_license_rule_finds_its_words_on_separate_lines(spark):
    plain = {"(?: (?:version|v|only))?": " version", "(?: | v|v)": " ", "(?: 0)?": "", "(?: only| or later)?": "",
             "(?:ative)?": "", "[cs]": "s", " ?": " "}
    texts, labels = [], []
    for _, _, pattern, label, _, _ in license_scan.signatures():
        text = pattern
        for part, words in plain.items():
            text = text.replace(part, words)
        assert re.fullmatch(pattern, text)
        texts.append(text.replace(" ", " \n"))
        labels.append(label)
    rows = license_scan.scan(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert [texts[r.doc_id] for r in rows if labels[r.doc_id] not in r.labels.split(",")] == []


def test_secrets_follow_constants_to_sensitive_names():
    # All credentials here are made up for the test.
    text = 'key = "q8Zr+Lw02xKd91"\ndb_passphrase = key\ntitle: "Some ordinary words"\n🙂 token = abc\npassword: hunter22'
    found = [(kind, text[start:end]) for kind, start, end, _ in secret_scan.findings(text)]
    assert found == [("literal", "q8Zr+Lw02xKd91"), ("assign", "password: hunter22")]
    assert [f[0] for f in secret_scan.findings("AKIA" + "A1" * 8 + " " + "0a" * 12)] == ["access", "hex"]
    assert secret_scan.findings("a = b\nb = a\npassword_hint = a") == []


def literals(text):
    return [text[start:end] for kind, start, end, _ in secret_scan.findings(text) if kind == "literal"]


def test_secrets_follow_names_that_are_assigned_again():
    # All credentials here are made up for the test.
    one, two, three = "q8Zr+Lw02xKd91", "Vb7/tQe55mNc30", "Hs4+uYp18gJf62"
    assert literals(f'k = "{one}"\ndb_pwd = k\nk = "{two}"') == [one]
    assert literals(f'k = "{one}"\ndb_pwd = k\nk = "{two}"\ndb_pwd = k\nk = "{three}"') == [one, two]
    assert literals(f'k = c\ndb_pwd = k\nk = d\ndb_pwd = k\nc = "{one}"\nd = "{two}"\nd = "{three}"') == [one, two]
    assert literals(f'k = k\nk = k\ndb_pwd = k\nk = "{one}"') == [one]
    assert literals(f'a = b\nb = a\ndb_pwd = a\nb = "{one}"') == [one]
    assert literals(f'k = "{one}"\nk = None\ndb_pwd = k') == [one]


@pytest.mark.parametrize("declaration", [
    "db_pwd: str = {}", "const dbPwd: string = {};", "let db_pwd: &'static str = {};", "val dbPwd: String? = {}", "db_pwd: Optional[str]={}",
    "db_pwd: str | None = {}", "dbPwd?: string = {}", "let db_pwd: Option<&str> = {}", "db_pwd: Final[Optional[str]] = {}", "note: see db_pwd = {}",
    "db_pwd: {}", "db_pwd = {}",
])
def test_secrets_in_typed_declarations(declaration):
    # The credential is made up for the test.
    secret = "q8Zr+Lw02xKd91"
    assert literals(declaration.format(f'"{secret}"')) == [secret]
    assert literals(f'k: str = "{secret}"\n' + declaration.format("k").replace("]=k", "] = k")) == [secret]


def test_a_bare_value_with_equals_signs_is_no_type():
    # The credential is made up for the test.
    assert literals("db_pwd: q8ZrLw02=xKd91==") == ["q8ZrLw02=xKd91=="]


def test_language_of_texts_not_learned_from(spark):
    words = {"en": "the and thing with house", "de": "der und schön für größe"}
    texts = [(i, lang, " ".join(words[lang].split()[(i * k) % 5] for k in range(2, 40))) for i in range(120) for lang in words]
    rows = spark.createDataFrame([(n, lang, text) for n, (_, lang, text) in enumerate(texts)] + [(998, None, "123 ..."), (999, "en", None)],
                                 "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in language_id.identify(rows, language_id.train(rows.where("doc_id < 120"))).collect()}
    assert all(got[n].lang_pred == lang for n, (_, lang, _) in enumerate(texts) if n >= 120)
    assert (got[998].lang_pred, got[999].lang_pred, got[999].score) == ("und", "und", 0.0)
    assert language_id.identify(rows, language_id.train(rows.where("false"))).first().lang_pred == "und"


def test_quality_rules_learn_from_labels(spark):
    good = [" ".join(f"word{(i * k) % 97}" for k in range(1, 60)) for i in range(1, 81)]
    texts = [*good, *[t.upper().replace(" ", "### ") for t in good], None, ""]
    documents = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 160, 2)], "doc_id long, quality int")
    rules = quality_rules.learn(documents, labels)
    scores = {r.doc_id: r.score for r in quality_rules.score_documents(documents, rules).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i < 80) for i in range(1, 160, 2))
    assert quality_rules.learn(documents, labels.where("false")).weights == ()


def test_mixing_keeps_every_document_and_meets_the_limit(spark):
    rows = [(i, "large" if i < 900 else "small" if i < 1000 else None, "a b c d") for i in range(1001)] + [(2000, "silent", None)]
    mixed = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_repeats=30.0)
    read, tokens = defaultdict(int), defaultdict(int)
    for row in mixed.collect():
        read[row.doc_id] += 1
        tokens[row.source] += row.tokens
        assert 0 <= row.position <= 1
    assert set(read) == {r[0] for r in rows}
    assert tokens["large"] == 3600 and tokens["silent"] == 0
    assert 28 * 4 <= tokens[""] <= 30 * 4 and 400 < tokens["small"] < 3600


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "no scheme", "http://WWW.Example.com/en/1", "http://m.example.com/en/1?x=/fr/", "https://a.net/es/2#top", "http://com", "http://poker-casino.org/bonus", "http://library.org/catalog/maps"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_filter.judge(pages, url_filter.PAGE_RULES).orderBy("page_id").collect()]
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[3] == ("m.example.com", "/en/1", "example.com/en/", "block")
    assert got[4] == ("a.net", "/es/2", "net/es/", "block")
    assert got[5][:3] == ("com", "", None)
    assert [g[3] for g in got[6:]] == ["block", "allow"]


def test_a_phrase_ends_where_its_last_word_ends(spark):
    # U+0085 is a line separator to regular expressions, but belongs to the word here.
    texts = [(1, "MIT License\u0085"), (2, "MIT License"), (3, "the MIT License\n"), (4, "MIT\u0085 License")]
    found = license_scan.scan(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {row.doc_id: row.n_base for row in found.collect()} == {1: 0, 2: 1, 3: 1, 4: 0}


def test_base_license_phrases_equal_a_plain_search(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng = random.Random(11)
    parts = ["GNU", "general", "Public", "license", "LICENSE", "Apache", "cc", "BY", "mit", "licenses", "é", "x1"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "-", ", ", "_", "\x85"]) for _ in range(40)) for _ in range(200)]
    texts += [None, "", "MIT License", "mit license " * 500]
    rows = {row.doc_id: row for row in license_scan.scan(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (at, label) for phrase, label in phrases.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want
        assert {x for _, x in places} <= set(row.labels.split(","))


def test_url_rules_equal_a_plain_search(spark):
    rng = random.Random(12)
    hosts = ["com", "Example.com", "www.example.COM", "a.www.example.com", "badexample.com", "x.net", "net", "net.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/a?b=/es/", "/es/1#/fr/", "/fr/", "?/en/", "#x", "/EN/"]
    urls = [rng.choice(["http://", "https://", "://", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {row.page_id: row for row in url_filter.judge(pages, url_filter.PAGE_RULES).collect()}
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    for i, url in enumerate(urls):
        rest = url.partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [
            rule for rule in rules
            if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
        ]
        rule = max(fits, key=len, default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == rules[rule] if rule else rows[i].verdict in ("allow", "block")
