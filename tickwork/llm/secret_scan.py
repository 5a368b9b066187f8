"""Find credentials left in texts, by pattern and by the names they are assigned to.

Two searches run over each text:

* **Patterns**: assignments to a few well-known names (``assign``), cloud access keys
  (``access``) and long hexadecimal strings (``hex``).
* **Assignments**: source and configuration syntax is lexed into name-literal pairs. A
  name may take its value from another name (``key = "..."``, later ``password = key``),
  so constants are followed to the literal assigned last before the place of use. A literal counts (``literal``) if the name it
  reaches says that it is secret and it looks like a secret, not like a placeholder.

Positions are in code points, the end exclusive. A null text has no findings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 0.9,
    "credential": 0.9, "credentials": 0.9, "privatekey": 0.9, "accesskey": 0.9, "authkey": 0.9, "signingkey": 0.9,
    "auth": 0.6, "bearer": 0.8, "connectionstring": 0.8,
}
HINT = re.compile("|".join(["pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer", "connection"]))
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|none|null|true|false|todo|change.?me|your.*|example.*|test|dummy|<.*>|\$\{.*\}|%.*%)$")

#: A declared type, such as ``str``, ``Optional[str]``, ``&'static str``, ``String?`` or ``string | null``.
TYPE_NAME = r"""(?:&(?:'\w{1,99} )?(?:mut )?)?[A-Za-z_][\w.:]{0,99}(?:<[^<>=\n]{0,99}>|\[[^=\n\]]{0,99}\]{1,9})?(?:\[\])?[?!]?"""
TYPE = rf"{TYPE_NAME}(?:[ \t]?\|[ \t]?{TYPE_NAME}){{0,9}}"

#: A name, an assignment sign, perhaps after a type, and a quoted or bare value.
#: Behind a type, a bare value needs spaces around the sign, as ``=`` may also be part of a value.
PAIR = re.compile(
    r"""(?<![\w.-])["']?([A-Za-z_][\w.-]{0,99})["']?"""
    rf"""(?:\??:[ \t]{{0,9}}{TYPE}(?:[ \t]{{0,9}}=(?=[ \t]{{0,9}}["'])|[ \t]{{1,9}}=(?=[ \t]))|[ \t]*(?::=|=>|=(?!=)|:))[ \t]*"""
    r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z0-9_+/.=-]+))""",
    re.ASCII,
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
MIN_LITERAL, MIN_SCORE = 6, 0.5

FINDINGS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

Span = tuple[int, int]
Finding = tuple[str, int, int, float]


def name_score(name: str) -> float:
    """How surely the value of ``name`` is secret: its parts, alone and in pairs, looked up."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def literal_score(value: str) -> float:
    """How much a literal looks like a secret: long and varied, no placeholder or prose."""
    if len(value) < MIN_LITERAL or " " in value or PLACEHOLDER.match(value):
        return 0.0
    bits = sum(n / len(value) * math.log2(len(value) / n) for n in Counter(value).values()) * len(value)
    return min(1.0, 0.4 + bits / 100)


def followed(pairs: list[tuple[str, str | None, Span]]) -> Iterator[tuple[str, Span]]:
    """The names that take their value from another name, each with the literal that this leads to.

    A pair is a name, the name it takes its value from or None, and the span of its value. A name
    has the value of its nearest assignment before the place of use, or else of its first one.
    Assignments that lead to no literal are passed over.
    """
    users: dict[str, list[str]] = defaultdict(list)
    literal_of = {name: span for name, source, span in pairs if source is None}
    for name, source, _ in pairs:
        if source is not None:
            users[source].append(name)
    queue = list(literal_of)
    for source in queue:
        for name in users.get(source, ()):
            if name not in literal_of:
                literal_of[name] = literal_of[source]
                queue.append(name)

    places: dict[str, list[int]] = defaultdict(list)
    for i, (name, source, _) in enumerate(pairs):
        if source is None or (source in literal_of and source != name):
            places[name].append(i)
    ends = {i: span for i, (_, source, span) in enumerate(pairs) if source is None}
    for i, (name, source, _) in enumerate(pairs):
        if source is None or source not in literal_of:
            continue
        at, path = i, []
        while at not in ends:
            via = pairs[at][1]
            ends[at] = literal_of[via]  # stands if names lead back to this place
            path.append(at)
            at = places[via][max(bisect_left(places[via], at) - 1, 0)]
        ends.update(dict.fromkeys(path, ends[at]))
        yield name, ends[i]


def assigned_literals(text: str) -> Iterator[Finding]:
    """Literals that reach a sensitive name, directly or through other names."""
    pairs: list[tuple[str, str | None, Span]] = []
    best: dict[Span, float] = {}

    def reach(name: str, span: Span) -> None:
        best[span] = max(best.get(span, 0.0), name_score(name) * literal_score(text[slice(*span)]))

    for pair in PAIR.finditer(text):
        group = next(i for i in (2, 3, 4) if pair[i] is not None)
        named = group == 4 and re.fullmatch(r"[A-Za-z_][\w.-]*", pair[4], re.ASCII)
        pairs.append((pair[1], pair[4] if named else None, pair.span(group)))
        reach(pair[1], pair.span(group))
    for name, span in followed(pairs):
        reach(name, span)
    return (("literal", *span, score) for span, score in best.items() if score >= MIN_SCORE)


def findings(text: str) -> list[Finding]:
    """Everything found in a text, by position."""
    lowered, out = text.lower(), []
    if any(name in lowered for name in ASSIGNED_NAMES):
        out += [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        out += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    out += [("hex", *m.span(), 0.8) for m in HEX.finditer(text)]
    if ("=" in text or ":" in text) and HINT.search(lowered):
        known = [(start, end) for _, start, end, _ in out]
        out += [f for f in assigned_literals(text) if not any(start < f[2] and f[1] < end for start, end in known)]
    return sorted(out, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its ``findings``, each a kind, a span and a score, for every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), f)) for f in findings(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(_FINDING))], names=["doc_id", "findings"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, findings {FINDINGS}")
