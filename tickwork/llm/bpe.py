"""Byte-level BPE encoding and decoding, sharing the work of common word prefixes.

A text is cut into words, and each distinct word is encoded once. Encoding rests
on one property of BPE: the encoding of a prefix is known from its *last token*
alone, because the tokens before it are the encoding of a shorter prefix. So every
node of the trie of all words needs one token id. Visiting the words in sorted
order walks that trie depth first: the path to the last word stays on a stack, and
only the nodes below the common prefix are computed.

Token ids are packed as little-endian unsigned 32-bit integers, the layout of token
files. A null text encodes like an empty one, to no tokens.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tickwork.llm.batches import pieces

#: How byte-level BPE cuts a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words that a Python worker remembers before it starts afresh.
MAX_WORDS_KEPT = 300_000

#: Bytes of text whose words are encoded together, and of ids that are decoded together.
CHUNK_BYTES = 2_000_000


def shown_bytes() -> dict[str, int]:
    """The byte behind each character that tokenizer files write tokens with.

    Printable bytes stand for themselves, the others take the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer file, with its encoder."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        shown, vocab = shown_bytes(), spec["model"]["vocab"]
        self.ids = {bytes(shown[c] for c in token): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.find_words = regex.compile(WORDS).findall
        self.stable: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a few bytes, by applying the earliest merge until none is left."""
        out = [self.ids[data[i : i + 1]] for i in range(len(data))]
        while len(out) > 1:
            ranked = [(self.merges[pair], i) for i, pair in enumerate(zip(out, out[1:])) if pair in self.merges]
            if not ranked:
                break
            (_, merged), i = min(ranked)
            out[i : i + 2] = [merged]
        return out

    def follows(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        known = self.stable.get((left, right))
        if known is None:
            before = b"" if left < 0 else self.tokens[left]
            want = [right] if left < 0 else [left, right]
            known = self.stable[left, right] = self.merge(before + self.tokens[right]) == want
        return known

    def encode_words(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """Tokens of each of the sorted words, by a depth-first walk of their trie."""
        ids, stable, longest = self.ids, self.stable, self.longest
        last = [-1]  # the last token of every prefix on the path, by its length
        previous = b""
        for word in words:
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    before = last[start]
                    fits = stable.get((before, token))
                    if self.follows(before, token) if fits is None else fits:
                        last.append(token)
                        break
            previous, end, out = word, len(word), []
            while end:
                out.append(last[end])
                end -= len(self.tokens[last[end]])
            yield out[::-1]

    def learn(self, words: set[str]) -> None:
        """Encode the words not met before."""
        if len(self.words) > MAX_WORDS_KEPT:
            self.words.clear()
        self.words.update((text, pack([i])) for text, i in self.special.items())
        new = sorted(words.difference(self.words))  # in the order of their UTF-8 bytes
        self.words.update(zip(new, map(pack, self.encode_words(map(str.encode, new)))))

    def cut(self, text: str) -> list[str]:
        """The words of a text; special tokens written out in it stay whole."""
        if not any(s in text for s in self.special):
            return self.find_words(text)
        parts = self.cut_special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.find_words(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        cut = [self.cut(t) for t in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        ids = struct.unpack(f"<{len(packed) // 4}I", packed)
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def pack(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    """One vocabulary per Python worker, kept between tasks."""
    return Vocabulary(tokenizer_json)


def _shared_file(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """The tokenizer file, read where the job is planned, so that executors need no copy of it."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the packed token ``ids`` of every document."""
    shared = _shared_file(documents.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(shared.value)
        for batch in batches:
            for part in pieces(batch, 1, CHUNK_BYTES):
                ids = bpe.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the packed ids stand for; null ids count as none."""
    shared = _shared_file(tokens.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(shared.value)
        for batch in batches:
            for part in pieces(batch, 1, CHUNK_BYTES):
                texts = [bpe.decode(ids or b"") for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")
