"""Name the language of a text with a small convolutional network over its bytes.

Filters of several widths slide over the bytes, the strongest response of each filter in a
window is kept, and a softmax layer turns these into a probability for every language. The
network is trained with numpy on labelled windows and applied, in batches of fixed-length
windows, to the whole of every text. A text's probabilities are the mean over its windows,
weighted by the bytes in them.

A text that is null or holds no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwork.llm.batches import chunks

#: Bytes in a window.
WINDOW = 512

#: Widths of the filters, at most 4 bytes, and how many there are of each.
WIDTHS, FILTERS = (2, 3, 4), 8

#: Most texts of one language that the network learns from; one window of each is used.
TEXTS_PER_LANGUAGE = 1_500

EPOCHS, BATCH, RATE = 4, 32, 0.01

#: Windows whose responses are held at once.
WINDOWS_AT_ONCE = 16

#: Characters of text that are cut into windows together.
CHUNK_CHARS = 2_000_000

#: The code of every byte: letters without case, one code for digits, one for all other
#: ASCII, and one for each byte of longer characters.
CODES = np.full(256, 27, np.uint8)
CODES[ord("a") : ord("z") + 1] = CODES[ord("A") : ord("Z") + 1] = np.arange(26)
CODES[ord("0") : ord("9") + 1] = 26
CODES[128:] = np.arange(28, 156)
SYMBOLS = 156


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coded windows over whole texts, the index of each one's text, and the bytes in each."""
    data = [t.encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(d) // WINDOW)) for d in data])
    padded = b"".join(d.ljust(n * WINDOW) for d, n in zip(data, counts))
    coded = CODES[np.frombuffer(padded, np.uint8)].reshape(-1, WINDOW)
    sizes = np.full(len(coded), WINDOW)
    sizes[np.cumsum(counts) - 1] = [len(d) - (n - 1) * WINDOW for d, n in zip(data, counts)]
    return coded, np.repeat(np.arange(len(texts)), counts), np.maximum(sizes, 1)


@dataclass
class Network:
    """The weights of the network and the languages it tells apart."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: offset x code x filter
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> Network:
        sizes, total = [(w, SYMBOLS, FILTERS) for w in WIDTHS], len(WIDTHS) * FILTERS
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(languages, [small(*s) for s in sizes], np.zeros(total, np.float32), small(total, len(languages)),
                   np.zeros(len(languages), np.float32))

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What the first and the next pair of bytes add to the response of every filter."""
        first, second = [], []
        for weights in self.filters:
            offsets = [*weights, *np.zeros((4 - len(weights), SYMBOLS, FILTERS), np.float32)]
            first.append(offsets[0][:, None] + offsets[1])
            second.append(offsets[2][:, None] + offsets[3])
        return tuple(np.concatenate(x, axis=2).reshape(SYMBOLS**2, -1) for x in (first, second))

    def responses(self, coded: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The response of every filter at every place of every window."""
        pairs = coded[:, :-1].astype(np.intp) * SYMBOLS + coded[:, 1:]
        out = np.take(tables[0], pairs[:, :-2], axis=0, mode="clip")
        out += np.take(tables[1], pairs[:, 2:], axis=0, mode="clip")
        return out

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.dense + self.dense_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, coded: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Minimise the cross-entropy with Adam."""
        weights = [*self.filters, self.bias, self.dense, self.dense_bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(len(coded)), -(-len(coded) // BATCH)):
                step += 1
                for w, (mean, square), slope in zip(weights, moments, self.slopes(coded[rows], labels[rows])):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def slopes(self, coded: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients, in the order filters, bias, dense weights, dense bias."""
        responses = self.responses(coded, self.tables())
        where = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, where[:, None], axis=1)[:, 0]
        active = np.maximum(pooled + self.bias, 0)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.dense.T) * (active > 0)
        out, rows = [], np.arange(len(coded))[:, None]
        for i, weights in enumerate(self.filters):
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            slope = np.zeros_like(weights)
            for offset in range(len(weights)):
                np.add.at(slope[offset], (coded[rows, where[:, part] + offset], np.arange(FILTERS)), back[:, part])
            out.append(slope)
        return [*out, back.sum(axis=0), active.T @ error, error.sum(axis=0)]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities of the languages for whole texts."""
        coded, owner, sizes = windows(texts)
        tables = self.tables()
        out = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(coded), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            np.add.at(out, owner[part], self.probabilities(self.responses(coded[part], tables).max(axis=1)) * sizes[part, None])
        return out / out.sum(axis=1, keepdims=True)


def labelled_windows(labelled: DataFrame) -> pd.DataFrame:
    """A piece of text and its ``lang`` for at most ``TEXTS_PER_LANGUAGE`` texts of each language.

    The pieces start anywhere in their texts. Frequent languages are thinned before
    anything is gathered, so the driver gets about the same number of rows for any corpus.
    """
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(1.5 * TEXTS_PER_LANGUAGE / n)) for k, n in counts.items()], F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1
    rows = labelled.where(draw < share).select("lang", F.substring("text", start, F.lit(WINDOW)).alias("text"))
    return rows.toPandas().groupby("lang").head(TEXTS_PER_LANGUAGE)


def train(labelled: DataFrame, seed: int = 0) -> Network | None:
    """A network for the languages of ``labelled`` (``doc_id``, ``text``, ``lang``); none without labels."""
    labelled = labelled.where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    examples = labelled_windows(labelled.select("doc_id", "text", "lang"))
    if examples.empty:
        return None
    rng = np.random.default_rng(seed)
    examples = examples.sort_values(["lang", "text"])  # the same network for any order of the rows
    languages = sorted(examples["lang"].unique())
    data = [t.encode("utf-8", "replace")[:WINDOW].ljust(WINDOW) for t in examples["text"]]
    coded = CODES[np.frombuffer(b"".join(data), np.uint8)].reshape(-1, WINDOW)
    network = Network.new(languages, rng)
    network.fit(coded, np.searchsorted(languages, examples["lang"]), rng)
    return network


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every document."""
    none = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return documents.select("doc_id", none.alias("best")).select("doc_id", "best.*")
    names = np.array(network.languages, dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [network.predict(part) for part in chunks(texts.tolist(), CHUNK_CHARS)]
            chances = np.concatenate([np.zeros((0, len(names))), *parts])
            yield pd.DataFrame({"lang_pred": names[chances.argmax(axis=1)], "score": chances.max(axis=1)})

    best = F.when(has_letters(F.col("text")), predict(F.coalesce("text", F.lit("")))).otherwise(none)
    return documents.select("doc_id", best.alias("best")).select("doc_id", "best.*")
