"""Text quality: a small convolutional network over the bytes of a document.

A document's UTF-8 bytes are read in overlapping chunks that cover all of it.
Each learned filter gives one response per chunk, the largest response of a
filter over all chunks is kept (max pooling), and a logistic unit combines the
pooled responses into the probability that the document is good text.

A byte enters with a mark that says whether the four bytes ending at it repeat
the four bytes some 3 to 40 positions earlier; no filter over byte values alone
could see that a word is stuttered, whatever the word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.corpus import slices, training_texts

CHUNK = 16  # bytes that a filter sees at once
STRIDE = 8  # so that neighbouring chunks share half of their bytes
FILTERS = 12
WIDTH = 8  # numbers that stand for one byte
LAGS = range(3, 41)
PAD = 512  # stands for "past the end"; one row more than byte x repeated


@dataclass
class ByteNetwork:
    """embedding: symbol -> WIDTH; filters: (CHUNK, WIDTH, FILTERS); then one logistic unit."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.weights, self.offset]

    def tables(self) -> np.ndarray:
        """For each place in a chunk and each symbol, what it adds to each filter."""
        table = np.einsum("sw,kwf->ksf", self.embedding, self.filters).astype(np.float32)
        table[:, PAD] = 0
        return table


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of symbols, and where the chunks of each text begin.

    Each text takes a whole number of strides plus one chunk of padding, so
    that chunks cover its last byte and never reach into the next text.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    strides = np.array([max(1, -(-len(b) // STRIDE)) for b in raw], np.int64)
    places = strides * STRIDE + CHUNK
    begins = np.concatenate([[0], np.cumsum(places)])
    joined = b"".join(b.ljust(int(n), b"\0") for b, n in zip(raw, places, strict=True))
    data = np.frombuffer(joined, np.uint8)
    repeated = np.zeros(len(data), bool)
    # The first bytes of a text have nothing before them to repeat, whatever text comes before.
    early = begins[:-1, None] + np.arange(LAGS[-1] + 3)
    for lag in LAGS:
        same = data[lag:] == data[:-lag]
        same[1:] &= same[:-1]
        same[2:] &= same[:-2]
        alone = early[:, : lag + 3].ravel() - lag
        same[alone[(alone >= 0) & (alone < len(same))]] = False
        repeated[lag:] |= same
    out = data.astype(np.int16)
    out[repeated] += 256
    for b, at in zip(raw, begins, strict=False):
        out[at + len(b) : at + -(-max(len(b), 1) // STRIDE) * STRIDE + CHUNK] = PAD
    return out, np.column_stack([begins[:-1], strides])


def _chunks(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every chunk, and the number of each text's first chunk."""
    counts = begins[:, 1]
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    return np.repeat(begins[:, 0], counts) + within * STRIDE, first


def _responses(symbols: np.ndarray, at: np.ndarray, table: np.ndarray, bias: np.ndarray) -> np.ndarray:
    out = np.repeat(bias[None].astype(np.float32), len(at), axis=0)
    for k in range(CHUNK):
        out += table[k][symbols[at + k]]
    return out


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(network: ByteNetwork, texts: list[str], table: np.ndarray | None = None) -> np.ndarray:
    """The network's probability for each text; an empty text is one chunk of padding."""
    table = network.tables() if table is None else table
    out = np.empty(len(texts))
    for a, b in slices(texts):
        symbols, begins = _symbols(texts[a:b])
        at, first = _chunks(begins)
        pooled = np.maximum.reduceat(_responses(symbols, at, table, network.bias), first, axis=0)
        out[a:b] = _probability(np.tanh(pooled) @ network.weights + network.offset[0])
    return out


def _untrained(rng: np.random.Generator) -> ByteNetwork:
    """Small random numbers; bytes begin with the kinds of character that they are."""
    kinds = np.zeros((PAD + 1, WIDTH))
    for s in range(PAD):
        c = s % 256
        kinds[s] = [
            97 <= c <= 122, 65 <= c <= 90, 48 <= c <= 57, c in (9, 10, 13, 32), 33 <= c <= 47 or 58 <= c <= 64,
            91 <= c <= 96 or 123 <= c <= 126, c >= 128, s >= 256,
        ]
    return ByteNetwork(
        kinds + rng.normal(0, 0.05, kinds.shape),
        np.repeat(rng.normal(0, 0.25, (1, WIDTH, FILTERS)), CHUNK, axis=0) + rng.normal(0, 0.02, (CHUNK, WIDTH, FILTERS)),
        np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1),
    )


def fit(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train on labelled texts by Adam; both labels weigh the same in total.

    With one label only, or none, the network stays near one half.
    """
    rng = np.random.default_rng(seed)
    network = _untrained(rng)
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        network.weights[:] = 0
        return network
    share = labels.mean()
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    params = network.parameters()
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    steps = max(epochs, -(-1500 * batch // len(texts))) * -(-len(texts) // batch)
    order: np.ndarray = np.empty(0, int)
    for step in range(1, steps + 1):
        if len(order) < min(batch, len(texts)):
            order = rng.permutation(len(texts))
        chosen, order = order[:batch], order[batch:]
        symbols, begins = _symbols([texts[i] for i in chosen])
        at, first = _chunks(begins)
        responses = _responses(symbols, at, network.tables(), network.bias)
        pooled = np.maximum.reduceat(responses, first, axis=0)
        hidden = np.tanh(pooled)
        slope = (_probability(hidden @ network.weights + network.offset[0]) - labels[chosen]) * weigh[chosen] / len(chosen)
        back = slope[:, None] * network.weights * (1 - hidden**2)
        # Only the chunk with the largest response passes its gradient on.
        ends = np.append(first[1:], len(at))
        best = np.array([a + responses[a:b].argmax(axis=0) for a, b in zip(first, ends, strict=True)])
        seen = symbols[at[best][..., None] + np.arange(CHUNK)]  # (text, filter, place)
        inputs = network.embedding[seen] * (seen != PAD)[..., None]
        to_embedding = np.zeros_like(network.embedding)
        np.add.at(to_embedding, seen, np.einsum("nf,kwf->nfkw", back, network.filters))
        to_embedding[PAD] = 0
        grads = [
            to_embedding, np.einsum("nf,nfkw->kwf", back, inputs), back.sum(axis=0),
            slope @ hidden + 1e-4 * network.weights, np.array([slope.sum()]),
        ]
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m, s in zip(params, grads, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def fit_on_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int = 4000) -> ByteNetwork:
    """Train on the whole texts of at most `rows` labelled documents, drawn by a hash of their key.

    The bound holds for training alone. See `training_texts` for what is drawn.
    """
    sample = training_texts(docs, labels, key, text, label, rows).toPandas().sort_values(["draw", "text"], kind="stable")
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """The probability, 0 to 1, that a text is good; a null text counts as empty.

    A score depends on its text alone, so repeated rows get equal scores.
    """
    table = network.tables()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(network, texts.fillna("").tolist(), table))

    return score(text)
