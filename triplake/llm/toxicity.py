"""Toxicity: a factorization machine over the hashed terms of a text.

Every term has a weight of its own and a short vector; two terms that occur in
the same text add the product of their vectors to its score. So the machine
can learn that an insult counts for more next to the mention of a group, which
a sum of weights per term cannot say.

The terms of a text are its distinct lower-cased words and the beginnings, of
four to eight letters, of longer words: compounds and inflections of an insult
then share what was learnt of its stem.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.corpus import slices, training_texts

BUCKETS = 1 << 20
FACTORS = 4
STEMS = range(4, 9)
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@dataclass
class TermMachine:
    """offset + sum of weights + sum over pairs of the product of their vectors."""

    offset: float
    weights: np.ndarray  # by bucket
    vectors: np.ndarray  # bucket x FACTORS


def _in_word() -> np.ndarray:
    """Whether a character below 0x3100 belongs to a word; those above all do."""
    return np.array([chr(c).isalnum() or c == 95 for c in range(0x3100)])


_IN_WORD = _in_word()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def terms(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of the distinct terms of each text, in that order.

    `wanted` marks the buckets to look for; others are left out early.
    """
    joined = "\n".join(t.lower().replace("\0", " ") for t in texts)
    codes = np.frombuffer((joined + "\n").encode("utf-32-le", "replace"), np.uint32)
    breaks = np.cumsum([len(t.lower()) + 1 for t in texts]) if texts else np.empty(0, int)
    inside = np.concatenate([[False], _IN_WORD[np.minimum(codes, 0x30FF)] | (codes >= 0x3100)])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is the sum of code x FACTOR^place, from running sums of the whole slice.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes.astype(np.uint64) * _powers(_FACTOR, len(codes)), dtype=np.uint64)])
    back = _powers(_INVERSE, len(codes) + 1)[starts]
    owner = np.searchsorted(breaks, starts, side="right")
    found = []
    for length in (None, *STEMS):
        chosen = slice(None) if length is None else ends - starts > length
        first, last = starts[chosen], ends[chosen] if length is None else starts[chosen] + length
        hashed = (sums[last] - sums[first]) * back[chosen] + np.uint64(0 if length is None else 1)
        hashed ^= hashed >> np.uint64(31)
        bucket = (hashed * np.uint64(_FACTOR) >> np.uint64(44)).astype(np.int64)
        who = owner[chosen]
        if wanted is not None:
            keep = wanted[bucket]
            bucket, who = bucket[keep], who[keep]
        found.append(who * BUCKETS + bucket)
    both = np.unique(np.concatenate(found))
    return both // BUCKETS, both % BUCKETS


def _margins(machine: TermMachine, buckets: np.ndarray, first: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The score of each text before the logistic curve, and the sums of its vectors."""
    margins = np.full(len(filled), machine.offset)
    sums = np.zeros((len(filled), FACTORS))
    if len(buckets):
        vectors = machine.vectors[buckets]
        sums[filled] = np.add.reduceat(vectors, first[filled], axis=0)
        own = np.add.reduceat((vectors**2).sum(axis=1), first[filled])
        margins[filled] += np.add.reduceat(machine.weights[buckets], first[filled])
        margins[filled] += 0.5 * ((sums[filled] ** 2).sum(axis=1) - own)
    return margins, sums


def _grouped(owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of each text begin, and which texts have any."""
    counts = np.bincount(owner, minlength=texts)
    return np.cumsum(counts) - counts, counts > 0


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(machine: TermMachine, texts: list[str]) -> np.ndarray:
    wanted = (machine.weights != 0) | (machine.vectors != 0).any(axis=1)
    out = np.empty(len(texts))
    for a, b in slices(texts):
        owner, buckets = terms(texts[a:b], wanted)
        out[a:b] = _probability(_margins(machine, buckets, *_grouped(owner, b - a))[0])
    return out


def _telling(bags: list[np.ndarray], labels: np.ndarray, least: float, most: int) -> np.ndarray:
    """The buckets whose share of texts differs between the labels beyond chance."""
    ones = np.bincount(np.concatenate([b for b, y in zip(bags, labels, strict=True) if y == 1]), minlength=BUCKETS)
    every = np.bincount(np.concatenate(bags), minlength=BUCKETS)
    n, n1 = len(bags), labels.sum()
    share = every / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / (n - n1)))
    z = np.abs(ones / n1 - (every - ones) / (n - n1)) / spread * (every >= 3)
    best = np.argsort(-z, kind="stable")[:most]
    return best[z[best] >= least]


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 15, batch: int = 32, rate: float = 0.05, seed: int = 11) -> TermMachine:
    """Train on term bags by AdaGrad, both labels weighing the same in total.

    Only terms that tell the labels apart in the sample take part, so the many
    ordinary words of a long text do not add up to a verdict.
    """
    rng = np.random.default_rng(seed)
    machine = TermMachine(0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        return machine
    telling = _telling(bags, labels, least=4.0, most=4096)
    known = np.zeros(BUCKETS, bool)
    known[telling] = True
    machine.vectors[telling] = rng.normal(0, 0.01, (len(telling), FACTORS))
    bags = [b[known[b]] for b in bags]
    share = labels.mean()
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    squares_w, squares_v, square_0 = np.full(BUCKETS, 1e-3), np.full((BUCKETS, FACTORS), 1e-3), 1e-3
    for _ in range(max(epochs, -(-600 * batch // len(bags)))):
        order = rng.permutation(len(bags))
        for a in range(0, len(order), batch):
            chosen = order[a : a + batch]
            buckets = np.concatenate([bags[i] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(bags[i]) for i in chosen])
            margins, sums = _margins(machine, buckets, *_grouped(text, len(chosen)))
            slope = (_probability(margins) - labels[chosen]) * weigh[chosen] / len(chosen)
            square_0 += slope.sum() ** 2
            machine.offset -= rate * slope.sum() / np.sqrt(square_0)
            if not len(buckets):
                continue
            at, back = np.unique(buckets, return_inverse=True)
            grad_w = np.bincount(back, slope[text], len(at))
            each = slope[text, None] * (sums[text] - machine.vectors[buckets])
            grad_v = np.column_stack([np.bincount(back, each[:, k], len(at)) for k in range(FACTORS)])
            squares_w[at] += grad_w**2
            squares_v[at] += grad_v**2
            machine.weights[at] -= rate * (grad_w + 1e-4 * machine.weights[at]) / np.sqrt(squares_w[at])
            machine.vectors[at] -= rate * (grad_v + 1e-4 * machine.vectors[at]) / np.sqrt(squares_v[at])
    return machine


def _bag_column(text: Column) -> Column:
    @F.pandas_udf("array<int>")
    def bags(texts: pd.Series) -> pd.Series:
        filled = texts.fillna("").tolist()
        return pd.Series([terms([t])[1].astype(np.int32) for t in filled], dtype=object)

    return bags(text)


def fit_on_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int = 6000) -> TermMachine:
    """Train on the whole texts of at most `rows` labelled documents, drawn by a hash of their key.

    The bound holds for training alone; see `training_texts` for what is drawn.
    The driver gets the hashed terms of the sample, not its texts.
    """
    drawn = training_texts(docs, labels, key, text, label, rows)
    sample = drawn.select("draw", F.xxhash64("text").alias("tie"), "label", _bag_column(F.col("text")).alias("bag")).toPandas()
    sample = sample.sort_values(["draw", "tie"], kind="stable")
    return fit([np.asarray(b, np.int64) for b in sample["bag"]], sample["label"].to_numpy())


def toxicity_score(machine: TermMachine, text: Column) -> Column:
    """The probability, 0 to 1, that a text is toxic; a null text counts as empty.

    A text without terms gets the machine's offset. Works on one row at a time,
    so repeated rows get equal scores and other columns play no part.
    """
    used = np.flatnonzero((machine.weights != 0) | (machine.vectors != 0).any(axis=1))
    packed = (machine.offset, used, machine.weights[used], machine.vectors[used])
    unpacked: list[TermMachine] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not unpacked:  # once per task; full tables are too large to send
            offset, at, weights, vectors = packed
            unpacked.append(TermMachine(offset, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS))))
            unpacked[0].weights[at], unpacked[0].vectors[at] = weights, vectors
        return pd.Series(score_texts(unpacked[0], texts.fillna("").tolist()))

    return score(text)
