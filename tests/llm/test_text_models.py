"""The quality network and the toxicity machine, on texts made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplake.llm import quality, toxicity
from triplake.llm.corpus import import_on_workers, training_texts

WORDS = "river stone walks under bright morning light while children carry bread home past the old mill".split()


def _texts(n, spoil, seed):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, n)
    texts = [" ".join(rng.choice(WORDS, 60)) for _ in range(n)]
    return [spoil(t, rng) if y else t for t, y in zip(texts, labels, strict=True)], labels


def test_quality_network_finds_stuttered_words_it_has_never_seen():
    def stutter(text, rng):
        made = "".join(rng.choice(list("bdfgklmnprst"), 6))
        return text[:150] + (" " + made) * 12

    texts, spoilt = _texts(300, stutter, 1)
    network = quality.fit(texts[:200], 1 - spoilt[:200])
    right = (quality.score_texts(network, texts[200:]) >= 0.5) == (spoilt[200:] == 0)
    assert right.mean() > 0.95


def plain_score(network, text):
    """One chunk after the other, as the network is defined."""
    raw = text.encode()
    repeats = [any(i - lag >= 3 and raw[i - 3 : i + 1] == raw[i - lag - 3 : i - lag + 1] for lag in quality.LAGS) for i in range(len(raw))]
    symbols = [b + 256 * r for b, r in zip(raw, repeats, strict=True)]
    best = np.full(quality.FILTERS, -np.inf)
    for at in range(0, max(1, len(raw)), quality.STRIDE):
        chunk = symbols[at : at + quality.CHUNK]
        best = np.maximum(best, network.bias + sum(network.embedding[s] @ network.filters[k] for k, s in enumerate(chunk)))
    return 1 / (1 + np.exp(-(np.tanh(best) @ network.weights + network.offset[0])))


def test_quality_scores_equal_a_plain_loop_whatever_texts_are_beside():
    texts = ["One short sentence.", "One short sentence.", "", "la la la la la", "la la la la la", "é\0\0\0\0\0\0\0\0\0", "a" * 100, "tail", "tail"]
    network = quality._untrained(np.random.default_rng(3))
    network.weights *= 20
    want = [plain_score(network, t) for t in texts]
    assert np.allclose(quality.score_texts(network, texts), want, atol=1e-4)
    assert np.allclose(quality.score_texts(network, texts[::-1]), want[::-1], atol=1e-4)


def test_training_texts_are_drawn_by_key(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * (20_000 if i == 7 else 1)) for i in range(40)] + [(40, None), (None, "x")], "id long, body string")
    labels = spark.createDataFrame([(i, int(i % 4 == 3), 0) for i in range(45)] + [(0, None, 0), (7, 1, 0), (None, 1, 0)], "id long, good int, draw int")
    every = training_texts(docs, labels, "id", "body", "good", 1000).toPandas()
    assert len(every) == 40 and every["label"].sum() == 10 and every["text"].str.len().max() > 100_000
    some = training_texts(docs, labels, "id", "body", "good", 8).toPandas()
    assert 4 <= len(some) <= 8 and set(some["text"]) <= set(every["text"])
    for module in (quality, toxicity):
        assert module.fit_on_sample(docs.limit(0), labels, "id", "body", "good")


def test_toxicity_machine_learns_a_pair_of_terms():
    """An insult (made up) is toxic next to a group's name only; either alone is harmless."""
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for _ in range(900):
        insult, group = rng.integers(0, 2, 2)
        texts.append(" ".join([*rng.choice(WORDS, 30), *["grobnik"] * insult, *["valdorians"] * group]))
        labels.append(insult & group)
    bags = [toxicity.terms([t])[1] for t in texts[:700]]
    machine = toxicity.fit(bags, np.array(labels[:700]), epochs=30)
    found = toxicity.score_texts(machine, texts[700:]) >= 0.5
    assert (found == np.array(labels[700:])).mean() > 0.97


def test_terms_do_not_depend_on_the_texts_beside_them():
    texts = ["One two", "", "two. Überlingen two", "one\0two"]
    owner, bucket = toxicity.terms(texts)
    for i, text in enumerate(texts):
        assert sorted(bucket[owner == i]) == sorted(toxicity.terms([text])[1])
    assert len(toxicity.terms([])[0]) == 0


@pytest.mark.parametrize("module", [quality, toxicity])
def test_scores_of_odd_rows(spark, module):
    import_on_workers(spark)
    rows = [(1, None, "a"), (2, "", "b"), (3, "word " * 30_000, "c"), (4, "word", "d"), (4, "word", "d")]
    table = spark.createDataFrame(rows, "id int, text string, score string")
    if module is quality:
        column = quality.quality_score(quality._untrained(np.random.default_rng(3)), F.col("text"))
    else:
        column = toxicity.toxicity_score(toxicity.fit([], np.array([])), F.col("text"))
    got = table.select("id", column.alias("p")).orderBy("id").toPandas()
    assert len(got) == 5 and got["p"].between(0, 1).all()
    assert got["p"][0] == got["p"][1] and got["p"][3] == got["p"][4]
    assert table.limit(0).select(column).count() == 0
