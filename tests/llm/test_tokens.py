"""Token ids, bit-packed files and sequence packing."""

import os
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from triplake.llm import packing, token_files
from triplake.llm.corpus import import_on_workers
from triplake.llm.token_ids import Encoder, default_tokenizer, encoder

TEXTS = ["", None, "One  two\n\n three's 'quoted' x", " ", "<|endoftext|>", "word " * 3000, "same", "same", "déjà vu\t\r 1st"]


@cache
def plain_tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\t\x0b\x85ab's.,1é<|", max_size=40))
def test_ids_equal_those_of_the_whole_text(text):
    tokens = encoder(default_tokenizer())
    ids = np.frombuffer(tokens.encode([text])[0], "<u4").tolist()
    assert ids == [*plain_tokenizer().encode(text, add_special_tokens=False).ids, 2]


def test_words_are_merged_once_whatever_follows_them():
    tokens = Encoder(default_tokenizer())
    texts = ["a word. word, word\nword", "a word! word.\nword; word"]
    got = [np.frombuffer(x, "<u4").tolist() for x in tokens.encode(texts)]
    assert got == [[*plain_tokenizer().encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert sorted(w for w in tokens.words if "word" in w) == [" word", "word"]


def test_names_of_added_tokens_get_their_own_ids():
    texts = ["a <|endoftext|> b", "plain", "<|endoftext|>", "<|endoftext|", "", "x<|endoftext|><|endoftext|>"]
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder(default_tokenizer()).encode(texts)]
    assert got == [[*plain_tokenizer().encode(t, add_special_tokens=False).ids, 2] for t in texts]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    data = token_files.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (token_files.unpack(data, bits, 1001) == ids).all()


def test_file_gives_any_stretch_of_ids(tmp_root, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    rng = np.random.default_rng(4)
    parts = [rng.integers(0, 50_000, n).astype("<u4") for n in (0, 250, 1, 99, 700)]
    path = os.path.join(tmp_root, "x.ids")
    token_files.write_file(path, ((i or None, p.tobytes()) for i, p in enumerate(parts)), 50_000)
    every, file = np.concatenate(parts), token_files.TokenFile(path)
    for a, b in ((0, 0), (0, 1050), (99, 101), (350, 1049)):
        assert (file.ids(a, b) == every[a:b]).all()
    back = list(file.documents())
    assert [k for k, _, _ in back] == [None, 1, 2, 3, 4]
    assert all((x == p).all() for (_, _, x), p in zip(back, parts, strict=True))


def _table(spark):
    import_on_workers(spark)
    ids = [5, 3, 9, 1, None, 2, 7, 7, 4]
    return spark.createDataFrame(list(zip(ids, TEXTS, range(9), strict=True)), "id long, text string, start int")


def test_files_hold_the_documents_in_key_order(spark):
    table = _table(spark)
    files = token_files.write_token_files(table, "id", "text", default_tokenizer())
    got = token_files.read_token_files(files).toPandas().sort_values("start")
    assert got["key"].isna().tolist() == [True] + [False] * 8
    assert got["key"].dropna().is_monotonic_increasing
    assert (got["start"].to_numpy() == got["n_tokens"].cumsum().to_numpy() - got["n_tokens"].to_numpy()).all()
    want = sorted(crc32(x) for x in encoder(default_tokenizer()).encode(TEXTS))
    assert sorted(got["ids_crc32"]) == want
    empty = token_files.write_token_files(table.limit(0), "id", "text", default_tokenizer())
    assert token_files.read_token_files(empty).count() == 0


def test_packing_keeps_every_token_once(spark):
    table = _table(spark)
    got = packing.pack_documents(table, "id", "text", default_tokenizer(), capacity=64).toPandas()
    lengths = [len(x) // 4 for x in encoder(default_tokenizer()).encode(TEXTS)]
    assert got["length"].sum() == sum(lengths) and got["length"].between(1, 64).all()
    assert len(got) == sum(-(-n // 64) for n in lengths)
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *one["length"].cumsum()[:-1]] and one["length"].sum() <= 64
    assert packing.pack_documents(table.limit(0), "id", "text", default_tokenizer()).count() == 0


def test_packing_wastes_little():
    lengths = np.sort(np.random.default_rng(5).integers(1, 1000, 4000))[::-1]
    sequence, _ = packing.sum_of_squares(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert sequence.max() + 1 <= 1.02 * lengths.sum() / 1024
