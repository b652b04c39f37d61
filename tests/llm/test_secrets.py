"""Secret scan: spans against a plain reading of the patterns, and the counts of owners. All credentials are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from triplake.llm.secrets import find_secrets, scan_secrets, span_list

ACCESS_KEY = "AKIA" + "MADEUPFORTEST" * 2
DIGEST = hashlib.sha256(b"made up for the test").hexdigest()
OPAQUE_KEY = "zQ4x9Lw2Rt7Vb1Nm8Kp3Hs6"


def plain(text):
    """Every match of the patterns without length bounds, the short ones dropped afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", m.start(), m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda x: (x[1], ("assign", "access", "hex").index(x[0])))


TEXTS = [
    "", "no secret here", f"token = \"{DIGEST}\" and é{DIGEST[:32]}", f"PassWord:{ACCESS_KEY}", "password: token: abcdefgh1", "token=secret=abcdefgh12",
    f"{ACCESS_KEY}{ACCESS_KEY} AKIA AKIAAKIA12345678", "api_key='12345678' apikey=1234567", "ſecret=abcdefghij", "token = " * 3000 + "abcdefgh", DIGEST[:31] + "g" + DIGEST,
]


def test_spans_equal_the_plain_patterns():
    for text in TEXTS:
        assert [x[:3] for x in find_secrets(text) if x[0] != "opaque"] == plain(text)


def test_opaque_strings_beside_known_ones():
    text = f"{OPAQUE_KEY} token={OPAQUE_KEY} {OPAQUE_KEY}"
    assert [x[:3] for x in find_secrets(text)] == [("opaque", 0, 23), ("assign", 24, 53), ("opaque", 54, 77)]
    assert not find_secrets("a/long/path/to/somewhere/2024 an_ordinary_long_identifier 12345678901234567890123")


def test_values_are_judged_by_their_owners(spark):
    rows = [(i, f"token={DIGEST}", "example", f"owner{i % 5}") for i in range(10)]
    rows += [(10 + i, f"mine {OPAQUE_KEY}", f"repository{i}", "one owner") for i in range(6)]
    rows += [(20 + i, OPAQUE_KEY[::-1], "copied", f"owner{i}") for i in range(3)]
    rows += [(30, None, None, None), (30, None, None, None), (None, ACCESS_KEY, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, repository string, owner string").withColumn("spans", F.lit(1))
    got = scan_secrets(docs, "id", "text", F.col("repository"), F.col("owner"))
    seen = {r["key"]: r for r in got.select("key", "spans", span_list(F.col("spans")).alias("list")).collect()}
    assert got.count() == len(rows)
    assert [(s.kind, s.own, s.owners, s.repositories) for s in seen[3].spans] == [("assign", False, 5, 5), ("hex", False, 5, 5)]
    assert [(s.kind, s.own, s.owners, s.repositories) for s in seen[12].spans] == [("opaque", True, 1, 6)]
    assert seen[20].spans == [] and seen[30].list == ""
    assert seen[None].list == f"access:0:{len(ACCESS_KEY)}"
    assert scan_secrets(docs.limit(0), "id", "text", F.col("repository"), F.col("owner")).count() == 0
