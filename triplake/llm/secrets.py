"""Secret scan: credentials in texts, told apart by how many owners have them.

Patterns find credentials by their form. Whether a value is someone's own or an
example that everybody copies shows only in the whole corpus: the hash of each
value is counted over distinct repositories and owners. Long opaque strings
that no pattern knows are reported as well if few owners have them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.session import materialize

ASSIGN, ACCESS, HEX, OPAQUE = "assign", "access", "hex", "opaque"
KINDS = (ASSIGN, ACCESS, HEX, OPAQUE)
_ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_WHOLE = {ACCESS: re.compile(r"AKIA[A-Z0-9]{12,}"), HEX: re.compile(r"[0-9a-f]{32,}")}
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
SHORTEST_ASSIGNED = 8


def _looks_drawn(value: str) -> bool:
    """Letters and digits mixed as in a random key, unlike in words, paths and numbers."""
    digits = sum(map(str.isdigit, value))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False))
    return digits >= 3 and changes >= 6 and len(set(value)) >= 10


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) by start, then kind; places count code points, end exclusive.

    An assignment too short to be a secret still uses up its text, so nothing
    is found inside it. Opaque strings that overlap another finding are left out.
    """
    found = [(ASSIGN, m.start(), m.end(), m[1]) for m in _ASSIGNED.finditer(text) if len(m[1]) >= SHORTEST_ASSIGNED]
    for kind, pattern in _WHOLE.items():
        found += [(kind, m.start(), m.end(), m[0]) for m in pattern.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at = reach = 0
    for m in _OPAQUE.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= m.start() and _looks_drawn(m[0]):
            found.append((OPAQUE, m.start(), m.end(), m[0]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        spans = [
            [{"kind": k, "start": a, "end": b, "value": blake2b(v.encode(), digest_size=16).hexdigest()} for k, a, b, v in find_secrets(t)]
            for t in frame.pop("text").fillna("")
        ]
        yield frame.assign(spans=pd.Series(spans, index=frame.index, dtype=object))


def scan_secrets(docs: DataFrame, key: str, text: str, repository: Column, owner: Column, common: int = 3) -> DataFrame:
    """(key, spans) for every row of `docs`; spans is an array of (kind, start, end, value, own).

    `value` is a hash, never the secret. `own` is true for a value that fewer
    than `common` owners have, and false for one that has been copied more
    widely; it counts once for an owner, however many repositories hold it.
    Opaque strings are kept only if they are someone's own. All others are kept
    whoever has them. `repositories` and `owners` say how many hold the value.
    Rows without text have no spans, repeated rows are kept, and rows without
    an owner share one.
    """
    rows = docs.select(F.col(key).alias("key"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    span = "struct<kind: string, start: int, end: int, value: string>"
    found = rows.mapInPandas(_scan, f"key {kind}, repository string, owner string, spans array<{span}>")
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    held = (
        each.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )
    own = F.col("owners") < common
    place = [F.col(f"span.{name}") for name in ("start", "kind", "end")]
    judged = (
        each.join(held, "value").where(own | (F.col("span.kind") != OPAQUE))
        .select("row", F.struct(place[0], _rank(place[1]), place[1], place[2], "value", own.alias("own"), "repositories", "owners").alias("span"))
        .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("judged"))
    )
    return found.select("row", "key").join(judged, "row", "left").select("key", F.coalesce("judged", F.array()).alias("spans"))


def _rank(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind).alias("rank")


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
