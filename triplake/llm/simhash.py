"""Near-duplicate texts by SimHash fingerprints and a covering code.

A fingerprint has a bit set if more than half of the text's word shingles have
it set in their hash. Texts are linked if their fingerprints differ in few
bits. Candidates come from anchors, the words of a covering code: every
fingerprint has an anchor within the code's radius, so two fingerprints that
differ in t bits meet at an anchor if each visits all anchors within
radius + t.

The code is applied to the two 32-bit halves of a fingerprint. Of up to three
differing bits at most one lies in one of the halves, so t is 1 there. Each half has 31 bits
in a perfect Hamming code of radius 1 and one bit that anchors keep as it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.session import materialize

SEED = 42
MAX_BITS = 3  # what two halves with one differing bit in either can guarantee
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint; a text without words has 0.

    Words are what ASCII white space separates, with A-Z lower-cased. A text
    shorter than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest as digest

    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    begins = np.concatenate([[0], ends[: len(words) - size] + 1]).tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins, ends[size - 1 :].tolist(), strict=True)], "<u8")
    # Sums of up to 255 hashes fit into one byte per bit.
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > len(bits), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """`fingerprint` as a signed 64-bit column; null texts have 0."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return prints(text)


def _visits(prints: DataFrame) -> DataFrame:
    """All anchors within radius + 1 of either half: anchor, home (within the radius), and the row.

    The syndrome s of a half's lower 31 bits is the place, from 1, of the bit
    that leads to the nearest anchor, or 0 at an anchor. The other anchors
    within two bits flip two places that combine to s, or the kept bit.
    """
    low, bit = F.lit((1 << 32) - 1), (lambda place: F.call_function("shiftleft", F.lit(1).cast("long"), place - 1).bitwiseAND(F.lit((1 << 31) - 1)))
    halves = F.array(
        F.struct(F.lit(0).alias("side"), F.col("print").bitwiseAND(low).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("print", 32).alias("half")),
    )
    rows = prints.select("print", "rep", F.explode(halves).alias("x")).select("print", "rep", "x.side", "x.half")
    s = F.lit(0)
    for k in range(5):
        checked = F.lit(sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1))
        s = s + F.shiftleft(F.bit_count(F.col("half").bitwiseAND(checked)) % 2, k)
    rows = rows.withColumn("s", s)
    half, s = F.col("half"), F.col("s")
    nearest = half.bitwiseXOR(bit(s))  # for s = 0 the shifted bit falls outside the mask
    around = [nearest.bitwiseXOR(F.lit(1 << 31))]
    for place in range(1, 32):
        partner = s.bitwiseXOR(F.lit(place))
        two = half.bitwiseXOR(F.lit(1 << (place - 1))).bitwiseXOR(bit(partner))
        around.append(F.when((s != 0) & (partner > place), two))
    anchors = F.array_compact(F.array(nearest, *around))
    visits = rows.select("print", "rep", "side", F.posexplode(anchors).alias("at", "anchor"))
    return visits.select(
        (F.col("anchor") + F.shiftleft(F.col("side").cast("long"), 32)).alias("anchor"), (F.col("at") == 0).alias("home"), "print", "rep"
    )


def close_prints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): the reps of every two fingerprints of `distinct` (print, rep) that differ in at most `max_bits` bits."""
    visits = _visits(distinct)
    home = visits.where("home").select("anchor", F.col("print").alias("first"), F.col("rep").alias("a"))
    guest = visits.select("anchor", F.col("print").alias("second"), F.col("rep").alias("b"))
    close = F.bit_count(F.col("first").bitwiseXOR(F.col("second"))) <= max_bits
    # Each of two linked fingerprints visits the other's home, so one order is enough.
    # Spark sizes the visits by the few fingerprints they come from and would broadcast them.
    return home.hint("merge").join(guest, "anchor").where((F.col("first") < F.col("second")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, print, component) per row: its fingerprint and the smallest key it is linked to.

    Rows are linked if their fingerprints differ in at most `max_bits` bits,
    directly or through others. Equal fingerprints are collapsed first, so
    copies never form pairs, however many there are. Null and empty texts
    share fingerprint 0 and are linked with each other. Repeated rows stay. A
    null key gets its group's smallest key, null if there is none. An empty
    table gives no rows; other columns are not read.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"anchors find fingerprints that differ in 0 to {MAX_BITS} bits")
    rows = materialize(docs.select(F.col(key).cast("long").alias("key"), fingerprint_column(F.col(text), shingle).alias("print")), "prints")
    distinct = materialize(rows.groupBy("print").agg(F.min("key").alias("rep")), "prints")
    found = connected_components(close_prints(distinct.dropna(), max_bits), "a", "b")
    named = materialize(
        distinct.join(found, distinct["rep"] == found["node"], "left").select("print", F.coalesce("component", "rep").alias("component")), "prints"
    )
    return rows.join(named, "print").select("key", "print", "component")
