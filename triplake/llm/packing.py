"""Packing documents into training sequences of a fixed length.

The rule is sum of squares: a piece goes where the sum, over all gap widths,
of the squared number of open sequences with that gap becomes smallest. Gaps
of many different widths stay open that way, and later pieces find one that
fits. Pieces come longest first; a new sequence is opened only if no open one
has room.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.corpus import slices
from triplake.llm.token_files import id_bits, pack, unpack
from triplake.llm.token_ids import TEXT_CHARS, encoder
from triplake.session import materialize

GROUP = 4096  # pieces packed together; about three sequences in a thousand are lost to that


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each piece, in the order given."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(count[length:]) + length
        if len(gaps):
            # The change in the sum: one gap fewer of this width, one more of what is left.
            change = 2 * (count[gaps - length] - count[gaps] + 1)
            if gaps[0] == length:
                change[0] = 1 - 2 * count[length]
            gap = int(gaps[change.argmin()])
            chosen = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            chosen, gap = opened, capacity
            opened += 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(chosen)
            count[gap - length] += 1
    return sequence, offset


PIECE = "key long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Every document's ids cut to `capacity`: key, piece, start, length, ids_crc32.

    Only longer documents are cut; their first piece takes what full pieces
    leave. With `keep_ids` the ids come along, packed bit by bit (`piece_ids`).
    """
    kept = ["ids"] if keep_ids else []

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(tokenizer)
        bits = id_bits(tokens.vocabulary)
        for frame in frames:
            texts = [t or "" for t in frame["t"]]
            for a, b in slices(texts, TEXT_CHARS):
                rows = []
                for k, ids in zip(frame["k"].iloc[a:b], tokens.encode(texts[a:b]), strict=True):
                    n = len(ids) // 4
                    ends = range((n - 1) % capacity + 1, n + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        own = ids[4 * start : 4 * end]
                        packed = [pack(np.frombuffer(own, "<u4"), bits)] if keep_ids else []
                        rows.append((k, piece, start, end - start, crc32(own), *packed))
                out = pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", *kept])
                yield out.astype({"key": "Int64"})

    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    return rows.mapInPandas(cut, PIECE + ", ids binary" * keep_ids)


def piece_ids(packed: bytes, length: int, vocabulary: int) -> np.ndarray:
    """The token ids of a piece that was kept with its ids."""
    return unpack(packed, id_bits(vocabulary), length)


def pack_documents(docs: DataFrame, key: str, text: str, tokenizer: str, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` ids.

    Gives the columns of `token_pieces` with sequence_id and offset; with
    `keep_ids`, a sequence is its pieces' ids in order of offset. A null or
    empty text is its closing id alone; repeated rows and null keys are packed
    like any others; an empty table gives no rows; other columns are not read.
    Full pieces are sequences of their own. The others are dealt by row number,
    so that no key gathers in one task, into groups that are packed apart.
    """
    pieces = materialize(token_pieces(docs, key, text, tokenizer, capacity, keep_ids), "pieces")
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    full = F.col("length") == capacity
    groups = max(1, -(-pieces.where(~full).count() // GROUP))
    dealt = pieces.where(~full).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "row"], ascending=[False, True], kind="stable")
        sequence, frame["offset"] = sum_of_squares(frame["length"].to_numpy(), capacity)
        # Below zero, apart from the sequences of full pieces.
        frame["sequence_id"] = -1 - (frame["group"] * (1 << 32) + sequence)
        return frame.drop(columns=["group", "row"])

    packed = dealt.groupBy("group").applyInPandas(place, f"{PIECE}{', ids binary' * keep_ids}, offset long, sequence_id long")
    alone = pieces.where(full).drop("row").withColumn("offset", F.lit(0).cast("long"))
    alone = alone.withColumn("sequence_id", F.monotonically_increasing_id())
    order = ["key", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids]
    return packed.select(order).unionAll(alone.select(order))
