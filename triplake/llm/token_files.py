"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the documents of one range of keys: a mark, then blocks of
`BLOCK` ids packed bit by bit, then a footer with the place of every block and
the key and length of every document. Any stretch of ids is read by unpacking
only the blocks it touches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.corpus import slices
from triplake.llm.token_ids import TEXT_CHARS, encoder
from triplake.session import materialize, new_work_dir

MARK = b"BITIDS01"
BLOCK = 1 << 16


def id_bits(vocabulary: int) -> int:
    """The fewest bits that hold every id of a vocabulary."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """`ids` as one run of bits, the highest bit of each id first."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:  # whole bytes need no spreading
        return octets[:, 4 - bits // 8 :].tobytes()
    spread = np.unpackbits(octets, axis=1)
    return np.packbits(spread[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits % 8 == 0:
        octets = np.zeros((count, 4), np.uint8)
        octets[:, 4 - bits // 8 :] = np.frombuffer(data, np.uint8).reshape(count, bits // 8)
        return octets.view(">u4").ravel().astype("<u4")
    spread = np.zeros((count, 32), np.uint8)
    spread[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(spread, axis=1).view(">u4").ravel().astype("<u4")


def _open_folder(uri: str):
    """The store and place of a path, under the scheme by which PyArrow knows what Spark calls s3a."""
    from pyarrow import fs

    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + colon + rest)


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]], vocabulary: int) -> tuple[int, int]:
    """Write (key, little-endian ids) pairs; gives the numbers of documents and ids."""
    bits = id_bits(vocabulary)
    store, place = _open_folder(path)
    places, keys, lengths = [len(MARK)], [], []
    waiting, held, total = [], 0, 0
    with store.open_output_stream(place) as out:
        out.write(MARK)

        def flush(everything: bool) -> None:
            nonlocal waiting, held
            ids = np.frombuffer(b"".join(waiting), "<u4")
            whole = len(ids) if everything else len(ids) // BLOCK * BLOCK
            for a in range(0, whole, BLOCK):
                block = pack(ids[a : min(a + BLOCK, whole)], bits)
                out.write(block)
                places.append(places[-1] + len(block))
            waiting, held = [ids[whole:].tobytes()], len(ids) - whole

        for key, ids in documents:
            keys.append(key)
            lengths.append(len(ids) // 4)
            waiting.append(ids)
            held += lengths[-1]
            total += lengths[-1]
            if held >= BLOCK:
                flush(False)
        flush(True)
        footer = b"".join([
            np.array(places, "<u8").tobytes(), np.array([k or 0 for k in keys], "<i8").tobytes(),
            np.array([k is not None for k in keys], np.uint8).tobytes(), np.array(lengths, "<u8").tobytes(),
        ])
        head = json.dumps({"bits": bits, "ids": total, "blocks": len(places), "documents": len(keys), "footer": len(footer)})
        out.write(footer + head.encode().ljust(128) + MARK)
    return len(keys), total


class TokenFile:
    """Reads a file of `write_file`: whole documents or any stretch of its ids."""

    def __init__(self, path: str):
        store, place = _open_folder(path)
        self.file = store.open_input_file(place)
        end = self.file.size() - len(MARK) - 128
        self.file.seek(end)
        head = json.loads(self.file.read(128))
        self.bits, self.total = head["bits"], head["ids"]
        self.file.seek(end - head["footer"])
        raw, n, m = self.file.read(head["footer"]), head["blocks"], head["documents"]
        self.places = np.frombuffer(raw, "<u8", n).astype(np.int64)
        self.keys = np.frombuffer(raw, "<i8", m, 8 * n)
        self.known = np.frombuffer(raw, np.uint8, m, 8 * (n + m)).astype(bool)
        self.lengths = np.frombuffer(raw, "<u8", m, 8 * (n + m) + m).astype(np.int64)

    def block(self, number: int) -> np.ndarray:
        self.file.seek(int(self.places[number]))
        data = self.file.read(int(self.places[number + 1] - self.places[number]))
        return unpack(data, self.bits, min(BLOCK, self.total - number * BLOCK))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from `start` up to `end`, counted from the file's first."""
        if end <= start:
            return np.empty(0, "<u4")
        first = start // BLOCK
        blocks = [self.block(b) for b in range(first, (end - 1) // BLOCK + 1)]
        return np.concatenate(blocks)[start - first * BLOCK : end - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(key, start, ids) of each document in order, each block read once."""
        at, block, held = 0, 0, np.empty(0, "<u4")
        for key, known, length in zip(self.keys.tolist(), self.known.tolist(), self.lengths.tolist(), strict=True):
            parts, size = [held], len(held)
            while size < length:
                parts.append(self.block(block))
                size += len(parts[-1])
                block += 1
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield (key if known else None), at, held[:length]
            at, held = at + length, held[length:]


def write_token_files(docs: DataFrame, key: str, text: str, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Encode all texts and write them in ascending key order, one file per range of keys.

    Gives one row per file: path, part (the file's number in key order),
    n_documents, n_ids and `before`, the ids in all earlier files. Null keys
    come first; rows with equal keys follow each other by text; a null text is
    empty; an empty table gives no files. Other columns are not read. A task
    that runs twice writes two files, of which only one is listed.
    """
    folder = folder or new_work_dir(docs.sparkSession, "tokens")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get()
        tokens = encoder(tokenizer)
        count = 0

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            nonlocal count
            for frame in frames:
                texts = [t or "" for t in frame["t"]]
                for a, b in slices(texts, TEXT_CHARS):
                    count += b - a
                    keys = [None if pd.isna(k) else int(k) for k in frame["k"].iloc[a:b]]
                    yield from zip(keys, tokens.encode(texts[a:b]), strict=True)

        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        documents, ids = write_file(path, encoded(), tokens.vocabulary)
        if count:
            yield pd.DataFrame({"path": [path], "part": [task.partitionId()], "n_documents": [documents], "n_ids": [ids]})

    store, place = _open_folder(folder)
    store.create_dir(place, recursive=True)
    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    written = materialize(
        rows.repartitionByRange("k").sortWithinPartitions("k", "t")
        .mapInPandas(write, "path string, part int, n_documents long, n_ids long"),
        "token-files",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: key, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, in this file and earlier
    ones; ids_crc32 is over the ids as little-endian unsigned 32-bit integers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, before in zip(frame["path"], frame["before"], strict=True):
                rows = [(k, before + at, len(ids), crc32(ids.tobytes())) for k, at, ids in TokenFile(path).documents()]
                out = pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"key": "Int64"})

    many = max(1, files.count())
    return files.select("path", "before").repartition(many).mapInPandas(
        read, "key long, start long, n_tokens long, ids_crc32 long"
    )
