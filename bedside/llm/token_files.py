"""Token ids of a corpus in bit-packed binary files, with random access.

Every id takes the fewest bits that hold the vocabulary's largest.  A file is a run of blocks of 4096
ids, each starting at a whole byte, followed by its index:

    blocks | doc_id and first position of each document | offset of each block | sizes

so numpy unpacks a block at once, and any stretch of ids needs only the blocks it touches.  Documents are
in ascending doc_id order within and across files.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.common import read, shared_folder
from bedside.llm.tokens import default_tokenizer, encode_documents, word_tokenizer

BLOCK = 4096
#: Blocks that a reader of all documents unpacks together, or more where one document is longer.
BLOCKS_AT_ONCE = 16
SIZES = struct.Struct("<QQQI4s")
MAGIC = b"BPK1"
NO_ID = -(1 << 63)
ROWS_AT_ONCE = 128


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive ``width``-bit numbers, highest bit first, filled up to a whole byte."""
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return octets[:, 4 - width // 8 :].tobytes()
    bits = np.unpackbits(octets, axis=1)
    return np.packbits(bits[:, 32 - width :]).tobytes()


def unpack_bits(data: bytes, count: int, width: int) -> np.ndarray:
    if width % 8 == 0:
        octets = np.zeros((count, 4), np.uint8)
        octets[:, 4 - width // 8 :] = np.frombuffer(data, np.uint8).reshape(count, -1)
        return octets.view(">u4").ravel().astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width).reshape(count, width)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, 32 - width :] = bits
    return np.packbits(padded, axis=1).view(">u4").ravel().astype("<u4")


def _located(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder; Hadoop writes local ones as `file:/...`."""
    return FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def write_file(uri: str, name: str, documents: Iterator[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write documents (doc_id, ids as unsigned 32-bit) to one file; returns how many, and their tokens.

    The file gets its name only when it is whole, so a task that is lost and run again leaves no part.
    """
    system, folder = _located(uri)
    system.create_dir(folder, recursive=True)
    begun = f"{folder}/.{name}-{uuid.uuid4().hex}"
    doc_ids, starts, offsets = [], [], []
    held, total, written = b"", 0, 0
    with system.open_output_stream(begun) as out:
        for doc_id, ids in documents:
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            starts.append(total)
            total += len(ids) // 4
            held += ids
            whole = len(held) // (4 * BLOCK) * 4 * BLOCK
            for at in range(0, whole, 4 * BLOCK):
                offsets.append(written)
                written += out.write(pack_bits(np.frombuffer(held, "<u4", BLOCK, at), width))
            held = held[whole:]
        if held:
            offsets.append(written)
            written += out.write(pack_bits(np.frombuffer(held, "<u4"), width))
        for column in (doc_ids, starts, offsets):
            out.write(np.array(column, "<i8").tobytes())
        out.write(SIZES.pack(len(doc_ids), total, len(offsets), width, MAGIC))
    system.move(begun, f"{folder}/{name}")
    return len(doc_ids), total


@dataclass(frozen=True)
class TokenFile:
    """An open token file: its index in memory, its blocks read as needed."""

    source: pa.NativeFile
    doc_ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    total: int
    width: int

    @classmethod
    def open(cls, uri: str, name: str) -> TokenFile:
        system, folder = _located(uri)
        source = system.open_input_file(f"{folder}/{name}")
        end = source.size() - SIZES.size
        documents, total, blocks, width, magic = SIZES.unpack(source.read_at(SIZES.size, end))
        if magic != MAGIC:
            raise ValueError(f"{name} is no token file")
        start = end - 8 * (2 * documents + blocks)
        index = np.frombuffer(source.read_at(end - start, start), "<i8")
        doc_ids, starts, offsets = np.split(index, [documents, 2 * documents])
        return cls(source, doc_ids, starts, np.append(offsets, start), total, width)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from position ``start`` up to ``stop``, from the blocks that hold them."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        if stop <= start:
            return np.zeros(0, "<u4")
        data = self.source.read_at(int(self.offsets[last] - self.offsets[first]), int(self.offsets[first]))
        parts = []
        for block in range(first, last):
            at = self.offsets[block] - self.offsets[first]
            size = self.offsets[block + 1] - self.offsets[block]
            parts.append(unpack_bits(data[at : at + size], min(BLOCK, self.total - block * BLOCK), self.width))
        return np.concatenate(parts)[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, first position and token ids, in the file's order."""
        ends = np.append(self.starts[1:], self.total)
        first, ids = 0, self.ids(0, 0)
        for i, (doc_id, start, stop) in enumerate(zip(self.doc_ids.tolist(), self.starts.tolist(), ends.tolist())):
            if stop > first + len(ids):
                ahead = np.searchsorted(ends, start + BLOCKS_AT_ONCE * BLOCK, "right") - 1
                first, ids = start, self.ids(start, int(ends[max(i, ahead)]))
            yield None if doc_id == NO_ID else doc_id, start, ids[start - first : stop - first]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and write them to files in ``folder``.

    Returns a row per file: name, documents, tokens, and start, the tokens of all files before it.  A null
    or empty text is its end token alone, a null doc_id comes first, repeated rows are written each, other
    columns play no part, and an empty table gives no file.
    """
    width = max(1, (word_tokenizer(tokenizer).tokenizer.get_vocab_size() - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.tokens"
        count, tokens = write_file(folder, name, encode_documents(batches, tokenizer, end_id), width)
        columns = [pa.array([name]), pa.array([count], pa.int64()), pa.array([tokens], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["name", "documents", "tokens"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "name string, documents long, tokens long").where("documents > 0").collect()
    rows, start = [], 0
    for name, count, tokens in sorted(files):
        rows.append((name, count, tokens, start))
        start += tokens
    schema = "name string, documents long, tokens long, start long"
    return documents.sparkSession.createDataFrame(rows, schema)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Rows (doc_id, start, ids binary) of the files that ``write_token_files`` lists.

    ``start`` counts the ids of all documents before, ids are little-endian unsigned 32-bit integers.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, start, ids in TokenFile.open(folder, name).documents():
                    rows.append((doc_id, before + start, ids.tobytes()))
                    if len(rows) == ROWS_AT_ONCE:
                        yield _loaded(rows)
                        rows = []
                yield _loaded(rows)

    spread = files.select("name", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(load, "doc_id long, start long, ids binary")


def _loaded(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])


def run_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents' token ids to files in the shared folder and list them as read back."""
    folder = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    files = write_token_files(read(spark, source, "documents"), folder, default_tokenizer())
    loaded = read_token_files(files, folder)
    return loaded.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
