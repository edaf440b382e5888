"""Packing of training examples into sequences, as vector bin packing.

An example takes up three things at once: tokens, one of the segments that attention masks keep
apart, and tokens that bear loss.  Each sequence is filled with the waiting example whose demand
points most nearly along what the sequence has left (the largest dot product, each part as a share
of its limit).  Text without turns may be cut, which fills sequences to the last token.

Every Spark partition packs its own rows with a bounded number of examples waiting, so nothing is
shuffled; a partition's last sequences are cut to powers of two instead of being padded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.common import read
from bedside.llm.tokens import default_tokenizer, encode_documents

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
ID_BYTES = 4
PIECES_AT_ONCE = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass(frozen=True)
class Piece:
    """Part of an example's ids: which example, how many of its ids before, how many it has in all."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int
    loss_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """Two parts, the first of ``at`` tokens; only for pieces of which every token bears loss."""
        head, tail = self.ids[: at * ID_BYTES], self.ids[at * ID_BYTES :]
        rest = Piece(self.doc_id, self.start + at, tail, self.doc_tokens, self.loss_tokens - at)
        return Piece(self.doc_id, self.start, head, self.doc_tokens, at), rest


class Packer:
    """Places pieces one after another and gives back each sequence as soon as it is full."""

    def __init__(self, limits: Limits, cut: bool, waiting: int = 256):
        self.limits, self.cut, self.waiting = limits, cut, waiting
        self._caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._pieces: list[Piece] = []
        self._demand = np.zeros((waiting + 1, 3))

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        for piece in pieces:
            while self.cut and len(piece) > whole:
                head, piece = piece.cut(whole)
                yield from self._closed([head])
            if len(piece) > self.limits.tokens or piece.loss_tokens > self.limits.loss_tokens:
                raise ValueError(f"example {piece.doc_id} is longer than a sequence and may not be cut")
            self._put(piece)
            if len(self._pieces) > self.waiting:
                yield from self._closed(self._fill())
        while self._pieces:
            yield from self._closed(self._fill())

    def _put(self, piece: Piece) -> None:
        self._demand[len(self._pieces)] = len(piece), 1, piece.loss_tokens
        self._pieces.append(piece)

    def _take(self, i: int) -> Piece:
        piece, last = self._pieces[i], self._pieces.pop()
        if i < len(self._pieces):
            self._pieces[i] = last
            self._demand[i] = self._demand[len(self._pieces)]
        return piece

    def _fill(self) -> list[Piece]:
        left, chosen = self._caps.copy(), []
        while self._pieces and left.min() > 0:
            demand = self._demand[: len(self._pieces)]
            match = np.where((demand <= left).all(1), demand / self._caps @ (left / self._caps), -1)
            best = int(match.argmax())
            if match[best] >= 0:
                chosen.append(self._take(best))
            elif self.cut:
                head, rest = self._take(int(demand[:, 0].argmax())).cut(int(min(left[0], left[2])))
                chosen.append(head)
                self._put(rest)
            else:
                break
            left -= len(chosen[-1]), 1, chosen[-1].loss_tokens
        return chosen

    def _closed(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """The sequence itself, or, where it may be cut and isn't full, parts with powers of two."""
        total = sum(map(len, pieces))
        while self.cut and total < self.limits.tokens and total & (total - 1):
            size = room = 1 << total.bit_length() - 1
            part = []
            while room:
                piece = pieces.pop(0)
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    pieces.insert(0, rest)
                part.append(piece)
                room -= len(piece)
            yield part
            total -= size
        yield pieces


def _rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
    """Number the sequences within this task's own range and lay out their pieces."""
    first = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    for number, pieces in enumerate(sequences):
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, len(p), p.doc_tokens, first + number, offset, p.ids))
            offset += len(p)
        if len(rows) >= PIECES_AT_ONCE:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *numbers, ids = zip(*rows)
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), pa.array(ids, pa.binary())], names)


def pack_texts(documents: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and pack them, cut where a sequence is full.

    Returns a row per piece: doc_id, start (its document's tokens before it), length, doc_tokens,
    sequence_id, offset in the sequence, and the piece's ids as little-endian unsigned 32-bit integers.
    A null or empty text is its end token alone.  Repeated rows are packed each, other columns play no
    part, and an empty table gives an empty result.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_id, ids in encode_documents(batches, tokenizer, end_id):
            n = len(ids) // ID_BYTES
            yield Piece(doc_id, 0, ids, n, n)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(Packer(limits, cut=True).pack(pieces(batches)))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole instruction examples, rows (doc_id, ids binary, loss_tokens), without cutting any.

    Returns the same columns as ``pack_texts``.  Sequences are left short where nothing more fits.  Null
    ids are an empty example, which is left out; null loss_tokens mean that every token bears loss.  An
    example that no sequence can hold is an error.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if ids:
                    n = len(ids) // ID_BYTES
                    yield Piece(doc_id, 0, ids, n, n if loss is None else loss)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(Packer(limits, cut=False).pack(pieces(batches)))

    return examples.select("doc_id", "ids", "loss_tokens").mapInArrow(pack, PIECES)


def run_packed_documents(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its ids."""
    packed = pack_texts(read(spark, source, "documents"), tokenizer or default_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
