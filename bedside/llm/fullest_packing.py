"""Packing of whole documents into as few sequences as possible, as one bin packing over the whole corpus.

Only the number of documents of each length matters for a plan, so a corpus of any size is planned from one
small table of counts.  The plan has two parts:

* Dominance after Martello and Toth: where a set of one to three lengths fills a sequence at least as well
  as any other set with its longest document could, such sets are fixed for good.  Two lengths that fill a
  sequence exactly are such a set, and so is a document that nothing fits beside.
* Best fit for what is left, from the longest to the shortest: each document goes where it leaves the
  least room.

Sequences that are filled alike are planned together, so the plan stays small.  Every document is then
numbered among those of its length and looks up its place.
"""

from __future__ import annotations

import bisect
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.llm.common import read, shared_folder
from bedside.llm.tokens import default_word_tokenizer, word_tokenizer

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
ROWS_AT_ONCE = 128
PIECES = "doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, task int, place long"


class Plan:
    """Where the documents of each length go.

    A share is (length, first number, how many side by side, first sequence, offset): documents of this
    length, from this number on, fill equal places in sequences that follow one another.
    """

    def __init__(self, counts: dict[int, int], room: int = SEQUENCE_TOKENS):
        self.room = room
        self.sequences = 0
        self.shares: list[tuple[int, int, int, int, int]] = []
        self._left = {length: n for length, n in counts.items() if n}
        self._used = dict.fromkeys(self._left, 0)
        #: Lengths of which documents are left, in ascending order.
        self._lengths = sorted(self._left)
        self._fix_dominating_sets()
        self._best_fit()
        self.shares.sort()

    def _take(self, length: int, side_by_side: int, sequence: int, sequences: int, offset: int) -> None:
        self.shares.append((length, self._used[length], side_by_side, sequence, offset))
        self._used[length] += side_by_side * sequences
        self._left[length] -= side_by_side * sequences
        if not self._left[length]:
            self._lengths.remove(length)

    def _longest(self, room: int, taken: tuple[int, ...] = ()) -> int:
        """The longest length that fits and has a document besides those taken, 0 if there is none."""
        for i in range(bisect.bisect_right(self._lengths, room) - 1, -1, -1):
            if self._left[self._lengths[i]] > taken.count(self._lengths[i]):
                return self._lengths[i]
        return 0

    def _shortest(self, taken: int, n: int = 3) -> list[int]:
        """The ``n`` shortest documents besides one of length ``taken``."""
        found: list[int] = []
        for length in self._lengths:
            found += [length] * min(n, self._left[length] - (length == taken))
            if len(found) >= n:
                break
        return (found + [self.room] * n)[:n]

    def _dominating_set(self, length: int) -> tuple[int, ...]:
        """Lengths to fix together with this one, or nothing if no set is sure to be as good as all others."""
        room = self.room - length
        first, second, third = self._shortest(length)
        if first > room:
            return (length,)
        partner = self._longest(room, (length,))
        if partner == room or first + second > room:
            return (length, partner)
        if first + second + third > room:
            # At most two more fit, and the shorter of any two takes at most half the room.
            other = self._longest(room - partner, (length, partner))
            if other and other >= self._longest(room // 2, (length,)):
                return (length, partner, other)
        return ()

    def _fix_dominating_sets(self) -> None:
        before = None
        while before != self._left:
            before = dict(self._left)
            for length in sorted(self._lengths, reverse=True):
                while self._left[length] and (chosen := self._dominating_set(length)):
                    # The same set stays dominating until one of its lengths runs out.
                    times = min(self._left[x] // chosen.count(x) for x in chosen)
                    offset = 0
                    for x in sorted(set(chosen), reverse=True):
                        self._take(x, chosen.count(x), self.sequences, times, offset)
                        offset += x * chosen.count(x)
                    self.sequences += times

    def _best_fit(self) -> None:
        #: Groups (room left, first sequence, number of sequences), in ascending order.
        groups: list[tuple[int, int, int]] = []
        for length in sorted(self._lengths, reverse=True):
            while n := self._left[length]:
                at = bisect.bisect_left(groups, (length,))
                if at == len(groups):
                    groups.append((self.room, self.sequences, -(-n // (self.room // length))))
                    self.sequences += groups[-1][2]
                left, first, size = groups.pop(at)
                fit = min(left // length, n)
                filled = min(size, n // fit)
                self._take(length, fit, first, filled, self.room - left)
                bisect.insort(groups, (left - fit * length, first, filled))
                if filled < size:
                    bisect.insort(groups, (left, first + filled, size - filled))

    def look_up(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents, given their lengths and their numbers among those of this length."""
        length, first, side_by_side, sequence, offset = np.array(self.shares, np.int64).reshape(-1, 5).T
        starts = np.searchsorted(length, np.arange(self.room + 2))
        found = np.zeros(len(lengths), np.int64)
        for x in np.unique(lengths).tolist():
            chosen = lengths == x
            part = first[starts[x] : starts[x + 1]]
            found[chosen] = starts[x] + np.searchsorted(part, numbers[chosen], side="right") - 1
        rank = numbers - first[found]
        return sequence[found] + rank // side_by_side[found], offset[found] + rank % side_by_side[found] * lengths


def encode_pieces(documents: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Token ids of whole texts, cut into pieces only where a text is longer than a sequence.

    ``place`` numbers the pieces of one length that one ``task`` made.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, end = TaskContext.get().partitionId(), end_id.to_bytes(ID_BYTES, "little")
        made = [0] * (room + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows = batch.slice(first, ROWS_AT_ONCE), []
                encoded = word_tokenizer(tokenizer).encode([text or "" for text in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), room * ID_BYTES)):
                        cut = ids[at : at + room * ID_BYTES]
                        n = len(cut) // ID_BYTES
                        rows.append((doc_id, piece, at // ID_BYTES, n, cut, crc32(cut), task, made[n]))
                        made[n] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64())
                names = [column.split()[0] for column in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return documents.select("doc_id", "text").mapInArrow(encode, PIECES)


def fullest_sequences(documents: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and pack them into as few sequences as possible.

    Returns a row per piece: doc_id, piece (from 0), start (its document's tokens before it), length,
    sequence_id, offset in the sequence, the piece's ids as little-endian unsigned 32-bit integers, and their
    checksum, which can be read without moving the ids themselves.
    Only a document longer than ``room`` is cut, into pieces of ``room`` tokens and what is left.  A null or
    empty text is its end token alone.  Repeated rows and null ids are packed each, other columns play no
    part, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = f"{shared_folder(spark)}/pieces-{uuid.uuid4().hex}"
    encode_pieces(documents, tokenizer, room, end_id).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    made = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    plan = Plan({row["length"]: row["n"] for row in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}, room)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length, number):
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.look_up(length.to_numpy(), number.to_numpy()))))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = pieces.join(before, ["task", "length"]).withColumn("found", placed("length", F.col("before") + F.col("place")))
    return found.select("doc_id", "piece", "start", F.col("length").cast("long"), "found.sequence_id", "found.offset", "ids", "ids_crc32")


def run_fullest_sequences(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed whole into sequences of 2048 tokens, each piece with a checksum of its ids."""
    packed = fullest_sequences(read(spark, source, "documents"), tokenizer or default_word_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
