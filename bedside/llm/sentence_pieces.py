"""SentencePiece encoding and decoding with a suffix array over the batch's text.

The new words of a batch are put in one string, whose suffixes are sorted by as many letters as the
longest piece has.  A binary search then finds all places of every piece at once.  Each place is an edge
from where the piece starts to where it ends; taken in order of position, edges are relaxed: an edge
counts if its piece can follow the last piece of the best way to its start.  For a BPE model, a piece can
follow another if merging the two pieces' letters gives back just these two.  By that rule exactly one
way leads to each place, and it is the one that merging the whole word would give.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bedside.llm.common import read
from bedside.llm.tokens import WordEncoder, default_pieces

BLANK = "▁"
WORD_START = re.compile(f"(?<=[^{BLANK}])(?={BLANK})")
END = 0x110000
PAST_LETTERS = END + 1
START, UNKNOWN = -1, -2
PAIRS_KEPT = 1_000_000
ROWS_AT_ONCE = 512
LETTERS_AT_ONCE = 1 << 18


def suffix_array(points: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``points`` in the order of the ``depth`` values that follow each."""
    rank, done = np.unique(points, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-done] = rank[done:] + 1
        rank, done = rank * (int(rank.max()) + 2) + after, 2 * done
        if done >= depth:
            return np.argsort(rank)
        if rank.max() >= 1 << 31:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)


def occurrence_ranges(points: np.ndarray, order: np.ndarray, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each piece (a row of code points), the first and last + 1 place in ``order`` that starts with it."""
    width = pieces.shape[1]
    padded = np.concatenate([points, np.zeros(width - 1, points.dtype)]).astype(">u4")
    # Code points with their high byte first compare as byte strings, which numpy searches by itself.
    suffixes = _byte_strings(np.lib.stride_tricks.sliding_window_view(padded, width)[order])
    past = np.where(np.arange(width) < lengths[:, None], pieces, PAST_LETTERS)
    bounds = ((pieces, "left"), (past, "right"))
    return np.column_stack([np.searchsorted(suffixes, _byte_strings(x.astype(">u4")), side) for x, side in bounds])


def _byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel()


class PieceEncoder(WordEncoder):
    """Encodes and decodes with a SentencePiece BPE model that falls back to bytes."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        text = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        plain = [i for i in range(size) if not (special[i] or model.is_byte(i) or model.is_unused(i))]
        plain.sort(key=text.__getitem__)  # neighbours are found faster one after the other
        self.bytes = np.array([i for i in range(size) if model.is_byte(i)])
        self.text = text
        self.scores = {text[i]: (model.get_score(i), i) for i in plain}
        self._plain = np.array(plain)
        self._lengths = np.array([len(text[i]) for i in plain])
        self._points = np.zeros((len(plain), self._lengths.max()), np.int64)
        for row, i in enumerate(plain):
            self._points[row, : len(text[i])] = list(map(ord, text[i]))
        self._spelled = [x.replace(BLANK, " ").encode() for x in text]
        for value, i in enumerate(self.bytes.tolist()):
            self._spelled[i] = bytes([value])
        for i in np.flatnonzero(special):
            self._spelled[i] = b""
        self._pairs, self._fits = np.array([-1]), np.array([False])

    def words(self, text: str) -> list[str]:
        if not text:
            return []
        if "  " in text or BLANK in text or text[0] == " " or text[-1] == " ":
            return WORD_START.split(BLANK + text.replace(" ", BLANK))
        return text.split(" ")

    def merged(self, letters: Iterable[str]) -> list[str]:
        """Merge neighbours into pieces, the best score first and the leftmost among equals."""
        parts = list(letters)
        while True:
            best = max(
                ((self.scores[a + b][0], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def follows(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether each piece can stand after the one before, or at a word's start or after an unknown letter."""
        pairs = before + 2 << 32 | pieces
        new = np.unique(pairs[self._pairs[np.searchsorted(self._pairs, pairs, "right") - 1] != pairs])
        if len(new):
            if len(self._pairs) > PAIRS_KEPT:
                self._pairs, self._fits = self._pairs[:1], self._fits[:1]
                new = np.unique(pairs)
            at = np.searchsorted(self._pairs, new)
            self._fits = np.insert(self._fits, at, [self._stays(pair) for pair in new.tolist()])
            self._pairs = np.insert(self._pairs, at, new)
        return self._fits[np.searchsorted(self._pairs, pairs)]

    def _stays(self, pair: int) -> bool:
        before, piece = (pair >> 32) - 2, pair & 0xFFFFFFFF
        parts = [self.text[piece]] if before < 0 else [self.text[before], self.text[piece]]
        return self.merged("".join(parts)) == parts

    def edges(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every place where a piece occurs."""
        order = suffix_array(points, self._points.shape[1])
        first, last = occurrence_ranges(points, order, self._points, self._lengths).T
        counts = last - first
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]
        start = order[place]
        return start, start + self._lengths[row], self._plain[row]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Piece ids of each word, in blocks of bounded length, since edges take far more room than letters."""
        begin, letters = 0, 0
        for end, word in enumerate(words):
            letters += len(word) + 2
            if letters > LETTERS_AT_ONCE and end > begin:
                yield from self._encode_block(words[begin:end])
                begin, letters = end, len(word) + 2
        if words:
            yield from self._encode_block(words[begin:])

    def _encode_block(self, words: list[str]) -> Iterable[bytes]:
        """Piece ids of each word; edges at the same place of all words are relaxed together."""
        words = [w if w.startswith(BLANK) else BLANK + w for w in words]
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(sizes) - 1
        begins = ends + 1 - sizes
        points[ends] = END
        last, way = np.full(len(points), UNKNOWN), np.arange(len(points)) - 1
        last[begins] = START
        start, end, piece = self.edges(points)
        place = (np.arange(len(points)) - np.repeat(begins, sizes))[start]
        by_place = np.argsort(place.astype(np.uint16) if sizes.max() < 1 << 16 else place, kind="stable")
        start, end, piece = start[by_place], end[by_place], piece[by_place]
        steps = np.flatnonzero(np.diff(place[by_place], prepend=-1)).tolist()
        for low, high in zip(steps, [*steps[1:], len(start)]):
            fits = low + np.flatnonzero(self.follows(last[start[low:high]], piece[low:high]))
            last[end[fits]], way[end[fits]] = piece[fits], start[fits]
        used, at = np.zeros(len(points), bool), ends
        while len(at):
            used[at] = True
            at = way[at]
            at = at[last[at] != START]
        places = np.flatnonzero(used)
        ids, counts = self._with_bytes(last[places], points[places - 1])
        borders = (np.cumsum(counts)[np.searchsorted(places, ends)] * ids.itemsize).tolist()
        data = ids.tobytes()
        return (data[a:b] for a, b in zip([0, *borders], borders))

    def _with_bytes(self, pieces: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, with those of its UTF-8 bytes for each unknown letter, and how many each place has."""
        unknown = pieces == UNKNOWN
        strange = letters[unknown]
        octets = strange.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        counts = np.ones(len(pieces), np.int64)
        counts[unknown] += (strange >= 0x80).astype(np.int64) + (strange >= 0x800) + (strange >= 0x10000)
        ids = np.repeat(pieces, counts).astype(np.uint32)
        ids[np.repeat(unknown, counts)] = self.bytes[np.frombuffer(octets, np.uint8)]
        return ids, counts

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the blank that encoding puts first."""
        return b"".join(map(self._spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, set up once in each Python process."""
    return PieceEncoder(path)


def encode_pieces(text: Column, model: str) -> Column:
    """Piece ids of a whole text as little-endian unsigned 32-bit integers; none for null or empty ones.

    Marked as not repeatable, so that Spark encodes once however often the result is used.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            part = texts.slice(start, ROWS_AT_ONCE).to_pylist()
            ids.extend(piece_encoder(model).encode([t or "" for t in part]))
        return pa.array(ids, pa.binary())

    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of piece ids as ``encode_pieces`` gives them."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        decoder = piece_encoder(model)
        return pa.array((decoder.decode(array("I", x.as_py() or b"")) for x in column), pa.string())

    return decode(ids)


def run_document_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether decoding them gives its text back."""
    documents = read(spark, source, "documents")
    encoded = documents.select("doc_id", "text", encode_pieces(F.col("text"), default_pieces()).alias("ids"))
    back = decode_pieces(F.col("ids"), default_pieces())
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        (back == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )
