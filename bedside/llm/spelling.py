"""Groups spelling variants: each rare word is led to the much more frequent word one edit away.

Comparing all words with all others is out of reach, and so is looking up every possible edit of every
word in a shuffled vocabulary.  Instead, each word's possible neighbours are first tried against Bloom
filters of the vocabulary, which every task holds in memory, one per word length.  Only the few edits that
a filter lets pass are joined with the vocabulary itself, which removes those that passed by chance.

Each near pair is looked for from one side only: by leaving one letter out of the longer word, or by
putting a later letter in place of one of equally long words.  Edits are tried as sums of letter hashes, so
no string is made for an edit that fails.

The filters take at most ``FILTER_BLOCKS`` words of 8 bytes, however large the vocabulary is.  Beyond some
30 million words more edits pass by chance, which costs time but changes no result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.llm.common import checkpointed

LETTERS = r"([A-Za-zÀ-ÿ]+)"
#: Shorter or rarer words have too many neighbours by chance to say anything.
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times as frequent the right form must be.
LEAST_RATIO = 5

FILTER_BLOCKS = 1 << 23
BLOCKS_PER_WORD = 1 / 3
LEAST_BLOCKS = 1024
#: Words of this length and more share a filter.
LONGEST = 64
BITS_PER_WORD = 4
EDITS_AT_ONCE = 1 << 20
FACTOR = 0x9E3779B97F4A7C15


def words_of(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, word): every run of Latin letters in the whole texts, with A-Z in lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 1)).alias("word"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Rows (word, n): how often each word occurs, without short, rare and null ones."""
    long = words.where(F.char_length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class WordFilters:
    """Blocked Bloom filters, one for each length of words."""

    def __init__(self, words_by_shard: dict[int, int]):
        wanted = {shard: int(n * BLOCKS_PER_WORD) + LEAST_BLOCKS for shard, n in words_by_shard.items()}
        share = min(1, FILTER_BLOCKS / max(1, sum(wanted.values())))
        sizes = [int(wanted.get(shard, 0) * share) for shard in range(LONGEST + 1)]
        self.sizes = np.array(sizes, np.uint64)
        self.starts = np.cumsum([0, *sizes])
        self.blocks = np.zeros(0, np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The block of each word or edit of this length."""
        shard = min(length, LONGEST)
        return self.starts[shard] + (((hashes >> np.uint64(32)) * self.sizes[shard]) >> np.uint64(32)).astype(np.int64)

    def may_hold(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Indexes of the edits that can be words."""
        if not self.sizes[min(length, LONGEST)]:
            return np.zeros(0, np.int64)
        hashes = spread(sums)
        blocks, left = self.blocks[self.places(hashes, length)], np.arange(len(hashes))
        for i in range(BITS_PER_WORD):
            hit = (blocks >> ((hashes >> np.uint64(6 * i)) & np.uint64(63)) & np.uint64(1)).astype(bool)
            blocks, hashes, left = blocks[hit], hashes[hit], left[hit]
        return left


def spread(sums: np.ndarray) -> np.ndarray:
    """Sums of letter hashes, mixed until every bit depends on all letters."""
    mixed = sums ^ (sums >> np.uint64(32))
    for factor in (0xD6E8FEB86659FD93, 0xD6E8FEB86659FD93):
        mixed = mixed * np.uint64(factor)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def bits(hashes: np.ndarray) -> np.ndarray:
    """What a word sets in its block."""
    places = ((hashes >> np.uint64(6 * i)) & np.uint64(63) for i in range(BITS_PER_WORD))
    return reduce(np.bitwise_or, (np.uint64(1) << place for place in places))


def powers(n: int) -> np.ndarray:
    """The weight of a letter at each place of a word."""
    return np.multiply.accumulate(np.full(n, FACTOR, np.uint64))


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length together: length, their indexes, and their code points as a matrix."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        for start in range(0, len(at), max(1, EDITS_AT_ONCE // length)):
            part = at[start : start + max(1, EDITS_AT_ONCE // length)]
            points = "".join([words[i] for i in part]).encode("utf-32-le")
            yield length, part, np.frombuffer(points, np.uint32).reshape(-1, length).astype(np.uint64)


def build_filters(words: DataFrame) -> WordFilters:
    """Filters of a vocabulary; executors set the bits, and only finished blocks come to the driver."""
    shard = F.least(F.char_length("word"), F.lit(LONGEST)).alias("shard")
    filters = WordFilters({row["shard"]: row["count"] for row in words.groupBy(shard).count().collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, points in by_length(batch.column(0).to_pylist()):
                hashes = spread((points * powers(length)).sum(1))
                columns = [pa.array(filters.places(hashes, length)), pa.array(bits(hashes).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["place", "bits"])

    set_bits = words.select("word").mapInArrow(place, "place long, bits long")
    blocks = set_bits.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks = np.zeros(int(filters.starts[-1]), np.uint64)
    filters.blocks[blocks["place"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return filters


def passing_edits(words: list[str], filters: WordFilters, letters: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Indexes of words and their edits that a filter lets pass, each edit of a word once."""
    for length, at, points in by_length(words):
        weights = powers(length)
        terms = points * weights
        total = terms.sum(1)
        # Leaving a letter out moves all later ones forward by one place.
        moved = np.zeros_like(terms)
        moved[:, :-1] = points[:, 1:] * weights[:-1]
        before = np.cumsum(terms, 1) - terms
        after = np.cumsum(moved[:, ::-1], 1)[:, ::-1]
        new = np.ones(points.shape, bool)
        new[:, 1:] = points[:, 1:] != points[:, :-1]
        row, place = np.nonzero(new)
        hit = filters.may_hold((before + after)[row, place], length - 1)
        chosen = [(at[r], r, p) for r, p in zip(row[hit].tolist(), place[hit].tolist())]
        yield (
            np.array([i for i, _, _ in chosen], np.int64),
            [words[i][:p] + words[i][p + 1 :] for i, _, p in chosen],
        )
        for letter in letters.tolist():
            row, place = np.nonzero(points < letter)
            change = (np.uint64(letter) - points[row, place]) * weights[place]
            hit = filters.may_hold(total[row] + change, length)
            found = at[row[hit]]
            yield found, [words[i][:p] + chr(letter) + words[i][p + 1 :] for i, p in zip(found.tolist(), place[hit].tolist())]


def near_pairs(words: DataFrame) -> DataFrame:
    """Rows (word, n, near, near_n): each pair of a vocabulary (word, n) one edit apart, once."""
    filters = build_filters(words)
    used = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    letters = np.array(sorted(ord(row["letter"]) for row in used if row["letter"]), np.uint64)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for found, edits in passing_edits(texts, filters, letters):
                if edits:
                    columns = [*batch.take(pa.array(found)).columns, pa.array(edits, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near"])

    edits = words.select("word", "n").mapInArrow(edit, "word string, n long, near string")
    return edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for rows (word, form): where the forms end when they are followed.

    Each round doubles how far a word has been followed, and each form is several times as frequent as
    its word, so even the longest way takes few rounds.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = checkpointed(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if followed.where(F.col("next").isNotNull()).isEmpty():
            return followed.select("word", "root")
        roots = followed.select("word", "root")


def spelling_variants(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for a vocabulary (word, n) of distinct words.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.  ``n_near``
    counts a word's near words.  ``form`` is the most frequent of them (of equally frequent ones the first
    in code-point order) if it is at least ``least_ratio`` times as frequent as the word, else null, and
    ``form_n`` is its frequency.  ``root`` is where a word's forms end, the word itself if it has none.
    Rows with a null word or n are left out, other columns play no part, and an empty table gives an empty
    result.
    """
    words = checkpointed(words.select("word", "n").dropna())
    near = near_pairs(words)
    one, other = F.struct("word", "near", "near_n"), F.struct("near", "word", "n")
    names = "struct<word: string, near: string, near_n: bigint>"
    both = near.select(F.inline(F.array(one.cast(names), other.cast(names))))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    found = words.join(both.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    right = -F.col("best.less") >= least_ratio * F.col("n")
    found = checkpointed(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(right, F.col("best.form")).alias("form"), F.when(right, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
