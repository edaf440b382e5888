"""Near-duplicate groups from SimHash fingerprints, found by Golay-code fuzzy hashing.

A fingerprint's 64 bits form three segments.  If two fingerprints differ in at most two bits, then
some segment is equal in both while the next one, in a circle, differs in at most one bit.  The
perfect Golay code turns that second condition into equal keys: a segment's home is its nearest
codeword, its reach are all codewords at up to four bits, and of two segments one bit apart, the home
of either lies in the reach of the other.  So fingerprints meet in an equality join on (equal
segment, codeword), and a bit count confirms each pair.  Where thousands of fingerprints share a
key, they are linked by way of the values one bit off each, which needs no pairs at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bedside.llm.common import checkpointed, read
from bedside.llm.components import smallest_reachable

GENERATOR = 0xC75
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints under one key beyond which they are linked without pairs.
CROWDED = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash: each bit as in over half of the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = map(xxh64_intdigest, shingles, repeat(42))
    ones, total = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each 12-bit message; nearest error and far codewords of each 11-bit syndrome."""
    remainder = np.arange(4096) << 11
    for bit in range(22, 10, -1):
        remainder = np.where(remainder >> bit & 1, remainder ^ GENERATOR << (bit - 11), remainder)
    words = np.arange(4096) << 11 | remainder
    sevens = words[np.bitwise_count(words) == 7]
    error, far = np.zeros(2048, np.int64), np.full((2048, 5), -1, np.int64)
    for size in range(1, 4):
        for bits in combinations(range(23), size):
            pattern = sum(1 << b for b in bits)
            syndrome = remainder[pattern >> 11] ^ pattern & 2047
            error[syndrome] = pattern
            if size == 3:
                far[syndrome] = sevens[sevens & pattern == pattern] >> 11
    return remainder, error, far


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints: one home per segment (n x 3), up to six in reach (n x 18, -1 for none)."""
    remainder, error, far = golay_tables()
    parts = [prints >> at & (1 << width) - 1 for at, width in SEGMENTS]
    homes, reach = [], []
    for i, equal in enumerate(parts):
        near = parts[(i + 1) % 3]
        syndrome = remainder[near >> 11] ^ near & 2047
        code = (near ^ error[syndrome]) >> 11
        prefix = i << 34 | equal << 12
        homes.append(prefix | code)
        others = far[syndrome]
        reach.append(np.column_stack([homes[-1], np.where(others < 0, -1, prefix[:, None] | code[:, None] ^ others)]))
    return np.column_stack(homes), np.column_stack(reach)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint) for every document; a text without words has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def fuzzy_keys(prints: DataFrame) -> DataFrame:
    """Rows (key, home, fingerprint): every codeword in a fingerprint's reach, and whether it is home."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            _, reach = segment_keys(values)
            row, column = np.nonzero(reach >= 0)
            columns = [pa.array(reach[row, column]), pa.array(column % 6 == 0), pa.array(values[row])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "home", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(expand, "key long, home boolean, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Rows (a, b) that link distinct fingerprints at most ``max_bits`` (0 to 2) apart.

    Under crowded keys not every such pair has a row, but all that the pairs would link, directly or
    through others, is linked.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("three segments find pairs up to two bits apart")
    keys = fuzzy_keys(prints)
    crowd = keys.groupBy("key").count().where(F.col("count") > CROWDED).select("key")
    crowd = checkpointed(crowd)
    quiet = keys.join(crowd, "key", "left_anti")
    homes = quiet.where("home").select("key", F.col("fingerprint").alias("a"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint")))
    pairs = homes.join(quiet, "key").where((F.col("a") != F.col("fingerprint")) & (apart <= max_bits))
    pairs = pairs.select(F.least("a", "fingerprint").alias("a"), F.greatest("a", "fingerprint").alias("b"))
    crowded = keys.join(crowd, "key", "left_semi").select("fingerprint").distinct()
    return pairs.unionByName(one_bit_links(crowded, max_bits)).distinct()


def one_bit_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints without pairs: two are two bits apart when they share a value one bit off each.

    Each value that several fingerprints reach links all of them to the smallest.
    """
    flips = F.array(*[F.lit(0 if i < 0 else 1 << i if i < 63 else -(1 << 63)) for i in range(-1, 64 if max_bits else 0)])
    near = prints.select("fingerprint", F.explode(flips).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("through"))
    if max_bits == 1:
        near = near.join(prints.select(F.col("fingerprint").alias("through")), "through", "left_semi")
    first = near.groupBy("through").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return near.join(first, "through").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b"))


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id): documents linked through fingerprints a few bits apart.

    The fingerprint is 16 hexadecimal digits, the component is its smallest doc_id.  Null, empty and
    blank texts share fingerprint 0 and are linked like any others.  Exact copies meet in their
    fingerprint and are compared once.  Repeated rows stay repeated, other columns play no part, and
    an empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(documents, shingle))
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = smallest_reachable(prints, "fingerprint", "first_id", close_pairs(prints, max_bits))
    return marked.join(linked, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate group of every document, from three-word shingles and at most two differing bits."""
    return near_duplicate_groups(read(spark, source, "documents"))
