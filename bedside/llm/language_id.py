"""Language identification with hyperdimensional letter profiles.

Each letter has a random vector of +1 and -1.  A letter triple is the product of its letters'
vectors, each rotated by its place in the triple, so `the` and `het` point in unrelated directions.
A text is the sum of its triples, a language is the sum of its texts' unit vectors, and a text gets
the language whose vector lies at the smallest angle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.common import id_remainder, learning_sample, read, text_blocks

DIMENSIONS = 512
SYMBOLS = 64
UNDETERMINED = "und"
ROWS_AT_ONCE = 512
#: Triples whose vectors are in memory together.
TRIPLES_AT_ONCE = 2048


@cache
def letter_symbols() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter, 1-26 for a-z, other letters share the rest."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


@cache
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))


def triple_vectors(codes: np.ndarray) -> np.ndarray:
    """Bind three letters each: product of their vectors, rotated by two places, one and none."""
    letters = letter_vectors()
    first, second, third = np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters
    return first[codes >> 12] * second[codes >> 6 & 63] * third[codes & 63]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One unit vector per text; zero where a text has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    table = letter_symbols()
    # A line feed before each text makes its first letter the middle of a triple, like every other one.
    for points, owner in text_blocks(["\n" + text for text in texts], overlap=2):
        symbol = table[points].astype(np.int64)
        code = symbol[:-2] << 12 | symbol[1:-1] << 6 | symbol[2:]
        inside = (symbol[1:-1] > 0) & (owner[:-2] == owner[2:])
        base = int(owner[0])
        key, count = np.unique((owner[:-2][inside] - base) << 18 | code[inside], return_counts=True)
        if not len(key):
            continue
        codes, column = np.unique(key & (1 << 18) - 1, return_inverse=True)
        counts = np.zeros((int(owner[-1]) - base + 1, len(codes)), np.float32)
        counts[key >> 18, column] = count
        for start in range(0, len(codes), TRIPLES_AT_ONCE):
            some = slice(start, start + TRIPLES_AT_ONCE)
            out[base : base + len(counts)] += counts[:, some] @ triple_vectors(codes[some])
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    vectors: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and cosine (0 to 1) of each text; `und` and 0 where there is no letter."""
        vectors = text_vectors(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = vectors @ self.vectors.T
        best = cosines.argmax(1)
        known = vectors.any(1)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, np.clip(cosines.max(1), 0, 1), 0).astype(float)


def learn_profiles(texts: DataFrame, max_texts: int = 4000) -> LanguageProfiles:
    """Language vectors from rows (doc_id, text, lang), of which at most ``max_texts`` are read.

    Texts become vectors in the tasks; only these are collected.  Rows without a text or a language teach nothing; without any other row, every text gets `und`.
    """

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array((text_vectors([text.as_py()]).tobytes() for text in texts), pa.binary())

    rows = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", vector("text").alias("vector"))
    sample = learning_sample(rows, "doc_id", max_texts).toPandas().sort_values("doc_id")
    languages = sorted(set(sample["lang"]))
    vectors = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(-1, DIMENSIONS)
    sums = np.array([vectors[(sample["lang"] == x).to_numpy()].sum(0) for x in languages])
    sums = sums.reshape(len(languages), DIMENSIONS)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return LanguageProfiles(languages, (sums / np.where(length > 0, length, 1)).astype(np.float32))


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct (lang_pred, score) of a whole text.

    A null or empty text, or one without letters, gets `und` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            found = profiles.predict([t or "" for t in texts.slice(start, ROWS_AT_ONCE).to_pylist()])
            names.extend(found[0])
            scores.extend(found[1])
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text)


def run_document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    documents = read(spark, source, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    profiles = learn_profiles(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
