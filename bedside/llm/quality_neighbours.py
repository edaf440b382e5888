"""Quality scores by a vote of the most similar labelled texts.

A text's terms are the patterns of its characters (letters by case, digits and each punctuation mark, in
threes) and how often a word follows itself.  Latent semantic analysis turns them into short vectors.  All
labelled vectors go to every task; each document is compared with every one of them, block by block,
and its nearest neighbours vote with their cosine as weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.common import id_remainder, learning_sample, read, text_blocks

CLASSES = 16
REPEATED = CLASSES**3
ROWS_AT_ONCE = 256


@cache
def character_classes() -> np.ndarray:
    """0 for white space, 1-3 for small letters, capitals and digits, the rest by punctuation mark."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = 2 if char.isupper() else 1
        elif char.isdigit():
            table[point] = 3
        elif not char.isspace():
            table[point] = 4 + point % (CLASSES - 4)
    return table


def term_shares(texts: list[str]) -> np.ndarray:
    """Square roots of each term's share of its text; rows of zeros for texts without characters."""
    out = np.zeros((len(texts), REPEATED + 1))
    table = character_classes()
    for points, owner in text_blocks(texts, overlap=2):
        kind = table[points].astype(np.int64)
        code = kind[:-2] * CLASSES**2 + kind[1:-1] * CLASSES + kind[2:]
        inside = owner[:-2] == owner[2:]
        key = owner[:-2][inside] * (REPEATED + 1) + code[inside]
        out += np.bincount(key, minlength=out.size).reshape(out.shape)
    out /= np.maximum(out.sum(1, keepdims=True), 1)
    for i, text in enumerate(texts):
        words = text.split()
        out[i, REPEATED] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(out).astype(np.float32)


@dataclass(frozen=True)
class LabelledVectors:
    """The latent vectors of labelled texts, with what turns a text's terms into such a vector."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, terms: np.ndarray) -> np.ndarray:
        vectors = (terms - self.centre) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of good labels among the nearest labelled texts, weighted by cosine, 0 to 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.place(term_shares(texts)) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6).astype(float)
        return np.clip((weight * self.labels[nearest]).sum(1) / weight.sum(1), 0, 1)


def learn_neighbours(
    labelled: DataFrame, max_texts: int = 4000, dimensions: int = 24, neighbours: int = 15
) -> LabelledVectors:
    """Vectors of rows (doc_id, text, quality), of which at most ``max_texts`` are read.

    Their terms are counted in the tasks.  That bound also holds for what is sent to the tasks: about 100 bytes a text.  Without any labelled
    row, every text scores 0.5.
    """

    @F.arrow_udf("terms array<int>, shares array<float>")
    def shares(texts: pa.Array) -> pa.Array:
        rows = [term_shares([text.as_py()])[0] for text in texts]
        held = [np.flatnonzero(row) for row in rows]
        columns = [pa.array(held, pa.list_(pa.int32())), pa.array([r[h] for r, h in zip(rows, held)], pa.list_(pa.float32()))]
        return pa.StructArray.from_arrays(columns, ["terms", "shares"])

    rows = labelled.where("text IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality", shares("text").alias("found"))
    sample = learning_sample(rows, "doc_id", max_texts).select("doc_id", "quality", "found.*").toPandas().sort_values("doc_id")
    width = REPEATED + 1
    terms = np.zeros((len(sample), width), np.float32)
    for row, held, values in zip(terms, sample["terms"], sample["shares"]):
        row[held] = values
    used = np.flatnonzero(terms.any(0))
    centre, axes = np.zeros(width, np.float32), np.zeros((width, dimensions), np.float32)
    if len(terms):
        centre = terms.mean(0)
        spread = terms[:, used] - centre[used]
        _, vectors = np.linalg.eigh(spread.T @ spread)
        top = vectors[:, ::-1][:, :dimensions]
        axes[used, : top.shape[1]] = top
    model = LabelledVectors(centre, axes, np.zeros((0, dimensions)), sample["quality"].to_numpy(float), neighbours)
    return LabelledVectors(centre, axes, model.place(terms).astype(np.float32), model.labels, neighbours)


def quality_of(text: Column, model: LabelledVectors) -> Column:
    """Score of a whole text, 0 to 1; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            scores.extend(model.score([t or "" for t in texts.slice(start, ROWS_AT_ONCE).to_pylist()]))
        return pa.array(scores, pa.float64())

    return score(text)


def run_document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learned from."""
    documents = read(spark, source, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read(spark, source, "labels").select("doc_id", "quality").where(~held_out)
    model = learn_neighbours(documents.select("doc_id", "text").join(labels, "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
