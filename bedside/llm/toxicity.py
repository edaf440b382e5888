"""Toxicity scores from a support vector machine on a gap-tolerant string kernel.

Two words are alike as far as they share letter triples in order, even with other letters between:
a triple that spans more letters counts less.  Characters that are no letters are skipped, so both
`idxiot` and `i.d.i.o.t` stay close to the plain word.  A text is described by how close its
closest word comes to each of a few dozen landmark words (Nystroem's approximation of the kernel),
so one insult shows as clearly in a long text as in one sentence.  A linear machine on that
description, trained on labelled sentences, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations
from math import comb
from string import punctuation as PUNCTUATION

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.common import checkpointed, id_remainder, learning_sample, read
from bedside.llm.language_id import letter_symbols
from bedside.llm.tokens import WordEncoder

SPAN = 6
#: Letters of a word's beginning, which inflected forms share.
STEMS = (4, 5)
DECAY = 0.9
#: Closeness counts by this power, so that a near match stands out from what any long text holds.
SHARPNESS = 4
#: A word longer than this is compared by its overlapping parts.
LONGEST_WORD = 40
#: A mark is in so many toxic texts at least, and would be by chance with less than this probability.
LEAST_TEXTS = 3
CHANCE = 2e-4
#: Further marks are learned only for toxic texts that hold fewer than this.
MARKS_A_TEXT = 3
ROWS_AT_ONCE = 256
#: Four or more single letters with a blank between them, as in a spelled-out word, and a quick test.
SPELLED = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
MAYBE_SPELLED = re.compile(r" \w \w ")
SENTENCE_END = re.compile(r"[.!?]\s|\n")


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Letter triples within ``SPAN`` letters of each word, one group per shape of triple.

    Yields the words' indexes in ascending order, the triples' codes and their common weight.
    """
    points = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.cumsum(points == 10) - (points == 10)
    symbol = letter_symbols()[points].astype(np.int32)
    owner, symbol = owner[symbol > 0], symbol[symbol > 0]
    for second, third in combinations(range(1, SPAN), 2):
        n = max(0, len(symbol) - third)
        same = owner[:n] == owner[third:]
        code = symbol[:n] << 12 | symbol[second : n + second] << 6 | symbol[third:]
        yield owner[:n][same], code[same], DECAY ** (third - 2)


def split_words(text: str) -> list[str]:
    if MAYBE_SPELLED.search(text):
        text = SPELLED.sub(lambda m: m[0].replace(" ", ""), text)
    words = list({w.strip(PUNCTUATION) for w in set(text.lower().split())})
    if max(map(len, words), default=0) > LONGEST_WORD:
        step = LONGEST_WORD // 2
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, max(1, len(w) - step), step)]
    return words


@dataclass
class ToxicityModel(WordEncoder):
    """Landmark words, and the weights of a text's closeness to each."""

    landmarks: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0

    def __post_init__(self) -> None:
        super().__init__()
        groups = list(subsequences(self.landmarks))
        codes = np.unique(np.concatenate([code for _, code, _ in groups]))
        self._row = np.zeros(1 << 18, np.int32)
        self._row[codes] = np.arange(1, len(codes) + 1)
        self._table = np.zeros((len(codes) + 1, len(self.landmarks)), np.float32)
        for word, code, weight in groups:
            np.add.at(self._table, (self._row[code], word), weight)
        self._table /= np.maximum((self._table**2).sum(0), 1e-9)

    def __getstate__(self) -> dict:
        return {"landmarks": self.landmarks, "weights": self.weights, "bias": self.bias}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def closeness(self, words: list[str]) -> np.ndarray:
        """How much of each landmark the words hold: the kernel over the landmark's own, at most 1."""
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        for word, code, weight in subsequences(words):
            row = self._row[code]
            word, row = word[row > 0], row[row > 0]
            if len(word):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                out[word[first]] += weight * np.add.reduceat(self._table[row], first, axis=0)
        return np.minimum(out, 1)

    def words(self, text: str) -> list[str]:
        return split_words(text)

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Each word's closeness to the landmarks, in steps of 1/255."""
        for start in range(0, len(words), 5000):
            close = np.rint(self.closeness(words[start : start + 5000]) * 255).astype(np.uint8)
            yield from map(bytes, close)

    def describe(self, texts: list[str]) -> np.ndarray:
        """For each text, how close its closest word comes to each landmark."""
        rows = [np.frombuffer(x, np.uint8).reshape(-1, len(self.landmarks)) for x in self.encode(texts)]
        return (np.array([row.max(0, initial=0) for row in rows]) / 255) ** SHARPNESS

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability-like score of each text, 0 to 1."""
        if not self.landmarks:
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        return 1 / (1 + np.exp(-4 * (self.describe(texts) @ self.weights + self.bias)))


def marks_toxicity(toxic: int, clean: int, sizes: np.ndarray) -> bool:
    """Whether a word in so many toxic and clean texts is fifty times rarer among clean ones, beyond chance."""
    if toxic < LEAST_TEXTS or toxic / sizes[1] <= 50 * clean / sizes[0]:
        return False
    n, share = toxic + clean, sizes[1] / sizes.sum()
    return sum(comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(toxic, n + 1)) < CHANCE


def word_beginnings(text: str) -> set[str]:
    """Words of a text that are long enough to mark it, and their beginnings."""
    words = split_words(text)
    return {w for w in (*words, *(w[:n] for n in STEMS for w in words)) if len(w) > 3}


def choose_marks(excess: dict[str, float], holders: dict[str, set[int]]) -> list[str]:
    """Marks of toxic texts, the strongest first, without those close to a stronger one.

    ``excess`` says how much more often each is in toxic texts, ``holders`` in which ones.  Marks are added until
    every toxic text that holds any has ``MARKS_A_TEXT``, so insults of rarer languages are learned too.
    """
    marks = sorted(excess, key=lambda w: (-excess[w], -len(w), w))
    held: Counter[int] = Counter()
    chosen: list[str] = []
    while marks:
        best = marks[0]
        chosen.append(best)
        held.update(holders[best])
        near = ToxicityModel([best]).closeness(marks)[:, 0] > 0.8
        marks = [w for w, close in zip(marks, near) if not close and w not in best]
        marks = [w for w in marks if any(held[text] < MARKS_A_TEXT for text in holders[w])]
    return chosen


def choose_landmarks(sample: DataFrame, common_words: int) -> list[str]:
    """Words and word beginnings that mark toxic texts, then frequent words of other texts.

    ``sample`` has row (a number), text and toxic.  Words are counted in the tasks; only possible marks are collected.
    """

    @F.arrow_udf("array<string>")
    def beginnings(texts: pa.Array) -> pa.Array:
        return pa.array((sorted(word_beginnings(text.as_py())) for text in texts), pa.list_(pa.string()))

    found = sample.groupBy("toxic").count().collect()
    sizes = np.bincount([r["toxic"] for r in found], [r["count"] for r in found], 2)
    words = sample.select("row", "toxic", F.explode(beginnings("text")).alias("word")).groupBy("word")
    words = words.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.collect_set(F.expr("IF(toxic = 1, row, NULL)")).alias("held"))
    words = checkpointed(words)
    rarer = F.size("held") / float(sizes[1]) > 50 * F.col("clean") / float(sizes[0])
    marks = words.where((F.size("held") >= LEAST_TEXTS) & rarer).collect()
    marks = [r for r in marks if marks_toxicity(len(r["held"]), r["clean"], sizes)]
    excess = {r["word"]: len(r["held"]) / sizes[1] - 50 * r["clean"] / sizes[0] for r in marks}
    chosen = choose_marks(excess, {r["word"]: set(r["held"]) for r in marks})
    common = words.where("clean > 0").where(~F.col("word").isin(chosen)).orderBy(F.desc("clean"), "word")
    return chosen + [r["word"] for r in common.limit(common_words).collect()]


def train_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, toxic texts counting twice, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    sign = np.where(y > 0, 1.0, -1.0)
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    share = np.where(y > 0, 2, 1)[:, None] / len(x)
    for _ in range(50):
        active = sign * (x @ w) < 1
        a = x[active] * share[active]
        new = np.linalg.solve(a.T @ x[active] + ridge, a.T @ sign[active])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w[:-1], float(w[-1])


def learn_toxicity(labelled: DataFrame, max_texts: int = 4000, common_words: int = 8) -> ToxicityModel:
    """Train on rows (doc_id, text, toxic), of which at most ``max_texts`` are read.

    A first machine, trained on whole texts, finds the worst sentence of each toxic text.  The second
    one learns to tell clean texts from clean texts with one such sentence put in, so that a single
    insult is enough, however long the text.  Every other sentence counts less, as with letters put
    between those of its insult.

    With no labelled row, or with one class alone, every text gets the same score: that class's share.
    """
    rows = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", "toxic")
    sample = learning_sample(rows, "doc_id", max_texts).repartition("doc_id")
    sample = checkpointed(sample.withColumn("row", F.monotonically_increasing_id()))
    classes = [r["toxic"] for r in sample.select("toxic").distinct().collect()]
    if len(classes) < 2:
        return ToxicityModel([], bias=10.0 if classes == [1] else -10.0)
    model = ToxicityModel(choose_landmarks(sample, common_words))

    def described(rows: DataFrame, describe: Callable[[str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Labels and descriptions, in the order of doc_id."""

        @F.arrow_udf("binary")
        def row(texts: pa.Array) -> pa.Array:
            return pa.array((describe(text.as_py()).astype(float).tobytes() for text in texts), pa.binary())

        found = rows.select("doc_id", "row", "toxic", row("text").alias("seen")).toPandas().sort_values(["doc_id", "row"])
        return found["toxic"].to_numpy(), np.array([np.frombuffer(x) for x in found["seen"]])

    near = model.closeness(model.landmarks).astype(float) ** SHARPNESS
    values, vectors = np.linalg.eigh((near + near.T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    toxic, seen = described(sample, lambda text: model.describe([text])[0])
    direction = whiten @ train_machine(seen @ whiten, toxic)[0]

    def worst_sentence(text: str) -> np.ndarray:
        sentences = model.describe(SENTENCE_END.split(text))
        return sentences[(sentences @ direction).argmax()]

    clean = seen[toxic == 0]
    _, worst = described(sample.where("toxic = 1"), worst_sentence)
    for i, n in enumerate(np.flatnonzero(toxic)):
        seen[n] = np.maximum(worst[i] * (0.75 if i % 2 else 1), clean[i % len(clean)])
    weights, bias = train_machine(seen @ whiten, toxic)
    return ToxicityModel(model.landmarks, whiten @ weights, bias)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score of a whole text, 0 to 1; a null or empty text is scored as one without any word."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            scores.extend(model.score([t or "" for t in texts.slice(start, ROWS_AT_ONCE).to_pylist()]))
        return pa.array(scores, pa.float64())

    return score(text)


def run_document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is never learned from."""
    documents = read(spark, source, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read(spark, source, "labels").select("doc_id", "toxic").where(~held_out)
    model = learn_toxicity(documents.select("doc_id", "text").join(labels, "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
