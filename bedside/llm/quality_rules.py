"""Quality filtering by weak supervision: rules vote, and their reliability is learned without labels.

Each rule looks at one property of a text and says good, bad or nothing.  Expectation-maximisation over
the votes of the whole corpus estimates how often each rule says so for good and for bad texts, and
those estimates turn a text's votes into the probability that it is good.  A text is kept or dropped on
that probability, not for failing any single rule.

Everything per text is built-in Spark SQL; only the counts of equal vote patterns, at most 3 to the
power of the number of rules, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.common import checkpointed, read

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
GOOD, BAD = 1, -1
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text; a null text has no words.

    ``n_repeat_words`` are the words in windows of eight that occur twice or more in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = documents.select(
        "doc_id",
        F.filter(F.split(text, SPACE), lambda word: word != "").alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}!]+", "")).cast("long").alias("n_loud"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{N}\x20\x09-\x0D]+", "")).cast("long").alias("n_marks"),
    )
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)))
    rows = rows.select(
        "doc_id",
        "n_symbols",
        "n_loud",
        "n_marks",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda value, at: F.struct(value.alias("value"), at.alias("at")))
    rows = rows.withColumn("windows", F.when(repeats, F.array_sort(placed)))
    twin = lambda x, i: F.coalesce(F.get("windows", i)["value"] == x["value"], F.lit(False))
    found = F.filter("windows", lambda x, i: twin(x, i - 1) | twin(x, i + 1))
    rows = rows.withColumn("windows", F.array_sort(F.transform(found, lambda x: x["at"])))
    covered = F.transform("windows", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(at - F.get("windows", i - 1), F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("windows")


def vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, BAD).when(good, GOOD).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote over the columns of ``text_counts``: 1 good, -1 bad, 0 abstains."""
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    chars = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    symbols, loud, marks = F.col("n_symbols") / words, F.col("n_loud") / chars, F.col("n_marks") / chars
    repeated, distinct = F.col("n_repeat_words") / words, F.col("n_distinct") / words
    length = F.col("word_chars") / words
    return {
        "symbols": vote(symbols, symbols < 0.05, symbols > 0.2),
        "loud": vote(loud, loud < 0.08, loud > 0.25),
        "marks": vote(marks, marks < 0.06, marks > 0.1),
        "repeated": vote(repeated, repeated < 0.05, repeated > 0.3),
        "distinct": vote(distinct, distinct > 0.5, (distinct < 0.3) & (words < 5000)),
        "word_length": vote(length, length.between(3, 9), (length < 2) | (length > 14)),
        "lines": vote(words, F.col("n_dup_lines") == 0, F.col("n_dup_lines") > 5),
        "short": vote(words, words >= 50, words < 10),
    }


def learn_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of a good text, and for each rule the log-odds that each of its votes adds.

    ``patterns`` are distinct vote patterns with the number of texts that have each.  The first guess is
    that a text is good unless rules object, the less likely the more do; every count starts at one.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    belief = [0.95 * 0.3 ** votes.count(BAD) for votes, _ in patterns]
    for _ in range(rounds):
        good = 1 + sum(b * n for b, (_, n) in zip(belief, patterns))
        bad = 1 + sum((1 - b) * n for b, (_, n) in zip(belief, patterns))
        prior, weights = math.log(good / bad), []
        for j in range(n_rules):
            seen = {(v, y): 1.0 for v in (GOOD, BAD) for y in (GOOD, BAD)}
            for b, (votes, n) in zip(belief, patterns):
                if votes[j]:
                    seen[votes[j], GOOD] += b * n
                    seen[votes[j], BAD] += (1 - b) * n
            totals = {y: seen[GOOD, y] + seen[BAD, y] for y in (GOOD, BAD)}
            weights.append({v: math.log(seen[v, GOOD] / totals[GOOD] * totals[BAD] / seen[v, BAD]) for v in (GOOD, BAD)})
        odds = [prior + sum(w[v] for w, v in zip(weights, votes) if v) for votes, _ in patterns]
        new = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
        done = max((abs(a - b) for a, b in zip(new, belief)), default=0) < 1e-6
        belief = new
        if done:
            break
    return (prior, weights) if patterns else (0.0, [])


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts, rule votes, ``base_failed``, posterior ``quality`` (0 to 1) and ``kept`` of every document.

    A text fails outright with under 20 words or with over 30 % of its words in repeated windows.  Null,
    empty and blank texts have no words and fail.  Repeated rows stay repeated, other columns play no
    part, and an empty table gives an empty result.
    """
    rules = rule_votes()
    counts = checkpointed(text_counts(documents).withColumns({f"votes_{name}": rule for name, rule in rules.items()}))
    names = [f"votes_{name}" for name in rules]
    patterns = [(tuple(row[:-1]), row[-1]) for row in counts.groupBy(*names).count().collect()]
    prior, weights = learn_rules(sorted(patterns))
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        odds = odds + F.when(F.col(name) == GOOD, weight[GOOD]).when(F.col(name) == BAD, weight[BAD]).otherwise(0.0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counts.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def run_document_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    judged = judge_quality(read(spark, source, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality")
