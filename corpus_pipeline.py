"""Turns raw documents into packed training sequences, one stage after another.

Each stage gets what the one before kept, with the columns of `documents`, and its decision is final:
a text in no known language, a toxic text or a near copy goes no further.  Stages are stored as
Parquet between each other, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm import language_id, near_duplicates, packing, toxicity
from bedside.llm.common import read, shared_folder
from bedside.llm.tokens import default_tokenizer

#: Least cosine with the nearest language for a text to count as being in it.
LEAST_LANGUAGE_SCORE = 0.1
#: A text of fewer letters is too short to tell, since even a clean one can score less than that.
TELLING_LETTERS = 80
#: Names a document within the near-duplicate stage.
ROW_KEY = "_row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and longer texts that resemble no language of the labelled ones."""
    found = language_id.language_of(F.col("text"), language_id.learn_profiles(docs))
    short = F.length(F.regexp_replace("text", r"\P{L}+", "")) < TELLING_LETTERS
    alike = F.when(found["score"] >= LEAST_LANGUAGE_SCORE, True).otherwise(short)
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & alike)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the toxicity model, trained on the labelled ones, scores 0.5 or more."""
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Of repeated rows one stays.  A document without a doc_id comes after all others of its group, and
    stays if it has no near copy.
    """
    last = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    keyed = docs.withColumn(ROW_KEY, F.coalesce("doc_id", last))
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(firsts, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY, "text"]).drop(ROW_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, packed into sequences of 1024."""
    return packing.pack_texts(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to `documents` and return the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
