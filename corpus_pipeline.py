"""From raw documents to token ids for training, in five stages.

Low-quality texts go first, then texts without a language; one of each group of nearly
equal texts stays; sources are mixed to target weights; and what is left is encoded.
Every stage is a function of ``(spark, docs, folder)``; its result is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import queries
from clickpulse.llm.byte_pairs import BytePairs
from clickpulse.llm.languages import UNKNOWN, fit_languages
from clickpulse.llm.mixing import mix
from clickpulse.llm.near_texts import near_text_groups
from clickpulse.session import checkpoint_dir
from clickpulse.sources.topic import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = queries.quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(model.scores("text") >= queries.MIN_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which at least one language is recognised."""
    return docs.where(fit_languages(docs).languages("text")["lang_pred"] != UNKNOWN)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal texts, also where ids are null or repeated."""
    # A row's place in the stored table tells rows apart, whatever their ids.
    row = F.monotonically_increasing_id()
    repeated = near_text_groups(docs.select(row.alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("row"))
    placed = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    return placed.join(repeated, "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture reads them, once for each epoch that holds them."""
    # The documents' own columns stay apart from those that mixing adds.
    formed = queries.with_form(docs.select(F.struct("*").alias("doc"), "doc_id", "lang", "source", "text"))
    taken = mix(formed, queries.MIXTURE_LEVELS, F.regexp_count("text", F.lit(r"\S+")), queries.MIXTURE_WEIGHTS)
    return taken.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: packed token ids of every whole text."""
    pairs = BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = docs.select("doc_id", pairs.encode("text").alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("near-duplicate texts", keep_one_of_near_copies),
    ("mixing sources", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result kept as a table in the checkpoint folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    tables = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{tables}/{number}")
        docs = spark.read.parquet(f"{tables}/{number}")
    return docs
