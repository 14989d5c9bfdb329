"""The training-data operators applied to a folder of tables.

Each function takes ``(spark, folder)``, where the folder holds one
``<name>.parquet`` per table, and returns its result for the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.bit_planes import cluster_vectors
from clickpulse.llm.byte_pairs import BytePairs
from clickpulse.llm.languages import fit_languages
from clickpulse.llm.licenses import file_licenses
from clickpulse.llm.mixing import mix
from clickpulse.llm.near_texts import near_text_groups
from clickpulse.llm.near_vectors import near_vector_groups
from clickpulse.llm.quality import QualityModel, fit_quality
from clickpulse.llm.sharding import shard_records
from clickpulse.llm.url_filters import judge_pages
from clickpulse.llm.vector_search import nearest_vectors
from clickpulse.llm.web_archives import read_archives, write_archives
from clickpulse.session import checkpoint_dir
from clickpulse.sources.topic import table_path

#: Documents that score lower are of low quality.
MIN_QUALITY = 0.3


def near_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents; one document of each group is marked as kept."""
    return near_text_groups(spark.read.parquet(table_path(folder, "documents")))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = fit_languages(docs.where(~held_out)).languages("text")
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def token_ids(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Length and digest of every document's token ids, and of the text they decode to.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    pairs = BytePairs(spark, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = spark.read.parquet(table_path(folder, "documents")).select("doc_id", pairs.round_trip("text").alias("coded"))
    return coded.select("doc_id", (F.length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier fitted on four fifths of the labelled documents; the rest is held out."""
    return fit_quality(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it reaches the threshold."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                         model.scores("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its place in the shard, with nearly equal bytes per shard."""
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    placed = shard_records(docs, ["doc_id", "text_crc32"], "size", shards, f"{checkpoint_dir(spark)}/slot-map-{uuid.uuid4()}")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every document, laid out as files ``source/language/id``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), F.col("doc_id").cast("string"))
    found = file_licenses(docs.select(path.alias("path"), "text"))
    return found.withColumn("doc_id", F.substring_index("path", "/", -1).try_cast("bigint"))


#: Form, language and source of a document, from the top of the mixture's tree.
MIXTURE_LEVELS = ["form", "lang", "source"]
#: Long texts count double; other forms, languages and sources count alike.
MIXTURE_WEIGHTS = {("long",): 2.0}


def with_form(docs: DataFrame) -> DataFrame:
    """Add ``form``: texts of over 8000 characters are long, those under 400 are notes."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return docs.withColumn("form", F.when(size > 8000, "long").when(size < 400, "note").otherwise("article"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mixture with balanced forms, languages and sources reads each document."""
    words = F.regexp_count("text", F.lit(r"\S+"))
    docs = with_form(spark.read.parquet(table_path(folder, "documents"))).select("doc_id", *MIXTURE_LEVELS, words.alias("words"))
    return mix(docs, MIXTURE_LEVELS, F.col("words"), MIXTURE_WEIGHTS)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label, and how many each one is linked with."""
    return near_vector_groups(spark.read.parquet(table_path(folder, "embeddings")))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    return nearest_vectors(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as it stands in WARC archives written from the table and read back."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    archives = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    write_archives(pages.select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload")), archives)
    return read_archives(spark, archives, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")


#: Hosts (with their subdomains) and beginnings of paths whose pages are taken or left out.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its address or those of its aliases."""
    return judge_pages(spark.read.parquet(table_path(folder, "pages")), URL_RULES).drop("url")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among eight, with exact integer distances."""
    return cluster_vectors(spark.read.parquet(table_path(folder, "embeddings")))
