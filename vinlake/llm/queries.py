"""The operators with production settings over a folder of tables.

Every function takes ``(spark, tables_dir)``, reads the whole table it is
meant for and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm import pii, url_filter
from vinlake.llm.decontaminate import find_leaks
from vinlake.llm.exact_dedup import DigestIndex
from vinlake.llm.html_text import extract_main_text as main_text_of
from vinlake.llm.mixing import mix
from vinlake.llm.quality import THRESHOLD, QualityModel, train
from vinlake.llm.secrets import BASE_KINDS, BlobLedger
from vinlake.llm.simhash import near_duplicates
from vinlake.llm.token_shards import write_shards
from vinlake.sources.scratch import scratch_folder


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def deduplicate_exact_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every text, starting from an empty index."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", scratch_folder(spark, "digest-index"))
    return (index.add(_read(spark, tables_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept",
                    F.lower(F.hex("digest")).alias("text_sha256")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The quality model of a folder, fitted without its held-out documents."""
    labels = _read(spark, tables_dir, "labels").where(~_held_out())
    return train(_read(spark, tables_dir, "documents"), labels)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and 1 where it reaches the threshold."""
    model = quality_model(spark, tables_dir)
    return (_read(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                    model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = pii.find_personal_data(_read(spark, tables_dir, "documents"))
    base = pii.KINDS[:-1]
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(pii.span_list(base).cast("binary"), 256).alias("base_sha256"),
        pii.span_list(pii.KINDS).alias("spans"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return (_read(spark, tables_dir, "pages").select("page_id", "url", main_text_of(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


#: Weights of the corpus mixture. The general crawl gets a third, and
#: English two fifths of each domain; sources of a kind count alike.
MIXTURE = {"domain": {"crawl": 1.0, "curated": 2.0}, "language": {"en": 2.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def mix_documents(docs: DataFrame, epoch_col: str = "epoch") -> DataFrame:
    """``docs`` mixed by ``MIXTURE``, as many tokens as they have."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return mix(docs, {"domain": domain, "language": F.col("lang"), "origin": F.col("source")}, MIXTURE, epoch_col=epoch_col)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the mixture, one row for each time one is taken."""
    return mix_documents(_read(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets every document holds, and where, from a new ledger."""
    ledger = BlobLedger(spark, scratch_folder(spark, "secret-ledger"))

    def spans(only_base: bool):
        found = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS)) if only_base else F.col("secrets")
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return ledger.scan(_read(spark, tables_dir, "documents"), ["doc_id"]).select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(spans(True).cast("binary"), 256).alias("base_sha256"), spans(False).alias("spans"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def shard_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token shards to a new folder; the tokeniser is in
    the folder that the environment variable TOKENIZER_DIR names."""
    return write_shards(docs, scratch_folder(docs.sparkSession, "token-shards"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def write_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token shards: what each slot of the order holds."""
    return shard_documents(_read(spark, tables_dir, "documents"))


#: Parts of the web that are wanted or unwanted as a whole.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def ruled_urls(pages: DataFrame) -> DataFrame:
    """The addresses that ``URL_RULES`` decide, labelled with the decision."""
    url = F.col("url")
    ruling = url_filter.ruling(url_filter.host_of(url), url_filter.path_of(url), URL_RULES)
    return pages.select("url", (ruling["verdict"] == "block").alias("blocked")).where("blocked IS NOT NULL")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their address. The model that judges what no
    rule covers is trained on addresses that a rule decides."""
    pages = _read(spark, tables_dir, "pages")
    return url_filter.judge(pages, URL_RULES, url_filter.train(ruled_urls(pages)))
