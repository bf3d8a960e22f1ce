"""From raw documents to training-ready token shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, in the columns it was given; the last one returns what every slot of
the training order holds. ``tables_dir`` holds ``documents``, ``labels`` and
``benchmark``.

All stages treat a NULL text as an empty one. A document is a row: rows
without ``doc_id`` or with a repeated one are judged by their own text. Extra
columns of any name are carried along, and without documents every stage
returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm import queries
from vinlake.llm.decontaminate import find_leaks
from vinlake.llm.names import unused
from vinlake.llm.quality import THRESHOLD, train
from vinlake.llm.simhash import keep_one_per_group
from vinlake.sources.scratch import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. Equal texts score
    alike; without labels of both kinds every document stays."""
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of the smallest
    id, and one without id only if the group has no other. Of repeated rows
    one stays."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, and no others, whatever
    ids they share."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    leaks = find_leaks(docs.select(text.alias("content"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
                       id_col="content")
    leaked = unused("leaked", docs)
    return docs.join(leaks.select(F.col("content").alias(leaked)).distinct(), text == F.col(leaked), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their weights.
    Rows equal in id and text are taken alike."""
    return queries.mix_documents(docs, epoch_col=unused("epoch", docs)).select(docs.columns)


def write_token_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token sequences in training order; an empty
    one is an end token alone."""
    return queries.shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
