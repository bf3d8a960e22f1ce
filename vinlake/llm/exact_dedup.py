"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch of
documents is reduced to one row per digest first, then compared with the
index by a sort-merge anti-join that reads the index in place, without
shuffling it, and only the digests it lacks are appended. Texts are read
once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.sources.scratch import written


class DigestIndex:
    """A digest index stored at ``path``, a folder all executors share.

    ``name`` is the index's name in the session's catalog. Opening a path
    that already holds an index continues it; ``buckets`` must then be the
    number it was made with. One writer at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name = spark, name
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT)
            USING parquet OPTIONS (path '{path}', compression 'zstd')
            CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS""")
        self.buckets = buckets

    def known(self) -> DataFrame:
        """One row per distinct text seen so far: ``digest``, ``keep_id``."""
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate a batch and remember its new texts.

        Texts are equal when their bytes are; NULL counts as the empty
        text. A text the index knows keeps the row it names. Of the rows of
        a new text, the one with the greatest id stays. Returns one row per
        input row, repeats included:

        - ``id_col``; ``keep_id``, the id that stays for this text
        - ``group_size``: rows of this batch with the same text
        - ``kept``: whether this row's id is the one that stays, and new.
          Rows that repeat both id and text are one document and agree.
        - ``digest``: SHA-256 of the text's UTF-8 bytes, as binary

        Other columns of ``docs`` are ignored. A text whose ids are all
        NULL has a NULL ``keep_id`` and stays.
        """
        digests = written(docs.select(
            F.col(id_col).cast("long").alias("_id"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest"),
        ), "digests")
        groups = written(digests.groupBy("digest").agg(
            F.max("_id").alias("newest"), F.count("*").alias("group_size")), "digest-groups")
        known = self.known()
        seen = written(groups.join(known.hint("merge"), "digest")
                       .select("digest", "keep_id", "group_size", F.lit(False).alias("fresh")), "digests-seen")
        fresh = written(groups.join(known.hint("merge"), "digest", "left_anti")
                        .select("digest", F.col("newest").alias("keep_id"), "group_size",
                                F.lit(True).alias("fresh")), "digests-fresh")
        (fresh.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").option("compression", "zstd")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name))
        return (digests.join(seen.unionAll(fresh), "digest")
                .select(F.col("_id").alias(id_col), "keep_id", "group_size",
                        (F.col("fresh") & F.col("_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest"))
