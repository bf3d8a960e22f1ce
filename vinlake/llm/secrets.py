"""Secrets in texts, scanned once per content.

A ledger records which blobs (texts by content address) have been scanned
with which version of the rules. A scan addresses every text, keeps one row
per blob that the ledger lacks, searches only those, and joins the findings
back to every path and version that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.sources.scratch import written

#: Rules by kind: pattern, and the fewest characters of its last group (or
#: of the whole match). The group ``span``, if there is one, is the secret.
#: Change RULES_VERSION with them.
RULES_VERSION = 1
RULES = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
    "private_key": (r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----", 1),
    # Each run of token characters is passed once: its first prefix decides for all.
    "jwt": (r"(?<![A-Za-z0-9_-])(?:(?!\beyJ)[A-Za-z0-9_-])*+"
            r"(?P<span>eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)", 32),
    "code_host": (r"\bgh[pousr]_[A-Za-z0-9]+", 40),
}
BASE_KINDS = ("assign", "access", "hex")
_COMPILED = {kind: (re.compile(pattern), least) for kind, (pattern, least) in RULES.items()}
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, exclusive) of every secret, by
    start and then in the order of ``RULES``. Matches that are too short
    are dropped."""
    found = [(*m.span("span" if "span" in pattern.groupindex else 0), rank, kind)
             for rank, (kind, (pattern, least)) in enumerate(_COMPILED.items())
             for m in pattern.finditer(text) if len(m[pattern.groups]) >= least]
    return [(kind, start, end) for start, end, _, kind in sorted(found, key=lambda f: (f[0], f[2]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py())] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["blob", "secrets"])


class BlobLedger:
    """The ledger in folder ``path``, which all executors share. One writer
    at a time may scan."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        (spark.createDataFrame([], f"blob binary, rules int, secrets {_SPANS}")
         .write.mode("append").parquet(path))

    def scanned(self) -> DataFrame:
        """``blob``, ``rules`` and ``secrets`` of every pair scanned so far."""
        return self.spark.read.schema(f"blob binary, rules int, secrets {_SPANS}").parquet(self.path)

    def scan(self, files: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
        """Secrets of every version of every file.

        ``keys`` are the columns that name a row, such as path and commit.
        Returns one row per input row, repeats included: ``keys``, ``blob``
        (SHA-256 of the text) and ``secrets``, an array of ``kind``,
        ``start`` and ``end``. NULL counts as the empty text; other columns
        are ignored. Each blob is searched once per ``RULES_VERSION``, in
        this scan and all later ones.
        """
        names = [f"_key{i}" for i in range(len(keys))]
        content = files.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                               F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        blob = F.unhex(F.sha2(F.col("_text").cast("binary"), 256))
        held = written(content.select(*names, blob.alias("blob")), "blobs")
        known = self.scanned().where(F.col("rules") == RULES_VERSION)
        unseen = (held.groupBy("blob").agg(F.min(F.struct(*names)).alias("first"))
                  .join(known, "blob", "left_anti")
                  .select(F.col("blob").alias("_blob"), F.xxhash64("first").alias("_first")))
        # One row per unseen blob is searched; the small side is hashed, so texts are not sorted.
        chosen = content.join(unseen.hint("shuffle_hash"),
                              (F.xxhash64(F.struct(*names)) == F.col("_first")) & (blob == F.col("_blob")))
        found = (chosen.select("_blob", "_text").mapInArrow(_search, f"blob binary, secrets {_SPANS}")
                 .groupBy("blob").agg(F.max("secrets").alias("secrets")))
        found.select("blob", F.lit(RULES_VERSION).alias("rules"), "secrets").write.mode("append").parquet(self.path)
        with_secrets = (self.scanned().where((F.col("rules") == RULES_VERSION) & (F.size("secrets") > 0))
                        .select("blob", "secrets"))
        return (held.join(with_secrets, "blob", "left")
                .select(*[F.col(n).alias(k) for k, n in zip(keys, names)], "blob",
                        F.coalesce("secrets", F.array().cast(_SPANS)).alias("secrets")))
