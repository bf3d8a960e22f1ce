"""Reading declared tables and publishing versioned snapshots.

Plain Parquet has no MERGE, so every load writes into a fresh version folder
and the newest folder whose write committed is the current table. A failed or
stopped write therefore never changes what readers see, and a path being read
is never overwritten. The run log is append-only: each event is its own small
committed write.

Silver and gold are split into buckets by the hash of their key. A load
writes only the buckets in which it changes a row; a small list in the
version folder, written last, names the folder of every bucket. Other tables
are written whole, and Spark's ``_SUCCESS`` marker commits them.

A store may sit on top of a read-only folder of seed tables
(``<seed_dir>/<name>.parquet``): they are the state before the store's
first own write.
"""

from __future__ import annotations

import datetime
import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinlake import schemas
from vinlake.functions import compare_key
from vinlake.session import checkpoint_dir

_VERSION = re.compile(r"^v(\d{10})$")
EVENTS_DIR = "events"
#: Keys of the tables that are kept in buckets.
BUCKET_KEYS = {"invoice_silver": "chave_de_acesso", "vehicle_gold": "chassis_serial_number"}
BUCKET_LIST = "_buckets.json"
#: Up to this many buckets, every task may write a file of its own to each.
FEW_BUCKETS = 64


def literal_frame(spark: SparkSession, schema: T.StructType, rows: list[tuple]) -> DataFrame:
    """A small DataFrame of ``rows`` built from typed literals, so that it
    runs entirely in the JVM (no Python worker, unlike creating a
    DataFrame from Python data). Times are given as text and cast, which
    keeps zone-free timestamps free of any zone conversion."""
    def lit(value, dtype: T.DataType):
        if value is None:
            return F.lit(None).cast(dtype)
        if isinstance(value, (datetime.datetime, datetime.date)):
            return F.lit(value.isoformat(sep=" ") if isinstance(value, datetime.datetime)
                         else value.isoformat()).cast(dtype)
        return F.lit(value).cast(dtype)

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    frames = [spark.range(1).select(*[lit(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
              for row in rows]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionAll(frame)
    return out


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with its declared schema, so a
    drifted file fails loudly and projections prune columns at the scan."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class _FileSystem:
    """Thin access to the Hadoop file system behind a path (HDFS, object
    stores or local), used only to list versions and to keep bucket lists."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = self._jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def is_file(self, path: str) -> bool:
        p = self._Path(path)
        return bool(self._fs.exists(p) and self._fs.getFileStatus(p).isFile())

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def commit_text(self, path: str, text: str) -> None:
        """Write a small file that appears whole or not at all."""
        part = self._Path(f"{path}.part")
        stream = self._fs.create(part, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not self._fs.rename(part, self._Path(path)):
            raise OSError(f"cannot commit {path}")


class TableStore:
    """Versioned snapshot tables and an append-only run log under ``root``.

    ``buckets`` is the number of parts silver and gold are kept in. A bucket
    is what a small change rewrites, so it should hold no more than a few
    files; with another number than before, the next load writes all anew.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None,
                 seed_tables: set[str] | None = None, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None
        self.seed_tables = seed_tables
        self.buckets = buckets
        self._fs = _FileSystem(spark, self.root)
        self._shown: dict[str, DataFrame] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, seed_dir: str | None = None,
                seed_tables: set[str] | None = None, prefix: str = "vinlake-store") -> "TableStore":
        """A new, empty store in the session's shared checkpoint folder.
        ``seed_tables`` limits which tables of ``seed_dir`` are seen."""
        root = f"{checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        return cls(spark, root, seed_dir, seed_tables)

    def _seed_path(self, name: str) -> str | None:
        if not self.seed_dir or (self.seed_tables is not None and name not in self.seed_tables):
            return None
        path = table_path(self.seed_dir, name)
        return path if self._fs.exists(path) else None

    def is_file(self, path: str) -> bool:
        return self._fs.is_file(path)

    # -- snapshots -------------------------------------------------------
    def _versions(self, name: str) -> list[tuple[int, str]]:
        found = []
        for d in self._fs.list_dirs(f"{self.root}/{name}"):
            m = _VERSION.match(d)
            if m:
                found.append((int(m.group(1)), f"{self.root}/{name}/{d}"))
        return sorted(found)

    def _committed(self, path: str) -> bool:
        return self._fs.exists(f"{path}/_SUCCESS") or self._fs.exists(f"{path}/{BUCKET_LIST}")

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed version, else the seed table."""
        for _, path in reversed(self._versions(name)):
            if self._committed(path):
                return path
        return self._seed_path(name)

    def _new_version(self, name: str) -> str:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1][0] + 1 if versions else 1:010d}"

    def exists(self, name: str) -> bool:
        if name == "run_log":
            return self._log_exists()
        return self.current_path(name) is not None

    def show_as(self, name: str, df: DataFrame) -> None:
        """Let this store's readers see ``df`` as table ``name``, which is
        not written: for an input cut to a part or extended by some rows."""
        self._shown[name] = df

    def read(self, name: str, schema: T.StructType | None = None,
             buckets: Iterable[int] | None = None) -> DataFrame:
        """The current table; with ``buckets``, only the rows of these."""
        if name == "run_log":
            return self.read_log()
        if name in self._shown:
            shown = self._shown[name]
            return shown if buckets is None else shown.where(self.bucket(BUCKET_KEYS[name]).isin(sorted(buckets)))
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        schema = schema or schemas.TABLE_SCHEMAS.get(name)
        kept = self._bucket_list(path)
        if kept is not None and (buckets is None or kept["buckets"] == self.buckets):
            wanted = kept["folders"].keys() if buckets is None else {str(b) for b in buckets}
            folders = [folder for bucket, folder in kept["folders"].items() if bucket in wanted]
            if not folders:
                return literal_frame(self.spark, schema, [])
            return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}/{folder}" for folder in folders])
        if buckets is not None:
            return self.read(name, schema).where(self.bucket(BUCKET_KEYS[name]).isin(sorted(buckets)))
        reader = self.spark.read
        if schema is not None and not path.startswith(f"{self.root}/"):
            reader = reader.schema(schema)
        return reader.parquet(path)

    def publish(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name``. The version becomes
        current only when the whole write has committed."""
        path = self._new_version(name)
        df.write.mode("errorifexists").parquet(path)
        return path

    # -- buckets ---------------------------------------------------------
    def bucket(self, key: str | Column) -> Column:
        """The bucket of a key of silver or gold."""
        return F.pmod(F.hash(compare_key(key)), F.lit(self.buckets))

    def _bucket_list(self, path: str | None) -> dict | None:
        """The bucket list of a version; seed tables have none."""
        if path is None or not path.startswith(f"{self.root}/"):
            return None
        listed = f"{path}/{BUCKET_LIST}"
        return json.loads(self._fs.read_text(listed)) if self._fs.exists(listed) else None

    def to_rewrite(self, name: str, changed: Iterable[int]) -> list[int]:
        """The buckets a load must write that changes rows in ``changed``:
        all of them while the table is not in these buckets yet."""
        kept = self._bucket_list(self.current_path(name))
        if kept is None or kept["buckets"] != self.buckets:
            return list(range(self.buckets))
        return sorted(changed)

    def publish_buckets(self, name: str, rows: DataFrame, buckets: Iterable[int], top_id: int) -> str:
        """Publish the next version of silver or gold: ``rows`` are all rows
        of ``buckets`` (from ``to_rewrite``), and the other buckets stay in
        the folders that hold them. ``top_id`` is the greatest id given so
        far. The version becomes current when its list is written.

        Merged rows lie by the hash of their key already, so a task holds few
        buckets; only for many buckets are the rows shuffled to gather each."""
        kept = self._bucket_list(self.current_path(name)) or {"folders": {}}
        path, buckets = self._new_version(name), {str(b) for b in buckets}
        placed = rows.withColumn("bucket", self.bucket(BUCKET_KEYS[name]))
        if self.buckets > FEW_BUCKETS:
            placed = placed.hint("rebalance", "bucket")
        placed.write.mode("errorifexists").partitionBy("bucket").parquet(f"{path}/rows")
        folders = {b: folder for b, folder in kept["folders"].items() if b not in buckets}
        version = path.rsplit("/", 1)[1]
        for folder in self._fs.list_dirs(f"{path}/rows"):
            folders[folder.partition("=")[2]] = f"{version}/rows/{folder}"
        self._fs.commit_text(f"{path}/{BUCKET_LIST}", json.dumps(
            {"buckets": self.buckets, "top_id": top_id, "folders": folders}))
        return path

    def top_id(self, name: str) -> int:
        """The greatest id given in silver or gold so far."""
        kept = self._bucket_list(self.current_path(name))
        return kept["top_id"] if kept else int(self.read(name).agg(F.max("id")).first()[0] or 0)

    def superseded(self, name: str, keep: int = 1) -> list[str]:
        """Folders that the newest ``keep`` committed versions of a table do
        not read, left by older versions and by failed writes before the
        newest version. They may be deleted once no reader uses them."""
        versions = [path for _, path in self._versions(name)]
        committed = [path for path in versions if self._committed(path)]
        if not committed:
            return []
        kept = committed[-keep:]
        used = {f"{self.root}/{name}/{folder}" for path in kept
                for folder in (self._bucket_list(path) or {"folders": {}})["folders"].values()}
        old = []
        for path in versions[:versions.index(committed[-1])]:
            if path in kept:
                continue
            rows = [f"{path}/rows/{folder}" for folder in self._fs.list_dirs(f"{path}/rows")]
            old += [r for r in rows if r not in used] if used & set(rows) else [path]
        return old

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create ``name`` empty with ``schema`` if it does not exist yet.
        Returns True when the table was created."""
        if self.exists(name):
            return False
        empty = literal_frame(self.spark, schema, [])
        if name == "run_log":
            empty.write.mode("append").parquet(f"{self.root}/run_log/{EVENTS_DIR}")
        else:
            self.publish(name, empty)
        return True

    # -- run log ---------------------------------------------------------
    def _log_exists(self) -> bool:
        if self._fs.exists(f"{self.root}/run_log/{EVENTS_DIR}"):
            return True
        return self._seed_path("run_log") is not None

    def read_log(self) -> DataFrame:
        """All run-log events: the seed log plus every event appended here."""
        parts = []
        if self._seed_path("run_log") is not None:
            parts.append(read_table(self.spark, self.seed_dir, "run_log"))
        own = f"{self.root}/run_log/{EVENTS_DIR}"
        if self._fs.exists(own):
            parts.append(self.spark.read.schema(schemas.RUN_LOG_SCHEMA).parquet(own))
        if not parts:
            raise FileNotFoundError(f"run log does not exist in {self.root}")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_events(self, events: DataFrame) -> None:
        """Append run-log events; each call is one committed write."""
        (events.select([f.name for f in schemas.RUN_LOG_SCHEMA.fields])
         .coalesce(1).write.mode("append").parquet(f"{self.root}/run_log/{EVENTS_DIR}"))
