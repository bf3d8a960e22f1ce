"""Token sequences in training order, in binary shards of fixed stride.

Texts are tokenised and packed into sequences of one length. A keyed
Feistel permutation gives every sequence its place in the training order,
so the order is random but needs no stored shuffle: the numbers of all
sequences are permuted among themselves, walking on from results that lie
outside their range. Ranges of places are shards; each is sorted and
written by one task as records of equal size, so a reader can go on from
any slot by seeking.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinlake.sources.scratch import written

#: How the tokeniser cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sequence numbers per input partition.
PARTITION_RANGE = 1 << 31
_ROUNDS = 4


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map distinct numbers below ``size`` to distinct numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for turn in range(_ROUNDS):
            mixed = (right + np.uint64((key * 31 + turn + 1) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        return (left << np.uint64(half)) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out


def encoding(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level tokeniser from a file of base64 tokens and their ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _sequences(docs: DataFrame, ranks_file: str, length: int, end_token: int, size: int, key: int, shards: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = encoding(ranks_file), TaskContext.get().partitionId() * PARTITION_RANGE
        if max(tokenizer.max_token_value, end_token) >= 1 << 16:
            raise ValueError(f"{ranks_file} has tokens above 65535, which 16-bit records cannot hold")
        encode = tokenizer.encode_to_numpy
        made, tokens, owners = 0, np.zeros(0, dtype="<u2"), []  # owners: id and end of each text in tokens

        def pack(last: bool) -> pa.RecordBatch:
            nonlocal made, tokens, owners
            whole = -(-len(tokens) // length) if last else len(tokens) // length
            numbers = np.arange(first + made, first + made + whole, dtype=np.uint64)
            places = permute(numbers, size, key)
            ends = np.array([end for _, end in owners], dtype=np.int64)
            ids, used, payload = [], [], []
            for i in range(whole):
                part = tokens[i * length:(i + 1) * length]
                a = np.searchsorted(ends, i * length, side="right")
                b = np.searchsorted(ends, i * length + len(part), side="left")
                ids.append([doc for doc, _ in owners[a:b + 1]])
                used.append(len(part))
                payload.append(np.pad(part, (0, length - len(part)), constant_values=end_token).tobytes())
            made, cut = made + whole, whole * length
            tokens, owners = tokens[cut:], [(doc, end - cut) for doc, end in owners if end > cut]
            shard = (places // np.uint64(-(-size // shards))).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(places.view(np.int64)), pa.array(ids, pa.list_(pa.int64())),
                 pa.array(used, pa.int32()), pa.array(payload, pa.binary())],
                ["shard", "place", "doc_ids", "n_tokens", "record"])

        for batch in batches:
            held, at = [tokens], len(tokens)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held += [encode(text.as_py() or "").astype("<u2"), np.array([end_token], dtype="<u2")]
                at += len(held[-2]) + 1
                owners.append((doc, at))
                if at > 1 << 22:
                    tokens = np.concatenate(held)
                    yield pack(False)
                    held, at = [tokens], len(tokens)
            tokens = np.concatenate(held)
            yield pack(False)
        yield pack(True)

    return docs.mapInArrow(run, "shard int, place long, doc_ids array<long>, n_tokens int, record binary")


def write_shards(docs: DataFrame, folder: str, ranks_file: str, length: int = 1024, end_token: int = 50256,
                 key: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as token sequences to ``folder``, a new or empty folder
    all executors share and ``pyarrow.fs`` can write to.

    Every text is followed by ``end_token``, and texts are packed without
    gaps into sequences of ``length`` tokens; the last one of each input
    partition is filled up with ``end_token``. NULL and empty texts are an
    ``end_token`` alone. Shard files ``shard-N.bin`` hold sequences as
    ``length`` 16-bit little-endian numbers each, in training order.

    Returns one row per sequence: its ``slot`` in the training order (from
    0, without gaps), ``shard`` and ``record`` within the shard,
    ``n_tokens`` without filling, and ``doc_ids`` of the texts in it. Other
    columns are ignored.

    ``docs`` should be read from stored files: a task that is repeated after
    the loss of an executor must see the same rows in the same order. A
    shard appears under its name only when complete, so repeated tasks do
    no harm.
    """
    partitions = max(1, docs.rdd.getNumPartitions())
    size = partitions * PARTITION_RANGE

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        part, out, records, current = "", None, 0, None

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(part, f"{root}/shard-{current:06d}.bin")

        for batch in batches:
            numbers = []
            for shard, record in zip(batch.column(0).to_pylist(), batch.column(4)):
                if shard != current:
                    finish()
                    current, records, part = shard, 0, f"{root}/_{uuid.uuid4().hex}"
                    out = store.open_output_stream(part, buffer_size=1 << 20)
                out.write(record.as_buffer())
                numbers.append(records)
                records += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(numbers, pa.int64()), batch.column(3), batch.column(2)],
                ["shard", "record", "n_tokens", "doc_ids"])
        finish()

    sequences = _sequences(docs.select(F.col(id_col).cast("long"), text_col), ranks_file, length, end_token, size, key, partitions)
    manifest = written(sequences.repartitionById(partitions, F.col("shard")).sortWithinPartitions("shard", "place")
                       .mapInArrow(write, "shard int, record long, n_tokens int, doc_ids array<long>"), "token-manifest")
    # One row per shard: the slots before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (manifest.groupBy("shard").count()
               .select("shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    return (manifest.join(offsets, "shard")
            .select((F.col("offset") + F.col("record")).alias("slot"), "shard", "record", "n_tokens", "doc_ids"))


def read_sequences(folder: str, length: int, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences of a folder in training order, from ``slot`` on."""
    store, root = _store(folder)
    stride = 2 * length
    shards = sorted((f for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith("shard-")),
                    key=lambda f: f.base_name)
    for shard in shards:
        records = shard.size // stride
        if slot >= records:
            slot -= records
            continue
        with store.open_input_file(shard.path) as data:
            data.seek(slot * stride)
            while record := data.read(stride):
                yield np.frombuffer(record, dtype="<u2")
        slot = 0
