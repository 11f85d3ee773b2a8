"""Token-id output: equal-length sequences in Arrow files that are read without copying.

Documents are put in id order, encoded, closed with an end id and packed back to
back into sequences of equal length.  Each task writes one Arrow IPC file whose
record batches hold two fixed-size-list columns, `input_ids` and `mask` (1 for an
id, 0 for padding, which only the last sequence of a file has).  All batches but
the last have the same number of sequences, so sequence `i` of a memory-mapped
file is row `i % rows` of batch `i // rows`, a view on the file's pages.  A Parquet
index beside the files names each document's shard, first position and length.

Null and empty texts are encoded as the end id alone.  Repeated rows are encoded
each time they occur; rows with a null id come first.  An empty table gives no
files and an empty index.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhire.llm.common import read_table, worker_memory
from tallyhire.sources.workspace import new_run_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
#: Pieces remembered, at most twice as many while the older half is still asked.
CACHED_PIECES = 600_000
LONGEST_CACHED_PIECE = 40
PLAIN_STOP = re.compile(r"(?s).*[A-Za-z][.,]\Z").match


class Encoder:
    """Encodes texts to packed ids with a file of the `tokenizers` library.

    Where the tokenizer drops white space, the ids of a text are those of its
    pieces between spaces, so each piece is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ids = self._ids
        self.by_piece = ids("Ab, cd.\nab") == ids("Ab,") + ids("cd.") + ids("ab") == ids("ab") + ids(",  cd") + ids(". ab")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """One encoder per worker process, so that its memory of pieces lasts over tasks."""
        encoders = worker_memory(cls)
        if path not in encoders:
            encoders.clear()
            encoders[path] = cls(path)
        return encoders[path]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The text's ids, packed as `dtype`."""
        if not self.by_piece:
            return np.array(self._ids(text), self.dtype).tobytes()
        pieces = text.replace("\n", " ").split(" ")
        packed = list(map(self.known.get, pieces))
        if None in packed:
            own = self._learn([p for p, ids in zip(pieces, packed) if ids is None])
            packed = [own[p] if ids is None else ids for p, ids in zip(pieces, packed)]
        return b"".join(packed)

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces that are not known; all but long ones are known afterwards."""
        if len(self.known) > CACHED_PIECES:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        # a piece is a stem and a tail: a stop or comma behind an ASCII letter has ids of its own
        parts = {p: (p[:-1], p[-1]) if PLAIN_STOP(p) else (p, "") for p in pieces}
        parts = {p: (a.lower() if a.isascii() and "<|" not in a else a, b) for p, (a, b) in parts.items()}
        own: dict[str, bytes] = {}
        missing = []
        for part in {x for both in parts.values() for x in both}:
            ids = known.get(part) or older.get(part)
            if ids is None and part:
                missing.append(part)
            else:
                own[part] = ids or b""
        if missing:
            # one call for all new parts; a token belongs to the part its first character lies in
            encoding = self.tokenizer.encode(" ".join(missing), add_special_tokens=False)
            starts = np.cumsum([0] + [len(p) + 1 for p in missing])
            cuts = np.searchsorted(np.array([a for a, _ in encoding.offsets], np.int64), starts).tolist()
            ids, size = np.array(encoding.ids, self.dtype).tobytes(), self.dtype.itemsize
            own |= {p: ids[a * size:b * size] for p, a, b in zip(missing, cuts, cuts[1:])}
        found = {p: own[a] + own[b] for p, (a, b) in parts.items()}
        known.update((p, ids) for p, ids in (own | found).items() if len(p) <= LONGEST_CACHED_PIECE)
        return found


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


class _ShardWriter:
    """Packs ids into equal-length sequences and writes them as one Arrow file, renamed when whole."""

    def __init__(self, folder: str, shard: int, dtype: np.dtype, length: int):
        self.system, root = _file_system(folder)
        self.path = f"{root}/tokens-{shard:06d}.arrow"
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        ids, mask = pa.from_numpy_dtype(dtype), pa.uint8()
        self.schema = pa.schema({"input_ids": pa.list_(ids, length), "mask": pa.list_(mask, length)})
        self.dtype, self.length = dtype, length
        self.block = length * SEQUENCES_PER_BATCH * dtype.itemsize
        self.sink = self.system.open_output_stream(self.part)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting = bytearray()
        self.position = 0

    def add(self, packed: bytes) -> tuple[int, int]:
        """Append one document; returns its first position and number of ids."""
        start, n = self.position, len(packed) // self.dtype.itemsize
        self.position += n
        self.waiting += packed
        while len(self.waiting) >= self.block:
            self._write(np.frombuffer(bytes(self.waiting[: self.block]), self.dtype))
            del self.waiting[: self.block]
        return start, n

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        mask = np.ones(len(ids) + padding, np.uint8)
        if padding:
            mask[len(ids):] = 0
            ids = np.concatenate([ids, np.zeros(padding, self.dtype)])
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(np.frombuffer(bytes(self.waiting), self.dtype))
        self.file.close()
        self.sink.close()
        self.system.move(self.part, self.path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write `docs` as token files under `folder` in ascending id order; returns their index.

    The index has `shard`, `doc_id`, `position` (of the first id, within the shard)
    and `n_tokens` (with the end id).  A task that runs again, after an executor is
    lost, replaces its file by an equal one.
    """
    key = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("doc_id", key),
                           T.StructField("position", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, writer, encoder = TaskContext.get().partitionId(), None, None
        for batch in batches:
            if encoder is None:
                encoder = Encoder.of(tokenizer)
                end = np.array([end_id], encoder.dtype).tobytes()
                writer = _ShardWriter(folder, shard, encoder.dtype, length)
            places = [writer.add(encoder.encode(text.as_py() or "") + end) for text in batch.column(1)]
            yield pa.record_batch({"shard": pa.array([shard] * len(places), pa.int32()), "doc_id": batch.column(0),
                                   "position": pa.array([p for p, _ in places], pa.int64()),
                                   "n_tokens": pa.array([n for _, n in places], pa.int64())})
        if writer:
            writer.close()

    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    index = f"{folder}/index"
    ordered.mapInArrow(encode, schema).write.parquet(index)
    return docs.sparkSession.read.schema(schema).parquet(index)


def read_sequences(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids and masks of one local token file as views on its memory-mapped batches' buffers."""
    with pa.memory_map(path) as source:
        table = pa.ipc.open_file(source).read_all()
    return tuple(np.concatenate([c.flatten().to_numpy() for c in table.column(n).chunks]).reshape(len(table), -1)
                 for n in ("input_ids", "mask"))


class TokenFile:
    """Random access to the ids of one token file, by position."""

    def __init__(self, folder: str, shard: int):
        system, root = _file_system(folder)
        path = f"{root}/tokens-{shard:06d}.arrow"
        self.source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        self.at, self.ids = -1, np.empty(0)
        self.block = SEQUENCES_PER_BATCH * self.file.schema.field("input_ids").type.list_size

    def slice(self, start: int, n: int) -> np.ndarray:
        """The `n` ids from position `start` on; a view if one batch holds them."""
        parts = []
        while n:
            at, offset = divmod(start, self.block)
            if at != self.at:
                self.at, self.ids = at, self.file.get_batch(at).column(0).flatten().to_numpy()
            part = self.ids[offset:offset + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Per document of `index`: its global start, number of ids and their crc32, read from the token files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard_open = None, None
        for batch in batches:
            sums = []
            for shard, start, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "position", "n_tokens"))):
                if shard != shard_open:
                    opened, shard_open = TokenFile(folder, shard), shard
                sums.append(zlib.crc32(opened.slice(start, n).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())],
                                             names=[*batch.schema.names, "ids_crc32"])

    schema = T.StructType([*index.schema.fields, T.StructField("ids_crc32", T.LongType())])
    # one row per shard: the ids of all shards before it
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (index.mapInArrow(read, schema).join(shards, "shard")
            .select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids_crc32",
                    "shard", "position"))


def token_file_checksums(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode all documents to token files and read each document's ids back from them."""
    out = new_run_dir(spark, "tokens")
    if "://" not in out:
        out = f"file://{out}"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_token_files(read_table(spark, folder, "documents"), out, tokenizer, end_id)
    return read_token_checksums(index, out)
