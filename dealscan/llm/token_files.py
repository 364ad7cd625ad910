"""Texts as token ids in Arrow files of equal-length sequences, for training loops that read at random.

The ids of all documents follow each other, each document closed by an end id, and are cut into sequences of one
length. A file is in Arrow's random-access format and has, for every sequence,

* ``ids``: a fixed-size list of unsigned ids, of 16 bits if the whole vocabulary fits and else of 32,
* ``mask``: a fixed-size list of bits, unset where the last sequence of a file is padded,
* ``documents``: the documents that begin in the sequence, with the place of their first id.

Values are not compressed, so a reader maps a file into memory and takes any sequence from it without a copy
(:class:`TokenFile`). Documents are dealt to files by ranges of their id; no document is in two files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from dealscan.llm import text

LENGTH = 2048
#: Sequences in a record batch of a file.
BATCH = 64
#: Words whose ids a task remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 750_000, 64
SLICE_BYTES = 4 << 20

MANIFEST = "part int, file string, sequences long, tokens long, documents long"


class Encoder:
    """Token ids of whole batches of texts.

    With ``by_word`` every distinct word (between ASCII white space) is encoded once and its ids are remembered. That
    gives the same ids for vocabularies that drop white space, and only for those.
    """

    def __init__(self, vocabulary: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.by_word = by_word
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self.by_word:
            ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.array([len(i) for i in ids], np.int64)
        words = pc.ascii_split_whitespace(texts)
        flat = words.flatten().dictionary_encode()
        found = self._words(flat.dictionary.to_pylist())
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        values = np.frombuffer(b"".join(found), np.uint32)
        at = flat.indices.to_numpy(zero_copy_only=False)
        begin, sizes = (np.cumsum(size) - size)[at], size[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = values[np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return ids, np.diff(ends[offsets - offsets[0]])

    def _words(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        fresh = {}
        if new:
            # One text of all new words: much cheaper than a call for each, and the places tell the words apart.
            code = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in new])
            places = np.fromiter((low for low, _ in code.offsets), np.int64, len(code.ids))
            cuts = (4 * np.searchsorted(places, begins)).tolist()
            ids = np.array(code.ids, np.uint32).tobytes()
            fresh = {w: ids[low:high] for w, low, high in zip(new, cuts, cuts[1:])}
            room = max(REMEMBERED - len(self.known), 0)
            self.known.update([x for x in fresh.items() if len(x[0]) <= LONGEST][:room])
        return [self.known.get(w) if w in self.known else fresh[w] for w in words]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, by_word: bool) -> Encoder:
    return Encoder(vocabulary, by_word)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it (``/x``, ``file:/x``, ``hdfs://host/x``, ``s3://bucket/x``)."""
    url = urlparse(path)
    return (fs.LocalFileSystem(), url.path) if url.scheme in ("", "file") else fs.FileSystem.from_uri(path)


class _Writer:
    """Packs the ids of documents into the sequences of one file."""

    def __init__(self, path: str, key_type: pa.DataType, token_type: pa.DataType, length: int, end_id: int):
        self.begins = pa.struct([("id", key_type), ("at", pa.int32())])
        self.schema = pa.schema([("ids", pa.list_(token_type, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", pa.list_(self.begins))])
        system, self.path = _file_system(path)
        system.create_dir(os.path.dirname(self.path))
        self.sink = system.open_output_stream(self.path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.length, self.end_id = length, end_id
        self.ids, self.firsts, self.keys = np.zeros(0, np.uint32), np.zeros(0, np.int64), pa.array([], key_type)
        self.sequences = self.tokens = self.documents = 0

    def add(self, keys: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Documents with ``counts`` ids each; every one gets its end id here."""
        after = np.cumsum(counts)
        ids = np.insert(ids, after, self.end_id)
        self.firsts = np.concatenate([self.firsts, len(self.ids) + after - counts + np.arange(len(counts))])
        self.keys = pa.concat_arrays([self.keys, keys])
        self.ids = np.concatenate([self.ids, ids])
        self.tokens, self.documents = self.tokens + len(ids), self.documents + len(counts)
        self._write(len(self.ids) // (self.length * BATCH) * BATCH)

    def _write(self, sequences: int) -> None:
        for low in range(0, sequences, BATCH):
            rows = min(BATCH, sequences - low)
            ids = self.ids[low * self.length:(low + rows) * self.length]
            mask = np.arange(rows * self.length) < len(ids)
            ids = np.concatenate([ids, np.full(len(mask) - len(ids), self.end_id, np.uint32)])
            cuts = np.searchsorted(self.firsts, (low + np.arange(rows + 1)) * self.length)
            begins = pa.StructArray.from_arrays([
                self.keys[cuts[0]:cuts[-1]], pa.array((self.firsts[cuts[0]:cuts[-1]] % self.length).astype(np.int32))], fields=list(self.begins))
            self.file.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(ids).cast(self.schema.field("ids").type.value_type), self.length), pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                pa.ListArray.from_arrays(pa.array((cuts - cuts[0]).astype(np.int32)), begins)], schema=self.schema))
        done = np.searchsorted(self.firsts, sequences * self.length)
        self.ids, self.firsts, self.keys = self.ids[sequences * self.length:], self.firsts[done:] - sequences * self.length, self.keys[done:]
        self.sequences += sequences

    def close(self) -> None:
        self._write(-(-len(self.ids) // self.length))
        self.file.close()
        self.sink.close()


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int, *, key: str = "doc_id",
                      column: str = "text", length: int = LENGTH, by_word: bool = True) -> DataFrame:
    """Writes the ids of every whole text to files under ``folder``, in ascending order of ``key``; returns their manifest.

    ``vocabulary`` is the content of a file of the tokenizers library, ``folder`` a new folder that all tasks can write
    to. Null is an empty text and has its end id only. Rows with equal keys are kept, each as a document; null keys come
    first. Other columns are not read. An empty table gives an empty manifest. A task that runs again writes a file
    of another name, and only files named in the manifest (``folder/manifest``, written last) belong to the result.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    rows = documents.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"))
    key_type = to_arrow_type(rows.schema["key"].dataType)
    largest = max(end_id, *Tokenizer.from_str(vocabulary).get_vocab().values())
    token_type = pa.uint16() if largest < 1 << 16 else pa.uint32()
    order, fields = ["key", F.xxhash64("text")], _schema(MANIFEST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = _encoder(shared.value, by_word), None
        path = f"{folder}/sequences/{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for part in text.slices(batch, "text", SLICE_BYTES):
                writer = writer or _Writer(path, key_type, token_type, length, end_id)
                writer.add(part["key"].cast(key_type), *encode(part["text"]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "file": path, "sequences": writer.sequences,
                "tokens": writer.tokens, "documents": writer.documents}], fields)

    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _schema(fields: str) -> pa.Schema:
    return pa.schema([(f.name, to_arrow_type(f.dataType)) for f in T.StructType.fromDDL(fields)])


class TokenFile:
    """Random access to the sequences of one file on a local or mounted disk, without copies."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(urlparse(path).path))

    def __len__(self) -> int:
        batches = self.file.num_record_batches
        return (batches - 1) * BATCH + self.file.get_batch(batches - 1).num_rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of a sequence, both views of the file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch, row = self.file.get_batch(number // BATCH), number % BATCH
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values


def _documents(path: str, start: int) -> Iterator[tuple[list, list[int], list[int], list[int]]]:
    """Keys, starts, lengths and checksums of the documents of a file, a record batch at a time."""
    system, path = _file_system(path)
    with system.open_input_file(path) as source:
        file = pa.ipc.open_file(source)
        key, begin, size, crc = None, None, 0, 0
        for number in range(file.num_record_batches):
            batch = file.get_batch(number)
            ids = batch["ids"].flatten().to_numpy()[:batch["mask"].flatten().true_count].astype("<u4")
            begins = batch["documents"].flatten()
            counts = np.diff(batch["documents"].offsets.to_numpy())
            length = batch["ids"].type.list_size
            firsts = np.repeat(np.arange(batch.num_rows) * length, counts) + begins.field("at").to_numpy()
            out, low = [], 0
            for next_key, high in zip(begins.field("id").to_pylist(), firsts.tolist()):
                if begin is not None:
                    out.append((key, begin, size + high - low, zlib.crc32(ids[low:high], crc)))
                key, begin, size, crc, low = next_key, start + high, 0, 0, high
            size, crc = size + len(ids) - low, zlib.crc32(ids[low:], crc)
            start += len(ids)
            if number == file.num_record_batches - 1 and begin is not None:
                out.append((key, begin, size, crc))
            if out:
                yield tuple(map(list, zip(*out)))


def token_file_documents(manifest: DataFrame, key_type: str = "long") -> DataFrame:
    """What the files hold of each document: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` with
    the end id, and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # A row for each file, so one task can add them up; then every file is read in a task of its own.
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("start")).repartition(max(manifest.count(), 1))
    fields = f"key {key_type}, start long, n_tokens long, ids_crc32 long"
    schema = _schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                for columns in _documents(file, start):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return files.mapInArrow(run, fields)


def read_vocabulary(file: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; ``folder`` defaults to the environment variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as source:
        return source.read()
