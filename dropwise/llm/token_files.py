"""Token files whose documents can be read one by one.

Every document is one zstandard frame of its ids. A skippable frame behind them
lists the document ids, and a seek table in the public seekable zstandard format
ends the file: sizes and a checksum for each frame. Ordinary zstandard tools can
decompress the file; a reader that wants one document fetches only its frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.llm.store import expect_texts, keep
from dropwise.llm.tokens import encoder
from dropwise.session import new_folder

_INDEX_MAGIC, _SEEK_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_FILE = "part long, path string, documents long, tokens long, first_id long, last_id long"
_DOCUMENT = "doc_id long, start long, ids binary"


class FrameWriter:
    """Appends documents to an open file and ends it with the index and the seek table."""

    def __init__(self, sink, width: int) -> None:
        self._sink, self._width = sink, width
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._frames, self.doc_ids = [], []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        raw = ids.astype(f"<u{self._width}").tobytes()
        frame = self._compress(raw)
        self._sink.write(frame)
        self._frames.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)
        self.tokens += len(ids)

    def finish(self) -> None:
        """Documents without an id come first in the order, so their number is enough to mark them."""
        nameless = sum(i is None for i in self.doc_ids)
        named = np.array([i or 0 for i in self.doc_ids], dtype="<i8").tobytes()
        index = struct.pack("<IQ", self._width, nameless) + zstandard.compress(named)
        table = np.array(self._frames, dtype="<u4").tobytes()
        table += struct.pack("<IBI", len(self._frames), _WITH_CHECKSUMS, _FOOTER_MAGIC)
        for magic, body in ((_INDEX_MAGIC, index), (_SEEK_MAGIC, table)):
            self._sink.write(struct.pack("<II", magic, len(body)) + body)


class FrameReader:
    """Reads single documents of an open file by their place or their id."""

    def __init__(self, source) -> None:
        self._source, size = source, source.size()
        self._decompress = zstandard.ZstdDecompressor().decompress
        frames, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _FOOTER_MAGIC or flags != _WITH_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        begin = size - 9 - 12 * frames
        self.frames = np.frombuffer(self._at(begin, 12 * frames), dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        index = self._at(int(self.offsets[-1]) + 8, begin - 16 - int(self.offsets[-1]))
        self.width, self.nameless = struct.unpack("<IQ", index[:12])
        self.doc_ids = np.frombuffer(zstandard.decompress(index[12:]), dtype="<i8") if frames else np.zeros(0, np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 1] // self.width)])

    def _at(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)

    def places(self, doc_id: int) -> range:
        """Where the documents of an id stand in the file."""
        named = self.doc_ids[self.nameless :]
        low, high = np.searchsorted(named, [doc_id, doc_id + 1])
        return range(int(low) + self.nameless, int(high) + self.nameless)

    def ids(self, place: int) -> np.ndarray:
        """The ids of one document, after a check against its frame's checksum."""
        _, size, checksum = self.frames[place].tolist()
        frame = self._at(int(self.offsets[place]), int(self.frames[place, 0]))
        raw = self._decompress(frame, max_output_size=size) if size else b""
        if len(raw) != size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {place} of the file is damaged")
        return np.frombuffer(raw, dtype=f"<u{self.width}")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents into files in ascending order of their ids and return the list of files.

    A null text is empty and leaves only the end id. Documents without an id
    stand first; rows that repeat an id are all kept, side by side. Other
    columns are ignored. Each attempt of a task writes a file of its own, and
    only the files of successful attempts are listed.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    expect_texts(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, sink = encoder(tokenizer), None, None
        for batch in batches:
            ids, counts = encode.encode(batch.column(1), end_id)
            if out is None:
                store, base = fs.FileSystem.from_uri(folder)
                store.create_dir(base)
                name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
                sink = store.open_output_stream(f"{base}/{name}", compression=None)
                out = FrameWriter(sink, 2 if max(encode.vocabulary, end_id + 1) <= 1 << 16 else 4)
            ends = np.cumsum(counts)
            for doc_id, a, b in zip(batch.column(0).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                out.add(doc_id, ids[a:b])
        if out is not None:
            out.finish()
            sink.close()
            named = [i for i in (out.doc_ids[0], out.doc_ids[-1]) if i is not None]
            row = [TaskContext.get().partitionId(), f"{folder}/{name}", len(out.doc_ids), out.tokens,
                   named[0] if len(named) == 2 else None, named[-1] if named else None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.string(), *[pa.int64()] * 4))],
                names=["part", "path", "documents", "tokens", "first_id", "last_id"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    spread = F.xxhash64("text")  # parts the rows of an id that very many rows share
    ordered = rows.repartitionByRange("id", spread).sortWithinPartitions("id", spread)
    return keep(ordered.mapInArrow(write, _FILE), "token-files")


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back: id, ids of all documents before it, and its ids as little-endian 32-bit integers.

    With ``doc_ids`` only their frames are fetched and decompressed.
    """
    starts = F.coalesce(
        F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = files.withColumn("start", starts)  # one row a file: a short table
    if doc_ids is not None:
        wanted = F.array(*[F.lit(i).cast("long") for i in doc_ids])
        within = lambda i: F.coalesce(i >= F.col("first_id"), F.lit(True)) & (i <= F.col("last_id"))
        listed = listed.where(F.exists(wanted, within))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    file = FrameReader(source)
                    places = range(len(file.doc_ids)) if doc_ids is None else [
                        p for i in sorted(set(doc_ids)) for p in file.places(i)]
                    for k in range(0, len(places), 500):
                        some = places[k : k + 500]
                        yield pa.RecordBatch.from_arrays([
                            pa.array([None if p < file.nameless else int(file.doc_ids[p]) for p in some], pa.int64()),
                            pa.array([start + int(file.starts[p]) for p in some], pa.int64()),
                            pa.array([file.ids(p).astype("<u4").tobytes() for p in some], pa.binary()),
                        ], names=["doc_id", "start", "ids"])

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return listed.select("path", "start").repartition(tasks, "path").mapInArrow(read, _DOCUMENT)
