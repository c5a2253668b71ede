"""Token-id files: independent zstandard frames with a trailing seek table and frame checksums.

A file is a valid zstandard stream. Its data frames hold the ids of whole documents, one after the
other; the last, skippable frame holds the seek table: where each frame lies, the CRC-32 of its
content, and where each document lies in it. A reader fetches the table from the end of the file and
decompresses only the frames with the documents that it wants.

Layout, all numbers little-endian:

    data frame | 50 2A 4D 18, 1 (u32), "\\n"      for each frame; the second part is a skippable frame
    50 2A 4D 18, size (u32), frames, documents, footer, "\\n"
    frames:    offset (u64), compressed size (u32), size (u32), CRC-32 (u32)
    documents: doc_id (i64), has an id (u8), frame (u32), first id in the frame (u32), ids (u32)
    footer:    frames (u32), documents (u32), bytes of an id (u32), "QTOK"

Spark's text writer puts a newline after every row; the layout gives each of these bytes a place, so
that files are written through Spark's own commit protocol to any store that the cluster can reach.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import mixed, span_hashes, text_bytes
from quarry.session import fresh_dir

FRAME_BYTES = 1 << 20
LEVEL = 3
#: Pieces of text that are encoded at once; the tokenizer's results are far larger than the ids.
_PIECES = 4096
#: Bytes of text that are encoded at once.
_BATCH_BYTES = 1 << 26
_SKIPPED = 0x184D2A50
_FRAME = np.dtype([("at", "<u8"), ("packed", "<u4"), ("size", "<u4"), ("crc32", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("frame", "<u4"), ("first", "<u4"), ("n", "<u4")])
_FOOTER = "<III4sc"
_FOOTER_SIZE = struct.calcsize(_FOOTER)


def _piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of text that byte-level BPE always encodes apart from each other.

    Its words begin at white space that follows something solid, and at punctuation that follows a
    letter. Only ASCII and two-byte letters count here as such; elsewhere pieces are just longer.
    """
    code = np.arange(256)
    space = (code == 32) | ((code >= 9) & (code <= 13))
    letter = ((code | 32) >= 97) & ((code | 32) <= 122) & (code < 128)
    solid = (code > 32) & (code < 127)
    mark = solid & ~letter & ~((code >= 48) & (code <= 57))
    after_solid, after_letter = solid[data[:-1]], letter[data[:-1]]
    wide = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    after_solid[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter[1:] |= wide
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[data[1:]] & after_solid) | (mark[data[1:]] & after_letter)
    cut[offsets] = True
    spots = np.flatnonzero(cut)
    return spots[:-1], spots[1:]


def encoded_texts(texts: pa.Array, tokenizer, specials: list[str], end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts in order, and the offsets of each text's ids.

    Every distinct piece of the batch is encoded once, then the ids are laid out in the pieces' order.
    """
    data, offsets = text_bytes(texts)
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    hashes, starts, counts = span_hashes(data, offsets, values, _piece_spans)
    stops = np.append(starts[1:], len(data))
    _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    which = which.astype(np.int32)
    pieces = [data[a:b].tobytes().decode() for a, b in zip(starts[example], stops[example])]
    del hashes, starts, stops, example
    ids: list[list[int]] = []
    for at in range(0, len(pieces), _PIECES):
        ids += [e.ids for e in tokenizer.encode_batch_fast(pieces[at : at + _PIECES], add_special_tokens=False)]
    whole: dict[int, list[int]] = {}
    for special in specials:  # the tokenizer finds these before it cuts the text
        for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, special), False).to_numpy(zero_copy_only=False)):
            whole[int(i)] = tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids
    for i, own in whole.items():  # one piece of the text stands for all of it, the others for nothing
        which[counts[i] : counts[i + 1]] = len(ids)
        which[counts[i]] = len(ids) + 1
        ids += [[], own]
    if end_id is not None:
        which = np.insert(which, counts[1:], len(ids))
        counts = counts + np.arange(len(counts))
        ids.append([end_id])
    sizes = np.array([len(x) for x in ids], np.int64)
    flat = np.fromiter((x for own in ids for x in own), np.uint32, int(sizes.sum()))
    first, times = (np.cumsum(sizes) - sizes)[which], sizes[which]
    ends = np.concatenate([[0], np.cumsum(times)])
    spots = np.repeat((first - ends[:-1]).astype(np.int32), times)  # a batch has less than 2**31 ids
    spots += np.arange(ends[-1], dtype=np.int32)
    return flat[spots], ends[counts]


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``_BATCH_BYTES`` each."""
    rows = max(1, batch.num_rows * _BATCH_BYTES // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _frames(batches: Iterator[pa.RecordBatch], path: str, end_id: int | None, frame_bytes: int, level: int) -> Iterator[pa.RecordBatch]:
    """The parts of one file: a row for each frame and one for the seek table, without the last byte."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
    frames, documents, open_ids, at = [], [], [], 0

    def closed() -> bytes:
        nonlocal at
        raw = b"".join(open_ids)
        open_ids.clear()
        packed = packer.compress(raw)
        frames.append((at, len(packed), len(raw), zlib.crc32(raw)))
        at += len(packed) + 9
        return packed + struct.pack("<II", _SKIPPED, 1)

    for batch in (part for whole in batches for part in _cut(whole)):
        ids, offsets = encoded_texts(batch.column("text"), tokenizer, specials, end_id)
        ids, parts, held = ids.astype(f"<u{width}"), [], sum(map(len, open_ids))
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
            documents.append((doc_id or 0, doc_id is not None, len(frames), held // width, b - a))
            open_ids.append(ids[a:b].tobytes())
            held += len(open_ids[-1])
            if held >= frame_bytes:
                parts.append(closed())
                held = 0
        yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.binary())})
    if documents:
        parts = [closed()] if open_ids else []
        table = np.array(frames, _FRAME).tobytes() + np.array(documents, _DOCUMENT).tobytes()
        table += struct.pack(_FOOTER, len(frames), len(documents), width, b"QTOK", b"\n")
        parts.append(struct.pack("<II", _SKIPPED, len(table)) + table[:-1])
        yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.binary())})


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, frame_bytes: int = FRAME_BYTES, level: int = LEVEL
) -> None:
    """Encode whole texts (doc_id, text) and write them to the folder ``path``, in ascending order of doc_id.

    ``tokenizer`` is the file of a byte-level BPE of the tokenizers library, readable on every
    executor; ``end_id`` is appended to each document. Files hold ranges of doc_id, and the order of
    their names is that of the ranges. Null texts are empty, null ids come first, and rows with the
    same id are all kept, ordered by text. An empty table makes no seek table.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInArrow(lambda batches: _frames(batches, tokenizer, end_id, frame_bytes, level), "part binary")
    parts.select(F.col("part").cast("string")).write.option("maxRecordsPerFile", 0).option("compression", "none").text(path)


class TokenFile:
    """Reads single documents of a token file; ``fetch(start, size)`` returns bytes of it."""

    def __init__(self, fetch: Callable[[int, int], bytes], size: int):
        self._fetch = fetch
        n_frames, n_docs, self._width, magic, _ = struct.unpack(_FOOTER, fetch(size - _FOOTER_SIZE, _FOOTER_SIZE))
        if magic != b"QTOK":
            raise ValueError("not a token file, or cut short")
        split, length = n_frames * _FRAME.itemsize, n_frames * _FRAME.itemsize + n_docs * _DOCUMENT.itemsize
        table = fetch(size - _FOOTER_SIZE - length, length)
        self.frames, self.documents = np.frombuffer(table[:split], _FRAME), np.frombuffer(table[split:], _DOCUMENT)

    def _content(self, number: int) -> np.ndarray:
        frame = self.frames[number]
        raw = zstandard.ZstdDecompressor().decompress(self._fetch(int(frame["at"]), int(frame["packed"])), int(frame["size"]))
        if zlib.crc32(raw) != frame["crc32"]:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(raw, f"<u{self._width}")

    def read(self, rows: Iterable[int]) -> Iterator[np.ndarray]:
        """The ids of the documents with these numbers in ``documents``; neighbours share a decompressed frame."""
        number, content = -1, None
        for row in rows:
            document = self.documents[row]
            if document["frame"] != number:
                number = int(document["frame"])
                content = self._content(number)
            yield content[document["first"] : int(document["first"]) + int(document["n"])]


def _read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position, length and checksum of every document of whole files."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            data = content.as_buffer()
            file = TokenFile(lambda start, size, data=data: data[start : start + size].to_pybytes(), data.size)
            documents = file.documents
            sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in file.read(range(len(documents)))]
            n = documents["n"].astype(np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "file": pa.array([path] * len(n)),
                    "doc_id": pa.array(documents["doc_id"].astype(np.int64), mask=documents["known"] == 0),
                    "before": np.cumsum(n) - n,
                    "n_tokens": n,
                    "ids_crc32": np.array(sums, np.int64),
                }
            )


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files of a folder hold: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is the CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("path", "content")
    rows = files.mapInArrow(_read_whole, "file string, doc_id long, before long, n_tokens long, ids_crc32 long")
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    totals = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    return rows.join(totals, "file").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, base: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents table as token files to the shared folder and report what the files hold.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = f"{fresh_dir(spark, 'tokens')}/files"
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{base}/documents.parquet"), path, tokenizer, end_id)
    return token_file_documents(spark, path)
