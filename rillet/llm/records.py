"""Tokenized documents as length-delimited binary records with checksums.

A record is the byte length (unsigned 64-bit), the masked CRC-32C of those
eight bytes, the payload, and the payload's masked CRC-32C, all little-endian:
the framing that common training loaders read.  The payload is a document's
token ids, as 16-bit numbers where the vocabulary allows it, else 32-bit.  Each
record file has an index file beside it, with the document id and byte offset
of every record, for reads in any order.
"""

from __future__ import annotations

import struct
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.encoder import word_encoder
from rillet.llm.tables import column, limit_batches, stored
from rillet.llm.words import text_chunks
from rillet.sources.files import open_folder

BLOCK = 256
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "<i8"), ("offset", "<i8")])
MANIFEST = "part long, path string, width long, n_records long, n_tokens long"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C of each byte at each place of a block, and of each state byte moved past a block."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0x82F63B78), byte >> 1)
    step = lambda state: state >> 8 ^ byte[state & 255]
    place = [byte]
    for _ in range(BLOCK - 1):
        place.append(step(place[-1]))
    state = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(BLOCK):
        state = step(state)
    return np.concatenate(place[::-1]), state


def crc32c(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32C of every slice ``data[bounds[k]:bounds[k + 1]]`` at once."""
    place, move = _tables()
    size = np.diff(bounds)
    blocks = -(-size // BLOCK)
    first = np.cumsum(blocks) - blocks
    # Each slice ends at a block's end; leading zeros leave an empty state as it is.
    padded = np.zeros(blocks.sum() * BLOCK, np.uint8)
    begin = (first + blocks) * BLOCK - size
    padded[np.arange(len(data)) + np.repeat(begin - bounds[:-1], size)] = data
    for k in range(4):
        padded[begin[size > k] + k] ^= 255
    part = np.bitwise_xor.reduce(place[padded.reshape(-1, BLOCK) + np.arange(BLOCK) * 256], axis=1)
    state = np.zeros(len(size), np.uint32)
    live = np.flatnonzero(blocks)
    at = 0
    while len(live):
        s = state[live]
        state[live] = (move[0][s & 255] ^ move[1][s >> 8 & 255] ^ move[2][s >> 16 & 255] ^ move[3][s >> 24]
                       ^ part[first[live] + at])
        at += 1
        live = live[blocks[live] > at]
    left = np.where(size < 4, np.uint64(0xFFFFFFFF) >> (8 * np.minimum(size, 4)).astype(np.uint64), 0)
    return ~(state ^ left.astype(np.uint32))


def masked(crc: np.ndarray) -> np.ndarray:
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Write all documents as records in ascending ``doc_id`` order; return the manifest.

    ``folder`` must be shared by all machines.  The manifest has one row per
    file, ``part`` giving their order.  A task that is run again writes new
    files and the manifest names those of the attempt that counts.  NULL texts
    are encoded as empty; rows without an id come first; an empty table gives
    an empty manifest.
    """

    def write(batches):
        encoder = word_encoder(tokenizer)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        filesystem, root = open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{root}/{part:06d}-{uuid.uuid4().hex}.records"
        records = tokens = offset = 0
        with filesystem.open_output_stream(path) as out, filesystem.open_output_stream(path + ".index") as index:
            for batch in batches:
                ids = column(batch, "doc_id")
                for texts in text_chunks(column(batch, "text")):
                    found, bounds = encoder.encode(texts, end_id)
                    payload = found.astype(f"<u{width}").view(np.uint8)
                    length = (np.diff(bounds) * width).astype("<u8")
                    heads = masked(crc32c(length.view(np.uint8), np.arange(len(length) + 1) * 8))
                    tails = masked(crc32c(payload, bounds * width))
                    for k in range(len(length)):
                        out.write(struct.pack("<QI", length[k], heads[k]))
                        out.write(payload[bounds[k] * width:bounds[k + 1] * width])
                        out.write(struct.pack("<I", tails[k]))
                    entry = np.zeros(len(length), ENTRY)
                    own = ids[texts.rows]
                    entry["doc_id"] = own.fill_null(0).to_numpy(zero_copy_only=False)
                    entry["has_id"] = own.is_valid().to_numpy(zero_copy_only=False)
                    entry["offset"] = offset + np.cumsum(length + 16) - length - 16
                    index.write(entry.tobytes())
                    offset += int(length.sum()) + 16 * len(length)
                    records, tokens = records + len(length), tokens + len(found)
        yield pa.RecordBatch.from_pylist([{
            "part": part, "path": path.rsplit("/", 1)[1], "width": width, "n_records": records, "n_tokens": tokens}])

    limit_batches(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST).where("n_records > 0"), "record-files")


def read_entry(stream, offset: int, width: int) -> np.ndarray:
    """Token ids of the record at a byte offset; raises ValueError if a checksum differs."""
    stream.seek(offset)
    head = stream.read(12)
    length, length_crc = struct.unpack("<QI", head)
    if masked(crc32c(np.frombuffer(head[:8], np.uint8), np.array([0, 8])))[0] != length_crc:
        raise ValueError(f"damaged record length at byte {offset}")
    body = stream.read(length + 4)
    if len(body) != length + 4:
        raise ValueError(f"record cut short at byte {offset}")
    payload = np.frombuffer(body, np.uint8, length)
    if masked(crc32c(payload, np.array([0, length])))[0] != struct.unpack("<I", body[-4:])[0]:
        raise ValueError(f"damaged record at byte {offset}")
    return payload.view(f"<u{width}").astype(np.uint32)


def read_run(stream, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Token ids of consecutive records, checked together."""
    last = offsets[-1] - offsets[0]
    stream.seek(int(offsets[0]))
    data = np.frombuffer(stream.read(int(last) + 12), np.uint8)
    length = np.concatenate([np.diff(offsets) - 16, data[last:last + 8].view("<i8")])
    data = np.frombuffer(data.tobytes() + stream.read(int(length[-1]) + 4), np.uint8)
    at = offsets - offsets[0]
    if len(data) != at[-1] + length[-1] + 16:
        raise ValueError(f"record cut short at byte {offsets[-1]}")
    take = lambda first, size: data[(first[:, None] + np.arange(size)).ravel()]
    heads, sums, tails = take(at, 8), take(at + 8, 4), take(at + 12 + length, 4)
    payload = [data[a + 12:a + 12 + n] for a, n in zip(at, length)]
    bounds = np.concatenate([[0], np.cumsum(length)])
    good = (heads.view("<i8") == length).all()
    good &= (masked(crc32c(heads, np.arange(len(at) + 1) * 8)) == sums.view("<u4")).all()
    if not good or (masked(crc32c(np.concatenate(payload), bounds)) != tails.view("<u4")).any():
        raise ValueError(f"damaged record after byte {offsets[0]}")
    return [p.view(f"<u{width}").astype(np.uint32) for p in payload]


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents of the record files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""

    def read(batches):
        filesystem, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with filesystem.open_input_stream(f"{root}/{row['path']}.index") as stream:
                    index = np.frombuffer(stream.read(), ENTRY)
                with filesystem.open_input_file(f"{root}/{row['path']}") as stream:
                    for entry in np.array_split(index, -(-len(index) // 256)):
                        ids = read_run(stream, entry["offset"], row["width"])
                        size = np.array([len(i) for i in ids])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(entry["doc_id"], mask=entry["has_id"] == 0),
                            pa.array(start + np.cumsum(size) - size),
                            pa.array([i.tobytes() for i in ids], pa.binary()),
                        ], ["doc_id", "start", "ids"])
                        start += int(size.sum())

    # One row per file: numbering them in one task is bounded by the number of files.
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files = manifest.select("part", "path", "width", before.alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")
