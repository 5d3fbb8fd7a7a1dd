"""Packing of tokenized examples into training sequences as vector bin packing.

A sequence has three limits at once: tokens, examples (segments), and tokens
that bear loss.  Each task packs the examples it reads, so nothing is shuffled.
Of the waiting pieces that fit, the one is placed whose size vector has the
largest dot product with the room left; what is scarce is so spent on pieces
that need it.  When none fits, a piece is cut to fill the room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.encoder import word_encoder
from rillet.llm.tables import column, limit_batches
from rillet.llm.words import text_chunks

WAITING = 256
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


@dataclass(frozen=True)
class Limits:
    """Most tokens, segments and loss-bearing tokens of one sequence."""

    tokens: int = 2048
    segments: int = 128
    loss: int = 2048


class Packer:
    """Packs a stream of examples; ``add`` and ``finish`` yield sequences of (example, start, length)."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss], float)
        self.examples: list = [None] * WAITING
        # Per waiting piece: where it starts, its tokens, and its first loss-bearing token.
        self.start = np.zeros(WAITING, np.int64)
        self.end = np.zeros(WAITING, np.int64)
        self.free = list(range(WAITING))

    def add(self, example, size: int, prompt: int) -> Iterator[list]:
        """``size`` tokens, of which all from ``prompt`` on bear loss."""
        start = 0
        most = min(self.limits.tokens, self.limits.loss)
        while size - start > self.limits.tokens and start >= prompt and most == self.limits.tokens:
            yield [(example, start, most)]
            start += most
        while not self.free:
            yield self.fill()
        slot = self.free.pop()
        self.examples[slot] = (example, prompt)
        self.start[slot], self.end[slot] = start, size

    def prompts(self) -> np.ndarray:
        return np.array([e[1] if e else 0 for e in self.examples])

    def fill(self) -> list:
        """One sequence from the waiting pieces."""
        room, placed, prompt = self.most.copy(), [], self.prompts()
        while room[0] >= 1 and room[1] >= 1:
            size = self.end - self.start
            loss = self.end - np.maximum(self.start, np.minimum(prompt, self.end))
            fits = (size > 0) & (size <= room[0]) & (loss <= room[2])
            if fits.any():
                weight = room / self.most ** 2
                score = np.where(fits, size * weight[0] + weight[1] + loss * weight[2], -1)
                slot = int(score.argmax())
                length = int(size[slot])
            else:
                # The longest start of a piece that has room: its prompt rest, then loss tokens.
                length = np.minimum(np.minimum(size, room[0]), np.maximum(prompt - self.start, 0) + room[2])
                slot = int(length.argmax())
                length = int(length[slot])
                if length < 1:
                    break
            begin = int(self.start[slot])
            example, first_loss = self.examples[slot]
            placed.append((example, begin, length))
            room -= [length, 1, begin + length - max(begin, min(first_loss, begin + length))]
            self.start[slot] += length
            if self.start[slot] == self.end[slot]:
                self.examples[slot], prompt[slot] = None, 0
                self.free.append(slot)
        return placed

    def finish(self) -> Iterator[list]:
        while len(self.free) < WAITING:
            yield self.fill()


def powers_of_two(sequence: list, full: int) -> Iterator[list]:
    """A full sequence as it is; a shorter one cut into sequences whose lengths are powers of two."""
    left = sum(length for _, _, length in sequence)
    if left == full:
        yield sequence
        return
    room, part = 1 << max(left.bit_length() - 1, 0), []
    for example, start, length in sequence:
        while length:
            taken = min(length, room)
            part.append((example, start, taken))
            start, length, room, left = start + taken, length - taken, room - taken, left - taken
            if not room:
                yield part
                room, part = 1 << max(left.bit_length() - 1, 0), []


def pack(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
         prompt: str | None = None) -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    ``docs`` has ``doc_id``, ``text`` and, for instruction data, a text column
    named by ``prompt`` whose tokens come first and bear no loss.  Every
    document is its tokens and ``end_id``; NULL texts are empty.  Sequences
    that cannot be filled are cut into lengths that are powers of two, which
    need no padding.  Columns: ``doc_id``, ``start`` and ``length`` of the piece in
    its document, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``ids`` (32-bit little-endian).  Repeated rows are packed
    each; an empty table gives no rows.
    """
    if min(limits.tokens, limits.segments, limits.loss) < 1:
        raise ValueError("limits must be positive")

    def run(batches):
        encoder, packer = word_encoder(tokenizer), Packer(limits)
        base = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        sequences = 0

        def place(found):
            nonlocal sequences
            for whole in found:
                for sequence in powers_of_two(whole, limits.tokens):
                    offset = 0
                    for (doc_id, ids), start, length in sequence:
                        body = ids[start:start + length].tobytes()
                        rows.append((doc_id, start, length, zlib.crc32(body), len(ids), base + sequences, offset, body))
                        offset += length
                    sequences += 1

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if k == 7 else pa.int64()) for k, c in enumerate(zip(*rows))],
                [c.split()[0] for c in PIECES.split(", ")])
            rows.clear()
            return batch

        for batch in batches:
            names = column(batch, "doc_id").to_pylist()
            for texts in text_chunks(column(batch, "text")):
                ids, bounds = encoder.encode(texts, end_id)
                before, cut = None, [0] * len(texts.offsets)
                if prompt:
                    own = next(text_chunks(column(batch, "prompt")[texts.rows], 1 << 62))
                    before, cut = encoder.encode(own, end_id)
                for k in range(len(bounds) - 1):
                    example, first_loss = ids[bounds[k]:bounds[k + 1]].copy(), 0
                    if prompt:
                        lead = before[cut[k]:cut[k + 1] - 1]
                        example, first_loss = np.concatenate([lead, example]), len(lead)
                    place(packer.add((names[texts.rows.start + k], example), len(example), first_loss))
                if rows:
                    yield flush()
        place(packer.finish())
        if rows:
            yield flush()

    limit_batches(docs.sparkSession)
    lead = [F.col(prompt).alias("prompt")] if prompt else []
    return docs.select(F.col("doc_id").cast("long"), "text", *lead).mapInArrow(run, PIECES)
