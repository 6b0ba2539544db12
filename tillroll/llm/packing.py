"""Packing of documents into training sequences as vector bin packing.

A sequence has three capacities: tokens, segments (pieces of documents) and
loss-bearing tokens. The dot-product heuristic fills one sequence at a time:
of the pieces that fit, it takes the one whose demands point most in the
direction of what is still free. Where no piece fits whole, one is cut, so
sequences end full.

Each task packs the rows of its own input partition in one pass: it holds a
bounded pool of open pieces, moves no text between tasks, and a task that is
run again on another executor gives the same sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import broadcast_model, worker_bpe

#: Open pieces a task chooses from; each is shorter than a sequence.
POOL = 512

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long"
)


@dataclass
class Piece:
    """A run of one document's ids; ``prompt`` of them at its start bear no loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int
    prompt: int

    @property
    def loss(self) -> int:
        return len(self.ids) - self.prompt

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the rest."""
        head = Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens, min(n, self.prompt))
        return head, Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens, max(0, self.prompt - n))


class Packer:
    """Packs a stream of documents under the three limits."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        if min(max_tokens, max_segments, max_loss) < 1:
            raise ValueError("limits must be positive")
        self.limits = np.array([max_tokens, max_segments, max_loss], dtype=float)
        self.max_tokens, self.max_loss = max_tokens, max_loss
        self.slots: list[Piece | None] = [None] * POOL
        self.demand = np.zeros((POOL, 3))  # zero rows are free slots
        self.free = list(range(POOL))

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Take a document; yields the sequences that became ready."""
        rest = document
        while len(rest.ids):
            head, rest = rest.cut(min(self.max_tokens, rest.prompt + self.max_loss))
            if len(head.ids) == self.max_tokens:
                yield [head]
                continue
            if not self.free:
                yield from self._deal(self._fill())
            self._put(self.free.pop(), Piece(head.doc_id, head.start, head.ids.copy(), head.doc_tokens, head.prompt))

    def finish(self) -> Iterator[list[Piece]]:
        """Pack what is left."""
        while len(self.free) < POOL:
            yield from self._deal(self._fill())

    def _deal(self, sequence: list[Piece]) -> Iterator[list[Piece]]:
        """A sequence that another limit ends before it is full, or the last one,
        is dealt into lengths that are powers of two, which need no padding."""
        length = sum(len(p.ids) for p in sequence)
        while length and length < self.max_tokens:
            size = 1 << (length.bit_length() - 1)
            part, sequence = _split(sequence, size)
            yield part
            length -= size
        if sequence:
            yield sequence

    def _put(self, slot: int, piece: Piece | None) -> None:
        self.slots[slot] = piece
        self.demand[slot] = (len(piece.ids), 1, piece.loss) if piece else 0
        if piece is None:
            self.free.append(slot)

    def _fill(self) -> list[Piece]:
        left, sequence = self.limits.copy(), []
        while left[0] and left[1]:
            used = self.demand[:, 1] > 0
            fits = used & (self.demand <= left).all(axis=1)
            if left[1] == 1:  # the last segment must fill what is left, if any piece can
                fits &= self.demand[:, 0] == left[0]
            score = self.demand @ (left / self.limits**2)
            if fits.any():
                slot = int(np.argmax(np.where(fits, score, -1.0)))
                piece, rest = self.slots[slot], None
            elif used.any():
                slot = int(np.argmax(np.where(used, score, -1.0)))
                whole = self.slots[slot]
                size = int(min(left[0], len(whole.ids), whole.prompt + left[2]))
                if not size:
                    break
                piece, rest = whole.cut(size)
            else:
                break
            self._put(slot, rest if rest and len(rest.ids) else None)
            left -= (len(piece.ids), 1, piece.loss)
            sequence.append(piece)
        return sequence


def _split(sequence: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``size`` ids of a sequence, and the rest."""
    first: list[Piece] = []
    for k, piece in enumerate(sequence):
        if size < len(piece.ids):
            head, tail = piece.cut(size)
            return first + [head] * bool(size), [tail, *sequence[k + 1 :]]
        first.append(piece)
        size -= len(piece.ids)
    return first, []


def pack(documents: Iterable[Piece], packer: Packer, first_id: int) -> Iterator[tuple]:
    """Rows of :data:`SCHEMA` for a stream of documents."""

    def sequences() -> Iterator[list[Piece]]:
        for document in documents:
            yield from packer.add(document)
        yield from packer.finish()

    for sequence_id, sequence in enumerate(sequences(), first_id):
        offset = 0
        for p in sequence:
            crc = zlib.crc32(p.ids.astype("<u4", copy=False).tobytes())
            yield p.doc_id, p.start, len(p.ids), crc, p.doc_tokens, sequence_id, offset, p.loss
            offset += len(p.ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    max_tokens: int = 1024,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    end_id: int = 0,
    prompt_column: str | None = None,
) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id, text``) into sequences.

    A document is its text's ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. ``prompt_column`` names an integer column with the
    number of leading tokens that bear no loss (instruction data); without it
    all tokens do. Returns one row per piece: where it starts in its document,
    its length and the CRC-32 of its ids (little-endian 32-bit), the
    document's length, and the sequence and offset it lies at. Every id lies in
    exactly one piece. Repeated rows are packed as often as they occur; an
    empty table gives no pieces; other columns are ignored.
    """
    model = broadcast_model(docs.sparkSession, tokenizer)
    prompt = F.coalesce(F.col(prompt_column).cast("long"), F.lit(0)) if prompt_column else F.lit(0).cast("long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(model)

        def documents() -> Iterator[Piece]:
            for batch in batches:
                texts = bpe.encode_all(text.as_py() or "" for text in batch.column(1))
                for doc_id, encoded, unpaid in zip(batch.column(0), texts, batch.column(2)):
                    ids = np.append(encoded, np.uint32(end_id))
                    yield Piece(doc_id.as_py(), 0, ids, len(ids), max(0, min(unpaid.as_py(), len(ids))))

        packer = Packer(max_tokens, max_segments, max_loss_tokens or max_tokens)
        rows: list[tuple] = []
        names = [field.split()[0] for field in SCHEMA.split(", ")]

        def table() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for row in pack(documents(), packer, TaskContext.get().partitionId() << 33):
            rows.append(row)
            if len(rows) == 10_000:
                yield table()
                rows.clear()
        yield table()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), prompt).mapInArrow(run, SCHEMA)
