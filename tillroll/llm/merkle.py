"""Document fingerprints: a Merkle tree over pieces, paragraphs and sections.

Leaves are short pieces of a paragraph (a line), cut after words chosen by
their last letter, so an edit moves no cut elsewhere. Paragraphs hash their
pieces, sections their paragraphs, the root its sections. Equal roots mean
equal texts; where roots differ, the differing branches lead to the edits.

A fingerprint is the root's hash followed by the smallest hashes of the leaves,
from which the likeness of two texts is estimated without either text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Leaf hashes in a fingerprint; texts with fewer leaves are compared exactly.
SKETCH = 64
#: A piece ends after a word on one of these letters or marks, or is 200 long.
_PIECE = re.compile(r".{0,200}?[.,;:!?|densDENS]\s+|.{1,200}", re.DOTALL)
#: About one paragraph in eight ends a section.
_SECTION = 8


@dataclass
class Node:
    """Hash of a stretch of text from ``start`` to ``end`` and of its parts."""

    hash: bytes
    start: int
    end: int
    parts: list[Node] = field(default_factory=list)


def _join(parts: list[Node], start: int) -> Node:
    return Node(hashlib.blake2b(b"".join(p.hash for p in parts), digest_size=16).digest(), start, parts[-1].end if parts else start, parts)


def tree(text: str) -> Node:
    """The tree of a text: root, sections, paragraphs, pieces."""
    sections, paragraphs, at = [], [], 0
    for line in text.split("\n"):
        begin, pieces = at, []
        for piece in _PIECE.findall(line + "\n"):
            pieces.append(Node(xxhash.xxh3_128_digest(piece.encode("utf-8", "surrogatepass")), at, at + len(piece)))
            at += len(piece)
        paragraphs.append(_join(pieces, begin))
        if paragraphs[-1].hash[0] % _SECTION == 0:
            sections.append(_join(paragraphs, paragraphs[0].start))
            paragraphs = []
    if paragraphs:
        sections.append(_join(paragraphs, paragraphs[0].start))
    return _join(sections, 0)


def edits(a: Node, b: Node) -> list[tuple[int, int]]:
    """Stretches of ``a`` that differ from ``b``, found by following only
    branches whose hashes differ."""
    if a.hash == b.hash:
        return []
    if not a.parts or not b.parts:
        return [(a.start, a.end)]
    x, y, lead = a.parts, b.parts, 0
    while lead < min(len(x), len(y)) and x[lead].hash == y[lead].hash:
        lead += 1
    tail = 0
    while tail < min(len(x), len(y)) - lead and x[-1 - tail].hash == y[-1 - tail].hash:
        tail += 1
    left, right = x[lead : len(x) - tail], y[lead : len(y) - tail]
    if len(left) == len(right):
        return [e for p, q in zip(left, right) for e in edits(p, q)]
    return [(left[0].start, left[-1].end)] if left else [(a.start if not lead else x[lead - 1].end,) * 2]


def fingerprint(root: Node) -> str:
    """32 hex digits of the root, then up to ``SKETCH`` leaf hashes of 8."""
    leaves = {piece.hash[:4] for section in root.parts for paragraph in section.parts for piece in paragraph.parts}
    return root.hash.hex() + b"".join(sorted(leaves)[:SKETCH]).hex()


def likeness(a: str, b: str) -> float:
    """Share of pieces that two fingerprints have in common (1 only for equal texts).

    The smallest hashes of both together are a fair sample of all pieces. If the
    sample shows no difference between different texts, half a piece of it counts
    as one.
    """
    if a[:32] == b[:32]:
        return 1.0
    x, y = ({s[i : i + 8] for i in range(32, len(s), 8)} for s in (a, b))
    sample = sorted(x | y)[:SKETCH]
    common = max(0, min(len(x.intersection(y, sample)), len(sample) - 0.5)) / max(1, len(sample))
    return 2 * common / (1 + common)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


#: Hashes are kept as bytes until the result is read.
_HASHES = ["edited_sha256", "fingerprint", "edited_fingerprint"]
_RESULT = (
    "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double, first_edit long"
)


def _compare(doc_id: int, text: str, own: Node, following: str, next_print: str) -> dict:
    changed = edited(text, following)
    other = tree(changed)
    prints = fingerprint(own), fingerprint(other)
    found = edits(own, other)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(changed.encode()).digest(),
        "fingerprint": bytes.fromhex(prints[0]),
        "edited_fingerprint": bytes.fromhex(prints[1]),
        "near_edited": likeness(*prints),
        "near_next": likeness(prints[0], next_print),
        "first_edit": found[0][0] if found else None,
    }


_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("fingerprint", pa.binary())]
    + [("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("first_edit", pa.int64())]
)
_ENDS = pa.schema([*_ARROW, ("part", pa.int64()), ("first", pa.string()), ("last", pa.string())])


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; the first and the last text of
    the partition are passed on in a row of their own."""
    first, last = None, None
    for batch in batches:
        rows = []
        for doc_id, text in zip(*batch.columns):
            text = text.as_py() or ""
            root = tree(text)
            if last is None:
                first = text
            else:
                rows.append(_compare(*last, text, fingerprint(root)))
            last = doc_id.as_py(), text, root
        yield pa.RecordBatch.from_pylist(rows, _ENDS)
    if last:
        ends = {"doc_id": last[0], "part": TaskContext.get().partitionId(), "first": first, "last": last[1]}
        yield pa.RecordBatch.from_pylist([ends], _ENDS)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_compare(i, text, tree(text), after, fingerprint(tree(after))) for i, text, after in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_pylist(rows, _ARROW)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited version of it.

    The edit replaces the last third of the characters by as many from the
    start of the next document in descending ``doc_id`` (after the last comes
    the first). Returns per row of ``docs`` (``doc_id, text``) both
    fingerprints, the likeness to the edited text and to the next document, and
    ``first_edit``, where the trees say the texts first part (null: nowhere).
    A null text counts as empty; repeated ids are ordered by text; a document
    alone follows itself; an empty table gives an empty one.

    The documents are dealt out once by ranges of ``doc_id``. Only each range's
    first and last text meet another range's, a row for each partition.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), "text")
    done = stored(ordered.mapInArrow(_within, _RESULT + ", part long, first string, last string"), "fingerprints")
    ends = done.where("part is not null").select("part", "doc_id", "first", "last")
    order = Window.orderBy("part")  # one row per partition
    places = ends.select("part", F.lead("part").over(order).alias("after"), F.min("part").over(Window.partitionBy()).alias("start"))
    following = places.select("part", F.coalesce("after", "start").alias("after"))
    pairs = ends.join(following, "part").join(ends.select(F.col("part").alias("after"), F.col("first").alias("next")), "after")
    across = pairs.select("doc_id", "last", "next").mapInArrow(_across, _RESULT)
    found = done.where("part is null").drop("part", "first", "last").unionByName(across)
    return found.select(*(F.lower(F.hex(c)).alias(c) if c in _HASHES else c for c in found.columns))
