"""Byte-pair encoding and decoding with forced boundaries.

A pair of bytes that stands inside no token of the vocabulary can never be
merged, so the text is certainly cut there. Each piece between such cuts is
encoded on its own and the ids are concatenated. Pieces are short and repeat,
which makes remembering their ids worthwhile.

The vocabulary is a ``tokenizers`` JSON file of a byte-level model; ids equal
those of that library with ``add_special_tokens=False``.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level models split text before merging (white space is Unicode's).
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?=\p{White_Space}|\Z)|\p{White_Space}+"
)

#: Remembered words per Python worker; the memory is emptied when full.
MEMORY_WORDS = 400_000

#: Fragments up to this many bytes are merged side by side, longer ones by a heap.
SHORT = 200


def _byte_letters() -> dict[str, int]:
    """Letter that stands for each byte in the vocabulary file, by rule:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder of one vocabulary; one instance per Python worker."""

    def __init__(self, model_json: str):
        spec = json.loads(model_json)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE model")
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.added}
        self.token_bytes |= {i: content.encode() for content, i in self.added.items()}
        self.byte_id = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [tuple(p.split(" ") if isinstance(p, str) else p) for p in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        keys = np.array([a << 32 | b for a, b in self.ranks])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        #: Byte pairs that some token holds side by side; all others are cuts.
        self.joined = np.zeros((256, 256), bool)
        for token in self.token_bytes.values():
            self.joined[list(token[:-1]), list(token[1:])] = True
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers

    def forced(self, data: np.ndarray) -> np.ndarray:
        """Whether a fragment begins at each byte: at the first, and wherever no
        token contains the byte and the one before it."""
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        return cut

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; the number of merges where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.merged))

    def _merge_all(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the fragments that begin at ``starts`` side by side, one pair of
        each a round: the lowest-ranked, the leftmost among equals. Returns the
        ids and how many each fragment has."""
        none, n = len(self.merged), len(starts)
        ids, counts = ids.copy(), np.diff(np.append(starts, len(ids)))
        out, at = ids.copy(), np.arange(len(ids))  # where in ``out`` each live id lies
        live, final = np.arange(n), np.ones(len(ids), bool)
        ranks = np.full(len(ids), none)
        ranks[:-1] = self._ranks(ids[:-1], ids[1:])
        ranks[np.append(starts[1:], len(ids)) - 1] = none
        while len(live):
            lengths = counts[live]
            first = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), first)
            going = best >> 32 < none
            if not going.all():  # finished fragments leave
                stay = np.repeat(going, lengths)
                moved = np.cumsum(stay) - 1
                ids, ranks, at, live = ids[stay], ranks[stay], at[stay], live[going]
                best = best[going]
                where = moved[best & 0xFFFFFFFF]
                first = moved[first[going]]
            else:
                where = best & 0xFFFFFFFF
            if not len(live):
                break
            ids[where] = out[at[where]] = self.merged[best >> 32]
            ranks[where] = ranks[where + 1]  # none if the pair ended its fragment
            final[at[where + 1]] = False
            keep = np.ones(len(ids), bool)
            keep[where + 1] = False
            ids, ranks, at = ids[keep], ranks[keep], at[keep]
            # One id left every fragment, so later ones moved up by one each.
            shift = np.arange(len(live))
            where, first = where - shift, first - shift
            counts[live] -= 1
            last = first + counts[live] - 1
            for i in (where[where > first] - 1, where[where < last]):
                ranks[i] = self._ranks(ids[i], ids[i + 1])
        return out[final], counts

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """The same for one long fragment; a heap keeps it near-linear."""
        ranks, n = self.ranks, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
        heapq.heapify(heap)
        while heap:
            best, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.merged[best], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (p := (ids[left], ids[right])) in ranks:
                    heapq.heappush(heap, (ranks[p], left, p))
        return [x for x in ids if x is not None]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, fragment by fragment."""
        encoded = [w.encode() for w in words]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([len(w) for w in encoded])
        cut = self.forced(data)
        cut[ends[:-1]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(data)))
        ids, counts = self.byte_id[data], np.zeros(len(starts), np.int64)
        short = lengths <= SHORT
        merged, n = np.empty(0, np.uint32), lengths[short]
        if len(n):
            merged, counts[short] = self._merge_all(ids[np.repeat(short, lengths)], np.cumsum(n) - n)
        if not short.all():
            done = iter(np.split(merged, np.cumsum(counts[short])))
            parts = []
            for i, (start, length) in enumerate(zip(starts, lengths)):
                parts.append(next(done) if short[i] else self._merge_long(ids[start : start + length].tolist()))
                counts[i] = len(parts[-1])
            merged = np.concatenate(parts)
        upto = 4 * np.append(0, np.cumsum(counts))[np.searchsorted(starts, np.append(0, ends))]
        whole, upto = merged.astype("<u4").tobytes(), upto.tolist()
        self.words.update(zip(words, (whole[i:j] for i, j in zip(upto, upto[1:]))))

    def _encode_some(self, texts: list[str]) -> Iterator[np.ndarray]:
        special = {content: np.uint32(i).tobytes() for content, i in self.added.items()}
        found: list[list[str]] = []
        for text in texts:
            words: list[str] = []
            for part in self.added_split.split(text) if self.added_split else (text,):
                words.extend((part,) if part in special else SPLIT.findall(part))
            found.append(words)
        if len(self.words) > MEMORY_WORDS:
            self.words.clear()
        self.words.update(special)
        new = list(set().union(*found).difference(self.words))
        if new:
            self._learn(new)
        for words in found:
            yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32)
        for word in new:
            if len(word) > 64:
                del self.words[word]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text, in order. Texts are taken together until they
        hold a million characters, since new words are merged side by side."""
        taken, size = [], 0
        for text in texts:
            taken.append(text)
            size += len(text)
            if size >= 1_000_000:
                yield from self._encode_some(taken)
                taken, size = [], 0
        if taken:
            yield from self._encode_some(taken)

    def encode(self, text: str) -> list[int]:
        """Ids of one whole text."""
        return next(self.encode_all([text])).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ``ids``, special tokens included; invalid UTF-8 becomes U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def worker_bpe(model: Broadcast) -> ByteBpe:
    """The encoder of a broadcast model file, built once per Python worker."""
    key = hashlib.sha256(model.value.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(model.value)
    return _LOADED[key]


def broadcast_model(spark: SparkSession, tokenizer: str | None = None) -> Broadcast:
    """Send a vocabulary file (a few MB, whatever the corpus) to the executors.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Takes ``doc_id, text`` (other columns are ignored) and returns per row
    ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, with ``with_ids``,
    ``ids``. The digests are of the decimal ids joined by commas and of the
    decoded text in UTF-8. A null or empty text has no ids; repeated rows give
    repeated results; an empty table gives an empty one.
    """
    model = broadcast_model(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(model)
        for batch in batches:
            counts, ids_sha, text_sha, all_ids = [], [], [], []
            for encoded in bpe.encode_all(text.as_py() or "" for text in batch.column(1)):
                ids = encoded.tolist()
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                if with_ids:
                    all_ids.append(ids)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
