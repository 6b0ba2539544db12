"""Language-model scores by deleted interpolation of word-pair estimates.

The chance of a word after another mixes three estimates: how often it followed
that word, how often it occurs at all, and an equal share for every word. How
much each counts depends on how often the word before was seen, by buckets of
doubling frequency. Expectation-maximisation learns these weights on a tenth of
the training texts, with counts of the other nine; scores use the counts of all.

Texts are coded once into blocks of about a million words. A block asks for each
of its distinct words and pairs once, whatever their frequency, so a very common
pair is no burden. The questions are dealt out by ranges of a hash, answered from
the sums over all blocks and sent back. No task holds more than one block or one
range, and nothing but the weights and a bounded table of cells reaches the
driver. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Tokens after which a block is closed, and questions that one task answers.
BLOCK_TOKENS = 1_000_000
RANGE_GRAMS = 2_000_000
#: What a text is for: counts, weights of the mixture, or being scored only.
COUNTED, WEIGHING, SCORED = 0, 1, 2
#: The token that ends a text; no word holds a space. It also stands before the first word.
END = b" "
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Cells of the weights' table to a doubling of a ratio between two estimates.
CELLS = 4

_BLOCKS = "block long, part int, size long, ids array<long>, lengths binary, words binary, tokens binary"
_QUESTIONS = "range int, block long, part int, grams binary, seen binary"
_ANSWERS = "range int, block long, seen binary, counted binary, n_seen long, n_counted long, kinds long"
_SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype(np.int64).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.int64)


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in ddl.split(", "))])


class _Block:
    """Texts coded as numbers of the block's own list of words."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.lengths, self.tokens, self.size = [], [], [], 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        words = text.translate(LOWER).split() + [END]
        self.tokens.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.size += len(words)

    def row(self, block: int, part: int) -> tuple:
        words = np.fromiter(map(xxhash.xxh64_intdigest, self.number), np.uint64, len(self.number))
        return block, part, self.size, self.ids, _pack(np.array(self.lengths)), words.tobytes(), _pack(np.concatenate(self.tokens))


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, open_blocks = _arrow(_BLOCKS), defaultdict(_Block)
    numbers = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for doc_id, text, part in zip(*(c.to_pylist() for c in batch.columns)):
            open_blocks[part].add(doc_id, text)
            if open_blocks[part].size >= BLOCK_TOKENS:
                yield _rows([open_blocks.pop(part).row(next(numbers), part)], schema)
    for part, block in open_blocks.items():
        yield _rows([block.row(next(numbers), part)], schema)


def _grams(words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, then for each token its number, the number of the
    one before, and the hash of both."""
    hashes, token = np.frombuffer(words, np.uint64), _unpack(tokens)
    before = np.roll(token, 1)  # the end of the text before, or of the block's last
    pair = hashes[before] * np.uint64(0x9E3779B97F4A7C15) + hashes[token]
    pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes, token, before, pair ^ (pair >> np.uint64(32))


def _ask(ranges: int):
    """Each block's distinct words (even ranges) and pairs (odd ones), with
    their number of occurrences where the text teaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(_QUESTIONS)
        for batch in batches:
            for block, part, words, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                hashes, token, _, pair = _grams(words, tokens)
                for odd, grams in enumerate((hashes[token], pair)):
                    distinct, seen = np.unique(grams, return_counts=True)
                    ends = np.searchsorted(_range_of(distinct, ranges), np.arange(ranges + 1))
                    rows = [
                        (2 * r + odd, block, part, distinct[a:b].tobytes(), None if part == SCORED else _pack(seen[a:b]))
                        for r, (a, b) in enumerate(zip(ends, ends[1:]))
                        if b > a
                    ]
                    yield _rows(rows, schema)

    return run


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Number of the hash range, ascending with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _answer(questions: pa.Table) -> pa.Table:
    """Occurrences over all blocks of what each block asked for."""
    number, block, part, grams, seen = (questions.column(i).to_pylist() for i in range(5))
    asked = [np.frombuffer(g, np.uint64) for g in grams]
    distinct, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = [_unpack(s) if s else np.zeros(len(a), np.int64) for s, a in zip(seen, asked)]
    every, counted = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    np.add.at(every, at, np.concatenate(counts))
    np.add.at(counted, at, np.concatenate([c if p == COUNTED else np.zeros_like(c) for p, c in zip(part, counts)]))
    rows, end = [], 0
    for i, own in enumerate(asked):
        here, end = at[end : end + len(own)], end + len(own)
        totals = (0, 0, 0) if i else (int(every.sum()), int(counted.sum()), int(np.count_nonzero(every)))
        rows.append((number[i], block[i], _pack(every[here]), _pack(counted[here]) if part[i] == WEIGHING else None, *totals))
    return pa.Table.from_batches([_rows(rows, _arrow(_ANSWERS))])


def _counts(block: dict, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block how often it, the token before and the pair were seen."""
    hashes, token, before, pair = _grams(block["words"], block["tokens"])
    found = sorted(zip(answers.column("range").to_pylist(), answers.column(column).to_pylist()))
    words, pairs = (np.concatenate([_unpack(seen) for r, seen in found if r % 2 == odd]) for odd in (0, 1))
    of_word = np.empty(len(hashes), np.int64)
    of_word[np.argsort(hashes)] = words
    return of_word[token], of_word[before], pairs[np.unique(pair, return_inverse=True)[1]]


def _estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int) -> tuple[np.ndarray, ...]:
    """The word's share after the one before and among all, and the bucket of the one before."""
    bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)
    return pair / np.maximum(before, 1), word / max(tokens, 1), bucket


def _weighing(tokens: int, kinds: int):
    """Counts cells of the weighing texts: the bucket, and both estimates as
    multiples of the equal share on a logarithmic scale (null: never seen)."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        cells = []
        for block in blocks.to_pylist():
            *shares, bucket = _estimates(*_counts(block, answers, "counted"), tokens)
            with np.errstate(divide="ignore"):
                steps = [np.round(CELLS * np.log2(s * (kinds + 1))) for s in shares]
            cells.append(pd.DataFrame({"bucket": bucket, "pair": steps[0], "word": steps[1]}).value_counts().reset_index())
        out = pd.concat(cells).replace(-np.inf, np.nan)
        return pa.Table.from_pandas(out.astype({"count": "int64"}), pa.schema([("bucket", pa.int64()), ("pair", pa.float64()), ("word", pa.float64()), ("count", pa.int64())]), preserve_index=False)

    return run


def learn_weights(cells: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and equal share for each of 64 buckets.

    ``cells`` has ``bucket, pair, word, count``, as :func:`_weighing` counts
    them. A bucket starts from, and leans by ten tokens towards, the one of half
    its frequency. A word never seen before another has no pairs to weigh.
    """
    gain = np.column_stack([*(np.where(cells[c].isna(), 0, 2.0 ** (cells[c].fillna(0) / CELLS)) for c in ("pair", "word")), np.ones(len(cells))])
    bucket, n = cells["bucket"].to_numpy(), cells["count"].to_numpy(float)

    def mixed(gain: np.ndarray, n: np.ndarray, start: np.ndarray) -> np.ndarray:
        weights = start
        for _ in range(rounds if len(n) else 0):
            part = weights * gain
            owed = n @ (part / part.sum(axis=1, keepdims=True))
            weights = (owed + 10 * start) / (n.sum() + 10)
        return weights

    last = mixed(gain, n, np.full(3, 1 / 3))
    weights = np.empty((64, 3))
    for b in range(64):
        own = bucket == b
        start = last * [b > 0, 1, 1]
        weights[b] = mixed(gain[own], n[own], start / start.sum())
        last = weights[b] if b else last
    return weights


def _scoring(weights: np.ndarray, tokens: int, kinds: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for block in blocks.to_pylist():
            word, before, pair = _counts(block, answers, "seen")
            after, among, bucket = _estimates(word, before, pair, tokens)
            weight = weights[bucket]
            mixed = np.log10(weight[:, 0] * after + weight[:, 1] * among + weight[:, 2] / (kinds + 1))
            base = np.log10((word + 0.1) / (tokens + 0.1 * (kinds + 1)))
            lengths = _unpack(block["lengths"])
            starts = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, mixed)]
            columns = [block["ids"], lengths, sums[0], np.full(len(lengths), tokens), *sums[1:]]
            out.append(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _arrow(_SCORES))], schema=_arrow(_SCORES)))
        return pa.Table.from_batches(out, _arrow(_SCORES))

    return run


def score_documents(docs: DataFrame, teaches: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of the corpus.

    ``docs`` has ``doc_id, text``; the model learns from rows where ``teaches``
    is true. Words are split at ASCII white space with A-Z in lower case, and a
    text's end is a token too. Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` (all tokens of training),
    ``base_score`` (word frequencies alone, 0.1 added to each) and ``score``.

    A null text counts as empty and has its end only. Repeated rows come back
    repeated, each counted. Without training rows all tokens are equally likely.
    An empty table gives an empty one; other columns are ignored.
    """
    weighing = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(10)) == 0
    part = F.when(F.coalesce(teaches, F.lit(False)), weighing.cast("int")).otherwise(SCORED)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"), part.alias("part"))
    blocks = stored(texts.mapInArrow(_code, _BLOCKS), "coded-texts")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    asked = blocks.select("block", "part", "words", "tokens").mapInArrow(_ask(-(-size // RANGE_GRAMS) or 1), _QUESTIONS)
    answers = stored(asked.groupBy("range").applyInArrow(_answer, _ANSWERS), "gram-counts")
    total = answers.where("range % 2 = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_seen", "n_counted", "kinds"))).first()

    def with_answers(some: DataFrame, replies: DataFrame):
        return some.groupBy("block").cogroup(replies.groupBy("block"))

    held = with_answers(blocks.where(F.col("part") == WEIGHING), answers.where("counted is not null"))
    cells = held.applyInArrow(_weighing(total.n_counted, total.kinds), "bucket long, pair double, word double, count long")
    weights = learn_weights(cells.groupBy("bucket", "pair", "word").agg(F.sum("count").alias("count")).toPandas())
    return with_answers(blocks, answers).applyInArrow(_scoring(weights, total.n_seen, total.kinds), _SCORES)
