"""Toxicity scores from two class-conditional Kneser-Ney language models.

One word-pair model is learned from all toxic texts and one from all ordinary
ones. What is rare everywhere gets its probability from backoff counts that both
models share, so a word nobody has seen speaks for neither. A text is judged by
its most telling passage: the largest difference between the length-normalised
toxic and ordinary log-likelihoods over windows of a few words, which a long
text cannot dilute. A logistic curve turns it into a probability.

Kneser-Ney counts contexts, not occurrences, so a text that was copied a
thousand times has no more weight than one copy, and an edited copy adds only
the words next to the edits. The contexts of a pair are counted in bitmaps of
fixed size, which tasks merge before anything is shuffled: few contexts exactly
or nearly so, many within about a fifth. Words are told apart by 32 bits of
their hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
import math
import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
import xxhash

from tillroll.llm.tables import stored

#: Absolute discount of every count. It is larger than for a model that predicts
#: text: a word seen a few times in one class only says nothing yet.
DISCOUNT = 6
#: Entries of the model that are broadcast at once, 12 bytes each. A larger model
#: is applied in as many passes over the texts as it needs.
ENTRIES_PER_PASS = 10_000_000
#: Words of one passage.
WINDOW = 3
WORD = r"[\p{L}\p{N}]+"
_WORD = re.compile(r"[^\W_]+")

CLASSES = ("toxic", "ordinary")
#: Bitmaps per count. Each takes in an eighth of the contexts of the one before.
LEVELS = 7
#: A bitmap with more of its 64 bits set leaves the count to the next one.
FULL = 48


@lru_cache(1 << 16)
def _word_id(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace"), 42) & 0xFFFFFFFF


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) that make up any text's.

    ``entries`` holds ``key, ratio, pass``. The key of a word is its id; that of
    a pair has the first word's id in the upper 32 bits, and its ratio is what
    the pair adds to that of its second word. Without entries all scores are 0.5.
    """

    entries: DataFrame | None = None
    passes: int = 0
    slope: float = 1.0
    shift: float = 0.0

    def score(self, evidence: Column) -> Column:
        x = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), evidence * self.slope + self.shift))
        return 1 / (1 + F.exp(-x))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that fit labels ``y``, by Newton steps with a small ridge."""
    a, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), a.T @ (y - p) - 1e-2 * w)
        w += np.clip(step, -2, 2)
    return max(float(w[0]), 1e-6), float(w[1])


def _bitmap(context: str, level: int) -> str:
    """The bit of ``context`` (32 random bits) in the bitmap of ``level``, or 0."""
    if level == 0:
        return f"shiftleft(1L, cast({context} & 63 as int))"
    taken_in = f"{context} & {8**level - 1 << 6} = 0"
    return f"if({taken_in}, shiftleft(1L, cast(shiftright({context}, 26) & 63 as int)), 0L)"


def _contexts(name: str) -> Column:
    """How many contexts the bitmaps of class ``name`` hold, by linear counting."""
    count = F.lit(None)
    for level in reversed(range(LEVELS)):
        bits = F.bit_count(f"{name}{level}")
        estimate = F.round(-64 * 8**level * F.log(1 - F.least(bits, F.lit(63)) / 64)).cast("long")
        count = F.when(bits <= FULL, estimate).otherwise(count) if level < LEVELS - 1 else estimate
    return count.alias(name)


def _count_pairs(labelled: DataFrame) -> DataFrame:
    """``v, w, toxic, ordinary``: in how many contexts (different words before
    them) each class has the word ``w`` after ``v``. Empty words start a line."""
    lines = labelled.select("toxic", F.explode(F.split(F.lower("text"), "\n")).alias("line"))
    words = lines.select("toxic", F.regexp_extract_all("line", F.lit(WORD), F.lit(0)).alias("w")).where("size(w) > 0")
    ids = words.selectExpr("toxic", "transform(concat(array('', ''), w), x -> xxhash64(x) & 4294967295L) as w")
    places = ids.selectExpr("toxic", "w", "explode(sequence(2, size(w) - 1)) as i")
    pairs = places.selectExpr("toxic", "w[i - 2] as u", "shiftleft(w[i - 1], 32) | w[i] as pair")
    maps = [
        F.expr(f"bit_or(if(toxic = {label}, {_bitmap('u', level)}, 0L))").alias(f"{name}{level}")
        for name, label in zip(CLASSES, (1, 0))
        for level in range(LEVELS)
    ]
    counted = pairs.groupBy("pair").agg(*maps).select("pair", *map(_contexts, CLASSES))
    return counted.selectExpr("shiftrightunsigned(pair, 32) as v", "pair & 4294967295L as w", *CLASSES)


def _ratio(probability: dict[str, Column]) -> Column:
    return F.log(probability["toxic"]) - F.log(probability["ordinary"])


def _entries(pairs: DataFrame) -> DataFrame | None:
    """``key, ratio`` of all words and pairs that a class has more often than the
    discount; null if a class has no text. What is rarer lives from the backoff
    and needs no entry."""
    above = F.greatest(*CLASSES) > DISCOUNT
    # Of each word: different words before it, contexts it is seen in, and
    # contexts of all pairs it starts.
    none = F.lit(0).cast("long")
    counted = {f"kinds_{c}": F.signum(c).cast("long") for c in CLASSES} | {f"seen_{c}": F.col(c) for c in CLASSES}
    started = {c: F.col(c) for c in CLASSES} | {"taken": sum(F.least(F.col(c), F.lit(DISCOUNT)) for c in CLASSES)}
    columns = [*counted, *started]
    sides = F.explode(F.array(*(F.struct(F.col(word).alias("word"), *(side.get(c, none).alias(c) for c in columns)) for word, side in (("w", counted), ("v", started)))))
    words = stored(pairs.select(sides.alias("s")).select("s.*").groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)), "toxicity-words")
    total = words.agg(*(F.sum(f"kinds_{c}").alias(c) for c in CLASSES), *(F.sum(F.least(F.col(f"kinds_{c}"), F.lit(DISCOUNT))).alias(f"taken_{c}") for c in CLASSES)).first()
    if not total.toxic or not total.ordinary:
        return None
    shared = (F.col("kinds_toxic") + F.col("kinds_ordinary")) / (total.toxic + total.ordinary)
    own = {c: F.greatest(F.col(f"kinds_{c}") - DISCOUNT, F.lit(0)) / total[c] + shared * (total[f"taken_{c}"] / total[c]) for c in CLASSES}
    known = words.where(F.greatest("seen_toxic", "seen_ordinary") > DISCOUNT)
    second = known.select(F.col("word").alias("w"), *(own[c].alias(f"p_{c}") for c in CLASSES))
    # What is left for unseen pairs is shared: a phrase that copies repeat in one
    # class must not make every other use of its words look like the other class.
    first = known.select(F.col("word").alias("v"), *(F.col(c).alias(f"all_{c}") for c in CLASSES), (F.col("taken") / F.greatest(F.col("toxic") + F.col("ordinary"), F.lit(1))).alias("left_over"))
    seen = pairs.where(above).join(first, "v").join(second, "w")
    after = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0)) / F.greatest(F.col(f"all_{c}"), F.lit(1)) + F.col("left_over") * F.col(f"p_{c}") for c in CLASSES}
    alone = _ratio({c: F.col(f"p_{c}") for c in CLASSES})
    return second.select(F.col("w").alias("key"), alone.cast("float").alias("ratio")).unionAll(
        seen.select(F.expr("shiftleft(v, 32) | w").alias("key"), (_ratio(after) - alone).cast("float").alias("ratio"))
    )


def fit_toxicity_model(labelled: DataFrame, curve_rows_per_class: int = 2_500, entries_per_pass: int = ENTRIES_PER_PASS) -> ToxicityModel:
    """Learn from ``labelled`` (``doc_id, text, toxic`` 1 or 0; others are ignored).

    About ``curve_rows_per_class`` texts of each class, a quarter of them at
    most, fit the logistic curve; all others are counted. If a class has no text,
    every score is 0.5.
    """
    rows = labelled.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    drawn = {label: min(0.25, curve_rows_per_class / n) for label, n in sizes.items()}
    share = F.when(F.col("toxic") == 1, drawn.get(1, 0.0)).otherwise(drawn.get(0, 0.0))
    held = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(1 << 20)) < share * (1 << 20)
    entries = _entries(stored(_count_pairs(rows.where(~held)), "toxicity-pairs"))
    if entries is None:
        return ToxicityModel()
    entries = stored(entries, "toxicity-model")
    passes = math.ceil(entries.count() / entries_per_pass)
    model = ToxicityModel(entries.withColumn("pass", F.pmod(F.xxhash64("key"), F.lit(max(passes, 1)))), passes)

    curve = score_toxicity(rows.where(held), model, keep=["toxic"]).select("evidence", "toxic").toPandas()
    if curve["toxic"].nunique() == 2:
        model.slope, model.shift = _logistic(curve["evidence"].to_numpy(float), curve["toxic"].to_numpy(float))
        # Back from the sample's share of toxic texts to that of all labelled rows.
        model.shift += float(np.log(drawn[0] / drawn[1]))
    return model


def _look_up(text: str | None, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What one pass of the model knows about each word of ``text``."""
    ids = np.array([_word_id(""), *map(_word_id, _WORD.findall((text or "").lower()))], np.int64)
    found = np.zeros(len(ids) - 1, np.float32)
    for wanted in (ids[1:], ids[:-1] << 32 | ids[1:]):
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found += np.where(keys[at] == wanted, values[at], np.float32(0))
    return found


def _most_telling(ratios: np.ndarray) -> float:
    """Largest mean log-likelihood ratio of a passage; 0 without a word."""
    if not len(ratios):
        return 0.0
    n = min(WINDOW, len(ratios))
    total = np.cumsum(np.append(0.0, ratios))
    return float((total[n:] - total[:-n]).max() / n)


def _one_pass(sent: Broadcast, last: bool) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for text, earlier in zip(texts, before):
            ratios = _look_up(text.as_py(), *sent.value)
            if earlier.is_valid:
                ratios = ratios + np.frombuffer(earlier.as_py(), np.float32)
            found.append(_most_telling(ratios) if last else ratios.tobytes())
        return pa.array(found, pa.float64() if last else pa.binary())

    return run


def with_evidence(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """``docs``, rows and columns as they are, and the evidence of each ``text``
    in a last column ``name``. No text moves between tasks, and none comes back
    from Python."""
    if not model.passes:
        return docs.withColumn(name, F.lit(0.0))
    before = F.lit(None).cast("binary")
    for number in range(model.passes):
        part = model.entries.where(F.col("pass") == number).select("key", "ratio").toArrow()
        keys, values = part["key"].to_numpy(), part["ratio"].to_numpy()
        order = np.argsort(keys)
        sent = docs.sparkSession.sparkContext.broadcast((keys[order], values[order]))
        last = number == model.passes - 1
        found = F.arrow_udf(_one_pass(sent, last), "double" if last else "binary")
        docs = docs.withColumn(name, found(F.col("text"), before))
        if not last:
            docs, before = stored(docs, "toxicity-pass"), F.col(name)
    return docs


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``doc_id, score, evidence`` of every row of ``docs`` (``doc_id, text``).

    ``keep`` names integer columns to carry along. Null, empty and wordless
    texts have no evidence and get the score that goes with none. Repeated rows
    come back repeated; other columns are ignored.
    """
    keep = keep or []
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *(F.col(c).cast("long") for c in keep))
    return with_evidence(chosen, model, "evidence").select("doc_id", model.score(F.col("evidence")).alias("score"), "evidence", *keep)
