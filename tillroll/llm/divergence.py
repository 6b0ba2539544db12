"""How the wording of each source differs from the rest of its language.

Texts are split by a translate table: one pass lowers A-Z and blanks what
separates terms, a split and a count per document do the rest. Each task adds its
documents up by language and source before anything is shuffled, so a very common
term or source arrives as one row per task. Shares are whole numbers of billionths
and every sum is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: A-Z become a-z; control characters, digits and ASCII punctuation become spaces.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Terms a task holds before it passes its counts on.
MAX_HELD = 400_000
#: Numbers in one table of sources by terms.
MAX_CELLS = 500_000
#: Added to each count, so that a term a source never used has a share too.
ADDED = 5
BILLION = 1_000_000_000

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("uses", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences by language, source and term. A row without a
    term stands for every group, also for one whose texts have none."""
    docs, uses, held = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> pa.RecordBatch:
        rows = [(*group, term.decode(), n, uses[group][term]) for group, own in docs.items() for term, n in own.items()]
        rows += [(*group, None, 0, 0) for group in docs]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _COUNTS)], schema=_COUNTS)

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            own, group = Counter(text.translate(TERMS).split()), (lang, source)
            held -= len(docs[group])
            docs[group].update(own.keys())
            uses[group].update(own)
            held += len(docs[group])
            if held > MAX_HELD:
                yield counted()
                docs.clear(), uses.clear()
                held = 0
    if docs:
        yield counted()


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """One more than the billionths that ``uses`` has of ``total``, rounded down."""
    wide = lambda c: c.cast("decimal(19,0)")  # keeps the product exact
    part = wide(uses + ADDED) * F.lit(BILLION).cast("decimal(10,0)")
    whole = F.greatest(total + ADDED * terms, F.lit(1))
    return ((part - part % wide(whole)) / wide(whole)).cast("long") + 1


def _distances(used: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between every two sources over one block of terms."""
    names = sources.column("source").to_pylist()
    row = {name: i for i, name in enumerate(names)}
    terms, column = np.unique(np.array(used.column("term").to_pylist(), object), return_inverse=True)
    shares = np.repeat(sources.column("unused").to_numpy()[:, None], len(terms), axis=1)
    shares[[row[s] for s in used.column("source").to_pylist()], column] = used.column("share").to_numpy()
    lang = sources.column("lang")[0].as_py()
    out = []
    for i, name in enumerate(names):
        apart = np.abs(shares - shares[i]).sum(axis=1)
        others = [j for j in range(len(names)) if j != i]
        out.append(pa.table({"lang": [lang] * len(others), "source": [name] * len(others), "item": [names[j] for j in others], "value": apart[others]}, _DISTANCES))
    return pa.concat_tables(out)


_DISTANCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare sources of one language by the terms they use.

    ``docs`` has ``text, lang, source``; nulls count as empty. A language keeps
    the terms found in at least ``min_docs`` of its documents. Returns
    ``lang, source, part, item, value, rank``. Part ``pair`` has one row for each
    other source of the language, ``value`` being the difference summed over all
    terms kept, in billionths. Part ``term`` has the ``top`` terms that a source
    uses more than its language does. Ranks start from the largest value; ties go
    to the smaller item by its bytes.

    A group without terms is compared too; a language that keeps none has
    differences of 0. A source alone in its language has no pairs. Repeated rows
    count as often as they occur; an empty table gives an empty one.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_count_terms, "lang string, source string, term string, docs long, uses long")
    # Dealt out by term, so that the sums over sources need no further shuffle.
    sums = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
    of_term = Window.partitionBy("lang", "term")
    kept = sums.select("*", F.sum("docs").over(of_term).alias("in_docs"), F.sum("uses").over(of_term).alias("in_lang"))
    kept = stored(kept.where(f"term is null or in_docs >= {int(min_docs)}").drop("docs", "in_docs"), "source-terms")

    terms = kept.where("term is not null").select("lang", "term", "in_lang").distinct()
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total")).join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
    blocks = F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / MAX_CELLS)
    groups = groups.withColumn("blocks", F.greatest(blocks, F.lit(1)).cast("int"))
    groups = stored(groups.withColumn("unused", _share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))), "sources")

    used = kept.where("term is not null").join(groups, ["lang", "source"])
    used = used.withColumn("share", _share(F.col("uses"), F.col("total"), F.col("terms")))
    over = F.col("share") - _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    favoured = used.where("uses > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), over.alias("value")).where("value > 0")

    cells = used.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "share")
    everywhere = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "unused")
    apart = cells.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(ranks)) for rows in (pairs, favoured)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
