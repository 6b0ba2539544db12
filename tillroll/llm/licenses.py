"""Licence notices in texts, by word-bigram overlap with templates.

Text and templates are normalised to lower-case words. For every template the
best passage of its length is found; its score is the Dice coefficient of the
two sets of word bigrams. Templates are ruled out early by size: two sets can
only reach a coefficient if neither is much smaller than the other, and a
passage only if it holds enough of the template's bigrams.

Ordinary prose shares most bigrams of a short notice, so a passage must also hold
the words that name the licence.

Notices of different licences can differ by one word. Of overlapping passages
only the one that shares most bigrams with its template counts, and of equals
the one with the higher score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_texts import TEMPLATES, Template

_WORD = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    """Normalised words: lower case, punctuation and layout dropped."""
    return _WORD.findall((text or "").lower())


class LicenseScanner:
    """Finds the best passage for each licence of a template list."""

    def __init__(self, templates: Iterable[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be over 0 and at most 1")
        self.threshold = threshold
        self.number: dict[str, int] = {}
        self.templates = []
        for name, text, needed in templates:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            if len(ids) < 2:
                raise ValueError(f"the template of {name} has fewer than two words")
            self.templates.append((name, len(ids), ids, {self.number.setdefault(w, len(self.number) + 1) for w in words(needed)}))
        n = self.base = len(self.number) + 1
        self.templates = [(name, size, {a * n + b for a, b in zip(ids, ids[1:])}, needed) for name, size, ids, needed in self.templates]
        self.sizes = np.array([len(t[2]) for t in self.templates])
        self.known = np.array(sorted(set().union(*(t[2] for t in self.templates))), np.int64)
        self.member = np.array([[k in t[2] for k in self.known] + [False] for t in self.templates])

    def scan(self, text: str | None) -> dict[str, tuple[float, int, int]]:
        """By licence: score, first word and number of words of its passage."""
        find = self.number.get
        ids = np.array([find(w, 0) for w in words(text)], np.int64)
        if len(ids) < 2:
            return {}
        pairs = np.where((ids[1:] > 0) & (ids[:-1] > 0), ids[:-1] * self.base + ids[1:], -1)
        at = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        at[self.known[at] != pairs] = len(self.known)
        if (at == len(self.known)).all():
            return {}
        passages = []
        # 2 * common / (passage + template) >= threshold, common <= passage
        needed = self.sizes * self.threshold / (2 - self.threshold) - 1e-9
        held = self.member[:, np.unique(at)].sum(axis=1)
        present = set(ids.tolist())
        for t in np.flatnonzero(held >= needed):
            name, size, bigrams, naming = self.templates[t]
            if not naming <= present:
                continue
            width = min(size - 1, len(pairs))
            hits = np.cumsum(np.append(0, self.member[t][at]))
            # A passage with repeated bigrams has a smaller set, so this only rules out.
            for start in np.flatnonzero(hits[width:] - hits[:-width] >= needed[t]).tolist():
                rest = self._distinct(ids, start, width)
                common = len(rest & bigrams)
                score = 2 * common / (len(rest) + len(bigrams))
                if score >= self.threshold and naming.issubset(ids[start : start + width + 1].tolist()):
                    passages.append((-common, -score, start, name, width + 1))
        found: dict[str, tuple[float, int, int]] = {}
        taken = np.zeros(len(ids), bool)
        for _, score, start, name, n in sorted(passages):
            if not taken[start : start + n].any():
                taken[start : start + n] = True
                for license in name.split(" AND "):
                    if -score > found.get(license, (0,))[0]:
                        found[license] = (-score, start, n)
        return found

    def _distinct(self, ids: np.ndarray, start: int, width: int) -> set[int]:
        """Bigrams of a passage; words outside all templates count as one."""
        part = ids[start : start + width + 1]
        return set((part[:-1] * self.base + part[1:]).tolist())


def scan_licenses(docs: DataFrame, templates: Iterable[Template] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licence notices in every whole text of ``docs`` (``doc_id, text``).

    Returns a row for each document and licence with a passage that reaches
    ``threshold``: ``doc_id, license, score, passage`` (its normalised words). A
    notice that offers two licences gives a row for each.
    Overlapping passages count for one licence only, the one that fits best. Of
    equally good passages the first is reported. Null, empty and one-word
    texts have none. Repeated rows give repeated results; other columns are
    ignored.
    """
    templates = tuple(templates)
    names = ["doc_id", "license", "score", "passage"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, threshold)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                if found := scanner.scan(text.as_py()):
                    tokens = words(text.as_py())
                    rows += [(doc_id.as_py(), name, score, " ".join(tokens[at : at + n])) for name, (score, at, n) in sorted(found.items())]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.string(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, license string, score double, passage string")
