"""Removal of line blocks that a document shares with an earlier one.

Overlapping documents are found through the shortest blocks with enough words to
go: for each line the one that starts with it and the one that ends with it,
which for a long line is the line itself. Each such block names the earliest
document that holds it, however many do. Every line thus gives at most two
pairs, and the work grows with the lines, not with the pairs of a group of
copies.

The blocks of each pair are aligned by patience diff: those that are unique on
both sides and in the same order on both. What is left is aligned again, which
finds blocks that were moved or repeated, until nothing aligns. Aligned blocks go
from the later document. Documents are ordered by doc_id.

Blank lines are not compared; those inside a removed block go with it. Long
documents are aligned section by section, and a section also holds the next few
lines, so that no block is cut at its end.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crease.llm.hashing import range_hashes
from crease.llm.storage import stored

# Shorter common blocks stay.
BLOCK_WORDS = 10
SECTION_LINES = 512

_WORDS = r"[\x20\x09-\x0D]+"
_LINE_STEP = 0x9E3779B97F4A7C15


def shortest_blocks(lines: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last line of the shortest runs with ``least`` words that start or end with each line, in order.

    Together they cover every longer run. Every line has a word.
    """
    after = np.cumsum(words, dtype=np.int64)
    before = after - words
    ends, last = np.searchsorted(after, before + least), np.flatnonzero(after >= least)
    starts = np.searchsorted(before, after[last] - least, "right") - 1
    fits = np.flatnonzero(ends < len(lines))
    runs = np.unique(np.r_[fits * len(lines) + ends[fits], starts * len(lines) + last])
    first, last = runs // max(len(lines), 1), runs % max(len(lines), 1)
    return range_hashes(lines.astype(np.uint64), first, last + 1, _LINE_STEP).astype(np.int64), first, last


def _keyed(batches, block_words: int):
    for batch in batches:
        keys = [np.unique(shortest_blocks(*(x.values.to_numpy(zero_copy_only=False) for x in row), block_words)[0])
                for row in zip(batch.column("lines"), batch.column("words"))]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "section": batch.column("section"),
                                          "keys": pa.array(keys, pa.list_(pa.int64()))})


def _longest_rising(values: np.ndarray) -> np.ndarray:
    """Indices of a longest strictly rising subsequence."""
    tails, at, before = [], [], []
    for i, value in enumerate(values.tolist()):
        k = bisect_left(tails, value)
        before.append(at[k - 1] if k else -1)
        tails[k:k + 1] = [value]
        at[k:k + 1] = [i]
    chosen, i = [], at[-1] if at else -1
    while i >= 0:
        chosen.append(i)
        i = before[i]
    return np.array(chosen[::-1], np.int64)


def patience_matches(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """For each value of ``later`` the aligned place in ``earlier``, or -1.

    Values that are unique on both sides are aligned; without any, the first
    of each repeated value stands for it.
    """
    match = np.full(len(later), -1, np.int64)
    values, first, counts = np.unique(later, return_index=True, return_counts=True)
    others, other_first, other_counts = np.unique(earlier, return_index=True, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    unique = (counts[i] == 1) & (other_counts[j] == 1)
    if unique.any():
        i, j = i[unique], j[unique]
    here, there = first[i], other_first[j]
    order = np.argsort(here)
    here, there = here[order], there[order]
    fixed = _longest_rising(there)
    match[here[fixed]] = there[fixed]
    return match


def aligned_blocks(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Places of the blocks of ``later`` that align with ``earlier``, at once or among what is left."""
    left, found = np.arange(len(later)), []
    while len(left):
        aligned = patience_matches(later[left], earlier) >= 0
        if not aligned.any():
            break
        found.append(left[aligned])
        left = left[~aligned]
    return np.concatenate(found) if found else left[:0]


def _align(batches, block_words: int):
    for batch in batches:
        gone = []
        columns = [batch.column(c) for c in ("lines", "words", "places", "other_lines", "other_words")]
        for row in zip(*columns):
            lines, words, places, others, other_words = (x.values.to_numpy(zero_copy_only=False) for x in row)
            keys, first, last = shortest_blocks(lines, words, block_words)
            common = aligned_blocks(keys, shortest_blocks(others, other_words, block_words)[0])
            start, size = places[0], places[-1] - places[0] + 2
            opened = np.bincount(places[first[common]] - start, minlength=size)
            closed = np.bincount(places[last[common]] - start + 1, minlength=size)
            gone.append(np.flatnonzero(np.cumsum(opened - closed)) + start)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "gone": pa.array(gone, pa.list_(pa.int64()))})


def repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id and the sorted places, from 0, of the lines that an earlier document holds in common blocks."""
    block_words = max(block_words, 1)
    text = docs.where("doc_id is not null and text is not null").select("doc_id", F.split("text", "\n").alias("line"))
    lines = text.select("doc_id", F.filter(F.transform("line", lambda x, i: F.struct(
        F.xxhash64(F.trim(x)).alias("hash"), F.size(F.array_remove(F.split(x, _WORDS), "")).alias("words"), i.alias("place"))),
        lambda x: x["words"] > 0).alias("line")).where(F.size("line") > 0)
    starts = F.sequence(F.lit(0), F.size("line") - 1, F.lit(SECTION_LINES))
    # Every line has a word, so a shortest block reaches at most block_words - 1 lines into the next section.
    sections = stored(
        lines.select("doc_id", "line", F.explode(starts).alias("start"))
        .select("doc_id", (F.col("start") / SECTION_LINES).cast("int").alias("section"),
                F.slice("line", F.col("start") + 1, SECTION_LINES + block_words - 1).alias("line"))
        .select("doc_id", "section", F.col("line.hash").alias("lines"), F.col("line.words").alias("words"),
                F.col("line.place").alias("places")), "sections")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = (sections.select("doc_id", "section", "lines", "words")
             .mapInArrow(lambda batches: _keyed(batches, block_words), f"doc_id {kind}, section int, keys array<long>")
             .select("doc_id", "section", F.explode("keys").alias("key")))
    first = stored(keyed.groupBy("key").agg(F.min(F.struct("doc_id", "section")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select(F.col("key").alias("named"), "first"), "first-holders")
    pairs = (keyed.join(first, F.col("key") == F.col("named")).where("first.doc_id < doc_id")
             .select("doc_id", "section", F.col("first.doc_id").alias("other"), F.col("first.section").alias("other_section"))
             .distinct())
    pairs = stored(pairs, "overlaps")
    others = sections.select(F.col("doc_id").alias("other"), F.col("section").alias("other_section"),
                             F.col("lines").alias("other_lines"), F.col("words").alias("other_words"))
    both = pairs.join(others, ["other", "other_section"]).join(sections, ["doc_id", "section"])
    found = (both.select("doc_id", "lines", "words", "places", "other_lines", "other_words")
             .mapInArrow(lambda batches: _align(batches, block_words), f"doc_id {kind}, gone array<long>"))
    return (found.select("doc_id", F.explode("gone").alias("line")).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("line")).alias("gone")))


def remove_common_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the common blocks gone from ``text``, and n_lines and n_removed added.

    Lines are split at line feeds and compared without outer blanks; blank ones are not compared. A text
    without a common block stays as it was, a null text stays null with no
    lines, and an exact copy of an earlier text loses every block of at least
    ``block_words`` words. Rows that share a doc_id are not compared with each
    other, and what is found for one is removed from all of them. Rows without
    a doc_id are left alone. Columns named n_lines or n_removed are replaced.
    """
    gone = repeated_lines(docs, block_words)
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*names).alias("row"), F.col("doc_id").alias("id"))
    joined = rows.join(gone, F.col("id") == F.col("doc_id"), "left")
    lines = F.split("row.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("gone", i.cast("long"))), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in names],
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))


def line_removal_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and the SHA-256 of the text that stays."""
    return remove_common_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
