"""Removal of word passages that occur more than once in the corpus.

Every document is cut into non-overlapping anchors of half a window. Any
repeated window of one copy holds a whole anchor, and the other copy holds the
same words at some offset. So the anchors of all documents are the index, and
the rolling windows of anchor length, at every word of every document, probe
it. Each hit is extended: all full windows around it are compared by their
whole content, and runs of repeated windows make up the maximal repeats.

Every occurrence of a repeat is removed, the first included. Windows are
judged on the text as it came, not on what earlier removals left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from crease.llm import recurrence
from crease.llm.hashing import text_slices, window_hashes, word_hashes, word_spans

WINDOW_WORDS = 35


def _probes(table: pa.Table, anchor: int):
    """Words, counts and the rolling anchor-length windows of a block, with the anchors marked."""
    words, counts = word_hashes(table["text"])
    starts, hashes = window_hashes(words, counts, anchor)
    begins = np.repeat(np.cumsum(counts) - counts, counts)
    return words, counts, starts, hashes, (starts - begins[starts]) % anchor == 0


def _extended(table: pa.Table, answers: pa.Table, buckets: int, window: int, anchor: int):
    """First word and hash of each full window that holds a hit."""
    words, counts, starts, hashes, anchored = _probes(table, anchor)
    found = recurrence.distinct(hashes, anchored)
    hit = recurrence.held(hashes, found.keys[recurrence.hits(found, answers, buckets)])
    before = np.zeros(len(words) + 1, np.int64)
    before[starts[hit] + 1] = 1
    before = np.cumsum(before)
    full, content = window_hashes(words, counts, window)
    near = before[full + window - anchor + 1] > before[full]
    return counts, full[near], content[near]


def _covered(n: int, starts: np.ndarray, window: int) -> np.ndarray:
    edges = np.zeros(n + 1, np.int32)
    edges[starts] += 1
    edges[starts + window] -= 1  # starts are distinct, so each index is met once
    return np.cumsum(edges)[:n] > 0


def _rest(table: pa.Table, counts: np.ndarray, gone: np.ndarray, layout: bool) -> pa.Table:
    """Each document's kept words joined by one blank, or with ``layout`` by the white space before each."""
    totals = np.concatenate([[0], np.cumsum(gone)])
    lasts = np.cumsum(counts)
    removed = totals[lasts] - totals[lasts - counts]
    kept_texts, at = [], 0
    for data, offsets in text_slices(table["text"]):
        starts, ends, n = word_spans(data, offsets)
        raw = data.tobytes()
        lost = gone[at:at + len(starts)]
        at += len(starts)
        first = 0
        for i, k in enumerate(n.tolist()):
            if layout and not removed[len(kept_texts)]:
                kept_texts.append(raw[offsets[i]:offsets[i + 1]])
                first += k
                continue
            keep = np.flatnonzero(~lost[first:first + k]) + first
            if layout:
                breaks = np.flatnonzero(np.diff(keep) > 1)
                heads, tails = keep[np.r_[0, breaks + 1][:len(keep)]], keep[np.r_[breaks, len(keep) - 1][:len(keep)]]
                pieces = [raw[ends[a - 1] if a > first else offsets[i]:ends[b]] for a, b in zip(heads.tolist(), tails.tolist())]
                kept_texts.append(b"".join(pieces).strip(b" \t\n\v\f\r"))
            else:
                kept_texts.append(b" ".join([raw[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]))
            first += k
    columns = {"doc_id": table["doc_id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
               "kept": pa.array(kept_texts, pa.binary()).cast(pa.string())}
    return pa.table(columns | ({"row": table["row"]} if layout else {}))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_words, n_removed and kept.

    ``docs`` needs doc_id and text; other columns are ignored. ``kept`` holds
    the words left, joined by one blank. A null or blank text has no words and
    an empty ``kept``. Repeated rows are copies of each other, so their common
    windows go from both. A document shorter than a window never changes. An
    empty table gives an empty result.
    """
    return _without(docs, window)


def _without(docs: DataFrame, window: int, row: Column | None = None) -> DataFrame:
    """The result of ``remove_repeats``; a ``row`` given rides along, and texts keep their layout."""
    anchor, layout = (window + 1) // 2, row is not None
    blocks = recurrence.blocks_for(docs)
    texts = recurrence.in_blocks(docs, blocks, *[] if row is None else [row.alias("row")])

    def probe(table: pa.Table) -> pa.Table:
        *_, hashes, anchored = _probes(table, anchor)
        return recurrence.messages(table["block"][0].as_py(), recurrence.distinct(hashes, anchored), blocks)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return recurrence.messages(0, recurrence.distinct(np.empty(0, np.uint64)), blocks, np.uint64)
        _, _, content = _extended(table, answers, blocks, window, anchor)
        return recurrence.messages(table["block"][0].as_py(), recurrence.distinct(content), blocks, np.uint64)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        near = answers.filter(pa.compute.equal(answers["step"], 0))
        full = answers.filter(pa.compute.equal(answers["step"], 1))
        counts, starts, content = _extended(table, near, blocks, window, anchor)
        found = recurrence.distinct(content)
        repeated = recurrence.held(content, found.keys[recurrence.hits(found, full, blocks)])
        return _rest(table, counts, _covered(int(counts.sum()), starts[repeated], window), layout)

    by_block = texts.groupBy("block")
    near = recurrence.answers(by_block.applyInArrow(probe, recurrence.MESSAGE))
    full = recurrence.answers(
        by_block.cogroup(near.groupBy("block")).applyInArrow(extend, recurrence.MESSAGE), np.uint64)
    both = near.withColumn("step", F.lit(0)).unionByName(full.withColumn("step", F.lit(1)))
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
    if layout:
        schema = schema.add("row", texts.schema["row"].dataType)
    return by_block.cogroup(both.groupBy("block")).applyInArrow(finish, schema)


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages gone from ``text``.

    A text that loses nothing stays as it is. Another keeps its line breaks and
    other white space between the words left, and none at its ends. The other
    columns pass through as they are.
    """
    others = [F.col(c) for c in docs.columns if c != "text"]
    row = F.struct(F.col("text").isNull().alias("no_text"), F.struct(*others).alias("others"))
    found = _without(docs, window, row)
    text = F.when(~F.col("row.no_text"), F.col("kept"))
    return found.select(*[(text if c == "text" else F.col("row.others")[c]).alias(c) for c in docs.columns])


def removal_digest(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the kept words."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
