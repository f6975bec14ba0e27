"""Packing of tokenised documents into training sequences under several limits.

A sequence has three capacities: tokens, documents and attention cost, the sum
of the squared lengths. Pieces are placed from the longest down. Among the open
sequences that can take a piece under every limit, vector best-fit takes the one
that is left with the smallest residual norm ("norm"), or whose residual
capacities match the piece's needs best by dot product ("dot"). Each capacity
counts as a share of its limit, times its weight.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crease.llm.tokens import END_OF_DOCUMENT, text_batches, tokenizer_path, word_coder

# Documents packed together in one task; one sequence at most stays underfilled for each.
GROUP_DOCUMENTS = 16_384

PIECES = "piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds. By default only the tokens bind."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"

    @property
    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def best_fit(lengths: np.ndarray, limits: Limits) -> np.ndarray:
    """The sequence of each piece; ``lengths`` must fall."""
    capacity, weights = limits.capacities, np.array(limits.weights)
    if len(lengths) and (lengths[0] > capacity[0] or float(lengths[0]) ** 2 > capacity[2]):
        raise ValueError("a piece alone exceeds the limits of a sequence")
    chosen = np.empty(len(lengths), np.int64)
    rest, names, n_open, made = np.empty((3, 1024)), np.empty(1024, np.int64), 0, 0
    least = lengths[-1] if len(lengths) else 0
    for k, length in enumerate(lengths.tolist()):
        if k % 512 == 0:  # a sequence that can take not even the shortest piece is closed
            live = np.flatnonzero((rest[0, :n_open] >= least) & (rest[1, :n_open] >= 1)
                                  & (rest[2, :n_open] >= float(least) ** 2))
            n_open = len(live)
            rest[:, :n_open], names[:n_open] = rest[:, live], names[live]
        need = np.array([length, 1.0, float(length) ** 2])
        fits = np.flatnonzero((rest[:, :n_open] >= need[:, None]).all(axis=0))
        if len(fits):
            left = rest[:, fits]
            if limits.rule == "dot":
                at = fits[np.argmax((weights * need / capacity ** 2) @ left)]
            else:
                at = fits[np.argmin(weights @ ((left - need[:, None]) / capacity[:, None]) ** 2)]
        else:
            if n_open == len(names):
                rest, names = np.hstack([rest, np.empty_like(rest)]), np.append(names, np.empty_like(names))
            at, names[n_open], rest[:, n_open] = n_open, made, capacity
            n_open, made = n_open + 1, made + 1
        rest[:, at] -= need
        chosen[k] = names[at]
    return chosen


def pieces(docs: DataFrame, tokenizer: str, most: int) -> DataFrame:
    """Token pieces of each document: its ids and the end mark, cut only where longer than ``most``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        coder = word_coder(tokenizer)
        for batch in text_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(coder.encode(text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), most)):
                    part = ids[start:start + most]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = zip(*rows)
            types = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {PIECES}")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """A row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text is the end mark alone. Pieces lie in their sequence without gaps, from
    offset 0, the longest first and ties by doc_id. Rows that repeat are packed
    each. An empty table gives an empty result. Documents are dealt to groups by
    a hash, so each group is a fair share of the whole and packs by itself.
    """
    groups = docs.count() // GROUP_DOCUMENTS + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = pieces(docs, tokenizer_path(tokenizer_folder, "word_bpe_49k.json"), limits.tokens)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        chosen = best_fit(lengths, limits)
        order = np.argsort(chosen, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        firsts = np.append(True, chosen[order][1:] != chosen[order][:-1])
        offsets = np.empty(len(lengths), np.int64)
        offsets[order] = before - np.repeat(before[firsts], np.diff(np.append(np.flatnonzero(firsts), len(order))))
        group = table["group"][0].as_py()
        table = table.drop_columns(["group"])
        return table.append_column("sequence_id", pa.array(chosen + (group << 32))).append_column("offset", pa.array(offsets))

    spread = F.pmod(F.xxhash64("doc_id", "length", "ids_crc32"), F.lit(groups)).cast("long")
    return found.withColumn("group", spread).groupBy("group").applyInArrow(
        pack, f"doc_id {kind}, {PIECES}, sequence_id long, offset long")
