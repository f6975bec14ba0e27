"""Which hashes occur more than once in the corpus, told to the blocks that hold them.

Documents are dealt to blocks of some megabytes. Each block sends its sorted
distinct hashes, cut into buckets by their leading bits, as packed integers:
about four bytes for a hash instead of a row. A bucket meets the lists of all
blocks, and answers each with one bit per hash in the order sent. However
common a hash is, a block sends it once, so no bucket is overfull.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from crease.llm.storage import shuffle_partitions

BLOCK_BYTES = 8 << 20
MESSAGE = "block int, bucket int, prints binary"
ANSWER = "block int, bucket int, hits binary"


def blocks_for(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks and of buckets: by the text's bytes, and one for each partition at least.

    Their product bounds the messages, so more of them would only make these smaller.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(docs.sparkSession), total // block_bytes + 1)


def in_blocks(docs: DataFrame, blocks: int, *more: Column) -> DataFrame:
    """doc_id, text, ``more`` and the block of each document; documents without an id spread by text."""
    return docs.select(
        "doc_id", "text", *more,
        F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64(F.xxhash64("text"))).otherwise(F.xxhash64("doc_id")), F.lit(blocks))
        .cast("int").alias("block"))


@dataclass
class Distinct:
    """Sorted distinct values of 63 bits, and how each occurs in its block."""

    keys: np.ndarray
    twice: np.ndarray
    anchored: np.ndarray


def distinct(hashes: np.ndarray, anchored: np.ndarray | None = None) -> Distinct:
    """``anchored`` marks the hashes that belong to the index; all of them if not given."""
    marks = np.uint64(1) if anchored is None else anchored.astype(np.uint64)
    values = np.sort((hashes & ~np.uint64(1)) | marks)
    keys = values >> np.uint64(1)
    ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)[:len(keys)])
    return Distinct(keys[ends], np.diff(ends, prepend=-1) > 1, (values[ends] & np.uint64(1)).astype(bool))


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    bucket = ((keys >> np.uint64(31)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def messages(block: int, found: Distinct, buckets: int, width: type = np.uint32) -> pa.Table:
    """One row per bucket that the block has hashes for.

    With 32-bit prints two hashes may be taken for one, which only adds
    candidates; 64-bit prints keep all bits.
    """
    prints = (found.keys.astype(width) << width(2)) | (found.twice.astype(width) << width(1)) | found.anchored.astype(width)
    cuts = _cuts(found.keys, buckets)
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "block": pa.array(np.full(len(full), block, np.int32)),
        "bucket": pa.array(full.astype(np.int32)),
        "prints": pa.array([prints[cuts[k]:cuts[k + 1]].tobytes() for k in full], pa.binary()),
    })


def answers(sent: DataFrame, width: type = np.uint32) -> DataFrame:
    """For each message, a bit per print: it is indexed somewhere and occurs at least twice."""

    def meet(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_buffer(), width) for x in table["prints"]]
        prints = np.concatenate(lists)
        order = np.argsort(prints)
        ordered = prints[order]
        keys = ordered >> width(2)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        flags = np.bitwise_or.reduceat(ordered & width(3), starts)
        sizes = np.diff(starts, append=len(keys))
        hit = ((flags & width(1)) > 0) & ((sizes > 1) | ((flags & width(2)) > 0))
        bits = np.empty(len(prints), bool)
        bits[order] = np.repeat(hit, sizes)
        parts = np.split(bits, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "hits": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(meet, ANSWER)


def hits(found: Distinct, table: pa.Table, buckets: int) -> np.ndarray:
    """The answered bit of each of the block's distinct hashes."""
    out = np.zeros(len(found.keys), bool)
    cuts = _cuts(found.keys, buckets)
    for bucket, packed in zip(table["bucket"].to_pylist(), table["hits"]):
        start, end = cuts[bucket], cuts[bucket + 1]
        out[start:end] = np.unpackbits(np.frombuffer(packed.as_buffer(), np.uint8), count=end - start)
    return out


def held(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each hash is among the sorted ``keys``."""
    values = hashes >> np.uint64(1)
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values
