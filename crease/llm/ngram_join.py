"""Groups of documents whose sets of word shingles overlap strongly.

Two documents are linked when their sets have a Jaccard similarity of at least
``percent`` percent. The join finds every link, in four steps:

1. Shingles that only one document holds cannot be shared. A document whose
   other shingles are too few for a link drops out here; among crawled texts
   that is nearly every one.
2. Two linked sets share a shingle among the first of each in one common order,
   unshared ones first. Documents of one size band meet in the tile of such a
   shingle. There, hashed bitmaps bound each overlap from above: sets differ in
   at least as many shingles as their bitmaps in bits.
3. Pairs within the bound connect small groups of near copies.
4. Each group meets once more with its whole sets, sorted, for the exact
   intersections.

Equal sets count as one throughout. Within a tile a document that is linked is
not compared again with its group, so a group of copies gives as many edges as
it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crease.llm import recurrence
from crease.llm.components import components
from crease.llm.hashing import sequence_hashes, window_hashes, word_hashes
from crease.llm.storage import shuffle_partitions, stored

SHINGLE_WORDS = 5
PERCENT = 80
# Rows of one shingle, and shingles of one group, that one task takes at most;
# larger ones are cut into parts, and every pair of parts meets.
TILE_ROWS = 16_384
TILE_SHINGLES = 4_000_000

EDGES = "a long, b long"


def _sets(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, one after the other, and their number."""
    words, counts = word_hashes(texts, fold_case=True)
    _, windows = window_hashes(words, counts, n)
    ends = np.cumsum(np.maximum(counts - n + 1, 0))
    whole = sequence_hashes(words, counts)
    sets, start = [np.empty(0, np.uint64)], 0
    for k, end in enumerate(ends.tolist()):
        sets.append(np.unique(windows[start:end]) if end > start else whole[k:k + (counts[k] > 0)])
        start = end
    return np.concatenate(sets), np.array([len(x) for x in sets[1:]], np.int64)


def _needed(size: np.ndarray | int, percent: int):
    """Least overlap with any linked set."""
    return -(-percent * size // 100)


def _far_apart(a: np.ndarray, b: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes a and b that differ in ``differ`` shingles at least are below the similarity."""
    return (100 + percent) * differ > (100 - percent) * (a + b)


def _forest(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list, list]:
    """Edges that connect whatever ``linked`` connects; each member is compared with unreached ones only."""
    left, right, rest = [], [], np.arange(size)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            hit = linked(one, rest)
            new = rest[hit]
            left.extend([one] * len(new))
            right.extend(new.tolist())
            reached.extend(new.tolist())
            rest = rest[~hit]
    return left, right


def _bitmaps(table: pa.Table, percent: int) -> pa.Table:
    """A row for each key of each set and each band it may find partners in."""
    out = {"band": [], "key": [], "set_id": [], "size": [], "bits": []}
    for set_id, shingles, keys in zip(table["set_id"].to_pylist(), table["shingles"], table["keys"]):
        shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
        keys = np.frombuffer(keys.as_buffer(), np.int64)
        size = len(shingles)
        for band in {size.bit_length(), int(_needed(size, percent)).bit_length()}:
            width = max(64, 1 << band)
            bits = np.zeros(width, bool)
            bits[shingles & np.uint64(width - 1)] = True
            out["band"].append(np.full(len(keys), band, np.int32))
            out["key"].append(keys)
            out["set_id"].append(np.full(len(keys), set_id, np.int64))
            out["size"].append(np.full(len(keys), size, np.int32))
            out["bits"] += [np.packbits(bits).tobytes()] * len(keys)
    return pa.table({k: pa.array(v, pa.binary()) if k == "bits" else np.concatenate(v) for k, v in out.items()})


def _in_tiles(rows: DataFrame, group: list[str], weight: str, most: int) -> DataFrame:
    """Add ``part`` so that any two rows of a group share a value of it, at most ``most`` in weight each.

    Only groups beyond that are listed, so the list is short; it is joined
    without moving the rows where it is small enough to send.
    """
    wide = stored(rows.groupBy(*group).agg(F.expr(weight).alias("weight")).where(F.col("weight") > most)
                  .select(*group, F.ceil(2 * F.col("weight") / most).cast("int").alias("parts")), "wide")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    return rows.join(wide, group, "left").withColumn(
        "part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
                          .otherwise(F.transform(pairs, lambda x: F.xxhash64(x))))).drop("parts")


def _grouped(table: pa.Table, columns: list[str]):
    """The table sorted by ``columns``, and the first row of each group."""
    table = table.sort_by([(c, "ascending") for c in columns]).combine_chunks()
    change = np.zeros(table.num_rows, bool)
    change[:1] = True
    for c in columns:
        values = table[c].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return table, np.append(np.flatnonzero(change), table.num_rows)


def _near_pairs(table: pa.Table, percent: int) -> pa.Table:
    """Edges between the sets of each key that their bitmaps allow to be linked."""
    left, right = [], []
    table, starts = _grouped(table, ["band", "key", "part"])
    ids, sizes = table["set_id"].to_numpy(), table["size"].to_numpy().astype(np.int64)
    bands = table["band"].to_numpy()
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    small = np.diff(starts) <= 8
    for band in np.unique(bands).tolist():
        first, end = np.searchsorted(bands, [band, band + 1])
        packed = table["bits"].slice(first, end - first).combine_chunks()
        bits = np.frombuffer(b"".join(x.as_buffer() for x in packed), np.uint64).reshape(end - first, -1)
        size, own = sizes[first:end], group[first:end]

        def near(i, j):
            differ = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=-1, dtype=np.int64)
            return ~_far_apart(size[i], size[j], np.maximum(differ, np.abs(size[i] - size[j])), percent)

        for step in range(1, 8):  # all pairs of the small groups, one distance at a time
            i = np.flatnonzero((own[step:] == own[:-step]) & small[own[step:]])
            for some in np.array_split(i, len(i) // 10_000 + 1):
                some = some[near(some, some + step)] + first
                left.append(ids[some])
                right.append(ids[some + step])
        for k in np.unique(own[~small[own]]).tolist():
            at = starts[k] - first
            a, b = _forest(starts[k + 1] - starts[k], lambda i, rest: near(at + i, at + rest))
            left.append(ids[np.array(a, np.int64) + at + first])
            right.append(ids[np.array(b, np.int64) + at + first])
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _exact_pairs(table: pa.Table, percent: int) -> pa.Table:
    """Edges that connect the truly linked sets of each group."""
    left, right = [], []
    table, starts = _grouped(table, ["component", "part"])
    ids = table["set_id"].to_numpy()
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].slice(start, end - start)]
        sizes = np.array([len(x) for x in sets], np.int64)

        def linked(i, rest):
            hit = ~_far_apart(sizes[i], sizes[rest], np.abs(sizes[i] - sizes[rest]), percent)
            near = rest[hit]
            if len(near):
                flat = np.concatenate([sets[k] for k in near])
                shared = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
                firsts = np.cumsum(sizes[near]) - sizes[near]
                common = np.add.reduceat((sets[i][shared] == flat).astype(np.int64), firsts)
                hit[hit] = 100 * common >= percent * (sizes[i] + sizes[near] - common)
            return hit

        a, b = _forest(end - start, linked)
        left += ids[np.array(a, np.int64) + start].tolist()
        right += ids[np.array(b, np.int64) + start].tolist()
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def shingle_sets(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and set_id of each document; shingles and keys of those that may have links.

    ``set_id`` is a hash of the whole set, null where the set is empty.
    """
    blocks = recurrence.blocks_for(docs)
    by_block = recurrence.in_blocks(docs, blocks).groupBy("block")

    def tell(table: pa.Table) -> pa.Table:
        flat, _ = _sets(table["text"], n)
        return recurrence.messages(table["block"][0].as_py(), recurrence.distinct(flat), blocks)

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        flat, sizes = _sets(table["text"], n)
        found = recurrence.distinct(flat)
        shared = recurrence.held(flat, found.keys[recurrence.hits(found, answers, blocks)])
        ids = sequence_hashes(flat, sizes).view(np.int64)
        shingles, keys, start = [], [], 0
        for size in sizes.tolist():
            own, common = flat[start:start + size], shared[start:start + size]
            first = int(common.sum()) - int(_needed(size, percent)) + 1
            near = size > 0 and first > 0
            shingles.append(own.tobytes() if near else None)
            keys.append(own[common][:first].tobytes() if near else None)
            start += size
        return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                         "set_id": pa.array(ids, mask=sizes == 0),
                         "shingles": pa.array(shingles, pa.binary()), "keys": pa.array(keys, pa.binary())})

    answers = recurrence.answers(by_block.applyInArrow(tell, recurrence.MESSAGE))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        choose, f"doc_id {kind}, n_shingles long, set_id long, shingles binary, keys binary")


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """node and component for every distinct set of ``shingle_sets`` that is linked with another."""
    near = stored(sets.where("keys is not null").select("set_id", "shingles", "keys").dropDuplicates(["set_id"]), "sets")

    def expand(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield from _bitmaps(pa.Table.from_batches([batch.slice(start, 256)]), percent).to_batches()

    rows = near.mapInArrow(expand, "band int, key long, set_id long, size int, bits binary")
    tiles = 4 * shuffle_partitions(sets.sparkSession)
    tiled = _in_tiles(rows, ["band", "key"], "count(*)", TILE_ROWS)
    maybe = (tiled.withColumn("tile", F.pmod(F.xxhash64("band", "key", "part"), F.lit(tiles)))
             .groupBy("tile").applyInArrow(lambda t: _near_pairs(t, percent), EDGES))
    groups = stored(components(maybe), "near-groups")
    members = stored(near.select("set_id", "shingles").join(groups, F.col("set_id") == F.col("node")).drop("node"), "members")
    tiled = _in_tiles(members, ["component"], "sum(length(shingles) div 8)", TILE_SHINGLES)
    sure = (tiled.withColumn("tile", F.pmod(F.xxhash64("component", "part"), F.lit(tiles)))
            .groupBy("tile").applyInArrow(lambda t: _exact_pairs(t, percent), EDGES))
    return components(sure)


def near_duplicate_groups(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles and component_id.

    Words are split at white space and A-Z taken as a-z. A document's set holds
    its distinct shingles of ``n`` words; with fewer words, the whole sequence
    is the only one. ``component_id`` is the least doc_id that links lead to,
    the document's own included. A null or blank text has an empty set and no
    links. Rows that repeat are linked copies. Null doc_ids are passed over in
    the choice of the least. ``docs`` needs doc_id and text; other columns are
    ignored. An empty table gives an empty result.
    """
    sets = stored(shingle_sets(docs, n, percent), "shingle-sets")
    linked = linked_sets(sets, percent)
    first = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    joined = first.join(linked, F.col("set_id") == F.col("node"), "left")
    joined = stored(joined.select("set_id", F.coalesce("component", "set_id").alias("component"), "first"), "firsts")
    least = stored(joined.groupBy("component").agg(F.min("first").alias("component_id")), "least")
    known = stored(joined.select("set_id", "component").join(least, "component").select("set_id", "component_id"), "groups")
    return (sets.select("doc_id", "n_shingles", "set_id").join(known, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the least doc_id stays.

    Of rows with that same doc_id all stay, as do rows without a doc_id or text.
    """
    groups = near_duplicate_groups(docs, n, percent)
    gone = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
