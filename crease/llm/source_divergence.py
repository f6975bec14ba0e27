"""How each source's choice of words differs from the other sources of its language.

Texts are mostly the same chunks between blanks over and over, so a chunk is the
unit of work. Each task counts the chunks of its documents. All counts of a chunk
then meet in one place, where it is split into terms once, however many documents
hold it, and the counts pass on to its terms.

A term matters when enough documents of a language hold it. Several chunks of one
document may give the same term, so documents are told apart by number: for each
term the smallest few numbers are carried along, as many as decide the matter.
That keeps the count exact and the most common term as small as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from crease.llm.hashing import runs, string_hashes, text_slices, word_bytes
from crease.llm.recurrence import blocks_for
from crease.llm.storage import stored
from crease.llm.tokens import text_batches

# A term counts for a language when at least so many of its documents hold it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10

# Text bytes that a task counts at once, and rows that it merges at a time.
BLOCK_BYTES = 8 << 20
MERGED_ROWS = 600_000
# Text bytes whose strings meet in one task.
BUCKET_BYTES = 12 << 20
# Terms of a language that one task compares, and shares that it holds at once.
TASK_TERMS = 20_000
TABLE_CELLS = 2_000_000

_MESSAGE = "bucket int, uses binary, holders binary"


class Tally:
    """Uses of strings per language and source, and the first documents that hold each.

    ``uses`` has a row for each lang, source and key with its number n of
    occurrences, ``holders`` one for each lang, key and document number, with no
    more than ``most`` of them for a key.
    """

    def __init__(self, most: int):
        self.most, self.uses, self.holders, self.rows = most, [], [], 0

    def add(self, uses: pa.Table, holders: pa.Table) -> None:
        self.uses.append(uses)
        self.holders.append(holders)
        self.rows += uses.num_rows + holders.num_rows
        if self.rows > MERGED_ROWS:
            merged = self.merged()
            self.uses, self.holders = ([x] for x in merged)
            self.rows = max(0, self.rows - MERGED_ROWS)

    def merged(self) -> tuple[pa.Table, pa.Table]:
        uses = pa.concat_tables(self.uses).group_by(["lang", "source", "key"], use_threads=False).aggregate([("n", "sum")])
        holders = pa.concat_tables(self.holders).group_by(["lang", "key", "document"], use_threads=False).aggregate([])
        rows = _first(_codes(holders["lang"], holders["key"]), holders["document"].to_numpy(), self.most)
        return uses.rename_columns(["lang", "source", "key", "n"]), holders.take(rows)


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _codes(*columns: pa.ChunkedArray) -> np.ndarray:
    """One number for each combination of values."""
    out = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        coded = _whole(column).dictionary_encode()
        out = out * max(1, len(coded.dictionary)) + coded.indices.to_numpy()
    return out


def _first(key: np.ndarray, document: np.ndarray, most: int) -> np.ndarray:
    """Rows with the ``most`` smallest documents of each key."""
    order = np.lexsort((document, key))
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    place = np.arange(len(key)) - np.repeat(starts, np.diff(starts, append=len(key)))
    return order[place < most]


def _sent(uses: pa.Table, holders: pa.Table, buckets: int):
    """One message for each bucket; a key is in the same bucket everywhere, and its rows lie together."""
    def parts(table):
        hashes = string_hashes(_whole(table["key"]))
        order = np.argsort(hashes)
        bucket = ((hashes[order] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        return table.take(order).combine_chunks(), np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))

    def packed(table):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        return out.getvalue().to_pybytes()

    (uses, cuts), (holders, other_cuts) = parts(uses), parts(holders)
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield pa.RecordBatch.from_arrays(
            [pa.array([k], pa.int32()), pa.array([packed(uses.slice(cuts[k], cuts[k + 1] - cuts[k]))], pa.binary()),
             pa.array([packed(holders.slice(other_cuts[k], other_cuts[k + 1] - other_cuts[k]))], pa.binary())],
            ["bucket", "uses", "holders"])
    # A worker lives on with the next task beside it, so it gives back what this block took.
    del uses, holders
    pa.default_memory_pool().release_unused()


def _received(batches, most: int) -> Tally | None:
    tally = Tally(most)
    for batch in batches:
        for uses, holders in zip(batch.column("uses"), batch.column("holders")):
            tally.add(*(pa.ipc.open_stream(x.as_buffer()).read_all() for x in (uses, holders)))
    return tally if tally.uses else None


def _chunk_uses(batch: pa.RecordBatch, first: int, most: int) -> tuple[pa.Table, pa.Table]:
    """Uses and holders of the chunks of some documents, which are numbered from ``first``."""
    data, offsets = next(text_slices(batch.column("text"), 1 << 62))
    chunks, counts = runs(data, word_bytes(data), offsets)
    coded = chunks.dictionary_encode()
    size = max(1, len(coded.dictionary))
    # A document's use of a chunk is one row from here on.
    pair, n = np.unique(np.repeat(np.arange(len(counts)), counts) * size + coded.indices.to_numpy(), return_counts=True)
    document, chunk = np.divmod(pair, size)

    def strings(column, rows, key):
        return batch.column(column).take(pa.array(rows)), coded.dictionary.take(pa.array(key))

    lang, group = (_codes(*(pa.chunked_array([batch.column(c)]) for c in names)) for names in (["lang"], ["lang", "source"]))
    totals = pa.table({"place": group[document] * size + chunk, "row": document, "n": n}).group_by("place", use_threads=False).aggregate(
        [("row", "min"), ("n", "sum")])
    row, key = totals["row_min"].to_numpy(), totals["place"].to_numpy() % size
    langs, keys = strings("lang", row, key)
    uses = pa.table({"lang": langs, "source": batch.column("source").take(pa.array(row)), "key": keys, "n": totals["n_sum"]})
    early = _first(lang[document] * size + chunk, document, most)
    langs, keys = strings("lang", document[early], chunk[early])
    return uses, pa.table({"lang": langs, "key": keys, "document": document[early] + first})


def terms_of(chunks: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The terms of each chunk, with A-Z as a-z, and their number per chunk: runs of letters and of all signs beyond ASCII."""
    _, offsets, data = chunks.buffers()
    offsets = np.frombuffer(offsets, np.int64)[chunks.offset:chunks.offset + len(chunks) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    return runs(lower, (lower >= 128) | ((lower >= 97) & (lower <= 122)), offsets - offsets[0])


def _term_tally(tally: Tally) -> Tally:
    """Split each distinct chunk once and pass its uses and holders on to its terms."""
    uses, holders = tally.merged()
    coded = _whole(uses["key"]).dictionary_encode()
    terms, counts = terms_of(coded.dictionary)
    starts = np.cumsum(counts) - counts

    def passed_on(table, chunk):
        n = counts[chunk]
        row = np.repeat(np.arange(len(chunk)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        return table.take(row).set_column(table.schema.get_field_index("key"), "key", terms.take(pa.array(starts[chunk[row]] + place)))

    out = Tally(tally.most)
    out.add(passed_on(uses, coded.indices.to_numpy()),
            passed_on(holders, pc.index_in(holders["key"], coded.dictionary).to_numpy()))
    return out


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, source, term and n: occurrences of the terms that at least ``least_documents`` of a language's documents hold."""
    buckets = blocks_for(docs, BUCKET_BYTES)

    def count(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 40
        for batch in text_batches(batches, BLOCK_BYTES):
            yield from _sent(*_chunk_uses(batch, number, least_documents), buckets)
            number += batch.num_rows

    def split(batches):
        tally = _received(batches, least_documents)
        if tally:
            yield from _sent(*_term_tally(tally).merged(), buckets)

    def keep(batches):
        tally = _received(batches, least_documents)
        if not tally:
            return
        uses, holders = tally.merged()
        held = holders.group_by(["lang", "key"], use_threads=False).aggregate([("document", "count")])
        held = held.filter(pc.greater_equal(held["document_count"], least_documents))
        kept = uses.join(held, ["lang", "key"], join_type="inner", use_threads=False)
        for batch in kept.to_batches(10_000):
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("source"), batch.column("key").cast(pa.binary()).cast(pa.string()), batch.column("n")],
                ["lang", "source", "term", "n"])

    chunks = docs.select("text", "lang", "source").mapInArrow(count, _MESSAGE).repartitionById(buckets, "bucket")
    terms = chunks.mapInArrow(split, _MESSAGE).repartitionById(buckets, "bucket")
    return terms.mapInArrow(keep, "lang string, source string, term string, n long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term among all, in billionths, at least 1."""
    exact = "decimal(38,0)"
    return (F.call_function("div", (n + 2).cast("decimal(25,0)") * F.lit(10 ** 9).cast("decimal(10,0)"),
                            (total + 2 * terms).cast(exact)) + 1).cast("long")


def _distance(p, q):
    """Squared difference over the sum, in whole numbers."""
    return (p - q) * (p - q) // (p + q)


def _source_pairs(key, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources of a language, summed over some of its terms."""
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    total = np.zeros((len(names), len(names)), np.int64)
    sizes = pc.list_value_length(terms["uses"]).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = _whole(pc.list_flatten(terms["uses"]))
    column = np.array([place[x] for x in flat.field("source").to_pylist()], np.int64)
    share, ends, step = flat.field("share").to_numpy(zero_copy_only=False), np.cumsum(sizes), max(1, TABLE_CELLS // len(names))
    for start in range(0, len(sizes), step):
        size = sizes[start:start + step]
        table = np.repeat(absent[None], len(size), axis=0)
        some = slice(ends[start] - size[0], ends[start + len(size) - 1])
        table[np.repeat(np.arange(len(size)), size), column[some]] = share[some]
        for i in range(len(names)):
            total[i] += _distance(table[:, i:i + 1], table).sum(axis=0)
    own, other = np.divmod(np.flatnonzero(~np.eye(len(names), dtype=bool)), max(1, len(names)))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(own), pa.string()), "source": pa.array([names[i] for i in own], pa.string()),
                     "item": pa.array([names[i] for i in other], pa.string()), "value": total[own, other]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source's words are from others, and which stand out.

    Part ``pair`` has a row for each other source of the language, with the
    distance between both over all its terms. Part ``term`` has the ``top`` terms
    that the source uses more than its language does. A share is
    1 + 10**9 * (n + 2) / (all + 2 * terms) and a distance (p-q)**2 / (p+q), both
    rounded down; distances add up over the terms. Rank 1 is the largest value,
    ties go by item.

    Each row of ``docs`` is a document of its own. A null text, lang or source is
    an empty string. A source without any term is compared all the same. Other
    columns than text, lang and source are ignored, and an empty table gives an
    empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(term_counts(docs, least_documents), "term-counts")
    groups = docs.select("lang", "source").distinct()
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    zero = F.lit(0).cast("long")
    sizes = stored(groups.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("source_total", "lang_total", "terms")]), "source-sizes")

    shares = counts.join(sizes, ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_total", "terms", _share(F.col("n"), F.col("source_total"), F.col("terms")).alias("share"))
    by_term = stored(shares.groupBy("lang", "term").agg(
        _share(F.sum("n"), F.first("lang_total"), F.first("terms")).alias("usual"),
        F.collect_list(F.struct("source", "share")).alias("uses")), "term-shares")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    p, q = F.col("use.share"), F.col("usual")
    standing_out = (by_term.select("lang", F.col("term").alias("item"), "usual", F.explode("uses").alias("use")).where(p > q)
                    .select("lang", F.col("use.source").alias("source"), F.lit("term").alias("part"), "item",
                            F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
                    .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))

    # Each part gives a row for every two sources, so there are no more parts than terms need.
    parts = 1 + (sizes.agg(F.max("terms")).first()[0] or 0) // TASK_TERMS
    dealt = by_term.select("lang", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("deal"), "uses")
    sources = sizes.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("deal"), "source",
        _share(zero, F.col("source_total"), F.col("terms")).alias("absent"))
    schema = "lang string, source string, item string, value long"
    apart = dealt.groupBy("lang", "deal").cogroup(sources.groupBy("lang", "deal")).applyInArrow(_source_pairs, schema)
    wordless = sizes.where("terms = 0")
    apart = apart.unionByName(
        wordless.select("lang", "source").join(wordless.select("lang", F.col("source").alias("item")), "lang")
        .where("source <> item").withColumn("value", zero))
    pairs = (apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))
    return pairs.unionByName(standing_out)
