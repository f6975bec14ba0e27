"""Token sequences written in training order, as files of fixed-size records.

Documents are tokenised, joined end to end and cut into sequences of equal
length. A keyed permutation gives every sequence its slot in the training
order: a Feistel network shuffles the numbers of a slightly larger square, and
a number that falls outside is shuffled again until it is inside. So the order
needs no sort key, no table and no memory, and any slot's sequence can be
computed. Shards hold consecutive slots. A record is the ids, two bytes each,
and a line feed, so slot s begins at byte (s mod shard) * stride of its file,
and a reader resumes anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from crease.llm.storage import new_path, shuffle_partitions, stored
from crease.llm.tokens import END_OF_DOCUMENT, text_batches, tokenizer_path, word_coder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
PADDING = 0
ROUNDS = 4


def sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """part, place, used and tokens: the documents of each input part joined and cut.

    Each document ends with the end mark. Only the last sequence of a part is
    padded; ``used`` counts its real tokens.
    """

    def cut(batches):
        coder, rest, place = word_coder(tokenizer), np.empty(0, np.uint16), 0
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()

        def rows(flat, used):
            nonlocal place
            n = len(flat) // length
            out = pa.RecordBatch.from_pydict({
                "part": np.full(n, part, np.int32), "place": np.arange(place, place + n), "used": np.array(used, np.int32),
                "tokens": pa.array([x.tobytes() for x in flat.reshape(n, length)], pa.binary())})
            place += n
            return out

        for batch in text_batches(batches):
            parts = [rest]
            for text in batch.column("text").to_pylist():
                parts += [coder.encode(text).astype(np.uint16), np.array([END_OF_DOCUMENT], np.uint16)]
            flat = np.concatenate(parts)
            n = len(flat) // length
            rest = flat[n * length:]
            if n:
                yield rows(flat[:n * length], [length] * n)
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), PADDING, np.uint16)), [len(rest)])

    return docs.select("text").mapInArrow(cut, "part int, place long, used int, tokens binary")


def slot(number: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 ... total-1."""
    half = max(1, -(-max(total - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    x = np.array(number, np.uint64)
    outside = np.ones(len(x), bool)
    while outside.any():
        left, right = x[outside] >> np.uint64(half), x[outside] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        x[outside] = left << np.uint64(half) | right
        outside = x >= total
    return x.astype(np.int64)


def _slots(total: int, key: int):
    @F.pandas_udf("long")
    def permuted(number):
        import pandas as pd

        return pd.Series(slot(number.to_numpy(), total, key))

    return permuted


def write_shards(docs: DataFrame, path: str, key: int = 1, tokenizer_folder: str | None = None,
                 length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all sequences under ``path``, a folder ``shard=N`` with one file for each shard, and return
    slot and used of each sequence.

    A null or empty text is the end mark alone. Repeated rows are written each.
    An empty table writes no shard. Tokens must fit in two bytes.
    """
    rows = stored(sequences(docs, tokenizer_path(tokenizer_folder, "word_bpe_49k.json"), length), "sequences")
    counts = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.count("*").alias("n")).collect()}
    firsts, total = {}, 0
    for part in sorted(counts):  # one number for each input part
        firsts[part], total = total, total + counts[part]
    spark = docs.sparkSession
    starts = spark.createDataFrame(list(firsts.items()), "part int, first long")
    numbered = rows.join(F.broadcast(starts), "part").withColumn("slot", _slots(total, key)(F.col("first") + F.col("place")))
    shards = -(-total // shard_sequences)
    (numbered.select((F.col("slot") / shard_sequences).cast("int").alias("shard"), "slot", F.col("tokens").cast("string").alias("value"))
     .repartitionById(max(1, min(shards, 4 * shuffle_partitions(spark))), "shard").sortWithinPartitions("shard", "slot")
     .select("shard", "value").write.partitionBy("shard").option("lineSep", "\n").text(path))
    return numbered.select("slot", "used")


def read_record(data: bytes, place: int, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequence at a place in a shard's bytes."""
    return np.frombuffer(data, "<u2", length, place * (2 * length + 1))


def read_shards(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS,
                shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """slot, shard, byte_offset and tokens_crc32 of every record in the written files."""
    stride = 2 * length + 1
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    places = F.sequence(F.lit(0), (F.length("content") / stride).cast("int") - 1)
    # As an array's element the file's bytes are handed on; as a column they would be copied for every record.
    sums = F.flatten(F.transform(F.array("content"), lambda data: F.transform(
        places, lambda i: F.crc32(F.substring(data, i * stride + 1, F.lit(2 * length))))))
    return (files.where(F.length("content") >= stride)
            .select(F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"), F.posexplode(sums).alias("place", "tokens_crc32"))
            .select((F.col("shard").cast("long") * shard_sequences + F.col("place")).alias("slot"), "shard",
                    (F.col("place").cast("long") * stride).alias("byte_offset"), "tokens_crc32"))


def materialise(docs: DataFrame, key: int = 1, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the training order to a new folder in the shared one, and list its records as read back."""
    path = new_path(docs.sparkSession, "training-order")
    used = write_shards(docs, path, key, tokenizer_folder)
    if not used.head(1):
        return used.selectExpr("slot", "0 as shard", "0L as byte_offset", "0L as tokens_crc32", "used")
    return read_shards(docs.sparkSession, path).join(used, "slot")
