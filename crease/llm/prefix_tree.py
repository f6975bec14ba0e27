"""The tree of all beginnings that conversations share, without writing any conversation out.

A conversation may take its first turns from another one, its base. Such a rebuilt
conversation exists only as an expression: a prefix of the base followed by a
piece of its own. The fingerprint of a sequence of turns is a pair (length, sum)
with the product

    (n, x) * (m, y) = (n + m, x + B**n * y)

which is associative and has inverses, so the fingerprint of every prefix of the
rebuilt conversation follows from those of the two original ones. Texts are read
once, to fingerprint the turns.

Prefixes with one fingerprint form a node. A node keeps a reference to its last
turn by content, and all its members must agree in it: that proves them equal,
since equal fingerprints and equal last turns leave equal fingerprints one turn
before, down to the root. No two different turns may have one reference, which is
checked over the stored turns themselves.

Sums over subtrees need no walk through the tree. A node belongs to its smallest
member, and what a conversation owns is always the end of its path. So a subtree
holds, of each of its members, all that this one owns, except that its own owner
counts only from the node's depth on.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from crease.llm.hashing import spans, text_slices, word_bytes
from crease.llm.storage import stored

# Every so many conversations in a row share a base, the first of them.
FAMILY = 20
# A conversation takes fewer turns than this from its base.
HEAD_TURNS = 4

# Fingerprints are sums modulo a prime.
PRIME = 2 ** 127 - 1
BASE = int.from_bytes(hashlib.sha256(b"turn").digest()[:15], "big")
_SHIFTS = {n: pow(BASE, n, PRIME) for n in range(-HEAD_TURNS, HEAD_TURNS + 1)}

# Ids in one piece of the list of conversations that end at a node.
ID_RANGE = 1 << 16


def _number(data: bytes) -> int:
    return int.from_bytes(data, "big")


def _bytes(number: int) -> bytes:
    return number.to_bytes(16, "big")


def fingerprinted_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place from 1, turn_ref, words and print, the fingerprint of the conversation up to that turn.

    One task reads the turns of a conversation in order and holds no more than a batch of them.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def scan(batches):
        conv, place, total, power = None, 0, 0, 1
        for batch in batches:
            places, prints, words = [], [], []
            for data, offsets in text_slices(batch.column("text")):
                words += spans(word_bytes(data), offsets)[2].tolist()
            for conv_id, ref in zip(batch.column("conv_id").to_pylist(), batch.column("turn_ref").to_pylist()):
                if conv_id != conv:
                    conv, place, total, power = conv_id, 0, 0, 1
                total = (total + power * _number(ref)) % PRIME
                power, place = power * BASE % PRIME, place + 1
                places.append(place)
                prints.append(_bytes(total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(places, pa.int64()), batch.column("turn_ref"), pa.array(words, pa.int64()),
                 pa.array(prints, pa.binary())], ["conv_id", "place", "turn_ref", "words", "print"])

    return (conversations.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "text", "turn_ref")
            .mapInArrow(scan, f"conv_id {kind}, place long, turn_ref binary, words long, print binary"))


def _referenced(conversations: DataFrame) -> DataFrame:
    """The turns with empty strings for nulls and a reference made from role and text; a shared reference is an error."""
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    rows = rows.withColumn("turn_ref", F.substring(F.unhex(F.sha2(content, 256)), 1, 15))
    shared = rows.select("turn_ref", "role", "text").distinct().groupBy("turn_ref").count().where("count > 1")
    if shared.head(1):
        raise RuntimeError("two different turns have one reference")
    return rows


def _rebuilt(turns: DataFrame) -> DataFrame:
    """conv_id, length, depth, turn_ref, words, print and before for each prefix of each rebuilt conversation.

    ``before`` is the fingerprint one turn earlier. The empty prefix has depth 0 and no turn.
    """
    early = F.when(F.col("place") < HEAD_TURNS, F.struct("place", "turn_ref", "words", "print"))
    whole = turns.groupBy("conv_id").agg(F.max("place").alias("turns"), F.sort_array(F.collect_list(early)).alias("head"))
    base = whole.select(F.col("conv_id").alias("base_id"), F.col("head").alias("base_head"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % HEAD_TURNS).cast("int")
    plans = whole.join(base, F.col("base_id") == F.col("conv_id") - F.pmod(F.col("conv_id"), F.lit(FAMILY)), "left").withColumn("taken", taken)
    nothing, zero = F.array().cast("array<struct<place:bigint,turn_ref:binary,words:bigint,print:binary>>"), F.lit(_bytes(0))
    plans = stored(plans.select(
        "conv_id", "taken", F.slice(F.coalesce("base_head", nothing), 1, F.col("taken")).alias("first"),
        F.when(F.col("taken") > 0, F.try_element_at("head", F.col("taken"))["print"]).otherwise(zero).alias("skipped"),
        F.greatest(F.col("turns") - F.col("taken"), F.lit(0)).alias("own")), "rebuilding")
    kept = F.size("first")
    length = (kept + F.col("own")).cast("long").alias("length")
    head_print = F.when(kept > 0, F.try_element_at("first", kept)["print"]).otherwise(zero)

    root = plans.select("conv_id", length, F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("turn_ref"),
                        F.lit(0).cast("long").alias("words"), zero.alias("print"), F.lit(None).cast("binary").alias("before"))
    heads = plans.select("conv_id", length, F.posexplode("first").alias("at", "turn"), "first").select(
        "conv_id", "length", (F.col("at") + 1).cast("long").alias("depth"), "turn.turn_ref", "turn.words", "turn.print",
        F.when(F.col("at") > 0, F.get("first", F.col("at") - 1)["print"]).otherwise(zero).alias("before"))
    own = turns.join(plans, "conv_id").where(F.col("place") > F.col("taken")).select(
        "conv_id", length, (F.col("place") - F.col("taken") + kept).alias("depth"), "turn_ref", "words", "print",
        "skipped", head_print.alias("head_print"), (kept - F.col("taken")).cast("int").alias("shift"))

    def compose(batches):
        for batch in batches:
            prints, before = [], []
            columns = ("depth", "turn_ref", "print", "skipped", "head_print", "shift")
            for depth, ref, mark, skipped, head, shift in zip(*(batch.column(c).to_pylist() for c in columns)):
                # The head, then what the own prefix adds to the part left out, moved to its new place.
                whole = (_number(head) + _SHIFTS[shift] * (_number(mark) - _number(skipped))) % PRIME
                prints.append(_bytes(whole))
                before.append(_bytes((whole - pow(BASE, depth - 1, PRIME) * _number(ref)) % PRIME))
            names = ["conv_id", "length", "depth", "turn_ref", "words"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(prints, pa.binary()), pa.array(before, pa.binary())],
                                             [*names, "print", "before"])

    return root.unionByName(heads).unionByName(own.mapInArrow(compose, root.schema))


def _ends(paths: DataFrame) -> DataFrame:
    """depth, print and SHA-256 of the ids that end there, in order and joined by commas.

    Each range of ids is joined by itself, so the one hash that must run in order reads long pieces.
    """
    pieces = (paths.where("depth = length").withColumn("piece", F.floor(F.col("conv_id") / ID_RANGE))
              .groupBy("depth", "print", "piece").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select("depth", "print", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            out = []
            for depth, mark, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "print", "ids"))):
                if node != (depth, mark):
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (depth, mark), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if out:
                yield _rows(out)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(out):
        depth, mark, ends = zip(*out)
        return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(mark, pa.binary()), pa.array(ends)], ["depth", "print", "ends_sha256"])

    return (pieces.repartition("depth", "print").sortWithinPartitions("depth", "print", "piece")
            .mapInArrow(digest, "depth long, print binary, ends_sha256 string"))


def rebuilt_prefixes(conversations: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the rebuilt conversations.

    A conversation c takes its first crc32(c) % 4 turns from the conversation
    c - c % 20, and continues with its own turns after so many. Turns are ordered
    by turn, nulls first, ties by role and text; a null role or text is an empty
    string; repeated turns count each. Rows without a conv_id are passed over,
    other columns ignored. An empty table gives an empty result.

    conv_id is the smallest conversation that begins so, depth the number of
    turns, parent_conv_id the conv_id of the beginning one turn shorter. n_convs
    conversations begin so, in n_children different ways of going on and n_leaves
    different ends. saved_tokens counts the words of turns that would be stored
    again without sharing, here and below. ends_sha256 is the hash of the ids of
    the conversations that end here.
    """
    turns = stored(fingerprinted_turns(_referenced(conversations)), "turns")
    paths = stored(_rebuilt(turns), "prefixes")
    node = ["depth", "print"]
    found = paths.groupBy(*node).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("length").alias("longest"), F.max("words").alias("words"),
        F.min("before").alias("before"), F.min("turn_ref").alias("least_ref"), F.max("turn_ref").alias("greatest_ref"))
    found = stored(found, "nodes")
    if found.where("least_ref <> greatest_ref").head(1):
        raise RuntimeError("two different beginnings have one fingerprint")

    # What each node adds, summed from its depth on over the nodes of the same owner.
    below = Window.partitionBy("owner").orderBy(F.col("depth").desc())
    leaf, saved = (F.col("longest") == F.col("depth")).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    nodes = stored(found.select(*node, "owner", "n_convs", "before", F.sum(leaf).over(below).alias("leaves_below"),
                                F.sum(saved).over(below).alias("saved_below")), "owned")
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.max("leaves_below").alias("leaves"), F.max("saved_below").alias("saved"))
    members = paths.select("conv_id", *node).join(owned, "conv_id").groupBy(*node).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("print")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("before"), F.col("owner").alias("parent_conv_id"))
    owner = owned.select(F.col("conv_id").alias("owner"), F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved"))
    return (nodes.join(members, node).join(owner, "owner").join(children, node, "left").join(_ends(paths), node, "left")
            .join(parents, ["depth", "before"], "left").select(
                F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                (F.col("leaves") - F.col("all_leaves") + F.col("leaves_below")).alias("n_leaves"),
                (F.col("saved") - F.col("all_saved") + F.col("saved_below")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
