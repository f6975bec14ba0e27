"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a byte string is the only token sequence in which every two
neighbours stay apart, that is, in which no merge across their border comes
before those inside them. So each prefix has one valid last token: the one that
stays apart from the last token of the prefix before it. A table of these last
tokens gives the encoding from the back. Appended bytes extend the table and
leave the rest as it is; an edit computes it anew from there only until it
agrees with the old one again.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crease.llm.tokens import text_batches, tokenizer_path

# Where the vocabulary's own encoder splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 600_000
_NEVER = 1 << 60


class Vocabulary:
    """Tokens by bytes and by rank, and which of them can be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._spines: dict[tuple[int, int], list] = {}
        self.neighbours: dict[int, bool] = {}
        # Tokens that merges never lead to cannot end a prefix.
        self.made = {token: rank for token, rank in ranks.items() if len(token) == 1 or self.halves(token)}
        self.longest = max(map(len, self.made))

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; none if merges never lead to it."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def _spine(self, rank: int, side: int) -> list[tuple[bytes, int, int]]:
        """Parts at one end of the token: bytes, when each comes to be and when it is merged away."""
        if (rank, side) not in self._spines:
            part, gone, out = self.tokens[rank], _NEVER, []
            while True:
                made = self.ranks[part] if len(part) > 1 else -1
                out.append((part, made, gone))
                halves = self.halves(part) if len(part) > 1 else None
                if halves is None:
                    break
                part, gone = halves[side], made
            self._spines[rank, side] = out
        return self._spines[rank, side]

    def apart(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are next to each other."""
        pair = left << 32 | right
        if pair not in self.neighbours:
            get = self.ranks.get
            # Of equal merges the left one comes first: one inside the left token wins, one inside the right loses.
            self.neighbours[pair] = not any(
                (merge := get(a + b)) is not None and (time := max(merge, a_made, b_made)) < a_gone and time <= b_gone
                for a, a_made, a_gone in self._spine(left, 1) for b, b_made, b_gone in self._spine(right, 0))
        return self.neighbours[pair]


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, end: int) -> None:
        """Add the last token of the prefix of length ``end``: the longest that fits is the only one."""
        data, last, vocabulary = self.data, self.last, self.vocabulary
        made, neighbours = vocabulary.made.get, vocabulary.neighbours.get
        for start in range(max(0, end - vocabulary.longest), end):
            token = made(data[start:end])
            if token is not None:
                apart = not start or neighbours(last[start] << 32 | token)
                if apart or (apart is None and vocabulary.apart(last[start], token)):
                    last.append(token)
                    return
        raise ValueError("the vocabulary lacks single bytes")

    def append(self, data: bytes) -> None:
        self.data += data
        for end in range(len(self.last), len(self.data) + 1):
            self._extend(end)

    def become(self, data: bytes) -> None:
        """Change to another string, keeping the table of the common prefix."""
        common = len(commonprefix((self.data, data)))
        self.data = data[:common]
        del self.last[common + 1:]
        self.append(data[common:])

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of data[start:end]; the number of prefixes computed anew."""
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start + 1]
        same = 0
        for at in range(start + 1, len(self.data) + 1):
            self._extend(at)
            same = same + 1 if at > start + len(new) and self.last[at] == old[at - shift] else 0
            if same >= self.vocabulary.longest:  # later prefixes look back no further
                self.last += old[at - shift + 1:]
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The tokens of the whole string."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class ByteCoder:
    """Encodes and decodes texts, each match of the split pattern by itself."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in order, so that each goes on from the prefix it shares with the last."""
        table = Prefixes(self.vocabulary)
        for data, piece in sorted((piece.encode(), piece) for piece in pieces):
            whole = self.vocabulary.ranks.get(data)
            if whole is None:
                table.become(data)
            self.known[piece] = array("I", [whole] if whole is not None else table.ids()).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """32-bit ids of each text; none for a null or empty one."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        split = [self.split(text) if text else [] for text in texts]
        self._learn(list(set().union(*split).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32) for pieces in split]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_coder(path: str) -> ByteCoder:
    """The coder of this Python worker for the rank file at ``path``."""
    return ByteCoder(Vocabulary.from_file(path))


def encode_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """doc_id, ids and the decoded text of each row of ``docs``.

    ``docs`` needs doc_id and text; other columns are ignored. A null text has
    no ids and decodes to an empty string. Repeated rows are encoded each.
    """
    path = tokenizer_path(tokenizer_folder, "byte_bpe_50k.tiktoken")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        coder = byte_coder(path)
        for batch in text_batches(batches):
            ids = coder.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))),
                "decoded": pa.array([coder.decode(x.tolist()) for x in ids], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded binary")


def encoding_digest(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the decimal ids and of the decoded bytes."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [str(i) for i in range(1 << 16)]

    def digest(batches):
        for batch in batches:
            ids, decoded = batch.column("ids"), batch.column("decoded")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(x.values) for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(" ".join([names[i] for i in x.values.to_numpy()]).encode()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded]})

    return encode_documents(docs, tokenizer_folder).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
