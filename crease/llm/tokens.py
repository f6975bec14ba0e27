"""Token ids of whole texts by a public word-level BPE tokenizer file.

The tokenizer works on each word by itself, so a task encodes every distinct
word once and joins the ids of a text from that.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow.compute as pc

# Distinct words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 800_000

END_OF_DOCUMENT = 1

# The signs by which byte-level tokenizers write the bytes that are not printable in Latin-1.
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

_coders: dict[str, "WordCoder"] = {}


def tokenizer_path(folder: str | None, name: str) -> str:
    """Path of a tokenizer file in ``folder``, or in TOKENIZER_DIR if none is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCoder(dict):
    """Encodes texts with a tokenizer whose pieces never cross white space.

    Maps each word met so far to its ids as 32-bit integers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text in a document.
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.stops = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        """Ids of a new word.

        A word of Western letters with stops after it, by far the most common
        kind, is one piece and its stops another, so the merges can be asked
        for directly. All other words take the tokenizer's full way.
        """
        text = word.decode()
        core = text.rstrip(".,;:!?")
        if core.isalpha() and max(core) < "\u0100":
            stops = text[len(core):]
            if stops not in self.stops:
                self.stops[stops] = self._whole(stops)
            letters = core.lower() if core.isascii() else core.lower().encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = array("I", [x.id for x in self.merge(letters)]).tobytes() + self.stops[stops]
        else:
            ids = self._whole(text)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """32-bit ids of a whole text; none for a null or blank one."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.encode().split())) if text else b"", np.uint32)


def word_coder(path: str) -> WordCoder:
    """The coder of this Python worker for the file at ``path``."""
    if path not in _coders:
        _coders[path] = WordCoder(path)
    return _coders[path]


def text_batches(batches, most_bytes: int = 4 << 20):
    """Slices of the record batches with a bounded number of text bytes; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        totals, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = totals[start] - sizes[start]
            end = max(start + 1, int(np.searchsorted(totals, before + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
