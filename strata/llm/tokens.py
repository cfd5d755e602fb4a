"""Byte-level BPE encoding of whole texts, fast on words seen before.

A byte-level vocabulary encodes words independently of each other, so a batch of texts is cut at white space,
each distinct word is encoded once, and the ids are put together with numpy.  Workers remember the words they
have met.  Ids equal those of the ``tokenizers`` library; texts for which cutting at ASCII white space would
not be safe are encoded as a whole.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from strata.llm import text_scan

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000  # words a worker keeps, some 60 MB
# UTF-8 forms of white space outside ASCII, as 24-bit numbers (two-byte forms end in 00).
_WIDE_SPACES = [int.from_bytes(chr(c).encode().ljust(3, b"\0"), "big")
                for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes columns of texts with one vocabulary file."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            stated = json.load(file)
        self.special = [token["content"] for token in stated["added_tokens"]]
        self.whole = Tokenizer.from_file(vocabulary)
        code = _byte_characters()
        tokens = {bytes(code[c] for c in token): i for token, i in stated["model"]["vocab"].items() if token not in self.special}
        self.byte_lengths = np.zeros(self.whole.get_vocab_size(), np.int64)
        self.byte_lengths[list(tokens.values())] = [len(t) for t in tokens]
        for token in stated["added_tokens"]:
            self.byte_lengths[token["id"]] = len(token["content"].encode())
        self.pieces = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=tokens, special_tokens={})
        self.known: dict[int, bytes] = {}  # ids by the hash of a word

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, without shortcuts."""
        if any(token in text for token in self.special):
            return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.asarray(self.pieces.encode_ordinary(text), "<u4")

    def encode_column(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of every text; null is empty."""
        return [ids for part in text_scan.slices(column) for ids in self._encode_slice(part)]

    def _encode_slice(self, part: text_scan.Slice) -> list[np.ndarray]:
        starts, ends = self._words(part)
        hashes, first, which = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        ids = [self.known.get(h) for h in hashes.tolist()]
        raw = part.data.tobytes()
        missing = [i for i, found in enumerate(ids) if found is None]
        words = [raw[starts[first[i]]:ends[first[i]]] for i in missing]
        for i, found in zip(missing, self._encode_words(words), strict=True):
            ids[i] = self.known[int(hashes[i])] = found
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, begin = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(lengths) - lengths
        each = lengths[which]
        placed = np.cumsum(each)
        tokens = pool[np.repeat(begin[which] - (placed - each), each) + np.arange(each.sum())]
        counts = np.bincount(part.owner(starts), each, len(part)).astype(np.int64)
        texts = np.split(tokens, np.cumsum(counts)[:-1])
        for i in self._unsafe(part, raw):
            texts[i] = self.encode(raw[part.starts[i]:part.ends[i]].decode())
        return texts

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word.  Words led by a space never merge with what is before them, so they go in one call."""
        spaced = [w for w in words if w[0] == 0x20 and len(w) > 1]
        tokens = np.asarray(self.pieces.encode_ordinary(b"".join(spaced).decode()), "<u4")
        ends = 4 * (np.searchsorted(np.cumsum(self.byte_lengths[tokens]), np.cumsum([len(w) for w in spaced])) + 1)
        packed, ends = tokens.tobytes(), ends.astype(np.int64).tolist()
        together = (packed[a:b] for a, b in zip([0, *ends], ends, strict=False))
        return [next(together) if w[0] == 0x20 and len(w) > 1 else np.asarray(self.pieces.encode_ordinary(w.decode()), "<u4").tobytes()
                for w in words]

    @staticmethod
    def _words(part: text_scan.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Cut texts into words with at most one space before them, and the white space that is left.

        The last white-space character before a word is a piece of its own unless it is a space, which
        belongs to the word.
        """
        data = part.data
        starts, ends = part.runs(~text_scan.SPACE[data])
        cut = np.zeros(len(data) + 1, bool)
        cut[part.starts] = cut[ends] = True
        inner = starts[~np.isin(starts, part.starts)]
        cut[inner - 1] = True
        cut[inner[data[inner - 1] != 0x20]] = True
        at = np.flatnonzero(cut[:len(data)])
        return at, np.append(at[1:], len(data)) if len(at) else at

    def _unsafe(self, part: text_scan.Slice, raw: bytes) -> set[int]:
        """Texts with special tokens or white space outside ASCII."""
        data = np.append(part.data, np.zeros(2, np.uint8)).astype(np.int64)
        lead = np.flatnonzero(np.isin(part.data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)))
        code = (data[lead] << 16) | (data[lead + 1] << 8) | np.where(data[lead] == 0xC2, 0, data[lead + 2])
        found = lead[np.isin(code, _WIDE_SPACES)].tolist()
        for token in self.special:
            at = raw.find(token.encode())
            while at >= 0:
                found.append(at)
                at = raw.find(token.encode(), at + 1)
        return set(part.owner(np.asarray(found, np.int64)).tolist())


@functools.cache
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary file, once per worker process."""
    return Encoder(vocabulary)
