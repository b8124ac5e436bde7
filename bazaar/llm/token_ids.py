"""Token ids of many texts from a public byte-level BPE vocabulary.

The vocabulary's split pattern never joins a word with what stands before the white space in
front of it, so a text may be cut before each run of white space. Equal pieces then have
equal ids, and each distinct piece is encoded once per task.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

from bazaar.llm.words import SPACES, SlotIndex, hash_ranges

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
"""White space outside ASCII; texts with it are encoded whole."""

CACHED_PIECES = 1 << 20


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR.

    It has under 1 MB, so tasks get its content and need no local copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=pieces, special_tokens={END_OF_TEXT: len(pieces)})


class TextEncoder:
    """Encodes slices of texts, remembering the ids of pieces it has seen."""

    def __init__(self, ranks: bytes):
        self.encoding = _encoding(ranks)
        self._forget()

    def _forget(self) -> None:
        self.index, self.pool = SlotIndex(), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        if END_OF_TEXT in text:
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of every text of a slice, as unsigned 32-bit arrays."""
        raw = data.tobytes()
        if any(space in raw for space in WIDE_SPACES):
            ends = offsets.tolist()
            return [np.array(self._ids(raw[a:b].decode()), np.uint32) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        if len(self.index) > CACHED_PIECES:
            self._forget()
        space = SPACES[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[offsets[:-1][offsets[:-1] < data.size]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], data.size)[: starts.size]
        slots, new = self.index.place(hash_ranges(data, starts, ends))
        found = [self._ids(raw[a:b].decode()) for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, self.pool.size + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))])
        sizes = self.lengths[slots]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(self.starts[slots] - total[:-1], sizes) + np.arange(total[-1])]
        return np.split(ids, total[np.searchsorted(starts, offsets[1:-1])])
