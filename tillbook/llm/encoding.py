"""Fast encoding of whole texts with a byte-level tokenizer file.

Byte-level tokenizers never merge a character with white space after it, nor a letter with a
punctuation mark or digit after it.  So a text's ids are the ids of its chunks in a row, cut at
these places.  Arrow reduces the chunks of a block of texts to distinct ones, and each worker
encodes a chunk once while it stays in the chunk table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.words import kept_by_worker

# The chunk table starts afresh beyond this many entries, which bounds a worker's memory.
MAX_CHUNKS = 500_000

# White space beyond ASCII, as UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _white_space(data: np.ndarray) -> np.ndarray:
    """Bytes that belong to a white-space character."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if len(lead):
        after = np.append(data, np.zeros(2, np.uint8))
        for wide in _WIDE_SPACES:
            at = lead
            for i, byte in enumerate(wide):
                at = at[after[at + i] == byte]
            for i in range(len(wide)):
                space[at + i] = True
    return space


def chunks_of(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The chunks of all texts in a row, and the number of chunks before each text, with the total."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    begin, end = int(offsets[0]), int(offsets[-1])
    if begin == end:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    content = texts.buffers()[2].slice(begin, end - begin)
    data, bounds = np.frombuffer(content, np.uint8), offsets - begin
    space = _white_space(data)
    first = space.copy()
    first[1:] &= ~space[:-1]
    letter = ((data | 32) - np.uint8(97)) < 26
    first[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    places = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(starts), places, content), np.searchsorted(starts, bounds)


class ChunkEncoder:
    """Encodes texts to id arrays; equal to encoding each whole text at once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self._clear()

    def _clear(self) -> None:
        self.table: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.known = 0

    def _learn(self, chunks: list[str]) -> None:
        for i in range(0, len(chunks), 20_000):
            part = chunks[i : i + 20_000]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part))
            used = int(self.ends[self.known])
            while len(self.ids) < used + len(encoded.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            while len(self.ends) < self.known + len(part) + 1:
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.ids[used : used + len(encoded.ids)] = encoded.ids
            self.ends[self.known + 1 : self.known + len(part) + 1] = used + np.cumsum(counts)
            self.known += len(part)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; NULL texts have none."""
        if self.known > MAX_CHUNKS:
            self._clear()
        chunks, bounds = chunks_of(texts)
        distinct = chunks.dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.array([self.table.get(name, -1) for name in names], np.int64)
        new = np.flatnonzero(places < 0)
        places[new] = self.known + np.arange(len(new))
        fresh = [names[i] for i in new]
        self.table.update(zip(fresh, places[new].tolist()))
        self._learn(fresh)
        at = places[distinct.indices.to_numpy()]
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.zeros(len(at) + 1, np.int64)
        np.cumsum(lengths, out=ends[1:])
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return [ids[ends[a] : ends[b]] for a, b in zip(bounds, bounds[1:])]


def encoder(tokenizer_file: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file; it serves all its tasks."""
    return kept_by_worker(("encoder", tokenizer_file), lambda: ChunkEncoder(tokenizer_file))
