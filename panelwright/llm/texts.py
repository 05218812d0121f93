"""Vectorised tokenization and word hashing with NumPy. Texts are UTF-8 bytes; null text is treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 12

SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - offsets(counts)[run_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicated values, including their first occurrences."""
    order = np.argsort(values)
    repeat_idx = np.flatnonzero(~run_start_mask(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[repeat_idx]] = mask[order[repeat_idx - 1]] = True
    return mask


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of bounded size. A text over ``max_bytes`` is yielded whole in its own chunk."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop), texts[start:stop].to_pylist()
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
    return sliding_reduce(
        word_hashes,
        width,
        lambda left, right: mix64(left * np.uint64(0x9E3779B97F4A7C15) + right),
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and stored in one buffer, with a single space after each word.

    Word ``i`` begins at byte ``starts[i]``, and text ``t`` spans the words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        raw = np.frombuffer(
            b" ".join([*texts, b""]).translate(_WHITESPACE_TO_SPACE), np.uint8
        )
        is_word_byte = raw != SPACE
        is_terminator = np.zeros_like(is_word_byte)
        is_terminator[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
        data = raw[is_word_byte | is_terminator]
        starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        bounds = np.searchsorted(
            np.flatnonzero(is_terminator), offsets([len(text) + 1 for text in texts])
        )
        return cls(data.tobytes(), starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx, block_idx = expand_run_lengths(extra_block_counts)
        word_idx = long_word_idx[word_idx]
        byte_offset = 8 * (block_idx + 1)
        blocks = (
            uint64_view[starts[word_idx] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(mix64(blocks) + byte_offset.view(np.uint64)),
            offsets(extra_block_counts)[:-1],
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window of ``width`` words within a single text."""
        text_idx, window_offset = expand_run_lengths(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_idx, self.bounds[text_idx] + window_offset

    def runs(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range ``[start, stop)``, including the space after each word."""
        data = self.data
        return [
            data[begin:end]
            for begin, end in zip(
                self.starts[start].tolist(), self.starts[stop].tolist()
            )
        ]
