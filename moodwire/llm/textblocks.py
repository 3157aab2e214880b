"""Vectorized NumPy helpers that split text batches into words and lines and hash them. Runs inside Spark tasks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
_NON_NEWLINE = build_byte_class_table(rb"[^\n]")
_FIRST_OF_CHARACTER = build_byte_class_table(rb"[^\x80-\xBF]")


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix(first * _ODD + second)


def lengths_to_offsets(counts) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(counts)[run_idx]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive bounds. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for `keys`, returning a mask of those found and their indices in `sorted_values`."""
    indices = np.searchsorted(sorted_values, keys)
    found = (
        sorted_values.take(indices, mode="clip") == keys
        if len(sorted_values)
        else np.zeros(len(keys), bool)
    )
    return found, indices[found]


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in a block, such as its words. Text `i` has the spans in the slice `bounds[i] : bounds[i + 1]`."""

    block: "TextBlock"
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.block.data) + 1, "<u8", self.block.data + bytes(8), strides=1
        )
        sizes = self.ends - self.starts

        def hash_chunks(starts, remaining):
            chunks = uint64_view[starts] & _LOW_BYTES[np.minimum(remaining, 8)]
            return combine(remaining.astype(np.uint64), chunks)

        hashes = hash_chunks(self.starts, sizes)
        long_spans = np.flatnonzero(sizes > 8)
        run_idx, chunk_idx = expand_runs((sizes[long_spans] - 1) // 8)
        span_idx = long_spans[run_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            span_idx,
            hash_chunks(
                self.starts[span_idx] + byte_offsets, sizes[span_idx] - byte_offsets
            ),
        )
        return hashes

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every sliding window of `length` spans within a single text."""
        num_windows = max(0, len(hashes) - length + 1)
        rolling_hashes = hashes[:num_windows]
        for offset in range(1, length):
            rolling_hashes = (
                rolling_hashes * _ODD + hashes[offset : offset + num_windows]
            )
        text_ends = np.repeat(self.bounds[1:], self.counts())[:num_windows]
        window_starts = np.flatnonzero(
            np.arange(length, num_windows + length) <= text_ends
        )
        return window_starts, mix(rolling_hashes[window_starts])

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the spans at `indices`, or of all spans by default."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.block.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.block.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )


@dataclass(frozen=True)
class TextBlock:
    """Complete UTF-8 texts concatenated into one buffer. Text `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Build a single block from `texts`, treating nulls as empty strings."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"".join(encoded), lengths_to_offsets([len(text) for text in encoded])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBlock(self.data.lower(), self.offsets)

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the bytes in a character class, given its table from `build_byte_class_table`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def words(self, class_table: bytes) -> ByteSpans:
        """Tokenize each text into maximal runs of bytes matching a table from `build_byte_class_table`."""
        in_word = self.marks(class_table)
        continued = np.zeros(len(in_word) + 1, bool)
        continued[1:-1] = in_word[1:] & in_word[:-1]
        continued[self.offsets] = False
        return self._pieces(
            np.flatnonzero(in_word & ~continued[:-1]),
            np.flatnonzero(in_word & ~continued[1:]) + 1,
        )

    def lines(self) -> ByteSpans:
        """Return the spans of non-empty lines, excluding line feeds."""
        return self.words(_NON_NEWLINE)

    def characters(self) -> ByteSpans:
        """Return one span per Unicode code point."""
        starts = np.flatnonzero(self.marks(_FIRST_OF_CHARACTER))
        return self._pieces(starts, np.append(starts, len(self.data))[1:])

    def _pieces(self, starts: np.ndarray, ends: np.ndarray) -> ByteSpans:
        return ByteSpans(self, starts, ends, np.searchsorted(starts, self.offsets))


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[slice, TextBlock]]:
    """Split a batch at text boundaries into blocks of about `BLOCK_BYTES`, yielding each row slice and block."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    start_rows = np.unique(offsets // BLOCK_BYTES, return_index=True)[1].tolist()
    for start, end in zip(start_rows, [*start_rows[1:], len(texts)]):
        yield slice(start, end), TextBlock.of(texts[start:end])
