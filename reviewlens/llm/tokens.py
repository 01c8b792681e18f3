"""Vectorized tokenization into words, shingles and byte n-grams, stored as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# This byte never occurs in UTF-8, so it is safe as a start-of-text and end-of-text sentinel.
BOUNDARY_BYTE = 0xFF
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class Ragged(NamedTuple):
    """A ragged array with one list per text; list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column that contains no nulls."""
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def remaining(self) -> np.ndarray:
        """Return the number of elements from each value to the end of its list, inclusive."""
        return np.repeat(self.bounds[1:], self.lengths()) - np.arange(len(self.values))

    def at(self, i: int) -> np.ndarray:
        """Return the list at index ``i``."""
        return self.values[self.bounds[i] : self.bounds[i + 1]]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each list."""
        sums = np.zeros(len(self.bounds) - 1, np.result_type(weights, np.int64))
        non_empty = self.lengths() > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values in each list with a boolean mask."""
        return Ragged(self.values[mask], lengths_to_offsets(self.totals(mask)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes each bit of an unsigned value into all 64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.StringArray]:
    """Yield whole texts in batches of about ``SLICE_BYTES``, replacing nulls with empty strings."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        cumulative_bytes = np.cumsum(
            pc.binary_length(chunk).fill_null(0).to_numpy() + 8
        )
        slice_starts = np.flatnonzero(run_starts(cumulative_bytes // SLICE_BYTES))
        for start, end in pairwise([*slice_starts, len(chunk)]):
            yield chunk[start:end].cast(pa.string()).fill_null("")


def utf8_bytes(texts: pa.StringArray) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_ascii(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces."""
    data, offsets = utf8_bytes(texts)
    translated = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(texts), offset_buffer, translated)


def dictionary_encode_words(texts: pa.StringArray) -> tuple[Ragged, np.ndarray]:
    """Split on ASCII whitespace and return the word indices and their ``bytes`` vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.cast(pa.binary()).dictionary_encode()
    token_ids = Ragged(encoded.indices.to_numpy(), token_lists.offsets.to_numpy())
    words = token_ids.where(pc.binary_length(tokens).to_numpy() > 0)
    return words, encoded.dictionary.to_numpy(zero_copy_only=False)


def hashed_words(texts: pa.StringArray) -> Ragged:
    """Split on ASCII whitespace and hash each word to a non-negative 63-bit integer."""
    words, vocabulary = dictionary_encode_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return Ragged((hashes >> 1).view(np.int64)[words.values], words.bounds)


def window_hashes(words: Ragged, width: int) -> np.ndarray:
    """Return a 63-bit hash of the ``width``-word shingle at each word, truncated at end of text."""
    values = words.values.view(np.uint64)
    remaining = words.remaining()
    hashes = values.copy()
    for step in range(1, min(width, len(values))):
        extended = hashes[:-step] * _ODD_MULTIPLIER + values[step:]
        np.copyto(hashes[:-step], extended, where=remaining[:-step] > step)
    return (splitmix64(hashes) >> 1).view(np.int64)


def byte_grams(texts: pa.StringArray, depth: int) -> Ragged:
    """Return an n-gram for each byte and end marker, with ``depth`` bytes of preceding context.

    Each n-gram is packed into one integer, with the current byte least significant and earlier
    bytes in higher positions.
    """
    if not 0 <= depth <= 6:
        raise ValueError("A context holds 0 to 6 bytes")
    data, offsets = utf8_bytes(texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(7, BOUNDARY_BYTE, np.uint8), symbols])
    ngrams = np.ndarray(len(symbols), ">i8", padded, strides=(1,)).astype(np.int64)
    for position in range(depth):
        indices_to_pad = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[indices_to_pad] |= -1 << 8 * (position + 1)
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return Ragged(ngrams, offsets)
