"""Hashed term features for full texts, computed in chunks so that a text of any length fits in task memory.

Terms are lowercased runs of letters, marks and digits, plus their prefixes, which act as stems. A repeated term yields
an extra term at each frequency threshold it reaches (2, 3, 5, 8, ...), and a text gets one size term for each doubling
of its length.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagelens.llm.batches import lengths_to_offsets, split_by_size
from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

STEM_LENGTHS = (3, 4, 5, 6, 7)
TERM_FREQUENCY_THRESHOLDS = np.rint(
    ((1 + 5**0.5) / 2) ** np.arange(2, 48) / 5**0.5
).astype(np.int64)
SIZE_THRESHOLDS = 1 << np.arange(8, 32)

# A term id packs the hash into the high bits and an index into `TERM_FREQUENCY_THRESHOLDS` into the low bits.
HASH_BITS, REPEAT_BITS = 40, 6
SIZE_TERM_IDS = np.arange(len(SIZE_THRESHOLDS))
HASH_BASE = 0x9E3779B97F4A7C15

_SLICE_SIZE = 1 << 18
_HASH_MASK = (1 << HASH_BITS) - 1


def iter_term_batches(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, batch-relative row index of each term, term ids) for each batch of texts.

    If `vocabulary` is given, words that cannot produce one of its terms are filtered out before counting.
    """
    vocab_hashes = (
        None
        if vocabulary is None
        else pc.unique(pc.shift_right(vocabulary, REPEAT_BITS))
    )
    sizes = pc.binary_length(texts).to_numpy()
    max_len = min((sizes + 1).sum(), 2 * _SLICE_SIZE)
    powers = np.array(
        [
            np.full(max_len, base, np.uint64).cumprod()
            for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
        ]
    )
    for start, end in split_by_size(sizes + 1, _SLICE_SIZE):
        keys, counts = _count_term_hashes(texts[start:end], vocab_hashes, powers)
        n_levels = np.searchsorted(TERM_FREQUENCY_THRESHOLDS, counts, side="right")
        keys = keys.repeat(n_levels)
        levels = np.arange(n_levels.sum()) - lengths_to_offsets(n_levels)[:-1].repeat(
            n_levels
        )
        size_rows, size_levels = np.nonzero(sizes[start:end, None] >= SIZE_THRESHOLDS)
        term_ids = np.append(
            (keys & _HASH_MASK) << REPEAT_BITS | levels, SIZE_TERM_IDS[size_levels]
        )
        yield slice(start, end), np.append(keys >> HASH_BITS, size_rows), term_ids


def get_term_indices(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    """Return the `vocabulary` indices of the terms in each text."""
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for row_slice, rows, term_ids in iter_term_batches(texts, vocabulary):
        indices = pc.index_in(term_ids, vocabulary).fill_null(-1).to_numpy()
        rows = rows[indices >= 0]
        indices = indices[indices >= 0]
        offsets = lengths_to_offsets(
            np.bincount(rows, minlength=row_slice.stop - row_slice.start)
        )
        chunks.append(
            pa.ListArray.from_arrays(offsets, indices[rows.argsort(kind="stable")])
        )
    return pa.concat_arrays(chunks)


def _count_term_hashes(
    texts: pa.Array, vocab_hashes: pa.Array | None, powers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed (row, hash) keys and their counts. Only the last text may exceed `_SLICE_SIZE`."""
    *short_texts, last_text = texts.to_pylist()
    partial_counts = []
    for i, chunk in enumerate(_split_text(last_text)):
        row_offset = len(short_texts) if i else 0
        keys = _hash_words_and_stems([*short_texts[row_offset:], chunk], *powers) + (
            row_offset << HASH_BITS
        )
        if vocab_hashes is not None:
            keys = keys[
                pc.is_in(keys & _HASH_MASK, vocab_hashes).to_numpy(zero_copy_only=False)
            ]
        partial_counts.append(np.unique(keys, return_counts=True))
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse_indices, counts).astype(np.int64)


def _split_text(text: str) -> Iterator[str]:
    """Split a text into chunks at word boundaries. Only words longer than `_SLICE_SIZE` are split into several."""
    start = 0
    while len(text) - start > _SLICE_SIZE:
        limit = start + _SLICE_SIZE
        end = next(
            (
                end
                for end in range(limit, start, -1)
                if not _is_word_char(text[end - 1])
            ),
            limit,
        )
        yield text[start:end]
        start = end
    yield text[start:]


def _is_word_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"


def _hash_words_and_stems(
    texts: list[str], powers: np.ndarray, inverse_powers: np.ndarray
) -> np.ndarray:
    """Return a packed (row, hash) key for every word and stem, using a vectorized polynomial rolling hash."""
    lowercased = pc.utf8_lower(pa.array(texts, pa.string())).to_pylist()
    code_points = np.frombuffer(
        (" ".join(lowercased) + " ").encode("utf-32-le"), np.uint32
    )
    word_char_mask = np.zeros(code_points.max() + 1, bool)
    word_char_mask[code_points] = True
    word_char_mask[word_char_mask] = [
        _is_word_char(chr(code_point)) for code_point in np.flatnonzero(word_char_mask)
    ]
    starts, ends = (
        np.flatnonzero(np.diff(word_char_mask[code_points], prepend=False))
        .reshape(-1, 2)
        .T
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in lowercased])
    )
    row_bits = (np.arange(len(texts)) << HASH_BITS).repeat(np.diff(word_offsets))

    def build_keys(indices: np.ndarray | slice, stops: np.ndarray) -> np.ndarray:
        hashes = (prefix_sums[stops] - start_sums[indices]) * scale[indices]
        return row_bits[indices] | (
            (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE) >> (64 - HASH_BITS)
        ).view(np.int64)

    start_sums = prefix_sums[starts]
    scale = inverse_powers[starts]
    lengths = ends - starts
    stem_keys = [
        build_keys(indices := np.flatnonzero(lengths > n), starts[indices] + n)
        for n in STEM_LENGTHS
    ]
    return np.concatenate([build_keys(slice(None), ends), *stem_keys])
