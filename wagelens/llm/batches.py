"""Helpers for processing Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges totalling at most `target_size`, excluding each range's last item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [
            *np.flatnonzero(np.diff(starts // target_size, prepend=-1)).tolist(),
            len(sizes),
        ]
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `text_bytes` of text each to bound task memory. Individual texts are never split."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), text_bytes
        ):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def broadcast_with_code(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object together with its class, so that executors do not need this package installed."""
    payload = cloudpickle.dumps(obj)

    class PickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (payload,)

    return spark.sparkContext.broadcast(PickleWrapper())


class WordCache:
    """Cache the results of an expensive per-word function, since most words in a corpus repeat.

    `analyse` takes distinct words and returns a batch with one row per word. When the cache exceeds `capacity` words,
    the newer half is evicted, because frequent words tend to appear early.
    """

    def __init__(
        self, analyse: Callable[[pa.Array], pa.RecordBatch], capacity: int = 1_500_000
    ):
        self._analyse, self._capacity = analyse, capacity
        self._words = pa.array([], pa.string())
        self._results = analyse(self._words)

    @property
    def nbytes(self) -> int:
        """Size of the cached words and results in bytes."""
        return self._words.nbytes + self._results.nbytes

    def look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return one result row per word, in input order."""
        if len(self._words) > self._capacity:
            self._words, self._results = (
                self._words[: self._capacity // 2],
                self._results[: self._capacity // 2],
            )
        encoded = words.dictionary_encode()
        # Probe with the cached words so that the hash table is built on the smaller side.
        positions = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_batches([self._results, self._analyse(new_words)])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])
