"""Document-level n-best SentencePiece encoding, and decoding of piece ids back to text."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from wagelens.llm.batches import (
    WordCache,
    broadcast_with_code,
    lengths_to_offsets,
    split_by_size,
    slice_text_batches,
)
from wagelens.llm.corpus import select_texts
from wagelens.llm.lattice import PieceLattice
from wagelens.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)

_SPACE_MARKER = "▁"
_IDS_PER_BATCH = 1 << 18
_WORD_CACHE_SIZE = 600_000
# Appending this protobuf field to a serialised model disables the dummy prefix space and whitespace trimming.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_SEGMENTATIONS_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        rank=pa.int32(),
        score=pa.float64(),
        ids=pa.list_(pa.int32()),
        lossless=pa.bool_(),
    )
)


def piece_log_probabilities(docs: DataFrame, model_path: str) -> np.ndarray:
    """Estimate each piece id's log-probability from the model's default encoding of `docs`, with add-one smoothing.

    Each task returns one count per piece. Null and empty texts contribute nothing, duplicate rows are counted, and
    extra columns are ignored. Empty input returns a uniform distribution.
    """
    codec = broadcast_with_code(docs.sparkSession, PieceCodec(model_path))

    def count_partition_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = codec.value.count_pieces(
            batch["text"].to_pylist() for batch in slice_text_batches(batches)
        )
        yield pa.record_batch(
            {"id": np.arange(len(piece_counts)), "uses": piece_counts}
        )

    counts_df = (
        spread(select_texts(docs).select("text"))
        .mapInArrow(count_partition_pieces, "id long, uses long")
        .groupBy("id")
        .sum("uses")
    )
    ids, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    codec.destroy()
    smoothed_counts = (
        np.bincount(
            ids, counts, SentencePieceProcessor(model_file=model_path).get_piece_size()
        )
        + 1
    )
    # Round to 16 fractional bits so that a path's score does not depend on summation order.
    return np.rint(np.log(smoothed_counts / smoothed_counts.sum()) * 2**16) / 2**16


def encode_n_best(
    docs: DataFrame, model_path: str, n_best: int = 3, scores: np.ndarray | None = None
) -> DataFrame:
    """Return each document's `n_best` highest-scoring segmentations: `doc_id`, 1-based `rank`, `score` and `ids`.

    `lossless` indicates whether the ids decode back to the original text. It is false if the model's normalisation
    changes the text, or if the text contains U+2581, SentencePiece's whitespace marker.

    A segmentation's score is the sum of its pieces' `scores`. These default to the model's scores, which are
    log-probabilities for a unigram model. BPE scores are only merge ranks, so pass `piece_log_probabilities` instead.

    Texts with fewer than `n_best` segmentations produce fewer rows, and ties are broken deterministically. Null or
    empty text produces one row with empty `ids`. Every row is encoded, including duplicates and rows with a null id.
    Extra columns are ignored, and empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    codec = broadcast_with_code(docs.sparkSession, PieceCodec(model_path, scores))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].to_pylist()
            row_indices, ranks, path_scores, paths = zip(
                *codec.value.encode(texts, n_best)
            )
            ids = pa.ListArray.from_arrays(
                lengths_to_offsets([len(path) for path in paths]), np.concatenate(paths)
            )
            lossless = [
                decoded == texts[row_index]
                for row_index, decoded in zip(row_indices, codec.value.decode(ids))
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"].take(list(row_indices)),
                    ranks,
                    path_scores,
                    ids,
                    lossless,
                ],
                _SEGMENTATIONS_SCHEMA,
            )

    return spread(select_texts(docs)).mapInArrow(
        encode_partition, from_arrow_schema(_SEGMENTATIONS_SCHEMA)
    )


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's piece `ids` into the `text` column.

    Null or empty `ids` decode to an empty string, as do control pieces. A null or out-of-vocabulary id is treated as
    the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = broadcast_with_code(df.sparkSession, PieceCodec(model_path))

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(codec.value.decode(ids), pa.string())

    return df.withColumn("text", F.arrow_udf(decode, "string")("ids"))


class PieceCodec:
    """A broadcastable SentencePiece model. Each Python worker builds the lattice once and caches word encodings."""

    def __init__(self, model_path: str, scores: np.ndarray | None = None):
        self._definition = Path(model_path).read_bytes()
        self._scores = scores

    def count_pieces(self, text_batches: Iterable[list[str]]) -> np.ndarray:
        """Count the occurrences of each piece in the model's default encoding of the texts."""
        piece_counts = np.zeros(self._model.get_piece_size(), np.int64)
        for texts in text_batches:
            words, _ = self._lattice.words(
                [self._model.normalize(text) for text in texts]
            )
            unique_words, word_counts = words.value_counts().flatten()
            ids = self._own_encodings.look_up(unique_words)["ids"]
            np.add.at(
                piece_counts,
                ids.flatten().to_numpy(),
                word_counts.to_numpy().repeat(ids.value_lengths().to_numpy()),
            )
        return piece_counts

    def encode(
        self, texts: list[str], n_best: int
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (row index, rank, score, ids) for the `n_best` segmentations of each text.

        Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices. Deviating
        from the best path in a word costs at least that word's score margin. Only the n - 1 words with the smallest
        margins can therefore vary among the n best paths, so the search skips all other words.
        """
        words, word_offsets = self._lattice.words(
            [self._model.normalize(text) for text in texts]
        )
        best_paths = self._cache.look_up(words)
        ids = best_paths["ids"].values.to_numpy()
        id_offsets = best_paths["ids"].offsets.to_numpy()
        scores = best_paths["score"].to_numpy()
        margins = best_paths["margin"].to_numpy()
        for row_index, (word_start, word_end) in enumerate(pairwise(word_offsets)):
            candidate_indices = word_start + _smallest_k_indices(
                margins[word_start:word_end], n_best - 1
            )
            fixed_score = (
                scores[word_start:word_end].sum() - scores[candidate_indices].sum()
            )
            boundaries = id_offsets[
                [
                    word_start,
                    *[i + delta for i in candidate_indices for delta in (0, 1)],
                    word_end,
                ]
            ]
            segments = [ids[start:end] for start, end in pairwise(boundaries)]
            paths = self._lattice.ranked_paths(
                [words[i].as_py() for i in candidate_indices]
            )
            for rank, (score, word_encodings) in enumerate(islice(paths, n_best), 1):
                segments[1::2] = word_encodings
                yield row_index, rank, fixed_score + score, np.concatenate(
                    segments, dtype=np.int32
                )

    def decode(self, ids: pa.ListArray) -> Iterator[str]:
        """Yield the decoded text for each list of ids."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        dummy_prefix = (
            " " if self._model.normalize("a").startswith(_SPACE_MARKER) else ""
        )
        for row_start, row_end in split_by_size(lengths, _IDS_PER_BATCH):
            flat_ids = ids[row_start:row_end].flatten().fill_null(-1).to_numpy()
            valid_ids = np.where(
                (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
                flat_ids,
                self._model.unk_id(),
            )
            _, offsets, content = self._surfaces.take(valid_ids).buffers()
            for start, end in pairwise(
                np.frombuffer(offsets, np.int32)[
                    lengths_to_offsets(lengths[row_start:row_end])
                ].tolist()
            ):
                yield str(
                    memoryview(content)[start:end], "utf-8", "replace"
                ).removeprefix(dummy_prefix)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _lattice(self) -> PieceLattice:
        return PieceLattice(self._model, self._scores)

    @cached_property
    def _own_encodings(self) -> WordCache:
        model = SentencePieceProcessor(
            model_proto=self._definition + _PRESERVE_WHITESPACE_SPEC
        )

        def encode_words(words: pa.Array) -> pa.RecordBatch:
            ids = model.encode(words.to_pylist(), num_threads=1) if len(words) else []
            return pa.record_batch({"ids": pa.array(ids, pa.list_(pa.int32()))})

        return WordCache(encode_words, _WORD_CACHE_SIZE)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._lattice.best_paths, _WORD_CACHE_SIZE)

    @cached_property
    def _surfaces(self) -> pa.Array:
        def decode_piece(piece_id: int) -> bytes:
            piece = self._model.id_to_piece(piece_id)
            if self._model.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            is_special = self._model.is_control(piece_id) or self._model.is_unknown(
                piece_id
            )
            return (
                self._model.decode([piece_id])
                if is_special
                else piece.replace(_SPACE_MARKER, " ")
            ).encode()

        return pa.array(
            map(decode_piece, range(self._model.get_piece_size())), pa.binary()
        )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values, sorted by index. Ties are broken by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidate_indices = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(
        candidate_indices[values[candidate_indices].argsort(kind="stable")[:k]]
    )
