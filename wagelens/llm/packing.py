"""Harmonic bin packing (Lee and Lee, JACM 1985) of tokenised documents into training sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagelens.llm.batches import broadcast_with_code, slice_text_batches
from wagelens.llm.corpus import select_texts
from wagelens.llm.token_ids import TOKEN_ID_DTYPE, TextEncoder
from wagelens.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECES_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("ids", pa.binary())]
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    classes: int = 32,
    max_slack: float = 0.03,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and pack all tokens into sequences of at most `capacity` tokens.

    A piece with length in (capacity / (k + 1), capacity / k] has size class k, and a sequence holds exactly k pieces of
    that class. The last of the `classes` also covers all shorter pieces and is packed next-fit. Size classes and tasks
    are packed independently, so the tokens are never shuffled.

    Documents are split at `capacity`, and again at a class boundary if their class would leave more than the fraction
    `max_slack` of a sequence unused. With `max_slack=1`, documents that fit in a sequence are never split.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, `sequence_id`, `offset`
    within the sequence, `ids` (little-endian uint32) and the sequence's `size_class`. `size_class` is null for the few
    sequences that a task builds by repacking its remaining open bins.

    Null or empty text encodes to just `end_id`. Every row is treated as a document, including duplicates and rows with
    a null id. Extra columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(tokenizer_path))

    def generate_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_text_batches(batches, text_bytes=8 << 20):
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
            ):
                ids = np.append(text_ids, np.array(end_id, TOKEN_ID_DTYPE))
                start = 0
                for length in compute_piece_lengths(
                    len(ids), capacity, classes, max_slack
                ):
                    yield Piece(doc_id, start, len(ids), ids[start : start + length])
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        bins = pack_harmonic_bins(
            generate_pieces(chain([first_batch], batches)), capacity, classes
        )
        sequences = enumerate(bins, first_batch["partition"][0].as_py() << 32)
        while chunk := list(islice(sequences, _TOKENS_PER_BATCH // capacity + 1)):
            rows = [
                row
                for seq_id, (size_class, pieces) in chunk
                for row in _assign_offsets(pieces, seq_id, size_class)
            ]
            yield pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)

    # Sort within partitions so that a retried task produces the same sequences.
    sorted_docs = (
        spread(select_texts(docs))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id`: padded `ids`, unpadded `tokens` count, and piece `lengths` for attention masks.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("members")
    pad_length = (
        F.when(F.bit_count("tokens") == 1, 0)
        .otherwise(capacity - F.col("tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    unpadded_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    return sequences.select(
        "sequence_id",
        F.concat(unpadded_ids, padding).alias("ids"),
        "tokens",
        F.col("members.length").alias("lengths"),
    )


def compute_piece_lengths(
    num_tokens: int, capacity: int, classes: int, max_slack: float
) -> Iterator[int]:
    """Yield the lengths of the pieces that a document of `num_tokens` tokens is split into."""
    while num_tokens:
        per_sequence = capacity // num_tokens
        skip_split = (
            per_sequence >= classes
            or 0 < per_sequence * num_tokens >= (1 - max_slack) * capacity
        )
        length = num_tokens if skip_split else capacity // (per_sequence + 1)
        yield length
        num_tokens -= length


def pack_harmonic_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield the size class and pieces of each packed bin, keeping at most one open bin per class."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    next_fit_tokens = 0
    for piece in pieces:
        size_class = min(capacity // len(piece.ids), classes)
        if size_class == classes:
            next_fit_tokens += len(piece.ids)
            if next_fit_tokens > capacity:
                yield classes, open_bins.pop(classes)
                next_fit_tokens = len(piece.ids)
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < classes:
            yield size_class, open_bins.pop(size_class)
    for bin_pieces in _pack_first_fit(
        [piece for open_bin in open_bins.values() for piece in open_bin], capacity
    ):
        yield None, bin_pieces


def _pack_first_fit(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    pending = sorted(pieces, key=lambda piece: -len(piece.ids))
    while pending:
        bin_pieces = []
        skipped = []
        remaining_capacity = capacity
        for piece in pending:
            if len(piece.ids) <= remaining_capacity:
                bin_pieces.append(piece)
                remaining_capacity -= len(piece.ids)
            else:
                skipped.append(piece)
        yield bin_pieces
        pending = skipped


def _assign_offsets(
    pieces: list[Piece], sequence_id: int, size_class: int | None
) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, doc_tokens, ids in pieces:
        yield doc_id, start, len(
            ids
        ), doc_tokens, sequence_id, offset, size_class, ids.tobytes()
        offset += len(ids)
