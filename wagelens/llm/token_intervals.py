"""Align two tokenizations of the same bytes within a task by merging the tokens' overlapping byte intervals."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wagelens.llm.batches import WordCache, lengths_to_offsets, split_by_size
from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_PAIR_TYPE = pa.struct(dict.fromkeys(["a_id", "b_id", "links"], pa.int32()))
ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], pa.int64())
    | {"groups": pa.string(), "pairs": pa.list_(TOKEN_PAIR_TYPE)}
)

_ID_BITS = 21
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BYTES_PER_CALL = 1 << 15
_CACHE_BYTES = 96 << 20
# The last two UTF-8 bytes of each non-ASCII whitespace character, and of U+180E, which was formerly whitespace.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:])
    for c in range(0x80, 0x3001)
    if chr(c).isspace() or c == 0x180E
]


def coalesce_intervals(
    lengths_a: np.ndarray, lengths_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's group id (A tokens, then B) and the A and B indices of each link (overlapping token pair).

    Both tokenizations must cover the same bytes. Sorted by start offset, a token starts a new group if all earlier
    tokens have ended. Otherwise it overlaps the other side's most recent token, so each overlap is found exactly once.
    """
    ends = np.concatenate([lengths_a.cumsum(), lengths_b.cumsum()])
    starts = ends - np.concatenate([lengths_a, lengths_b])
    is_b = np.arange(len(ends)) >= len(lengths_a)
    order = np.lexsort((is_b, starts))
    is_group_start = (
        starts[order] >= np.append(0, np.maximum.accumulate(ends[order]))[:-1]
    )
    group_ids = np.empty(len(ends), np.int64)
    group_ids[order] = is_group_start.cumsum() - 1
    return (
        group_ids,
        (~is_b[order]).cumsum()[~is_group_start] - 1,
        is_b[order].cumsum()[~is_group_start] - 1,
    )


class TokenizerPair:
    """A broadcastable byte-level BPE tokenizer (A) and SentencePiece model (B), with a per-worker word cache."""

    def __init__(self, byte_bpe_path: str, sentencepiece_path: str):
        self._definition_a = Path(byte_bpe_path).read_text(encoding="utf-8")
        self._definition_b = Path(sentencepiece_path).read_bytes()
        self._cache: WordCache | None = None

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Return an `ALIGNMENT_SCHEMA` row per text. Tokens and groups never span words, so results are cached per word."""
        if self._cache is None or self._cache.nbytes > _CACHE_BYTES:
            self._cache = WordCache(self._align_words, capacity=600_000)
        words, word_counts = self._words(texts)
        alignments = self._cache.look_up(words)
        rows = np.arange(len(texts)).repeat(word_counts)
        is_valid = (
            np.bincount(rows[alignments["n_a"].to_numpy() == 0], minlength=len(texts))
            == 0
        )
        if not is_valid.all():
            alignments = alignments.filter(is_valid[rows])
        offsets = lengths_to_offsets(word_counts * is_valid)
        counts = (
            alignments["n_a"],
            alignments["n_b"],
            alignments["links"].value_lengths(),
        )
        n_a, n_b, n_links = (
            np.diff(lengths_to_offsets(count.to_numpy())[offsets]) for count in counts
        )
        groups = pc.binary_join(
            pa.ListArray.from_arrays(offsets, alignments["groups"]), ";"
        )

        link_keys = (np.arange(len(texts)) << 2 * _ID_BITS).repeat(
            n_links
        ) | alignments["links"].flatten().to_numpy()
        keys, link_counts = np.unique(link_keys, return_counts=True)
        ids = [(keys >> shift) & ((1 << _ID_BITS) - 1) for shift in (_ID_BITS, 0)]
        pairs = pa.StructArray.from_arrays(
            [col.astype(np.int32) for col in (*ids, link_counts)],
            fields=list(TOKEN_PAIR_TYPE),
        )
        pairs = pa.ListArray.from_arrays(
            np.searchsorted(keys, np.arange(len(texts) + 1) << 2 * _ID_BITS), pairs
        )
        return pa.record_batch(
            [n_a, n_b, n_a + n_b - n_links, n_links, groups, pairs], ALIGNMENT_SCHEMA
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split space-prefixed texts before each space where both tokenizers split. Return words and per-text counts."""
        prefixed = [
            b" " + text if text else b"" for text in texts.cast(pa.binary()).to_pylist()
        ]
        content = b"".join(prefixed)
        text_offsets = lengths_to_offsets(list(map(len, prefixed)))
        data = np.frombuffer(content, np.uint8)
        spaces = np.flatnonzero((data[2:] == 0x20) & (data[1:-1] > 0x20)) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_before_spaces:
            is_boundary[spaces] = ~np.isin(
                data[spaces - 2].astype(int) << 8 | data[spaces - 1],
                _MULTIBYTE_SPACE_SUFFIXES,
            )
        # B produces no tokens for an empty string, so a trailing space must not become a separate word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        return words, np.diff(np.searchsorted(word_offsets, text_offsets))

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return each word's token counts, `groups` and `links`, all empty unless both tokenizers round-trip the word."""
        token_ids, byte_tables = self._tokenize(words), (self._bytes_a, self._bytes_b)
        is_lossless = [
            pc.equal(
                pc.binary_join(
                    pa.ListArray.from_arrays(ids.offsets, table.take(ids.values)), b""
                ),
                words,
            )
            for ids, table in zip(token_ids, byte_tables)
        ]
        token_ids = [
            pc.if_else(pc.and_(*is_lossless), ids, pa.scalar([], _TOKEN_IDS_TYPE))
            for ids in token_ids
        ]
        ids_a, ids_b = (ids.flatten().to_numpy().astype(np.int64) for ids in token_ids)
        n_a, n_b = (ids.value_lengths().to_numpy() for ids in token_ids)
        lengths = [
            pc.binary_length(table).to_numpy()[ids]
            for ids, table in zip((ids_a, ids_b), byte_tables)
        ]
        group_ids, linked_a, linked_b = coalesce_intervals(*lengths)

        sort_keys = 2 * group_ids + (np.arange(len(group_ids)) >= len(ids_a))
        order = sort_keys.argsort(kind="stable")
        offsets = lengths_to_offsets(n_a + n_b)
        delimiter_indices = np.where(
            np.diff(sort_keys[order], append=-1) == 0, 0, 1 + sort_keys[order] % 2
        )
        delimiter_indices[offsets[offsets > 0] - 1] = 3
        id_strings = pa.array(np.concatenate([ids_a, ids_b])[order]).cast(pa.string())
        delimited_ids = pc.binary_join_element_wise(
            id_strings, pa.array([",", "|", ";", ""]).take(delimiter_indices), ""
        )
        links = ids_a[linked_a] << _ID_BITS | ids_b[linked_b]
        return pa.record_batch(
            {
                "n_a": n_a,
                "n_b": n_b,
                "groups": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, delimited_ids), ""
                ),
                "links": pa.ListArray.from_arrays(
                    np.searchsorted(linked_a, lengths_to_offsets(n_a)), links
                ),
            }
        )

    def _tokenize(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        ids_a = [pa.array([], _TOKEN_IDS_TYPE)]
        ids_b = [pa.array([], _TOKEN_IDS_TYPE)]
        for start, end in split_by_size(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            batch = words[start:end].to_pylist()
            ids_a.append(
                pa.array(
                    [
                        enc.ids
                        for enc in self._a.encode_batch_fast(
                            batch, add_special_tokens=False
                        )
                    ],
                    _TOKEN_IDS_TYPE,
                )
            )
            ids_b.append(
                pa.array(
                    self._b.encode([word[1:] for word in batch], num_threads=1),
                    _TOKEN_IDS_TYPE,
                )
            )
        return pa.concat_arrays(ids_a), pa.concat_arrays(ids_b)

    @cached_property
    def _a(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition_a)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition_b)

    @cached_property
    def _bytes_a(self) -> pa.Array:
        """The raw bytes of each A token. Byte-level BPE keeps printable bytes and maps the rest to code points 256+."""
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        byte_decoder = {
            256 + i: byte for i, byte in enumerate(sorted({*range(256)} - {*printable}))
        }
        tokens = map(self._a.id_to_token, range(max(self._a.get_vocab().values()) + 1))
        return pa.array(
            [
                (token or "").translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    @cached_property
    def _bytes_b(self) -> pa.Array:
        def get_token_bytes(token_id: int) -> bytes:
            piece = self._b.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array(
            map(get_token_bytes, range(self._b.get_piece_size())), pa.binary()
        )

    @cached_property
    def _cuts_before_spaces(self) -> bool:
        """Whether both tokenizers always start a token at a space after a visible character. If not, texts are not split."""
        config = json.loads(self._definition_a)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        uses_raw_text = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        return (
            uses_byte_level_regex
            and uses_raw_text
            and not any(
                re.search(rb"[^ ] ", piece) for piece in self._bytes_b.to_pylist()
            )
        )
