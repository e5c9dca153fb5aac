"""Encode full texts as little-endian uint32 token ids using a `tokenizers` vocabulary."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wagelens.llm.batches import WordCache, split_by_size
from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
_BYTES_PER_CALL = 1 << 14
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SEPARATOR = " \x01 "
_SPACING_PROBE = " The cat's\t9 lives,\r\nthe  end .\x0b\x0cOk "


class TextEncoder:
    """A broadcastable tokenizer. Each Python worker builds it once and reuses its word cache across tasks."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if self._drops_white_space:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            ids = self._cache.look_up(words.flatten())["ids"]
            offsets = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            ids = self._tokenize(texts)["ids"]
            offsets = ids.offsets.to_numpy()
        return np.split(
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False), offsets[1:]
        )[:-1]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._tokenize_words)

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether encoding word by word matches encoding the full text, so that ids can be cached per word."""
        text_ids, *word_ids = self._tokenize(
            pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
        )["ids"].to_pylist()
        return self._tokenizer.encode(
            " ", add_special_tokens=False
        ).ids == [] and text_ids == list(chain(*word_ids))

    def _tokenize(self, texts: pa.Array) -> pa.RecordBatch:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start, end in split_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:end].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.record_batch({"ids": pa.concat_arrays(chunks)})

    def _tokenize_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words as one separator-delimited text, which is much faster than encoding them individually."""
        sep_ids = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        if len(sep_ids) != 1:
            return self._tokenize(words)
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start, end in split_by_size(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL // 8
        ):
            text = _SEPARATOR.join([*words[start:end].to_pylist(), ""])
            ids = np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                TOKEN_ID_DTYPE,
            )
            ends = np.flatnonzero(ids == sep_ids)
            if len(ends) == end - start:
                chunks.append(
                    pa.ListArray.from_arrays(
                        np.append(0, ends - np.arange(len(ends))), ids[ids != sep_ids]
                    )
                )
            else:
                # A word contains the separator token, so fall back to encoding the words individually.
                chunks.append(self._tokenize(words[start:end])["ids"])
        return pa.record_batch({"ids": pa.concat_arrays(chunks)})
