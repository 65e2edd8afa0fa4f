"""Tokenization inside Spark tasks, using a ``tokenizers`` vocabulary file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from branchtally.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
# Bytes that cannot begin a whitespace character in UTF-8.
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class SharedTokenizer:
    """A broadcast vocabulary file, read once on the driver and loaded once per worker process.

    Defaults to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )

    def encoder(self) -> "Encoder":
        """Return this process's encoder, cached in the broadcast value so that it is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded once and its ids
    are cached. This produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._token_bytes = _token_bytes(self.tokenizer)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Texts must be non-null."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = arrays.from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces[_STARTS_WORD[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary(data, boundaries).view(pa.string()).dictionary_encode()
        ids, word_offsets = arrays.from_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                TOKEN_ID,
            )
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return np.concatenate([np.empty(0, TOKEN_ID), *ids]), arrays.counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as a binary value, using an LRU cache that excludes long words."""
        match_indices = pc.index_in(self._words, words)
        hits = match_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hits] = False
        has_space_prefix = pc.match_substring_regex(words, r"^ [\pL\pN\pP]").to_numpy(
            zero_copy_only=False
        )
        batched = np.flatnonzero(is_miss & has_space_prefix)
        unbatched = np.flatnonzero(is_miss & ~has_space_prefix)
        id_arrays = [
            self._word_ids.filter(match_indices.is_valid()),
            self._encode_in_rows(words.take(batched)),
            arrays.to_binary(*self._encode_whole(words.take(unbatched))),
        ]
        ids = pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([hits, batched, unbatched]))
        )
        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        self._words, self._word_ids = (
            pa.concat_arrays(
                [recent.filter(is_cacheable), cached.filter(match_indices.is_null())]
            )[:_REMEMBERED_WORDS]
            for recent, cached in ((words, self._words), (ids, self._word_ids))
        )
        return ids

    def _encode_in_rows(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words in batches, then split the token ids per word using byte offsets."""
        data, offsets = arrays.from_binary(words, np.uint8)
        batches = arrays.to_binary(data, np.append(offsets[:-1:256], offsets[-1])).view(
            pa.string()
        )
        ids, _ = self._encode_whole(batches)
        return arrays.to_binary(
            ids,
            np.searchsorted(arrays.counts_to_offsets(self._token_bytes[ids]), offsets),
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or ``None`` if this is not a plain byte-level tokenizer."""
    splitter = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    has_added_words = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not is_plain or has_added_words or tokenizer.normalizer is not None:
        return None
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes
