"""Encode texts to token ids with a byte-level BPE tokenizer file, and decode them again.

The file is in the JSON format of the ``tokenizers`` library, whose normaliser and pre-tokeniser cut
a text into words. The words are encoded by :mod:`martwright.llm.bpe_trie`. Only the distinct words
of a batch are touched in Python; Arrow then lays their ids out for all occurrences.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    counts_to_offsets,
    pack_binary,
    sorted_distinct,
    unpack_binary,
)
from martwright.llm.bpe_trie import TrieEncoder
from martwright.llm.runtime import CHUNK_BYTES, annotate, to_valid_utf8
from martwright.llm.words import TokenisedTexts
from martwright.sources.files import Location

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_VOCABULARY = 1 << 22
# Size limit for each worker's cache of text chunks and their token ids, reused across batches.
MAX_CACHE_BYTES = 32 << 20
CHUNKS_PER_TRIE = 4096
# Keep batches small: ids and decoded tokens use several times the memory of the input text.
ENCODE_BATCH_BYTES = 2 << 20

# Sample text that covers every kind of chunk boundary.
_PROBE_TEXT = " Two  words, it's 12 é! (a-b)\n\n End. "
_TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    text_column: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (an array, or little-endian 32-bit ints if ``packed``).

    The path defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``. Special tokens that appear in
    the text map to their ids; none are inserted, and there is no truncation or padding.
    ``round_trip`` also adds the output column of :func:`decode`, without a second worker per task.

    Null or empty text produces no tokens. Long texts and words are encoded in full. Ties between
    merges resolve to the leftmost. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Existing columns are kept unless an output column replaces them.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = codec.value.encode(texts)
        token_ids = (
            pack_binary(ids, offsets)
            if packed
            else pa.ListArray.from_arrays(offsets, ids.view("<i4"))
        )
        decoded = {"decoded": codec.value.decode(ids, offsets)} if round_trip else {}
        return {"n_tokens": np.diff(offsets), "token_ids": token_ids, **decoded}

    types = {
        "n_tokens": pa.int64(),
        "token_ids": pa.binary() if packed else pa.list_(pa.int32()),
    }
    schema = pa.schema(types | {"decoded": pa.string()} if round_trip else types)
    return annotate(
        docs, to_valid_utf8(text_column), schema, encode_batch, ENCODE_BATCH_BYTES
    )


def decode(
    df: DataFrame, tokenizer_path: str | None = None, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids into a ``decoded`` column, including special tokens.

    If the file defines no decoder, tokens are joined with spaces. Null decodes to an empty string,
    and null or unknown ids are skipped. Other columns are kept; ``decoded`` is overwritten.
    """
    codec = _broadcast_codec(df.sparkSession, tokenizer_path)

    def decode_batch(column: pa.Array) -> dict:
        if pa.types.is_nested(column.type):
            ids = column.flatten().fill_null(-1).to_numpy()
            offsets = counts_to_offsets(
                pc.list_value_length(column).fill_null(0).to_numpy()
            )
        else:
            ids, offsets = unpack_binary(column, _TOKEN_ID_DTYPE)
        return {"decoded": codec.value.decode(ids, offsets)}

    schema = pa.schema({"decoded": pa.string()})
    return annotate(
        df,
        F.col(ids_column),
        schema,
        decode_batch,
        CHUNK_BYTES // _TOKEN_ID_DTYPE.itemsize,
    )


def _broadcast_codec(spark: SparkSession, path: str | None) -> Broadcast:
    path = (
        path
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_FILE}"
    )
    return spark.sparkContext.broadcast(Codec(Location(spark, path).read_json()))


class Codec:
    """BPE encoder and decoder for a tokenizer config. Each worker builds lookup tables lazily."""

    def __init__(self, config: dict):
        model = config["model"]
        self._added = config.get("added_tokens") or []
        model_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        token_options = ("single_word", "lstrip", "rstrip")
        if (
            model.get("type") != "BPE"
            or "ByteLevel" not in json.dumps(config.get("pre_tokenizer"))
            or any(model.get(option) for option in model_options)
            or any(
                token.get(option) for token in self._added for option in token_options
            )
            or (
                config.get("normalizer")
                and any(token["normalized"] for token in self._added)
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if len(model["vocab"]) > MAX_VOCABULARY:
            raise ValueError(f"a vocabulary may have {MAX_VOCABULARY} tokens at most")
        self._model = json.dumps(model)
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._steps = json.dumps(config | empty_model | {"post_processor": None})
        self._chunks = pa.array([], pa.large_string())
        self._chunk_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = unpack_binary(texts)
        boundaries = (
            self._cuts(data, offsets) if self._may_cut else sorted_distinct(offsets)
        )
        chunks = (
            pack_binary(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        ids, chunk_offsets = unpack_binary(
            self._recall(chunks.dictionary).take(chunks.indices), _TOKEN_ID_DTYPE
        )
        return ids, chunk_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to text."""
        in_range = (ids >= 0) & (ids < len(self._tokens))
        tokens = TokenisedTexts(self._tokens, ids, offsets)
        if not in_range.all():
            tokens = tokens.where(in_range)
        if self._tokens.null_count:
            tokens = tokens.where(np.asarray(self._tokens.is_valid())[tokens.codes])
        if (decoder := self._pipeline.decoder) is None:
            return tokens.joined()
        return pa.array(
            [decoder.decode(row) for row in tokens.as_lists().to_pylist()], pa.string()
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, encoding only the cache misses."""
        if self._chunks.nbytes + self._chunk_ids.nbytes > MAX_CACHE_BYTES:
            self._chunks, self._chunk_ids = self._chunks[:0], self._chunk_ids[:0]
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        # Sort so that chunks with a common prefix share a trie, even though each trie is small.
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(chunks.take(misses))]
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        ids = [self._chunk_ids]
        for start in range(0, len(new_chunks), CHUNKS_PER_TRIE):
            packed_ids = self._ids_of(
                new_chunks[start : start + CHUNKS_PER_TRIE].to_pylist()
            )
            ids.append(pa.array(packed_ids, pa.large_binary()))
        self._chunks, self._chunk_ids = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_arrays(ids)
        return self._chunk_ids.take(cache_indices)

    def _ids_of(self, chunks: list[str]) -> list[bytes]:
        special_ids = {token["content"]: token["id"] for token in self._added}
        special_patterns = map(re.escape, sorted(special_ids, key=len, reverse=True))
        split = re.compile(f"({'|'.join(special_patterns) or '(?!)'})").split
        # Split each chunk into pre-tokens: words and special token ids.
        pretokens_by_chunk: list[list[str | int]] = [[] for _ in chunks]
        for pretokens, chunk in zip(pretokens_by_chunk, chunks):
            for part in split(chunk):
                pretokens += (
                    [special_ids[part]] if part in special_ids else self._words(part)
                )
        ids = {token_id: [token_id] for token_id in special_ids.values()}
        ids |= self._encoder.encode(
            set(chain.from_iterable(pretokens_by_chunk)) - ids.keys()
        )
        packed = {
            pretoken: array("I", token_ids).tobytes()
            for pretoken, token_ids in ids.items()
        }
        return [
            b"".join([packed[pretoken] for pretoken in pretokens])
            for pretokens in pretokens_by_chunk
        ]

    def _words(self, text: str) -> list[str]:
        normalise, pre_tokenise = self._word_steps
        return [word for word, _ in pre_tokenise(normalise(text))]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries: text offsets, plus spaces or punctuation after a Latin word."""
        special_chars = "".join(token["content"] for token in self._added)
        delimiters = [
            ord(char) for char in f" {string.punctuation}" if char not in special_chars
        ]
        positions = np.flatnonzero(np.isin(np.arange(256), delimiters)[data[2:]]) + 2
        prev_byte = data[positions - 1]
        lead_byte = data[positions - 2]
        is_ascii_letter = (prev_byte | 0x20 >= ord("a")) & (
            prev_byte | 0x20 <= ord("z")
        )
        # UTF-8 lead byte 0xC3 always starts a letter, except the multiplication and division signs.
        is_accented = (
            (lead_byte == 0xC3)
            & (prev_byte != "×".encode()[1])
            & (prev_byte != "÷".encode()[1])
        )
        is_space_after_ascii = (
            (data[positions] == ord(" "))
            & (prev_byte > ord(" "))
            & (prev_byte <= ord("~"))
        )
        split_points = positions[is_ascii_letter | is_accented | is_space_after_ascii]
        return sorted_distinct(np.concatenate([offsets, split_points]))

    @cached_property
    def _may_cut(self) -> bool:
        """Whether the probe text pre-tokenises to the same words with and without chunking."""
        data, offsets = unpack_binary(pa.array([_PROBE_TEXT]))
        chunks = (
            pack_binary(data, self._cuts(data, offsets))
            .view(pa.large_string())
            .to_pylist()
        )
        return self._words(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._words, chunks))
        )

    @cached_property
    def _word_steps(self) -> tuple[Callable, Callable]:
        normaliser = self._pipeline.normalizer
        normalise = str if normaliser is None else normaliser.normalize_str
        return normalise, self._pipeline.pre_tokenizer.pre_tokenize_str

    @cached_property
    def _pipeline(self) -> Tokenizer:
        return Tokenizer.from_str(self._steps)

    @cached_property
    def _encoder(self) -> TrieEncoder:
        model = json.loads(self._model)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return TrieEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(self._model)["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in self._added}
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
