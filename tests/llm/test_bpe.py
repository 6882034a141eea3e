"""Test the trie encoder against a reference BPE, and full texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from itertools import pairwise, product

import pytest
from tokenizers import Tokenizer

from martwright.llm import bpe
from martwright.llm.bpe_trie import TrieEncoder
from martwright.llm.queries import token_round_trip
from tests.comparing import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    make_random_text,
    stored,
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(p), pos) for pos, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_trie_encoder_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    words = [
        "".join(word) for size in range(1, 10) for word in product("ab", repeat=size)
    ]
    encoded = TrieEncoder({token: n for n, token in enumerate(tokens)}, merges).encode(
        words
    )
    for word in words:
        assert [tokens[token_id] for token_id in encoded[word]] == reference_bpe_merge(
            word, merges
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library_on_edge_cases(spark, name):
    path, rng = tokenizer_path(name), random.Random(2)
    tokenizer = Tokenizer.from_file(path)
    parts = [
        *filter(None, EDGE_CASE_TEXTS),
        *" \n'sÀ́ ",
        "  ",
        "'re",
        "</w>",
        "<|endoftext|>",
    ]
    parts += ["<|startoftext|>", "<|ENDOFTEXT|>", "The", "ing"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(500)]
    texts += [
        " ".join(chr(rng.randrange(0xD000)) * 2 for _ in range(40)) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        make_random_text(1, 50_000),
        "ab" * 200_000,
        " ".join(tokenizer.get_vocab()),
    ]
    result = bpe.decode(
        bpe.encode(make_df_with_conflicting_columns(spark, enumerate(texts)), path),
        path,
    )
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    expected = [(n, len(i), i, tokenizer.decode(i, False)) for n, i in enumerate(ids)]
    assert_same_rows(
        result.select("doc_id", "n_tokens", "token_ids", "decoded"), expected
    )


def test_decode_skips_null_and_unknown_token_ids(spark):
    df = make_df_with_conflicting_columns(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 1],)], "token_ids array<int>"
    )
    assert rows_of(bpe.decode(df).select("decoded")) == [("",), ("",), ('! "',)]


def test_empty_table(spark):
    assert not rows_of(
        bpe.decode(bpe.encode(make_df_with_conflicting_columns(spark, [])))
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.Codec({"model": {"type": "WordPiece"}})


def test_token_round_trip_on_sample_documents(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(bpe.DEFAULT_TOKENIZER_FILE))
    expected = []
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_same_rows(token_round_trip(spark, small_dir), expected)
