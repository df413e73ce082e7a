"""Tests for the wavelet matrix against NumPy arrays, and for token shards against direct tokenizer output."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from airshed.llm import encoding
from airshed.llm.token_shards import Shard, TokenShards
from airshed.llm.wavelet import WaveletMatrix
from tests.llm.build import (
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def word_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(tokenizer_path, texts):
    return [
        encoded.ids
        for encoded in Tokenizer.from_file(str(tokenizer_path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    ("length", "kinds"), [(0, 1), (5, 1), (512, 2), (3000, 256), (200_000, 100_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, kinds):
    tokens = np.random.default_rng(0).integers(kinds, size=length).astype(np.uint32) * 3
    serialized = Shard(
        pa.array([None], pa.int64()), np.array([0, length]), WaveletMatrix.of(tokens)
    ).to_bytes()
    matrix = Shard.from_bytes(serialized).matrix
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)[::-7]), tokens[::-7])
    for token in [1, *tokens[:5], *tokens[-1:]]:
        assert np.array_equal(matrix.locate(token), np.flatnonzero(tokens == token))
        assert matrix.count(token) == np.sum(tokens == token)
        assert matrix.count(token, length // 3, length // 2) == np.sum(
            tokens[length // 3 : length // 2] == token
        )


def test_rejects_corrupt_shard():
    serialized = Shard(
        pa.array([1]), np.array([0, 99]), WaveletMatrix.of(np.arange(99))
    ).to_bytes()
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(serialized[:-1] + bytes([serialized[-1] ^ 1]))
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(serialized[1:])


def test_word_encoder_matches_tokenizer_with_cache_eviction(word_file, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    encoder = encoding.WordEncoder(word_file.read_text())
    fragments = [*"ab É's 12.\t\n\x0b\x1c\x85\xa0́Σİ漢😀\x00", "<|endoftext|>", "'LL"]
    for batch_index in range(20):
        texts = [
            "".join(
                rng.choices(fragments + ["^"] * (batch_index % 2), k=rng.randrange(30))
            )
            for _ in range(20)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == encode(word_file, texts)


def test_edge_case_rows_round_trip_in_order_and_are_searchable(
    spark, tmp_path, word_file
):
    rows = [
        (-5, None),
        (1, ""),
        (2, "Twice over"),
        (2, "Twice over"),
        (3, generate_text(random.Random(0), 60_000)),
    ]
    rows += [(i, generate_text(random.Random(i), i)) for i in range(10, 60)] + [
        (1 << 60, "over"),
        (None, "no id"),
    ]
    shuffled_df = with_conflicting_columns(
        documents(spark, random.Random(0).sample(rows, len(rows)))
    )
    TokenShards.write(
        shuffled_df, str(tmp_path), str(word_file), 2, by_word=True, shard_tokens=500
    )

    shards = TokenShards(spark, str(tmp_path))
    expected = [
        [*ids, 2] for ids in encode(word_file, [text or "" for _, text in rows])
    ]
    offsets = np.cumsum([0, *map(len, expected)])
    all_tokens = np.concatenate(expected)
    assert [tuple(row) for row in shards.documents().orderBy("start").collect()] == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
    [[search_token]] = encode(word_file, ["over"])
    assert shards.manifest().count() > 5
    assert dict(shards.counts([2, search_token, 49_000]).collect()) == {
        2: len(rows),
        search_token: 3,
        49_000: 0,
    }
    assert sorted(map(tuple, shards.occurrences(search_token).collect())) == [
        (3, 2, 1),
        (6, 2, 1),
        (offsets[-3], 1 << 60, 0),
    ]
    tail_rows = sorted(
        shards.between(len(all_tokens) - 1500, len(all_tokens) + 9).collect()
    )
    assert [row.token for row in tail_rows] == list(all_tokens[-1500:])


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(
    spark, tmp_path, word_file
):
    tokenizer_path = word_file.with_name("byte_bpe_50k.json")
    texts = ["a  b\n", ""]
    shards = TokenShards.write(
        make_documents(spark, texts), str(tmp_path), str(tokenizer_path), 50_256
    )
    assert [row.ids for row in sorted(shards.documents().collect())] == [
        [*ids, 50_256] for ids in encode(tokenizer_path, texts)
    ]
    with pytest.raises(ValueError, match="white space"):
        encoding.WordEncoder(tokenizer_path.read_text())


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_table_and_null_text(spark, tmp_path, word_file, texts):
    shards = TokenShards.write(
        make_documents(spark, texts), str(tmp_path), str(word_file), 2, by_word=True
    )
    assert [row.ids for row in shards.documents().collect()] == [[2]] * len(texts)
