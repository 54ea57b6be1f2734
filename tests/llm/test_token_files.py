"""Tests for per-word encoding and token file round trips."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from lakesounder.llm.kernels import tokenizing
from lakesounder.llm.token_files import (
    MANIFEST,
    TokenShard,
    read_token_files,
    write_token_files,
)
from lakesounder.llm.tokenizer import ID_TYPE, DocumentTokenizer
from tests.llm.corpora import create_df, edge_case_documents, generate_prose

EDGE_CASE_FRAGMENTS = (
    *"aé'sΣİ1.😀語ᄀ",
    *"ᅡ́  \u0085\x00\x1c​",
    *"   \n\t",
    "<|endoftext|>",
    "'ll",
    "Word",
)


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_across_cache_evictions(
    tokenizer_dir, monkeypatch, file, by_word
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 20_000)
    tokenizer_json = (tokenizer_dir / file).read_text(encoding="utf-8")
    rng = random.Random(14)
    encoder = tokenizing.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    for size in 0, 1, 30, 30, 30, 5:
        texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size)) for _ in range(150)]
        ids, offsets = encoder.encode(pa.array(texts), 7)
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]


@pytest.mark.parametrize("change", [None, "added token", "two letters replaced"])
def test_encoder_matches_reference_with_hash_collisions_and_custom_rules(
    tokenizer_dir, monkeypatch, change
):
    monkeypatch.setattr(tokenizing, "SLOTS", 64)
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    rng = random.Random(16)
    if change == "added token":
        reference.add_tokens(["ßé"])
    elif change:
        reference.normalizer = normalizers.Sequence(
            [normalizers.Replace("ßé", "x"), normalizers.Lowercase()]
        )
    encoder = tokenizing.Encoder(reference.to_str())
    assert encoder.by_word and (encoder.spellings is None) == bool(change)
    for _ in range(3):
        texts = ["".join(rng.choices("aetnZßéÉÿÞ×.,!?   ", k=60)) for _ in range(200)]
        ids, offsets = encoder.encode(pa.array(texts), 7)
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]


def test_round_trip_orders_by_doc_id(spark, tokenizer, ids_of, tmp_path):
    rng = random.Random(15)
    output_dir = tmp_path / "a b%20c"
    documents = [
        *(
            (doc_id, generate_prose(rng, 20))
            for doc_id in rng.sample(range(10**12), 200)
        ),
        *edge_case_documents(),
    ]
    write_token_files(create_df(spark, documents), tokenizer, str(output_dir), shards=5)

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, ID_TYPE).tolist())) for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, ids_of(text)) for doc_id, text in documents
    )
    assert [row.doc_id for row in rows] == sorted(
        i for i, _ in documents if i is not None
    ) + [None] * 3
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    shards = spark.read.parquet(str(output_dir / MANIFEST)).orderBy("shard").collect()
    all_tokens = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.tokens", "<u2", "r") for shard in shards]
    )
    assert len(shards) == 5 and all_tokens.tolist() == [
        token for _, ids in actual for token in ids
    ]
    third_shard = TokenShard(str(output_dir), shards[2].name, shards[2].id_bytes)
    assert (
        tuple(third_shard[1]) == actual[shards[2].doc_base + 1][1]
        and len(list(third_shard)) == shards[2].n_docs
    )

    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, []), tokenizer, str(output_dir))
    (output_dir / "shard-000001-abandoned.tokens").write_bytes(
        b"left by a lost executor"
    )
    assert read_token_files(spark, str(output_dir)).count() == len(documents)


def test_large_token_ids_use_four_bytes(spark, tokenizer_dir, tmp_path):
    large_id_tokenizer = DocumentTokenizer(
        spark, (tokenizer_dir / "byte_bpe_50k.json").as_uri(), end_id=70_000
    )
    write_token_files(create_df(spark, [(1, "")]), large_id_tokenizer, str(tmp_path))
    assert [file.read_bytes() for file in tmp_path.glob("*.tokens")] == [
        (70_000).to_bytes(4, "little")
    ]


def test_handles_empty_input(spark, tokenizer, tmp_path):
    write_token_files(create_df(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
