"""Tests that token counts and the BPE encoder match the reference tokenizer libraries."""

import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyard.llm import bpe, queries
from tallyard.llm.batches import batch_by_bytes
from tallyard.llm.token_counts import count_tokens
from tallyard.operators.tables import create_local_dataframe
from tests.llm.support import (
    get_corpus_dir,
    make_documents_df,
    get_executed_plan,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u2003\u2028\u3000\u180e\x00'.,!=<|>0９é©aAsß語の。😀\u0301",
    *[
        "  ",
        "'s",
        "'ll",
        "the",
        " the",
        "aaaa",
        "1234",
        "<|endoftext|>",
        "<|endof",
        "привет",
    ],
]


def generate_fuzz_texts() -> list[str | None]:
    """Generate synthetic texts: edge cases, long inputs and random fragment sequences."""
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    long_texts = [
        generate_text(1, 200_000),
        "a" * 30_001,
        " " * 5000,
        "ab1," * 9000,
        "<|endoftext|>" * 300,
    ]
    return [None, "", " ", "twice", "twice", *long_texts, *random_texts]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(Path(get_tokenizer_path()).read_bytes())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_batching_preserve_token_counts(spark, name):
    texts = generate_fuzz_texts()
    path = get_tokenizer_path(name)
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    else:
        tokenizer = Tokenizer.from_file(path)
        expected = [encode_token_ids(tokenizer, text) for text in texts]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts)).coalesce(2)
    counts_df = count_tokens(docs_df, path, batch_bytes=500, piece_chars=7).select(
        "doc_id", "n_tokens"
    )
    assert dict(counts_df.collect()) == dict(enumerate(map(len, expected)))


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["aaaa", "éé", "b", "c" * 20, "", "d"])
    batches = [batch.to_pylist() for batch in batch_by_bytes(texts, 8)]
    assert batches == [["aaaa", "éé"], ["b"], ["c" * 20], ["", "d"]]


def test_encoding_matches_reference_and_round_trips(spark, library):
    texts = generate_fuzz_texts()
    path = get_tokenizer_path()
    docs_df = with_conflicting_columns(make_documents_df(spark, texts)).coalesce(2)
    rows = bpe.decode(bpe.encode(docs_df, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == encode_token_ids(library, row.text)
        assert row.decoded == (row.text or "")


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_encoding_matches_reference_for_arbitrary_text(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_pretokenization_matches_reference_across_unicode_scripts(library, encoder):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x33500, 11),
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}  1{chr(code_point)}"
        for code_point in code_points
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_encoder_backtracks_on_concatenated_tokens(library, encoder):
    rng = random.Random(5)
    concatenated = [
        library.decode(rng.choices(range(50_256), k=6)) for _ in range(4000)
    ]
    texts = [text.replace(" ", "") for text in concatenated]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_decoding_matches_reference_for_invalid_sequences(spark, library):
    rng = random.Random(4)
    sequences = [rng.choices([*range(300), 50_256, 70_000], k=12) for _ in range(200)]
    rows = [(ids,) for ids in [*sequences, None, [], [64, None, -1, 65]]]
    decoded_df = bpe.decode(
        create_local_dataframe(spark, rows, "token_ids array<int>"),
        get_tokenizer_path(),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.decoded for row in decoded_df.collect()] == [*expected, "", "", "ab"]


def test_handles_empty_input_null_batches_and_invalid_utf8(spark, library):
    path = get_tokenizer_path()
    assert count_tokens(make_documents_df(spark, []), path).collect() == []
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), path), path).collect() == []
    )
    docs_df = spark.sql("SELECT string(NULL) AS text UNION ALL SELECT string(x'61ff')")
    rows = bpe.decode(bpe.encode(count_tokens(docs_df, path), path), path).collect()
    expected = [(0, ""), (len(encode_token_ids(library, "a\ufffd")), "a\ufffd")]
    assert sorted((row.n_tokens, row.decoded) for row in rows) == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, ["a"]), get_tokenizer_path("word_bpe_49k.json")
        )


def test_corpus_queries_match_reference(spark, library):
    docs = queries.read_corpus_table(spark, get_corpus_dir(), "documents").collect()
    expected_counts, expected_digests = set(), set()
    for doc in docs:
        ids, text_bytes = encode_token_ids(library, doc.text), doc.text.encode()
        expected_counts.add((doc.doc_id, len(text_bytes), len(ids), len(ids) > 1024))
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        hashes = (hashlib.sha256(data).hexdigest() for data in (packed_ids, text_bytes))
        expected_digests.add((doc.doc_id, len(ids), *hashes))
    assert (
        set(
            map(tuple, queries.document_token_counts(spark, get_corpus_dir()).collect())
        )
        == expected_counts
    )
    round_trip_df = queries.bpe_round_trip(spark, get_corpus_dir())
    plan = get_executed_plan(round_trip_df)
    assert (
        plan.count("over_batches") == plan.count("EvalPython") == 1
        and "Exchange" not in plan
    )
    assert set(map(tuple, round_trip_df.collect())) == expected_digests
