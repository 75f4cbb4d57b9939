"""Tests for tree-reduction BPE encoding, using tiktoken as the reference."""

import hashlib
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmap.llm import jobs
from spendmap.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    TokenTree,
    read_ranks,
    split_texts,
)
from spendmap.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    create_df,
    sort_rows,
    many_examples,
    generate_text,
    with_clashing_columns,
)


def build_reference_encoder(filename, pattern=SPLIT_PATTERN):
    ranks = read_ranks(resolve_tokenizer_path(filename))
    encoding = tiktoken.Encoding(
        filename, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tree():
    return TokenTree(read_ranks(resolve_tokenizer_path(jobs.BYTE_RANKS)))


@pytest.fixture(scope="module")
def unsplit():
    return build_reference_encoder(jobs.BYTE_RANKS, pattern=r"[\s\S]+")


CHAR_RUNS = st.lists(
    st.tuples(st.sampled_from("aeht -=.0é中"), st.integers(1, 40)), min_size=1
)
TEXTS = st.text("aehinst é", min_size=1) | CHAR_RUNS.map(
    lambda runs: "".join(c * n for c, n in runs)
)


@many_examples
@given(left=TEXTS, right=TEXTS)
def test_joined_encodings_match_encoding_of_concatenated_text(
    tree, unsplit, left, right
):
    assert list(tree.encode((left + right).encode())) == unsplit(left + right)
    assert list(tree.join(tuple(unsplit(left)), tuple(unsplit(right)))) == unsplit(
        left + right
    )


@pytest.mark.parametrize("file", [jobs.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, file):
    texts = [
        None,
        "",
        "I'm  here\xa0\x1c\x85 \n\n it's 2024 ½ <|endoftext|> 😀 e\u0301 中文 \t",
        "a" * 50_001,
        "a\U000323b0's 1\U00011de0'll",
        "-" * 9999 + " " * 3000 + "x",
        generate_text(1, 10_000).replace(" ", ""),
        generate_text(2, 50_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (2, texts[2])]
    codec = BytePairCodec(spark, resolve_tokenizer_path(file))
    encode = build_reference_encoder(file)
    encoded_df = codec.encode(
        with_clashing_columns(create_df(spark, rows), "ids", "decoded")
    )
    actual = (
        codec.decode(encoded_df)
        .withColumn("decoded", F.col("decoded").cast("string"))
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, encode(text or ""), text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    characters = [
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    (matches,) = split_texts(pa.array(["".join(characters)]), kind)
    assert set(matches) == set(
        encoding.decode(encoding.encode_ordinary("".join(characters)))
    )


def test_codec_handles_null_ids_and_empty_input(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(jobs.BYTE_RANKS))
    assert (
        codec.decode(spark.sql("SELECT 1 AS doc_id, NULL AS ids")).first().decoded
        == b""
    )
    assert codec.round_trip(create_df(spark, [])).collect() == []


def test_sample_round_trip_matches_tiktoken(spark, sample_dir):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = build_reference_encoder(jobs.BYTE_RANKS)
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(jobs.token_round_trip(spark, sample_dir).collect()) == sort_rows(
        (
            doc_id,
            len(encode(text)),
            hash_text(" ".join(map(str, encode(text)))),
            hash_text(text),
        )
        for doc_id, text in rows
    )
