"""Test that BPE encoding and decoding exactly match the tokenizers library."""

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from deedmart.llm.bpe import WordBpe, decode, encode, tokenizer_path
from deedmart.session import create_local_dataframe
from tests.llm.corpus import documents

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n \u0085 ",
    "It's WE'LL 'd ''s 12,345.6",
    "a<|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext| </w> x</w>",
    "ΟΔΟΣ İstanbul ẞ é J̌ ﬁ Ⅷ ½ \x1c\x00​",
    "日本語のテキスト 👩‍👩‍👧 🇫🇷",
    "a" * 50_001,
    "".join(random.Random(0).choices("abcdefghijklmnop", k=100_000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return WordBpe(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER_PATH)


def encode_token_ids(vocabulary, text):
    return [
        token_id for (token_id,) in struct.iter_unpack("<I", vocabulary.encoder(text))
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text(st.characters(max_codepoint=0x36F)) | st.text("abest' .\n"))
def test_encoding_matches_library_for_arbitrary_text(vocabulary, library, text):
    assert (
        encode_token_ids(vocabulary, text)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_latin_character_classification_matches_library(vocabulary, library):
    text = " ".join(
        f"a{chr(codepoint)}b .{chr(codepoint)}. 1{chr(codepoint)}"
        for codepoint in range(0x250)
    )
    assert (
        encode_token_ids(vocabulary, text)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_splitting_into_fragments_preserves_token_ids(vocabulary):
    fragments = vocabulary.fragments("größenwahnçqñzj")
    assert len(fragments) > 2
    per_fragment_ids = [
        token_id for fragment in fragments for token_id in vocabulary.merge(fragment)
    ]
    assert per_fragment_ids == vocabulary.merge(
        [symbol for fragment in fragments for symbol in fragment]
    )


def test_encode_and_decode_match_library_on_edge_cases(spark, vocabulary, library):
    docs = documents(spark, [*EDGE_CASE_TEXTS, (3, EDGE_CASE_TEXTS[3]), (None, None)])
    docs = docs.withColumns({"ids": lit("mine"), "a.b": lit(7)})
    encoded_df = encode(docs, vocabulary, decoded=True).withColumn(
        "again", decode(col("ids"), vocabulary)
    )
    rows = encoded_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        ids = library.encode(
            EDGE_CASE_TEXTS[row.doc_id or 0] or "", add_special_tokens=False
        ).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row[1:] == (7, ids, len(ids), text, text)
    assert encode(documents(spark, []), vocabulary).isEmpty()


def test_decode_skips_unknown_ids(spark, vocabulary):
    ids_df = create_local_dataframe(
        spark, [([0, None, -4, 99_999, 1],), (None,)], "ids array<int>"
    )
    assert [
        row[0] for row in ids_df.select(decode(col("ids"), vocabulary)).collect()
    ] == ['! "', ""]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(tokenizer_path("byte_bpe_50k.json"))
