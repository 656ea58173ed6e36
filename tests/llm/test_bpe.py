"""Tests that BPE encoding and decoding match the tokenizers library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import bpe
from tallyfold.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    documents,
    make_numbered_documents,
    prose,
)
from tests.support import get_executed_plan, collect_sorted_tuples

# Edge-case fragments used to generate synthetic texts.
FRAGMENTS = [
    *[" ", "  ", "\n", "\n\n", "\r", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "　"],
    *[
        "a",
        "The",
        "é",
        "é",
        "語",
        "🛫",
        "\U00031350",
        "1",
        "²",
        "'",
        "'s",
        "'ll",
        ".",
        "\0",
    ],
    *["<|endoftext|>", "<|", "endoftext|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join) | st.text(
    max_size=12
)


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    for text, words in zip(texts, vocabulary.split(pa.array(texts)).to_pylist()):
        assert "".join(words) == text
        assert [token for word in words for token in ids_of(word)] == ids_of(text)


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary, ids_of):
    words_df = bpe.build_word_table(
        make_numbered_documents(spark, ["to be or", "to be, to be"]), vocabulary
    )
    counts = {"to": 2, " be": 3, " or": 1, ",": 1, " to": 1}
    assert collect_sorted_tuples(words_df) == sorted(
        (word, count, ids_of(word)) for word, count in counts.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, bpe.BROADCAST_BYTES])
def test_token_ids_are_independent_of_broadcast_size(
    odd, as_if_large, vocabulary, ids_of, broadcast_bytes
):
    encoded_df = bpe.encode(odd, vocabulary, broadcast_bytes=broadcast_bytes)
    actual = [(row.doc_id, row.ids) for row in encoded_df.collect()]
    assert sorted(actual, key=str) == sorted(
        ((n, ids_of(t)) for n, t in EDGE_CASE_ROWS), key=str
    )


def test_shuffle_preserves_small_and_large_ranks(spark, vocabulary, ids_of):
    text = " ".join(map(str, range(20_000)))
    assert bpe.encode(
        make_numbered_documents(spark, [text]), vocabulary
    ).first().ids == ids_of(text)


def test_texts_with_duplicate_keys_are_encoded_separately(spark, vocabulary, ids_of):
    texts = [prose(seed) for seed in range(4)]
    df = documents(spark, list(zip([None, None, 1, 1], texts)))
    encoded_df = bpe.encode(df, vocabulary, broadcast_bytes=0)
    assert sorted(row.ids for row in encoded_df.collect()) == sorted(map(ids_of, texts))


def test_texts_with_duplicate_keys_and_hash_collision_are_encoded_separately(
    spark, vocabulary, ids_of
):
    texts = spark.sql("""
        SELECT collect_list(text) AS texts FROM (SELECT md5(string(id)) AS text FROM range(300000))
        GROUP BY hash(text) HAVING count(*) > 1""").first().texts
    df = documents(spark, [(None, text) for text in texts])
    encoded_df = bpe.encode(df, vocabulary, broadcast_bytes=0)
    assert sorted(row.ids for row in encoded_df.collect()) == sorted(map(ids_of, texts))


@pytest.mark.parametrize("keys", [(1, 2), (1, None)])
def test_rare_words_are_joined_back_on_unique_keys(spark, vocabulary, ids_of, keys):
    df = documents(spark, [(key, prose(str(key))) for key in keys])
    encoded_df = bpe.encode(df, vocabulary, broadcast_bytes=0)
    assert dict(encoded_df.collect()) == {key: ids_of(prose(str(key))) for key in keys}


def test_edge_case_rows_round_trip(odd, vocabulary):
    decoded_df = bpe.decode(bpe.encode(odd, vocabulary), vocabulary)
    assert collect_sorted_tuples(decoded_df["doc_id", "text"]) == collect_sorted_tuples(
        odd["doc_id", "text"].fillna("")
    )
    assert_passed_through(decoded_df, "ids")


def test_decode_matches_tokenizers_library_for_all_ids(spark, vocabulary, tokenizer):
    id_lists = [list(range(start, start + 9)) for start in range(0, 50_270, 9)]
    cases = [*enumerate(id_lists), (-1, None), (-2, [64, None])]
    df = spark.createDataFrame(cases, "n int, ids array<int>")
    decoded_df = bpe.decode(df, vocabulary)
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_sorted_tuples(decoded_df) == [
        (-2, "a"),
        (-1, ""),
        *enumerate(expected),
    ]
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_handles_empty_input(empty, vocabulary):
    assert bpe.decode(bpe.encode(empty, vocabulary), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
