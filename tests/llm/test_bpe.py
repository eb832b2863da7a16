import json
import random
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm.bpe.counts import (
    TokenCounter,
    count_tokens,
    token_counts,
    whole_tokens,
)
from duebook.llm.bpe.encoding import decode, encode, round_trip, token_round_trip
from duebook.llm.bpe.pretokens import split_into_chunks
from duebook.llm.bpe.transducer import (
    DecoderTables,
    EncoderTables,
    StreamDecoder,
    StreamEncoder,
)
from duebook.llm.bpe.vocabulary import (
    PreTokenCache,
    Vocabulary,
    read_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.samples import documents, generate_prose, table
from tests.support import assert_same_rows, rows_of

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

FRAGMENTS = [
    *"'srevltd!a1 \n\t",
    *(
        "'re",
        "'ll",
        "'S",
        "    ",
        "....",
        "aaaaaaa",
        "12345",
        "Straße",
        "ΟΔΟΣ",
        "İ",
        "日本語",
        "😀",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "</w>"),
    *map(
        chr,
        (
            0,
            0x1C,
            0x85,
            0xA0,
            0xB2,
            0x301,
            0x323,
            0x338,
            0x1100,
            0x1161,
            0x11A8,
            0x2003,
        ),
    ),
    *map(chr, (0x212B, 0xFEFF, 0x10400, 0x1D7CE)),
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (None, "no id"),
    (4, "twice <|endoftext|> naïve"),
    (4, "twice <|endoftext|> naïve"),
    (5, generate_prose(1, 30_000)),
    (6, "ab" * 30_000),
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def built(kind: type, name: str):
    return kind(read_vocabulary(resolve_tokenizer_path(name)))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def without_merges() -> dict:
    config = json.loads(resolve_tokenizer_path(BYTES).read_text(encoding="utf-8"))
    byte_vocab = {s: n for s, n in config["model"]["vocab"].items() if n < 256}
    config["model"]["vocab"] = byte_vocab
    return config | {"added_tokens": []}


def make_small_vocabulary(merges: list[tuple[str, str]]) -> Vocabulary:
    model = without_merges()["model"]
    token_to_id = model["vocab"] | {
        left + right: 256 + n for n, (left, right) in enumerate(merges)
    }
    return Vocabulary(
        without_merges() | {"model": model | {"vocab": token_to_id, "merges": merges}}
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None, database=None)
@given(text=edge_case_texts, step=st.integers(1, 9))
def test_counts_and_ids_match_reference_for_any_chunk_size(name, text, step):
    encoder = StreamEncoder(built(EncoderTables, name))
    encoded_chunks = [
        encoder.feed(text[start : start + step]) for start in range(0, len(text), step)
    ]
    expected = encode_with_reference(name, text)
    assert (
        np.concatenate([*encoded_chunks, encoder.feed("", True)]).tolist() == expected
    )
    counter = built(TokenCounter, name)
    assert (
        counter(text)
        == sum(map(counter, split_into_chunks(text, step)))
        == len(expected)
    )


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_unicode_classification_and_normalization_match_reference(name):
    sampled_code_points = [*range(0x300, 0xD800, 7), *range(0xE000, 0x34000, 31)]
    for code_points in (range(0x300), sampled_code_points):
        text = "".join(f"a{chr(code_point)}1 " for code_point in code_points)
        ids = StreamEncoder(built(EncoderTables, name)).feed(text, True)
        assert ids.tolist() == encode_with_reference(name, text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize("letters", ["etaoinsh", "a", "-=.", " ", "éß日"])
def test_encodes_very_long_word_in_constant_memory(name, letters):
    text = "".join(random.Random(0).choices(letters, k=20_000))
    tables = built(EncoderTables, name)
    encoder, ids = StreamEncoder(tables), []
    for start in range(0, len(text), 50):
        ids += encoder.feed(text[start : start + 50]).tolist()
        assert encoder.held <= 2 * tables.vocabulary.lookahead + 30 < 5000
    assert ids + encoder.feed("", True).tolist() == encode_with_reference(name, text)


def test_lookahead_equals_merge_chain_length():
    vocabulary = make_small_vocabulary([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")])
    assert vocabulary.lookahead == 4
    assert vocabulary.merge(b"abcd")[0] != vocabulary.merge(b"abcde")[0]


def test_later_input_does_not_change_tokens_before_lookahead_window():
    rng = random.Random(0)
    for _ in range(40):
        tokens, merges = ["a", "b"], []
        while len(merges) < 5:
            if "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
                tokens.append("".join(pair))
                merges.append(pair)
        tables = EncoderTables(make_small_vocabulary(merges))
        encoder, text = StreamEncoder(tables), "".join(rng.choices(tokens, k=300))
        ids = [
            *(n for char in text for n in encoder.feed(char)),
            *encoder.feed("", True),
        ]
        assert ids == tables.vocabulary.merge(text.encode())


def test_whole_tokens_excludes_entries_unreachable_by_merges():
    vocabulary = make_small_vocabulary([("b", "c"), ("a", "b"), ("ab", "c")])
    assert {"ab", "bc"} <= whole_tokens(vocabulary) and "abc" not in whole_tokens(
        vocabulary
    )
    assert TokenCounter(vocabulary)("abc") == 2


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier tokens"):
        make_small_vocabulary([("ab", "c"), ("a", "b")])


def test_cache_eviction_keeps_preloaded_entries():
    pretoken_cache = PreTokenCache(len, {"known": 1}, capacity=4)
    assert [pretoken_cache["x" * n] for n in (1, 2, 3, 4, 99)] == [1, 2, 3, 4, 99]
    assert len(pretoken_cache) <= 4 and pretoken_cache["known"] == 1


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(90, 255) | st.integers(0, 51_000), max_size=20))
def test_incremental_decoding_matches_reference(name, ids):
    decoder = StreamDecoder(built(DecoderTables, name))
    text = "".join(decoder.feed(np.array([n])) for n in ids) + decoder.feed(
        np.empty(0, int), True
    )
    assert text == library(name).decode(ids, skip_special_tokens=False)


def test_counts_and_round_trips_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    path = resolve_tokenizer_path(BYTES)
    counts = [
        (row["doc_id"], row["n_tokens"]) for row in rows_of(count_tokens(docs_df, path))
    ]
    assert counts == [
        (doc_id, len(encode_with_reference(BYTES, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    decoded_rows = rows_of(decode(encode(docs_df, path), path))
    assert decoded_rows == [
        {"doc_id": doc_id, "decoded": text or ""} for doc_id, text in EDGE_CASE_ROWS
    ]


def test_decode_skips_null_ids_and_renders_end_of_word_as_space(spark):
    rows = [(1, None), (2, [None, -5, *encode_with_reference(WORDS, "Où   ça?")])]
    encoded_df = table(spark, rows, "doc_id long, token_ids array<int>")
    decoded_df = decode(encoded_df, resolve_tokenizer_path(WORDS), readable=True)
    assert [row["decoded"] for row in rows_of(decoded_df)] == ["", "où ça ? "]


def test_empty_input_returns_no_rows(spark):
    for operator in (count_tokens, round_trip):
        assert (
            rows_of(operator(documents(spark, []), resolve_tokenizer_path(BYTES))) == []
        )


def test_queries_match_reference_tokenizer(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected_counts = []
    expected_round_trips = []
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        key = {"doc_id": row["doc_id"]}
        num_tokens = len(encode_with_reference(BYTES, row["text"]))
        num_bytes = len((row["text"] or "").encode())
        expected_counts.append(
            key
            | {
                "n_bytes": num_bytes,
                "n_tokens": num_tokens,
                "over_limit": num_tokens > 1024,
            }
        )
        ids = encode_with_reference(WORDS, row["text"])
        texts = " ".join(map(str, ids)), library(WORDS).decode(
            ids, skip_special_tokens=False
        )
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected_round_trips.append(
            key
            | dict(zip(("ids_sha256", "decoded_sha256"), digests), n_tokens=len(ids))
        )
    assert_same_rows(token_counts(spark, str(data_dir)), expected_counts)
    assert_same_rows(token_round_trip(spark, str(data_dir)), expected_round_trips)
