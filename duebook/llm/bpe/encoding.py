"""Encode documents to token ids and decode them back to text, without a shuffle.

Rows are processed independently, regardless of id. Long texts are processed in chunks and never
truncated. Null text and null token ids are treated as empty. Empty input produces empty output.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.bpe.transducer import (
    DecoderTables,
    EncoderTables,
    StreamDecoder,
    StreamEncoder,
)
from duebook.llm.bpe.vocabulary import read_vocabulary, resolve_tokenizer_path
from duebook.llm.corpus import doc_id, read_documents
from duebook.llm.workers import release_memory, share, valid_utf8_text

WORD_VOCABULARY = "word_bpe_49k.json"

_CHUNK_SIZE = 1 << 14
_OUTPUT_BATCH_ITEMS = 1 << 19


def encode(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return `doc_id` and `token_ids`, matching `tokenizers` without added special tokens."""
    tables = EncoderTables(read_vocabulary(tokenizer_path))
    return _map_in_batches(
        docs, valid_utf8_text(), partial(_encode, tables), "token_ids array<int>"
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str | Path, readable: bool = False
) -> DataFrame:
    """Decode `token_ids` and return `doc_id` and `decoded`. See `DecoderTables` for `readable`."""
    tables = DecoderTables(read_vocabulary(tokenizer_path), readable)
    ids = F.coalesce(F.array_compact(F.col("token_ids").cast("array<int>")), F.array())
    return _map_in_batches(encoded_df, ids, partial(_decode, tables), "decoded string")


def round_trip(
    docs: DataFrame, tokenizer_path: str | Path, readable: bool = False
) -> DataFrame:
    """Encode and decode in a single pass, returning doc_id, token_ids and decoded."""
    vocabulary = read_vocabulary(tokenizer_path)
    func = partial(
        _round_trip, EncoderTables(vocabulary), DecoderTables(vocabulary, readable)
    )
    return _map_in_batches(
        docs, valid_utf8_text(), func, "token_ids array<int>, decoded string"
    )


def _feed_in_chunks(feed: Callable, items: Sequence) -> list:
    starts = range(0, max(len(items), 1), _CHUNK_SIZE)
    return [
        feed(items[start : start + _CHUNK_SIZE], start == starts[-1])
        for start in starts
    ]


def _encode(tables: EncoderTables, text: str) -> tuple[np.ndarray]:
    return (np.concatenate(_feed_in_chunks(StreamEncoder(tables).feed, text)),)


def _decode(tables: DecoderTables, ids: np.ndarray) -> tuple[str]:
    return ("".join(_feed_in_chunks(StreamDecoder(tables).feed, ids)),)


def _round_trip(
    there: EncoderTables, back: DecoderTables, text: str
) -> tuple[np.ndarray, str]:
    (ids,) = _encode(there, text)
    return ids, *_decode(back, ids)


def _map_in_batches(
    df: DataFrame, input_col: Column, func: Callable, output_ddl: str
) -> DataFrame:
    """Apply `func` to `input_col` per row. Output is larger than input, so emit small batches."""
    shared_func = share(df.sparkSession, func)
    schema = StructType.fromDDL(f"doc_id long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            results, item_count = [], 0
            for row_number, (key, value) in enumerate(
                zip(batch[0].to_pylist(), batch[1]), 1
            ):
                is_list = isinstance(value, pa.ListScalar)
                result = shared_func.value(
                    value.values.to_numpy() if is_list else value.as_py()
                )
                results.append((key, *result))
                item_count += sum(map(len, result))
                if item_count >= _OUTPUT_BATCH_ITEMS or row_number == batch.num_rows:
                    yield pa.record_batch(
                        list(map(list, zip(*results))), schema=arrow_schema
                    )
                    results, item_count = [], 0

    return df.select(doc_id(), input_col.alias("source")).mapInArrow(
        process_batches, schema
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_VOCABULARY)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
