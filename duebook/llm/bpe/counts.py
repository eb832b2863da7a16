"""Token counting with a fast path: most pre-tokens are a single token and need no BPE merges."""

from functools import cache
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bpe.pretokens import split_into_chunks
from duebook.llm.bpe.vocabulary import (
    PreTokenCache,
    Vocabulary,
    read_vocabulary,
    resolve_tokenizer_path,
)
from duebook.llm.corpus import doc_id, read_documents, text_or_empty
from duebook.llm.workers import apply_text_udf

_CHUNK_CHARS = 1 << 16
# About 70 MB per worker.
_MAX_CACHE_ENTRIES = 690_000


@cache
def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary strings that encode to a single token, verified by running the merges.

    Vocabulary membership is not enough: a higher-priority merge may segment the string differently.
    """
    strings = {
        content.decode(errors="ignore") for content in vocabulary.contents.values()
    }
    return frozenset(
        string for string in strings if len(vocabulary.merge(string.encode())) == 1
    )


class TokenCounter:
    """Counts tokens, skipping BPE merges for pre-tokens known to encode to a single token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        known_counts = dict.fromkeys(whole_tokens(vocabulary), 1)
        self._counts = PreTokenCache(
            self._count_by_merging, known_counts, _MAX_CACHE_ENTRIES
        )

    def __call__(self, text: str) -> int:
        splitter = self._vocabulary.splitter
        parts = self._vocabulary.split_at_specials(text)
        count = len(parts) // 2
        for chunk in chain.from_iterable(
            split_into_chunks(part, _CHUNK_CHARS) for part in parts[::2]
        ):
            count += sum(
                map(
                    self._counts.__getitem__, splitter.pieces(splitter.normalize(chunk))
                )
            )
        return count

    def _count_by_merging(self, pretoken: str) -> int:
        ids, _ = self._vocabulary.settle(pretoken.encode(), is_whole=True)
        return len(ids)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, limit: int = 1024
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) for each row.

    Counts match `tokenizers` without added special tokens; a special token that appears in the text
    counts as one. Rows are counted independently, regardless of id, and long texts are not
    truncated. Null and empty texts count as 0. Empty input produces empty output.
    """
    counter = TokenCounter(read_vocabulary(tokenizer_path))
    return docs.select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        apply_text_udf(docs.sparkSession, counter, "long").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over 1,024 tokens."""
    return count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path("byte_bpe_50k.json")
    )
