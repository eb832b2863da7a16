"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Null,
empty, long and duplicate rows are handled by the underlying operators, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bpe.encoding import WORD_VOCABULARY, round_trip
from duebook.llm.bpe.vocabulary import resolve_tokenizer_path
from duebook.llm.corpus import read_corpus, read_documents
from duebook.llm.exact_dedup import create_temp_index
from duebook.llm.mixing import MixtureSpec
from duebook.llm.near_dedup import drop_near_duplicates
from duebook.llm.quality import train_classifier
from duebook.session import get_session
from duebook.sources.filesystem import Location, ManagedFolder
from duebook.sources.scratch import materialize, short_lived_folders


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on labelled documents. No-op without labels."""
    return train_classifier(docs, read_corpus(spark, sf_dir, "labels")).drop_poor(docs)


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the lowest id. Null counts as empty."""
    return create_temp_index(spark).drop_copies(docs)


def keep_one_per_near_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to weights 5, 2 and 1. Upsampled rows keep their id."""
    return MixtureSpec().apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and decoded_sha256 per row. Null text counts as empty."""
    return round_trip(docs, resolve_tokenizer_path(WORD_VOCABULARY)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_per_text),
    ("near_dedup", keep_one_per_near_group),
    ("mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, str]:
    """Like `run`, but checkpoint each stage under `out_dir` and return the paths by stage name.

    A stage is complete once its `<stage>.done` marker points to its output directory. A rerun after
    a crash resumes from the first incomplete stage and never reads partial output. Input changes
    are not detected and require a new `out_dir`. Temporary files are deleted after each stage.
    """
    root = Location(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    paths = {}
    for name, stage in STAGES:
        marker = f"{name}.done"
        if not (root / marker).exists():
            stage_dir = ManagedFolder(root, name)
            with short_lived_folders():
                stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.uri)
            root.create_text(marker, stage_dir.name)
        paths[name] = (root / (root / marker).read_text()).uri
        docs = spark.read.parquet(paths[name])
    return paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="where the stages' tables go; name it again to resume"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    for name, path in run_with_checkpoints(
        spark, options.data_dir, options.out_dir
    ).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
