import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, main, run, run_with_checkpoints
from duebook.llm.bpe.encoding import WORD_VOCABULARY
from duebook.llm.bpe.vocabulary import resolve_tokenizer_path
from tests.llm.samples import (
    mutate_text,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of

SCHEMA = "doc_id long, source string, text string"
CLEAN_DOCS = [(n, "b" if n else "a", generate_prose(n, 100)) for n in range(20)]
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (n, "b", generate_prose(n, 100).upper().replace(" ", "!! ")) for n in range(20, 26)
]


@pytest.fixture
def data_dir(tmp_path):
    labels = {"doc_id": range(5, 24), "quality": [int(n < 20) for n in range(5, 24)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    duplicates = [
        (30, "a", CLEAN_DOCS[1][2].replace(" ", "  ", 1)),
        (31, "a", mutate_text(CLEAN_DOCS[2][2], 1, 1)),
    ]
    table(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + duplicates, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    encoded_rows = rows_of(run(spark, data_dir))

    ids = [row["doc_id"] for row in encoded_rows]
    assert (
        set(ids) <= set(range(20))
        and ids.count(0) == 3
        and 15 <= len(ids) == len(set(ids)) + 2
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_VOCABULARY)))
    assert all(
        r["token_ids"] == tokenizer.encode(CLEAN_DOCS[r["doc_id"]][2]).ids
        for r in encoded_rows
    )


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, data_dir, monkeypatch, capsys
):
    table(spark, CLEAN_DOCS + CLEAN_DOCS[:5], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    out_dir = f"{data_dir}/out"
    dedup_stage = STAGES[1]
    encoding_stage = STAGES[-1]

    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.where("assert_true(doc_id < 15, 'stopped') IS NULL")

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [dedup_stage, (encoding_stage[0], fail_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        run_with_checkpoints(spark, data_dir, out_dir)

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [(dedup_stage[0], fail_stage), encoding_stage]
    )
    main([data_dir, out_dir])
    stage_paths = run_with_checkpoints(spark, data_dir, out_dir)
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines == [
        f"{name}: 20 rows in {path}" for name, path in stage_paths.items()
    ]
    encoded_rows = rows_of(spark.read.parquet(stage_paths["bpe_encoding"]))
    assert sorted(row["doc_id"] for row in encoded_rows if row["token_ids"]) == [
        *range(20)
    ]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    edge_case_rows = [
        (40, None, None),
        (41, "a", ""),
        (None, None, CLEAN_DOCS[6][2]),
        CLEAN_DOCS[7],
    ]
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *edge_case_rows,
        (42, "c", generate_prose(0, 20_000)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    result = rows_of(stage(spark, docs_df, data_dir))

    ids = [row["doc_id"] for row in result]
    assert ids.count(None) == {"exact_dedup": 0, "mixing": 3}.get(name, 1)
    assert ids.count(7) == {"exact_dedup": 1, "mixing": 6}.get(name, 2)
    if name != "bpe_encoding":
        input_rows = rows_of(docs_df)
        assert all(row in input_rows for row in result)
    assert rows_of(stage(spark, docs_df.limit(0), data_dir)) == []
