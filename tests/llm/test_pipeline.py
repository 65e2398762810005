import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from masterlake.llm.bpe import decode_ids
from masterlake.sources.datasets import table_path
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_TEXTS = {n: generate_text(n, 400, ("en", "de")[n % 2]) for n in range(12)} | {
    12: generate_text("long", 50_000)
}
# The password is a dummy value for testing.
DIRTY_TEXTS = {
    20: None,
    21: "12 345",
    22: CLEAN_TEXTS[0],
    23: f"{CLEAN_TEXTS[12].upper()} more",
    24: f"{generate_text('leak', 100)} {BENCHMARK_ITEM}",
    25: f"{generate_text('key', 100)} password = hunter22",
}


def write_tables(spark, data_dir, texts):
    rows = [
        (n, text, ("en", "de")[n < 12 and n % 2], None, len(text or ""))
        for n, text in texts
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit("extra") for name in ("score", "key", "fingerprint")}
    )
    docs_df.write.parquet(table_path(data_dir, "documents"))
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        table_path(data_dir, "benchmark")
    )
    return docs_df


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    docs_df = write_tables(
        spark, tmp_path, [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items()]
    )
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], [{20, 21}, {22, 23}, {24}, set()], strict=True
    ):
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        rows = result_df.collect()
        assert {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in rows
        } == removed_ids
        docs_df = spark.createDataFrame(rows, result_df.schema)


def test_tokens_decode_to_cleaned_corpus(spark, tmp_path, vocabulary):
    write_tables(
        spark,
        tmp_path,
        [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (3, CLEAN_TEXTS[3])],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_text = decode_ids("token_ids", vocabulary).cast("string")
    expected = CLEAN_TEXTS | {25: f"{generate_text('key', 100)} password = [REDACTED]"}
    assert_same_rows(
        result_df.select("doc_id", decoded_text, "n_chars", "decodes_to_text", "key"),
        [(n, text, len(text), True, "extra") for n, text in expected.items()],
    )


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_corpus_without_text_returns_no_rows(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
