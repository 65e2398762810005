"""Convert raw documents to token ids in five stages. Each stage writes Parquet output that the next stage reads.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

All stages except the last preserve their input columns, regardless of column names. Empty input produces empty
output, and null ids, languages and sources are treated as regular values.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.llm.bpe import encode_documents
from masterlake.llm.decontamination import drop_contaminated
from masterlake.llm.language import drop_unidentified, train_language_model
from masterlake.llm.secret_scan import redact_secrets
from masterlake.llm.simhash import drop_near_duplicates
from masterlake.llm.tables import (
    held_out,
    read_corpus_table,
    read_repartitioned_documents,
)
from masterlake.llm.vocabulary import load_vocabulary
from masterlake.session import build_session
from masterlake.storage.scratch import StagingArea

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language better than chance."""
    _limit_arrow_batch_size(spark)
    return drop_unidentified(docs, train_language_model(docs.where(~held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group and a single copy of identical rows."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with redaction markers and update ``n_chars`` for modified texts. No documents are dropped."""
    _limit_arrow_batch_size(spark)
    return redact_secrets(
        docs,
        load_vocabulary(),
        length_column="n_chars" if "n_chars" in docs.columns else None,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a round-trip check flag. Null text yields no token ids."""
    _limit_arrow_batch_size(spark)
    encoded = encode_documents(docs, load_vocabulary(), round_trip=True)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("decodes_to_text", is_lossless).drop("text", "decoded")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Batches sent to Python are off-heap, and Spark's default suits narrower rows."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "6m")


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is deleted once the next one is written."""
    docs = read_repartitioned_documents(spark, sf_dir)
    previous_staging = None
    for _, stage in STAGES:
        staging = StagingArea(spark)
        docs = staging.store(stage(spark, docs, sf_dir))
        if previous_staging:
            previous_staging.clear()
        previous_staging = staging
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
