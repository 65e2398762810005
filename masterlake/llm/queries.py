"""Query entry points for the corpus operators. Each takes ``(spark, data_dir)``; long outputs are reduced to digests."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.llm.bpe import encode_documents
from masterlake.llm.decontamination import flag_contamination
from masterlake.llm.kernels import encode_utf8
from masterlake.llm.language import identify_languages, train_language_model
from masterlake.llm.quality import judge_quality
from masterlake.llm.secret_scan import KINDS, PATTERN_KINDS, find_secrets
from masterlake.llm.sharding import assign_shards, shard_for_key
from masterlake.llm.simhash import near_duplicate_groups
from masterlake.llm.substrings import remove_repeated_passages
from masterlake.llm.tables import (
    held_out,
    read_corpus_table,
    read_repartitioned_documents,
)
from masterlake.llm.toxicity import score_toxicity, train_toxicity_model
from masterlake.llm.vocabulary import load_vocabulary

SHARD_WEIGHTS = (1.0,) * 8
# DuckDB SQL reference implementation of ``repeated_passages``, for cross-checking. It shares no code with the Spark job.
REPEATED_PASSAGES_SQL = (
    files(__package__) / "sql" / "repeated_passages.sql"
).read_text(encoding="utf-8")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, and report its shard after a ninth is added."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    rebalanced_shard = shard_for_key("doc_id", (*SHARD_WEIGHTS, 1.0))
    sharded = assign_shards(
        doc_sizes, "doc_id", SHARD_WEIGHTS, shuffle_by=["text_crc32"]
    )
    return sharded.select(
        *doc_sizes.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that repeat in the corpus, and summarize each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        window=35,
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and its results for the base rules and its language and source's rules."""
    evaluated = judge_quality(_load_documents(spark, data_dir, "lang", "source"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    model = train_language_model(
        _load_documents(spark, data_dir, "lang").where(~held_out())
    )
    predictions = identify_languages(_load_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with dictionaries trained on the labelled documents that are not held out."""
    docs = _load_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a 13-word window of a benchmark item with at most two substitutions."""
    flagged = flag_contamination(
        _load_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        _load_documents(spark, data_dir), load_vocabulary(), round_trip=True
    )
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the spans matching known patterns, and all spans.

    A span covers the full pattern match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    *pattern_counts, random_count = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    digest = F.sha2(serialize_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
        "base_sha256"
    )
    scanned = find_secrets(
        _load_documents(spark, data_dir), load_vocabulary(), whole_assignments=True
    )
    return scanned.select(
        "doc_id",
        *pattern_counts,
        digest,
        serialize_spans(F.col("secrets")).alias("spans"),
        random_count,
    )


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_repartitioned_documents(spark, data_dir).select(
        "doc_id", "text", *extra_columns
    )
