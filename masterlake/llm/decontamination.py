"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li 2002).

A seed is the hash of the words selected by a mask, where a zero skips a position. Documents are joined to benchmark
items on their seeds, and each hit is verified by comparing its context. The masks are *lossless* (Kucherov, Noé and
Roytberg 2005): for any placement of substitutions in a window, at least one mask fits the window and avoids them all.
The result is therefore identical to comparing every document window with every benchmark item window.

Templates shared by many items produce *hot* seeds, where each hit would fan out to all of those items. The windows
around such hits are instead joined to the item windows on one key per combination of ignored positions.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.llm.columns import (
    document_key,
    index_range,
    let,
    find_all_matches,
    unique_column_name,
)
from masterlake.operators.frames import union_all, with_columns_evaluated_once
from masterlake.operators.skew import skew_aware_join
from masterlake.storage.scratch import StagingArea, materialize

# Matching ignores case, punctuation and whitespace.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Split texts into overlapping segments with this many seed start positions to bound row size.
_SEGMENT_WORDS = 256
# Approximate size ratio of an index row (seed plus context) to the seed hash alone.
_BARE_SEEDS_PER_ROW = 16
# A seed with more index entries than this is hot. The threshold affects only the join strategy, not the result.
_CROWD = 256


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: ``window`` aligned words, of which at most ``substitutions`` differ.

    An item shorter than the required number of matching words must match in full. Items shorter than
    ``min_item_words`` are ignored because such phrases can occur by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 7
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if self.min_item_words < self.shortest_mask:
            raise ValueError("no mask fits into an item of min_item_words")
        mask_placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in mask_placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def margin(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_mask


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Add ``contaminated``, the best window's ``matched_words`` and the smallest matching ``item_id`` to each row.

    ``benchmark`` must have ``item_id`` and ``text``. Clean rows get false, 0 and null. Null and empty texts on either
    side never match. Rows are keyed by id and text, so those with null or duplicate ids are evaluated on their own text.
    The new columns replace input columns of the same names. Broadcasts are capped at ``broadcast_rows`` rows, or
    roughly the equivalent size for seed-only tables.
    """
    key_column = unique_column_name(docs, "key")
    match_column = unique_column_name(docs, "found")
    keyed = docs.withColumn(key_column, document_key(id_column, text_column))
    contaminated = _find_contaminated_documents(
        keyed.select(key_column, text_column),
        benchmark,
        overlap or OverlapConfig(),
        broadcast_rows,
    )
    result_columns = {
        "contaminated": F.col(match_column).isNotNull(),
        "matched_words": F.coalesce(F.col(match_column)["matched_words"], F.lit(0)),
        "item_id": F.col(match_column)["item_id"],
    }
    return (
        keyed.join(contaminated.toDF(key_column, match_column), key_column, "left")
        .withColumns(result_columns)
        .drop(key_column, match_column)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    key_column = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_column, document_key(id_column, text_column))
    contaminated = _find_contaminated_documents(
        keyed.select(key_column, text_column),
        benchmark,
        overlap or OverlapConfig(),
        broadcast_rows,
    )
    return keyed.join(
        contaminated.select(F.col("owner").alias(key_column)), key_column, "anti"
    ).drop(key_column)


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, broadcast_rows: int
) -> DataFrame:
    """Return each contaminated document's key (``owner``) and match (``found``), with a broadcast hint if small."""
    staging = StagingArea(docs.sparkSession)
    index, seed_count = staging.store_and_count(_build_seed_index(benchmark, overlap))
    hot_seeds = (
        index.groupBy("seed").count().where(F.col("count") > _CROWD).select("seed")
    )
    if hot_seeds.isEmpty():
        verified = _compared_hits(
            docs, index, seed_count, overlap, broadcast_rows
        ).where("matched_words >= needed")
    else:
        # Keep one placeholder entry without context per hot seed, to collect its hits without join fan-out.
        hot_entries, regular_entries = (
            skew_aware_join(index, hot_seeds, ["seed"], how, row_count=seed_count)
            for how in ("semi", "anti")
        )
        pruned_index, seed_count = staging.store_and_count(
            regular_entries.unionByName(hot_seeds, allowMissingColumns=True)
        )
        scored_hits = _compared_hits(
            docs, pruned_index, seed_count, overlap, broadcast_rows
        ).drop("seed", "around_in_item")
        hits = staging.store(
            scored_hits.where("needed IS NULL OR matched_words >= needed")
        )
        hot_matches = _verify_hits_by_key(
            hits.where("needed IS NULL"), hot_entries, overlap
        )
        verified = (
            hits.where("needed IS NOT NULL")
            .select(hot_matches.columns)
            .union(hot_matches)
        )
    match_summary = F.struct(
        F.max("matched_words").alias("matched_words"), F.min("item_id").alias("item_id")
    )
    contaminated, contaminated_count = staging.store_and_count(
        verified.groupBy("owner").agg(match_summary.alias("found"))
    )
    return (
        F.broadcast(contaminated)
        if contaminated_count <= broadcast_rows
        else contaminated
    )


def _compared_hits(
    docs: DataFrame,
    index: DataFrame,
    seed_count: int,
    overlap: OverlapConfig,
    broadcast_rows: int,
) -> DataFrame:
    """Join document seeds to the index and compute ``matched_words`` for the best window of each hit."""
    seeds = _extract_seeds(docs, overlap)
    context = _seed_context(overlap).alias("around")
    if seed_count <= broadcast_rows:
        hits = seeds.join(F.broadcast(index), "seed").select(
            "owner", context, *index.columns
        )
    else:
        # Prefilter the corpus against one bounded bucket of seed hashes per pass, so that only hits are shuffled.
        n_buckets = math.ceil(seed_count / (_BARE_SEEDS_PER_ROW * broadcast_rows))
        buckets = [
            index.select("seed").where(F.pmod("seed", n_buckets) == bucket_id)
            for bucket_id in range(n_buckets)
        ]
        prefiltered = [
            seeds.join(F.broadcast(bucket), "seed", "semi").select(
                "owner", "seed", context
            )
            for bucket in buckets
        ]
        hits = skew_aware_join(
            union_all(map(materialize, prefiltered)), index, ["seed"], "inner"
        )

    # Pushing the verification into the join condition would disable whole-stage codegen for the join.
    return with_columns_evaluated_once(
        hits, matched_words=_best_window_match_count(overlap)
    )


def _verify_hits_by_key(
    hits: DataFrame, index_entries: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return ``owner``, ``matched_words`` and ``item_id`` for matching windows, avoiding pairwise comparison."""

    def explode_windows(
        df: DataFrame, context_column: str, *passthrough_columns: str
    ) -> DataFrame:
        windows = [
            F.slice(context_column, start + 1, overlap.window)
            for start in range(overlap.margin + 1)
        ]
        return df.select(
            *passthrough_columns, F.explode(F.array(*windows)).alias("words")
        ).distinct()

    item_keys = _with_match_keys(
        explode_windows(index_entries, "around_in_item", "needed", "item_id"), overlap
    )
    min_item_by_key = (
        item_keys.where("matched_words >= needed")
        .groupBy("key")
        .agg(F.min("item_id").alias("item_id"))
    )
    doc_windows = materialize(
        explode_windows(hits, "around", "owner").withColumn(
            "window", _hash_words(F.col("words"))
        )
    )
    matches = skew_aware_join(
        materialize(_with_match_keys(doc_windows.drop("owner").distinct(), overlap)),
        min_item_by_key,
        ["key"],
        "inner",
    )
    best_matches = matches.groupBy("window").agg(
        F.max("matched_words").alias("matched_words"), F.min("item_id").alias("item_id")
    )
    return skew_aware_join(
        doc_windows.drop("words"), best_matches, ["window"], "inner"
    ).drop("window")


def _with_match_keys(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Replace ``words`` with a join ``key`` and ``matched_words``, one row per set of positions that could match."""
    positions = range(overlap.window)
    ignored_sets = [
        ignored
        for count in range(overlap.substitutions + 1)
        for ignored in combinations(positions, count)
    ]
    for item_length in range(
        overlap.min_item_words, overlap.window - overlap.substitutions
    ):
        ignored_sets += [
            (*positions[:start], *positions[start + item_length :])
            for start in range(overlap.window - item_length + 1)
        ]
    bitmasks = F.lit(
        [sum(1 << pos for pos in ignored) for ignored in ignored_sets]
    ).cast("array<long>")
    masked_words = F.transform(
        "words", lambda word, i: F.when(F.getbit("ignored", i) == 1, "").otherwise(word)
    )
    return (
        with_columns_evaluated_once(
            windows.withColumn("ignored", F.explode(bitmasks)), blanked=masked_words
        )
        .where(F.forall("blanked", lambda word: word.isNotNull()))
        .withColumns(
            {
                "key": _hash_words(F.col("blanked")),
                "matched_words": F.size(F.array_remove("blanked", "")),
            }
        )
        .drop("words", "ignored", "blanked")
    )


def _hash_words(words: Column) -> Column:
    return F.unhex(F.md5(F.array_join(words, " ", "")))


def _build_seed_index(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Index the benchmark seeds with their context, deduplicating entries shared by multiple items."""
    mask_length = F.lit([len(mask) for mask in overlap.masks])[F.col("mask")]
    mask_fits = F.col("start") + overlap.margin + mask_length <= F.size("words")
    required_matches = F.least("n_words", F.lit(overlap.window - overlap.substitutions))
    return (
        _extract_seeds(benchmark.select("item_id", "text"), overlap)
        .where(mask_fits & (F.col("n_words") >= overlap.min_item_words))
        .groupBy(
            "seed",
            _seed_context(overlap).alias("around_in_item"),
            required_matches.alias("needed"),
        )
        .agg(F.min("owner").alias("item_id"))
    )


def _extract_seeds(texts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Explode (key, text) rows into one ``seed`` per ``start`` and ``mask`` in each segment of ``words``.

    Each segment is prefixed with the preceding ``overlap.margin`` words, padded with nulls at the start of a text.
    """
    padding = F.array_repeat(F.lit(None).cast("string"), overlap.margin)
    tokenized = texts.toDF("owner", "text").select(
        "owner",
        F.concat(padding, find_all_matches(F.lower("text"), _TOKEN_PATTERN)).alias(
            "all"
        ),
    )
    n_words = F.size("all") - overlap.margin
    segment = F.slice(
        "all", F.col("first") + 1, overlap.margin + _SEGMENT_WORDS + overlap.window - 1
    )
    n_starts = F.least(
        F.lit(_SEGMENT_WORDS),
        F.size("words") - overlap.margin - overlap.shortest_mask + 1,
    )
    hashes = [
        F.xxhash64(
            F.lit(mask_id),
            *[
                F.get("words", F.col("start") + overlap.margin + offset)
                for offset in _mask_offsets(mask)
            ],
        )
        for mask_id, mask in enumerate(overlap.masks)
    ]
    return (
        tokenized.select(
            "*",
            F.explode(F.sequence(F.lit(0), n_words, F.lit(_SEGMENT_WORDS))).alias(
                "first"
            ),
        )
        .select("owner", n_words.alias("n_words"), segment.alias("words"))
        .select("*", F.explode(index_range(n_starts)).alias("start"))
        .select("*", F.posexplode(F.array(*hashes)).alias("mask", "seed"))
    )


def _seed_context(overlap: OverlapConfig) -> Column:
    """Return the words spanned by all windows that can contain the seed."""
    return F.slice("words", F.col("start") + 1, overlap.margin + overlap.window)


def _best_window_match_count(overlap: OverlapConfig) -> Column:
    def max_match_count(match_flags: Column) -> Column:
        windows = [
            F.slice(match_flags, start + 1, overlap.window)
            for start in range(overlap.margin + 1)
        ]
        return F.array_max(
            F.array(*[F.size(F.array_remove(window, False)) for window in windows])
        )

    return let(
        F.zip_with(
            "around", "around_in_item", lambda a, b: F.coalesce(a == b, F.lit(False))
        ),
        max_match_count,
    )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]
