"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol ratios differ between German and English, or between news and forums. Quartiles are
therefore estimated per group with mergeable quantile sketches (Spark's ``percentile_approx``), and a document fails
if a ratio falls outside Tukey's outer fences. Unlike a fixed percentile, these bounds reject nothing in a clean group.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.llm.columns import (
    WORD_PATTERN,
    document_key,
    index_range,
    let,
    find_all_matches,
    unique_column_name,
    expand_struct,
)
from masterlake.operators.skew import broadcast_or_salted_join
from masterlake.storage.scratch import StagingArea


class QualityRule(NamedTuple):
    """An outlier rule on the ratio of two counts. ``least_spread`` is a floor on the interquartile range (IQR)."""

    count: str
    per: str
    least_spread: float
    two_sided: bool = False


GROUP_COLUMNS = ("lang", "source")
RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.6, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.03),
    "capitals": QualityRule("n_capitals", "word_chars", 0.05),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.1),
}
_SKETCH_ACCURACY = 2_000
_LOW_BITS = 2**31 - 1


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts for the full text, all 0 for null. Words split on ASCII whitespace and lines on LF.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a word trigram that occurs more than once.
    """

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(full_text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": F.regexp_count(full_text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    full_text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(
        F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        find_all_matches(full_text, WORD_PATTERN),
        lambda words: let(
            non_blank_lines, lambda lines: build_counts(full_text, words, lines)
        ),
    )


def judge_quality(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    rules: Mapping[str, QualityRule] = RULES,
    *,
    text_column: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    reach: float = 3.0,
    min_group: int = 30,
) -> DataFrame:
    """Replace each row's text with its ``text_counts`` and add ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words (null counts as 0), or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. It fails one of ``rules`` if the ratio is more than
    ``reach`` IQRs outside its group's quartiles. Groups with fewer than ``min_group`` texts fall back to the bounds of
    their parent group, formed by dropping the last grouping column. Null is a regular group value, and duplicate rows
    are counted separately.

    New columns replace input columns of the same names; others are preserved. Empty input returns no rows. The texts
    are read once and never shuffled.
    """
    staging = StagingArea(docs.sparkSession)
    counts = staging.store(
        expand_struct(docs, text_counts(text_column)).drop(text_column)
    )
    group_column = unique_column_name(counts, "group")
    bounds_column = unique_column_name(counts, "fences")
    bounds = fit_outlier_bounds(counts, groups, rules, reach, min_group).toDF(
        group_column, bounds_column
    )
    staged_bounds, group_count = staging.store_and_count(bounds)
    joined = broadcast_or_salted_join(
        counts.withColumn(group_column, F.struct(*groups)),
        staged_bounds,
        [group_column],
        group_count * len(rules),
    )

    def flag_violation(name: str) -> Column:
        return F.when(
            ~_ratio(rules[name]).between(
                F.col(bounds_column)[name]["low"], F.col(bounds_column)[name]["high"]
            ),
            name,
        )

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    failed_rules = F.array_compact(F.array(*map(flag_violation, rules)))
    result_columns = {
        "base_failed": base_failed,
        "failed_rules": failed_rules,
        "kept": ~base_failed & (F.size(failed_rules) == 0),
    }
    return joined.withColumns(result_columns).drop(group_column, bounds_column)


def drop_low_quality(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: object,
) -> DataFrame:
    """Return the input rows that pass ``judge_quality`` with the given options, unchanged and including their text."""
    key_column = unique_column_name(docs, "key")
    keyed = docs.withColumn(
        key_column, F.struct(document_key(id_column, text_column), *groups)
    )
    evaluated = judge_quality(
        keyed.select(key_column, text_column, *groups),
        groups,
        text_column=text_column,
        **options,
    )
    failed_keys, failed_count = StagingArea(docs.sparkSession).store_and_count(
        evaluated.where("NOT kept").select(key_column).distinct()
    )
    return broadcast_or_salted_join(
        keyed, failed_keys, [key_column], failed_count, "anti"
    ).drop(key_column)


def fit_outlier_bounds(
    counts: DataFrame,
    groups: Sequence[str],
    rules: Mapping[str, QualityRule],
    reach: float,
    min_group: int,
) -> DataFrame:
    """Aggregate ``text_counts`` into one row per ``group``, with each rule's ``low`` and ``high`` bounds in ``fences``.

    Each task builds quantile sketches locally and only the sketches are shuffled, so large groups do not cause skew.
    """

    def compute_bounds(rule: QualityRule) -> Column:
        quartiles = F.percentile_approx(_ratio(rule), [0.25, 0.75], _SKETCH_ACCURACY)
        margin = reach * F.greatest(
            quartiles[1] - quartiles[0], F.lit(rule.least_spread)
        )
        low = quartiles[0] - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))

    def fit_level(depth: int) -> DataFrame:
        bounds = F.struct(
            *[compute_bounds(rule).alias(name) for name, rule in rules.items()]
        )
        use_group_bounds = (F.count_if(F.col("n_words") > 0) >= min_group) | F.lit(
            depth == 1
        )
        keys = [
            F.struct(*groups[:level]).alias(f"group_{level}")
            for level in range(max(depth - 1, 1), depth + 1)
        ]
        return counts.groupBy(*keys).agg(
            F.when(use_group_bounds, bounds).alias(f"fences_{depth}")
        )

    depths = range(len(groups), 0, -1)
    levels = reduce(
        lambda acc, depth: acc.join(fit_level(depth), f"group_{depth}"),
        depths[1:],
        fit_level(len(groups)),
    )
    effective_bounds = F.coalesce(*[f"fences_{depth}" for depth in depths])
    return levels.select(
        F.col(f"group_{len(groups)}").alias("group"), effective_bounds.alias("fences")
    )


def _ratio(rule: QualityRule) -> Column:
    return F.try_divide(rule.count, rule.per)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to find candidates, then compare text to rule out collisions."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.xxhash64(*get_trigram(start)).bitwiseAND(~_LOW_BITS).bitwiseOR(start)

    def resolve_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(_LOW_BITS).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    candidates = _filter_duplicate_keys(
        F.transform(index_range(F.size(words) - 2), pack_hash_and_start),
        lambda entry: entry.bitwiseAND(~_LOW_BITS),
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, resolve_trigram), lambda entry: entry["run"]
    )
    covered_positions = F.flatten(
        F.transform(
            duplicates, lambda entry: F.sequence(entry["start"], entry["start"] + 2)
        )
    )
    return F.size(F.array_distinct(covered_positions))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose ``key`` occurs more than once. The key must be a prefix of the entries' sort order."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
