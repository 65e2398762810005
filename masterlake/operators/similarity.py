"""Exact Jaccard similarity self-join on word sets, without an all-pairs comparison.

Uses prefix filtering with multi-word signatures (Wang et al., SIGMOD 2016). With words sorted by ascending global
frequency, a set can skip only a few of its words before reaching the first ``k`` it shares with a similar set. Every
combination of ``k`` words within that skip limit is a signature, so similar sets always share one, while sets that
share only boilerplate and a rare word or two do not. Large sets allow many skips, so their words are first partitioned
into classes and each signature is drawn from a single class. This keeps the signature count proportional to set size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.operators.frames import with_columns_evaluated_once
from masterlake.operators.skew import (
    find_hot_keys,
    skew_aware_join,
    salted_join,
    get_shuffle_partitions,
)
from masterlake.storage.scratch import StagingArea, materialize

# The approximate number of words a signature is chosen from, and the maximum number of them that may be skipped.
_KEY_CHOICE, _MOST_SKIPS = 8, 4


def find_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the id pairs ``a`` < ``b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``sets`` has columns ``id`` and ``words`` and is scanned several times. The sets must be distinct and non-empty.
    """
    pairs, pair_count = StagingArea(sets.sparkSession).store_and_count(
        generate_candidate_pairs(sets, threshold).distinct()
    )
    joined, min_sim = pairs, _to_fraction(threshold)
    for side in ("a", "b"):
        words = sets.selectExpr(f"id AS {side}", f"words AS words_{side}")
        joined = salted_join(
            joined, words, [side], find_hot_keys(pairs, [side], pair_count), "inner"
        )
    overlaps = with_columns_evaluated_once(
        joined, shared=F.size(F.array_intersect("words_a", "words_b")).cast("long")
    )
    intersection_size = F.col("shared")
    union_size = F.expr("size(words_a) + size(words_b) - shared")
    matches = overlaps.where(
        intersection_size * min_sim.denominator >= union_size * min_sim.numerator
    )
    return matches.select(
        "a", "b", (intersection_size / union_size).alias("similarity")
    )


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate id pairs ``a`` < ``b``, once per shared signature that passes the size and skip filters."""
    min_sim = _to_fraction(threshold)
    size = F.col("size")
    larger_size = F.col("larger")
    sorted_sets = _sort_words_by_frequency(sets)

    # A pair's signature parameters depend on its larger set, so the smaller set generates signatures for every
    # parameter combination in the range of sizes it could match.
    larger_side = sorted_sets.withColumns(
        {"larger": size, "skips": size - _ceil_product(min_sim, size)}
    ).where("skips > 0")
    candidate_sizes = F.sequence(
        size, F.floor(size * min_sim.denominator / min_sim.numerator)
    )
    boundary_sizes = F.filter(
        candidate_sizes,
        lambda n: (n == size)
        | (_signature_params(n, min_sim) != _signature_params(n - 1, min_sim)),
    )
    smaller_side = (
        sorted_sets.withColumn("larger", F.explode(boundary_sizes))
        .withColumn(
            "skips", size - _ceil_product(min_sim / (1 + min_sim), size + larger_size)
        )
        .where(F.floor(size * min_sim.denominator / min_sim.numerator) > size)
    )

    signatures = materialize(
        _keys(larger_side, min_sim).toDF("key", "a", "size_a", "unskipped_a")
    )
    joined = skew_aware_join(
        signatures,
        _keys(smaller_side, min_sim).toDF("key", "b", "size_b", "unskipped_b"),
        ["key"],
        "inner",
    )
    min_overlap = _ceil_product(
        min_sim / (1 + min_sim), F.col("size_a") + F.col("size_b")
    )
    candidates = joined.where("(size_a, a) > (size_b, b)").where(
        F.least("unskipped_a", "unskipped_b") >= min_overlap
    )
    return candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _to_fraction(threshold: float) -> Fraction:
    if not 0.5 <= threshold < 1:
        raise ValueError(f"the threshold is {threshold}, outside [0.5, 1)")
    return Fraction(threshold).limit_denominator(10_000)


def _ceil_product(fraction: Fraction, count: Column) -> Column:
    return F.ceil(count * fraction.numerator / fraction.denominator)


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its hashed ``words``, sorted by ascending global frequency."""
    words = sets.selectExpr("id", "explode(words) AS word").withColumn(
        "word", F.xxhash64("word")
    )
    with_frequency = skew_aware_join(
        words, words.groupBy("word").count(), ["word"], "inner"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    # Generating signatures costs far more than reading words, so Spark must not coalesce these small partitions.
    by_set = with_frequency.repartition(
        get_shuffle_partitions(sets.sparkSession), "id"
    ).groupBy("id")
    return materialize(
        by_set.agg(F.count("*").alias("size"), sorted_words.alias("words"))
    )


def _signature_params(larger_size: Column, min_sim: Fraction) -> Column:
    """Return the number of word ``classes`` and the signature ``length``.

    For any similar pair, at least one class is guaranteed to contain ``length`` shared words.
    """
    min_overlap = _ceil_product(min_sim, larger_size)
    max_skips = larger_size - min_overlap
    num_classes = F.pow(
        2, F.ceil(F.log2(F.greatest(max_skips / _MOST_SKIPS, F.lit(1))))
    ).cast("long")
    length = F.least(
        _KEY_CHOICE - F.least(max_skips, F.lit(_MOST_SKIPS)),
        F.ceil(min_overlap / num_classes),
    )
    return F.struct(num_classes.alias("classes"), length.alias("length"))


def _keys(sets: DataFrame, min_sim: Fraction) -> DataFrame:
    """Generate one row per signature, with the set's id, its size, and its size minus the words skipped."""
    prefix_sql = "slice(words, 1, int(skips + (cut.length - 1) * cut.classes + 1))"
    combinations_sql = """aggregate(members, array((xxhash64(cut) AS key, 0 AS taken, 0 AS skipped)), (open, word) -> concat(
        transform(open, k -> if(k.taken = cut.length, k,
            (xxhash64(k.key, word) AS key, k.taken + 1 AS taken, k.skipped AS skipped))),
        transform(filter(open, k -> k.taken < cut.length AND k.skipped < size(members) - cut.length),
            k -> (k.key AS key, k.taken AS taken, k.skipped + 1 AS skipped))))"""
    return (
        with_columns_evaluated_once(
            sets, cut=_signature_params(F.col("larger"), min_sim)
        )
        .selectExpr("id", "size", "cut", f"{prefix_sql} AS prefix")
        .withColumn("class", F.expr("explode(sequence(0L, cut.classes - 1))"))
        .selectExpr(
            "id",
            "size",
            "cut",
            "filter(prefix, word -> pmod(word, cut.classes) = class) AS members",
        )
        .selectExpr("id", "size", "cut", f"inline({combinations_sql})")
        .where("taken = cut.length")
        .selectExpr("key", "id", "size", "size - skipped")
    )
