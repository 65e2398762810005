import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from masterlake.llm import decontamination, queries
from masterlake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    read_table_rows,
    create_texts_df,
)


def create_benchmark_df(spark, texts):
    return create_texts_df(spark, texts).toDF("item_id", "text")


def brute_force_overlaps(texts, items):
    """Compute reference overlaps by counting each matching word pair in all 13 aligned windows that contain it."""
    inverted_index = defaultdict(list)
    min_matches = {}
    for item_id, text in items.items():
        words = re.findall(r"[^\W_]+", (text or "").lower())
        min_matches[item_id] = min(len(words), 11)
        for item_pos, word in enumerate(words if len(words) >= 7 else []):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in texts.items():
        diagonals = defaultdict(list)
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
            for item_id, item_pos in inverted_index.get(word, []):
                diagonals[item_id, doc_pos - item_pos].append(item_pos)
        overlaps = [
            (item_id, match_count)
            for (item_id, _), matched_positions in diagonals.items()
            if len(matched_positions) >= min_matches[item_id]
            for match_count in Counter(
                item_pos - offset
                for item_pos in matched_positions
                for offset in range(13)
            ).values()
            if match_count >= min_matches[item_id]
        ]
        yield doc_id, bool(overlaps), max(
            (match_count for _, match_count in overlaps), default=0
        ), min(dict(overlaps), default=None)


def test_flags_overlap_with_two_substitutions_but_not_three(spark):
    item_words = [f"w{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    texts = [f"before {text}" for text in texts]
    flagged_df = flag_contamination(
        create_texts_df(spark, texts),
        create_benchmark_df(spark, [" ".join(item_words)]),
    )
    flags = [row.contaminated for row in flagged_df.orderBy("doc_id").collect()]
    assert flags == [len(positions) == 2 for positions in substitutions]


@pytest.mark.parametrize(
    ("broadcast_rows", "crowd"), [(200_000, 256), (10, 256), (200_000, 0), (10, 1)]
)
def test_matches_brute_force_for_each_join_strategy(
    either_session, monkeypatch, broadcast_rows, crowd
):
    monkeypatch.setattr(decontamination, "_CROWD", crowd)
    rng = random.Random(3)

    def generate_random_text(max_words):
        return " ".join(rng.choices(["a", "B,", "Dé"], k=rng.randint(0, max_words)))

    items = [
        *EDGE_CASE_TEXTS,
        *[generate_random_text(25) for _ in range(25)],
        generate_text("item", 30),
        generate_text("item", 30),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_random_text(80) for _ in range(200)],
        f"{generate_text(1, 60_000)}\n{generate_text('item', 30).upper()}",
    ]
    docs_df = create_texts_df(either_session, texts)
    benchmark_df = create_benchmark_df(either_session, items)
    expected = list(
        brute_force_overlaps(dict(enumerate(texts)), dict(enumerate(items)))
    )
    assert_same_rows(
        flag_contamination(docs_df, benchmark_df, broadcast_rows=broadcast_rows).drop(
            "text"
        ),
        expected,
    )
    assert 10 < sum(row[1] for row in expected) < 150 and expected[-1][1]


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    template = "which of the following is the right answer"
    items = [
        f"{template} {' '.join(f'item{n}word{pos}' for pos in range(8))}"
        for n in range(400)
    ]
    texts = [
        f"{generate_text(n, 10)} {template} {generate_text(-n, 10)}"
        for n in range(1, 200)
    ]
    texts.append(items[7].replace("item7word1", "other").replace("item7word3", "other"))
    candidate_dfs = []
    original_compared_hits = decontamination._compared_hits

    def capture_candidates(*args):
        candidate_dfs.append(original_compared_hits(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "_compared_hits", capture_candidates)
    flagged_df = flag_contamination(
        create_texts_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert flagged_df.where("contaminated").drop("text").collect() == [
        (199, True, 11, 7)
    ]
    assert candidate_dfs[0].count() < 10 * len(texts)


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item = generate_text("item", 20)
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(1, item), (1, "a"), (1, "a"), (None, item), (None, None)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, create_benchmark_df(spark, [item])),
        [(1, "a"), (1, "a"), (None, None)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, create_benchmark_df(spark, [])), docs_df
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("111111",))


def test_query_matches_brute_force(spark, usual_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(usual_dir, "documents")
    }
    items = {
        item["item_id"]: item["text"]
        for item in read_table_rows(usual_dir, "benchmark")
    }
    result_df = queries.benchmark_contamination(spark, usual_dir)
    assert_no_python_udfs(result_df)
    assert_same_rows(result_df, brute_force_overlaps(texts, items))
    assert result_df.where("contaminated").count() > 10
