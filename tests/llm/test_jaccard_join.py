import random
from fractions import Fraction
from itertools import combinations

import pytest

from factorloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from factorloom.llm.join_params import JoinParams
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_prose,
    read_rows,
    tokenize,
)
from tests.support import settings


def brute_force_jaccard_clusters(texts, width, threshold):
    def build_shingles(text):
        words = [word.encode().lower() for word in tokenize(text)]
        starts = range(max(1, len(words) - width + 1)) if words else ()
        return {tuple(words[i : i + width]) for i in starts}

    shingle_sets = list(map(build_shingles, texts))
    min_similarity = Fraction(str(threshold))
    component_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= min_similarity * (len(left) + len(right) - overlap):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((component_ids[i], component_ids[j]))
            if low != high:
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(texts))
    ]


def make_near_duplicate_texts():
    """Generate exact duplicates and near-duplicates on both sides of each similarity threshold.

    Also includes a chain of incremental edits and texts that share a common passage.
    """
    rng = random.Random(7)
    passage = generate_prose("passage", 60)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE",
        "one two",
        "one\ttwo",
        "Été",
        "été",
        "a " * 6,
    ]
    for base_seed, n_words in enumerate([12, 25, 40, 80, 150, 400]):
        base_text = generate_prose(base_seed, n_words)
        texts += [
            apply_random_edits(base_text, edit_seed, rng.randrange(2 + n_words // 25))
            for edit_seed in range(35)
        ]
    texts.append(generate_prose("chain", 300))
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], step, 2))
    texts += [
        f"{passage} {generate_prose(i + 100, rng.randrange(1, 30))}" for i in range(50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_join_matches_brute_force(spark, width, threshold):
    texts = make_near_duplicate_texts()
    result_df = jaccard_join(documents(spark, texts), JoinParams(width, threshold))
    assert sorted(result_df.collect()) == brute_force_jaccard_clusters(
        texts, width, threshold
    )


def test_splitting_posting_lists_and_groups_preserves_all_matches(spark, as_if_huge):
    texts = make_near_duplicate_texts()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        params = JoinParams(3, 0.9, group_sets=4, group_tokens=500)
        actual = jaccard_join(documents(spark, texts), params).collect()
    assert sorted(actual) == brute_force_jaccard_clusters(texts, 3, 0.9)


def test_split_cluster_with_core_and_outliers_matches_brute_force(spark):
    base_text = generate_prose("base", 200)
    texts = [apply_random_edits(base_text, i % 500, i % 7) for i in range(700)]
    result_df = jaccard_join(documents(spark, texts), JoinParams(3, 0.9, group_sets=60))
    assert sorted(result_df.collect()) == brute_force_jaccard_clusters(texts, 3, 0.9)


def test_clusters_many_near_duplicates_without_pairwise_comparison(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", f"'{generate_prose(1, 60)} ' || id AS text"
    )
    result_df = jaccard_join(docs_df, JoinParams(group_sets=20)).drop("doc_id")
    assert result_df.groupBy(*result_df.columns).count().collect() == [
        (57, 0, 59_999, 60_000)
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(102)]
    other_words = [f"v{i}" for i in range(102)]
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:92], other_words, other_words[:91])
    ]
    actual = sorted(jaccard_join(documents(spark, texts), JoinParams(3, 0.9)).collect())
    assert actual == [(0, 100, 0, 1), (1, 90, 0, 1), (2, 100, 2, 0), (3, 89, 3, 0)]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose(1)
    other_text = generate_prose(2)
    long_text = generate_prose(3, 100_000)
    rows = [
        (5, text),
        (5, text),
        (9, apply_random_edits(text, 1, 1)),
        (None, text.upper()),
        (5, other_text),
        (None, generate_prose(4)),
        (7, None),
        (8, None),
        (2, apply_random_edits(long_text, 1, 50)),
        (3, long_text),
    ]
    ids, texts = zip(*rows)
    deduplicated = [
        row[:2] for row in drop_near_duplicates(documents(spark, texts, ids)).collect()
    ]
    assert sorted(map(rows.index, deduplicated)) == [0, 4, 5, 6, 7, 8]


def test_components_match_brute_force_on_sample_data(spark, small_dir):
    texts = [
        row["text"]
        for row in sorted(read_rows(small_dir), key=lambda row: row["doc_id"])
    ]
    assert sorted(
        jaccard_components(spark, small_dir).collect()
    ) == brute_force_jaccard_clusters(texts, 3, 0.9)
