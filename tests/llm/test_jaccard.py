import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raceline.llm import jaccard
from raceline.llm.arrays import lengths_to_offsets
from raceline.llm.jaccard import drop_near_duplicates, jaccard_groups
from raceline.llm.jaccard_tiles import Block, overlap_upper_bounds, find_similar_pairs
from tests.llm.corpus import components, documents, lower_ascii, prose, words
from tests.support import assert_same_rows


def brute_force_jaccard_clusters(rows, width=5, percent=80):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(1, len(tokens) - width + 1))
            }
            - {()}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    labels = components(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        (doc_id, len(shingle_sets[i]), min_doc_ids.get(labels[i]), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(base_words, rng, num_edits):
    edited = list(base_words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng.random(), rng.randint(0, 2))
    return " ".join(edited)


def make_edge_case_corpus():
    rng = random.Random(1)
    chain_words = words("chain", 400)
    shared_passage = prose("passage", 60)
    texts = [
        apply_random_edits(words("crowd", 150), rng, rng.randint(0, 4))
        for _ in range(90)
    ]
    for group_id in range(40):
        texts += [
            apply_random_edits(
                words(group_id, 8 + 7 * group_id), rng, rng.randint(0, 3)
            )
            for _ in range(3)
        ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose(('own', i), i)} {shared_passage}" for i in range(40)]
    # Boundary case: 80 of 100 shared shingles meets the threshold, and 79 does not.
    texts += [
        prose("edge", 104),
        prose("edge", 84),
        prose("under", 104),
        prose("under", 83),
    ]
    texts += [
        prose("long", 30_000),
        prose("long", 29_000),
        prose("long", 9_000) + " " + prose("tail", 20_000),
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "One",
        "oNE",
        "two words",
        "two\v\fwords ",
        "words two",
        "É",
        "é",
    ]
    texts += ["a " * 50, "a " * 9]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return rows + [
        rows[0],
        rows[0],
        (3, "another text under a used id"),
        (None, "one"),
        (None, "alone"),
        (None, None),
    ]


def test_clusters_and_degrees_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    rows = make_edge_case_corpus()
    assert_same_rows(
        jaccard_groups(documents(spark, rows)).collect(),
        brute_force_jaccard_clusters(rows),
    )


def test_custom_width_and_threshold_on_small_vocabulary(spark):
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices("abcdef", k=rng.randint(0, 25)))) for i in range(300)
    ]
    assert_same_rows(
        jaccard_groups(documents(spark, rows), width=2, percent=50).collect(),
        brute_force_jaccard_clusters(rows, 2, 50),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose("text", 100)
    expected_rows = [
        (2, text + " more"),
        (7, "repeated row"),
        (8, None),
        (9, ""),
        (None, "no id"),
    ]
    docs_df = documents(
        spark, expected_rows + [(5, text), (None, text), (7, "repeated row")]
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.collect(), documents(spark, expected_rows).collect())


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_groups(documents(spark, []), percent=0)


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(1, 200)).map(lambda values: values | {-7}), min_size=1
    ),
    st.integers(0, 40),
)
def test_upper_bound_pruning_preserves_similar_pairs(sets, common_range_end):
    sets = [members ^ set(range(1, common_range_end)) for members in sets]
    sizes = np.array([len(members) for members in sets])
    shingles = np.concatenate([sorted(members) for members in sets])
    block = Block(
        np.arange(len(sets)),
        sizes,
        np.ones_like(sizes),
        shingles,
        lengths_to_offsets(sizes),
    )
    assert (
        overlap_upper_bounds(block, block) >= [[len(a & b) for b in sets] for a in sets]
    ).all()
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 4 * len(a & b) >= len(a | b)
    ]
    assert list(zip(*find_similar_pairs(block, block, 25, diagonal=True))) == expected
