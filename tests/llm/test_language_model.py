import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from raceline.llm import language_model
from raceline.llm.language_model import BEFORE_TEXT, END_OF_TEXT, score_texts
from tests.llm.corpus import documents, lower_ascii, prose


class ReferenceContextTree:
    """Reference context-tree weighting: a bit's probability is the ratio of root probabilities with and without it."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_kt = Counter()
        self.children = defaultdict(set)
        for text in texts:
            for (context, prefix), bit in self.decisions(text):
                for start in range(depth + 1):
                    node = (context[start:], prefix)
                    self.log_kt[node] += self.log_estimate(node, bit)
                    self.counts[node][bit] += 1
                    if start:
                        self.children[node].add((context[start - 1 :], prefix))

    def decisions(self, text):
        data = (
            bytes([BEFORE_TEXT] * self.depth)
            + lower_ascii(text).encode()
            + bytes([END_OF_TEXT])
        )
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            yield from (
                ((data[pos - self.depth : pos], bits[:i]), int(bits[i]))
                for i in range(8)
            )

    def log_estimate(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    @cache
    def log_weighted(self, node, context=None, bit=None):
        """Return the node's weighted log probability, after also observing `bit` in `context` if given."""
        node_log_prob = self.log_kt[node] + (
            0 if bit is None else self.log_estimate(node, bit)
        )
        if len(node[0]) == self.depth:
            return node_log_prob
        children_log_prob = sum(
            self.log_weighted(child) for child in self.children[node]
        )
        if bit is not None:
            child = (context[-len(node[0]) - 1 :], node[1])
            children_log_prob += self.log_weighted(
                child, context, bit
            ) - self.log_weighted(child)
        return max(node_log_prob, children_log_prob) + math.log(
            (1 + math.exp(-abs(node_log_prob - children_log_prob))) / 2
        )

    def log10_probability(self, text):
        log_probs = (
            count
            * (
                self.log_weighted((b"", prefix), context, bit)
                - self.log_weighted((b"", prefix))
            )
            for ((context, prefix), bit), count in Counter(self.decisions(text)).items()
        )
        return sum(log_probs) / math.log(10)


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), None]


@pytest.mark.parametrize("depth", [0, 4])
def test_unigram_and_ctw_scores_match_reference_on_edge_cases(
    spark, monkeypatch, depth
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1)
    texts = [
        "The cat sat on the mat. " * 9,
        "the dog sat on the log",
        "THE cat\tsat\von Émile\0",
        "a",
        "",
        None,
        " \n",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                prose(1, 60),
                "the mat sat on the cat",
                "unseen 語 words",
                prose(1, 30),
                "",
                None,
            ]
        )
    )
    rows += [rows[1], (None, "the cat without an id"), (None, None)]
    train_texts = [text for doc_id, text in rows if (doc_id or 0) < 8]
    tree = ReferenceContextTree(train_texts, depth)
    counts = Counter(token for text in train_texts for token in tokens(text))

    expected = []
    for doc_id, text in rows:
        token_counts, ctw_score = [
            counts[token] for token in tokens(text)
        ], tree.log10_probability(text)
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        bits_per_byte = -ctw_score * math.log2(10) / (len((text or "").encode()) + 1)
        expected.append(
            (
                doc_id,
                (doc_id or 0) >= 8,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                unigram_score,
                ctw_score,
                bits_per_byte,
            )
        )
    result = score_texts(documents(spark, rows), F.col("doc_id") >= 8, depth).collect()
    sorted_rows = [
        sorted(map(tuple, records), key=lambda row: repr(row[:3]))
        for records in (result, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-6
        )


def test_long_texts_are_not_truncated_and_in_domain_text_compresses_better(spark):
    rows = [
        (0, "to be or not " * 150_000 + "finally"),
        (1, "or not to be"),
        (2, "zqx jvk wwy"),
        (3, "finally"),
    ]
    scores_by_id = {
        row.doc_id: row
        for row in score_texts(documents(spark, rows), F.col("doc_id") > 0).collect()
    }
    assert scores_by_id[0].n_tokens == scores_by_id[0].train_tokens == 600_002
    assert scores_by_id[3].n_known == 2
    assert (
        scores_by_id[0].bits_per_byte
        < 0.01
        < scores_by_id[1].bits_per_byte
        < scores_by_id[2].bits_per_byte
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = score_texts(
        documents(spark, [(1, "two words")]), F.lit(True), depth=1
    ).collect()
    assert tuple(row) == pytest.approx(
        (1, True, 3, 0, 0, 0.0, -80 * math.log10(2), 8.0)
    )


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), F.lit(False), depth=1).collect() == []
