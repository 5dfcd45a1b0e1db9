import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raceline.llm.line_similarity import fingerprints, is_within_edit_distance
from raceline.llm.line_tiles import _more_than, find_tile_links
from raceline.llm.lines import LineMatchConfig, _wording, dedup_lines
from raceline.sources.storage import store
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    components,
    documents,
    prose,
    words,
)
from tests.support import assert_same_rows, configured


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def compute_signatures(lines, block_bits=32):
    line_fingerprints = fingerprints(block_bits, pa.array(lines))["lines"].flatten()
    return np.array(line_fingerprints.field("signature").to_pylist())


def normalize_line(line):
    return " ".join(re.findall("[0-9a-z\x80-\U0010ffff]+", line.lower()))


def brute_force_line_dedup(rows, config):
    """Cluster lines by all-pairs comparison and keep the first occurrence of each cluster in corpus order."""
    normalized = sorted(
        {normalize_line(line) for _, text in rows for line in text.split("\n")} - {""}
    )

    def is_near_duplicate(i, j):
        min_length, max_length = sorted([len(normalized[i]), len(normalized[j])])
        threshold = (100 - config.percent) * max_length
        return (
            100 * (max_length - min_length) <= threshold
            and 100 * levenshtein(normalized[i], normalized[j]) <= threshold
        )

    links = [
        pair
        for pair in combinations(range(len(normalized)), 2)
        if is_near_duplicate(*pair)
    ]
    component_by_line = dict(zip(normalized, components(len(normalized), links)))
    seen = set()
    result = []
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            component = component_by_line.get(normalize_line(line))
            if component is None or component not in seen:
                kept_lines.append(line)
            seen.add(component)
        result.append(
            (doc_id, "\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines))
        )
    return result


def test_dedup_matches_brute_force(spark):
    """Narrow signature blocks force unrelated clusters to collide in the same buckets."""
    rng, lines = random.Random(3), [""] * 20
    for cluster in range(30):
        tokens = words(cluster, rng.randint(3, 10))
        for step in range(12):
            lines += [" ".join(tokens)] * rng.randint(1, 2)
            tokens[rng.randrange(len(tokens))] = words((cluster, step), 1)[0]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    config = LineMatchConfig(block_bits=8)
    result = dedup_lines(documents(spark, rows), config).select(
        "doc_id", "text", "n_removed"
    )
    assert_same_rows(result.collect(), brute_force_line_dedup(rows, config))


def add_typos(rng, line, num_edits, alphabet="xyzé語"):
    """Return the line with random character substitutions, insertions and deletions."""
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(line) + 1
        ), rng.choice([(1, 1), (0, 1), (1, 0)])
        line = (
            line[:position]
            + rng.choice(alphabet) * num_inserted
            + line[position + num_deleted :]
        )
    return line or alphabet[0]


def test_matches_lines_with_scattered_edits_across_bands(spark, monkeypatch):
    monkeypatch.setattr("raceline.llm.lines.BAND_LETTERS", 1_000)
    rng = random.Random(5)
    lines = [
        prose(("spread", i), 40)[:length]
        for i, length in enumerate([60] * 12 + [45, 70, 100, 160])
    ]
    lines += [
        add_typos(rng, line, len(line) // chars_per_edit)
        for line in lines
        for chars_per_edit in (7, 5, 3)
    ]
    rows = list(enumerate(lines))
    result = dedup_lines(documents(spark, rows)).select("doc_id", "text", "n_removed")
    assert_same_rows(result.collect(), brute_force_line_dedup(rows, LineMatchConfig()))


def test_each_step_shuffles_text_at_most_once(spark, monkeypatch, tmp_path):
    shuffle_counts = {}

    def store_spy(df, path):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        exchanges = re.findall(r"\) Exchange\nInput.*", plan)
        shuffle_counts[path.rpartition("/")[2]] = sum(
            bool(re.search(r"\b(text|line|valueSet)#", exchange))
            for exchange in exchanges
        )
        return store(df, path)

    monkeypatch.setattr("raceline.llm.frames.store", store_spy)
    docs = store(
        documents(spark, [(i, prose(i, 12)) for i in range(20)]), str(tmp_path / "docs")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dedup_lines(docs)
    assert (
        shuffle_counts["wording"]
        == shuffle_counts["bridges-0"]
        == shuffle_counts["involved"]
        == 1
    )


def test_matches_short_unspaced_and_templated_lines_with_one_typo(spark):
    # The lines, request IDs and typos are synthetic.
    rng = random.Random(6)
    lines = [prose(("short", i), 2 + i % 6) for i in range(30)]
    lines += ["".join(words(("unspaced", count), count)) for count in range(2, 12)]
    lines += [
        "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(length))
        for length in (5, 12, 40)
    ]
    lines += [
        f"request {rng.getrandbits(160):040x} was served from the cache"
        for _ in range(200)
    ]
    rows = list(enumerate(lines + [add_typos(rng, line, 1) for line in lines]))
    result = (
        dedup_lines(documents(spark, rows))
        .where("n_removed = 0")
        .select("doc_id", "text")
    )
    assert_same_rows(result.collect(), rows[: len(lines)])


def compute_tile_components(lines, percent=80):
    columns = {
        "line": lines,
        "length": list(map(len, lines)),
        "component": range(len(lines)),
        "band": [0] * len(lines),
    }
    return components(
        len(lines),
        zip(*find_tile_links(percent, pa.table(columns)).to_pydict().values()),
    )


@pytest.mark.parametrize("percent", [0, 50, 80, 90, 100])
def test_tile_components_match_brute_force(percent):
    rng = random.Random(percent)
    lines = ["".join(rng.choices("abé 語", k=rng.randint(1, 30))) for _ in range(40)]
    lines += [
        add_typos(rng, line, len(line) // chars_per_edit)
        for line in lines
        for chars_per_edit in (8, 4, 2)
    ]
    pairs = combinations(enumerate(lines), 2)
    links = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * levenshtein(a, b) <= (100 - percent) * max(len(a), len(b))
    ]
    assert compute_tile_components(lines, percent) == components(len(lines), links)


@pytest.mark.parametrize("length", [5, 10, 65, 125, 130, 640, 2_500])
def test_tile_similarity_threshold_is_inclusive(length):
    # Worst-case synthetic edits: shift or corrupt as many segments of the line as the edit budget allows.
    line = prose(length, length)[:length]
    max_edits = length // 5
    corrupted = "".join(
        "#" if position % 5 == 2 else char for position, char in enumerate(line)
    )
    half = max_edits // 2
    for similar in (
        corrupted,
        line[max_edits:],
        line[:-max_edits],
        line[half:] + "#" * half,
        ("#" * half + line)[:length],
    ):
        assert (
            compute_tile_components([line, similar])
            == compute_tile_components([similar, line])
            == [0, 0]
        )
    for dissimilar in ("#" + corrupted[1:], line[max_edits + 1 :]):
        assert compute_tile_components([line, dissimilar]) == [0, 1]


@pytest.mark.parametrize(
    ("count", "length", "megabytes"), [(6_000, 320, 60), (2, 20_000, 25)]
)
def test_tile_index_peak_memory_is_bounded(count, length, megabytes):
    rng = random.Random(count)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        for _ in range(count)
    ]
    tracemalloc.start()
    try:
        component_ids = compute_tile_components([*lines, lines[-1] + "s"])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert component_ids == [*range(count), count - 1] and peak_bytes < megabytes * 1e6


@pytest.mark.parametrize(
    ("count", "length", "percent", "megabytes"),
    [(12_000, 1_100, 80, 70), (3, 1_500, 100, 5)],
)
def test_tile_memory_overhead_is_bounded_for_long_lines(
    count, length, percent, megabytes
):
    # All lines are in the first band except the last, which duplicates the line before it.
    char_codes = np.random.default_rng(count).integers(
        ord("a"), ord("z"), (count, length), np.uint8
    )
    lines = [row.tobytes().decode() for row in (*char_codes, char_codes[-1])]
    columns = {
        "line": lines,
        "length": [length] * len(lines),
        "component": range(len(lines)),
    }
    tile = pa.table(columns | {"band": [0] * count + [1]})
    tracemalloc.start()
    try:
        links = find_tile_links(percent, tile).to_pylist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        links == [{"left": count, "right": count - 1}] and peak_bytes < megabytes * 1e6
    )


def test_prunes_unrelated_lines_in_one_step_per_three_characters(monkeypatch):
    def more_than_spy(limits, planes, cells, kind):
        planes = list(planes)
        step_counts.append(len(limits) * len(planes))
        return _more_than(limits, planes, cells, kind)

    step_counts = []
    lines = [prose(i, 80)[:300] for i in range(1_000)]
    monkeypatch.setattr("raceline.llm.line_tiles._more_than", more_than_spy)
    assert compute_tile_components([*lines, lines[7][30:]]) == [*range(1_000), 7]
    assert 0 < sum(step_counts) <= 1_010 * 300 // 3


@pytest.mark.parametrize("length", [7, 23, 66, 150, 530, 1_600])
def test_tile_finds_all_links_at_threshold_across_bands_and_indexes(
    monkeypatch, length
):
    # Each synthetic pair differs by the maximum number of edits allowed for the longer line's length.
    monkeypatch.setattr("raceline.llm.line_tiles.INDEX_LINES", 20)
    rng = random.Random(length)
    shorter_lines = []
    longer_lines = []
    for i in range(45):
        line = "".join(
            rng.choices(
                "abcdefghijklmnopqrstuvwxyzé語", k=length + rng.randint(0, length // 10)
            )
        )
        max_edits, edited = len(line) // 5, list(line)
        num_deletions = rng.randint(len(line) - length, max_edits)
        positions = [
            range(max_edits),
            range(-max_edits, 0),
            range(2, 5 * max_edits, 5),
        ][i % 3]
        for edit_index, position in enumerate(positions):
            edited[position] = "" if edit_index < num_deletions else "#"
        shorter_lines.append("".join(edited))
        longer_lines.append(line)
    lines = longer_lines + shorter_lines
    columns = {
        "line": lines,
        "length": list(map(len, lines)),
        "component": range(90),
        "band": [1] * 45 + [0] * 45,
    }
    links = find_tile_links(80, pa.Table.from_batches(pa.table(columns).to_batches(16)))
    assert sorted(zip(*links.to_pydict().values())) == [(i, i + 45) for i in range(45)]


def test_dedup_handles_known_examples_and_edge_cases(spark):
    banner = "Subscribe to our weekly newsletter for more stories."
    long_line = prose("long", 20_000)
    cases = [
        (
            1,
            f"{banner}\nFirst own line\n\n---\n{banner}",
            f"{banner}\nFirst own line\n\n---",
            1,
        ),
        (
            2,
            "SUBSCRIBE to our  weekly newsletter, for more stories!\r\n\n---\nSecond",
            "\n---\nSecond",
            1,
        ),
        (3, "Subscribe to our weekly newsleter for more stories", "", 1),
        (4, "Subscribe to our shop and never read a story again", None, 0),
        (5, long_line, None, 0),
        (6, f"Über\n{long_line[:70_000]}x{long_line[70_000:]}\nüBER", "Über", 2),
        (7, "a repeated row\nsecond", "a repeated row", 1),
        (7, "a repeated row\nsecond", "a repeated row", 1),
        (8, "", None, 0),
        (9, None, None, 0),
        (None, "first own line\nwithout an id", "without an id", 1),
    ]
    result = dedup_lines(documents(spark, [case[:2] for case in cases]))
    passthrough_values = [f"own {name}" for name in CONFLICTING_COLUMN_NAMES]
    expected = [
        (doc_id, deduped if n_removed else text, *passthrough_values, n_removed)
        for doc_id, text, deduped, n_removed in cases
    ]
    assert_same_rows(result.collect(), expected)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_texts_without_words_have_no_fingerprints():
    assert fingerprints(32, pa.array([None, "", "--\n\n"], pa.string()))[
        "lines"
    ].to_pylist() == [[], [], []]


@pytest.mark.parametrize("block_bits", [32, 40, 64])
def test_signatures_share_block_after_one_word_edit_and_differ_in_half_of_bits_when_unrelated(
    block_bits,
):
    lengths = [*range(5, 40), 300, 1000]
    originals = [words(length, length) for length in lengths]
    edited = [
        [*line[: len(line) // 3], "other", *line[len(line) // 3 + 1 :]]
        for line in originals
    ]
    before, after = (
        compute_signatures([" ".join(line) for line in lines], block_bits)
        for lines in (originals, edited)
    )
    assert (before == after).any(axis=1).all()
    mean_hamming_ratio = (
        np.bitwise_count((before[1:] ^ before[:-1]).view(np.uint64)).mean() / block_bits
    )
    assert 0.44 < mean_hamming_ratio < 0.53


def test_dissimilar_templated_lines_rarely_share_bucket():
    rng = random.Random(8)
    signatures = compute_signatures(
        [
            f"request {rng.getrandbits(160):040x} was served from the cache"
            for _ in range(2_000)
        ]
    )
    bucket_sizes = np.concatenate(
        [np.unique(block, return_counts=True)[1] for block in signatures.T]
    )
    assert (bucket_sizes * (bucket_sizes - 1) // 2).sum() < len(signatures)


@settings(deadline=None, max_examples=300)
@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_edit_distance_check_matches_levenshtein(first, second):
    distance = levenshtein(first, second)
    assert is_within_edit_distance(
        first, second, distance
    ) and not is_within_edit_distance(first, second, distance - 1)


def test_initial_linking_fetches_only_documents_with_bucket_collisions(
    spark, monkeypatch
):
    def wording_spy(lines, texts):
        fetched_counts.append(texts.count())
        return _wording(lines, texts)

    fetched_counts = []
    rows = [(i, prose(i, 40)) for i in range(50)]
    rows.append((50, rows[0][1][:-1] + "0"))
    monkeypatch.setattr("raceline.llm.lines._wording", wording_spy)
    assert [
        row.doc_id
        for row in dedup_lines(documents(spark, rows)).where("n_removed > 0").collect()
    ] == [50]
    assert 2 <= fetched_counts[0] < 10 and fetched_counts[1] == len(rows)
