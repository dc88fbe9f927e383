import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import edit_distance
from starmart.llm.buckets import find_verified_groups
from starmart.llm.edit_distance import word_alignment_cost, distance, is_similar
from starmart.llm.line_dedup import LineMatchSettings, dedup_lines
from starmart.llm.steps import settle_in_turns
from starmart.storage import scratch
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    make_documents,
    brute_force_components,
)

LINES = st.lists(st.sampled_from(["a", "bb", "ab", "é\N{GHOST}", ""]), max_size=14).map(
    " ".join
)


def reference_edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, char_a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(second):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def find_blocks(lines: list[str]) -> list[set]:
    match = LineMatchSettings()
    blocks = [set() for _ in lines]
    for hash_round in range(match.deals if lines else 0):
        postings = match.postings(np.arange(len(lines)), lines, hash_round)
        for node, bucket in zip(
            postings["node"].to_pylist(), postings["bucket"].to_pylist()
        ):
            blocks[node].add(bucket)
    return blocks


def within_a_fifth(first: str, second: str) -> bool:
    return 5 * distance(first, second) <= max(len(first), len(second))


@settings(max_examples=600, deadline=None, database=None)
@given(LINES, LINES)
def test_edit_distance_and_upper_bound_agree_with_reference(first, second):
    edits = reference_edit_distance(first, second)
    assert distance(first, second) == edits <= word_alignment_cost(first, second)
    assert is_similar(first, second, 0.8) == (5 * edits <= max(len(first), len(second)))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aab \té", max_size=20)))
def test_line_hashes_match_iff_words_match(lines):
    line_numbers, hashes, normalized = LineMatchSettings().hashed(
        "\n".join(lines).encode()
    )
    blocks = map(frozenset, find_blocks([line.decode() for line in normalized]))
    words = [tuple(lines[i].split()) for i in line_numbers]
    assert line_numbers.tolist() == [i for i, line in enumerate(lines) if line.split()]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, blocks)))


@pytest.mark.parametrize(
    ("words", "changes", "least"),
    [(10, 1, 0.75), (20, 1, 0.97), (60, 1, 0.99), (60, 3, 0.85)],
)
def test_edited_lines_share_a_block_and_unrelated_lines_do_not(words, changes, least):
    generator = TextGenerator(words)
    lines = [generator.words(words) for _ in range(500)]
    edited = [generator.edited(line, changes) for line in lines]
    original_blocks = find_blocks(lines)
    edited_blocks = find_blocks(edited)
    assert (
        np.mean([bool(a & b) for a, b in zip(original_blocks, edited_blocks)]) >= least
    )
    assert not any(a & b for a, b in zip(original_blocks[1:], edited_blocks[:-1]))


@pytest.mark.parametrize(
    ("match", "tile_rows"),
    [
        (LineMatchSettings(), 256),
        (LineMatchSettings(block_bits=8), 4),
        (LineMatchSettings(block_bits=56), 256),
    ],
)
def test_duplicate_groups_match_brute_force(spark, match, tile_rows):
    generator = TextGenerator(1)
    lines = [generator.words(generator.random.randint(3, 70)) for _ in range(50)]
    for _ in range(150):
        original = generator.random.choice([lines[0], *lines[-40:]])
        lines.append(
            generator.edited(original, generator.random.choice([0, 1, 1, 2, 12]))
        )
    lines += [" ".join(reversed(line.split())) for line in lines[:10]]
    generator.random.shuffle(lines)

    def has_edge(a: int, b: int) -> bool:
        return within_a_fifth(lines[a], lines[b])

    retained = set(brute_force_components(range(len(lines)), has_edge).values())
    assert len(retained) < len(set(lines)) - 20
    docs = [range(start, start + 7) for start in range(0, len(lines), 7)]
    texts = ["\n".join(lines[n] for n in doc) for doc in docs]
    actual = index_by_id(dedup_lines(make_documents(spark, texts), match, tile_rows))
    for doc_id, doc in enumerate(docs):
        assert actual[doc_id].text == "\n".join(lines[n] for n in doc if n in retained)
        assert actual[doc_id].removed_lines == [n % 7 for n in doc if n not in retained]


def test_long_lines_with_scattered_edits_are_near_duplicates(spark):
    generator, texts = TextGenerator(3), []
    for n_words, percent in [(2000, 1), (2000, 2)] * 3 + [(10_000, 1), (10_000, 2)]:
        line = generator.words(n_words)
        texts += [line, generator.edited(line, n_words * percent // 100)]
        assert within_a_fifth(*texts[-2:])
    actual = index_by_id(dedup_lines(make_documents(spark, texts)))
    assert [actual[n].removed_lines for n in range(len(texts))] == [[], [0]] * 8


def test_dedup_matches_brute_force_for_short_mistyped_and_heavily_edited_lines(spark):
    # The lines and their typos are synthetic.
    generator, lines = TextGenerator(4), []
    for n_words in [1, 2, 3, 4, 5, 10, 20] * 6:
        chars = list(line := generator.words(n_words))
        for i in generator.random.sample(range(len(line)), max(1, len(line) // 12)):
            chars[i] = "x"
        lines += [line, "".join(chars)]
    for n_words, changes in [(6, 1), (10, 1), (100, 10), (100, 20)] * 4:
        line = generator.words(n_words)
        lines += [line, generator.edited(line, changes), line[len(line) // 6 :].strip()]

    groups = brute_force_components(
        range(len(lines)), lambda a, b: within_a_fifth(lines[a], lines[b])
    )
    duplicates = [n for n in range(len(lines)) if groups[n] != n]
    assert len(duplicates) > 60
    actual = index_by_id(dedup_lines(make_documents(spark, lines)))
    assert [n for n in range(len(lines)) if actual[n].removed_lines] == duplicates


def test_removes_duplicate_lines_after_normalization(spark):
    generator = TextGenerator(2)
    long_line = generator.words(40_000)
    notice = "Copyright {} by the made-up company, all rights reserved"
    cases = [
        (f"{notice.format(2019)}\n---\n\nYes.\nyes!\n12 40 7", [4]),
        (f"  {notice.format(2024).upper()}.\r\n---\n\n13 50 9", [0]),
        ("«ＹＥＳ»\n東京は晴れ。\n東京は 晴れ", [0, 2]),
        (long_line, []),
        (f"{generator.edited(long_line, 3)}\nthe end", [0]),
        (generator.words(40_000), []),
    ]
    actual = index_by_id(
        dedup_lines(make_documents(spark, [text for text, _ in cases]))
    )
    assert [actual[n].removed_lines for n in range(len(cases))] == [
        removed for _, removed in cases
    ]


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    unchanged = [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [
        (None, "same\nown"),
        (5, "same\nsame"),
        (5, "same\nsame"),
        (5, "other"),
        (6, "same"),
    ]
    result = dedup_lines(make_documents(spark, rows + unchanged))
    expected = [
        (None, "own"),
        (5, "same"),
        (5, "same"),
        (5, "other"),
        (6, ""),
        *unchanged,
    ]
    actual = result.select("doc_id", "text", "document", "numbers").collect()
    assert_same_rows(actual, [(*row, "extra", "extra") for row in expected])


def test_handles_empty_input(spark):
    assert not dedup_lines(make_documents(spark, [])).collect()


def test_skips_simhash_without_candidates_and_leaves_no_line_text_on_disk(
    spark, tmp_path, monkeypatch
):
    class NoSimHashSettings(LineMatchSettings):
        def postings(self, nodes, lines, deal):
            raise RuntimeError("a line that meets no other was given a SimHash")

    generator = TextGenerator(5)
    texts = [generator.words(300) for _ in range(300)]
    monkeypatch.setattr(scratch, "checkpoint_root", lambda _: str(tmp_path))
    actual = dedup_lines(
        make_documents(spark, texts), NoSimHashSettings(deals=2)
    ).collect()
    assert sorted(row.text for row in actual) == sorted(texts)
    remaining_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert remaining_bytes < sum(map(len, texts)) / 20


def test_large_cluster_across_buckets_verifies_few_pairs_without_repeats(spark):
    nodes = spark.range(300).toDF("node")
    postings = nodes.crossJoin(spark.range(6).toDF("bucket"))
    checked_pairs = []

    def verify(pairs):
        checked_pairs.extend((pair.a, pair.b) for pair in pairs.collect())
        return pairs.filter("a < 297 OR (a = 297 AND b = 150) OR (a = 299 AND b = 297)")

    roots = find_verified_groups(
        postings, lambda _, left, right: left >= 0, verify, 16, turns=2
    )
    groups = dict(roots.collect())
    assert sorted(groups) == [*range(298), 299] and len(set(groups.values())) == 1
    assert len(checked_pairs) == len(set(checked_pairs)) < 6 * 300


def test_batch_prefilter_prunes_dissimilar_pairs_without_false_negatives(monkeypatch):
    generator, scalar_calls = TextGenerator(6), []
    left = [
        generator.words(n_words)[:size]
        for n_words, size in [(9, 30), (20, 64), (60, 200)] * 60
    ]
    right = [
        generator.edited(line, generator.random.randint(0, len(line) // 16))
        for line in left
    ]
    assert all(
        edit_distance.least_distances(left, right) <= list(map(distance, left, right))
    )
    assert LineMatchSettings().verify(left, right).tolist() == list(
        map(within_a_fifth, left, right)
    )

    # For ASCII input, the lower bound equals the exact edit distance.
    left, right = (
        [s.encode("ascii", "replace").decode() for s in x] for x in (left, right)
    )
    expected = list(map(within_a_fifth, left, right))
    assert 10 < sum(expected) < len(expected) - 10
    assert edit_distance.least_distances(left, right).tolist() == list(
        map(distance, left, right)
    )
    assert edit_distance.least_distances(
        ["é", "", "東京"], ["i", "ab", "京"]
    ).tolist() == [0, 2, 1]

    def is_similar_spy(*args) -> bool:
        scalar_calls.append(args)
        return is_similar(*args)

    monkeypatch.setattr(edit_distance, "is_similar", is_similar_spy)
    assert LineMatchSettings().verify(left, right).tolist() == expected
    assert len(scalar_calls) == sum(expected)


def test_does_not_materialize_all_pairs_for_lines_below_similarity_threshold(
    spark, monkeypatch
):
    generator, row_counts = TextGenerator(7), []
    template = generator.words(40)
    lines = [
        generator.edited(template, generator.random.randint(6, 9)) for _ in range(200)
    ]

    def record_row_count(*args):
        df = settle_in_turns(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr("starmart.llm.buckets.settle_in_turns", record_row_count)
    actual = index_by_id(
        dedup_lines(
            make_documents(spark, lines), LineMatchSettings(deals=2, block_bits=1)
        )
    )
    groups = brute_force_components(
        range(len(lines)), lambda a, b: within_a_fifth(lines[a], lines[b])
    )
    duplicates = [n for n in range(len(lines)) if groups[n] != n]
    assert (
        duplicates
        and [n for n in range(len(lines)) if actual[n].removed_lines] == duplicates
    )
    # Each line belongs to 16 blocks and appears at most twice in each block's tile.
    assert row_counts[-1] <= 2 * 16 * len(lines)


def test_redundant_buckets_of_one_cluster_add_no_candidate_pairs(spark, monkeypatch):
    postings = spark.range(400).toDF("node").crossJoin(spark.range(40).toDF("bucket"))
    row_counts = []

    def record_row_count(*args):
        df = settle_in_turns(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr("starmart.llm.buckets.settle_in_turns", record_row_count)
    roots = find_verified_groups(
        postings, lambda _, left, right: left >= 0, lambda pairs: pairs, 32
    )
    groups = dict(roots.collect())
    assert sorted(groups) == list(range(400)) and len(set(groups.values())) == 1
    assert sum(row_counts) <= 4 * 400
