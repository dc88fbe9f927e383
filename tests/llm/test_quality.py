import random
import re
from collections import Counter

from starmart.llm import queries
from starmart.llm.quality import QualityRules, apply_quality_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, index_by_id, make_documents

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    generator = TextGenerator(1)
    fragments = ["a ", "b ", "a\n", "#é\N{GHOST}\t", " \n"]
    texts = [
        "".join(rng.choices(fragments, [9, 6, 2, 1, 1], k=rng.randint(1, 90)))
        for _ in range(300)
    ]
    repeated_phrase = "r1 r2 r3 r4 r5 r6 r7 r8 r9"
    texts += [
        f"{repeated_phrase} {generator.words(gap)} {repeated_phrase}"
        for gap in (41, 42)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generator.words(19),
        generator.words(20),
        generator.words(60_000),
        "la " * 60_000,
    ]
    rows = index_by_id(
        apply_quality_rules(make_documents(spark, texts)).select(
            "doc_id", *METRIC_COLUMNS
        )
    )
    assert [rows[n][1:] for n in range(len(texts))] == [
        reference_quality_metrics(text or "") for text in texts
    ]
    assert (rows[300].base_failed, rows[301].base_failed) == (True, False)


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    generator = TextGenerator(2)
    boilerplate = generator.words(60)
    bodies = [generator.words(30) for _ in range(12)]
    rows = [
        (n, f"Page  {n} of 99\n\n{bodies[n]}\n{boilerplate}", "shop") for n in range(4)
    ]
    rows += [(4, f"PAGE 1 of 2\n{generator.words(19)}", "shop")]
    rows += [(5, f"{boilerplate}\n{generator.words(25)}", "shop")]
    rows += [(n, f"{boilerplate}\n{bodies[n]}", "blog") for n in (6, 7, 8)]
    rows += [(n, bodies[9], "shop") for n in range(10, 20)]
    rows += [(n, f"Home\n{generator.words(25)}\nHome", None) for n in range(20, 24)]
    results = index_by_id(apply_quality_rules(make_documents(spark, rows)))

    for n in range(4):
        assert (results[n].clean_text, results[n].n_removed_words) == (
            f"\n{bodies[n]}",
            64,
        )
    assert {
        n: row.reason for n, row in results.items() if not row.kept
    } == dict.fromkeys((4, 5), "depleted")
    assert all(
        results[n].clean_text == results[n].text for n in (6, 7, 8, *range(10, 20))
    )
    assert all(results[n].n_removed_lines == 2 for n in range(20, 24))
    assert {(row.page, row.found, row.measures) for row in results.values()} == {
        ("extra",) * 3
    }


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    generator = TextGenerator(3)
    rows = [
        (
            n,
            f"{'five' if n < 5 else 'six' if n < 11 else ''}\n{generator.words(25)}",
            host,
        )
        for host, size in (("medium", 50), ("large", 100), ("small", 40))
        for n in range(size)
    ]
    rules = QualityRules(max_line_share=0.1, max_line_documents=5)
    stripped_df = apply_quality_rules(make_documents(spark, rows), rules).filter(
        "n_removed_lines > 0"
    )
    counts_by_host = Counter(row.source for row in stripped_df.collect())
    assert counts_by_host == {"small": 11, "medium": 6, "large": 6}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, TextGenerator(4).words(30), None)] * 5 + [(1, None, None)] * 2
    results = (
        apply_quality_rules(make_documents(spark, rows))
        .select("reason", "clean_text")
        .collect()
    )
    assert Counter(map(tuple, results)) == {(None, rows[0][1]): 5, ("short", None): 2}
    assert not apply_quality_rules(make_documents(spark, [])).collect()


def test_sample_corpus_retains_nearly_all_valid_documents_without_python_udfs(
    spark, small_dir
):
    result_df = queries.quality_verdicts(spark, small_dir)
    assert not re.search("Python|Arrow", result_df._jdf.queryExecution().toString())
    counts = Counter((row.base_failed, row.kept) for row in result_df.collect())
    assert counts[True, True] == 0 and counts[False, False] < 0.02 * counts[False, True]
