"""Quality rules for short or repetitive text and per-host boilerplate, using Spark built-ins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.documents import WORD, unique_column_name, text
from starmart.llm.expressions import indices, let
from starmart.llm.lines import remove_lines
from starmart.operators.joins import skew_join
from starmart.storage.scratch import materialize

SYMBOL = "[#*$%&|<>]"

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    them are in repeated n-grams of `repeat_window` words.

    A line is boilerplate if it appears in more than `max_line_share` of a host's documents or in
    more than `max_line_documents` of them. Lines in at most `free_line_documents` are exempt. After
    boilerplate removal, a document must retain `min_words` words and `min_left_percent` of its
    original word count.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    free_line_documents: int = 3
    max_line_share: float = 0.01
    max_line_documents: int = 1000
    min_left_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate and flag the documents to keep.

    Adds or replaces these columns, and passes the others through:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `base_failed`,
      computed on the original text;
    - `n_removed_lines`, `n_removed_words` and `clean_text`;
    - `reason` (short, repetitive or depleted; null if the document passes) and `kept`.

    Line comparison ignores case, whitespace and digit values; blank lines are preserved. Documents
    with identical text count once, so duplicates are left to deduplication instead of being
    stripped as boilerplate. Rows with a null `host_col` are grouped as one host.

    Returns one row per input row; ids are ignored, and duplicate rows get the same result. Null and
    empty texts fail as short, long texts are not truncated, and empty input returns no rows. Lines
    are counted by hash. Texts are shuffled once, and only if `text` or `clean_text` is read.
    """
    join_key, matches_col, metrics_col = (
        unique_column_name(docs, name) for name in ("page", "found", "measures")
    )
    keyed = docs.withColumn(join_key, _page_key(host_col))
    boilerplate = _find_boilerplate(docs, rules, host_col).toDF(join_key, matches_col)
    with_metrics = keyed.withColumn(
        metrics_col, let(text(), lambda t: _compute_measures(t, rules.repeat_window))
    )

    words = col(metrics_col)["n_words"]
    repeats = col(metrics_col)["n_repeat_words"]
    removed_lines = coalesce(col(matches_col)["lines"], array().cast("array<int>"))
    removed_words = coalesce(col(matches_col)["words"], lit(0))
    short = words < rules.min_words
    repetitive = 100 * repeats > rules.max_repeat_percent * words
    remaining = words - removed_words
    depleted = (remaining < rules.min_words) | (
        100 * remaining < rules.min_left_percent * words
    )
    reason = (
        when(short, "short").when(repetitive, "repetitive").when(depleted, "depleted")
    )
    output_cols = {
        **{name: col(metrics_col)[name] for name in _MEASURES},
        "base_failed": short | repetitive,
        "n_removed_lines": size(removed_lines).cast("long"),
        "n_removed_words": removed_words,
        "clean_text": remove_lines(col("text"), removed_lines),
        "reason": reason,
        "kept": reason.isNull(),
    }
    result = skew_join(with_metrics, boilerplate, join_key, "left").withColumns(
        output_cols
    )
    return result.drop(join_key, matches_col, metrics_col)


def _page_key(host_col: str) -> Column:
    """Build a join key that identifies a distinct (host, text) pair."""
    return struct(xxhash64(host_col).alias("host"), xxhash64("text").alias("content"))


def _find_boilerplate(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    """Return the boilerplate line numbers (`lines`) and word count (`words`) per affected `page`.

    Counts are partially aggregated before the shuffle, and skewed host and line keys are only
    co-located in joins whose partitions Spark can split.
    """
    lines = materialize(_hashed_lines(docs, host_col))
    page_count = count_distinct("content")
    share_limit = page_count * rules.max_line_share
    limit = least(
        greatest(share_limit, lit(rules.free_line_documents)),
        lit(rules.max_line_documents),
    )
    host_limits = lines.groupBy("host").agg(limit.alias("limit"))
    line_counts = lines.groupBy("host", "line").agg(page_count.alias("pages"))
    min_limit = min(rules.free_line_documents, rules.max_line_documents)
    frequent_lines = materialize(
        skew_join(line_counts.filter(col("pages") > min_limit), host_limits, "host")
        .filter(col("pages") > col("limit"))
        .select("host", "line")
    )
    matches = struct(
        collect_list("number").alias("lines"), F.sum("words").alias("words")
    )
    return (
        skew_join(lines, frequent_lines, ["host", "line"])
        .select(struct("host", "content").alias("page"), "number", "words")
        .distinct()
        .groupBy("page")
        .agg(matches)
    )


def _hashed_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Explode documents into compact rows of line hash and word count, skipping wordless lines."""

    def summarize(words: Column) -> Column:
        return struct(xxhash64(words).alias("line"), size(words).alias("words"))

    normalized = regexp_replace(lower(text()), "[0-9]+", "0")
    lines = transform(
        split(normalized, "\n"), lambda line: let(_extract_words(line), summarize)
    )
    return (
        docs.select(_page_key(host_col).alias("page"), lines.alias("lines"))
        .select("page.*", posexplode_outer("lines").alias("number", "summary"))
        .select("host", "content", "number", "summary.*")
        .filter(col("words") > 0)
    )


def _compute_measures(content: Column, window: int) -> Column:
    def count_duplicates(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(content, lit(SYMBOL)),
            let(
                F.filter(split(content, "\n"), lambda line: line.rlike(WORD)),
                count_duplicates,
            ),
            let(
                _window_hashes(words, window),
                lambda hashes: _count_repeated_words(hashes, window),
            ),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(_MEASURES, values))
        )

    return let(_extract_words(content), build_metrics)


def _extract_words(content: Column) -> Column:
    return regexp_extract_all(content, lit(WORD), 0)


def _window_hashes(words: Column, window: int) -> Column:
    starts = indices(size(words) - window + 1)
    return transform(starts, lambda start: xxhash64(F.slice(words, start + 1, window)))


def _count_repeated_words(hashes: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate hashes adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_entries, index + step)["hash"] for step in (-1, 1)
            )
            return (entry["hash"] == prev_hash) | (entry["hash"] == next_hash)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        deltas = transform(
            starts, lambda s, i: least(s - get(starts, i - 1), lit(window))
        )
        return aggregate(deltas, lit(0), lambda acc, delta: acc + delta)

    entries = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    count = let(let(sort_array(entries), find_duplicate_starts), count_covered_words)
    return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(count)
