from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from starmart.llm import digests
from starmart.llm.digests import (
    MAX_DIGEST_DISTANCE,
    digest_distance,
    digest,
    digest_similarity,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, make_documents
from tests.shop import create_dataframe


def reference_counts(data: bytes) -> list[int]:
    padded, counts = data + bytes(4), Counter()
    for i in range(len(data)):
        for triplet_index, (middle, last) in enumerate(combinations(range(1, 5), 2)):
            values = (padded[i], padded[i + middle], padded[i + last], triplet_index)
            counts[
                sum(map(int.__mul__, values, digests._FACTORS.tolist())) % 2**32 >> 24
            ] += 1
    return [counts[bucket] for bucket in range(256)]


def test_counts_triplets_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(digests, "_CHUNK_BYTES", 7)
    data = TextGenerator(1).words(40).encode()
    for size in (0, 1, 4, 7, 8, 14, len(data)):
        counts = digests.bucket_counts(np.frombuffer(data[:size], np.uint8))
        assert counts.tolist() == reference_counts(data[:size])


def test_digest_body_encodes_bucket_quartiles_for_edge_cases_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, TextGenerator(2).words(500)]
    rows = with_fingerprints(
        make_documents(spark, [(None, text) for text in texts] * 2)
    ).collect()
    assert (
        len(rows) == 2 * len(texts)
        and len({row.fingerprint for row in rows}) == len(texts) - 1
    )
    for row in rows:
        counts = reference_counts((row.text or "").encode())
        quartiles = [sorted(counts)[i] for i in (63, 127, 191)]
        codes = "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        )
        assert row.fingerprint[8:] == f"{int(codes, 4):0128x}"


def test_digest_distance_matches_known_values_and_upper_bound(spark):
    zero = "00" * 68
    cases = {
        zero: 0,
        "ffff" + zero[4:]: 1,
        "00000113" + zero[8:]: 1 + 1 + 24,
        zero[:-2] + "1b": 0 + 1 + 2 + 6,
        "ff" * 68: MAX_DIGEST_DISTANCE,
        None: None,
    }
    df = create_dataframe(
        spark, "a string; b string", [(zero, other) for other in cases]
    )
    a, b = col("a"), col("b")
    assert dict(df.select(b, digest_distance(a, b)).collect()) == cases
    assert dict(df.select(b, digest_distance(b, a)).collect()) == cases


def test_similarity_decreases_with_more_edits(spark):
    generator = TextGenerator(3)
    text = generator.words(600)
    long_text = generator.words(200_000)
    others = [
        text,
        *(generator.edited(text, changes) for changes in (3, 60, 3000)),
        "7" * 50,
    ]
    pairs = [(text, other) for other in others] + [
        (long_text, generator.edited(long_text, 100))
    ]
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    rows = df.select(digest_similarity(digest(col("a")), digest(col("b")))).collect()
    *scores, long_text_score = (score for (score,) in rows)
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )
    assert min(scores[1], long_text_score) > 0.9


def test_handles_empty_input(spark):
    assert not with_fingerprints(make_documents(spark, [])).collect()
