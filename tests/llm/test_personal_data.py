"""All addresses and account, card and tax numbers in these tests are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from starmart.llm import queries
from starmart.llm.personal_data import find_personal_data, mask_personal_data
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, make_documents

SAMPLE_CARD_NUMBER = "4111 1111 1111 1111"
SAMPLE_IBAN = "DE89 3704 0044 0532 0130 00"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    indexed_digits = enumerate(reversed(extract_digits(value)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in indexed_digits) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts) -> list[list]:
    rows = index_by_id(
        find_personal_data(make_documents(spark, texts)).select("doc_id", "spans")
    )
    return [rows[doc_id].spans for doc_id in range(len(texts))]


def filter_core_spans(spans) -> list[tuple[str, int, int]]:
    return [
        (span.kind, span.start, span.end)
        for span in spans
        if span.kind in REFERENCE_PII_RULES
    ]


def test_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *" .@-+_()\n0\N{GHOST}é٣",
        "a@b.c",
        "1.2.3.4",
        ".256",
        "0255",
        SAMPLE_CARD_NUMBER,
        "+49 30 1234567",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    spans_per_doc = collect_pii_spans(spark, texts)
    assert [filter_core_spans(spans) for spans in spans_per_doc] == [
        reference_pii_spans(text) for text in texts
    ]
    assert {
        span.kind for spans in spans_per_doc for span in spans
    } >= REFERENCE_PII_RULES.keys()


def test_long_runs_and_many_spans_do_not_hang_or_overflow_stack(spark):
    long_runs = [
        "7" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + " @",
        "+1" + "(" * 500_000,
    ]
    dense_text = "é to a@b.cd from 10.0.0.1 " * 5000
    *run_spans, email_spans, dense_spans = collect_pii_spans(
        spark, [*long_runs, "x@" + "y." * 200_000 + "z", dense_text]
    )
    assert not any(run_spans) and filter_core_spans(email_spans) == [
        ("email", 0, 400_003)
    ]
    assert filter_core_spans(dense_spans) == reference_pii_spans(dense_text)


def test_validates_checksums_and_requires_context_for_ambiguous_types(spark):
    cases = {
        f"pay {SAMPLE_IBAN} NOW": [("iban", 80)],
        f"IBAN: {SAMPLE_IBAN.replace(' ', '')}.": [("iban", 100)],
        f"IBAN {SAMPLE_IBAN.replace('89', '88')}": [],
        "CPF 529.982.247-25": [("cpf", 70)],
        "CPF 529.982.247-26 or 111.111.111-11": [],
        "lot 529.982.247-25": [],
        "123-45-6789 is her SSN": [("ssn", 60)],
        "SSN 000-45-6789": [],
        "part 123-45-6789": [],
        "Call (202) 555-0143": [("local_phone", 60)],
        "recall 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", 100)],
        f"visa {SAMPLE_CARD_NUMBER}": [("card", 100)],
        f"order {SAMPLE_CARD_NUMBER}": [("card", 50)],
        "version 1.2.3.4": [("ip", 50)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    bom = "\N{BYTE ORDER MARK}"
    cases = {
        f"\N{GHOST} a@b.cd{bom}é 10.0.0.1": f"\N{GHOST} [EMAIL]{bom}é [IP]",
        "x root@10.0.0.1 y": "x [EMAIL] y",
        f"x1.2.3.4_5.6.7.8@a.bc,{SAMPLE_CARD_NUMBER}": "[EMAIL],[CARD]",
        "a@b.cd_e@f.gh": "[EMAIL][EMAIL]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [(None, text) for text in cases] * 2
    docs_df = make_documents(spark, rows)
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        masked_df.select("text", "spans").collect(),
        [(cases[text], "extra") for _, text in rows],
    )


def test_masking_handles_empty_input(spark):
    assert not mask_personal_data(make_documents(spark, [])).collect()


def test_sample_corpus_matches_reference_without_python_udfs_or_shuffle(
    spark, small_dir
):
    result_df = queries.personal_data_spans(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().toString()
    )
    rows = index_by_id(result_df)
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        spans = reference_pii_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert rows[doc["doc_id"]][1:] == (*counts, digest, serialized_spans)
