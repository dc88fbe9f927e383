"""Detect and mask personal data (PII) with built-in Spark functions.

A regular expression finds candidate spans, a validator checks them, and context keywords raise or
lower their scores. All transformations are row-level, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from starmart.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod11,
    passes_mod97,
)
from starmart.llm.documents import unique_column_name, text
from starmart.llm.expressions import let, running_sums

# Confidence scores are on a scale of 0 to 100.
MIN_SCORE = 50
CONTEXT_BOOST = 30
CONTEXT_PENALTY = 20

# Size of the context window before and after a span, in characters.
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:int>>"
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    `pattern` only runs on texts that match `hint`, a cheap prefilter shared between recognizers.
    Matches that fail `confirm` are dropped. The rest get the base `score`, which is raised by a
    nearby `support` keyword and lowered by a nearby `doubt` keyword.
    """

    kind: str
    hint: str
    pattern: str
    score: int
    support: str
    doubt: str = "example|sample|dummy"
    confirm: Callable[[Column], Column] = lambda value: lit(True)


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return when(F.length(extract_digits(value)).between(12, 19), passes_luhn(value))


# Country codes grouped by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


def _iban_pattern() -> str:
    """Build a regex with each country's exact IBAN length, so it can't consume the next word."""
    formats = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join(formats)})(?![A-Za-z0-9])"


# The first four kinds reach MIN_SCORE in any context. Possessive quantifiers and lookbehinds do not
# change the matches; they prevent quadratic time and deep recursion on very long character runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=80,
        support="e-?mail|contact|write|correo|courriel",
    ),
    Recognizer(
        "ip",
        hint="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirm=_is_ipv4_address,
        score=70,
        support="ip|address|host|client|login",
        doubt="version|release|build|section",
    ),
    Recognizer(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        confirm=_is_card_number,
        score=70,
        support="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta|cartão",
        doubt="order|invoice|tracking|isbn|serial",
    ),
    Recognizer(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=lambda value: F.length(extract_digits(value)).between(9, 15),
        score=70,
        support="phone|tel|call|mobile|fax|telefon|telefone|téléphone|teléfono",
    ),
    Recognizer(
        "iban",
        hint="[0-9]",
        pattern=_iban_pattern(),
        confirm=passes_mod97,
        score=80,
        support="iban|account|bank|transfer|konto|compte|cuenta|conta",
    ),
    Recognizer(
        "cpf",
        hint="[0-9]",
        pattern=r"[0-9](?<![\w.-].)[0-9]{2}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}(?![\w-])",
        confirm=passes_mod11,
        score=40,
        support="cpf|contribuinte|taxpayer",
    ),
    Recognizer(
        "ssn",
        hint="[0-9]",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
        score=30,
        support="ssn|social security",
    ),
    Recognizer(
        "local_phone",
        hint="[0-9]",
        pattern=r"[(0-9](?<![\w+.-].)(?<![0-9] .)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=30,
        support="phone|tel|call|mobile|fax",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add or replace `spans`, holding the `start`, `end`, `kind` and `score` of each match.

    Offsets are 0-based code points, with an exclusive end. Spans are sorted by start and then by
    `rank`, the recognizer's index. Each kind yields its leftmost non-overlapping matches, and
    substrings of a match that fails validation are not retried. Different kinds may overlap.

    Rows are processed independently, so duplicates, null ids and empty input pass through with all
    other columns preserved. Null and empty texts have no spans, and long texts are not truncated.
    """
    return _with_spans(docs, "spans", recognizers, min_score)


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans merge into one placeholder with the first span's kind. All rows and other
    columns are preserved, and texts without spans, including nulls, are unchanged.
    """
    col_name = unique_column_name(docs, "spans")
    spans = col(col_name)
    masked = when(size(spans) > 0, _mask_spans(text(), spans)).otherwise(col("text"))
    return (
        _with_spans(docs, col_name, recognizers, min_score)
        .withColumn("text", masked)
        .drop(col_name)
    )


def _with_spans(
    docs: DataFrame, col_name: str, recognizers: Sequence[Recognizer], min_score: int
) -> DataFrame:
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))
    empty = array().cast(_SPANS)

    def run_recognizers(content: Column, has_hint: Column) -> Column:
        by_kind = (
            when(
                has_hint[hints.index(rec.hint)], _find_spans(content, rec, rank)
            ).otherwise(empty)
            for rank, rec in enumerate(recognizers)
        )
        return sort_array(
            F.filter(concat(*by_kind), lambda span: span["score"] >= min_score)
        )

    def detect_spans(content: Column) -> Column:
        return let(
            array(*map(content.rlike, hints)),
            lambda has_hint: run_recognizers(content, has_hint),
        )

    return docs.withColumn(col_name, let(text(), detect_spans))


def _find_spans(content: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's spans, with a null score for matches that fail validation.

    Spark returns the matched text but not its position, so offsets are computed as cumulative
    lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column, utf32: Column) -> Column:
        gaps = F.slice(split(content, recognizer.pattern), 1, size(matches))
        ends = running_sums(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        return zip_with(matches, ends, lambda match, end: build_span(utf32, match, end))

    def build_span(utf32: Column, match: Column, end: Column) -> Column:
        start = end - F.length(match)
        before = _utf32_substring(
            utf32, greatest(start - CONTEXT_BEFORE, lit(0)), start
        )
        context = concat_ws(
            " ", before, _utf32_substring(utf32, end, end + CONTEXT_AFTER)
        )
        score = let(context, lambda ctx: _score(ctx, recognizer))
        return struct(
            start.alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            when(recognizer.confirm(match), score).alias("score"),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(_to_utf32(content), lambda utf32: locate_matches(matches, utf32))
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS))

    return let(
        regexp_extract_all(content, lit(recognizer.pattern), 0), matches_to_spans
    )


def _score(context: Column, recognizer: Recognizer) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    support = has_keyword(recognizer.support)
    doubt = has_keyword(recognizer.doubt)
    return least(
        recognizer.score + support * CONTEXT_BOOST - doubt * CONTEXT_PENALTY, lit(100)
    )


def _mask_spans(content: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    End offsets are sorted separately. A span gets a new placeholder only if it starts at or after
    the preceding end offset.
    """

    def rebuild(utf32: Column, ends: Column) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            prefix = _utf32_substring(utf32, ends[index], span["start"])
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(span["start"] >= ends[index], concat(prefix, placeholder))

        suffix = _utf32_substring(utf32, element_at(ends, -1), F.length(content))
        return concat_ws("", transform(spans, render_span), suffix)

    sorted_ends = sort_array(array_append(spans["end"], 0))
    return let(
        _to_utf32(content),
        lambda utf32: let(sorted_ends, lambda ends: rebuild(utf32, ends)),
    )


def _to_utf32(content: Column) -> Column:
    """Encode as fixed-width UTF-32 for random access. A UTF-8 substring scans from the start."""
    return encode(content, "UTF-32")


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    """Decode a slice of UTF-32 text, prepending a BOM as the decoder strips one leading U+FEFF."""
    part = substring(utf32, start * 4 + 1, (end - start) * 4)
    return decode(concat(lit(_UTF32_MARK), part), "UTF-32")
