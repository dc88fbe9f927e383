"""Column expressions that validate the check digits of card, account and tax numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    conv,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
)

from starmart.llm.expressions import let


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Luhn check: double every second digit from the right; the digit sum must be divisible by 10."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = digit * 2 - when(digit > 4, 9).otherwise(0)
        return when(index % 2 == 1, doubled).otherwise(digit)

    return _array_sum(transform(_reversed_digits(value), weight_digit)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """IBAN check (ISO 13616): rotate left by four characters, map letters to 10-35; mod 97 must be 1."""
    rotated = regexp_replace(
        regexp_replace(value, "[^0-9A-Z]+", ""), "^(.{4})(.*)$", "$2$1"
    )

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char > "9", 100).otherwise(10) + char_value) % 97

    return (
        aggregate(regexp_extract_all(rotated, lit("."), 0), lit(0), update_remainder)
        == 1
    )


def passes_mod11(value: Column) -> Column:
    """Brazilian CPF check: the last two digits verify those before, weighted 2, 3, ... from the right."""

    def check_digit_matches(digits: Column, check_index: int) -> Column:
        payload = F.slice(digits, check_index + 2, size(digits))
        weighted = transform(payload, lambda digit, index: digit * (index + 2))
        return _array_sum(weighted) * 10 % 11 % 10 == get(digits, check_index)

    def is_valid(digits: Column) -> Column:
        return (
            (size(array_distinct(digits)) > 1)
            & check_digit_matches(digits, 0)
            & check_digit_matches(digits, 1)
        )

    return let(_reversed_digits(value), is_valid)


def _reversed_digits(value: Column) -> Column:
    return reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)
