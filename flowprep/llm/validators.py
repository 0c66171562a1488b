"""Checksum and range validators for personal and account identifiers, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from flowprep.llm.frames import bind


def is_ip_address(match: Column) -> Column:
    """Check that every dot-separated octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        return when(
            length(digits).between(13, 19),
            _digit_sum(reverse(digits), luhn_term) % 10 == 0,
        ).otherwise(False)

    return bind(_extract_digits(match), is_valid)


def is_routing_number(match: Column) -> Column:
    """Check the ABA checksum: the digits, with repeating weights 3, 7 and 1, must sum to a multiple of 10."""
    return (
        _digit_sum(match, lambda digit, index: digit * lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def is_social_security_number(match: Column) -> Column:
    """Check that the area, group and serial numbers are outside the ranges that are never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def passes_mod_97(match: Column) -> Column:
    """Check the IBAN checksum: move the first four characters to the end, map letters to 10-35, and expect 1 mod 97."""
    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, index: term_fn(digit.cast("int"), index)
    )
    return aggregate(terms, lit(0), lambda acc, value: acc + value)
