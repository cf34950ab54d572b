"""PII detectors for email and IP addresses, card and phone numbers, and custom keywords."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from factlake.errors import InvalidArgumentError
from factlake.llm.columns import TERM_CHARACTERS, let
from factlake.llm.spans import find_match_spans


@dataclass(frozen=True)
class Detector:
    """A detector for one ``kind`` of entity: the matches of ``pattern`` that pass ``is_valid``.

    Invalid matches are dropped without retrying a shorter match. Texts that do not contain the
    substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    needs: str = ""

    def mentions(self, text: Column) -> Column:
        """Return ``kind``, ``start``, ``end`` and ``value`` of each valid match, in text order."""
        valid = F.filter(
            find_match_spans(text, self.pattern),
            lambda span: self.is_valid(span["value"]),
        )
        labelled = F.transform(
            valid, lambda span: span.withField("kind", F.lit(self.kind))
        )
        return F.when(text.contains(self.needs), labelled).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda a, b: a + b)
        return F.length(digits).between(16, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# Lookbehinds anchor patterns at the start of a run, and possessive quantifiers stop backtracking.
# The matches are the same, but long runs take linear time and cannot overflow the stack.
EMAIL = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    needs="@",
)
IP_ADDRESS = Detector(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
)
CARD_NUMBER = Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number)
PHONE_NUMBER = Detector(
    "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, needs="+"
)

DIRECT_IDENTIFIERS = (EMAIL, IP_ADDRESS, CARD_NUMBER, PHONE_NUMBER)


def make_keyword_detector(kind: str, keywords: Iterable[str]) -> Detector:
    """Build a case-insensitive detector for sensitive words or phrases, e.g. names or diagnoses."""
    longest_first = sorted({kw for kw in keywords if kw}, key=lambda kw: (-len(kw), kw))
    if not longest_first:
        raise InvalidArgumentError(f"no names are given for {kind}")
    alternation = "|".join(map(re.escape, longest_first))
    return Detector(
        kind, f"(?iu)(?<![{TERM_CHARACTERS}])(?:{alternation})(?![{TERM_CHARACTERS}])"
    )


def find_mentions(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all mentions in detector order. Mentions of different kinds may overlap."""
    return F.concat(*(detector.mentions(text) for detector in detectors))
