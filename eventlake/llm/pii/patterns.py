"""Regex patterns for locating potential PII. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret", "name")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Prefilter: all relevant numbers fall within such a run, so the patterns below can skip the text between runs.
_NUMBER_RUN = re.compile(r"[0-9+(][0-9+() .-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_NUMBER = re.compile(
    r"(?<![\w+.-])(?:"
    r"(?P<card>[0-9](?:[ .-]?[0-9]){12,18})"
    r"|(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})"
    r"|(?P<phone>\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}|\(?[0-9](?:\)?[ .-]?[0-9]){6,11})"
    r")(?![\w]|[.-][0-9])"
)
_IBAN = re.compile(
    r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)
_IPV6 = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
)
_SECRET = re.compile(
    r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{12,}+={0,2}"
)
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++"
)
_NAME = re.compile(
    r"[A-ZÀ-ÖØ-Þ](?<!\w.)(?:"
    r"(?<=[MDP])(?:rs?|s|me|rof)\.? (?P<titled>[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++)?)"
    r"|[a-zß-öø-ÿ]++(?= (?P<surname>[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++)))"
)
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in a text."""
    return "".join(_DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def find_base_spans(text: str) -> list[Span]:
    """Return high-confidence spans: for each kind, the leftmost non-overlapping matches that pass validation."""
    spans = list(_find_emails(text))
    for run in _NUMBER_RUN.finditer(text):
        for match in _IP.finditer(text, *run.span()):
            if all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
            ):
                spans.append(Span("ip", *match.span()))
        for match in _CARD.finditer(text, *run.span()):
            if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                spans.append(Span("card", *match.span()))
        for match in _PHONE.finditer(text, *run.span()):
            if 8 <= len(extract_digits(match[0])) <= 15:
                spans.append(Span("phone", *match.span()))
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each @ sign. A forward search would be quadratic on long words."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def find_candidate_spans(text: str, base_spans: list[Span]) -> list[Span]:
    """Return candidate PII spans, excluding any that overlap a base span."""
    candidates = list(_find_loose_matches(text))
    if candidates and base_spans:
        base_mask = bytearray(len(text))
        for span in base_spans:
            base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        return [
            span for span in candidates if base_mask.find(1, span.start, span.end) < 0
        ]
    return candidates


def _find_loose_matches(text: str) -> Iterator[Span]:
    for match in _NAME.finditer(text):
        bounds = (
            match.span("titled")
            if match["titled"]
            else (match.start(), match.end("surname"))
        )
        yield Span("name", *bounds)
    if "[at]" in text or "(at)" in text or " dot " in text:
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    for line_bounds in _lines_with_digits(text):
        yield from (
            Span(match.lastgroup, *match.span())
            for match in _LOOSE_NUMBER.finditer(text, *line_bounds)
        )
        for kind, pattern in (("iban", _IBAN), ("ip", _IPV6), ("secret", _SECRET)):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *line_bounds)
            )


def _lines_with_digits(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while digit := _DIGIT.search(text, end):
        start = text.rfind("\n", 0, digit.start()) + 1
        end = text.find("\n", digit.end())
        end = len(text) if end < 0 else end
        yield start, end
