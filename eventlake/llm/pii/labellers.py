"""Labelling functions. Each votes that a candidate is PII (1), is not PII (-1), or abstains (0)."""

import ipaddress
import re
from typing import NamedTuple

from eventlake.llm.pii.patterns import Span, extract_digits, passes_luhn

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset("""
    alice ana andreas anna antonio barbara camille carlos carmen catherine charles claire daniel david elena
    elizabeth emily emma francisco françois george hans isabel isabelle jacques james jane javier jean jennifer
    jessica john jorge joseph josé juan julia jürgen karen klaus laura linda lucía luis manuel margaret maria marie
    mary maría matthew michael michel miguel monika nathalie nicolas olivia pablo patricia paul peter philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """.split())
# Words indicating that a capitalised word pair names a place, an organisation or a document.
NON_PERSON_WORDS = frozenset("""
    avenue bank church city college commons company corporation county foundation general group hospital inc
    institute international island license limited national new park policy public river road saint school
    software states station street the united university
    """.split())
# Top-level domains recognised in email addresses.
TOP_LEVEL_DOMAINS = frozenset(
    "at au be ca ch com de edu es eu fr gov info io it net nl org uk us".split()
)
# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}
# Issuer prefixes and card number lengths of the major card schemes.
CARD_ISSUERS = re.compile(
    r"4\d{12}(\d{3}){0,2}|(5[1-5]|2[2-7]|35|6[025])\d{14}|3[47]\d{13}|3[068]\d{12}"
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context keywords that indicate each kind of PII.
CUES = {
    "email": frozenset("contact correo courriel email mail write".split()),
    "ip": frozenset("address client host ip ipv6 login".split()),
    "card": frozenset(
        "amex card carte credit karte kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
    ),
    "iban": frozenset("account compte cuenta iban konto transfer".split()),
    "ssn": frozenset("security social ssn taxpayer".split()),
    "secret": frozenset(
        "apikey auth bearer credential key passwd password secret token".split()
    ),
    "name": frozenset(
        "dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora signed".split()
    ),
}
# Context keywords that indicate a non-personal identifier.
NEGATIVE_CUES = frozenset(
    "build checksum commit digest hash invoice isbn md5 order serial sha sha1 sha256 sku tracking version".split()
)

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_WORD = re.compile(r"[^\W_]+")
_NATIONAL_PHONE = re.compile(
    r"(\+\d+ )?\(\d{2,4}\) ?\d{3,4}[ -]\d{4}|\d{3}([.-])\d{3}\2\d{4}|0\d([ .]\d\d){4}"
)
_DATE_OR_AMOUNT = re.compile(
    r"\d{4}-\d\d-\d\d|\d\d?[.-]\d\d?[.-]\d{4}|\d{4}-\d{4}|\d+\.\d+|\d{1,3}([ .]\d{1,3}){2,3}"
)
_ISSUED_SSN = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")


class Mention(NamedTuple):
    """A PII candidate with the lower-cased context words immediately before and after it."""

    kind: str
    value: str
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> "Mention":
        """Build a mention from a span and its surrounding text."""
        before = extract_words(
            text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        )
        after = extract_words(text[span.end : span.end + _CONTEXT_CHARACTERS])
        return cls(
            span.kind,
            text[span.start : span.end],
            before[-_CONTEXT_WORDS:],
            after[:_CONTEXT_WORDS],
        )


def extract_words(text: str) -> list[str]:
    """Split a text into lower-cased alphanumeric words."""
    return _WORD.findall(text.lower())


def regex_vote(mention: Mention) -> int:
    """Vote by validating the format and, where applicable, the check digits."""
    value = mention.value
    match mention.kind:
        case "email":
            return int("[at]" in value or "(at)" in value)
        case "ip":
            return _to_vote(_is_ipv6(value))
        case "card":
            return (
                int(len(extract_digits(value)) >= 15)
                if passes_luhn(extract_digits(value))
                else -1
            )
        case "phone":
            return (
                1
                if _NATIONAL_PHONE.fullmatch(value)
                else -bool(_DATE_OR_AMOUNT.fullmatch(value))
            )
        case "iban":
            iban = value.replace(" ", "")
            return _to_vote(
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
        case "ssn":
            return _to_vote(_ISSUED_SSN.fullmatch(value))
        case "secret":
            return -(len(extract_words(value)) > len(value) / 6)
    return 0


def gazetteer_vote(mention: Mention) -> int:
    """Vote by looking up known names, domains, countries, card issuers and key prefixes."""
    value = mention.value
    match mention.kind:
        case "email":
            return _to_vote(TOP_LEVEL_DOMAINS.intersection(extract_words(value)[-1:]))
        case "card":
            return 0 if CARD_ISSUERS.fullmatch(extract_digits(value)) else -1
        case "iban" if value[:2] in IBAN_LENGTHS:
            return _to_vote(len(value.replace(" ", "")) == IBAN_LENGTHS[value[:2]])
        case "secret":
            return int(value.startswith(KEY_PREFIXES))
        case "name":
            words = extract_words(value)
            return (
                -1
                if NON_PERSON_WORDS.intersection(words)
                else int(words[0] in GIVEN_NAMES)
            )
    return 0


def context_vote(mention: Mention) -> int:
    """Vote using the nearest positive or negative context keyword before the candidate."""
    for word in reversed(mention.before):
        if word in CUES[mention.kind] or word in NEGATIVE_CUES:
            return _to_vote(word in CUES[mention.kind])
    return 0


LABELLERS = {"regex": regex_vote, "gazetteer": gazetteer_vote, "context": context_vote}


def votes(mention: Mention) -> list[int]:
    """Return each labeller's vote, in `LABELLERS` order."""
    return [labeller(mention) for labeller in LABELLERS.values()]


def _to_vote(is_pii: object) -> int:
    return 1 if is_pii else -1


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
