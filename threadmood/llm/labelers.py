"""Candidate extraction and weak labeling functions for personal data (PII) detection.

A *candidate* is a struct of kind, value, before and after. A labeler votes 1 (PII), -1 (not PII)
or 0 (abstain). No labeler is trusted on its own: ``personal_data`` learns the reliability of
each.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmood.llm.columns import bind_once
from threadmood.llm.spans import find_matches

_CAPITALISED = r"\p{Lu}\p{Ll}{1,20}+"

# Permissive patterns for each kind of PII. If several match, the first takes precedence.
CANDIDATE_PATTERNS = {
    "email": r"[\w.%+-]{1,64}+(?:@| ?[\[(]at[\])] ?)[\w-]{1,63}+"
    r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,8}+",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}|\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)\d{3,4}[ .-]?\d{4}",
    "address": rf"\d{{1,5}}(?: {_CAPITALISED}){{2,3}}",
    "name": rf"{_CAPITALISED} {_CAPITALISED}(?! {_CAPITALISED})",
}

# Conventional formats by kind of PII.
STANDARD_FORMATS = {
    "email": r"[A-Za-z].*[A-Za-z]{2}",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "card": r"\d{15,16}|\d{4}([ -])\d{4,6}\1.*",
    "phone": r"\+.*|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{3,4}\1\d{4}",
}

# Common top-level domains, prefixes of the major card networks, and countries that issue IBANs.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info io eu us uk ca au de at ch fr es it nl br mx in jp cn"
)
CARD_PREFIXES = "4 22 23 24 25 26 27 34 35 36 37 51 52 53 54 55 60 62 65"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Way Rue Calle"
)
# Common English, German, French and Spanish given names.
GIVEN_NAMES = """James John Robert Michael William David Richard Joseph Thomas Charles Daniel Paul
Peter Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emma Anna Alice Jane
Hans Klaus Jürgen Stefan Andreas Ursula Monika Petra Sabine Jean Pierre Michel Philippe Marie
Nathalie Isabelle Sophie José Antonio Manuel Juan Carlos María Maria Carmen Ana Isabel Laura"""
# Words that indicate an institution, place or title of a work, and role-based mailbox names.
IMPERSONAL_WORDS = """License Foundation Software Public University Institute Company Inc Ltd Bank
States Kingdom Republic City County New The This"""
ROLE_MAILBOXES = "noreply no-reply info support sales admin webmaster postmaster abuse"

# Context keywords that precede each kind of PII, and those that precede non-personal numbers.
POSITIVE_CONTEXT_WORDS = {
    "email": "email e-mail mail contact write reach",
    "ip": "ip address client login visitor",
    "iban": "iban account transfer konto compte cuenta",
    "ssn": "ssn social security",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "address": "address lives live resides ship deliver",
    "name": "mr mrs ms dr prof dear name signed herr frau madame monsieur señor señora",
}
NEGATIVE_CONTEXT_WORDS = (
    "version build release isbn order invoice serial tracking sku timestamp section"
)


def candidates(text: Column) -> Column:
    """Extract non-overlapping PII candidates from a text, with their start and end offsets."""
    combined_pattern = (
        rf"(?<![\p{{L}}\d])(?:{'|'.join(CANDIDATE_PATTERNS.values())})(?![\p{{L}}\d])"
    )

    def with_kind(match: Column) -> Column:
        kind_cases = [
            F.when(_full_match(match["value"], pattern), kind)
            for kind, pattern in CANDIDATE_PATTERNS.items()
        ]
        return match.withField("kind", F.coalesce(*kind_cases))

    # Only emails and IPv6 addresses can start with a lowercase letter. Most texts contain
    # neither, so a lookahead lets the matcher skip nearly every character.
    fast_pattern = rf"(?=[\d+(\p{{Lu}}]){combined_pattern}"
    may_have_email_or_ipv6 = text.rlike(r"[@:\])](?<=@|at[\])]|:\p{XDigit}{1,4}:)")
    matches = F.when(
        may_have_email_or_ipv6, find_matches(text, combined_pattern)
    ).otherwise(find_matches(text, fast_pattern))
    return F.transform(matches, with_kind)


def apply_labelers(candidate: Column) -> dict[str, Column]:
    """Return each labeler's vote on a candidate, keyed by labeler name."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def select_by_kind(conditions: Mapping[str, Column]) -> Column:
        return F.coalesce(
            *(
                F.when(candidate["kind"] == kind, condition)
                for kind, condition in conditions.items()
            )
        )

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iU)\b{_regex_alternation(cues)}\W+(?:\w+\W+){{0,2}}\z")

    format_checks = {
        kind: _full_match(value, pattern) for kind, pattern in STANDARD_FORMATS.items()
    }
    validity_checks = {
        "ip": value.contains(":") | has_byte_parts(value),
        "iban": passes_mod_97(value),
        "card": passes_luhn(value),
    }
    gazetteer_checks = {
        "email": value.rlike(rf"(?i)\b{_regex_alternation(TOP_LEVEL_DOMAINS)}\z"),
        "iban": value.rlike(f"^{_regex_alternation(IBAN_COUNTRIES)}"),
        "card": value.rlike(f"^{_regex_alternation(CARD_PREFIXES)}"),
        "address": value.rlike(rf" {_regex_alternation(STREET_TYPES)}(?: |\z)"),
        "name": value.rlike(f"^{_regex_alternation(GIVEN_NAMES)} "),
    }
    impersonal_checks = {
        "email": value.rlike(rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}[@ \[(]"),
        "ip": value.rlike(r"^(?:0|10|127|192\.168|255)\."),
        "name": value.rlike(rf"(?:^| ){_regex_alternation(IMPERSONAL_WORDS)}(?: |\z)"),
    }
    # Common false positives: a repeated digit or word, a timestamp, or a Unix epoch time.
    is_look_alike = _full_match(
        value, r"(\d)(?:\D?\1)+|(\S+) \2|(?:19|20)\d\d[01]\d[0-3]\d+|1\d{9}(?:\d{3})?"
    )
    is_inside_token = before.rlike(r"(?:[/_#]|\d[.,-])\z") | after.rlike(
        r"^(?:[/_]\w|[.,-]\d)"
    )
    return {
        "regex_format": _vote_positive_or_negative(select_by_kind(format_checks)),
        "regex_checksum": _vote_positive_or_negative(select_by_kind(validity_checks)),
        "regex_look_alike": -_vote_positive_or_abstain(is_look_alike),
        "gazetteer_listed": _vote_positive_or_negative(
            select_by_kind(gazetteer_checks)
        ),
        "gazetteer_impersonal": -_vote_positive_or_abstain(
            select_by_kind(impersonal_checks)
        ),
        "context_cue": _vote_positive_or_abstain(
            select_by_kind(
                {k: is_preceded_by(cues) for k, cues in POSITIVE_CONTEXT_WORDS.items()}
            )
        ),
        "context_counter_cue": -_vote_positive_or_abstain(
            is_preceded_by(NEGATIVE_CONTEXT_WORDS)
        ),
        "context_inside_token": -_vote_positive_or_abstain(is_inside_token),
    }


def extract_features(candidate: Column) -> list[Column]:
    """Extract binary features of a candidate that are not used by any labeler."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    conditions = [
        value.rlike(r"\d\D+\d"),
        F.length(value) >= 16,
        before.rlike(r"[:\n] *\z"),
    ]
    return [
        _vote_positive_or_abstain(condition)
        for condition in [*conditions, after.rlike(r"^[.,;\n]")]
    ]


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def has_byte_parts(value: Column) -> Column:
    """Check whether every dot-separated octet is at most 255."""
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.nvl(octet.try_cast("int"), F.lit(256)) < 256
    )


def passes_luhn(value: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return bind_once(
            digit.cast("int") * (1 + index % 2),
            lambda n: F.when(n > 9, n - 9).otherwise(n),
        )

    weighted_digits = F.transform(
        _characters(F.reverse(extract_digits(value))), weight_digit
    )
    return _fold(weighted_digits, lambda acc, n: acc + n) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check whether the letters and digits pass the IBAN mod-97 checksum."""
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        _characters(rotated), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        _fold(numbers, lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97)
        == 1
    )


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9A-Z]"), 0)


def _fold(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(numbers, F.lit(0), merge)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _vote_positive_or_abstain(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _vote_positive_or_negative(condition: Column) -> Column:
    return F.nvl(2 * condition.cast("int") - 1, F.lit(0))
