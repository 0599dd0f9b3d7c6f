"""Patterns for candidate PII spans and the labeling functions that vote on them.

Patterns are Java regular expressions. Their quantifiers are possessive and match only from the start
of a run, which keeps matching linear and avoids stack overflow on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderkiln.llm.columns import let

# Gazetteers: common given names, capitalised words that are not names, email providers,
# role-based mailboxes, payment card issuer prefixes, and access key prefixes.
GIVEN_NAMES = """
    ahmed aisha alice ana anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma
    fatima george hans james jane jean jennifer john jose juan julia karen laura linda luis maria marie mark mary
    michael mohammed olga patricia paul peter pierre priya richard robert sarah sofia sophie susan thomas wei
    william yuki
""".split()
COMMON_WORDS = """
    all and avenue bank city company for general in international license national new north of public road south
    states street the this united university
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo".split()
ROLE_MAILBOXES = "admin contact info no-reply noreply sales support".split()
CARD_ISSUERS = "34 35 37 4 51 52 53 54 55 6011 65".split()
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()

_TITLES = "Dear|Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Prof|Sr|Sra"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda span: F.length(_digits(span)).between(min_digits, max_digits)


def _passes_luhn(span: Column) -> Column:
    def compute_checksum(reversed_digits: Column) -> Column:
        doubled = F.translate(reversed_digits, "0123456789", "0246813579")
        terms = F.transform(
            F.sequence(F.lit(1), F.length(reversed_digits)),
            lambda pos: F.substring(
                F.when(pos % 2 == 0, doubled).otherwise(reversed_digits), pos, 1
            ).try_cast("int"),
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)

    return let(F.reverse(_digits(span)), compute_checksum) % 10 == 0


def _always_true(span: Column) -> Column:
    return F.lit(True)


def _always_false(span: Column) -> Column:
    return F.lit(False)


class SpanFinder(NamedTuple):
    """A regex pattern and validation checks for candidate spans of one PII kind."""

    kind: str
    pattern: str
    is_candidate: Callable[[Column], Column] = _always_true
    is_certain: Callable[[Column], Column] = _always_false
    """Matches that pass this check are reported regardless of the classifier score."""
    needs: str | None = "digit"
    """Prefilter column, "digit" or "at_sign". Texts where it is false are skipped."""


FINDERS = (
    SpanFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_certain=_always_true,
        needs="at_sign",
    ),
    SpanFinder(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda span: span.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        _always_true,
    ),
    SpanFinder(
        "card", r"[0-9](?:[ -]?[0-9])++", _has_digit_count(12, 19), _passes_luhn
    ),
    SpanFinder(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digit_count(9, 15), _always_true
    ),
    SpanFinder(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    SpanFinder("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    SpanFinder(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        lambda span: span.rlike("[0-9]") & span.rlike("[A-Za-z]"),
    ),
    SpanFinder(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}) )\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++",
        needs=None,
    ),
)
KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))


class Labeler(NamedTuple):
    """A labeling function for one PII kind: votes 1 if `speaks_for`, else -1 if `speaks_against`, else 0 (abstain)."""

    name: str
    kind: str
    speaks_for: Column
    speaks_against: Column

    @property
    def vote(self) -> Column:
        """The vote expression for a row with `kind`, `span` and `before` (the preceding context)."""
        return (
            F.when(F.col("kind") != self.kind, 0)
            .when(self.speaks_for, 1)
            .when(self.speaks_against, -1)
            .otherwise(0)
        )


def default_labelers() -> list[Labeler]:
    """Return the default labelers: regex and gazetteer checks on the span, and context checks on the preceding text."""
    span = F.col("span")
    before = F.col("before")
    abstain = F.lit(False)
    first_name, last_name = (
        F.lower(F.substring_index(span, " ", index)) for index in (1, -1)
    )
    mailbox, domain = (
        F.lower(F.substring_index(span, "@", index)) for index in (1, -1)
    )
    provider = F.substring_index(domain, ".", 1)

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?<![a-z])(?:{keywords})\W*(?:\b\w+\W+){{0,2}}$")

    def starts_with(prefixes: list[str]) -> Column:
        return span.rlike(f"^(?:{'|'.join(prefixes)})")

    has_name_context = before.rlike(
        rf"(?i)\b(?:{_TITLES}|name is|name:|signed|regards)\W+$"
    )
    has_common_word = first_name.isin(COMMON_WORDS) | last_name.isin(COMMON_WORDS)
    is_reference = is_preceded_by("order|invoice|serial|tracking|isbn|part|sku")
    is_digest = is_preceded_by("commit|checksum|sha")
    return [
        Labeler("email_regex", "email", span.rlike(r"\.[A-Za-z]{2,}$"), F.lit(True)),
        Labeler(
            "email_gazetteer",
            "email",
            provider.isin(MAIL_PROVIDERS),
            mailbox.isin(ROLE_MAILBOXES),
        ),
        Labeler(
            "email_context",
            "email",
            is_preceded_by("e-?mail|contact|write to"),
            abstain,
        ),
        Labeler(
            "ip_regex",
            "ip",
            span.rlike("^(?!127[.]|10[.]|192[.]168[.])[1-9][0-9]"),
            F.lit(True),
        ),
        Labeler(
            "ip_context",
            "ip",
            is_preceded_by("ip|host|address|client|login"),
            is_preceded_by("version|release|section"),
        ),
        Labeler(
            "card_regex",
            "card",
            span.rlike(r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"),
            abstain,
        ),
        Labeler("card_checksum", "card", _passes_luhn(span), F.lit(True)),
        Labeler("card_gazetteer", "card", starts_with(CARD_ISSUERS), F.lit(True)),
        Labeler(
            "card_context",
            "card",
            is_preceded_by("card|visa|mastercard|amex|paid with"),
            is_reference,
        ),
        Labeler("phone_regex", "phone", span.rlike(r"^[+(]"), span.rlike("^[01]")),
        Labeler(
            "phone_context",
            "phone",
            is_preceded_by("phone|tel|call|mobile|fax"),
            is_reference,
        ),
        Labeler(
            "national_id_regex",
            "national_id",
            ~span.rlike("^(?:000|666|9)|-00-|0000$"),
            F.lit(True),
        ),
        Labeler(
            "national_id_context",
            "national_id",
            is_preceded_by("ssn|social security|taxpayer"),
            is_reference,
        ),
        Labeler(
            "secret_regex",
            "secret",
            F.regexp_count(span, F.lit("[A-Za-z][0-9]")) >= 3,
            F.lit(True),
        ),
        Labeler("secret_gazetteer", "secret", starts_with(KEY_PREFIXES), abstain),
        Labeler(
            "secret_context",
            "secret",
            is_preceded_by("token|key|secret|password|bearer"),
            is_digest,
        ),
        Labeler("person_regex", "person", abstain, span.rlike(r"^(\S+) \1$")),
        Labeler(
            "person_gazetteer",
            "person",
            first_name.isin(GIVEN_NAMES) & ~has_common_word,
            has_common_word | ~has_name_context,
        ),
        Labeler(
            "person_context",
            "person",
            has_name_context,
            before.rlike(r"(?i)\b(?:the|in|at) $"),
        ),
    ]
