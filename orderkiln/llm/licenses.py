"""Licence detection by matching sentence sequences.

Follows German et al., "A Sentence-Matching Method for Automatic License Identification of
Source Code Files", 2010. Licence-related sentences are normalised and mapped to known sentence
identifiers, then ordered rules map runs of identifiers to licences. An unrecognised sentence
breaks a run, so a modified licence is not mistaken for the original.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.columns import let
from orderkiln.llm.license_rules import (
    CATEGORIES,
    CUE_WORDS,
    NEGATION_PATTERN,
    LEGAL_WORDS,
    SENTENCE_PATTERNS,
    NEUTRAL_IDENTIFIERS,
    RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCES,
    LicenseRule,
)

# Notices are often wrapped, so a line break ends a sentence only if the next line has no words.
_SENTENCE_END = r"(?<=[.!?])(?<! v\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_UNKNOWN = "unknown"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect licences in `text` and add or replace the `license_scan` struct column, without a shuffle.

    The struct holds the sorted, distinct `licenses` found anywhere in the text, their most restrictive
    `category`, and the `sentence_ids` they were derived from. Matching ignores case, punctuation, line
    wrapping and comment markers. If no rule matches the licence-related sentences, the category is
    "unknown". Texts without such sentences, including null and empty texts, get "none" and empty arrays.
    """
    # Custom patterns may lack the keywords, so disable the prefilter: the empty string matches every sentence.
    keywords = (
        (*LEGAL_WORDS, *CUE_WORDS) if patterns.items() <= SENTENCES.items() else ("",)
    )

    def extract_identifiers(text: Column) -> Column:
        candidates = F.filter(
            F.split(text, _SENTENCE_END),
            lambda sentence: _contains_any(sentence, keywords),
        )
        ids = F.flatten(
            F.transform(
                candidates, lambda sentence: _identify_sentence(sentence, patterns)
            )
        )
        return F.when(_contains_any(text, keywords), ids).otherwise(
            _empty_identifiers()
        )

    return docs.withColumn(
        "license_scan",
        let(
            let(F.lower("text"), extract_identifiers),
            lambda ids: _build_scan_result(ids, rules),
        ),
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(operator.or_, [text.contains(keyword) for keyword in keywords])


def _empty_identifiers() -> Column:
    return F.array().cast("array<string>")


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to single-spaced words and version numbers, respelling "licence" as "license"."""
    cleaned = F.regexp_replace(
        sentence, r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))++", " "
    )
    return F.trim(F.replace(cleaned, F.lit("licenc"), F.lit("licens")))


def _identify_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    def match_patterns(normalised: Column) -> Column:
        def classify(ids: Column) -> Column:
            is_legal_text = _contains_any(sentence, LEGAL_WORDS) | F.exists(
                ids, lambda name: ~name.isin(*NEUTRAL_IDENTIFIERS)
            )
            is_known = (F.size(ids) > 0) & ~normalised.rlike(NEGATION_PATTERN)
            return (
                F.when(~is_legal_text, _empty_identifiers())
                .when(is_known, ids)
                .otherwise(F.array(F.lit(_UNKNOWN)))
            )

        matches = F.array(
            *[
                F.when(normalised.rlike(rf"\b(?:{pattern})\b"), name)
                for name, pattern in patterns.items()
            ]
        )
        return let(F.array_compact(matches), classify)

    return let(_normalise_sentence(sentence), match_patterns)


def _rule_to_struct(rule: LicenseRule) -> Column:
    fields = {
        "license": rule.license,
        "rank": CATEGORIES.index(rule.category),
        "sequence": _delimit_identifiers(rule.sequence),
    }
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _delimit_identifiers(sequence: str) -> str:
    return "".join(f"<{identifier}>" for identifier in sequence.split())


def _match_rules(term_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order and return those that match, replacing consumed identifiers with a placeholder."""

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.replace(acc["rest"], rule["sequence"], F.lit("-"))
        matches = F.array_append(acc["found"], rule)
        updated = F.struct(remaining.alias("rest"), matches.alias("found"))
        return F.when(acc["rest"].contains(rule["sequence"]), updated).otherwise(acc)

    def apply_fallback(acc: Column) -> Column:
        is_reserved = (F.size(acc["found"]) == 0) & acc["rest"].contains(
            _delimit_identifiers(RIGHTS_RESERVED_RULE.sequence)
        )
        return F.when(
            is_reserved, F.array(_rule_to_struct(RIGHTS_RESERVED_RULE))
        ).otherwise(acc["found"])

    empty = F.array().cast("array<struct<license string, rank int, sequence string>>")
    initial = F.struct(
        F.concat(F.lit("<"), F.array_join(term_ids, "><"), F.lit(">")).alias("rest"),
        empty.alias("found"),
    )
    return F.when(
        F.size(term_ids) > 0,
        F.aggregate(
            F.array(*map(_rule_to_struct, rules)), initial, apply_rule, apply_fallback
        ),
    ).otherwise(empty)


def _build_scan_result(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    term_ids = F.filter(ids, lambda identifier: ~identifier.isin(*SENTENCE_PATTERNS))

    def build_struct(matches: Column) -> Column:
        default_category = F.when(F.size(term_ids) > 0, _UNKNOWN).otherwise("none")
        return F.struct(
            F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
            F.coalesce(
                F.get(F.lit(list(CATEGORIES)), F.array_max(matches["rank"])),
                default_category,
            ).alias("category"),
            ids.alias("sentence_ids"),
        )

    return let(_match_rules(term_ids, rules), build_struct)
