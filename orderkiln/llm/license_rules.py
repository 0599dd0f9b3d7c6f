"""Patterns for known licence sentences, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# Ordered from least to most restrictive for a training corpus.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# A sentence containing any of these keywords is licence-related, even if it matches no known pattern.
LEGAL_WORDS = (
    *(
        "licen",
        "copyright",
        "rights",
        "warrant",
        "redistribut",
        "permission",
        "public domain",
    ),
    *("creative commons", "cc by", "cc-by", "cc0", "advertising materials"),
)

# Prefilter: every `SENTENCES` match contains one of these or `LEGAL_WORDS`, regardless of wrapping or punctuation.
CUE_WORDS = (
    "under",
    "governed",
    "subject",
    "endorse",
    "advertising",
    "creative",
    "cc",
    "domain",
    "shall",
    "copy",
)

_GRANT = (
    r"(?:under|spdx license identifier|^license|governed by|subject to)(?: \S+){0,6}? "
)
_VERSION = r"(?: \S+){0,10}? ?v?"
_GNU = r"(?:general public license|gpl)"
_CREATIVE_COMMONS = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w*)"

# Maps each identifier to a regex matched against normalised sentences. A sentence is tagged with
# every identifier it matches, in this order.
SENTENCES = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"used to endorse or promote products derived from this software",
    "mit_notice": rf"{_GRANT}(?<! at )mit",
    "isc_notice": rf"{_GRANT}isc",
    "bsd2_notice": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_notice": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "apache2_notice": rf"{_GRANT}apache(?: software)?(?: license)?(?: version)? v?2",
    "mpl2_notice": rf"{_GRANT}(?:mozilla public license|mpl)(?: version| v)? v?2",
    "affero": rf"{_GRANT}(?:affero {_GNU}|agpl(?:v\d)?)",
    "lesser": rf"{_GRANT}(?:(?:lesser|library) {_GNU}|lgpl(?:v\d)?)",
    "gpl2_notice": rf"{_GRANT}[al]?{_GNU}{_VERSION}2(?!\.1)",
    "gpl21_notice": rf"{_GRANT}l?{_GNU}{_VERSION}2\.1",
    "gpl3_notice": rf"{_GRANT}[al]?{_GNU}{_VERSION}3",
    "or_later": r"or (?:at your option )?(?:any )?later",
    "cc_by": _CREATIVE_COMMONS,
    "cc_nc": rf"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}",
    "cc_sa": rf"{_CREATIVE_COMMONS}(?: {_NON_COMMERCIAL})? {_SHARE_ALIKE}",
    "cc_nd": rf"{_CREATIVE_COMMONS}(?: {_NON_COMMERCIAL})? {_NO_DERIVATIVES}",
    "cc_zero": r"cc0|creative commons zero",
    "unlicense": r"free and unencumbered software released into the public domain",
    "rights_reserved": r"all rights reserved",
    "disclaimer": r"as is(?: \S+){0,8}? warrant\w+|without any warranty|in no event shall",
    "pointer": r"(?:obtain|received) a copy of the|see the(?: \S+){0,4}? license for",
    "copyright": r"copyright (?:c )?\d{4}",
}

# Boilerplate sentences that accompany licences without changing their terms.
SENTENCE_PATTERNS = ("disclaimer", "pointer", "copyright")

# Generic phrases that only count when the sentence is licence-related for another reason.
NEUTRAL_IDENTIFIERS = ("or_later",)

# A negated sentence grants nothing, whichever licence it names.
NEGATION_PATTERN = (
    r"(?:not|never|no longer)(?: be)? (?:licensed|released|distributed|available) under"
)


class LicenseRule(NamedTuple):
    """A licence (SPDX identifier where available) and the consecutive sentence identifiers that match it."""

    license: str
    category: str
    sequence: str


# Applied in order. A match consumes its sentences, so longer sequences must precede their subsequences.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_notice"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_notice"),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition"),
    LicenseRule("MIT", "permissive", "mit_notice"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule("ISC", "permissive", "isc_notice"),
    LicenseRule("Apache-2.0", "permissive", "apache2_notice"),
    LicenseRule("MPL-2.0", "copyleft", "mpl2_notice"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "affero gpl3_notice or_later"),
    LicenseRule("AGPL-3.0-only", "copyleft", "affero gpl3_notice"),
    LicenseRule("LGPL-3.0-or-later", "copyleft", "lesser gpl3_notice or_later"),
    LicenseRule("LGPL-3.0-only", "copyleft", "lesser gpl3_notice"),
    LicenseRule("LGPL-2.1-or-later", "copyleft", "lesser gpl21_notice or_later"),
    LicenseRule("LGPL-2.1-only", "copyleft", "lesser gpl21_notice"),
    LicenseRule("LGPL-2.0-or-later", "copyleft", "lesser gpl2_notice or_later"),
    LicenseRule("LGPL-2.0-only", "copyleft", "lesser gpl2_notice"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl3_notice or_later"),
    LicenseRule("GPL-3.0-only", "copyleft", "gpl3_notice"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl2_notice or_later"),
    LicenseRule("GPL-2.0-only", "copyleft", "gpl2_notice"),
    LicenseRule("CC-BY-NC-SA", "restricted", "cc_by cc_nc cc_sa"),
    LicenseRule("CC-BY-NC-ND", "restricted", "cc_by cc_nc cc_nd"),
    LicenseRule("CC-BY-NC", "restricted", "cc_by cc_nc"),
    LicenseRule("CC-BY-ND", "restricted", "cc_by cc_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by cc_sa"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
)

# Fallback used only if no other rule matches, because many open licences begin with this sentence.
RIGHTS_RESERVED_RULE = LicenseRule(
    "All-Rights-Reserved", "proprietary", "rights_reserved"
)
