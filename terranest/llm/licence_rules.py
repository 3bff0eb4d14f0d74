"""Sentence patterns and matching rules for detecting licences and licence notices.

Sentence patterns apply to normalised text: lowercase words and version numbers separated by single
spaces, using the spelling "license", with no trailing ".0". Licences are named by SPDX identifier.
"""

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Prefilter: any match of ``SENTENCE_PATTERNS`` or ``LEGAL_KEYWORD_PATTERN`` contains one of these, so other texts and
# sentences are skipped. Cues are checked before normalisation, and a space matches any run of non-letters.
CUES = (
    *(
        "licen",
        "copyright",
        "domain",
        "redistribut",
        "permission",
        "warrant",
        "gpl",
        "gnu",
        "mpl ",
        "epl ",
    ),
    *("creative", "cc by", "cc0", "apache", "bsd", "under mit", "under the mit"),
    *("reserved", "vorbehalten", "réservés", "reservados"),
    *(
        "advertising",
        "endorse",
        "misrepresented",
        "provided",
        "later",
        "newer",
        "basis",
    ),
)

# Matches sentences that negate a licence or merely mention it.
DISCLAIMER_PATTERN = (
    r"(not|never|no longer|isn t|wasn t) (\w+ )?(licensed|released|distributed|available|published|covered|under|in the"
    r" public domain)|(in)?compatible with|unlike the"
)
# Matches sentences about licensing, so that unrecognised ones can be reported.
LEGAL_KEYWORD_PATTERN = r"(sub)?licens(e|es|ed|ing|or)|redistribut\w+|warrant(y|ies)"

_GRANT_PATTERN = (
    r"(under|subject to|governed by|covered by|license|licensed|or|and)( \S+){0,9}?"
)
_GNU_PATTERNS = {
    "AGPL": r"(affero general public license|agpl)",
    "LGPL": r"((lesser|library) general public license|lgpl)",
    "GPL": r"((?<!affero |lesser |library )general public license|gpl)",
}
_GNU_VERSIONS = [
    ("AGPL", "3"),
    ("LGPL", "2"),
    ("LGPL", "2.1"),
    ("LGPL", "3"),
    ("GPL", "1"),
    ("GPL", "2"),
    ("GPL", "3"),
]
_CC_PATTERN = r"(cc by|creative commons attribution|creativecommons org licenses by)"
_CC_MODIFIER_PATTERNS = {
    "NC": r"(nc|non ?commercial)",
    "ND": r"(nd|no ?deriv\w+( works)?)",
    "SA": r"(sa|share ?alike)",
}
_CC_VARIANT_TERMS = {
    "NC-ND": "non_commercial",
    "NC-SA": "non_commercial",
    "NC": "non_commercial",
    "ND": "no_derivatives",
    "SA": "copyleft",
    "": "permissive",
}
_ANY_CC_MODIFIER_PATTERN = f"({'|'.join(_CC_MODIFIER_PATTERNS.values())})"


def _version_pattern(version: str) -> str:
    return rf"(version |v ?)?{version.replace('.', r'\.')}"


def _full_version(version: str) -> str:
    return version if "." in version else f"{version}.0"


# Maps sentence identifiers to patterns. A sentence that matches several gets their identifiers in this order.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (c )?\d{4}",
    "reserved": r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "mit_named": rf"{_GRANT_PATTERN} (mit|expat) license|(under( the)?|license) mit|^ ?(the )?mit licensed?",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"this permission notice( \S+){0,5} shall be included in all copies or substantial portions",
    "isc_grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without",
    "isc_notice": r"this permission notice appear in all copies",
    "bsd_grant": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "bsd2_named": rf"{_GRANT_PATTERN} (bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_named": rf"{_GRANT_PATTERN} (bsd 3 clause|3 clause bsd|(new|modified|revised) bsd)",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "boost_named": rf"boost software license {_version_pattern('1')}",
    "apache_named": rf"{_GRANT_PATTERN} apache( software)?( license)? {_version_pattern('2')}|^ ?apache license version 2",
    "apache_use": r"you may not use this file except in compliance with the license",
    "apache_address": r"apache org licenses license 2",
    "mozilla_named": rf"{_GRANT_PATTERN} (mozilla public license|mpl) {_version_pattern('2')}",
    "eclipse1_named": rf"{_GRANT_PATTERN} (eclipse public license|epl) {_version_pattern('1')}",
    "eclipse2_named": rf"{_GRANT_PATTERN} (eclipse public license|epl) {_version_pattern('2')}",
    "gnu_copy": r"you should have received a copy of the gnu|see the gnu( \S+){1,4} for more details",
    **{
        f"{family}_named": rf"({_GRANT_PATTERN}|^ ?gnu) {pattern}(v\S+)?"
        for family, pattern in _GNU_PATTERNS.items()
    },
    **{
        f"gnu_{version}": rf"(general public license|[al]?gpl)( ?v?|( \S+){{0,12}}? version ){_version_pattern(version)}"
        for version in sorted({version for _, version in _GNU_VERSIONS})
    },
    "or_later": r"any later version|\d\S* or (later|newer)",
    "commons_named": _CC_PATTERN,
    **{
        f"commons_{modifier}": rf"{_CC_PATTERN}( {_ANY_CC_MODIFIER_PATTERN})? {pattern}"
        for modifier, pattern in _CC_MODIFIER_PATTERNS.items()
    },
    **{
        f"commons_{version}": rf"{_CC_PATTERN}( {_ANY_CC_MODIFIER_PATTERN}){{0,2}}( license)? {_version_pattern(version)}"
        for version in ("2", "2.5", "3", "4")
    },
    "cc0_named": rf"{_GRANT_PATTERN} (cc0|creative commons zero)|cc0 1|creativecommons org publicdomain zero",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "dedication": r"(is|are|placed|released|dedicated)( \S+){0,3} (in|into|to) the public domain",
    "as_is": r"provided( by( \S+){1,8})? as is|on an as is basis|without (any )?warranty",
}


class Rule(NamedTuple):
    """A licence, its category, and the sequence of sentence identifiers it requires. ``...`` skips up to two."""

    licence: str
    terms: str
    sentences: str


def _build_gnu_rules() -> list[Rule]:
    terms = {"AGPL": "copyleft", "LGPL": "weak_copyleft", "GPL": "copyleft"}
    versioned_rules = [
        Rule(
            f"{family}-{_full_version(version)}-{suffix}",
            terms[family],
            f"{family}_named gnu_{version} {trailing_id}",
        )
        for family, version in _GNU_VERSIONS
        for suffix, trailing_id in (("or-later", "or_later"), ("only", ""))
    ]
    return [
        *versioned_rules,
        *(
            Rule(f"LicenseRef-{family}", terms[family], f"{family}_named")
            for family in _GNU_PATTERNS
        ),
    ]


def _build_cc_rules() -> list[Rule]:
    rules = []
    for variant, terms in _CC_VARIANT_TERMS.items():
        name = f"CC-BY-{variant}".rstrip("-")
        sentences = " ".join(
            f"commons_{part}" for part in f"named-{variant}".rstrip("-").split("-")
        )
        rules += [
            Rule(
                f"{name}-{_full_version(version)}",
                terms,
                f"{sentences} commons_{version}",
            )
            for version in ("2", "2.5", "3", "4")
        ]
        rules.append(Rule(f"LicenseRef-{name}", terms, sentences))
    return rules


# Rules are applied in order and consume their matches, so the longer form of a licence must come first.
RULES = [
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising ... bsd_endorsement",
    ),
    Rule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    Rule("BSD-3-Clause", "permissive", "bsd3_named"),
    Rule("BSD-2-Clause", "permissive", "bsd2_named"),
    Rule("MIT", "permissive", "mit_grant mit_notice"),
    Rule("MIT-0", "permissive", "mit_grant as_is"),
    Rule("MIT", "permissive", "mit_named"),
    Rule("ISC", "permissive", "isc_grant isc_notice"),
    Rule("0BSD", "permissive", "isc_grant as_is"),
    Rule("Zlib", "permissive", "zlib_grant zlib_origin"),
    Rule("BSL-1.0", "permissive", "boost_named"),
    Rule("Apache-2.0", "permissive", "apache_named"),
    Rule("Apache-2.0", "permissive", "apache_use ... apache_address"),
    Rule("MPL-2.0", "weak_copyleft", "mozilla_named"),
    Rule("EPL-1.0", "weak_copyleft", "eclipse1_named"),
    Rule("EPL-2.0", "weak_copyleft", "eclipse2_named"),
    *_build_gnu_rules(),
    *_build_cc_rules(),
    Rule("CC0-1.0", "public_domain", "cc0_named dedication"),
    Rule("CC0-1.0", "public_domain", "cc0_named"),
    Rule("Unlicense", "public_domain", "unlicense_grant dedication"),
    Rule("LicenseRef-Public-Domain", "public_domain", "dedication"),
]
# Open-source notices also say "all rights reserved", so this rule applies only when no licence is granted.
ALL_RIGHTS_RESERVED_RULE = Rule(
    "LicenseRef-All-Rights-Reserved", "reserved", "reserved"
)
