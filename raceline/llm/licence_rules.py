"""Licence detection rules: text normalisation, sentence patterns, and the sentence sequences that identify a licence.

Phrases are taken from the public licence texts and their standard notices. Licences are named by SPDX identifier.
"""

from typing import NamedTuple

# Prefilter: a lower-cased sentence is a candidate if it contains one of these keywords. Every known sentence does.
LEGAL_KEYWORDS = (
    "licen copyright © warrant permission redistribut reserved liab endorse advertising unencumbered domain commons "
    "gpl apache bsd cc0 under"
).split()
# The subset of keywords that marks a sentence as legal text even if it matches no known pattern.
LEGAL_SENTENCE_PATTERN = (
    r"\b(?:licens|copyright|warrant(?:y|ies)|redistribut|liab(?:le|ility))"
)

# Regex (pattern, replacement) pairs, applied in order to a lower-cased sentence.
NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"\blicense\s*+:", " licensed under "),
    (r"(?<=[0-9])\+", " or later "),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    ("[^a-z0-9.]+", " "),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl)v?)(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
    ("affero general public license", "agpl"),
    ("(?:lesser|library) general public license", "lgpl"),
    ("general public license", "gpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons", "cc"),
    (r"\battribution\b", "by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    (r"\bno ?deriv[a-z]*(?: works)?", "nd"),
    (" {2,}", " "),
    ("^ | $", ""),
)

_GRANT_PATTERN = (
    r"(?<!not )(?<!no longer )\b(?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|governed by|covered by|subject to the terms of|spdx license identifier) (?:(?!not )\S+ ){0,8}?"
)
_PUBLISHER_PATTERN = (
    "(?:license )?(?:as published by the free software foundation )?(?:either )?"
)


def _build_grant_pattern(name_pattern: str) -> str:
    return rf"{_GRANT_PATTERN}(?:{name_pattern})(?![a-z0-9.])"


_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC_TERMS = {
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


# Maps each known sentence id to its regex. A sentence that matches several patterns gets all of their ids.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c )?(?:copyright )?[0-9]{4}\b|\bcopyright c\b",
    "all_rights": r"\ball rights reserved\b",
    "public_domain": r"\b(?:released|dedicated|placed|is) (?:in|into|to) the public domain\b",
    "unlicense_grant": "free and unencumbered software",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": r"\b(?:is provided (?:\S+ ){0,12}?|on an )as is\b",
    "no_liability": r"\bin no event (?:shall|will) (?:\S+ ){0,12}?be (?:held )?liable\b",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "gnu_no_warranty": "in the hope that it will be useful but without any warranty",
    "gnu_details": r"\bsee the gnu [al]?gpl for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "see_license": "see the license for the specific language governing permissions",
    "names_mit": _build_grant_pattern("mit"),
    "names_isc": _build_grant_pattern("isc"),
    "names_unlicense": _build_grant_pattern("unlicense"),
    "names_apache": _build_grant_pattern("apache"),
    "names_apache_2": _build_grant_pattern("apache (?:software )?(?:license )?2"),
    "names_bsd": _build_grant_pattern("bsd"),
    "names_bsd_2": _build_grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "names_bsd_3": _build_grant_pattern(
        "bsd 3 clause|3 clause bsd|new bsd|modified bsd"
    ),
    "names_mpl_2": _build_grant_pattern("mpl 2"),
    "names_epl_2": _build_grant_pattern("epl 2"),
    "names_cc0": _build_grant_pattern("cc0|cc zero"),
    **{
        f"names_{family.lower()}": _build_grant_pattern(family.lower())
        for family in _GNU_VERSIONS
    },
    **{
        f"names_{family.lower()}_{version}": _build_grant_pattern(
            f"{family.lower()} {_PUBLISHER_PATTERN}{_version_pattern(version)}"
        )
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
    },
    "or_later": r"gpl (?:\S+ ){1,16}?or (?:at your option )?(?:any )?later\b",
    **{
        f"names_cc_{terms.lower()}": _build_grant_pattern(
            f"cc {terms.lower().replace('-', ' ')}(?! nc| sa| nd)"
        )
        for terms in _CC_TERMS
    },
    **{
        f"cc_{version}": rf"\bcc by(?: nc| sa| nd| license)* {_version_pattern(version)}(?![0-9.])"
        for version in _CC_VERSIONS
    },
}

# Ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """A licence and the ordered sequence of sentence ids that identifies it. An id ending in `?` is optional."""

    licence: str
    usage: str
    sequence: str


def _build_gnu_rules() -> list[LicenceRule]:
    rules = []
    for family, versions in _GNU_VERSIONS.items():
        sentence_id = f"names_{family.lower()}"
        for version in versions:
            rules.append(
                LicenceRule(
                    f"{family}-{version}-or-later",
                    "copyleft",
                    f"{sentence_id} {sentence_id}_{version} or_later",
                )
            )
            rules.append(
                LicenceRule(
                    f"{family}-{version}-only",
                    "copyleft",
                    f"{sentence_id} {sentence_id}_{version}",
                )
            )
        rules.append(LicenceRule(family, "copyleft", sentence_id))
    return rules


def _build_cc_rules() -> list[LicenceRule]:
    rules = []
    for terms, usage in _CC_TERMS.items():
        sentence_id = f"names_cc_{terms.lower()}"
        rules += [
            LicenceRule(f"CC-{terms}-{version}", usage, f"{sentence_id} cc_{version}")
            for version in _CC_VERSIONS
        ]
        rules.append(LicenceRule(f"CC-{terms}", usage, sentence_id))
    return rules


# Rules are applied in order and consume the sentence ids they match, so more specific rules must come first.
LICENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is"),
    LicenceRule("BSD-3-Clause", "permissive", "names_bsd names_bsd_3"),
    LicenceRule("BSD-2-Clause", "permissive", "names_bsd names_bsd_2"),
    LicenceRule("BSD", "permissive", "names_bsd"),
    LicenceRule("MIT", "permissive", "mit_grant mit_condition"),
    LicenceRule("MIT-0", "permissive", "mit_grant as_is no_liability"),
    LicenceRule("MIT", "permissive", "names_mit"),
    LicenceRule("ISC", "permissive", "isc_grant isc_condition"),
    LicenceRule("0BSD", "permissive", "isc_grant as_is no_liability"),
    LicenceRule("ISC", "permissive", "names_isc"),
    LicenceRule("Zlib", "permissive", "as_is no_liability? zlib_grant"),
    LicenceRule("BSL-1.0", "permissive", "boost_grant"),
    LicenceRule("Apache-2.0", "permissive", "names_apache names_apache_2"),
    LicenceRule("Apache", "permissive", "names_apache"),
    LicenceRule("MPL-2.0", "copyleft", "names_mpl_2"),
    LicenceRule("EPL-2.0", "copyleft", "names_epl_2"),
    *_build_gnu_rules(),
    *_build_cc_rules(),
    LicenceRule("CC0-1.0", "public_domain", "public_domain? names_cc0"),
    LicenceRule("Unlicense", "public_domain", "unlicense_grant public_domain"),
    LicenceRule("Unlicense", "public_domain", "names_unlicense"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
)
# Open licence notices often include "all rights reserved" too, so this rule applies only when no other rule matches.
FALLBACK_RULE = LicenceRule("All-Rights-Reserved", "proprietary", "all_rights")
