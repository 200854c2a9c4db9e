"""Licence scanner rules: sentence patterns for common licences and the sequences that identify each licence."""

from collections.abc import Mapping
from dataclasses import dataclass

# Keyword stems that flag a sentence as legal text, so it is reported even if it matches no known pattern.
LEGAL_KEYWORD_STEMS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "advertising materials",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "©",
)

_NOTICE_PREFIXES = (
    "under",
    "subject to",
    "governed by",
    "license identifier",
    "license",
)
# Common phrases that make a sentence a candidate for pattern matching. After normalisation, every known sentence
# contains one of these or a legal keyword stem.
HINT_PHRASES = (*_NOTICE_PREFIXES, "endorse or promote", "gnu")

_NOTICE_PREFIX_PATTERN = rf"\b(?:{'|'.join(_NOTICE_PREFIXES)}) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
_VERSION = r"(?:version |v ?)?"
_PUBLISHED = (
    r"(?:license )?(?:as published by the free software foundation )?(?:either )?"
)
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?later"
_GNU_FAMILIES = {
    "AGPL": (r"(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        r"(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": (r"(?:general public license|gpl)", ("2.0", "3.0")),
    "GFDL": (r"(?:free documentation license|gfdl)", ("1.2", "1.3")),
}
_CREATIVE_COMMONS = (
    r"\b(?:cc by|creative commons (?:by|attribution)|creativecommons org licenses by)"
)
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w+(?: works)?)"
_CC_TERMS = {
    "": "",
    "-SA": _SA,
    "-ND": _ND,
    "-NC": _NC,
    "-NC-SA": _NC + _SA,
    "-NC-ND": _NC + _ND,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_number_pattern(version: str) -> str:
    """Build a regex for a normalised version number, where the dot is a space and a trailing zero is optional."""
    major, minor = version.split(".")
    return rf"{major}(?: 0)?+\b(?! \d\b)" if minor == "0" else rf"{major} {minor}\b"


def _ambiguous_name_pattern(name: str) -> str:
    """Build a stricter notice regex for a licence name that also has other meanings."""
    return rf"{_NOTICE_PREFIX_PATTERN}{name}(?: license|$)|license identifier {name}\b"


def _build_notice_patterns() -> dict[str, str]:
    """Build licence notice regexes keyed by SPDX identifier. Unversioned notices get unversioned identifiers."""
    patterns = {
        "MIT": _ambiguous_name_pattern("(?:mit|expat)"),
        "ISC": _ambiguous_name_pattern("isc"),
        "Zlib": _ambiguous_name_pattern("zlib"),
        "Apache-2.0": rf"{_NOTICE_PREFIX_PATTERN}apache (?:software )?(?:license )?{_VERSION}{_version_number_pattern('2.0')}",
        "MPL-2.0": rf"{_NOTICE_PREFIX_PATTERN}(?:mozilla public license|mpl) {_VERSION}{_version_number_pattern('2.0')}",
        "EPL-2.0": rf"{_NOTICE_PREFIX_PATTERN}(?:eclipse public license|epl) {_VERSION}{_version_number_pattern('2.0')}",
        "BSL-1.0": rf"{_NOTICE_PREFIX_PATTERN}(?:boost software license|bsl 1 0)",
        "BSD-2-Clause": rf"{_NOTICE_PREFIX_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "BSD-3-Clause": rf"{_NOTICE_PREFIX_PATTERN}(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "Unlicense": rf"{_NOTICE_PREFIX_PATTERN}unlicense\b|this is free and unencumbered software released into the public domain",
        "CC0-1.0": rf"{_NOTICE_PREFIX_PATTERN}(?:creative commons )?(?:cc0|zero v?1 0)\b|creativecommons org publicdomain zero",
        "LicenseRef-Public-Domain": (
            r"(?<!unencumbered software )(?:released into|placed in|dedicated to) the public domain"
        ),
    }
    for family, (name_pattern, versions) in _GNU_FAMILIES.items():
        base_pattern = rf"{_NOTICE_PREFIX_PATTERN}(?:gnu )?{name_pattern}"
        for version in versions:
            versioned_pattern = rf"{base_pattern} ?{_PUBLISHED}{_VERSION}{_version_number_pattern(version)}"
            patterns[f"{family}-{version}"] = rf"{versioned_pattern}(?!{_OR_LATER})"
            patterns[f"{family}-{version}-or-later"] = versioned_pattern + _OR_LATER
        patterns[family] = rf"{base_pattern}\b(?! ?{_PUBLISHED}{_VERSION}\d)"
    for suffix, terms in _CC_TERMS.items():
        base_pattern = _CREATIVE_COMMONS + terms
        patterns |= {
            f"CC-BY{suffix}-{v}": rf"{base_pattern} (?:license )?{_VERSION}{_version_number_pattern(v)}"
            for v in _CC_VERSIONS
        }
        patterns[f"CC-BY{suffix}"] = (
            rf"{_NOTICE_PREFIX_PATTERN}{base_pattern}\b(?!{_NC}|{_SA}|{_ND}| (?:license )?{_VERSION}\d)"
        )
    return patterns


NOTICE_PATTERNS = _build_notice_patterns()

# Sentence patterns for full licence texts and standard file headers, following the published wording.
CLAUSE_PATTERNS = {
    "copyright": r"\bcopyright (?:c |\d{4}\b)",
    "all-rights-reserved": r"\ball rights reserved\b",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": r"the above copyright notice and this permission notice (?:\w+ ){0,4}shall be included in all",
    "mit-as-is": r"is provided as is without warranty of any kind",
    "no-liability": r"\bin no event (?:shall|will) (?:\w+ ){1,16}be (?:held )?liable",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software without specific prior",
    "bsd-as-is": r"this software is provided (?:by (?:\w+ ){1,16})?as is and any express(?:ed)? or implied warranties",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc-condition": r"provided that the above copyright notice and this permission notice appear in all copies",
    "isc-as-is": r"is provided as is and (?:\w+ ){1,6}disclaims? all warranties",
    "zlib-as-is": r"is provided as is without any express or implied warranty",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license",
    "apache-as-is": r"distributed under the license is distributed on an as is basis",
    "apache-see": r"see the license for the specific language governing permissions",
    "gnu-no-warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gnu-see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": r"you should have received a copy of the gnu",
}

# Each rule pairs a licence with its ordered sentence identifiers; "?" marks an optional sentence.
# If several rules match at the same position, the first takes precedence.
_OPTIONAL_RIGHTS_RESERVED = "all-rights-reserved?"
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        f"{_OPTIONAL_RIGHTS_RESERVED} bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement bsd-as-is?",
    ),
    (
        "BSD-3-Clause",
        f"{_OPTIONAL_RIGHTS_RESERVED} bsd-grant bsd-source bsd-binary bsd-endorsement bsd-as-is?",
    ),
    (
        "BSD-2-Clause",
        f"{_OPTIONAL_RIGHTS_RESERVED} bsd-grant bsd-source bsd-binary bsd-as-is",
    ),
    ("MIT", f"{_OPTIONAL_RIGHTS_RESERVED} mit-grant mit-condition mit-as-is?"),
    ("MIT-0", f"{_OPTIONAL_RIGHTS_RESERVED} mit-grant mit-as-is"),
    ("ISC", f"{_OPTIONAL_RIGHTS_RESERVED} isc-grant isc-condition isc-as-is?"),
    ("0BSD", f"{_OPTIONAL_RIGHTS_RESERVED} isc-grant isc-as-is"),
    ("Zlib", f"{_OPTIONAL_RIGHTS_RESERVED} zlib-as-is no-liability zlib-grant"),
    *((name, name) for name in NOTICE_PATTERNS),
    ("LicenseRef-All-Rights-Reserved", "all-rights-reserved"),
)


@dataclass(frozen=True)
class LicenseRuleSet:
    """Legal keyword stems, normalised sentence patterns keyed by identifier, and ordered rules over those identifiers.

    A sentence with no stem is matched against the patterns only if its normalised form contains one of the `hints`.
    By default, every sentence is a candidate.
    """

    stems: tuple[str, ...]
    sentences: Mapping[str, str]
    rules: tuple[tuple[str, str], ...]
    hints: tuple[str, ...] = ("",)


COMMON_LICENSES = LicenseRuleSet(
    LEGAL_KEYWORD_STEMS, CLAUSE_PATTERNS | NOTICE_PATTERNS, LICENSE_RULES, HINT_PHRASES
)
