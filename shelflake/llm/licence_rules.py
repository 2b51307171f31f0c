"""Sentence patterns and the rules that combine them for licence detection.

Patterns are matched against normalised sentences: lowercased, with "licence" replaced by "license"
and all punctuation collapsed to single spaces, except for dots in version numbers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = [
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
]


class LicenceRule(NamedTuple):
    """A licence and its sequence of sentence patterns. ``a|b`` matches either; ``a?`` is optional."""

    licence: str
    category: str
    sentences: str


def _version_pattern(number: str) -> str:
    escaped_version = number.removesuffix(".0").replace(".", r"\.")
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return rf"(?: license)?(?: [al]?gpl)?{publisher}(?: version | ?v ?| ){escaped_version}(?:\.0)?(?![.\d])"


def _creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    modifiers = "nc|nd|sa|non ?commercial|no ?deriv|share ?alike"
    return rf"(?:(?:cc|org licenses) by{short_suffix}|creative commons attribution{long_suffix})\b(?! (?:{modifiers}))"


_GPL = "(?:(?<!lesser |library |affero )general public|gpl)"
_LGPL = "(?:(?:lesser|library) general public|lgpl)"
_NC = " non ?commercial"
_ND = " no ?deriv(?:s|atives|ative works)"
_SA = " share ?alike"
_CC_TERMS = {
    "CC-BY": ("permissive", _creative_commons_pattern("", "")),
    "CC-BY-SA": ("copyleft", _creative_commons_pattern(" sa", _SA)),
    "CC-BY-ND": ("no-derivatives", _creative_commons_pattern(" nd", _ND)),
    "CC-BY-NC": ("non-commercial", _creative_commons_pattern(" nc", _NC)),
    "CC-BY-NC-SA": ("non-commercial", _creative_commons_pattern(" nc sa", _NC + _SA)),
    "CC-BY-NC-ND": ("non-commercial", _creative_commons_pattern(" nc nd", _NC + _ND)),
}
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]

# Licence names as they appear in grant sentences, keyed by SPDX identifier where one exists.
_LICENCE_NAME_PATTERNS = {
    "CC0-1.0": ("public-domain", "(?:cc0|(?:cc|creative commons) zero)"),
    "Unlicense": ("public-domain", "unlicense"),
    "MIT": ("permissive", "(?:(?<=under |the |or |identifier )mit|mit license)"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl 1\.0)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "Apache-2.0": ("permissive", "apache(?: software)?" + _version_pattern("2.0")),
    "MPL-2.0": ("copyleft", "(?:mozilla public|mpl)" + _version_pattern("2.0")),
    **{
        f"EPL-{v}": ("copyleft", "(?:eclipse public|epl)" + _version_pattern(v))
        for v in ("1.0", "2.0")
    },
    **{
        f"LGPL-{v}": ("copyleft", _LGPL + _version_pattern(v))
        for v in ("2.0", "2.1", "3.0")
    },
    **{f"GPL-{v}": ("copyleft", _GPL + _version_pattern(v)) for v in ("2.0", "3.0")},
    "LGPL": (
        "copyleft",
        f"{_LGPL}(?!{_version_pattern('[23]')}|{_version_pattern('2.1')})",
    ),
    "GPL": ("copyleft", f"(?<!license ){_GPL}(?!{_version_pattern('[23]')})"),
    "AGPL-3.0": ("copyleft", "(?:affero general public|agpl(?:v3)?)"),
    "GFDL": ("copyleft", "(?:free documentation license|gfdl)"),
    **{
        f"{family}-{version}": (category, pattern + _version_pattern(version))
        for family, (category, pattern) in _CC_TERMS.items()
        for version in _CC_VERSIONS
    },
    **{
        family: (
            category,
            f"{pattern}(?!{'|'.join(map(_version_pattern, _CC_VERSIONS))})",
        )
        for family, (category, pattern) in _CC_TERMS.items()
    },
}
_GRANT = (
    "(?<!not |never |n t |no longer )"
    "(?:(?:licensed|released|distributed|published|available|provided|offered) under"
    "|modify (?:it|this document) under|subject to the terms of|governed by"
    r"|spdx license identifier)(?: \S+){0,12}? "
)

SENTENCE_PATTERNS = {
    **{
        f"grant:{licence}": _GRANT + pattern
        for licence, (_, pattern) in _LICENCE_NAME_PATTERNS.items()
    },
    "copyright": r"copyright (?:c )?(?:19|20)\d\d",
    "reserved": "(?:all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados)",
    "no-copying": r"no part of this \S+ may be reproduced",
    "dedication": "(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "unencumbered": "this is free and unencumbered software",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "as-is": r"software is provided(?: \S+){0,8}? as is",
    "bsd-permission": "redistribution and use in source and binary forms with or without "
    "modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
}

# Prefilter keywords: every known sentence contains one, so texts without any can be skipped.
LICENCE_KEYWORDS = [
    "licen",
    "released",
    "distribut",
    "published",
    "available",
    "provided",
    "offered",
    "modify",
    "terms",
    "governed",
    "right",
    "vorbehalten",
    "droits",
    "derechos",
    "reproduced",
    "domain",
    "software",
    "permission",
]

_HOLDER = "copyright? reserved?"
_BSD = f"{_HOLDER} bsd-permission bsd-source bsd-binary"

# Rules consume the sentences they match, so longer rules must precede the shorter ones they contain.
RULES = [
    LicenceRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorsement"
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD),
    LicenceRule("MIT", "permissive", f"{_HOLDER} mit-permission mit-notice"),
    LicenceRule("MIT-0", "permissive", f"{_HOLDER} mit-permission as-is"),
    LicenceRule("ISC", "permissive", f"{_HOLDER} isc-permission as-is"),
    LicenceRule("Zlib", "permissive", f"{_HOLDER} as-is? zlib-permission zlib-origin"),
    LicenceRule("Unlicense", "public-domain", "unencumbered dedication"),
    *[
        LicenceRule(name, category, f"{_HOLDER} grant:{name}")
        for name, (category, _) in _LICENCE_NAME_PATTERNS.items()
    ],
    LicenceRule("Public-Domain", "public-domain", "dedication"),
    LicenceRule("All-Rights-Reserved", "proprietary", "reserved|no-copying"),
]
