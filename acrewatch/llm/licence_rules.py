"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, "license" for "licence", and single spaces in
place of all punctuation, so that "Version 2.0," becomes "version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive for reuse.
CATEGORIES = ("reserved", "restricted", "copyleft", "permissive", "public_domain")

# Prefilter: a sentence without any of these stems is treated as unrelated to licensing.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "advertising",
    "creative",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)


class LicenceRule(NamedTuple):
    """A licence and the consecutive sentence identifiers that match it; ``?`` marks an optional sentence."""

    licence: str
    category: str
    sentences: str


_LICENSED_UNDER = r"\b(?:under|subject to|governed by|license|identifier) (?:the terms of )?(?:the |an? )?"

# GNU licences as (identifier, name pattern, version patterns).
_GNU_LICENCES = (
    ("AGPL", "(?:gnu )?(?:affero general public license|agpl)", {"3.0": "3"}),
    (
        "LGPL",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        {"3.0": "3", "2.1": "2 1", "2.0": "2"},
    ),
    ("GPL", "(?:gnu )?(?:general public license|gpl)", {"3.0": "3", "2.0": "2"}),
    (
        "GFDL",
        "(?:gnu )?(?:free documentation license|gfdl)",
        {"1.3": "1 3", "1.2": "1 2"},
    ),
)
_GNU_VERSION = r"(?: [a-z]?gpl)?(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
_OR_LATER = r"(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?later"
# The date that follows the name and version in the title of a full licence text.
_TITLE_DATE = r"(?: 0)? (?:[0-9]{1,2} )?[a-z]+ [0-9]{4}\b"

# Creative Commons licences as (identifier, category, conditions pattern), longest names first.
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"
_CC_LICENCES = (
    ("CC-BY-NC-ND", "restricted", f" {_NC} {_ND}"),
    ("CC-BY-NC-SA", "restricted", f" {_NC} {_SA}"),
    ("CC-BY-NC", "restricted", f" {_NC}"),
    ("CC-BY-ND", "restricted", f" {_ND}"),
    ("CC-BY-SA", "copyleft", f" {_SA}"),
    ("CC-BY", "permissive", ""),
)
_CC_NAME = r"\b(?:cc by|creative commons attribution|creativecommons org licenses by)"
_CC_VERSIONS = {"4.0": "4 0", "3.0": "3 0"}


def _build_named_licences() -> list[tuple[str, str, str]]:
    """Return (identifier, category, pattern) for licences named in a single sentence, most specific first."""
    licences = []
    for family, name_pattern, versions in _GNU_LICENCES:
        for version, version_pattern in versions.items():
            grant_pattern = (
                f"{_LICENSED_UNDER}{name_pattern}{_GNU_VERSION}{version_pattern}"
            )
            licences.append(
                (f"{family}-{version}-or-later", "copyleft", grant_pattern + _OR_LATER)
            )
            title_pattern = f"^{name_pattern} version {version_pattern}{_TITLE_DATE}"
            licences.append(
                (
                    f"{family}-{version}-only",
                    "copyleft",
                    rf"{grant_pattern}\b|{title_pattern}",
                )
            )
        licences.append((family, "copyleft", rf"{_LICENSED_UNDER}{name_pattern}\b"))
    for family, category, conditions in _CC_LICENCES:
        for version, version_pattern in _CC_VERSIONS.items():
            licences.append(
                (
                    f"{family}-{version}",
                    category,
                    rf"{_CC_NAME}{conditions}(?: license)? {version_pattern}\b",
                )
            )
        licences.append((family, category, rf"{_CC_NAME}{conditions}\b"))
    apache = "apache (?:software )?(?:license )?(?:version |v ?)?2"
    mozilla = f"(?:{_LICENSED_UNDER}|^)(?:mozilla public license|mpl) (?:version |v ?)?"
    return [
        *licences,
        (
            "Apache-2.0",
            "permissive",
            rf"{_LICENSED_UNDER}{apache}\b|^{apache}{_TITLE_DATE}",
        ),
        ("MPL-2.0", "copyleft", mozilla + r"2\b"),
        ("MPL-1.1", "copyleft", mozilla + r"1 1\b"),
        (
            "EPL-2.0",
            "copyleft",
            _LICENSED_UNDER + r"(?:eclipse public license|epl) (?:version |v ?)?2\b",
        ),
        (
            "BSL-1.0",
            "permissive",
            _LICENSED_UNDER + r"(?:boost software license|bsl 1 0)\b",
        ),
        (
            "BSD-3-Clause",
            "permissive",
            _LICENSED_UNDER + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
        ),
        (
            "BSD-2-Clause",
            "permissive",
            _LICENSED_UNDER + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
        ),
        ("BSD", "permissive", _LICENSED_UNDER + r"bsd(?: style)? license\b"),
        (
            "MIT",
            "permissive",
            _LICENSED_UNDER
            + r"mit(?: style)?(?: license\b|$)|^(?:the )?mit license(?: mit)?$",
        ),
        ("ISC", "permissive", _LICENSED_UNDER + r"isc(?: license\b|$)"),
        ("CC0-1.0", "public_domain", r"\bcc0\b|\bcreative commons zero\b"),
        (
            "Unlicense",
            "public_domain",
            _LICENSED_UNDER
            + r"unlicense\b|free and unencumbered software released into",
        ),
        (
            "Public-Domain",
            "public_domain",
            r"\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain\b",
        ),
    ]


_NAMED_LICENCES = _build_named_licences()

# A sentence gets the identifier of the first matching pattern. The wording comes from the licence texts.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|distributed|available|placed) ",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "psf_agreement": "this license agreement is between the python software foundation",
    **{f"names_{licence}": pattern for licence, _, pattern in _NAMED_LICENCES},
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_permissions": "see the license for the specific language governing permissions",
    "gnu_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "gnu_details": "see the gnu .{0,40}license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "as_is": r"\b(?:provided(?: by .{0,80})?|distributed on an) as is\b",
    "no_liability": r"\bin no event shall\b",
    "rights_reserved": r"\ball rights reserved\b",
    "copyright": r"\bcopyright (?:copyright |c )?[0-9]{4}\b",
}

_COPYRIGHT_NOTICE = "copyright? rights_reserved?"
_BSD = f"{_COPYRIGHT_NOTICE} bsd_grant bsd_source bsd_binary"

# Rules are applied in order and consume the sentences they match. A longer licence therefore takes precedence
# over one that it contains, and "All rights reserved" directly before a grant is part of that grant.
RULES = (
    LicenceRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising bsd_endorsement"
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD),
    LicenceRule("MIT", "permissive", f"{_COPYRIGHT_NOTICE} mit_grant mit_notice"),
    LicenceRule("MIT-0", "permissive", f"{_COPYRIGHT_NOTICE} mit_grant as_is"),
    LicenceRule("ISC", "permissive", f"{_COPYRIGHT_NOTICE} isc_grant"),
    *(
        LicenceRule(licence, category, f"{_COPYRIGHT_NOTICE} names_{licence}")
        for licence, category, _ in _NAMED_LICENCES
    ),
    LicenceRule("PSF-2.0", "permissive", "psf_agreement"),
    LicenceRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)
