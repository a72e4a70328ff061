"""Sentence patterns for the licence scanner, and the rules that map them to licences.

Sentence patterns are regular expressions over normalised text: lower case, "license" spelled with
an s, and every run of characters other than a to z and digits collapsed to a single space.
"""

from __future__ import annotations

from typing import NamedTuple

# Keyword prefilter: only sentences containing one of these are scanned. All known sentences do.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "liable",
    "permission",
    "redistribut",
    "advertising",
    "domain",
    "under",
    "governed",
    "terms",
    "gpl",
)

# An unrecognised sentence matching this is reported as unknown and breaks a rule's sequence.
UNKNOWN_TERMS = "licensed?|warrant(?:y|ies)|redistribut[a-z]+|permission is"

# Licence usage categories, from most to least restrictive.
USAGES = ("noncommercial", "no_derivatives", "copyleft", "permissive", "public_domain")

# Matches the grant phrase that precedes a licence name, excluding negated forms.
_LICENSED_UNDER = (
    "(?<!not )(?<!never )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|subject to the terms of|license identifier|governed by)"
    "(?: (?!not )[a-z0-9]+){0,12}? "
)
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]+)"
_PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"
_VERSION = f"(?: license)?{_PUBLISHED} ?(?:version|v)? ?"
_GPL = "(?:gpl|(?<!lesser )(?<!library )(?<!affero )general public license)"
_LGPL = "(?:lgpl|(?:lesser|library) general public license)"

# Licences that a single sentence can grant by name, as (SPDX identifier, usage, name pattern).
# An unversioned identifier covers grants whose version is absent or not listed here.
_NAMED_LICENSES = (
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("Apache-2.0", "permissive", f"apache(?: software)?{_VERSION}2"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", "(?:bsl 1 0|boost software license)"),
    ("MPL-2.0", "copyleft", f"(?:mpl|mozilla public){_VERSION}2"),
    ("EPL-2.0", "copyleft", f"(?:epl|eclipse public){_VERSION}2"),
    ("AGPL-3.0", "copyleft", f"(?:agpl|affero general public){_VERSION}3"),
    ("LGPL-3.0", "copyleft", f"{_LGPL}{_VERSION}3"),
    ("LGPL-2.1", "copyleft", f"{_LGPL}{_VERSION}2 1"),
    ("LGPL", "copyleft", f"{_LGPL}(?!{_VERSION}(?:3|2 1))"),
    ("GPL-3.0", "copyleft", f"{_GPL}{_VERSION}3"),
    ("GPL-2.0", "copyleft", f"{_GPL}{_VERSION}2"),
    ("GPL", "copyleft", f"{_GPL}(?!(?: gpl)?{_VERSION}[23])"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
    *(
        (f"CC-BY{terms}{version}", usage, f"{_CC}{pattern}{version_pattern}")
        for terms, usage, pattern in (
            ("", "permissive", f"(?! {_NC}| {_SA}| {_ND})"),
            ("-SA", "copyleft", f" {_SA}"),
            ("-ND", "no_derivatives", f" {_ND}"),
            ("-NC", "noncommercial", f" {_NC}(?! {_SA}| {_ND})"),
            ("-NC-SA", "noncommercial", f" {_NC} {_SA}"),
            ("-NC-ND", "noncommercial", f" {_NC} {_ND}"),
        )
        for version, version_pattern in (
            ("-4.0", f"{_VERSION}4"),
            ("", f"(?!{_VERSION}4)"),
        )
    ),
)

# Maps each sentence identifier to a distinctive phrase from the published licence text.
SENTENCES = {
    "RightsReserved": "all rights reserved",
    "PublicDomain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "copyright notice and this permission notice shall be included in all copies",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted",
    "IscAsIs": "provided as is and the authors? disclaims? all warranties",
    "MitAsIs": "provided as is without warranty of any kind",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification"
    " are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "to endorse or promote products derived from this software without specific"
    " prior written permission",
    "BsdAsIs": "as is and any express or implied warranties",
    "NoLiability": "in no event shall(?: [a-z0-9]+){1,12}? be liable",
    "ApacheCompliance": "may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "distributed on an as is basis without warranties or conditions",
    "ApacheSee": "see the license for the specific language governing permissions",
    "OrLater": "(?:license or at your option any later version|(?<=gpl [23] [01] )or later)",
    "GnuNoWarranty": "in the hope that it will be useful but without any warranty",
    "GnuSee": "general public license for more details",
    "GnuCopy": "should have received a copy of the gnu(?: [a-z]+)? general public license",
    **{
        f"Under:{name}": _LICENSED_UNDER + pattern
        for name, _, pattern in _NAMED_LICENSES
    },
}


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentence identifiers to a licence."""

    license: str
    usage: str
    sentences: str


RESERVED = "All-Rights-Reserved"

_BSD = "BsdGrant BsdSource BsdBinary"

# Applied in order. Each rule consumes the sentences it matches, so more specific rules come first.
RULES = (
    Rule("BSD-4-Clause", "permissive", f"{_BSD} BsdAdvertising BsdEndorsement"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BsdEndorsement"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} BsdAsIs"),
    Rule("MIT", "permissive", "MitGrant MitNotice"),
    Rule("MIT-0", "permissive", "MitGrant MitAsIs"),
    Rule("ISC", "permissive", "IscGrant IscAsIs"),
    *(
        Rule(f"{name}-or-later", "copyleft", f"Under:{name} OrLater")
        for name in ("AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "GPL-3.0", "GPL-2.0")
    ),
    *(Rule(name, usage, f"Under:{name}") for name, usage, _ in _NAMED_LICENSES),
    Rule("Public-Domain", "public_domain", "PublicDomain"),
    Rule(RESERVED, "reserved", "RightsReserved"),
)
