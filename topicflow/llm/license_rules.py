"""Sentence templates for well-known license notices, and rules that map sentence sequences to licenses."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license, its kind, and its ordered sentence ids. ``id?`` is optional, and ``a|b`` matches either id."""

    license: str
    kind: str
    sentences: str


_SUBJECT = "[(this|the|all) (work|file|program|project|software|library|code|source code|content|text|article|page) is]"
_GRANT = f"({_SUBJECT} (licensed|released|distributed|published|available) under [the terms of] [the|a]|license)"
_TAG = "spdx license identifier"
_VERSION = "[version|v]"

# Templates for normalized public license notices: lowercase, no punctuation, "2.0" written as "2 0".
# Brackets mark optional words and parentheses mark alternatives. "*" is a wildcard for a few words, such as
# a name. "+" is the same but cannot cross a sentence or line boundary.
SENTENCES = {
    "rights_reserved": "[(copyright|c) +] all rights reserved",
    "mit_name": f"({_GRANT} mit [license]|[the] mit license [mit]|{_TAG} mit)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software * "
    "to deal in the software without restriction * * * subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software",
    "isc_name": f"({_GRANT} isc [license]|{_TAG} isc)",
    "isc_grant": "permission to use copy modify and [or] distribute this software for any purpose with or without "
    "fee is hereby granted provided that * appear in all copies",
    "apache_name": f"({_GRANT} apache [software] [license] {_VERSION} (2|v2) [0] [[the] license]|{_TAG} apache 2 0)",
    "apache_donor": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice * * provided with the "
    "distribution",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display the "
    "following (acknowledgement|acknowledgment) *",
    "bsd_endorsement": "(neither the name|the name|the names) of * be used to endorse or promote products derived "
    "from this software without specific prior written permission",
    **{
        f"bsd{n}_name": f"({_GRANT} (bsd {n} clause|{n} clause bsd) [license]|{_TAG} bsd {n} clause)"
        for n in (2, 3)
    },
    "mpl_name": f"({_GRANT} (mozilla public license|mpl) {_VERSION} 2 0|{_TAG} mpl 2 0)",
    "mpl_notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "epl_name": f"({_GRANT} (eclipse public license|epl) {_VERSION} 2 0|{_TAG} epl 2 0)",
    "unlicense": f"(this is free and unencumbered software released into the public domain|{_TAG} unlicense)",
    "cc0_name": f"({_GRANT} [creative commons] cc0 [1 0] [universal] [license]|{_TAG} cc0 1 0)",
    "free_software": "this (program|library|file) is free software",
}

# GNU licenses as (abbreviation, full name, versions).
_GNU_LICENSES = [
    ("AGPL", "affero general public license", ["3.0"]),
    ("GPL", "general public license", ["3.0", "2.0"]),
    ("LGPL", "(lesser|library) general public license", ["3.0", "2.1"]),
]
# Creative Commons licenses as (abbreviation, full terms, kind), followed by their versions.
_NON_COMMERCIAL = "(noncommercial|non commercial)"
_NO_DERIVATIVES = "(noderivatives|noderivs|no derivatives)"
_SHARE_ALIKE = "(sharealike|share alike)"
_CC_LICENSES = [
    ("BY-NC-ND", f"{_NON_COMMERCIAL} {_NO_DERIVATIVES}", "non_commercial"),
    ("BY-NC-SA", f"{_NON_COMMERCIAL} {_SHARE_ALIKE}", "non_commercial"),
    ("BY-NC", _NON_COMMERCIAL, "non_commercial"),
    ("BY-ND", _NO_DERIVATIVES, "no_derivatives"),
    ("BY-SA", _SHARE_ALIKE, "copyleft"),
    ("BY", "", "permissive"),
]
_CC_VERSIONS = ["4.0", "3.0"]


def _build_cc_licenses() -> tuple[dict[str, str], list[Rule]]:
    sentences, rules = {}, []
    for abbrev, terms, kind in _CC_LICENSES:
        for version in _CC_VERSIONS:
            code = f"cc {abbrev.lower().replace('-', ' ')}"
            version_text = version.replace(".", " ")
            sentence_id = f"{code} {version_text}".replace(" ", "_")
            title = f"({code}|creative commons attribution {terms}) [license] {version_text} [international|unported]"
            sentences[sentence_id] = (
                f"({_GRANT} {title} [license]|{_TAG} {code} {version_text})"
            )
            rules.append(Rule(f"CC-{abbrev}-{version}", kind, sentence_id))
    return sentences, rules


def _build_gnu_licenses() -> tuple[dict[str, str], list[Rule]]:
    sentences, rules = {}, []
    for abbrev, title, versions in _GNU_LICENSES:
        for version in versions:
            code = abbrev.lower()
            version_text = version.replace(".0", " [0]").replace(".", " ")
            id_prefix = f"{code}{version.replace('.', '')}"
            versioned_name = f"[gnu] (({title}|{code}) ({_VERSION} {version_text}|v{version_text})|{code}v{version_text})"
            suffix = "[only|or later|or [at your option] any later version]"
            sentences[f"{id_prefix}_name"] = (
                f"({_GRANT} {versioned_name} [license]|{_TAG} {code} {version_text}) {suffix}"
            )
            sentences[f"{id_prefix}_grant"] = (
                f"you can redistribute it and or modify it under the terms of the gnu {title} "
                f"(as published by the free software foundation [either] version {version_text} [of the license]"
                f"|version {version_text} as published by the free software foundation) {suffix}"
            )
            rules.append(
                Rule(
                    f"{abbrev}-{version}",
                    "copyleft",
                    f"free_software? {id_prefix}_grant|{id_prefix}_name",
                )
            )
    return sentences, rules


(_COMMONS_SENTENCES, _COMMONS_RULES), (_GNU_SENTENCES, _GNU_RULES) = (
    _build_cc_licenses(),
    _build_gnu_licenses(),
)
SENTENCES |= _COMMONS_SENTENCES | _GNU_SENTENCES

# Rule precedence: more restrictive kinds first, and within a kind, a longer notice before any prefix of it.
# A bare "all rights reserved" comes last, because it also precedes many notices that do grant rights.
_KINDS = [
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "proprietary",
]
_BSD_CLAUSES = "rights_reserved? bsd_grant bsd_source bsd_binary"
_OTHER_RULES = [
    Rule("MPL-2.0", "copyleft", "mpl_notice|mpl_name"),
    Rule("EPL-2.0", "copyleft", "epl_name"),
    Rule("Apache-2.0", "permissive", "apache_name|apache_donor apache_compliance?"),
    Rule(
        "BSD-4-Clause", "permissive", f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement"
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd_endorsement"),
    Rule("BSD-3-Clause", "permissive", "bsd3_name"),
    Rule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    Rule("BSD-2-Clause", "permissive", "bsd2_name"),
    Rule("MIT", "permissive", "mit_name? mit_grant mit_notice"),
    Rule("MIT", "permissive", "mit_name"),
    Rule("ISC", "permissive", "isc_grant|isc_name"),
    Rule("Unlicense", "public_domain", "unlicense"),
    Rule("CC0-1.0", "public_domain", "cc0_name"),
    Rule("All-Rights-Reserved", "proprietary", "rights_reserved"),
]
RULES = tuple(
    sorted(
        [*_GNU_RULES, *_COMMONS_RULES, *_OTHER_RULES],
        key=lambda rule: _KINDS.index(rule.kind),
    )
)
