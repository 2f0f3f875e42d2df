"""License scanner knowledge base: spelling variants, sentence patterns and sentence-sequence rules.

Sentence patterns match normalized text: lowercase words and version numbers separated by single spaces.
"""

from typing import NamedTuple

# Prefilter: sentences without any of these stems are treated as unrelated to licensing.
LEGAL_STEMS = (
    r"licen[cs]|copyright|©|\(c\)|rights|permission|redistribut|warrant|public\s+domain|creative\s+commons"
    r"|\bcc[\s-]?(?:by|0)|gpl|endorse|advertising|misrepresented|source\s+distribution"
)

# Spelling variants and their canonical forms, applied in order.
SPELLINGS = [
    (r"licenc", "licens"),
    (r"\b(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\b(?:gnu general|general|gnu) public license", "gpl"),
    (r"\b(?:gnu )?free documentation license", "gfdl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcreative commons", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    (r"(?<=gpl)v?(?=\d)| (?:version|v) ?(?=\d)", " "),
    (r"(?<= )(\d)(?![\w.])", "$1.0"),
]

# Phrases indicating that a work is released under the licenses named in the sentence.
GRANT_PATTERN = (
    r"(?<!not )\b(?:(?:re)?licensed|released|distributed|published|available|provided|shared|offered|modify it"
    r"|modify this document) under\b|\b(?:subject to the terms of|governed by|covered by)\b"
    r"|\bspdx license identifier\b|^license\b"
)
# Optional text after a license name in a heading: the rest of the title, a date and a URL.
HEADING_SUFFIX_PATTERN = r"(?: international| universal| public| license| mit){0,3}(?:(?: [\d.]+)? [a-z]+ \d{4})?(?: https? .*)?"

# Identifiers and patterns for license names. These only match in a grant or heading, not in a passing mention.
NAMES = [
    (
        "GNU-LATER:$1-$2",
        r"(agpl|lgpl|gpl|gfdl) (?:license |as published \D{0,60})?(\d\.\d) \D{0,50}?later",
    ),
    (
        "GNU-ONLY:$1-$2",
        r"(agpl|lgpl|gpl|gfdl) (?:license |as published \D{0,60})?(\d\.\d)",
    ),
    ("GNU:$1", r"(agpl|lgpl|gpl|gfdl)"),
    ("FILE-COPYLEFT:$1", r"((?:mpl|epl)(?: \d\.\d)?)"),
    ("APACHE:$1", r"apache (?:software )?(?:license )?(\d\.\d)"),
    ("APACHE", r"apache (?:software )?license"),
    ("CC-LIMITED:$1", r"cc (by (?:nc sa|nc nd|nc|nd)(?: \d\.\d)?)"),
    ("CC-SHARE-ALIKE:$1", r"cc (by sa(?: \d\.\d)?)"),
    ("CC:$1", r"cc (by(?: \d\.\d)?)"),
    ("CC0", r"cc ?0|cc zero"),
    ("BSD:$1$2", r"bsd ([234])\.0 clause|([234])\.0 clause bsd"),
    ("BSD", r"bsd"),
    ("MIT", r"mit(?= license| or | and |$)"),
    ("ISC", r"isc"),
    ("ZLIB", r"zlib"),
    ("UNLICENSE", r"unlicense"),
]

# Key phrases that identify standard clauses in license texts and notices.
CLAUSES = [
    ("COPYRIGHT", r"(?:copyright|^c)(?: c| copyright)? \d{4}|copyright c"),
    ("RIGHTS-RESERVED", r"all rights reserved"),
    (
        "MIT-PERMISSION",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT-NOTICE",
        r"above copyright notice and this permission notice .{0,40}?shall be included in all copies",
    ),
    (
        "ISC-PERMISSION",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "BSD-PERMISSION",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD-SOURCE",
        r"redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD-BINARY",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD-ADVERTISING",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD-ENDORSEMENT",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "ZLIB-PERMISSION",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("ZLIB-ORIGIN", r"origin of this software must not be misrepresented"),
    ("ZLIB-ALTERED", r"altered source versions must be plainly marked"),
    ("UNLICENSE", r"free and unencumbered software released into the public domain"),
    (
        "PUBLIC-DOMAIN",
        r"(?:work is|file is|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    ("APACHE-COPY", r"you may obtain a copy of the license at"),
    (
        "GNU-NO-WARRANTY",
        r"distributed in the hope that it will be useful but without any warranty",
    ),
    ("GNU-DETAILS", r"see the (?:gnu )?[al]?gpl for more details"),
    ("GNU-COPY", r"you should have received a copy of the (?:gnu )?[al]?gpl"),
    ("AS-IS", r"software is provided .{0,80}?as is|distributed on an as is basis"),
]

# License categories, from least to most restrictive.
TERMS = ["public_domain", "permissive", "copyleft", "restricted"]


class Rule(NamedTuple):
    """Maps a sequence of sentence identifiers to a license. ``?`` marks one as optional, and ``*`` captures ``$1``."""

    license: str
    terms: str
    sentences: str


_GNU_TAIL = "GNU-NO-WARRANTY? GNU-DETAILS? GNU-COPY?"
_BSD_HEAD = "BSD? BSD-PERMISSION BSD-SOURCE BSD-BINARY"

# Order matters: each rule consumes the sentences it matches, so longer licenses must precede those they contain.
RULES = [
    Rule("$1-or-later", "copyleft", f"GNU-LATER:* {_GNU_TAIL}"),
    Rule("$1-only", "copyleft", f"GNU-ONLY:* {_GNU_TAIL}"),
    Rule("$1", "copyleft", f"GNU:* {_GNU_TAIL}"),
    Rule("$1", "copyleft", "FILE-COPYLEFT:*"),
    Rule("Apache-$1", "permissive", "APACHE:* APACHE-COPY? AS-IS?"),
    Rule("Apache", "permissive", "APACHE"),
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_HEAD} BSD-ADVERTISING BSD-ENDORSEMENT AS-IS?",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD_HEAD} BSD-ENDORSEMENT AS-IS?"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD_HEAD} AS-IS?"),
    Rule("BSD-$1-Clause", "permissive", "BSD:*"),
    Rule("BSD", "permissive", "BSD"),
    Rule("MIT", "permissive", "MIT-PERMISSION MIT-NOTICE AS-IS?"),
    Rule("MIT-0", "permissive", "MIT-PERMISSION AS-IS"),
    Rule("MIT", "permissive", "MIT-PERMISSION"),
    Rule("MIT", "permissive", "MIT"),
    Rule("ISC", "permissive", "ISC-PERMISSION AS-IS?"),
    Rule("ISC", "permissive", "ISC"),
    Rule("Zlib", "permissive", "AS-IS? ZLIB-PERMISSION ZLIB-ORIGIN ZLIB-ALTERED"),
    Rule("Zlib", "permissive", "ZLIB"),
    Rule("CC-$1", "restricted", "CC-LIMITED:*"),
    Rule("CC-$1", "copyleft", "CC-SHARE-ALIKE:*"),
    Rule("CC-$1", "permissive", "CC:*"),
    Rule("CC0-1.0", "public_domain", "CC0"),
    Rule("Unlicense", "public_domain", "UNLICENSE"),
    Rule("Public-Domain", "public_domain", "PUBLIC-DOMAIN"),
    Rule("All-Rights-Reserved", "restricted", "RIGHTS-RESERVED"),
]
