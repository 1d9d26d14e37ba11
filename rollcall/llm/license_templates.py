"""Templates for matching license names and standard license notices."""

import re
import string
from dataclasses import dataclass

# Matches runs of anything but ASCII punctuation, whitespace and uppercase (text is lowercased first).
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard ``wording`` for a license label, with required key phrases in square brackets."""

    label: str
    wording: str

    def __post_init__(self):
        if not self.key_phrases() or not all(self.key_phrases()):
            raise ValueError(
                f"the template of {self.label} needs key phrases that have words"
            )

    def words(self) -> list[str]:
        """Return the template's lowercased words."""
        return _tokenize(self.wording)

    def key_phrases(self) -> list[range]:
        """Return the range of word offsets for each key phrase."""
        return [
            range(
                *(
                    len(_tokenize(self.wording[:char_offset]))
                    for char_offset in phrase.span()
                )
            )
            for phrase in re.finditer(r"\[[^\]]*\]", self.wording)
        ]


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.translate(ASCII_LOWERCASE_TABLE))


# Unversioned names of the four most common license families.
BASE_TEMPLATES = (
    LicenseTemplate("gpl", "[GNU General Public License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("mit", "[MIT License]"),
)

# Names of specific licenses and the opening words of their published standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl", "[GNU Affero General Public License]"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "[permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "licensed under a [Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"
    ),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2.0", "[GNU General Public License], version [2]"),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2]",
    ),
    LicenseTemplate("gpl-3.0", "[GNU General Public License], version [3]"),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate("lgpl", "[GNU Lesser General Public License]"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
