"""Templates of the names and standard notices used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies the license ``label``.

    A match requires at least a ``coverage`` fraction of the words to appear within ``slack`` words
    of their expected positions. All ``key_phrases`` must appear verbatim within the same
    tolerance. The defaults require an exact match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    coverage: float = 1.0
    slack: int = 0


def make_notice_template(label: str, text: str, *key_phrases: str) -> Template:
    """Build a fuzzy template for a longer notice, where names, dates and a few words may differ."""
    return Template(label, text, key_phrases, coverage=0.8, slack=4)


def _make_gnu_template(label: str, name: str, version: str) -> Template:
    text = f"""is free software: you can redistribute it and/or modify it under the terms of the
        {name} as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version."""
    return make_notice_template(label, text, name, f"version {version} of")


# Phrases that identify a license family.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Short names used in one-line references to specific licenses.
CITATIONS = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsl-1.0", "Boost Software License"),
    Template("cc0-1.0", "CC0 1.0"),
    *(
        Template(f"cc-{terms}-{version}", f"CC {terms} {version}")
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("3.0", "4.0")
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in (
            "mit",
            "isc",
            "apache-2.0",
            "bsd-2-clause",
            "bsd-3-clause",
            "mpl-2.0",
        )
        + ("gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0", "unlicense")
    ),
)

# Grant clauses from the published license texts and file headers.
NOTICES = (
    make_notice_template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
        "free of charge",
        "without restriction",
    ),
    make_notice_template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        "with or without fee",
    ),
    make_notice_template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
        "source and binary forms",
        "are permitted",
    ),
    make_notice_template(
        "bsd-3-clause",
        """nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission.""",
        "endorse or promote",
    ),
    make_notice_template(
        "apache-2.0",
        """you may not use this file except in compliance with the License. You may obtain a copy of
        the License at http://www.apache.org/licenses/LICENSE-2.0""",
        "apache.org/licenses/LICENSE-2.0",
    ),
    make_notice_template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file""",
        "Mozilla Public License",
        "2.0",
    ),
    make_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered software",
        "public domain",
    ),
    _make_gnu_template("gpl-2.0", "GNU General Public License", "2"),
    _make_gnu_template("gpl-3.0", "GNU General Public License", "3"),
    _make_gnu_template("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _make_gnu_template("lgpl-3.0", "GNU Lesser General Public License", "3"),
    _make_gnu_template("agpl-3.0", "GNU Affero General Public License", "3"),
)

TEMPLATES = (*FAMILY_NAMES, *CITATIONS, *NOTICES)
