"""Phrases and templates for licence detection: names, identifiers and standard notices."""

from itertools import product

# A phrase matches wherever its words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Licence names and paragraphs from their standard notices.
NOTICES = {
    "mit": [
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
        """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ],
    "apache": [
        "Apache License, Version 2.0",
        "apache.org/licenses/LICENSE-2.0",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
        agreements.""",
    ],
    "gpl": [
        "GNU General Public License",
        "under the GNU GPL",
        """is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "under the GNU LGPL",
    ],
    "agpl": ["GNU Affero General Public License", "under the GNU AGPL"],
    "gfdl": ["GNU Free Documentation License"],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
        """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    ],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted"""
    ],
    "mpl": ["Mozilla Public License", "mozilla.org/MPL/2.0"],
    "epl": ["Eclipse Public License"],
    "zlib": [
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely"""
    ],
    "bsl": ["Boost Software License"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "cc0": ["CC0 1.0", "CC0 Public Domain", "creativecommons.org/publicdomain/zero"],
}
RESERVATIONS = {"all-rights-reserved": ["All rights reserved."]}

# Creative Commons variants, listed by their terms besides attribution, and each term's spellings.
CC_VARIANTS = [(), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd")]
CC_TERMS = {
    "sa": ["ShareAlike", "Share Alike"],
    "nc": ["NonCommercial", "Non-Commercial"],
    "nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _build_cc_templates(terms: tuple[str, ...]) -> tuple[str, list[str]]:
    code = "-".join(["by", *terms])
    spellings = product(*[CC_TERMS[term] for term in terms])
    return f"cc-{code}", [
        # A bare "cc by" is ambiguous: "cc" could just as well mean carbon copy.
        f"CC {code}" if terms else "CC BY license",
        f"under CC {code}",
        *(f"CC {code} {version}" for version in CC_VERSIONS),
        *(
            " ".join(["Creative Commons Attribution", *spelling])
            for spelling in spellings
        ),
        f"creativecommons.org/licenses/{code}",
    ]


# A template matches wherever a single block of text contains nearly all of its word bigrams.
TEMPLATES = {
    **{
        label: [*texts, f"SPDX-License-Identifier: {label}"]
        for label, texts in NOTICES.items()
    },
    **dict(map(_build_cc_templates, CC_VARIANTS)),
    **RESERVATIONS,
}
