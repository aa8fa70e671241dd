"""Templates for detecting license statements, keyed by license label.

Each license has templates for the sentences of its standard notice, its title, its URL, its SPDX
tag and common short statements. A template is at most one sentence, because a text block may end
after any sentence. Templates are matched on word trigrams, ignoring case and punctuation.
"""

from collections.abc import Sequence

# Phrases that commonly precede a license name.
_LICENSE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "under the terms of",
)


def _build_templates(spdx_tag: str, names: Sequence[str], *notices: str) -> list[str]:
    statements = [f"{prefix} {name}" for name in names for prefix in _LICENSE_PREFIXES]
    return [*notices, *statements, f"SPDX-License-Identifier: {spdx_tag}"]


def _build_gnu_templates(short_name: str, full_name: str, *versions: str) -> list[str]:
    return _build_templates(
        short_name,
        [f"the {full_name}", f"the GNU {short_name}", f"the {short_name}"],
        f"is free software: you can redistribute it and/or modify it under the terms of the {full_name} "
        "as published by the Free Software Foundation",
        f"You should have received a copy of the {full_name} along with this",
        f"www.gnu.org/licenses/{short_name}",
        *(f"{full_name} {version}" for version in versions),
    )


def _build_creative_commons_templates(code: str) -> list[str]:
    terms = {
        "by": "Attribution",
        "nc": "NonCommercial",
        "nd": "NoDerivatives",
        "sa": "ShareAlike",
    }
    title = "Creative Commons " + "-".join(terms[term] for term in code.split("-"))
    titles = sorted({title, title.replace("NoDerivatives", "NoDerivs")})
    return _build_templates(
        f"CC-{code}",
        [
            f"CC {code}",
            *(f"{article} {variant}" for variant in titles for article in ("a", "the")),
        ],
        f"This work is licensed under a {title} 4.0 International License",
        f"creativecommons.org/licenses/{code}",
        *(f"CC {code} {version}" for version in ("2.0", "2.5", "3.0", "4.0")),
    )


TEMPLATES = {
    "agpl": _build_gnu_templates(
        "AGPL", "GNU Affero General Public License", "Version 3, 19 November 2007"
    ),
    "apache-2.0": _build_templates(
        "Apache-2.0",
        [
            "the Apache License, Version 2.0",
            "the Apache License 2.0",
            "the Apache 2.0 License",
        ],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        "Apache License Version 2.0, January 2004",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": _build_templates(
        "BSD",
        ["the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"],
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution",
        "Use of this source code is governed by a BSD-style license",
    ),
    **{
        f"cc-{code}": _build_creative_commons_templates(code)
        for code in ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
    },
    "cc0": _build_templates(
        "CC0",
        ["CC0", "the CC0"],
        "has waived all copyright and related or neighboring rights to",
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero",
    ),
    "gfdl": _build_templates(
        "GFDL",
        ["the GNU Free Documentation License", "the GFDL"],
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ),
    "gpl": _build_gnu_templates(
        "GPL",
        "GNU General Public License",
        "Version 2, June 1991",
        "Version 3, 29 June 2007",
    ),
    "isc": _build_templates(
        "ISC",
        ["the ISC License"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    "lgpl": _build_gnu_templates(
        "LGPL",
        "GNU Lesser General Public License",
        "Version 2.1, February 1999",
        "Version 3, 29 June 2007",
    ),
    "mit": _build_templates(
        "MIT",
        ["the MIT License"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    "mpl": _build_templates(
        "MPL",
        ["the Mozilla Public License", "the MPL"],
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
        "Mozilla Public License Version 2.0",
    ),
    "reserved": [
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or "
        "by any means",
        "No part of this publication may be reproduced, stored in a retrieval system, or "
        "transmitted in any form or by any means",
    ],
    "unlicense": _build_templates(
        "Unlicense",
        ["the Unlicense"],
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means",
    ),
}

# Exact-match phrases mapped to their labels. Every occurrence is counted and its position recorded.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
