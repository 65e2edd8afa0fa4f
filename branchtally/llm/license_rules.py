"""Reference sentences from common public licences, and the sequence rules that identify each licence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
"""Ordered from least to most restrictive. Restricted licences forbid commercial use or derivative works."""


@dataclass(frozen=True)
class LicenseRule:
    """Matches a licence when ``sentences`` appear in order with none of the ``unless`` sentences between them."""

    license: str
    category: str
    sentences: tuple[str, ...]
    unless: tuple[str, ...] = ()


@dataclass(frozen=True)
class LicenseCatalogue:
    """The variants of each known sentence, keyed by sentence id, and the rules that reference those ids."""

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[LicenseRule]


# Sentences from the published licence texts and their standard file headers.
_SENTENCES = {
    "rights-reserved": ["All rights reserved."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        for conjunction in ("and/or", "and")
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ],
    "bsd-warranty": [
        'This software is provided by the copyright holders and contributors "as is" and any express or implied '
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed."
    ],
    "apache-grant": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ],
    "apache-warranty": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ],
    "mpl-grant": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "gnu-warranty": [
        f"This {work_type} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
        for work_type in ("program", "library")
    ],
    "unlicense-release": [
        "This is free and unencumbered software released into the public domain."
    ],
    "unlicense-grant": [
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ],
}

_BSD_OPENING = ("bsd-grant", "bsd-source", "bsd-binary")
_RULES = [
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-condition")),
    LicenseRule("ISC", "permissive", ("isc-grant",)),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        (*_BSD_OPENING, "bsd-warranty"),
        unless=("bsd-endorsement",),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_OPENING, "bsd-endorsement")),
    LicenseRule("Apache-2.0", "permissive", ("apache-grant", "apache-warranty")),
    LicenseRule("MPL-2.0", "copyleft", ("mpl-grant",)),
    LicenseRule("Unlicense", "public-domain", ("unlicense-release", "unlicense-grant")),
]

# Maps each SPDX identifier to its category and the aliases used in one-sentence notices.
_NAMES = {
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "New BSD License"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache 2.0 License"]),
    "MPL-2.0": ("copyleft", ["Mozilla Public License, Version 2.0"]),
    "Unlicense": ("public-domain", []),
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0 Universal"]),
}
_GNU_LICENSES = {
    "GPL-2.0": "General Public License",
    "GPL-3.0": "General Public License",
    "LGPL-2.1": "Lesser General Public License",
    "LGPL-3.0": "Lesser General Public License",
    "AGPL-3.0": "Affero General Public License",
}
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}


def _build_public_catalogue() -> LicenseCatalogue:
    sentences = dict(_SENTENCES)
    rules = list(_RULES)
    names = dict(_NAMES)
    for spdx, title in _GNU_LICENSES.items():
        short_name, version = spdx.split("-")
        names[spdx] = "copyleft", [
            f"GNU {title}, version {version}",
            f"GNU {spdx}",
            f"{short_name}v{version}",
        ]
        sentences[f"{spdx}-grant"] = [
            f"{prefix} you can redistribute it and/or modify it under the terms of the GNU {title} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later "
            "version."
            for prefix in (
                "",
                "This program is free software;",
                "This library is free software;",
            )
        ]
        rules.append(LicenseRule(spdx, "copyleft", (f"{spdx}-grant", "gnu-warranty")))
    for terms, (category, title) in _CREATIVE_COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            names[f"CC-{terms}-{version}"] = category, [
                f"Creative Commons {title} {version} {scope} License"
            ]
    for spdx, (category, aliases) in names.items():
        sentences[f"{spdx}-notice"] = [
            f"Licensed under {name}." for name in (spdx, *aliases)
        ]
        rules.append(LicenseRule(spdx, category, (f"{spdx}-notice",)))
    return LicenseCatalogue(sentences, rules)


PUBLIC_LICENSES = _build_public_catalogue()
