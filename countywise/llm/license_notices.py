"""Templates for common license notices, by SPDX identifier."""

_GRANTS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
]

# License names as they appear in notices.
_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Creative Commons license conditions, mapped from abbreviation to full name.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_NAMES = {
    f"CC-{abbreviation}-{version}": [
        f"CC {abbreviation} {version}",
        f"a Creative Commons {full_name} {version} License",
    ]
    for abbreviation, full_name in _CC_CONDITIONS.items()
    for version in ["3.0", "4.0"]
}

_FREE_SOFTWARE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " {}General Public License as published by the Free Software Foundation, either version {} of"
    " the License, or (at your option) any later version."
)

# Identifying excerpts from license texts and standard headers.
_HEADERS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "GPL-2.0": _FREE_SOFTWARE.format("", 2),
    "GPL-3.0": _FREE_SOFTWARE.format("", 3),
    "LGPL-2.1": _FREE_SOFTWARE.format("Lesser ", 2.1),
    "LGPL-3.0": _FREE_SOFTWARE.format("Lesser ", 3),
    "AGPL-3.0": _FREE_SOFTWARE.format("Affero ", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

NOTICES = [
    *[
        (license_id, grant.format(name))
        for license_id, names in (_NAMES | _CC_NAMES).items()
        for name in names
        for grant in _GRANTS
    ],
    *[
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in [*_NAMES, *_CC_NAMES, "Unlicense"]
    ],
    *_HEADERS.items(),
]

NEGATIONS = frozenset({"not", "never", "longer"})
# Keywords that distinguish licenses, in addition to numbers and words in the SPDX identifiers.
QUALIFIERS = frozenset(
    "lesser affero library mozilla gnu attribution noncommercial noderivatives sharealike".split()
)
