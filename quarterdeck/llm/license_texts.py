"""Built-in license templates, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "LicenseRef-Unknown"

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""

# Full text for short licenses, and the standard file header for long ones.
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. The software is provided "as is" and the author disclaims all
warranties with regard to this software including all implied warranties of merchantability and
fitness. In no event shall the author be liable for any special, direct, indirect, or consequential
damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action
of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software.""",
    "BSD-2-Clause": f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.""",
    "GPL-1.0": _GNU_HEADER.format(name="General Public License", version="1"),
    "GPL-2.0": _GNU_HEADER.format(name="General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="General Public License", version="3"),
    "LGPL-2.0": _GNU_HEADER.format(name="Library General Public License", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General Public License", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General Public License", version="3"),
}

# Opening headings of the long licenses.
HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}

# Prefixes and license names used to build one-line notices.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")
_NOTICE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
}

# Creative Commons abbreviations mapped to their full names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _iter_notice_names() -> Iterator[tuple[str, str]]:
    yield from _NOTICE_NAMES.items()
    for abbreviation, full_name in _CREATIVE_COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            yield f"CC-{abbreviation}-{version}", f"CC {abbreviation} {version}"
            yield f"CC-{abbreviation}-{version}", f"a Creative Commons {full_name} {version}"


_NOTICES = [
    (spdx, f"{prefix} {name}")
    for spdx, name in _iter_notice_names()
    for prefix in _NOTICE_PREFIXES
]

_SPDX_TAG_PREFIX = "SPDX-License-Identifier:"
_SPDX_TAGS = [
    (spdx, f"{_SPDX_TAG_PREFIX} {spdx}")
    for spdx in sorted({*FULL_TEXTS, *HEADINGS, *dict(_NOTICES)})
]

TEMPLATES = (
    *FULL_TEXTS.items(),
    *HEADINGS.items(),
    *_NOTICES,
    *_SPDX_TAGS,
    (UNKNOWN, _SPDX_TAG_PREFIX),
    (ALL_RIGHTS_RESERVED, "All rights reserved"),
)
