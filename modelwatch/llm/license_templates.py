"""Text templates for detecting common licenses, labeled by SPDX identifier.

Templates cover each license's public text, title, standard header and common one-line notices. The long texts
are stored in ``license_texts``. Creative Commons 4.0 licenses are matched by title and notice only: their full
texts are so similar that including one would also match the others. To detect additional licenses, pass custom
templates to ``scan_licenses``.
"""

from __future__ import annotations

import re
from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this program."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE_TEXTS = {
    "MIT": [
        MIT_TEXT,
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ],
    "ISC": [ISC_TEXT, "Licensed under the ISC License."],
    "BSD-2-Clause": [
        f"{BSD_TWO_CLAUSES}\n{BSD_DISCLAIMER}",
        "Licensed under the BSD 2-Clause License.",
    ],
    "BSD-3-Clause": [
        f"{BSD_TWO_CLAUSES}\n{BSD_THIRD_CLAUSE}\n{BSD_DISCLAIMER}",
        "Licensed under the BSD 3-Clause License.",
    ],
    "Apache-2.0": [
        APACHE_HEADER,
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MPL-2.0": [MPL_HEADER, "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    **{
        identifier: [
            GNU_HEADER.format(name=name, version=version),
            f"Licensed under the GNU {name}, version {version}.",
            f"GNU {name} Version {version}, {date}",
        ]
        for identifier, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        ]
        for code, name in _CREATIVE_COMMONS.items()
    },
}

_FULL_TEXTS = {
    identifier: (
        resources.files(__package__) / "license_texts" / f"{identifier}.txt"
    ).read_text(encoding="utf-8")
    for identifier in (
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
        "Unlicense",
    )
}


def _gpl_to_agpl(gpl_text: str) -> str:
    """Return the GPL text with the AGPL name and date, so near-identical AGPL files are not classified as GPL."""
    agpl_text = re.sub(
        r"(?i)GNU\s+(Affero\s+)?(?=General)",
        lambda m: "GNU " if m[1] else "GNU Affero ",
        gpl_text,
    )
    return agpl_text.replace(_GNU_LICENSES["GPL-3.0"][2], _GNU_LICENSES["AGPL-3.0"][2])


TEMPLATES = (
    *(LicenseTemplate(identifier, text) for identifier, text in _FULL_TEXTS.items()),
    LicenseTemplate("AGPL-3.0", _gpl_to_agpl(_FULL_TEXTS["GPL-3.0"])),
    *(
        LicenseTemplate(identifier, text)
        for identifier, texts in _NOTICE_TEXTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _NOTICE_TEXTS
    ),
    LicenseTemplate("LicenseRef-Proprietary", "All rights reserved."),
)
