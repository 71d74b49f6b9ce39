"""Default license text and notice templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A ``text`` that declares a ``license``. A match must contain every word in ``required``."""

    license: str
    text: str
    required: str = ""


# Common license names, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
}

# License families as (SPDX prefix, full name, versions).
LICENSE_FAMILIES = [
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
]

# Creative Commons license names, keyed by code, and their versions.
CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["2.0", "3.0", "4.0"]

# Phrases that precede the license name in a one-line notice.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
]

# Key clauses and recommended file headers of common licenses.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

LICENSE_TEXT_TEMPLATES = [
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", f"{_MIT} {_MIT_CONDITIONS}"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-2-Clause", f"{_BSD} {_BSD_DISCLAIMER}"),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_ENDORSEMENT}", "endorse"),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}", "endorse"
    ),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2.0"),
    LicenseTemplate("Apache-2.0", f"{_APACHE} {_APACHE_DISCLAIMER}", "Apache 2.0"),
    LicenseTemplate("MPL-2.0", _MPL, "2.0"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]


def build_standard_templates() -> list[LicenseTemplate]:
    """Return ``LICENSE_TEXT_TEMPLATES`` plus GNU headers and one-line notices for every alias."""
    aliases_by_id = {
        spdx_id: list(aliases) for spdx_id, aliases in LICENSE_NAMES.items()
    }
    templates = list(LICENSE_TEXT_TEMPLATES)
    for prefix, name, versions in LICENSE_FAMILIES:
        for version in versions:
            spdx_id, short_version = f"{prefix}-{version}", version.removesuffix(".0")
            aliases_by_id[spdx_id] = [
                f"{name}, version {version}",
                f"{name} {version}",
                f"{prefix}v{short_version}",
            ]
            if prefix.endswith("GPL"):
                aliases_by_id[spdx_id] += [
                    f"{name}, version {short_version}",
                    f"{name} v{version}",
                ]
                header = _GNU_HEADER.format(name=name, version=short_version)
                templates.append(
                    LicenseTemplate(spdx_id, header, f"{name} {short_version}")
                )
    for code, name in CREATIVE_COMMONS_VARIANTS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            full_name = f"Creative Commons {name} {version}"
            aliases_by_id[f"CC-{code}-{version}"] = [
                full_name,
                f"{full_name} International License",
            ]

    for spdx_id, aliases in aliases_by_id.items():
        templates.append(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        )
        templates += [
            LicenseTemplate(spdx_id, f"{notice_prefix} {article}{name}", name)
            for name in dict.fromkeys([spdx_id, *aliases])
            for notice_prefix in NOTICE_PREFIXES
            for article in ("", "the ", "a ")
        ]
    return templates
