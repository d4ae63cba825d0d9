"""Notice, header and short-text templates for common licenses, labelled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. A license may have multiple templates."""

    license: str
    text: str


# Common formats for one-sentence license notices.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# License names as they appear in those notices.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
)

# GNU licenses as (SPDX identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons conditions, combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Standard headers and short license texts, as published by the license stewards.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def _list_license_names() -> list[tuple[str, str]]:
    names = [
        *_LICENSE_NAMES,
        *(
            (spdx_id, f"the {name}, version {version}")
            for spdx_id, name, version in _GNU_LICENSES
        ),
    ]
    for codes in _CC_COMBINATIONS:
        condition_names = "-".join(_CC_CONDITIONS[code] for code in codes.split("-"))
        for version, scope in _CC_VERSIONS.items():
            spdx_id = f"CC-{codes}-{version}"
            names.append((spdx_id, f"CC {codes} {version}"))
            names.append(
                (
                    spdx_id,
                    f"a Creative Commons {condition_names} {version} {scope} License",
                )
            )
    return names


TEMPLATES = (
    *(
        Template(spdx_id, notice_format.format(name))
        for spdx_id, name in _list_license_names()
        for notice_format in _NOTICE_FORMATS
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_list_license_names())
    ),
    *(
        Template(spdx_id, _GNU_HEADER.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
    ),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("MPL-2.0", _MPL_HEADER),
    Template("MIT", _MIT_GRANT),
    Template("MIT", f"{_MIT_GRANT}\n{_MIT_TERMS}"),
    Template("BSD-2-Clause", f"{_BSD_CLAUSES}\n{_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", f"{_BSD_CLAUSES}\n{_BSD_THIRD_CLAUSE}\n{_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    Template("ISC", _ISC_GRANT),
    Template("Unlicense", _UNLICENSE_GRANT),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
