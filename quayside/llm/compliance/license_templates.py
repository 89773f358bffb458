"""Reference texts, headers and notices used to detect common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One ``form`` (text, header or notice) of a ``license``. Licenses in a ``family`` differ by only a few words."""

    license: str
    family: str
    form: str
    text: str


# Standard license texts and headers as officially published, with copyright holder names omitted.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.
"""

# SPDX identifiers mapped to the license names and versions used in notices.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", "MIT", "text", _MIT),
    LicenseTemplate("MIT", "MIT", "notice", "under the MIT License"),
    LicenseTemplate("ISC", "ISC", "text", _ISC),
    LicenseTemplate("BSD-2-Clause", "BSD", "text", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "BSD", "text", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE
    ),
    LicenseTemplate("Apache-2.0", "Apache", "header", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "Apache", "notice", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", "MPL", "header", _MPL),
    LicenseTemplate("Unlicense", "Unlicense", "text", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "CC0", "notice", "CC0 1.0 Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "notice", "All rights reserved"
    ),
    *(
        LicenseTemplate(spdx_id, "GNU", form, text.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for form, text in (
            ("header", _GNU),
            ("notice", "under the {name}, version {version}"),
        )
    ),
    *(
        LicenseTemplate(f"CC-{terms}-4.0", "CC", form, text)
        for terms, name in _CREATIVE_COMMONS.items()
        for form, text in (
            ("notice", f"CC {terms} 4.0"),
            ("header", f"Creative Commons {name} 4.0 International"),
        )
    ),
)
