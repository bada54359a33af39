"""Templates for the published texts of common licenses and the notices that refer to them."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a `license`, identified by SPDX id. A match must include its distinguishing `key_words`.

    `opening` is a prefix of the text that is often quoted on its own and is enough to identify the license.
    """

    license: str
    text: str
    key_words: str = ""
    opening: str = ""


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_OPENING = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS."""

ISC = f"""{ISC_OPENING} IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_THREE_CONDITIONS = f"{BSD_CONDITIONS} {BSD_THIRD_CONDITION}"

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE_OPENING = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

UNLICENSE = f"""{UNLICENSE_OPENING} In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an
overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please
refer to <https://unlicense.org/>"""

GNU_LICENSES = [
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
]
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def _gnu_templates(family: str, qualifier: str, version: str) -> list[LicenseTemplate]:
    spdx_id = f"{family}-{float(version)}"
    name = f"GNU {qualifier} General Public License"
    notices = (
        GNU_HEADER.format(name=name, version=version),
        f"Licensed under the {name}, version {version}.",
    )
    return [
        LicenseTemplate(spdx_id, text, f"{qualifier} {version}") for text in notices
    ]


def _creative_commons_templates(terms: str) -> list[LicenseTemplate]:
    full_name = "-".join(CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    return [
        LicenseTemplate(
            f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0.", f"{terms} 4"
        ),
        LicenseTemplate(
            f"CC-{terms}-4.0",
            f"Creative Commons {full_name} 4.0 International License",
            f"{full_name} 4",
        ),
    ]


def spdx_tag(spdx_id: str) -> LicenseTemplate:
    """Return the template for the one-line SPDX tag that declares a source file's license."""
    return LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)


TEXT_TEMPLATES = (
    LicenseTemplate("MIT", MIT, "sublicense"),
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT"),
    LicenseTemplate("MIT", "Licensed under the MIT License.", "MIT"),
    LicenseTemplate("ISC", ISC, "fee", ISC_OPENING),
    LicenseTemplate(
        "BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}", opening=BSD_CONDITIONS
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{BSD_THREE_CONDITIONS} {BSD_DISCLAIMER}",
        "endorse",
        BSD_THREE_CONDITIONS,
    ),
    LicenseTemplate("Apache-2.0", APACHE_HEADER, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", MOZILLA_HEADER, "Mozilla"),
    LicenseTemplate("Unlicense", UNLICENSE, "unencumbered", UNLICENSE_OPENING),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(template for parts in GNU_LICENSES for template in _gnu_templates(*parts)),
    *(
        template
        for terms in CREATIVE_COMMONS_LICENSES
        for template in _creative_commons_templates(terms)
    ),
)
# Additional licenses that are detected only by their SPDX tags.
TAG_ONLY_SPDX_IDS = "0BSD Artistic-2.0 BSL-1.0 BUSL-1.1 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 MIT-0 SSPL-1.0 Zlib".split()
SPDX_IDS = sorted(
    {template.license for template in TEXT_TEMPLATES}.union(TAG_ONLY_SPDX_IDS)
)
COMMON_TEMPLATES = (*TEXT_TEMPLATES, *map(spdx_tag, SPDX_IDS))
