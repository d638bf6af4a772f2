"""Built-in catalogue of standard texts for short licences, and common licence notices."""

from collections.abc import Iterator
from itertools import product

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

# Licence texts keyed by SPDX identifier.
TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
    "Zlib": _ZLIB,
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Versioned licences as (identifier, name, major versions).
_VERSIONED_LICENCES = [
    ("AGPL", "GNU Affero General Public License", (3,)),
    ("Apache", "Apache License", (2,)),
    ("GPL", "GNU General Public License", (2, 3)),
    ("LGPL", "GNU Lesser General Public License", (3,)),
    ("MPL", "Mozilla Public License", (2,)),
]
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

# Notices follow the template "<subject> <verb> under <name>".
_NOTICE_SUBJECTS = ("", "This file is", "This software is", "This work is")
_NOTICE_VERBS = ("available", "distributed", "licensed", "released")


def _names() -> Iterator[tuple[str, str]]:
    for licence in ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib"):
        yield licence, f"{licence} License"
    for family, name, versions in _VERSIONED_LICENCES:
        for major in versions:
            for version in (
                f"version {major}",
                f"version {major}.0",
                f"v{major}",
                f"{major}.0",
            ):
                yield f"{family}-{major}.0", f"{name} {version}"
    for variant in _CREATIVE_COMMONS_VARIANTS:
        terms = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in variant.split("-"))
        yield f"CC-{variant}-3.0", f"CC {variant} 3.0"
        yield f"CC-{variant}-4.0", f"CC {variant} 4.0"
        yield f"CC-{variant}-4.0", f"a Creative Commons {terms} 4.0 International License"
    yield "CC0-1.0", "CC0 1.0"


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) pairs for standard texts, with and without titles, and for notices."""
    yield from TEXTS.items()
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence, name in _names():
        for article in ("", "the"):
            if licence in TEXTS:
                yield licence, f"{article} {name}\n{TEXTS[licence]}"
                yield licence, f"{article} {name} ({licence})\n{TEXTS[licence]}"
            for subject, verb in product(_NOTICE_SUBJECTS, _NOTICE_VERBS):
                yield licence, f"{subject} {verb} under {article} {name}"
