"""Templates for detecting common licenses: short notices, standard headers and the full text of short licenses."""

# SPDX value for terms that do not grant a known license.
UNKNOWN_LICENSE = "NOASSERTION"

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_0BSD_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted."""

_ZLIB_TEXT = """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:"""

# Creative Commons license codes mapped to their full names.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# SPDX identifiers mapped to license names.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": ["Unlicense"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {terms} {version} {scope} License",
        ]
        for code, terms in _CC_TERMS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    },
}
_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "This work is licensed under the {}",
    "Released under the {}",
)
_GNU_LICENSES = {
    spdx: names[0].split(", version ")
    for spdx, names in _LICENSE_NAMES.items()
    if "GPL" in spdx
}
_TAG_FORMATS = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under {}",
    "{} License",
    "{} licensed",
)
_GNU_NAME_FORMATS = (
    "{name} v{version}",
    "{name} v{number}",
    "{name} version {number}",
    "{short}v{version}",
    "{short} v{version}",
    "{short} version {version}",
)

TEMPLATES = (
    *(
        (spdx, notice.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_FORMATS
    ),
    *((spdx, tag.format(spdx)) for spdx in _LICENSE_NAMES for tag in _TAG_FORMATS),
    *(
        (
            spdx,
            name_format.format(
                name=name,
                version=version,
                short=spdx.split("-")[0],
                number=spdx.split("-")[1],
            ),
        )
        for spdx, (name, version) in _GNU_LICENSES.items()
        for name_format in _GNU_NAME_FORMATS
    ),
    *(
        (spdx, _GNU_HEADER.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    ("MIT", _MIT_TEXT),
    ("BSD-2-Clause", _BSD_TEXT.format(third_clause="")),
    ("BSD-3-Clause", _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("ISC", _ISC_TEXT),
    ("0BSD", _0BSD_TEXT),
    ("Zlib", _ZLIB_TEXT),
    (
        "CC0-1.0",
        "Affirmer understands and acknowledges that Creative Commons is not a party to this document",
    ),
    ("Apache-2.0", _APACHE_HEADER),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (UNKNOWN_LICENSE, "All rights reserved."),
)
