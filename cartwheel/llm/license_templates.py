"""Standard texts and notices of common licenses, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice. A match must contain all ``key_words``, which distinguish similar licenses.

    ``opening`` is a prefix of the text that is often quoted alone and is enough to identify the license.
    """

    license: str
    text: str
    key_words: str = ""
    opening: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_THREE_CLAUSES = _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""
_UNLICENSE_TERMS = """
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in
perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
https://unlicense.org/
"""

# SPDX identifier, name and version of the GNU licenses.
_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Abbreviations and full names of the Creative Commons conditions.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_NAME_TEMPLATES = (
    Template("MIT", "the MIT License", "MIT"),
    Template("ISC", "the ISC License", "ISC"),
    Template("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    Template("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    Template("MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2"),
    Template("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        Template(spdx, f"the GNU {name}, version {version}", f"GNU {name} {version}")
        for spdx, name, version in _GNU
    ),
    *(
        Template(f"CC-{short}-4.0", f"CC {short} 4.0", f"CC {short} 4")
        for short, _ in _CREATIVE_COMMONS
    ),
    *(
        Template(
            f"CC-{short}-4.0",
            f"a Creative Commons {long} 4.0 International License",
            f"{long} 4",
        )
        for short, long in _CREATIVE_COMMONS
    ),
)
_LEAD_INS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

TEMPLATES = (
    Template("MIT", _MIT, "sublicense"),
    Template("ISC", _ISC_GRANT + _ISC_DISCLAIMER, "fee notice", _ISC_GRANT),
    Template(
        "BSD-2-Clause",
        _BSD_TWO_CLAUSES + _BSD_DISCLAIMER,
        "redistributions",
        _BSD_TWO_CLAUSES,
    ),
    Template(
        "BSD-3-Clause",
        _BSD_THREE_CLAUSES + _BSD_DISCLAIMER,
        "endorse",
        _BSD_THREE_CLAUSES,
    ),
    Template("Apache-2.0", _APACHE_HEADER, "Apache"),
    Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    Template(
        "Unlicense",
        _UNLICENSE_GRANT + _UNLICENSE_TERMS,
        "unencumbered",
        _UNLICENSE_GRANT,
    ),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
    *(
        Template(
            spdx, _GNU_HEADER.format(name=name, version=version), f"{name} {version}"
        )
        for spdx, name, version in _GNU
    ),
    *(
        template._replace(text=f"{lead_in} {template.text}")
        for template in _NAME_TEMPLATES
        for lead_in in _LEAD_INS
    ),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}", spdx)
        for spdx in sorted({t.license for t in _NAME_TEMPLATES})
    ),
)
