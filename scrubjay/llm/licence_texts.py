"""What licences are recognised by: titles, SPDX lines, usual notices, standard headers and short licences in full.

List numbers are left out, because a statement must have all numbers of a template: they tell versions apart.
"""

from __future__ import annotations

_MIT_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:"""

_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _gnu_header(work: str, licence: str, version: str) -> str:
    return f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {licence} as published by
the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""


def _gnu(licence: str, short: str, version: str, date: str, spdx: str) -> list[str]:
    return [
        f"GNU {licence} Version {version}, {date}", f"GNU {licence} version {version}", f"{short} v{version}", f"SPDX-License-Identifier: {spdx}",
        f"SPDX-License-Identifier: {spdx}-only", f"SPDX-License-Identifier: {spdx}-or-later",
        *[f"This {work} is licensed under the GNU {licence}, version {version}." for work in ("work", "program", "library")],
        *[_gnu_header(work, licence, version) for work in ("program", "library")],
    ]


def _creative_commons(kind: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {kind} 4.0.", f"Creative Commons {name} 4.0 International", f"SPDX-License-Identifier: CC-{kind}-4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ]


TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "MIT License", "The MIT License (MIT)", "Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
        _MIT_PERMISSION, f"{_MIT_PERMISSION}\n\n{_MIT_REST}",
    ],
    "ISC": ["ISC License", "Licensed under the ISC License.", "SPDX-License-Identifier: ISC", _ISC],
    "BSD-2-Clause": [
        "BSD 2-Clause License", "Simplified BSD License", "SPDX-License-Identifier: BSD-2-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_WARRANTY}",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "New BSD License", "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        f"{_BSD_CONDITIONS}\n\n{_BSD_NAMES}\n\n{_BSD_WARRANTY}",
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004", "Apache License 2.0", "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0", _APACHE_HEADER,
    ],
    "GPL": ["GNU General Public License", "Licensed under the GNU General Public License.", "Licensed under the GPL."],
    "GPL-1.0": _gnu("General Public License", "GPL", "1", "February 1989", "GPL-1.0"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2", "June 1991", "GPL-2.0"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3", "29 June 2007", "GPL-3.0"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2", "June 1991", "LGPL-2.0"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "February 1999", "LGPL-2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "29 June 2007", "LGPL-3.0"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3", "19 November 2007", "AGPL-3.0"),
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002", "GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008", "GNU Free Documentation License, Version 1.3"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "SPDX-License-Identifier: MPL-1.1"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0", _MPL_HEADER,
        "This source code is subject to the terms of the Mozilla Public License, version 2.0.",
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
}
