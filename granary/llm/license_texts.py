"""Built-in licence reference data: short licence texts, standard notices and one-line statements."""

from collections.abc import Iterator
from itertools import product

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NON_COMMERCIAL, PROPRIETARY = CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# SPDX identifier, category, aliases used in licence statements, and version.
_LICENSES = (
    ("CC0-1.0", PUBLIC_DOMAIN, ("CC0", "Creative Commons Zero"), "1.0"),
    ("Unlicense", PUBLIC_DOMAIN, ("Unlicense",), None),
    ("MIT", PERMISSIVE, ("MIT", "Expat"), None),
    ("ISC", PERMISSIVE, ("ISC",), None),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
        None,
    ),
    ("BSD-3-Clause", PERMISSIVE, ("BSD 3-Clause", "3-Clause BSD", "New BSD"), None),
    ("Apache-2.0", PERMISSIVE, ("Apache",), "2.0"),
    ("CC-BY-4.0", PERMISSIVE, ("CC BY", "Creative Commons Attribution"), "4.0"),
    ("MPL-2.0", COPYLEFT, ("MPL", "Mozilla Public"), "2.0"),
    (
        "LGPL-2.1-only",
        COPYLEFT,
        ("LGPL", "GNU LGPL", "GNU Lesser General Public"),
        "2.1",
    ),
    (
        "LGPL-3.0-only",
        COPYLEFT,
        ("LGPL", "GNU LGPL", "GNU Lesser General Public"),
        "3.0",
    ),
    ("GPL-2.0-only", COPYLEFT, ("GPL", "GNU GPL", "GNU General Public"), "2.0"),
    ("GPL-3.0-only", COPYLEFT, ("GPL", "GNU GPL", "GNU General Public"), "3.0"),
    (
        "AGPL-3.0-only",
        COPYLEFT,
        ("AGPL", "GNU AGPL", "GNU Affero General Public"),
        "3.0",
    ),
    (
        "CC-BY-SA-4.0",
        COPYLEFT,
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
        "4.0",
    ),
    (
        "CC-BY-NC-4.0",
        NON_COMMERCIAL,
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
        "4.0",
    ),
    ("CC-BY-NC-SA-4.0", NON_COMMERCIAL, ("CC BY-NC-SA",), "4.0"),
    ("CC-BY-NC-ND-4.0", NON_COMMERCIAL, ("CC BY-NC-ND",), "4.0"),
)
# Phrases combined to form the prefix of a licence statement.
_SUBJECTS = ("", "This work is", "This software is", "This project is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "the", "the terms of the")

# Licence texts and notices, as published by their stewards.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# SPDX identifier, category, optional titles, and licence text.
LICENSE_TEXTS = (
    (
        "MIT",
        PERMISSIVE,
        ("MIT License", "The MIT License", "The MIT License (MIT)"),
        _MIT_TEXT,
    ),
    ("ISC", PERMISSIVE, ("ISC License",), _ISC_TEXT),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        ("BSD 2-Clause License",),
        _BSD_TEXT.format(third_clause=""),
    ),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        ("BSD 3-Clause License",),
        _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    ),
    ("Apache-2.0", PERMISSIVE, (), _APACHE_NOTICE),
    ("MPL-2.0", COPYLEFT, (), _MOZILLA_NOTICE),
    (
        "GPL-2.0-or-later",
        COPYLEFT,
        (),
        _GNU_NOTICE.format(work="program", name="General", version="2"),
    ),
    (
        "GPL-3.0-or-later",
        COPYLEFT,
        (),
        _GNU_NOTICE.format(work="program", name="General", version="3"),
    ),
    (
        "LGPL-2.1-or-later",
        COPYLEFT,
        (),
        _GNU_NOTICE.format(work="library", name="Lesser General", version="2.1"),
    ),
    (
        "AGPL-3.0-or-later",
        COPYLEFT,
        (),
        _GNU_NOTICE.format(work="program", name="Affero General", version="3"),
    ),
    (
        "Unlicense",
        PUBLIC_DOMAIN,
        (),
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", PROPRIETARY, (), "All rights reserved."),
)
# Paragraphs that identify a licence embedded in a longer text.
_DISTINCTIVE_PARAGRAPHS = {
    "MIT": _MIT_TEXT.split("\n\n")[0],
    "ISC": _ISC_TEXT.split("\n\n")[0],
    "Apache-2.0": _APACHE_NOTICE.split("\n\n")[0],
    "BSD-3-Clause": _BSD_THIRD_CLAUSE,
}


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield `(license_id, category, text)` for every known licence text variant."""
    for license_id, category, titles, text in LICENSE_TEXTS:
        yield from (
            (license_id, category, f"{title}\n\n{text}") for title in ("", *titles)
        )
        if license_id in _DISTINCTIVE_PARAGRAPHS:
            yield license_id, category, _DISTINCTIVE_PARAGRAPHS[license_id]
    for license_id, category, *_ in (*LICENSE_TEXTS, *_LICENSES):
        for spdx_id in {license_id, license_id.removesuffix("-only")}:
            yield license_id, category, f"SPDX-License-Identifier: {spdx_id}"
    for license_id, category, aliases, version in _LICENSES:
        for words in product(
            _SUBJECTS, _VERBS, _ARTICLES, aliases, _build_version_suffixes(version)
        ):
            yield license_id, category, " ".join(words)


def _build_version_suffixes(version: str | None) -> list[str]:
    if version is None:
        return ["", "License"]
    numbers = sorted({version, version.removesuffix(".0")})
    templates = (
        "{}",
        "v{}",
        "{} License",
        "License {}",
        "License v{}",
        "License, version {}",
    )
    return [template.format(number) for template in templates for number in numbers]
