"""Standard notice and declaration templates for common licenses, keyed by SPDX identifier."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-Proprietary"
UNKNOWN = "unknown"

# GNU license versions and Creative Commons license conditions.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Full license names, substituted into the _DECLARATIONS format strings.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{f"Apache-{v}": [f"the Apache License, Version {v}"] for v in ("1.1", "2.0")},
    **{f"BSD-{n}-Clause": [f"the BSD {n}-Clause License"] for n in (2, 3, 4)},
    **{
        f"MPL-{v}": [
            f"the Mozilla Public License, {prefix} {v}" for prefix in ("v.", "Version")
        ]
        for v in ("1.0", "1.1", "2.0")
    },
    **{
        f"GFDL-1.{n}": [f"the GNU Free Documentation License, Version 1.{n}"]
        for n in (1, 2, 3)
    },
    **{
        spdx: [f"the GNU {name}, version {version}"]
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-{v}": [
            f"CC {code} {v}",
            f"a Creative Commons {name} {v} {scope} License",
        ]
        for code, name in _CC_LICENSES.items()
        for v, scope in _CC_VERSIONS.items()
    },
}
_DECLARATIONS = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
]

# Standard notices, using each license's own wording.
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version. This program is distributed in the hope that it
    will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
    or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """
    All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT,
    "BSD-4-Clause": _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    **{
        spdx: _GNU_NOTICE.format(name=name, version=v)
        for spdx, (name, v) in _GNU_LICENSES.items()
    },
    PROPRIETARY: "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(license, text)`` for each notice, title, one-line declaration and SPDX tag."""
    templates = list(_NOTICES.items())
    for identifier, names in _LICENSE_NAMES.items():
        texts = [f"SPDX-License-Identifier: {identifier}"]
        texts += [name.removeprefix("the ").removeprefix("a ") for name in names]
        texts += [
            declaration.format(name) for name in names for declaration in _DECLARATIONS
        ]
        templates += [(identifier, text) for text in texts]
    return templates
