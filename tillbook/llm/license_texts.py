"""Text templates for well-known licenses and their notices, by SPDX identifier.

Square brackets mark the words that distinguish a license from similar ones. A match must include them.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license's text or notice."""

    license: str
    category: str
    text: str


# Each license's category, followed by the names used for it in one-line notices.
_LICENSE_NAMES = {
    "MIT": ("permissive", "the [MIT] License"),
    "ISC": ("permissive", "the [ISC] License"),
    "BSD-2-Clause": ("permissive", "the [BSD 2]-Clause License"),
    "BSD-3-Clause": ("permissive", "the [BSD 3]-Clause License"),
    "Apache-2.0": ("permissive", "the [Apache] License, Version [2].0"),
    "MPL-2.0": ("copyleft", "the [Mozilla] Public License, v. [2].0"),
    "GPL-2.0": ("copyleft", "the [GNU] General Public License, version [2]"),
    "GPL-3.0": ("copyleft", "the [GNU] General Public License, version [3]"),
    "LGPL-2.0": ("copyleft", "the GNU [Library] General Public License, version [2]"),
    "LGPL-2.1": ("copyleft", "the GNU [Lesser] General Public License, version [2.1]"),
    "LGPL-3.0": ("copyleft", "the GNU [Lesser] General Public License, version [3]"),
    "AGPL-3.0": ("copyleft", "the GNU [Affero] General Public License, version [3]"),
    "GFDL-1.3": ("copyleft", "the GNU Free [Documentation] License, Version [1.3]"),
    "CC0-1.0": ("public_domain", "[CC0] 1.0"),
    "Unlicense": ("public_domain", "the [Unlicense]"),
    "CC-BY-4.0": (
        "permissive",
        "[CC BY 4].0",
        "a Creative Commons [Attribution 4].0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "[CC BY-SA 4].0",
        "a Creative Commons Attribution-[ShareAlike 4].0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "[CC BY-NC 4].0",
        "a Creative Commons Attribution-[NonCommercial 4].0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "[CC BY-ND 4].0",
        "a Creative Commons Attribution-[NoDerivatives 4].0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "[CC BY-NC-SA 4].0",
        "a Creative Commons Attribution-[NonCommercial-ShareAlike 4].0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "[CC BY-NC-ND 4].0",
        "a Creative Commons Attribution-[NonCommercial-NoDerivatives 4].0 International License",
    ),
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Licensed under the terms of",
    "This work is licensed under",
)

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} General
    Public License as published by the Free Software Foundation, either version [{version}] of the License, or (at
    your option) any later version."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""

_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to [endorse] or promote
    products derived from this software without specific prior written permission."""

# License grant paragraphs and standard file headers.
_GRANTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT,
    "Apache-2.0": """
        Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "GFDL-1.3": """
        Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        [Documentation] License, Version [1.3] or any later version published by the Free Software Foundation""",
    "CC0-1.0": "Creative Commons Legal Code [CC0] 1.0 Universal",
    "Unlicense": "This is free and [unencumbered] software released into the public domain.",
    "GPL-2.0": _GNU_HEADER.format(name="GNU", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="GNU", version="3"),
    "LGPL-2.0": _GNU_HEADER.format(name="GNU [Library]", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(name="GNU [Lesser]", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="GNU [Lesser]", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(name="GNU [Affero]", version="3"),
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, category, f"{prefix} {name}")
        for spdx_id, (category, *names) in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(spdx_id, category, f"[SPDX]-License-Identifier: [{spdx_id}]")
        for spdx_id, (category, *_) in _LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(spdx_id, _LICENSE_NAMES[spdx_id][0], text)
        for spdx_id, text in _GRANTS.items()
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "[All rights reserved]"
    ),
)
