"""Text templates for detecting common licenses, labeled with their SPDX identifiers."""

import re
from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A ``fallback`` applies only if the file declares no other license.

    ``in_headers`` marks text common in file headers, which is also used to find the end of an uncommented header.
    """

    license: str
    text: str
    fallback: bool = False
    in_headers: bool = True


# Standard notices, opening clauses and common one-line references for each license.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as"
    " published by the Free Software Foundation, either version {version} of the License, or (at your option) any"
    " later version. This program is distributed in the hope that it will be useful, but without any warranty."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
}
_LICENSE_NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. Unless required by applicable law or agreed to in writing, software distributed under the"
        " License is distributed on an AS IS BASIS, without warranties or conditions of any kind, either express or"
        " implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_TERMS),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written permission.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    **{
        spdx: (
            f"This work is licensed under the GNU {name}, version {version}.",
            _GNU_NOTICE.format(name=name, version=version),
        )
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": (
            f"Licensed under CC {terms} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for terms, name in _CREATIVE_COMMONS.items()
    },
}
_FULL_TEXT_HEADER_LICENSES = ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense")
_AFFERO_CLAUSE = (
    "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this"
    " License, if you modify the Program, your modified version must prominently offer all users interacting with it"
    " remotely through a computer network (if your version supports such interaction) an opportunity to receive the"
    " Corresponding Source of your version by providing access to the Corresponding Source from a network server at"
    " no charge, through some standard or customary means of facilitating copying of software."
)


def _load_full_texts() -> dict[str, str]:
    """Load the full license texts from ``license_texts``, keyed by SPDX identifier.

    A license without a file would be misclassified as a related one with nearly the same text, so its text is
    derived from that license with its own name substituted. Older versions have files for the same reason.
    """
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): " ".join(
            file.read_text(encoding="utf-8").split()
        )
        for file in files
        if file.name.endswith(".txt")
    }
    derived_texts = {
        "AGPL-3.0": re.sub("(?i)GNU General", "GNU Affero General", texts["GPL-3.0"])
        + " "
        + _AFFERO_CLAUSE,
        **{
            f"CC-{terms}-4.0": texts["CC-BY-SA-4.0"].replace(
                _CREATIVE_COMMONS["BY-SA"], name
            )
            for terms, name in _CREATIVE_COMMONS.items()
        },
    }
    return dict(sorted((derived_texts | texts).items()))


LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(spdx, text, in_headers=spdx in _FULL_TEXT_HEADER_LICENSES)
        for spdx, text in _load_full_texts().items()
    ),
    *(
        LicenseTemplate(spdx, text)
        for spdx, texts in _LICENSE_NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in _LICENSE_NOTICES
    ),
    LicenseTemplate("LicenseRef-Proprietary", "All rights reserved.", fallback=True),
)
