"""Standard licence notices by SPDX identifier, in full and in short."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, product
import re
from typing import NamedTuple


class Template(NamedTuple):
    """The wording of a notice. ``license`` joins several licences by ``AND``.

    A passage without all words of ``needed`` is no such notice, however alike the
    rest is: most words of a short notice are ordinary ones.
    """

    license: str
    text: str
    needed: str = ""


#: Names by which short notices call a licence.
NAMES: dict[str, tuple[str, ...]] = {
    "0BSD": ("BSD Zero Clause License", "0BSD License"),
    "AFL-3.0": ("Academic Free License version 3.0",),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "2-Clause BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "3-Clause BSD License", "Modified BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause License", "Original BSD License", "4-Clause BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0", "CDDL 1.0"),
    "CPL-1.0": ("Common Public License Version 1.0",),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0"),
    "EUPL-1.2": ("European Union Public Licence, version 1.2", "EUPL 1.2", "EUPL, Version 1.2"),
    "GFDL-1.3-or-later": ("GNU Free Documentation License, Version 1.3 or any later version",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "Expat License"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "MS-PL": ("Microsoft Public License",),
    "NCSA": ("University of Illinois/NCSA Open Source License",),
    "ODbL-1.0": ("Open Database License v1.0", "Open Data Commons Open Database License"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"),
    "PostgreSQL": ("PostgreSQL License",),
    "PSF-2.0": ("Python Software Foundation License Version 2",),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("Do What The Fuck You Want To Public License", "WTFPL License"),
    "Zlib": ("zlib License",),
}
GNU = {"GPL": ("General", ("2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")), "AGPL": ("Affero General", ("3.0",))}
CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "BY-NC": ("Attribution-NonCommercial", "Attribution-Noncommercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}
#: Full texts by how they begin: title, and the version with its date.
OPENINGS = {
    "GPL-2.0-only": ("GNU General Public License", "Version 2, June 1991"),
    "GPL-3.0-only": ("GNU General Public License", "Version 3, 29 June 2007"),
    "LGPL-2.1-only": ("GNU Lesser General Public License", "Version 2.1, February 1999"),
    "LGPL-3.0-only": ("GNU Lesser General Public License", "Version 3, 29 June 2007"),
    "AGPL-3.0-only": ("GNU Affero General Public License", "Version 3, 19 November 2007"),
    "Apache-2.0": ("Apache License", "Version 2.0, January 2004"),
    "EPL-1.0": ("Eclipse Public License", "v 1.0 The accompanying program is provided under the terms of this Eclipse Public License"),
    "EPL-2.0": ("Eclipse Public License", "v 2.0 The accompanying program is provided under the terms of this Eclipse Public License"),
}
#: Licences that projects offer side by side, as such notices call them.
SIDE_BY_SIDE = {
    "MIT": ("MIT", "MIT License"),
    "Apache-2.0": ("Apache 2.0", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-3-Clause": ("BSD 3-Clause", "BSD 3-Clause License"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": ("GPLv2", "GNU General Public License v2"),
    "GPL-3.0-only": ("GPLv3", "GNU General Public License v3"),
}
#: Words of a name that a notice can do without.
OPTIONAL = {"license", "licence", "the", "version"}
LEADS = ("This work is licensed under", "Licensed under", "Released under", "Distributed under", "Available under", "under", "under the terms of")

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
_BSD_2 = _BSD + (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_3 = _BSD_2 + (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
_ISC = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"
_KEPT = ", provided that the above copyright notice and this permission notice appear in all copies."

FULL: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD-2-Clause", _BSD_2 + _AS_IS),
    ("BSD-3-Clause", _BSD_3 + _AS_IS),
    ("ISC", _ISC.format("and") + _KEPT),
    ("ISC", _ISC.format("and/or") + _KEPT),
    ("ISC", _ISC.format("and")),
    ("0BSD", _ISC.format("and/or") + ". THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
)


def _names() -> Iterator[tuple[str, str]]:
    for spdx, names in NAMES.items():
        yield from ((spdx, name) for name in names)
    for short, (kind, versions) in GNU.items():
        for full in versions:
            version = full.removesuffix(".0")
            titles = (f"GNU {kind} Public License, version {version}", f"GNU {kind} Public License v{full}", f"GNU {kind} Public License v{version}", f"GNU {short} version {version}", f"{short} version {version}", f"GNU {short} v{version}", f"{short}v{version}", f"{short}-{full}")
            for title in dict.fromkeys(titles):
                yield f"{short}-{full}-only", title
                yield f"{short}-{full}-or-later", f"{title} or later"
                yield f"{short}-{full}-or-later", f"{title} or any later version"
    for short, titles in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spdx, place = f"CC-{short}-{version}", {"3.0": " Unported", "4.0": " International"}.get(version, "")
            yield spdx, f"CC {short} {version}"
            for title in titles:
                yield from ((spdx, f"Creative Commons {title} {version}{end}") for end in dict.fromkeys(("", " License", f"{place} License")))
                yield spdx, f"Creative Commons {title} License {version}"


def _needed(name: str) -> str:
    return " ".join(w for w in re.findall(r"[^\W_]+", name.lower()) if w not in OPTIONAL)


def _notices() -> Iterator[Template]:
    yield from (Template(*notice) for notice in FULL)
    for spdx, (title, version) in OPENINGS.items():
        number = re.search(r"\d(\.\d)?", version)[0]
        yield Template(spdx, f"{title} {version}", _needed(f"{title} {number}"))
    for short, (kind, versions) in GNU.items():
        for full in versions:
            version, what = full.removesuffix(".0"), "library" if short == "LGPL" else "program"
            start = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
            by = "as published by the Free Software Foundation"
            yield Template(f"{short}-{full}-or-later", f"{start} {by}, either version {version} of the License, or (at your option) any later version.", f"{kind} {version}")
            yield Template(f"{short}-{full}-only", f"{start} {by}, version {version} of the License.", f"{kind} {version}")
            yield Template(f"{short}-{full}-only", f"{start} version {version} {by}.", f"{kind} {version}")
    for spdx, name in _names():
        article = "" if name.startswith(("CC", "GPL", "LGPL", "AGPL", "EUPL", "MPL", "CDDL")) else "a " if name.startswith("Creative") else "the "
        yield from (Template(spdx, f"{lead} {a}{name}.", _needed(name)) for lead in LEADS for a in dict.fromkeys((article, "the ")))
        if name.startswith("Creative Commons"):  # a title nobody writes by chance
            yield Template(spdx, name, _needed(name))
    for spdx in dict.fromkeys(spdx for spdx, _ in _names()):
        yield Template(spdx, f"SPDX-License-Identifier: {spdx}", _needed(spdx))
    for (one, names), (other, others) in permutations(SIDE_BY_SIDE.items(), 2):
        for lead, word, the in product(("licensed under", "either of"), ("and", "or"), ("", "the ")):
            yield from (Template(f"{one} AND {other}", f"{lead} {the}{a} {word} {the}{b}", _needed(f"{a} {b}")) for a in names for b in others)


TEMPLATES: tuple[Template, ...] = tuple(dict.fromkeys(_notices()))
