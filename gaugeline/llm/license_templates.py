"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Prefixes and licence names that are combined into one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# Standard file headers and grant clauses, as published by the licence stewards.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version."""
_GNU_DOCUMENT_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU Free Documentation License, Version {} or any later version published by the Free Software Foundation"""
_LESSER_GNU_OPENING = """This version of the GNU Lesser General Public License incorporates the terms and conditions of
version 3 of the GNU General Public License, supplemented by the additional permissions listed below."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

COMMON_TEMPLATES = (
    *(
        Template(spdx, f"{prefix} {name}")
        for spdx in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx]
        for prefix in _NOTICE_PREFIXES
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    Template("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("BSD-2-Clause", _BSD_GRANT),
    Template("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    Template("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    Template("GFDL-1.2", _GNU_DOCUMENT_HEADER.format("1.2")),
    Template("GFDL-1.3", _GNU_DOCUMENT_HEADER.format("1.3")),
    Template("GPL-1.0", _GNU_HEADER.format("General", "1")),
    Template("GPL-2.0", _GNU_HEADER.format("General", "2")),
    Template("GPL-3.0", _GNU_HEADER.format("General", "3")),
    Template("ISC", _ISC_GRANT),
    Template("LGPL-2.0", _GNU_HEADER.format("Library General", "2")),
    Template("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    Template("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    Template("LGPL-3.0", _LESSER_GNU_OPENING),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("MIT", _MIT_GRANT),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def read_templates(directory: str | Path) -> list[Template]:
    """Read one template per ``<identifier>.txt`` file in a local directory, such as a copy of the SPDX licence list."""
    return [
        Template(path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(directory).glob("*.txt"))
    ]
