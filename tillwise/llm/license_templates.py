"""Default templates for license scanning.

The ``license_texts`` directory holds verbatim copies of the long licenses, named by SPDX identifier.
"""

import re
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. A match must contain the ``required`` identifying words."""

    license: str
    kind: str
    text: str
    required: str = ""


# (SPDX identifier, common name, required distinguishing words) for each public license.
_LICENSE_NAMES = [
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("BSD-4-Clause", "the BSD 4-Clause License", "BSD 4"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General 3"),
    ("ISC", "the ISC License", "ISC"),
    ("LGPL-2.0", "the GNU Library General Public License, version 2", "Library 2"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("MIT", "the MIT License", "MIT"),
    ("MIT-0", "the MIT-0 License", "MIT 0"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1", "Mozilla 1"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
]

# Abbreviations and full names of the six Creative Commons licenses.
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_LICENSE_NAMES = [
    (f"CC-{short_name}-4.0", name, f"{terms} 4")
    for short_name, long_name in _CC_VARIANTS.items()
    for terms, name in (
        (short_name, f"CC {short_name} 4.0"),
        (long_name, f"a Creative Commons {long_name} 4.0 International License"),
    )
]

# Standard texts and file notices of public licenses, as published by the license stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so
"""
_MIT_CONDITION = """
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_AS_IS_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS"'
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{family} Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""
_GNU_VERSIONS = (
    ("AGPL-3.0", "Affero General", "3"),
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
)
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# The two passages where AGPL-3.0 differs from GPL-3.0.
_AFFERO_OPENING = """
GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007. Copyright (C) 2007 Free Software
Foundation, Inc. <https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of
this license document, but changing it is not allowed. Preamble. The GNU Affero General Public
License is a free, copyleft license for software and other kinds of works, specifically designed to
ensure cooperation with the community in the case of network server software. The licenses for most
software and other practical works are designed to take away your freedom to share and change the
works. By contrast, our General Public Licenses are intended to guarantee your freedom to share and
change all versions of a program--to make sure it remains free software for all its users. When we
speak of free software, we are referring to freedom, not price. Our General Public Licenses are
designed to make sure that you have the freedom to distribute copies of free software (and charge
for them if you wish), that you receive source code or can get it if you want it, that you can
change the software or use pieces of it in new free programs, and that you know you can do these
things. Developers that use our General Public Licenses protect your rights with two steps: (1)
assert copyright on the software, and (2) offer you this License which gives you legal permission to
copy, distribute and/or modify the software. A secondary benefit of defending all users' freedom is
that improvements made in alternate versions of the program, if they receive widespread use, become
available for other developers to incorporate. Many developers of free software are heartened and
encouraged by the resulting cooperation. However, in the case of software used on network servers,
this result may fail to come about. The GNU General Public License permits making a modified version
and letting the public access it on a server without ever releasing its source code to the public.
The GNU Affero General Public License is designed specifically to ensure that, in such cases, the
modified source code becomes available to the community. It requires the operator of a network
server to provide the source code of the modified version running there to the users of that server.
Therefore, public use of a modified version, on a publicly accessible server, gives the public
access to the source code of the modified version. An older license, called the Affero General
Public License and published by Affero, was designed to accomplish similar goals. This is a
different license, not a version of the Affero GPL, but Affero has released a new version of the
Affero GPL which permits relicensing under this license.
"""
_AFFERO_SECTION = """
13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer
all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access
to the Corresponding Source from a network server at no charge, through some standard or customary
means of facilitating copying of software. This Corresponding Source shall include the Corresponding
Source for any work covered by version 3 of the GNU General Public License that is incorporated
pursuant to the following paragraph. Notwithstanding any other provision of this License, you have
permission to link or combine any covered work with a work licensed under version 3 of the GNU
General Public License into a single combined work, and to convey the resulting work. The terms of
this License will continue to apply to the part which is the covered work, but the work with which
it is combined will remain governed by version 3 of the GNU General Public License.
"""
# Matches the end of a license's terms. Copies often omit the "how to apply" appendix that follows.
_APPENDIX_PATTERN = re.compile(
    "(?<=END OF TERMS AND CONDITIONS)|ADDENDUM: How|Exhibit A - Source"
)


def load_full_texts() -> dict[str, str]:
    """Load the full license texts, including appendices, keyed by SPDX identifier."""
    files = sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _terms() -> dict[str, str]:
    terms = {
        name: _APPENDIX_PATTERN.split(text)[0]
        for name, text in load_full_texts().items()
    }
    split_pattern = r"(?=The precise terms|13\. Use with|14\. Revised)"
    _, shared, _, closing = re.split(split_pattern, terms["GPL-3.0"])
    return {**terms, "AGPL-3.0": _AFFERO_OPENING + shared + _AFFERO_SECTION + closing}


TEMPLATES = (
    *(
        Template(identifier, "mention", f"{prefix} {name}", required)
        for identifier, name, required in _LICENSE_NAMES + _CC_LICENSE_NAMES
        for prefix in ("Licensed under", "Released under", "under the terms of")
    ),
    *(Template(identifier, "text", terms) for identifier, terms in _terms().items()),
    Template("MIT", "grant", _MIT + _MIT_CONDITION),
    Template("MIT-0", "grant", _MIT + _AS_IS_DISCLAIMER, "as"),
    Template("ISC", "grant", _ISC + _ISC_CONDITION),
    Template("0BSD", "grant", _ISC + _AS_IS_DISCLAIMER, "as"),
    Template("BSD-2-Clause", "grant", _BSD),
    Template("BSD-3-Clause", "grant", f"{_BSD}3.{_BSD_ENDORSEMENT}", "endorse"),
    Template(
        "BSD-4-Clause",
        "grant",
        f"{_BSD}3.{_BSD_ADVERTISING}4.{_BSD_ENDORSEMENT}",
        "advertising",
    ),
    Template("Apache-2.0", "notice", _APACHE, "Apache"),
    *(
        Template(
            identifier,
            "notice",
            _GNU.format(family=family, version=version),
            f"{family} {version}",
        )
        for identifier, family, version in _GNU_VERSIONS
    ),
    Template("MPL-2.0", "notice", _MOZILLA, "Mozilla"),
    Template("Unlicense", "notice", _UNLICENSE, "unencumbered"),
    Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."),
)
