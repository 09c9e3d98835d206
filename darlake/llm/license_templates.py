"""Standard notices and titles of common licenses, keyed by SPDX identifier. A license may have several templates."""

# An "all rights reserved" notice. It often appears alongside an open license, which then takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Titles of the full license texts. They identify the version, since related licenses have very similar bodies.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "PSF-2.0": "Python Software Foundation License Version 2",
    **{
        f"CC-{code}-4.0": f"Creative Commons {name} 4.0 International Public License"
        for code, name in _CREATIVE_COMMONS.items()
    },
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
    particular purpose are disclaimed."""
_BSD_LIABILITY = """
    In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise)
    arising in any way out of the use of this software, even if advised of the possibility of such damage."""

_NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. The software is provided "as is", without warranty of
        any kind, express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "as is" basis, without warranties or
        conditions of any kind, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    **{
        f"BSD-{clauses}-Clause": (
            f"Licensed under the BSD {clauses}-Clause License.",
            terms + _BSD_DISCLAIMER + _BSD_LIABILITY,
            terms + _BSD_DISCLAIMER,
        )
        for clauses, terms in (
            (2, _BSD_CONDITIONS),
            (3, _BSD_CONDITIONS + _BSD_ENDORSEMENT),
        )
    },
    "ISC": (
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. The software is provided "as is" and the author disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness.""",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ),
    **{
        identifier: (
            f"Licensed under the {name}, version {version}.",
            f"""This program is free software: you can redistribute it and/or modify it under the terms of the
            {name} as published by the Free Software Foundation, either version {version} of the License, or (at
            your option) any later version. This program is distributed in the hope that it will be useful, but
            without any warranty; without even the implied warranty of merchantability or fitness for a
            particular purpose. See the {name} for more details.""",
        )
        for identifier, (name, version) in _GNU.items()
    },
    **{
        f"CC-{code}-4.0": (
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for code, name in _CREATIVE_COMMONS.items()
    },
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c) the owner. All rights reserved.",
    ),
}

TEMPLATES: dict[str, tuple[str, ...]] = _NOTICES | {
    identifier: (title, *_NOTICES.get(identifier, ()))
    for identifier, title in _TITLES.items()
}
