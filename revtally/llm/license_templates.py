"""Licence notices by SPDX identifier, as they are put into files and pages.

Words in braces tell the licence from others and must stand in a text as they are here.  Short
notices are put together from the ways to begin one and the names of each licence.  A name without
a version, or with one that is not listed, gives an identifier without a version.
"""

from itertools import product

LEADS = ["Licensed under the", "Released under the", "Distributed under the", "Available under the", "Published under the", "Under the terms of the",
         "Licensed under", "Released under", "Distributed under", "Available under", "Published under"]


def _versioned(name: str, short: str, version: str) -> list[str]:
    """The ways to name a version of a licence, in full or by its short name."""
    forms = ["{%s, version %s}", "{%s %s}", "{%s v%s}", "{%s, v. %s}"]
    numbers = {version, version.removesuffix(".0")}
    return [
        *[form % (n, v) for form, n, v in product(forms, (name, short), numbers)],
        *["{version %s of the %s}" % (v, name) for v in numbers],
        *["{%s%s}" % (short, v) for v in numbers], *["{%sv%s}" % (short, v) for v in numbers],
    ]


def _names() -> dict[str, list[str]]:
    names = {
        "MIT": ["{MIT} license", "{MIT}"],
        "MIT-0": ["{MIT No Attribution} license", "{MIT-0} license", "{MIT-0}"],
        "Apache": ["{Apache} license", "{Apache} Software License"],
        "Apache-2.0": ["{Apache 2} license", "{Apache 2.0} license", "{Apache Software License, version 2.0}", "{Apache Software License 2.0}"],
        "BSD": ["{BSD} license", "{BSD}"],
        "BSD-2-Clause": ["{BSD 2-Clause} license", "{2-Clause BSD} license", "{two-clause BSD} license", "{Simplified BSD} license", "{FreeBSD} license"],
        "BSD-3-Clause": ["{BSD 3-Clause} license", "{3-Clause BSD} license", "{three-clause BSD} license", "{New BSD} license", "{Modified BSD} license", "{Revised BSD} license"],
        "ISC": ["{ISC} license", "{ISC}"],
        "Zlib": ["{zlib} license", "{zlib/libpng} license"],
        "Unlicense": ["{Unlicense}"],
        "WTFPL": ["{WTFPL}", "{Do What The Fuck You Want To Public License}"],
        "CC0-1.0": ["{CC0}", "{CC0 1.0}", "{CC0 1.0 Universal}", "{Creative Commons Zero}", "{Creative Commons CC0}"],
    }
    for key, name, short, versions in [
        ("Apache", "Apache License", "Apache", ["1.1", "2.0"]),
        ("GPL", "GNU General Public License", "GNU GPL", ["2.0", "3.0"]),
        ("GPL", "General Public License", "GPL", ["2.0", "3.0"]),
        ("LGPL", "GNU Lesser General Public License", "GNU LGPL", ["2.1", "3.0"]),
        ("LGPL", "GNU Library General Public License", "LGPL", ["2.0", "2.1", "3.0"]),
        ("AGPL", "GNU Affero General Public License", "GNU AGPL", ["3.0"]),
        ("AGPL", "Affero General Public License", "AGPL", ["3.0"]),
        ("MPL", "Mozilla Public License", "MPL", ["1.1", "2.0"]),
        ("EPL", "Eclipse Public License", "EPL", ["1.0", "2.0"]),
        ("EUPL", "European Union Public Licence", "EUPL", ["1.1", "1.2"]),
        ("CDDL", "Common Development and Distribution License", "CDDL", ["1.0", "1.1"]),
        ("Artistic", "Artistic License", "Artistic", ["1.0", "2.0"]),
        ("BSL", "Boost Software License", "Boost", ["1.0"]),
        ("OFL", "SIL Open Font License", "OFL", ["1.1"]),
        ("GFDL", "GNU Free Documentation License", "GFDL", ["1.2", "1.3"]),
    ]:
        names.setdefault(key, []).extend(["{%s}" % name, *(["{%s}" % short] if short not in ("Apache", "Artistic", "Boost") else [])])
        for version in versions:
            names.setdefault(f"{key}-{version}", []).extend(_versioned(name, short, version))
    for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        spelled = [("BY", ["Attribution"]), ("NC", ["NonCommercial", "Non-Commercial"]), ("SA", ["ShareAlike", "Share-Alike"]),
                   ("ND", ["NoDerivatives", "NoDerivs", "No-Derivatives"])]
        full = [" ".join(words) for words in product(*[ways for part, ways in spelled if part in parts.split("-")])]
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            names["-".join(filter(None, ["CC", parts, version]))] = [
                "{%s %s}" % (name, version) for name in [f"CC {parts}", *[f"Creative Commons {f}" for f in full]]]
    return names


TEMPLATES = {
    "MIT": [
        "Released under the {MIT} license.",
        "Licensed under the {MIT} License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software.""",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    ],
    "GPL-3.0": [
        "This work is licensed under the {GNU General Public License, version 3}.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        {GNU General Public License} as published by the Free Software Foundation, either {version 3} of the
        License, or (at your option) any later version.""",
    ],
    "GPL-2.0": [
        "This work is licensed under the {GNU General Public License, version 2}.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the
        {GNU General Public License} as published by the Free Software Foundation; either {version 2} of the
        License, or (at your option) any later version.""",
    ],
    "LGPL-2.1": [
        """This library is free software; you can redistribute it and/or modify it under the terms of the
        {GNU Lesser General Public License} as published by the Free Software Foundation; either
        {version 2.1} of the License, or (at your option) any later version.""",
    ],
    "LGPL-3.0": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        {GNU Lesser General Public License} as published by the Free Software Foundation, either {version 3}
        of the License, or (at your option) any later version.""",
    ],
    "AGPL-3.0": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        {GNU Affero General Public License} as published by the Free Software Foundation, either {version 3}
        of the License, or (at your option) any later version.""",
    ],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as
        a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of
        the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "BSD": [
        "Use of this source code is governed by a {BSD}-style license.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ],
    "CC-BY-4.0": ["Licensed under {CC BY 4.0}.", "This work is licensed under a {Creative Commons Attribution 4.0} International License."],
    "CC-BY-SA-4.0": ["Licensed under {CC BY-SA 4.0}.", "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."],
    "CC-BY-NC-4.0": ["Licensed under {CC BY-NC 4.0}.", "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
for _name, _forms in _names().items():
    TEMPLATES.setdefault(_name, []).extend(f"{lead} {form}" for lead, form in product(LEADS, _forms))
