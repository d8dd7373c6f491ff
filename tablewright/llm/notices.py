"""Whole texts, notices and short forms of common licences, by licence name."""

from importlib import resources

NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "all-rights-reserved": ["All rights reserved."],
}

#: Names by which short notices call a licence.
NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "ISC": ["ISC License", "ISC Licence"],
    "Unlicense": ["Unlicense"],
    "BSD": ["BSD License", "BSD Licence", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License", "New BSD License", "Simplified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
}
for _name, _long, _versions in [
    ("GPL", "General Public License", ["2", "3"]), ("AGPL", "Affero General Public License", ["3"]), ("LGPL", "Lesser General Public License", ["2.1", "3"]),
]:
    for _version in _versions:
        NAMES[f"{_name}-{_version if '.' in _version else _version + '.0'}"] = [
            f"{maker}{form}" for maker in ("GNU ", "") for number in dict.fromkeys([_version, _version if "." in _version else _version + ".0"])
            for form in (f"{_long} version {number}", f"{_long} v{number}", f"{_name} version {number}", f"{_name} v{number}", f"{_name}v{number}", f"{_name}-{number}")
        ]
for _short, _long in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_short} {_version}", f"Creative Commons {_long} {_version}"]
NAMES["CC0-1.0"] = ["CC0 1.0", "CC0"]
NAMES["BSL-1.0"] = ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"]
for _version in ("1.0", "2.0"):
    NAMES[f"EPL-{_version}"] = [f"Eclipse Public License {form}{_version}" for form in ("", "v", "v. ", "version ", "- v ")] + [f"EPL {_version}", f"EPL v{_version}"]

#: Names too short to count except after words that tell of a licence.
SHORT_NAMES: dict[str, list[str]] = {"MIT": ["MIT"], "ISC": ["ISC"], "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause"]}

#: Official identifiers that differ from the licence names used here; those names are identifiers themselves.
IDENTIFIERS: dict[str, list[str]] = {
    "BSD": ["BSD-2-Clause", "BSD-3-Clause", "0BSD"],
    **{name: [f"{name}-only", f"{name}-or-later"] for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0")},
}

#: Short notices, which count only word for word: "licensed under the ...", "under the terms of the ..." and so on.
PHRASES: dict[str, list[str]] = {
    name: [
        *[f"{lead} {form}" for form in NAMES.get(name, []) for lead in ("under", "under the", "under a", "terms of the", "SPDX-License-Identifier:")],
        *[f"{lead} under {the}{form}" for form in SHORT_NAMES.get(name, []) for lead in ("licensed", "released", "available", "distributed") for the in ("", "the ")],
        *[f"SPDX-License-Identifier: {form}" for form in [name, *IDENTIFIERS.get(name, [])]],
    ]
    for name in NAMES
}


def whole_texts() -> dict[str, list[str]]:
    """The licence texts stored beside this module."""
    files = resources.files("tablewright.llm").joinpath("license_texts").iterdir()
    return {file.name.removesuffix(".txt"): [file.read_text("utf-8")] for file in files if file.name.endswith(".txt")}
