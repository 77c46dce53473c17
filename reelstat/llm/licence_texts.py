"""Licence notices and grants as (licence, text): what texts are compared with.

Each entry is one paragraph that names or grants its licence.  Licences of one
family differ by few words; ``TELLING`` lists these.
"""

from __future__ import annotations

from collections.abc import Iterator

_SINGLE = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
)

_GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_EDITIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic"))


def _families() -> Iterator[tuple[str, str]]:
    for licence, kind, version in _GNU:
        name = f"GNU {kind} Public License"
        grant = f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
        yield licence, f"This work is licensed under the {name}, version {version}."
        yield licence, f"Licensed under the {name} version {version}."
        if licence != "LGPL-2.0":  # LGPLv2.1 begins with the same word.
            yield licence, f"Licensed under the {licence.partition('-')[0]}v{version}."
        yield licence, f"{grant}, version {version} of the License."
        yield f"{licence}-or-later", f"Licensed under the {name}, version {version} or any later version."
        yield f"{licence}-or-later", f"{grant}, either version {version} of the License, or (at your option) any later version."
    for code, name in _CREATIVE_COMMONS:
        for version, edition in _EDITIONS:
            if version != "4.0":
                name = name.replace("NoDerivatives", "NoDerivs")
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {edition} License."


TEMPLATES = (*_SINGLE, *(entry for entry in _families() if entry not in _SINGLE))

#: Words and word pairs that a notice must share with its template, and no others of them.
TELLING = frozenset(
    "mit apache bsd isc mozilla eclipse boost cc0 affero lesser gplv1 gplv2 gplv3 agplv3 lgplv2 lgplv3 "
    "sharealike noncommercial noderivatives noderivs sa nc nd 1 2 3 4 5".split()
) | {"library general", "any later"}

#: Parts of words of which every notice has one.
COMMON_PARTS = ("licen", "reserved", "permi", "redistribut", "domain")
