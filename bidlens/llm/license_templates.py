"""Default licence names and standard notices for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text whose matches are tagged with ``label``.

    Notices of related licences differ by only a few words. ``marker`` specifies the words of
    ``text`` that a match must contain, regardless of how well the rest matches.
    """

    label: str
    text: str
    marker: str = ""


# Unversioned names of the three most common licence families.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other names, abbreviations and SPDX tags.
OTHER_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("agpl", "SPDX-License-Identifier: AGPL"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 3.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("epl", "Eclipse Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("isc", "ISC License"),
    Template("lgpl", "Lesser General Public License"),
    Template("lgpl", "SPDX-License-Identifier: LGPL"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
    Template("mpl", "SPDX-License-Identifier: MPL"),
)

# The opening sentences of each licence's text or recommended file header.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        marker="Apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        marker="GNU General",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        marker="Mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
