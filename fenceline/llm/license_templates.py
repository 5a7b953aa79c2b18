"""Templates for licence detection: common licence names and their official notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Assigns ``label`` to spans whose word-level LCS similarity to ``text`` is at least ``min_similarity``."""

    label: str
    text: str
    min_similarity: float = 1.0


# Names of the four most common licence families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Names of other licences and of variants with different terms.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("proprietary", "All rights reserved"),
)

# Opening sentences of standard notices, fuzzy-matched to tolerate a few changed words.
NOTICE_TEMPLATES = tuple(
    LicenseTemplate(label, text, 0.8)
    for label, text in {
        "mit": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"
        ),
        "apache": (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License. You may obtain a copy of the License at"
        ),
        "gpl": (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"
        ),
        "bsd": (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"
        ),
        "isc": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        ),
        "mpl": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one at"
        ),
        "unlicense": (
            "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
            "publish, use, compile, sell, or distribute this software"
        ),
    }.items()
)

TEMPLATES = FAMILY_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
