"""Default templates for license scanning: license names and standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text of at least two words, and the label assigned to documents that match it.

    ``verbatim`` and ``phrase`` templates must match word for word, and ``phrase`` occurrences are
    also counted. All other templates match by containment. Templates in the same ``family`` differ
    by only a few words, so one notice matches all of them and the best match is selected.
    """

    label: str
    text: str
    phrase: bool = False
    verbatim: bool = False
    family: str | None = None


# License names whose occurrences in a text are counted.
PHRASE_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", phrase=True),
    LicenseTemplate("apache", "Apache License", phrase=True),
    LicenseTemplate("cc-by", "CC BY", phrase=True),
    LicenseTemplate("mit", "MIT License", phrase=True),
)

# Names and markers matched verbatim: they are so short that containment would also match the same
# words in a different order.
NAME_TEMPLATES = tuple(
    LicenseTemplate(label, text, verbatim=True)
    for label, text in (
        ("agpl", "GNU Affero General Public License"),
        ("all-rights-reserved", "All rights reserved."),
        ("apache-2.0", "Apache License, Version 2.0"),
        ("cc-by-4.0", "Creative Commons Attribution 4.0"),
        ("cc-by-nc", "CC BY-NC"),
        ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
        ("cc-by-nd", "CC BY-ND"),
        ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
        ("cc-by-sa", "CC BY-SA"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
        ("cc0", "CC0 1.0 Universal"),
        ("gpl-2.0", "GNU General Public License, version 2"),
        ("gpl-3.0", "GNU General Public License, version 3"),
        ("lgpl", "GNU Lesser General Public License"),
    )
)

# The standard license header shared by all GNU licenses.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# The standard notices that these licenses provide for inclusion in a licensed work.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3.0", _GNU_NOTICE.format("Affero General", "3"), family="gnu"
    ),
    LicenseTemplate(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc0", "has waived all copyright and related or neighboring rights to"
    ),
    LicenseTemplate("gpl-2.0", _GNU_NOTICE.format("General", "2"), family="gnu"),
    LicenseTemplate("gpl-3.0", _GNU_NOTICE.format("General", "3"), family="gnu"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "lgpl-2.1", _GNU_NOTICE.format("Lesser General", "2.1"), family="gnu"
    ),
    LicenseTemplate(
        "lgpl-3.0", _GNU_NOTICE.format("Lesser General", "3"), family="gnu"
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = PHRASE_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
