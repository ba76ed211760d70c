"""Default licence notices to detect. Braces mark the key phrases that a match must contain verbatim."""

from typing import NamedTuple


class Notice(NamedTuple):
    """Notice text that identifies the licence `label`. Text without braces is treated as a single key phrase."""

    label: str
    wording: str


# Name-only mentions of the three most common licence families.
MENTIONS = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

# Names of specific licences and the standard notices recommended in their published texts.
NOTICES = (
    *MENTIONS,
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Notice("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Notice("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Notice("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    Notice("gpl-2.0", "under the {GNU General Public License}, {version 2}"),
    Notice(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation; "
        "either {version 2} of the License",
    ),
    Notice("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    Notice("gpl-3.0", "under the {GNU General Public License}, {version 3}"),
    Notice(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation, "
        "either {version 3} of the License",
    ),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("agpl", "GNU Affero General Public License"),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Notice(
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Notice("cc0-1.0", "CC0 1.0"),
    Notice("cc-by-4.0", "CC BY 4.0"),
    Notice("cc-by-4.0", "Creative Commons Attribution 4.0"),
    Notice("cc-by-sa-4.0", "CC BY-SA 4.0"),
    Notice("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Notice("cc-by-nc-4.0", "CC BY-NC 4.0"),
    Notice("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Notice("all-rights-reserved", "All rights reserved"),
)
