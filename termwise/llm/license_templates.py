"""Templates for license detection: common license names and the opening text of standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A `text` to match, with a unique `name` and the `label` of the license it identifies."""

    name: str
    label: str
    text: str


CORE_PHRASES = (
    LicenseTemplate("mit phrase", "mit", "under the MIT License"),
    LicenseTemplate("apache phrase", "apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

TEMPLATES = (
    *CORE_PHRASES,
    LicenseTemplate("gpl phrase", "gpl", "GNU General Public License"),
    LicenseTemplate("lgpl phrase", "lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl phrase", "agpl", "GNU Affero General Public License"),
    LicenseTemplate("cc-by-sa phrase", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate(
        "cc-by-nc name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("reservation", "all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    LicenseTemplate(
        "apache notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)
