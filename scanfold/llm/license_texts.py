"""Training data for the license classifier: common names and official notices for each license family."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The ``names`` that notices use for a license family, and complete example ``notices``."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_cc_family(code: str, *terms: str) -> LicenseFamily:
    base_names = ("Creative Commons " + "-".join(("Attribution", *terms)), f"CC {code}")
    suffixes = ("license", "2.0", "3.0", "4.0", "4.0 International License")
    return LicenseFamily(
        tuple(f"{name} {suffix}" for name in base_names for suffix in suffixes)
    )


def _build_gnu_family(code: str, title: str) -> LicenseFamily:
    abbreviations = (
        code,
        f"GNU {code}",
        f"{code} v3",
        f"{code}v2",
        f"{code}v3",
        f"{code}-2.0",
        f"{code}-3.0",
    )
    return LicenseFamily(
        (title, f"{title}, version 2", f"{title} version 3 or later", *abbreviations),
        (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
            "later version.",
            f"You should have received a copy of the {title} along with this program.",
        ),
    )


LICENSE_FAMILIES = {
    "AGPL": _build_gnu_family("AGPL", "GNU Affero General Public License"),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
            "Apache 2.0 license",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-style license",
            "New BSD License",
            "BSD 3-Clause License",
            "BSD-2-Clause",
            "BSD-3-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "CC-BY": _build_cc_family("BY"),
    "CC-BY-NC": _build_cc_family("BY-NC", "NonCommercial"),
    "CC-BY-NC-ND": _build_cc_family("BY-NC-ND", "NonCommercial", "NoDerivatives"),
    "CC-BY-NC-SA": _build_cc_family("BY-NC-SA", "NonCommercial", "ShareAlike"),
    "CC-BY-ND": _build_cc_family("BY-ND", "NoDerivatives"),
    "CC-BY-SA": _build_cc_family("BY-SA", "ShareAlike"),
    "GPL": _build_gnu_family("GPL", "GNU General Public License"),
    "LGPL": _build_gnu_family("LGPL", "GNU Lesser General Public License"),
    "MIT": LicenseFamily(
        ("MIT License", "MIT licence", "MIT-style license", "Expat License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        (
            "Mozilla Public License",
            "Mozilla Public License Version 2.0",
            "MPL 1.1",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license", "commercial license agreement"),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced or transmitted in any form or by any means without the "
            "prior written permission of the publisher.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work.",
        ),
    ),
}

# Templates for notices that name a license.
NOTICE_TEMPLATES = (
    "Available under the {}.",
    "Content is made available under {} unless otherwise noted.",
    "Distributed under the terms of the {}.",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Published under a {}.",
    "Released under the {}.",
    "SPDX-License-Identifier: {}",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "This work is licensed under a {}.",
    "Use of this source code is governed by the {}.",
)

# Templates stating that a license does not apply.
NEGATED_TEMPLATES = (
    "It is no longer available under the {}.",
    "The data is not distributed under the terms of the {}.",
    "This folder is not licensed under {}.",
    "This part was never published under a {}.",
    "This tool is not released under the {}.",
)

# Licenses outside the families above, which teach the classifier that a template alone does not imply a family.
OTHER_LICENSES = (
    "Academic Free License 3.0",
    "Aladdin Free Public License",
    "Artistic License 2.0",
    "Beerware License",
    "Boost Software License, Version 1.0",
    "CDDL-1.0",
    "CeCILL-2.1",
    "Eclipse Public License 2.0",
    "EPL-2.0",
    "European Union Public License",
    "Fair License",
    "FreeType licence",
    "GNU Free Documentation License",
    "ICU",
    "Intel Open Source License",
    "LaTeX Project Public License v3",
    "libpng license",
    "Microsoft Reciprocal License",
    "NCSA",
    "Open Database License",
    "Open Font License, version 1.1",
    "Open Government Licence 3.0",
    "PHP-style license",
    "Ruby License",
    "same terms as the original",
    "Sleepycat License",
    "Vim License",
    "W3C",
)

# Ordinary sentences that share vocabulary with license notices.
HARD_NEGATIVES = (
    "A driving license is required to rent the car.",
    "All seats are reserved for members of the general public.",
    "He studied at MIT and later worked on free software.",
    "Human rights belong to all people.",
    "Please cc me by Friday on the creative work.",
    "Sie kommt mit dem Zug und bringt die Kinder mit.",
    "The Apache lived in the south west, where no gnu grazes.",
    "The album was released under a different name.",
    "The House of Commons published the terms of the agreement.",
    "The public hearing on the domain name is confidential.",
    "The restaurant is fully licensed and open to the public.",
    "Version 2.0 was released in May, and version 3.0 or 4.0 is to follow.",
)
