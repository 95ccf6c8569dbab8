"""Reference data for licence detection: licence names and excerpts from their public texts."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


# Declaration templates, each with a placeholder for a licence name.
DECLARATIONS = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "This software is distributed under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "License: {}",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} License as published by the Free Software Foundation, either version 3 of the License,"
    " or (at your option) any later version."
)


def _build_gnu_family(title: str, abbrev: str, *versions: str) -> LicenseFamily:
    names = [f"the GNU {title} License", f"the GNU {abbrev}"]
    for version in versions:
        names += (
            f"the GNU {title} License, version {version}",
            f"the {abbrev}v{version}",
        )
    identifiers = tuple(f"{abbrev}-{float(version)}-or-later" for version in versions)
    return LicenseFamily(tuple(names), identifiers, (_GNU_NOTICE.format(title),))


def _creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = []
    for abbrev, title in variants:
        names += f"CC {abbrev} 4.0", f"CC {abbrev} 3.0", f"a CC {abbrev} license"
        names.append(f"a Creative Commons {title} 4.0 International License")
        names.append(f"the Creative Commons {title} License")
    return LicenseFamily(
        tuple(names), tuple(f"CC-{abbrev}-4.0" for abbrev, _ in variants)
    )


# Identifiers follow the SPDX licence list.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        (
            "the MIT License",
            "the MIT licence",
            "an MIT-style license",
            "the Expat License",
        ),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "the Apache License, Version 2.0",
            "the Apache License",
            "the Apache 2.0 license",
        ),
        ("Apache-2.0",),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
        ),
    ),
    "BSD": LicenseFamily(
        ("the BSD License", "the BSD 3-Clause License", "the 2-clause BSD license"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("the ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies.",
        ),
    ),
    "MPL": LicenseFamily(
        (
            "the Mozilla Public License",
            "the Mozilla Public License Version 2.0",
            "the MPL 2.0",
        ),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
            " If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "GPL": _build_gnu_family("General Public", "GPL", "2", "3"),
    "LGPL": _build_gnu_family("Lesser General Public", "LGPL", "2.1", "3"),
    "AGPL": _build_gnu_family("Affero General Public", "AGPL", "3"),
    "CC-BY": _creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "the CC0 Public Domain Dedication", "the Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "To the extent possible under law, the author has waived all copyright and related or"
            " neighboring rights to this work.",
        ),
    ),
    "proprietary": LicenseFamily(
        passages=(
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        )
    ),
}

# Sentences that share vocabulary with licence notices but do not declare a licence.
HARD_NEGATIVES = (
    "She was licensed under state law to practise medicine.",
    "Apply for a driving license at the public office.",
    "He studied at MIT and was released under a scholarship scheme.",
    "The Apache web server is distributed over several machines.",
    "The general public was invited to the free software fair.",
    "All seats are reserved, and the rights of all passengers are protected.",
    "The gnu is a large antelope of the open plains.",
    "Version 2.0 of this software was released under great pressure.",
    "Permission is granted to park behind the building, free of charge.",
    "The creative team met on the commons, joined by 4 guests in cc.",
    "Copyright law differs from country to country.",
    "This work is in the public library.",
)

# Real licences outside the supported families, used as training examples for the unknown class.
OTHER_LICENSES = (
    "the Eclipse Public License, version 2.0",
    "the Artistic License",
    "the Boost Software License",
    "the Open Government Licence",
    "a commercial license",
    "the agreement with the publisher",
)
