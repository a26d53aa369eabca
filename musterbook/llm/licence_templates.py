"""Licence notice templates used to train the paragraph classifier."""

from __future__ import annotations

from typing import NamedTuple

PROPRIETARY = "proprietary"


class Licence(NamedTuple):
    """A licence, with the ``names`` notices use for it and ``passages`` of its standard text."""

    family: str
    identifier: str | None
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _build_gnu_licences(family: str, title: str, *versions: str) -> list[Licence]:
    name = f"GNU {title}"
    grant = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation"
    )
    disclaimer = (
        "is distributed in the hope that it will be useful, but without any warranty; without "
        "even the implied warranty of merchantability or fitness for a particular purpose. See "
        f"the {name} for more details"
    )
    copy = f"You should have received a copy of the {name} along with this program"
    licences = [
        Licence(
            family, None, (name, f"GNU {family}", family), (grant, disclaimer, copy)
        )
    ]
    for version in versions:
        short_version = version.removesuffix(".0")
        names = (f"{name}, version {short_version}", f"{name} v{short_version}")
        names += (f"{family}v{short_version}", f"{family}-{short_version}")
        passage = f"{grant}, either version {short_version} of the License"
        identifier = f"{family}-{version}"
        licences.append(Licence(family, identifier, (*names, identifier), (passage,)))
    return licences


def _build_named_licences(family: str, title: str, *versions: str) -> list[Licence]:
    licences = [Licence(family, None, (title,))]
    for version in versions:
        identifier = f"{family}-{version}"
        names = (f"{title} {version}", f"{title}, version {version}", identifier)
        licences.append(Licence(family, identifier, names))
    return licences


def _build_creative_commons_licences(family: str, title: str) -> list[Licence]:
    names = (family, f"Creative Commons {title}")
    versioned = (
        Licence(
            family, f"{family}-{version}", tuple(f"{name} {version}" for name in names)
        )
        for version in ("3.0", "4.0")
    )
    return [Licence(family, None, names), *versioned]


# Public licences with their SPDX identifiers. Entries without an identifier are unversioned.
LICENCES = (
    Licence(
        "MIT",
        "MIT",
        ("MIT License", "MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software",
            'The software is provided "as is", without warranty of any kind, express or implied, '
            "including but not limited to the warranties of merchantability, fitness for a "
            "particular purpose and noninfringement",
        ),
    ),
    Licence("Apache", None, ("Apache License", "Apache Software License")),
    Licence(
        "Apache",
        "Apache-2.0",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License",
            "Unless required by applicable law or agreed to in writing, software distributed "
            'under the License is distributed on an "as is" basis, without warranties or '
            "conditions of any kind, either express or implied",
        ),
    ),
    Licence(
        "BSD",
        None,
        ("BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list "
            "of conditions and the following disclaimer in the documentation",
            'This software is provided by the copyright holders and contributors "as is" and any '
            "express or implied warranties",
        ),
    ),
    Licence("BSD", "BSD-2-Clause", ("BSD-2-Clause", "Simplified BSD License")),
    Licence("BSD", "BSD-3-Clause", ("BSD-3-Clause", "New BSD License")),
    Licence(
        "ISC",
        "ISC",
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    Licence("MPL", None, ("Mozilla Public License",)),
    Licence(
        "MPL",
        "MPL-2.0",
        (
            "Mozilla Public License 2.0",
            "Mozilla Public License, version 2.0",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    *_build_named_licences("EPL", "Eclipse Public License", "1.0", "2.0"),
    *_build_named_licences("EUPL", "European Union Public License", "1.1", "1.2"),
    *_build_named_licences(
        "CDDL", "Common Development and Distribution License", "1.0"
    ),
    *_build_named_licences("BSL", "Boost Software License", "1.0"),
    *_build_named_licences("GFDL", "GNU Free Documentation License", "1.2", "1.3"),
    *_build_named_licences("ODbL", "Open Database License", "1.0"),
    *_build_gnu_licences("GPL", "General Public License", "2.0", "3.0"),
    *_build_gnu_licences("LGPL", "Lesser General Public License", "2.1", "3.0"),
    *_build_gnu_licences("AGPL", "Affero General Public License", "3.0"),
    *_build_creative_commons_licences("CC-BY", "Attribution"),
    *_build_creative_commons_licences("CC-BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_licences("CC-BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_licences("CC-BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_licences(
        "CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_licences(
        "CC-BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    Licence("public-domain", "CC0-1.0", ("CC0 1.0", "CC0", "Creative Commons Zero")),
    Licence(
        "public-domain",
        "Unlicense",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain",),
    ),
    Licence(
        "public-domain",
        None,
        ("public domain",),
        ("is dedicated to the public domain",),
    ),
    Licence(
        PROPRIETARY,
        None,
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
)

# Notice templates with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under the {}",
    "Licensed under {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {} License",
    "This project is licensed under the {}",
    "Text is available under the {}",
    "This software is published under {}",
    "Use of this source code is governed by the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Fictional names, substituted into the templates to generate notices of an unknown family.
UNKNOWN_LICENCE_NAMES = (
    "Quillon License",
    "Quillon Public License",
    "Quillon Public License, version 3",
    "Quillon Software License, Version 2.0",
    "Quillon Community License 4.0",
    "Quillon-1.0",
)

# Negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She studied at MIT and published her work there",
    "Er kommt mit dem Zug und alle fahren mit",
    "The Apache server was released in a new version",
    "The general public may use the library free of charge",
    "You may not drive without a license",
    "All seats are reserved under the terms of the booking",
    "Human rights are the subject of this work",
    "The gnu is distributed over the plains",
    "Version 2.0 of this software is available for BSD and from Mozilla",
    "The House of Commons heard a creative project",
    "The source code is in this file",
    "He was released under the terms of the treaty",
    "This domain is open to the public",
)
