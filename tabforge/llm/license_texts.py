"""Licence names, standard notices and sentence templates used to train the licence scanner."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The SPDX identifiers, common names and standard notices of a licence family."""

    identifiers: tuple[str, ...]
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _gnu_family(
    acronym: str, title: str, versions: tuple[str, ...], *old_titles: str
) -> LicenseFamily:
    return LicenseFamily(
        tuple(
            f"{acronym}-{version}{suffix}"
            for version in versions
            for suffix in ("", "-or-later")
        ),
        (
            title,
            *old_titles,
            acronym,
            f"GNU {acronym}",
            *[f"{acronym}v{version[0]}" for version in versions],
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {title} as published by the Free Software Foundation.",
            f"You should have received a copy of the {title} along with this program.",
        ),
    )


def _creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    formats = (
        "CC {code}",
        "Creative Commons {title}",
        "creativecommons.org/licenses/{code}",
    )
    return LicenseFamily(
        tuple(f"CC-{code}-4.0" for code, _ in variants),
        tuple(
            fmt.format(code=code, title=title)
            for code, title in variants
            for fmt in formats
        ),
    )


FAMILIES = {
    "agpl": _gnu_family("AGPL", "GNU Affero General Public License", ("3.0",)),
    "apache": LicenseFamily(
        ("Apache-2.0",),
        ("Apache License", "Apache Software License", "Apache 2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
            "this file except in compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "bsd": LicenseFamily(
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met.",
        ),
    ),
    "cc-by": _creative_commons_family(("BY", "Attribution")),
    "cc-by-nc": _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "cc-by-nd": _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-sa": _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "gpl": _gnu_family("GPL", "GNU General Public License", ("2.0", "3.0")),
    "lgpl": _gnu_family(
        "LGPL",
        "GNU Lesser General Public License",
        ("2.1", "3.0"),
        "GNU Library General Public License",
    ),
    "mit": LicenseFamily(
        ("MIT",),
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            'this software and associated documentation files (the "Software"), to deal in the '
            "Software without restriction.",
        ),
    ),
    "mpl": LicenseFamily(
        ("MPL-2.0",),
        ("Mozilla Public License", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "Tous droits réservés.",
            "Proprietary and confidential.",
            "Unauthorized copying is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0-1.0", "Unlicense"),
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Grant phrases that precede a licence name: passive forms, active forms and field labels.
PASSIVE_GRANTS = (
    "available under",
    "covered by",
    "distributed under",
    "governed by",
    "licenced under",
    "licensed under",
    "offered under",
    "provided under",
    "published under",
    "released under",
    "subject to",
)
ACTIVE_GRANTS = tuple(
    f"{verb} it under"
    for verb in ("copy", "distribute", "modify", "redistribute", "share", "use")
)
SPDX_FIELD = "SPDX-License-Identifier:"
FIELDS = ("Licence:", "License:", SPDX_FIELD)
# Connector words allowed between a grant phrase and a licence name, or between two names.
JOINERS = (
    "a an and any both conditions either gnu international later of only or provisions terms the "
    "unported v version"
).split()

# Remaining fragments used to build synthetic notices.
WORKS = (
    "All content",
    "It",
    "Our library",
    "The data",
    "The software",
    "The text",
    "This document",
    "This file",
    "This package",
    "This work",
    "Use of this source code",
)
USERS = (
    "Anyone may",
    "Feel free to",
    "Permission is granted to",
    "You can",
    "You may",
    "",
)
ARTICLES = ("", "a", "the", "the", "the", "the terms of the")
VERSIONS = (
    "",
    "",
    "",
    ", version 2",
    ", version 3",
    " 2.0",
    " 3.0 or later",
    " 4.0 International",
)
ENDINGS = (
    ".",
    ".",
    ".",
    " unless otherwise noted.",
    "; see the LICENSE file for details.",
)
NEGATIONS = (
    "are not",
    "cannot be",
    "is no longer",
    "is not",
    "isn't",
    "may not be",
    "was never",
)
RIGHTS = (
    "copy",
    "distribute",
    "modify",
    "publish",
    "redistribute",
    "reproduce",
    "sell",
    "use",
)

# Templates for synthetic grants that do not name a licence.
NAMELESS_GRANTS = (
    "Anyone is free to {} this software, for any purpose.",
    "Everyone is permitted to {} this file, provided that this notice is preserved.",
    "Permission is granted to {} this work without fee.",
    "Permission to {} this material is hereby granted, as long as the copyright notice stays.",
    "The author hereby grants permission to {} the code, with or without charge.",
)

# Synthetic negatives that mention a licence without granting it.
MENTIONS = (
    "A lawyer explained what the {} means for companies.",
    "Chapter four discusses the {} and its history.",
    "Is the {} compatible with our policy?",
    "Many developers prefer the {} because it is well known.",
    "Popular choices, such as the {}, are listed in the appendix.",
    "Should we switch to the {}?",
    "The {} was first drafted long ago.",
    "The talk compares two texts, one of them the {}.",
    "Unlike the {}, our contract covers support.",
    "What happens if my code uses a tool that is licensed under the {}?",
)

# Synthetic negatives styled as licence clauses, which reference other licences without a grant.
CLAUSES = (
    '"Secondary License" means the {}, or any later version of it.',
    "Each contributor disclaims all warranties, to the extent permitted by applicable law.",
    "For the purposes of this License, a covered work is the program or a work based on it.",
    "If you would rather permit that, choose the {} in place of this License.",
    "Nothing in this section limits your rights under the {}.",
    "Notwithstanding the above, a covered work may be combined with a work licensed under the {}.",
    "Some other programs are covered by the {} instead.",
    "The terms of this License continue to apply to the part that is not under the {}.",
    "This License incorporates and supplements the {}.",
    "You have permission to link any covered work to a library released under the {}.",
    "You must give every recipient a copy of this License and keep all notices intact.",
    "Your rights under this License end if you fail to comply with any of its provisions.",
)

# Synthetic negatives that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "All seats in the front row are reserved.",
    "Doctors must be licensed under state law.",
    "Everyone has the same rights under the constitution.",
    "Free software is popular, and a copy of this program costs nothing.",
    "Mozilla released a new version of its browser.",
    "My driving license expires next year.",
    "Permission to land was granted without restriction.",
    "Please cc the team by Friday.",
    "The Apache server runs on Linux and on BSD systems.",
    "The company's plans are confidential.",
    "The creative team met in the commons to discuss the attribution of the painting.",
    "The gnu is an antelope that the general public knows from films.",
    "The prisoner was released under supervision.",
    "They studied at MIT and later obtained a pilot's licence.",
    "This work is available under the stairs, as is the source of the noise.",
)
