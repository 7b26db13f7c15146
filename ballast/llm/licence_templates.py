"""Default licence notice templates and phrases for the licence scanner."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice and the key phrases that any match must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a licence anywhere in a document, mapped to the licence label.
LICENCE_BY_PHRASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _gnu_templates(label: str, name: str, version: str) -> tuple[LicenceTemplate, ...]:
    return (
        LicenceTemplate(
            label,
            f"licensed under the {name}, version {version}",
            (f"{name} version {version}",),
        ),
        LicenceTemplate(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version {version} of the "
            f"License, or (at your option) any later version.",
            (f"terms of the {name}", f"version {version}"),
        ),
    )


def _creative_commons_templates(label: str, name: str) -> tuple[LicenceTemplate, ...]:
    return tuple(
        LicenceTemplate(label, f"{title} {version}", (f"{title} {version}",))
        for title in (label, f"Creative Commons {name}")
        for version in ("2.0", "3.0", "4.0")
    )


def _spdx_template(label: str, identifier: str) -> LicenceTemplate:
    line = f"SPDX-License-Identifier: {identifier}"
    return LicenceTemplate(label, line, (line,))


# Template text is taken from each licence's published notice or opening grant.
TEMPLATES = (
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        ("apache", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    LicenceTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "epl-2",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    LicenceTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenceTemplate(
        "all-rights-reserved", "All rights reserved.", ("all rights reserved",)
    ),
    *_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    *_creative_commons_templates("cc-by", "Attribution"),
    *_creative_commons_templates("cc-by-sa", "Attribution-ShareAlike"),
    *_creative_commons_templates("cc-by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_templates("cc-by-nc", "Attribution-NonCommercial"),
    *_creative_commons_templates("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    _spdx_template("mit", "MIT"),
    _spdx_template("apache-2", "Apache-2.0"),
    _spdx_template("bsd", "BSD"),
    _spdx_template("isc", "ISC"),
    _spdx_template("mpl-2", "MPL-2.0"),
    _spdx_template("gpl-2", "GPL-2.0"),
    _spdx_template("gpl-3", "GPL-3.0"),
)
