"""Notice templates and phrases for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice of at least two words, and the phrases a match must contain verbatim."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Phrases that map to a label wherever they occur in a text.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# The opening or best-known sentences of the public license texts.
_OPENING_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("free of charge", "obtaining a copy"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("granted to anyone", "redistribute it freely"),
    ),
)

# License names as they appear in notices: (label, name, versions in use).
_LICENSE_NAMES = (
    ("mit", "MIT License", ()),
    ("isc", "ISC License", ()),
    ("bsd", "BSD License", ()),
    ("bsd-2-clause", "BSD 2-Clause", ()),
    ("bsd-3-clause", "BSD 3-Clause", ()),
    ("apache", "Apache License", ("2.0",)),
    ("gpl", "GNU General Public License", ("2.0", "3.0")),
    ("lgpl", "Lesser General Public License", ("2.1", "3.0")),
    ("agpl", "Affero General Public License", ("3.0",)),
    ("gfdl", "Free Documentation License", ("1.3",)),
    ("mpl", "Mozilla Public License", ("1.1", "2.0")),
    ("epl", "Eclipse Public License", ("1.0", "2.0")),
    ("bsl", "Boost Software License", ("1.0",)),
)
_GNU_LICENSES = ("gpl", "lgpl", "agpl")

# Creative Commons short codes, mapped to the terms used in the full license name.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _make_verbatim_template(label: str, text: str) -> Template:
    return Template(label, text, (text,))


def _make_name_templates(
    family: str, name: str, versions: tuple[str, ...]
) -> list[Template]:
    if not versions:
        return [
            _make_verbatim_template(family, name),
            _make_verbatim_template(family, f"SPDX-License-Identifier: {family}"),
        ]
    templates = []
    for version in versions:
        label = f"{family}-{version}"
        short_version = version.removesuffix(".0")
        templates.append(
            Template(label, f"{name}, version {short_version}", (name, short_version))
        )
        templates.append(_make_verbatim_template(label, label))
        if family in _GNU_LICENSES:
            header = f"{name} as published by the Free Software Foundation, either version {short_version}"
            templates.append(
                Template(label, header, (name, f"version {short_version}"))
            )
    return templates


def _make_creative_commons_templates(code: str, terms: str) -> list[Template]:
    return [
        _make_verbatim_template(f"cc-{code}-{version}", f"{name} {version}")
        for version in ("3.0", "4.0")
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ]


TEMPLATES = (
    *_OPENING_TEMPLATES,
    *(
        template
        for entry in _LICENSE_NAMES
        for template in _make_name_templates(*entry)
    ),
    *(
        template
        for entry in _CREATIVE_COMMONS_TERMS.items()
        for template in _make_creative_commons_templates(*entry)
    ),
    _make_verbatim_template("cc0-1.0", "CC0 1.0"),
    _make_verbatim_template("reserved", "All rights reserved"),
)
