"""Default licence name and notice templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text, its ``label``, and the key phrases that a match must contain verbatim.

    The first key phrase determines the match position. If no key phrases are given, the full text
    is used as the key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the four most common licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Short names of specific licences and versions.
SHORT_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
)

# Opening sentences of the standard notices, as prescribed by each licence.
NOTICES = (
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "gpl-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at"
        " your option) any later version",
        ("GNU General Public License", "any later version"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("Permission is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + SHORT_NAMES + NOTICES
