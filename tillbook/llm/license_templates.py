"""Notice templates and phrases used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. Similar notices share a `family` and are ranked together per text block."""

    label: str
    family: str
    text: str


# Phrases that identify a license when their words appear consecutively, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences from the public license texts and their standard notices.
TEMPLATES = (
    Template("agpl-3", "gnu", "GNU Affero General Public License version 3"),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
    Template("apache-2", "apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2", "apache", "www.apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("cc-by", "cc", "Creative Commons Attribution License"),
    Template("cc-by", "cc", "Licensed under CC BY"),
    Template("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial License"),
    Template("cc-by-nc", "cc", "Licensed under CC BY-NC"),
    Template("cc-by-nc-nd", "cc", "Licensed under CC BY-NC-ND"),
    Template("cc-by-nc-sa", "cc", "Licensed under CC BY-NC-SA"),
    Template("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives License"),
    Template("cc-by-nd", "cc", "Licensed under CC BY-ND"),
    Template("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike License"),
    Template("cc-by-sa", "cc", "Licensed under CC BY-SA"),
    Template("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("gpl", "gnu", "GNU General Public License"),
    Template("gpl-2", "gnu", "GNU General Public License version 2"),
    Template("gpl-3", "gnu", "GNU General Public License version 3"),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("lgpl", "gnu", "GNU Lesser General Public License"),
    Template("lgpl-2.1", "gnu", "GNU Lesser General Public License version 2.1"),
    Template("lgpl-3", "gnu", "GNU Lesser General Public License version 3"),
    Template("mit", "mit", "under the MIT License"),
    Template("mit", "mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "mpl-2",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
