"""Default templates for the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and its label. A match must contain every comma-separated phrase in ``required``.

    ``required`` distinguishes licenses whose notices differ only in the license name.
    """

    label: str
    text: str
    required: str = ""


# Phrases that identify a license family. They are too short for fuzzy matching.
KEY_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# The customary names and standard notices of common licenses, with labels based on their SPDX identifiers.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", "apache 2.0"),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by-4.0", "CC BY 4.0"),
    Template(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "attribution 4.0",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0"),
    Template(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        "gnu general, version 2",
    ),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        "gnu general, version 3",
    ),
    Template(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
        "gnu general, version 2",
    ),
    Template(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
        "gnu general, version 3",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
