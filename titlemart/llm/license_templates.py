"""Default license names and standard notices used for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text for ``label``; ``tolerance`` is the maximum fraction of edited words.

    Matches of ``base`` templates are also reported separately.
    """

    label: str
    text: str
    tolerance: float = 0.0
    base: bool = False


# Names of the four common license families.
FAMILY_TEMPLATES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
)

# Names of specific versions, variants and other licenses.
NAME_TEMPLATES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
)

# Grant clauses of the standard notices, fuzzy-matched because they are often reworded or reflowed.
NOTICE_TOLERANCE = 0.2
_NOTICE_TEXTS = {
    "apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "gnu-notice": """
        This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
}
NOTICE_TEMPLATES = tuple(
    Template(label, text, NOTICE_TOLERANCE) for label, text in _NOTICE_TEXTS.items()
)

DEFAULT_TEMPLATES = FAMILY_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
