"""Default phrases and templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license declaration sentence. Only the best match per `family` is reported for a block."""

    label: str
    family: str
    text: str


# License names that count as a mention wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Common one-line declarations and distinctive sentences from standard public license notices.
TEMPLATES = (
    Template("mit", "mit", "Released under the MIT License"),
    Template("mit", "mit", "Licensed under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *(
        Template(label, "gnu", f"{prefix} the GNU {name} Public License")
        for label, name in [
            ("gpl", "General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        ]
        for prefix in [
            "Licensed under",
            "You can redistribute it and/or modify it under the terms of",
        ]
    ),
    *(
        Template(f"cc-{abbreviation.lower()}", "cc", text)
        for abbreviation, name in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
        for text in [
            f"Licensed under CC {abbreviation}",
            f"Creative Commons {name} License",
        ]
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
)
