"""Phrases and templates for detecting common licenses, taken from their standard public notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template.

    Related licenses differ by only a word or two, so `requires` lists words that must be present
    and `unless` lists words that exclude a match.

    An `ambiguous` word is also common in prose, such as the German "mit". It can start a notice
    only if it is immediately followed by another template word.
    """

    label: str
    text: str
    requires: str = ""
    unless: str = ""
    ambiguous: str = ""


# Exact phrases that identify a license anywhere in a text.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {} Public License as published by the Free Software Foundation, either version {} of"
    " the License, or (at your option) any later version."
)
_GNU_LINE = "Licensed under the GNU {} Public License, version {}."

TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
    LicenseTemplate(
        "apache-2", "Licensed under the Apache License, Version 2.0.", "apache 2"
    ),
    LicenseTemplate(
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met.",
    ),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0.", "cc by", "nc nd sa"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0.", "cc nc"),
    LicenseTemplate("cc-by-nd", "Licensed under CC BY-ND 4.0.", "cc nd", "nc"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0.", "cc sa", "nc"),
    LicenseTemplate(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "commons attribution",
        "noncommercial noderivatives sharealike",
    ),
    LicenseTemplate(
        "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "commons noncommercial",
    ),
    LicenseTemplate(
        "cc-by-sa",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "commons sharealike",
        "noncommercial",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication.", "cc0"),
    *(
        LicenseTemplate(label, notice.format(name, version), requires, unless)
        for notice in (_GNU_LINE, _GNU_GRANT)
        for label, name, version, requires, unless in (
            ("agpl-3", "Affero General", 3, "affero", ""),
            ("gpl-2", "General", 2, "gnu 2", "affero lesser"),
            ("gpl-3", "General", 3, "gnu 3", "affero lesser"),
            ("lgpl", "Lesser General", 3, "lesser", ""),
        )
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        "fee",
    ),
    LicenseTemplate(
        "mit", "Released under the MIT License.", "mit license", ambiguous="mit"
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction.",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)
