"""Texts by which licences are recognised: the notices that projects put into
files and pages, and the paragraphs of short licences.  Names are SPDX
identifiers where one exists."""

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_NOTICE = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = [
    ("MIT", MIT_GRANT), ("MIT", MIT_NOTICE), ("MIT", MIT_WARRANTY),
    ("BSD", BSD_GRANT), ("ISC", ISC_GRANT), ("Apache-2.0", APACHE_HEADER),
    ("GPL-2.0", GPL_HEADER.format(2)), ("GPL-3.0", GPL_HEADER.format(3)), ("MPL-2.0", MPL_HEADER),
    ("Unlicense", UNLICENSE),
    ("proprietary", "All rights reserved."),
]

# Short notices: a phrase and the name that a licence goes by in it.
PHRASES = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "Available under {}.",
           "This work is licensed under {}.", "This project is licensed under {}.",
           "This software is released under {}.", "The code is licensed under {}."]
NAMES = [
    ("MIT", "the MIT License"), ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"), ("BSD", "the BSD License"), ("ISC", "the ISC License"),
    ("GPL-2.0", "the GNU General Public License, version 2"), ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0"), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC-BY-ND-4.0", "CC BY-ND 4.0"), ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
]


def templates() -> list[tuple[str, str]]:
    """(licence, text) of every template."""
    return TEMPLATES + [(licence, phrase.format(name)) for phrase in PHRASES for licence, name in NAMES]
