"""Public licence notices as template markup.

``<<beginOptional>>`` ... ``<<endOptional>>`` encloses wording that may be missing;
``<<var>>`` stands for up to a few replaceable words, such as a version or a holder's name.
"""

# Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TEMPLATES = {
    "gpl-notice": """
        <<beginOptional>>This <<var>> is <<endOptional>>licensed under the <<beginOptional>>terms of the
        <<endOptional>>GNU General Public License<<beginOptional>>,<<endOptional>> version <<var>>""",
    "gpl-or-later": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version <<var>> of the
        License, or (at your option) any later version.""",
    "apache-notice": """
        Licensed under the Apache License, Version 2.0<<beginOptional>> (the "License"); you may not use this
        file except in compliance with the License<<endOptional>>""",
    "mit-notice": """
        licensed under the <<beginOptional>>terms of the <<endOptional>>MIT License""",
    "mit-release": """
        released under the <<beginOptional>>terms of the <<endOptional>>MIT License""",
    "lgpl-notice": """
        under the terms of the GNU <<beginOptional>>Lesser<<endOptional>> <<beginOptional>>Library<<endOptional>>
        General Public License as published by the Free Software Foundation; either version <<var>> of the License""",
    "agpl-notice": """
        under the terms of the GNU Affero General Public License as published by the Free Software Foundation,
        <<beginOptional>>either <<endOptional>>version 3""",
    "mpl-notice": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "bsd-text": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    "unlicense-text": """
        This is free and unencumbered software released into the public domain.""",
    "cc0-notice": """
        To the extent possible under law, <<var>> has waived all copyright and related or neighboring rights to""",
    "cc-by-sa-notice": """
        licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>Creative Commons
        Attribution-ShareAlike <<var>> License""",
    "cc-by-nc-notice": """
        Licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>CC BY-NC
        <<beginOptional>>International<<endOptional>> <<beginOptional>>4.0<<endOptional>>""",
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph) <<endOptional>>shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var>> BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc-text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}
