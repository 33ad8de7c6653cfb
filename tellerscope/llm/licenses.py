"""Find licence notices in documents by conditional compression.

A sentence that a licence's wording explains compresses to almost nothing once
the compressor has that wording as its dictionary. The sentences of a document
that mention licensing terms are each compressed with every licence, licences
are ranked by the size they save, and the winner is confirmed by the exact
wording: a sentence's words are aligned with the licence's, few may differ, and
the words that tell licences apart must be the same. A notice goes on for as
long as the next sentence belongs to one licence together with those before,
so a third clause turns a two-clause notice into a three-clause one.

Copyright statements name holders and years, not licences, and are set aside.
So are comment marks, letter case and line breaks. A notice that names no
version where the licence has several is not given one.

A null text has no notices. Repeated rows give repeated results. A sentence that
recurs is compressed once per worker.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wording that a licence notice begins with or names itself by; Java and Python read it alike.
CUES = (
    r"(?i)licen[cs]|\(c\) *(19|20)\d\d|permission (is hereby|to use)|public domain|waived all copyright|redistribut|gnu (lesser |library |affero )?general"
    r"|\b[al]?gpl|\bmpl\b|creative commons|\bcc(0| by)\b|\bunencumbered\b"
)

AS_IS_MIT = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
    "met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
AS_IS_BSD = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu(name: str, short: str, version: str, program: str = "program") -> tuple[str, ...]:
    """The notices of a GNU licence: by name, by abbreviation, and the header of a source file."""
    return (
        f"This work is licensed under the {name}, version {version}. Released under the {name} v{version}.",
        f"Licensed under the {short} v{version}. Released under the {short} version {version}. This project is licensed under the terms of the {short} {version} license.",
        f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
        f"Foundation, either version {version} of the License, or (at your option) any later version. This {program} is distributed in the hope that it "
        "will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"{name} for more details. You should have received a copy of the {name} along with this {program}. If not, see <https://www.gnu.org/licenses/>. "
        "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    )


# Public licence notices as projects print them, by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "The MIT License (MIT). Released under the MIT License. Licensed under the MIT License. This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        f"included in all copies or substantial portions of the Software. {AS_IS_MIT}",
    ),
    "ISC": (
        "The ISC License. Released under the ISC License. Licensed under the ISC License. This project is licensed under the terms of the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        'above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL '
        "WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE "
        "LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License. Licensed under the 2-Clause BSD License.",
        f"{BSD_CONDITIONS} {AS_IS_BSD}",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License. Licensed under the 3-Clause BSD License.",
        f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {AS_IS_BSD}",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0. Released under the Apache License 2.0. This project is licensed under the terms of the Apache 2.0 license.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
        "ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "GPL-2.0": _gnu("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "GPL", "3"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "LGPL", "2.1", "library"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "LGPL", "3", "library"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "AGPL", "3"),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0. Released under the Mozilla Public License 2.0.",
        "Licensed under the MPL 2.0. This project is licensed under the terms of the MPL 2.0 license.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. Dedicated to the public domain.",
    ),
}
# Words that tell licences apart: names, versions (written v2.1) and the terms that only some of near relatives have.
TELLING = re.compile(
    r"mit|isc|apache|gnu|[al]?gpl|lesser|library|affero|bsd|\d-clause|mozilla|mpl|cc0|cc-by\S*|attribution\S*|waived|unencumbered|unlicense|v\d+(\.\d+)*"
    r"|charge|fee|binary|endorse"
)
VERSION = re.compile(r"v?(\d\d?(?:\.\d+)*)")
VERSIONED = re.compile(r"version|v|licen[cs]e|apache|[al]?gpl|mpl|cc0|cc-by\S*|attribution\S*|v[\d.]+")
# A copyright statement, up to the end of its line or sentence or to the terms that follow it.
COPYRIGHT = re.compile(
    r"(?:\b(?i:copyright)\b|\((?i:c)\)(?= *\d{4})|©)[ :,]*(?:(?:\((?i:c)\)|©|(?i:by)\b)[ ,]*)*(?=\d{4}|[A-Z])(?!(?i:licen[cs]e|holder|notice|owner|law))"
    r".*?(?=$|(?<=\w\w)[.;]\s+[A-Z]|[\s,;(|-]+(?i:(?:is |are )?(?:dual.)?(?:licen[cs]ed|released|distributed)|permission is|under the|this \w+ is)\b"
    r"|[\s,;(|-]+(?:MIT|Apache|BSD|GNU|Mozilla|CC)\b[^.\n]*(?i:licen[cs]e))[.;]?(?:\s*(?i:all rights reserved)\.?)?",
    re.MULTILINE,
)
COMMENT_MARKS = re.compile(r"^[ \t]*(?:#+|//+|/?\*+/?|;+|--+|<!--)[ \t]?", re.MULTILINE)
NAMES = r"(?:the +)?(?:MIT|Apache|GNU|L?GPL|BSD|[23]-Clause|Mozilla|MPL|CC0?|Creative Commons)\b"
# Places where another notice may begin: a sentence, a line after a finished notice or with a verb of licensing, a further licence's name, the line after an identifier.
BEGINS = re.compile(
    r"(?:(?<=[.;!?])\s+|(?:(?<=(?i:licen[cs]e))|(?<=\d))\s*\n|\n(?=\W*(?i:licen[cs]ed|released|distributed|dual|this|permission|redistribution)\b))(?=\W*[A-Z])(?!\W*(?i:version|v\.? ?\d))"
    rf"|,?\s+(?:and|or|and/or)\s+(?={NAMES})"
    r"|(?i:spdx-license-identifier:).*\n"
)
MATCH_SCHEMA = "doc_id long, notice_no int, license string, saved double, differences array<string>, notice string"


def _plain(text: str) -> str:
    """A sentence without copyright statements, comment marks, letter case and line breaks."""
    text = COPYRIGHT.sub("", COMMENT_MARKS.sub("", text))
    text = " ".join(re.sub(r"(?<=\w-)\s*\n\s*(?=\w)", "", text).lower().split())
    return text if re.search(r"\w", text) else ""


def _words(plain: str) -> list[str]:
    """Words of plain text; a version number is written the same way however the text puts it."""
    plain = re.sub(r"\bcc[ -](?=by\b)", "cc-", re.sub(r"(?<=\d)(-only|-or-later|\+)(?!\S)", "", plain))
    plain = re.sub(r"\b(apache|[al]?gpl|mpl|bsd|cc0|cc-by(?:-[a-z]+)*)-?(?=v?\d)", r"\1 ", plain)
    out: list[str] = []
    for word in plain.split():
        if word := word.strip(".,;:()\"'<>*`“”"):
            number = VERSION.fullmatch(word)
            if number and (word[0] == "v" or (out and VERSIONED.fullmatch(out[-1]))):
                word = "v" + re.sub(r"(\.0)+$", "", number[1])
            out.append(word)
    return out


def _telling(words: list[str]) -> frozenset[str]:
    return frozenset(w for w in words if TELLING.fullmatch(w))


class License:
    """One licence: a compressor that knows its wordings, their words, and the telling words of each wording."""

    def __init__(self, name: str, wordings: tuple[str, ...]):
        wordings = (*wordings, f"SPDX-License-Identifier: {name}")
        text = _plain(" ".join(wordings))
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.name, self.words = name, _words(text)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        self.vocabulary = set(self.words)
        self.needed = [_telling(_words(_plain(w))) for w in wordings]
        self.allowed = frozenset().union(*self.needed)

    def named_by(self, telling: frozenset[str]) -> bool:
        """Whether telling words are all of this licence, and enough to know it from the others."""
        return telling <= self.allowed and any(needed <= telling for needed in self.needed)


class LicenseMatcher:
    """Finds the notices of some licences in texts."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least_saved: float, most_changed: float):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.licenses = [License(name, wordings) for name, wordings in templates.items()]
        self.least_saved, self.most_changed = least_saved, most_changed
        self.ranked = lru_cache(20_000)(self._ranked)
        self.worded_like = lru_cache(20_000)(self._worded_like)

    def saved(self, plain: str, known: License) -> float:
        """Share of a text's compressed size that a licence's wording saves."""
        data = plain.encode()
        return 1 - len(known.compressor.compress(data)) / len(self.plain.compress(data))

    def _ranked(self, plain: str) -> list[License]:
        """Licences that save enough of a sentence, best first."""
        saved = sorted(((self.saved(plain, x), x.name, x) for x in self.licenses), key=lambda x: (-x[0], x[1]))
        return [x for share, _, x in saved if share >= self.least_saved]

    def _worded_like(self, plain: str, known: License) -> bool:
        """Whether few of a sentence's words are missing from the licence, in its order."""
        words = _words(plain)
        limit = self.most_changed * len(words)
        if len(words) - len(known.words) > limit:
            return False
        same = difflib.SequenceMatcher(None, words, known.words, autojunk=False).get_matching_blocks()
        return len(words) - sum(x.size for x in same) <= limit

    def license_of(self, plain: str, telling: frozenset[str]) -> License | None:
        """The best licence that words a sentence and has all telling words of the notice so far."""
        return next((x for x in self.ranked(plain) if x.named_by(telling) and self.worded_like(plain, x)), None)

    def notices(self, text: str) -> Iterator[tuple[str, float, list[str], str]]:
        """Licence, share saved, words that the licence lacks, and text of every notice."""
        found, telling, start, stop = None, frozenset(), 0, 0
        for begin, end in pairwise([0, *(m.end() for m in BEGINS.finditer(text)), len(text)]):
            part = text[begin:end]
            cued = re.search(CUES, part)
            plain = _plain(part) if found or cued else ""
            if not plain:
                continue
            own = _telling(_words(plain))
            if found and (longer := self.license_of(plain, telling | own)):
                found, telling, stop = longer, telling | own, end
                continue
            if found:
                yield self._notice(found, text[start:stop])
            found = self.license_of(plain, own) if cued else None
            telling, start, stop = own, begin, end
        if found:
            yield self._notice(found, text[start:stop])

    def _notice(self, found: License, text: str) -> tuple[str, float, list[str], str]:
        plain = _plain(text)
        return found.name, self.saved(plain, found), [w for w in _words(plain) if w not in found.vocabulary], text.strip()


def license_notices(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, least_saved: float = 0.3, most_changed: float = 0.4) -> DataFrame:
    """``(doc_id, notice_no, license, saved, differences, notice)`` of every notice found.

    ``notice_no`` numbers the document's notices from 0, ``saved`` is the share of
    its compressed size that the licence's wording explains, ``differences`` its
    words that the wording lacks.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LicenseMatcher(templates, least_saved, most_changed)
        for batch in batches:
            rows = [(doc_id, k, *found) for doc_id, text in zip(batch["doc_id"], batch["text"]) for k, found in enumerate(matcher.notices(text))]
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in MATCH_SCHEMA.split(", ")])

    return docs.where(F.col("text").rlike(CUES)).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scan, MATCH_SCHEMA)
