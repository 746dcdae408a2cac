"""License notices in documents, found by conditional compression.

A passage that may hold a notice is compressed with each known wording at hand. The
wording that saves most bytes wins if it agrees with the passage word by word: in most
words, and in every word that names a license or its version.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.common import session

_AS_IS = (
    ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO'
    " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
    " AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,"
    " TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
_BSD_AS_IS = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,'
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
    " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE"
    " OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GNU = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free"
    " Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GNU_TERMS = "under the terms of the GNU {0} as published by the Free Software Foundation, either version {1}"

#: Usual wording of license notices: short ones, standard headers and full texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
    " compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
    " required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
    ' "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific'
    " language governing permissions and limitations under the License.",
    "Apache-2.0-title": "Apache License Version 2.0, January 2004",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files, to deal in the Software without restriction.",
    "MIT-full": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation the'
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
    " persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and"
    " this permission notice shall be included in all copies or substantial portions of the Software." + _AS_IS,
    "ISC-full": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met.",
    "BSD-short": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD-2-Clause-full": _BSD + _BSD_AS_IS,
    "BSD-3-Clause-full": _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written permission." + _BSD_AS_IS,
    "GPL-2.0": "Licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "GPL-2.0-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
    " was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "EPL-2.0-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public"
    " License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "EPL-2.0": "Licensed under the Eclipse Public License, version 2.0.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib-full": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
    " liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any"
    " purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following"
    " restrictions",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "Released under CC0 1.0 Universal into the public domain.",
    "CC0-1.0-header": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
    " this work.",
}
for _id, _name, _version in (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
):
    NOTICES[f"{_id}-header"] = _GNU.format("This program", _name, _version)
    NOTICES[f"{_id}-terms"] = _GNU_TERMS.format(_name, _version)
for _id, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    NOTICES[f"CC-{_id}-4.0"] = f"Licensed under CC {_id} 4.0."
    NOTICES[f"CC-{_id}-4.0-header"] = f"This work is licensed under a Creative Commons {_name} 4.0 International License."

for _id in (
    "Apache-2.0 MIT ISC BSD-2-Clause BSD-3-Clause MPL-2.0 EPL-2.0 BSL-1.0 Zlib Unlicense CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0"
    " AGPL-3.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0"
).split():
    for _form in ("", "-only", "-or-later") if "GPL" in _id else ("",):
        NOTICES[f"{_id}{_form}-tag"] = f"SPDX-License-Identifier: {_id}{_form}"
#: What the names of wordings add to the license.
_FORM = re.compile("(-only|-or-later)?-(header|title|text|full|short|terms|tag)$")

_WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
_NUMBER = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)?")
#: Words that name a license, and words after which a number is its version.
_NAMES = frozenset(
    "mit apache gnu gpl lgpl agpl general lesser library affero mozilla mpl eclipse epl boost bsd bsd-style isc zlib cc cc0"
    " commons attribution attribution-sharealike attribution-noncommercial attribution-noderivatives"
    " attribution-noncommercial-sharealike attribution-noncommercial-noderivatives universal".split()
)
_VERSION = frozenset("version v license licence".split())
#: Words of notices that ordinary prose is full of; they are cues only where a notice has too few others.
_PLAIN = frozenset(
    "a above all an and any anyone appear are arising as at available be but by can charge code conditions copies copy"
    " distributed do either event extent fee file files following for form forms found free from general in including into is it"
    " its june kind law later list may met name names no not notice of on one option or other out party people permitted person"
    " persons portions possible program provided public purpose released required rights see shall software source subject terms"
    " that the this to under use used version was which whom will with without work writing you".split()
)


#: A passage that may hold a notice goes on for so many words after the last cue.
GAP = 12


def plain_word(word: str) -> str:
    """A word in lower case, and a version as its number without a last zero."""
    number = _NUMBER.fullmatch(word.lower())
    return number[1] if number else word.lower()


def named(words: list[str]) -> list[str]:
    """The words that say which license it is, and which version."""
    found = []
    for before, word in pairwise(["", *words]):
        version = word[0].isdigit() and (before in _VERSION or before in _NAMES or before.startswith("by"))
        if word in _NAMES or version or before == "cc":
            found.append(word)
    return found


@dataclass
class Notice:
    """A known wording, ready to be compared."""

    name: str
    written: list[str]
    words: list[str]
    least: int
    compressor: zstandard.ZstdCompressor

    def __post_init__(self) -> None:
        self.counts, self.named = Counter(self.words), named(self.words)


class Scanner:
    """Finds known notices in a text.

    Of each notice as many of the rarest words are cues as no passage that agrees with it
    well enough can lack all of. Only passages around cues are compressed.
    """

    def __init__(self, notices: dict[str, str], agreement: float = 0.8) -> None:
        self.agreement = agreement
        self.alone = zstandard.ZstdCompressor(level=3)
        self.notices, self.cues = [], set()
        for name, text in notices.items():
            written = _WORD.findall(text)
            words = [plain_word(w) for w in written]
            least = next(n for n in range(len(words) + 1) if n >= agreement * len(words))
            wording = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            wording.precompute_compress(level=3)
            self.notices.append(Notice(name, written, words, least, zstandard.ZstdCompressor(level=3, dict_data=wording)))
            missable = len(words) - least
            for word in sorted(set(words), key=lambda w: (w in _PLAIN, -len(w), w)):
                if missable < 0:
                    break
                self.cues.add(word)
                missable -= words.count(word)
        self.longest = max((len(n.words) for n in self.notices), default=0)

    def scan(self, text: str | None) -> Iterator[dict]:
        own = [w.lower() for w in _WORD.findall(text or "")]
        hits = [k for k, w in enumerate(own) if w in self.cues]
        if not hits:
            return
        own, bounds = [plain_word(w) for w in own], [w.span() for w in _WORD.finditer(text)]
        edges = [k for k, (a, b) in enumerate(pairwise(hits), 1) if b - a > 2 * GAP]
        for a, b in pairwise([0, *edges, len(hits)]):
            start, stop = max(0, hits[a] - GAP), min(len(own), hits[b - 1] + GAP + 1)
            # a very long passage is searched in parts; what begins near the end of one is left to the next
            while start < stop:
                end = min(stop, start + 4 * self.longest)
                last = end if end == stop else end - self.longest
                for notice, first, after, agreed, sizes in self._search(own, start, end):
                    if first < last:
                        yield self._row(text, own, bounds, notice, first, after, agreed, sizes)
                        last = max(last, after)
                start = last

    def _search(self, own: list[str], start: int, stop: int) -> Iterator[tuple[Notice, int, int, int, tuple[int, int]]]:
        """Notices from ``start`` to ``stop``: the winner, and those before and after it."""
        if self.cues.isdisjoint(own[start:stop]):
            return
        passage = " ".join(own[start:stop]).encode()
        alone = len(self.alone.compress(passage))
        saved = [alone - len(notice.compressor.compress(passage)) for notice in self.notices]
        near = Counter(own[start:stop])
        for k in sorted(range(len(saved)), key=lambda k: (-saved[k], len(self.notices[k].words))):
            found = self._confirm(self.notices[k], own, start, stop, near)
            if found:
                yield from self._search(own, start, found[0])
                yield self.notices[k], *found, (alone, saved[k])
                yield from self._search(own, found[1], stop)
                return

    def _confirm(self, notice: Notice, own: list[str], start: int, stop: int, near: Counter) -> tuple[int, int, int] | None:
        """First word, word after the last and number of agreeing words, if the wording differs little enough."""
        if sum(min(n, near[w]) for w, n in notice.counts.items()) < notice.least or not near.keys() >= {*notice.named}:
            return None
        words, spare = notice.words, len(notice.words) - notice.least
        core = SequenceMatcher(None, own[start:stop], words, autojunk=False).find_longest_match()
        begin = start + core.a - core.b
        first, after = max(start, begin - spare), min(stop, begin + len(words) + spare)
        same = [m for m in SequenceMatcher(None, own[first:after], words, autojunk=False).get_matching_blocks() if m.size]
        first, after = first + same[0].a, first + same[-1].a + same[-1].size
        agreed = sum(m.size for m in same)
        if agreed < max(notice.least, self.agreement * (after - first)) or named(own[first:after]) != notice.named:
            return None
        return first, after, agreed

    def _row(self, text: str, own: list[str], bounds: list[tuple[int, int]], notice: Notice, start: int, stop: int, agreed: int, sizes: tuple[int, int]) -> dict:
        found = set(own[start:stop])
        return {
            "license": _FORM.sub("", notice.name),
            "notice": notice.name,
            "start": bounds[start][0],
            "end": bounds[stop - 1][1],
            "bytes_alone": sizes[0],
            "bytes_saved": sizes[1],
            "agreement": agreed / len(notice.words),
            "missing_words": [w for w, plain in zip(notice.written, notice.words, strict=True) if plain not in found],
            "added_words": [text[slice(*bounds[k])] for k in range(start, stop) if own[k] not in notice.counts],
        }


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("license", pa.string()),
        ("notice", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("bytes_alone", pa.int64()),
        ("bytes_saved", pa.int64()),
        ("agreement", pa.float64()),
        ("missing_words", pa.list_(pa.string())),
        ("added_words", pa.list_(pa.string())),
    ]
)


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Every license notice in the documents' whole texts, one row each.

    ``notice`` names the usual wording, and ``start`` and ``end`` bound the notice in
    characters. ``bytes_saved`` of ``bytes_alone`` is how much smaller the passage around it
    compresses with that wording at hand; ``missing_words`` and ``added_words`` are the
    differences from it. Texts without a notice, NULL texts among them, give no row; repeated
    rows give their notices again, an empty table none, and other columns are ignored.
    """
    notices = NOTICES if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in batches:
            ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
            found = [{"doc_id": i} | hit for i, text in zip(ids, texts, strict=True) for hit in scanner.scan(text)]
            yield pa.RecordBatch.from_pylist(found, schema=_SCHEMA)

    schema = (
        "doc_id long, license string, notice string, start long, end long, bytes_alone long, bytes_saved long, agreement double,"
        " missing_words array<string>, added_words array<string>"
    )
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(session(spark).read.parquet(f"{sf_dir}/documents.parquet"))
