"""License scans with template markup.

A template is the wording of a notice in which <<beginOptional>> ... <<endOptional>> marks text that
may be missing, <<oneOf;...;...>> stands for one of several wordings and <<var;name=...;words=N>> for up
to N words of any kind.  It is compiled to an automaton over words; a place in a text is accepted where
all mandatory words follow exactly.  Plain phrases are searched besides.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed phrases and the label that each of them gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
ISC_OPENING = (
    "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies"
)
MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name=software;words=8>> and associated documentation files "
    "<<beginOptional>>(the \"Software\")<<endOptional>>, to deal in the <<var;name=software;words=3>> without restriction"
)

# Wording of common notices and the whole mandatory wording of short licenses, by label.
TEMPLATES = {
    "apache-2.0": "licensed under the Apache License<<beginOptional>>, Version 2.0<<endOptional>>"
    "<<beginOptional>> (the \"License\"); you may not use this file except in compliance with the License<<endOptional>>",
    "bsd": f"{BSD_OPENING}: <<var;name=bullet;words=1>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "<<var;name=bullet;words=1>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
    "<<beginOptional>><<var;name=bullet;words=1>> All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by <<var;name=organization;words=20>><<endOptional>>"
    "<<beginOptional>><<var;name=bullet;words=1>> Neither the name of <<var;name=organization;words=20>> nor the names of <<var;name=owner;words=4>> contributors may be used "
    "to endorse or promote products derived from this software without specific prior written permission. <<endOptional>>"
    "THIS SOFTWARE IS PROVIDED BY <<var;name=holder;words=20>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;name=holder;words=20>> BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; "
    "OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE",
    "bsd-opening": BSD_OPENING,
    "cc-by-nc": "licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>CC BY-NC<<beginOptional>>-<<var;name=terms;words=1>><<endOptional>> <<var;name=version;words=2>>",
    "cc-by-notice": "licensed under <<beginOptional>>a <<endOptional>>Creative Commons Attribution<<var;name=terms;words=4>> License",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the <<endOptional>>GNU <<beginOptional>>Lesser <<endOptional>><<beginOptional>>Affero <<endOptional>>"
    "General Public License<<beginOptional>>, version <<var;name=version;words=1>><<endOptional>>",
    "isc": f"{ISC_OPENING}. THE SOFTWARE IS PROVIDED \"AS IS\" AND <<var;name=holder;words=20>> <<oneOf;DISCLAIMS;DISCLAIM>> ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name=holder;words=20>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, "
    "OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
    "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE",
    "isc-opening": ISC_OPENING,
    "mit": f"{MIT_OPENING}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
    "and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph) <<endOptional>>shall be included in all copies or substantial portions "
    "of the Software. THE Software IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "<<oneOf;NONINFRINGEMENT;NON-INFRINGEMENT>>. IN NO EVENT SHALL <<var;name=holder;words=20>> BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE Software "
    "OR THE USE OR OTHER DEALINGS IN THE Software",
    "mit-notice": "<<beginOptional>>released <<endOptional>><<beginOptional>>licensed <<endOptional>><<beginOptional>>distributed <<endOptional>>under the <<beginOptional>>terms of the <<endOptional>>MIT License",
    "mit-opening": MIT_OPENING,
}

# Opening words count only where the whole license does not follow.
OPENINGS = {"bsd-opening": "bsd", "isc-opening": "isc", "mit-opening": "mit"}

SEPARATORS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
MARKUP = re.compile(r"<<(.*?)>>", re.S)


def license_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case (A-Z only): runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").lower().translate(SEPARATORS).split(b" ") if text else []


class TemplateAutomaton:
    """Word automaton of one template: a state per position, free moves over optional and replaceable parts."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # the word that leads on from a state; None takes any word
        self.free: dict[int, list[int]] = {}  # moves that take no word
        open_at = []
        for i, part in enumerate(MARKUP.split(template)):
            if i % 2 == 0:
                self.words += [w for w in license_words(part) if w]
            elif part == "beginOptional":
                open_at.append(len(self.words))
            elif part == "endOptional":
                self.free.setdefault(open_at.pop(), []).append(len(self.words))
            elif part.startswith("oneOf;"):
                start, ends = len(self.words), []
                for choice in part.split(";")[1:]:
                    self.free.setdefault(start, []).append(len(self.words))
                    ends.append(len(self.words) + len(license_words(choice)))
                    self.words += [*license_words(choice), b""]  # no word leads from one choice into the next
                for end in ends:
                    self.free.setdefault(end, []).append(len(self.words))
            else:
                size = int(dict(f.split("=", 1) for f in part.split(";")[1:]).get("words", 1))
                start = len(self.words)
                self.words += [None] * size
                for k in range(size):
                    self.free.setdefault(start + k, []).append(start + size)
        self.end = len(self.words)
        self.start = self._reach({0})
        self.first = {self.words[s] for s in self.start if s < self.end}

    def anchor(self) -> bytes:
        """The longest run of words that every accepted text holds, for a quick search."""
        skipped = {s for a, ends in self.free.items() for b in ends for s in range(a, b)}
        best, run = [], []
        for i, word in enumerate([*self.words, None]):
            if word is None or i in skipped:
                best, run = max(best, run, key=len), []
            else:
                # A free move that lands here lets other words come in between.
                run = [word] if i in {b for ends in self.free.values() for b in ends} else [*run, word]
        return b" ".join(best)

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for t in self.free.get(todo.pop(), ()):
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return seen

    def match(self, words: list[bytes], at: int) -> int:
        """The end of the longest accepted run of words from `at`, or -1."""
        states, best = self.start, -1
        while True:
            if self.end in states:
                best = at
            if at == len(words):
                return best
            states = self._reach({s + 1 for s in states if s < self.end and self.words[s] in (None, words[at])})
            if not states:
                return best
            at += 1


@lru_cache(maxsize=1)
def automata() -> dict[str, tuple[bytes, TemplateAutomaton]]:
    compiled = {label: TemplateAutomaton(t) for label, t in TEMPLATES.items()}
    return {label: (b" " + a.anchor() + b" ", a) for label, a in compiled.items()}


def scan_text(text: str | None) -> dict:
    """Phrase places, template places and labels of one whole text."""
    words = [w for w in license_words(text) if w]
    joined = b" " + b" ".join(words) + b" "
    places, phrase_labels, labels, spans = [], set(), set(), []
    for phrase, label in PHRASES.items():
        needle, size = b" " + phrase.encode() + b" ", phrase.count(" ") + 1
        at, word, counted = joined.find(needle), 0, 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            places.append(word)
            spans.append((word, word + size))
            phrase_labels.add(label)
            at = joined.find(needle, at + 1)
    whole = set()
    for label, (anchor, automaton) in automata().items():
        if anchor in joined:
            for at, word in enumerate(words):
                if word in automaton.first and (OPENINGS.get(label), at) not in whole and (end := automaton.match(words, at)) > at:
                    whole.add((label, at))
                    labels.add(label)
                    spans.append((at, end))
    covered, last = 0, 0
    for start, end in sorted(spans):
        covered += max(0, end - max(start, last))
        last = max(last, end)
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(phrase_labels)),
        "labels": ",".join(sorted(phrase_labels | labels)),
        "score": covered / len(words) if words else 0.0,
        "spans": [list(s) for s in sorted(set(spans))],
    }


SCAN_TYPE = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<array<long>>"
)


def scan_licenses(text: Column | str) -> Column:
    """License evidence of a whole text as a struct.

    n_base, first_word and last_word count and locate the plain phrases (starts, words from 0);
    spans holds every phrase and template place as [first word, end); score is the share of the
    text's words inside them.  Null and empty texts have no words, no places and a score of 0.
    """

    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(t) for t in texts], columns=[c.split()[0] for c in SCAN_TYPE.split(", ")])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return F.pandas_udf(scan, SCAN_TYPE)(text)
