"""License scan: texts matched against license templates with markup.

A template is ordinary license wording with two kinds of regions.
``<<beginOptional>>...<<endOptional>>`` may be left out, and ``<<var:N>>``
stands for up to N words of any kind, such as a copyright holder.  Each
template becomes an automaton over words.  A text carries the license where
the automaton accepts: all mandatory wording is there, exactly and in order.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.storage import read_table
from tasklane.llm.string_tiling import BREAKS

# Phrases that name a license without its full wording.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Full texts in the folder ``licenses``, and where their terms begin and end; what stands around them varies.
FULL_TEXTS = {
    "apache-2.0": ("Apache-2.0.txt", "1. Definitions.", "END OF TERMS AND CONDITIONS"),
    "gpl-2.0": ("GPL-2.txt", "0. This License applies", "END OF TERMS AND CONDITIONS"),
    "gpl-3.0": ("GPL-3.txt", "0. Definitions.", "END OF TERMS AND CONDITIONS"),
    "lgpl-2.1": ("LGPL-2.1.txt", "0. This License Agreement applies", "END OF TERMS AND CONDITIONS"),
    "lgpl-3.0": ("LGPL-3.txt", "0. Additional Definitions.", None),
    "mpl-2.0": ("MPL-2.0.txt", "1. Definitions", "Exhibit A - "),
}


def terms_of(file: str, begin: str, end: str | None) -> str:
    """The terms of a full license text."""
    text = pkgutil.get_data("tasklane.llm", f"licenses/{file}").decode()
    start = text.index(begin)
    return text[start:text.index(end, start) if end else None]


def gnu_notice(name: str, version: str) -> str:
    """The usual notice and file header of a GNU license."""
    return (f"<<beginOptional>>licensed<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>> gnu {name} public "
            "license<<beginOptional>> as published by the free software foundation<<endOptional>>"
            f"<<beginOptional>>, either<<endOptional>> version {version}")


BSD_CONDITIONS = """redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<var:1>> redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. <<var:1>> redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. """
BSD_NAMES = """<<var:1>> neither the name<<beginOptional>>s<<endOptional>> of <<var:20>> nor the names of <<var:6>> contributors may
        be used to endorse or promote products derived from this software without specific prior written permission. """
BSD_DISCLAIMER = """this software is provided by <<var:20>> "as is" and any express or implied warranties, including, but not
        limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. in no
        event shall <<var:20>> be liable for any direct, indirect, incidental, special, exemplary, or consequential damages
        (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or
        business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort
        (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
        possibility of such damage."""

TEMPLATES = {
    "apache-2.0-notice": "licensed under the apache license<<beginOptional>>, version 2.0<<endOptional>>",
    "gpl-2.0-notice": gnu_notice("general", "2"),
    "gpl-3.0-notice": gnu_notice("general", "3"),
    "lgpl-2.0-notice": gnu_notice("library general", "2"),
    "lgpl-2.1-notice": gnu_notice("lesser general", "2.1"),
    "lgpl-3.0-notice": gnu_notice("lesser general", "3"),
    "agpl-3.0-notice": gnu_notice("affero general", "3"),
    "mpl-2.0-notice": "subject to the terms of the mozilla public license, <<beginOptional>>v.<<endOptional>>"
                      "<<beginOptional>>version<<endOptional>> 2.0",
    "bsd-notice": "governed by a bsd-style license",
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    "mit-notice": "<<beginOptional>>released<<endOptional>><<beginOptional>>licensed<<endOptional>> under the "
                  "<<beginOptional>>terms of the<<endOptional>> mit license",
    "cc-by-nc-4.0-notice": "licensed under <<beginOptional>>a<<endOptional>> cc by-nc 4.0",
    "mit": """<<beginOptional>>copyright <<var:20>><<endOptional>> permission is hereby granted, free of charge, to any
        person obtaining a copy of this software and associated documentation files (the "software"), to deal in the
        software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is
        furnished to do so, subject to the following conditions: the above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the software. the software is provided "as is", without warranty of any kind, express or implied,
        including but not limited to the warranties of merchantability, fitness for a particular purpose and
        noninfringement. in no event shall <<var:12>> be liable for any claim, damages or other liability, whether in an
        action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or
        other dealings in the software.""",
    "isc": """permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. the software
        is provided "as is" and <<var:12>> disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness. in no event shall <<var:12>> be liable for any special, direct,
        indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits,
        whether in an action of contract, negligence or other tortious action, arising out of or in connection with the
        use or performance of this software.""",
    **{label: terms_of(*where) for label, where in FULL_TEXTS.items()},
}

MARKUP = re.compile(r"<<(beginOptional|endOptional|var:\d+)>>")


def word_stream(text: str | None) -> bytes:
    """UTF-8 words of a text between single spaces, with A-Z in lower case."""
    return b" %s " % b" ".join((text or "").encode().lower().translate(BREAKS).split())


class TemplateAutomaton:
    """Automaton over words; state ``i`` waits for ``steps[i]``, the last state accepts."""

    def __init__(self, template: str):
        self.steps: list[bytes | None] = []  # None takes any word
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for i, part in enumerate(MARKUP.split(template)):
            if i % 2 == 0:
                self.steps += word_stream(part).split()
            elif part == "beginOptional":
                opened.append(len(self.steps))
            elif part == "endOptional":
                self.skips.setdefault(opened.pop(), []).append(len(self.steps))
            else:
                first = len(self.steps)
                self.steps += [None] * int(part[4:])
                for state in range(first, len(self.steps)):
                    self.skips.setdefault(state, []).append(len(self.steps))
        self.starts = {self.steps[s] for s in self.reach({0})} - {None}
        # The longest wording that no region interrupts: no text without it can match.
        edges = sorted({0, len(self.steps), *self.skips, *(e for ends in self.skips.values() for e in ends)})
        optional = {s for first, ends in self.skips.items() for s in range(first, max(ends))}
        runs = [b" ".join(self.steps[a:b]) for a, b in zip(edges, edges[1:]) if a not in optional]
        self.core = b" %s " % max(runs, key=len)

    def reach(self, states: set[int]) -> set[int]:
        """The states, and those behind regions that may be left out."""
        todo, seen = list(states), set(states)
        while todo:
            for end in self.skips.get(todo.pop(), ()):
                if end not in seen:
                    seen.add(end)
                    todo.append(end)
        return {s for s in seen if s <= len(self.steps)}

    def accepts(self, words: list[bytes]) -> bool:
        """Whether the template matches a run of the words, starting anywhere."""
        accept, states = len(self.steps), set()
        for word in words:
            if word in self.starts:
                states = states | self.reach({0})
            states = {s + 1 for s in states if self.steps[s] is None or self.steps[s] == word}
            if states:
                states = self.reach(states)
                if accept in states:
                    return True
        return False


def scan_text(stream: bytes, phrases: dict[str, str], automata: dict[str, TemplateAutomaton]) -> tuple:
    """Word count, phrase places, their first and last start, labels of phrases and of all."""
    starts, base = [], set()
    for phrase, label in phrases.items():
        sought = b" %s " % phrase.encode()
        at = stream.find(sought)
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = stream.find(sought, at + 1)
    places = [stream.count(b" ", 0, at) for at in (min(starts), max(starts))] if starts else [None, None]
    candidates = [label for label, a in automata.items() if a.core in stream]
    words = stream.split() if candidates else []
    full = {label for label in candidates if automata[label].accepts(words)}
    return (len(stream.split()), len(starts), *places,
            ",".join(sorted(base)), ",".join(sorted(base | full)), 1.0 if full else 0.5 if base else 0.0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per document: phrase places, labels and a score.

    The score is 1 where a whole template matches, 0.5 where only a phrase
    does, else 0.  Null texts count as empty, repeated rows are judged alike,
    an empty table gives an empty result, and other columns are ignored.
    """
    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automata = {label: TemplateAutomaton(t) for label, t in templates.items()}
        for texts in batches:
            rows = [scan_text(word_stream(t), phrases, automata) for t in texts]
            yield pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                                              "score"]).astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("_scan")).select(id_col, "_scan.*")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Scan every row of ``documents``."""
    return scan_licenses(read_table(spark, root, "documents"))
