"""License wording in texts.

A license notice is written as a template: plain words are mandatory, ``[words]``
may be left out, and ``<n>`` stands for up to n words of any kind, such as names.
Each template is compiled into an automaton over words. Wherever its opening words
stand in a text the automaton is run, and it accepts only if all mandatory words
follow exactly. Besides, short phrases name a license wherever they stand.

Case and punctuation don't matter. A null text counts as empty; overlapping places
all count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.tables import read_table
from basketflow.llm.words import of_each, plain_words

#: Phrases that name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of license notices, by label.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
            "copies of the software and to permit persons to whom the software is furnished to do so subject to the "
            "following conditions the above copyright notice and this permission notice [including the next paragraph] "
            "shall be included in all copies or substantial portions of the software the software is provided as is "
            "without warranty of any kind express or implied including but not limited to the warranties of "
            "merchantability fitness for a particular purpose and [noninfringement] [non infringement] in no event "
            "shall <8> be liable for any claim damages or other liability whether in an action of contract tort or "
            "otherwise arising from out of or in connection with the software or the use or other dealings in the "
            "software"),
    ("mit", "released under the mit license"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies "
            "the software is provided as is and <8> disclaims all warranties with regard to this software including "
            "all implied warranties of merchantability and fitness in no event shall <8> be liable for any special "
            "direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or "
            "profits whether in an action of contract negligence or other tortious action arising out of or in "
            "connection with the use or performance of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met [1] redistributions of source code must retain the above copyright "
            "notice this list of conditions and the following disclaimer [2] redistributions in binary form must "
            "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
            "documentation and or other materials provided with the distribution [3] [all advertising materials "
            "mentioning features or use of this software must display the following acknowledgement this product "
            "includes software developed by <8>] [and its contributors] [4] [neither the name of <8> nor the names of "
            "<2> contributors may be used to endorse or promote products derived from this software without specific "
            "prior written permission] [the name of <8> may not be used to endorse or promote products derived from "
            "this software without specific prior written permission] [the names of <8> may not be used to endorse or "
            "promote products derived from this software without specific prior written permission] this software is provided by <8> as is and any "
            "express or implied warranties including but not limited to the implied warranties of merchantability and "
            "fitness for a particular purpose are disclaimed in no event shall <8> be liable for any direct indirect "
            "incidental special exemplary or consequential damages including but not limited to procurement of "
            "substitute goods or services loss of use data or profits or business interruption however caused and on "
            "any theory of liability whether in contract strict liability or tort including negligence or otherwise "
            "arising in any way out of the use of this software even if advised of the possibility of such damage"),
    ("apache-2", "licensed under the apache license version 2 0 [the license you may not use this file except in "
                 "compliance with the license]"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation "
              "[either] version 2"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation "
              "[either] version 3"),
    ("gpl-3", "licensed under the gnu general public license [v3] version 3"),
    ("cc-by-nc", "licensed under [a] [the] [creative commons] cc by nc 4 0"),
    ("cc-by", "work is licensed under <2> creative commons attribution 4 0 international license"),
    ("cc-by-sa", "work is licensed under <2> creative commons attribution sharealike 4 0 international license"),
    ("copyrighted", "copyright <8> all rights reserved"),
]


class Template:
    """An automaton that accepts the wording of one template."""

    def __init__(self, markup: str):
        self.words: list[dict[bytes, int]] = [{}]  # by state: word to next state
        self.other: list[int | None] = [None]  # by state: next state after any word
        self.free: list[list[int]] = [[]]  # by state: next states without a word
        opened = 0
        for part in re.findall(r"[\[\]]|<\d+>|\w+", markup):
            here = len(self.words) - 1
            if part == "[":
                opened = here
            elif part == "]":
                self.free[opened].append(here)
            elif part[0] == "<":
                last = here + int(part[1:-1])
                for state in range(here, last):
                    self._add()
                    self.other[state] = state + 1
                    self.free[state].append(last)
            else:
                self.words[here][part.encode()] = self._add()
        self.lead = b" " + re.match(r"[^\[<]+", markup)[0].strip().encode() + b" "

    def _add(self) -> int:
        self.words.append({})
        self.other.append(None)
        self.free.append([])
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes]) -> int:
        """How many of the first ``words`` the template accepts, at most; 0 if none."""
        states, accepted = self._closed({0}), 0
        for i, word in enumerate(words):
            after = {self.words[s].get(word) for s in states} | {self.other[s] for s in states}
            states = self._closed(after - {None})
            if not states:
                break
            if len(self.words) - 1 in states:
                accepted = i + 1
        return accepted


AUTOMATA = [(label, Template(markup)) for label, markup in TEMPLATES]
#: The most words a template can accept.
LONGEST = max(len(t.words) for _, t in AUTOMATA)


def places(text: bytes, phrase: bytes) -> Iterator[tuple[int, int]]:
    """Where ``phrase`` stands in a text of words parted by one space: (byte, word)."""
    at, word, told = text.find(phrase), 0, 0
    while at >= 0:
        word, told = word + text.count(b" ", told, at), at
        yield at, word
        at = text.find(phrase, at + 1)


FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, phrase places, first and last such place, labels by phrase, all labels, score."""
    words = plain_words(text)
    text = b" " + b" ".join(words) + b" "
    named = [(word, label) for phrase, label in PHRASES.items() for _, word in places(text, f" {phrase} ".encode())]
    base = {label for _, label in named}
    accepted = {label for label, template in AUTOMATA
                if any(template.match(words[word : word + LONGEST]) for _, word in places(text, template.lead))}
    starts = [word for word, _ in named]
    return (len(words), len(named), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | accepted)), 1.0 if accepted else 0.5 if base else 0.0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The license wording of every row of ``docs`` (doc_id, text).

    ``base_labels`` are the licenses named by a phrase, at ``n_base`` places from
    ``first_word`` to ``last_word`` (words from 0); ``labels`` has those accepted by a
    template too. ``score`` is 1 if a template accepts, 0.5 if only a phrase stands
    there, else 0.
    """
    return docs.select("doc_id", of_each(F.col("text"), scan, FOUND).alias("found")).select("doc_id", "found.*")


def scan_licenses_job(spark: SparkSession, tables: str) -> DataFrame:
    """License wording in every document."""
    return scan_licenses(read_table(spark, tables, "documents"))
