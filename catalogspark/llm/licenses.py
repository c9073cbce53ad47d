"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, at least one of which must appear unchanged
in any match. A single pass over a text finds the seeds of all notices. A bounded-error regular
expression then verifies only a small window around each hit. The scan needs no shuffle.

Texts and notices are normalized to words separated by single spaces, with A-Z lowercased. Words
are runs of ASCII letters, digits and non-ASCII characters, so punctuation, comment markers and line
breaks inside a notice do not count as edits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from catalogspark.llm.arrays import chunk_batches
from catalogspark.llm.corpus import prepare_documents
from catalogspark.llm.words import word_spans


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int = 0


# Common license names and the phrases that grant or reserve rights.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "bsd license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "cc by", 0),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0", 0),
    Notice("cc0", "public domain dedication", 2),
    Notice("gfdl", "gnu free documentation license", 2),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("proprietary", "all rights reserved", 2),
    Notice("unlicense", "free and unencumbered software", 2),
)

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
NORMALIZATION_TABLE = bytes.maketrans(
    SEPARATORS.encode(), b" " * len(SEPARATORS)
).lower()

MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "first_word": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "excerpt": pa.string(),
    }
)
RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)}
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find all whole-word matches within each notice's maximum edit distance.

    Returns `doc_id`, `n_words` and `matches` (in text order) for every document. Each match has the
    notice's `label` and `phrase`, the number of `edits`, the zero-based `first_word` index, and an
    `excerpt` of the original text with its `start` and `end` offsets in code points.

    When matches of one notice overlap, the one with the fewest edits is kept, with ties going to
    the earliest; exact matches are always kept. Null and blank texts have no matches. Rows with a
    null ID are dropped, and the rest are deduplicated by ID.
    """
    for notice in notices:
        if (
            not 0
            <= notice.max_edits
            < len(_normalize_text(notice.phrase.encode()).strip(" "))
        ):
            raise ValueError(f"A notice must be longer than its edits: {notice}")
    scan = partial(_scan_batches, notices=tuple(notices))
    return prepare_documents(docs).mapInArrow(scan, from_arrow_schema(RESULT_SCHEMA))


def _normalize_text(text: bytes) -> str:
    """Lowercase A-Z and collapse separators so that each word has one space on either side."""
    normalized = np.frombuffer(
        b" " + text.translate(NORMALIZATION_TABLE) + b" ", np.uint8
    )
    non_space = normalized != ord(" ")
    return (
        normalized[np.append(True, non_space[1:] | non_space[:-1])]
        .tobytes()
        .decode(errors="replace")
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], notices: Sequence[Notice]
) -> Iterator[pa.RecordBatch]:
    finder = NoticeFinder(notices)
    for batch in chunk_batches(batches):
        results = [
            finder.scan(text) for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        word_counts, matches = map(list, zip(*results))
        yield pa.record_batch(
            [batch["doc_id"], word_counts, matches], schema=RESULT_SCHEMA
        )


class NoticeFinder:
    """Matches notices using an Aho-Corasick seed search followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            phrase, max_edits = (
                _normalize_text(notice.phrase.encode()).strip(" "),
                notice.max_edits,
            )
            self._patterns[notice] = [
                regex.compile(
                    f"(?<= )(?! )(?:{regex.escape(phrase)}){{e<={edits}}}(?<! )(?= )"
                )
                for edits in range(max_edits + 1)
            ]
            seed_bounds = (
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(seed_bounds):
                # How far a match and its enclosing spaces can extend from the seed's last character.
                entry = (notice, end + max_edits, len(phrase) - end + max_edits + 2)
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), entry])
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its matches as `MATCH_TYPE` tuples."""
        normalized = _normalize_text(text)
        verified = sorted(self._verified(normalized))
        if not verified:
            return normalized.count(" ") - 1, []
        original = text.decode(errors="replace")
        spans = word_spans(original, SEPARATORS)
        matches, first_word, prev_begin = [], -1, 0
        for begin, end, edits, notice in verified:
            first_word = first_word + normalized.count(" ", prev_begin, begin)
            prev_begin = begin
            start = spans[first_word, 0]
            stop = spans[first_word + normalized.count(" ", begin, end), 1]
            excerpt = original[start:stop]
            matches.append(
                (notice.label, notice.phrase, edits, first_word, start, stop, excerpt)
            )
        return normalized.count(" ") - 1, matches

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, Notice]]:
        candidates_by_notice = defaultdict(set)
        for seed_end, entries in self._seeds.iter(normalized) if self._patterns else ():
            for notice, lookbehind, lookahead in entries:
                offset = max(seed_end - lookbehind, 0)
                window = normalized[offset : seed_end + lookahead]
                for edits, pattern in enumerate(self._patterns[notice]):
                    if matches := list(pattern.finditer(window, overlapped=True)):
                        spans = (match.span() for match in matches)
                        candidates_by_notice[notice].update(
                            (edits, offset + a, offset + b) for a, b in spans
                        )
                        break
        for notice, candidates in candidates_by_notice.items():
            covered: set[int] = set()
            for edits, begin, end in sorted(candidates):
                if not edits or covered.isdisjoint(range(begin, end)):
                    covered.update(range(begin, end))
                    yield begin, end, edits, notice
