"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from itertools import combinations

import tiktoken
from xxhash import xxh64_intdigest

from shipgauge.llm.queries import RANKS_FILE
from shipgauge.llm.vocabularies import read_ranks, resolve_vocabulary_path
from shipgauge.llm.word_cache import SPLIT_PATTERN
from tests.brute_force import min_connected_nodes
from tests.llm.corpora import ascii_lower


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def min_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    roots = min_connected_nodes([*edges, *((row, row) for row in range(len(ids)))])
    members = defaultdict(list)
    for row, record_id in enumerate(ids):
        if record_id is not None:
            members[roots[row]].append(record_id)
    return [min(members[roots[row]], default=None) for row in range(len(ids))]


def fingerprint_components(rows: list[tuple], radius: int = 3) -> list[int | None]:
    """Return the component id for each (id, unsigned fingerprint) row."""
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (rows[a][1] ^ rows[b][1]).bit_count() <= radius
    ]
    return min_component_ids([row[0] for row in rows], edges)


def deduplicate_lines(rows: list[tuple]) -> list[list[str]]:
    """Return the lines left in each (id, text) row after cross-document deduplication."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    return [
        [
            x
            for x in (text or "").split("\n")
            if len(normalize(x)) < 10 or first_doc_ids[normalize(x)] == doc_id
        ]
        for doc_id, text, *_ in rows
    ]


def overlap(text: str | None, items: list[tuple]) -> tuple[int, int, list[int]]:
    """Return a text's word count, matched word count and matching benchmark item ids."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        words = tokenize(item_text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[i : i + 10])].add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for i in range(len(words) - length + 1):
            if (ngram := tuple(words[i : i + length])) in item_ids_by_ngram:
                matched_positions.update(range(i, i + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@cache
def library_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    ranks = read_ranks(resolve_vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
