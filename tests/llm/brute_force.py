"""Brute-force reference implementations that compute expected results for the corpus operators."""

import functools
import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripmill.llm.tables import get_tokenizer_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Secret kind -> (regex, capture group to length-check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def runs(words, width):
    return (
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        if width
        else []
    )


def find_benchmark_overlaps(texts, items, window_words=10):
    """Yield each text's word count, matched word positions, and matching benchmark item IDs."""

    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = {}
    for item_id, text in items:
        for ngram in runs(words := split_words(text), min(len(words), window_words)):
            items_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, items_by_ngram))
    for words in map(split_words, texts):
        matches = [
            (start, ngram)
            for width in widths
            for start, ngram in enumerate(runs(words, width))
            if ngram in items_by_ngram
        ]
        matched_positions = {
            pos for start, ngram in matches for pos in range(start, start + len(ngram))
        }
        yield len(words), sorted(matched_positions), sorted(
            {item for _, ngram in matches for item in items_by_ngram[ngram]}
        )


def find_secret_spans(text, patterns=SECRET_PATTERNS):
    spans = (
        (match.start(), kind_index, kind, match.end())
        for kind_index, (kind, (pattern, group, min_length)) in enumerate(
            patterns.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def fingerprint(text):
    words = WORD_PATTERN.findall(ascii_lower(text))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in runs(words, min(len(words), 3))
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def group_near_duplicates(fingerprints, max_distance=2):
    """Given fingerprints keyed by ID, map each ID to the lowest ID in its near-duplicate group."""
    pairs = itertools.combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def compute_quality_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngram_counts = Counter(runs(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(runs(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@functools.cache
def tokenizer(file_name):
    path = str(get_tokenizer_path(file_name))
    return (
        Tokenizer.from_file(path)
        if file_name.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )


@functools.cache
def token_ids(text, file_name="word_bpe_49k.json", end_id=2):
    return [
        *tokenizer(file_name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()
