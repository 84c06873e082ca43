"""Synthetic documents for the corpus tests."""

import random

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_CHARACTERS = (
    "Ünï ÇODE 世界 😀 ﬁ é ́ İ ΟΔΟΣ a b\x1cc\x85d \x00 x▁y ▁ <s> <|endoftext|>'s"
)


def generate_text(seed, n_words=60):
    """Generate lines of random words. Each seed produces a different, reproducible text."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (doc_id, text, *(metadata or ("en", "web")), text and len(text) or None)
        for doc_id, text, *metadata in rows
    ]
    return frame(spark, DOCUMENTS_SCHEMA, full_rows).coalesce(2)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\n\x0b\x0c\r ", None, "web"),
    (4, "Word", "en", "web"),
    (5, "two  WORDS ", "en", "web"),
    (6, EDGE_CASE_CHARACTERS, "de", "web"),
    (7, generate_text(7), "en", "web"),
    (7, generate_text(7), "en", "web"),
    (8, generate_text(8), "en", "web"),
    (8, generate_text(80), "en", "web"),
    (None, generate_text(9), "en", "web"),
    (None, generate_text(90), None, None),
    (-10, generate_text(7), "en", "web"),
    (11, generate_text(11, 70_000), "en", "web"),
    (12, "z" * 20_000, "en", "web"),
    (13, "\n\n a\n\nb \n  c\n" + "same line\r\n" * 9 + "   ", "en", "web"),
]
EDGE_CASE_TEXTS = [row[:2] for row in EDGE_CASE_ROWS]
