"""Synthetic text data for tests."""

import random

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "count digest salt kept keep_id row text_key key lines dropped spans host path rule verdict "
    "region high low score found first_id n_words marks is_training _decided_doc_id"
).split()


def generate_text(
    seed: object, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu ñá"
) -> str:
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


# Null, empty, blank, very long and unusual texts; duplicate rows; null, duplicate and extreme IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, generate_text("long", 40_000)),
    (9005, "x" * 5_000 + " \x00 İ\u00a0ß 😀\u2028終 ▁ 7"),
    (9006, "A row that is there twice"),
    (9006, "A row that is there twice"),
    (9007, "One text under a shared id"),
    (9007, "Another text, under the same"),
    (None, "A row without an id"),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]
