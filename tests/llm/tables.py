"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random


def documents(seed: int = 0, classes: int = 25, copies: int = 6) -> list[tuple[int, str | None]]:
    """Groups of near copies over a small vocabulary, then odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["Étude", "x.", "A,b"]
    rows: list[tuple[int, str | None]] = []
    for _ in range(classes):
        base = [rng.choice(words) for _ in range(rng.choice([2, 5, 8, 20, 60, 200]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 25))):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((3 * len(rows) + 10, " ".join(text)))
    odd = [None, "", " \n", "a", "A", "a b", "a b", "x" * 350, "ab" * 300, "<|endoftext|> End."]
    return rows + [(i, text) for i, text in enumerate(odd)]
