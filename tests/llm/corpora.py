"""Synthetic texts and brute-force helpers shared across test modules."""

import random
import string
from collections.abc import Hashable, Iterable

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "one",
    "It's 12:30, and they'RE here  -- we'll see.\n\n  Done!",
    "Éa ÉA İstanbul ΟΔΟΣ ß é J\u030c 日本語\u3000テキスト\xa0😀 \x1c\x00 end",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endof",
    "x" * 30_000 + " " + "=" * 5_000,
    " ".join(f"word{number % 9_973}" for number in range(60_000)),
)
CONFLICTING_COLUMN_NAMES = "count n row version words lines gone tokens digest label spans ids set rest _salt a.b".split()
PYTHON_PLAN_NODES = ("Python", "Arrow", "Pandas", "ExistingRDD")

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def random_words(rng: random.Random, n: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
