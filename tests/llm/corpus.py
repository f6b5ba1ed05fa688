"""Small made-up texts for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, shard string"


def words(seed: int, n: int, letters: str = "aeiourstln") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 8))) for _ in range(n))


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, ties, nulls, empty and long texts, and a repeated row."""
    base, passage = words(1, 80), words(2, 30)
    near = base.split()
    near[40] = "changed"
    texts = [base, base, " ".join(near), None, "", "  \n\t", "short text", "short text", passage, f"{words(3, 25)}\n{passage} {words(4, 25)}",
             f"{passage} {passage}", "a " * 60, words(5, 3000), "x" * 50_000, *(words(k, 40) for k in range(10, 30))]
    out = [(k, t, "aa" if k % 2 else None, f"s{k % 3}" if k % 5 else None, None, "i", "z", "h") for k, t in enumerate(texts)]
    return [*out, out[0]]
