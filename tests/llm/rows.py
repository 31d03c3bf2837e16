"""Small tables of made-up documents with odd rows, built by the tests."""

import random

WORDS = ["the", "of", "river", "stone", "Amber", "lantern", "quiet", "harbour", "zinc", "élan", "北京", "and", "moss", "7", "oak,"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(seed: int = 3) -> list[tuple]:
    """``(doc_id, text, source, text_)`` rows: near copies, exact copies, nulls, blanks, one long text, a repeated row."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(60)]
    for i in range(0, 24):
        words = texts[i % 6].split(" ")
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [texts[3]] * 9 + [None, "", "  \t\n ", "one two", "ONE  two\n", "a b c d e", "A B C D E"]
    texts.append("\n".join(prose(rng, 30) for _ in range(300)))
    rows = [(i * 3 + 1, text, rng.choice(["a", "b", "B", None]), "x") for i, text in enumerate(texts)]
    return [*rows, rows[5], rows[70]]


SCHEMA = "doc_id long, text string, source string, component long"


def frame(spark, rows=None):
    """The rows as a DataFrame whose last column has a name that operators use themselves."""
    rows = documents() if rows is None else rows
    return spark.createDataFrame([(i, text, source, None) for i, text, source, _ in rows], SCHEMA).repartition(3)
