"""Small document tables, made up for the tests, with the odd rows that real corpora have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICES = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
           "This work is licensed under the GNU General Public License, version 3."]


def sentence(rng, n):
    return " ".join(rng.choice(["the", "of", "river", "Stone", "élan", "grün", "wind,", "7", "km", "a", "under", "house."]) +
                    rng.choice(["", "", "x", "y", "z"]) for _ in range(n))


def documents(seed=5, n=60):
    """Shared lines, shared passages, exact and edited copies, notices, and odd rows: (doc_id, text)."""
    rng = random.Random(seed)
    lines = [sentence(rng, rng.randint(3, 16)) for _ in range(6)]
    texts = []
    for i in range(n):
        parts = [sentence(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 5))]
        for line in rng.sample(lines, rng.randint(0, 3)):
            parts.insert(rng.randint(0, len(parts)), rng.choice(["", "  "]) + rng.choice([line, line.upper() if line.isascii() else line]))
        if i % 7 == 0:
            parts.append(rng.choice(NOTICES))
        texts.append("\n".join(parts))
    for i in range(0, n, 4):  # exact copies, copies with some other words, and parts of other documents
        words = texts[i].split(" ")
        texts.append(texts[i])
        texts.append(" ".join("changed" if rng.random() < 0.02 else word for word in words))
        texts.append(sentence(rng, 5) + " " + " ".join(words[: len(words) // 2]))
    texts += [None, "", " ", "\n\n", "one", "\t word \v\n", "a  b   c ", "x" * 3000, "ab " * 700, sentence(rng, 3000), "\n".join(["same line of twenty chars"] * 70)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows = [(i * 3, text) for i, text in enumerate(text for _, text in rows)]
    return [*rows, *rows[:3]]  # repeated rows


def table(spark, rows, **extra):
    """A table of documents; `extra` adds columns whose names may clash with a result's."""
    full = [(i, text, "en", "web", len(text or ""), *extra.values()) for i, text in rows]
    kinds = "".join(f", {name} {'string' if isinstance(value, str) else 'long'}" for name, value in extra.items())
    return spark.createDataFrame(full, SCHEMA + kinds).repartition(5)
