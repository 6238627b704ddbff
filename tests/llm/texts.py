"""Small made-up texts for the tests, and plain word splitting to compare with."""

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, id int"


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def prose(seed, count, vocabulary=400):
    """``count`` invented words."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}é" for _ in range(count))


def documents(spark, texts):
    """A table of ``texts`` with columns whose names the operators use themselves."""
    rows = [(number, text, "en", f"s{number % 3}", len(text or ""), 0.5, 7)
            for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
