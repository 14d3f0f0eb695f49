"""The token rule and strict integer parsing against plain-Python versions, on random input."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from linetally.functions.numbers import strict_long
from linetally.functions.tokens import LETTER_PATTERN, token_array

# Characters chosen to sit on both sides of every delimiter rule: the five
# delimiters, other Unicode spaces, a byte-order mark, combining marks,
# letters from several scripts, digits, punctuation and an emoji.
ALPHABET = [" ", "\t", "\n", "\r", "\f", "\x0b", "\u00a0", "\u2009", "\u3000", "\ufeff",
            "a", "Z", "\u00e9", "e\u0301", "\u00df", "\u03a9", "\u0436", "\u4e2d", "\uff47",
            "1", "\u0663", ".", ",", "-", "\U0001F600", "\ufffd", "_", "'"]
TOKEN = re.compile(r"[^ \t\n\r\f]+")


def _random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(count)]


def test_token_rule_matches_python(spark):
    texts = _random_texts(11, 400)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.w) for r in df.select("i", token_array(F.col("t")).alias("w")).collect()}
    assert all(got[i] == TOKEN.findall(t) for i, t in enumerate(texts))


def test_letter_rule_matches_unicode_categories(spark):
    import unicodedata

    texts = _random_texts(12, 400)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", token_array(F.col("t"), LETTER_PATTERN).alias("w")).collect()
    for r in rows:
        text = texts[r.i]
        runs, current = [], ""
        for ch in text:
            if unicodedata.category(ch).startswith("L"):
                current += ch
            elif current:
                runs.append(current)
                current = ""
        if current:
            runs.append(current)
        assert list(r.w) == runs, repr(text)


def _python_strict_long(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -2 ** 63 <= value < 2 ** 63 else None


def test_strict_long_matches_python(spark):
    rng = random.Random(5)
    edges = ["9223372036854775807", "9223372036854775808", "-9223372036854775808",
             "-9223372036854775809", "+0", "-0", "007", "", "+", "-", " 1", "1 ", "1\r",
             "1\n", "0x10", "1e3", "1.0", "N/A", "\u0663", "\uff11"]
    texts = edges + ["".join(rng.choice("0123456789+- ") for _ in range(rng.randint(1, 21)))
                     for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", strict_long(F.col("t")).alias("v")).collect()}
    assert all(got[i] == _python_strict_long(t) for i, t in enumerate(texts))
