import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, node int"


@pytest.fixture(scope="session")
def rows():
    """Documents made up for the tests: copies, near copies, shared passages and odd rows."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(4000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage, base = prose(60), prose(200)
    texts = [prose(draw.randint(60, 300)) for _ in range(40)]
    texts += [f"{prose(40)}\n{passage}\t{prose(30)}" for _ in range(6)]
    texts += [base, base, base.replace(" ", "  ", 3), " ".join(x for i, x in enumerate(base.split()) if i != 70)]
    texts += [None, "", " \n\t", "One", "one", "a b", "x " * 500, "A\n\nA\nb c\nA\n", "licensed Under the MIT-license, CC BY-NC 4.0"]
    texts += [prose(9000), "日本 語 " * 30, "é" * 120]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with extra columns whose names operators use themselves."""
    full = [(i, t, "en" if i % 3 else None, "s", len(t or ""), "clash", 7) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd(spark):
    """Null ids, repeated rows and one id with two texts."""
    text = "one two three four five six seven eight nine ten " * 3
    rows = [(None, text), (None, None), (3, text), (3, text), (3, "other words"), (4, None), (4, "")]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)
