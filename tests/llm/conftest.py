"""Small document tables with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, length int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "Sé") for b in ("ta", "ven", "dor", "sh", "pli", "x.")]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 160))) for _ in range(30)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    edited = prose[0].split()
    edited[3] = "changed"
    return [
        *prose,
        *[prose[1]] * 3,
        " ".join(edited),
        f"{prose[2]}\n{passage}",
        f"{passage} {prose[3]}",
        "again and " * 90,
        "x" * 3000,
        "one two",
        " \n\t ",
        "",
        None,
        None,
        "漢字 é 😀   end" * 4,
    ]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents in several partitions; two columns have names that operators use themselves."""
    rows = [(i, t, "aa" if i % 2 else None, None, len(t or ""), "r", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
