import pytest

# Words are made up for the tests.
TEXTS = [
    "The quick fox is in the garden.\nAll rights reserved by the owner.\nIt runs and runs over the hill.",
    "the quick fox is in the garden.\n  ALL rights reserved by the owner.\t\nIt runs and runs over the hill.",
    "Ein Über-Text mit  zwei Leerzeichen\tund Tabulator\n\nÉtude numéro un\nall rights RESERVED by the owner.",
    "", None, " ", "\n", "word", "a b c", "Étude numero un Étude", "étude numero un Étude",
    "x" * 5000, "lorem ipsum " * 3000, "<|endoftext|> and <|startoftext|>'s 12 中文 \U0001f600",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, a null id, and columns named like results."""
    rows = [(i * 3, t, "fingerprint", i) for i, t in enumerate(TEXTS)]
    rows += [(0, TEXTS[0], None, None), (None, TEXTS[2], None, 1), (100, TEXTS[0], "x", 2), (101, TEXTS[0] + " Yes", "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, shard long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
