import pytest

#: Made-up texts with the odd cases that every operator must take.
ODD_TEXTS = [None, "", " \n\t ", "word", "one two", "Ünïcode tëxt with\x85odd\x0bspaces", "<|endoftext|> end",
             "same line\nsame line\nsame line", "the cat sat " * 40, "x" * 5000, "a b " * 3000]

LARGE_ID = 2 ** 60 + 1
OWN = (7, "c", 8, b"k", 1, "d", 0.5)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, a repeated id, a null id, a large id, and columns named like the operators' own."""
    rows = [(i, t, ["en", None, "xx"][i % 3], ["s1", None, "s2"][i % 3], *OWN) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[8], (8, "another text under a used id", "en", "s1", *OWN), (None, "no id", "en", "s1", *OWN),
             (LARGE_ID, "id beyond the whole numbers of a double", "en", "s1", *OWN)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                 "size int, key string, _id long, _key binary, _rows int, doc string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
