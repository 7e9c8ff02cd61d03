import pytest

# Invented documents: copies, a shared passage, repeats, odd white space and missing values.
PASSAGE = "\n".join(" ".join(f"passage{i}x{j}" for j in range(14)) for i in range(5))
BODY = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [
        (1, BODY, "en", "a", 1),
        (2, BODY.upper(), "en", "a", 1),
        (3, BODY.replace("word30", "other"), "en", "b", 1),
        (4, f"start here\n{PASSAGE}\nend one", "de", "b", 1),
        (5, f"another start\n{PASSAGE}\nend two", None, None, 1),
        (6, None, "en", "a", None),
        (7, "", "en", "c", 0),
        (8, " \t\n ", None, "c", 4),
        (9, "two words", "fr", "c", 9),
        (9, "two words", "fr", "c", 9),
        (None, "no id at all", "fr", None, 12),
        (10, " ".join(f"long{i % 9001}" for i in range(30_000)), "fr", "c", 1),
    ]
    # a column of the input may bear the name of a result
    return spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, size string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
