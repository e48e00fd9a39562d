import os

import pytest
from pyspark.sql import Row

# The characters that separate words, and texts that are odd in some way. All
# of them are made up for the tests.
LONG_RUN = "ab" * 3000
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "One two\tthree  four\n five ",
    "it's we'll ''s x''re !'s 'tis",
    "naïve Straße ÉCOLE 中文，测试。 😀😀 ½²Ⅷ",
    "a　 b  c\x1c d\x85e",
    "x<|endoftext|> y <|endoftext|>z  <|endoftext|>",
    LONG_RUN,
    "word " * 5000,
    " " * 5000 + "end",
    "12345" * 2000 + "'" * 300 + "s",
]


@pytest.fixture
def odd_documents(spark):
    """Odd texts with repeated rows, a null source and columns that operators use themselves."""
    rows = [Row(doc_id=i, text=t, lang=None if i % 3 else "en", source="s" if i % 2 else None, n_chars=None) for i, t in enumerate(ODD_TEXTS)]
    rows += [Row(doc_id=100 + i, text=t, lang="en", source="s", n_chars=7) for i, t in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame([tuple(r) for r in rows], schema)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
