import pytest

from riskloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, Texts, generate_text

_CONFLICTING_COLUMN_NAMES = "count ids data start size spans kept rank digest score n_words keep_id TEXT Doc_Id".split()


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_file(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a multi-partition DataFrame of documents from texts keyed by ID."""
    return lambda texts: table("doc_id long, text string", *texts.items()).repartition(
        3, "doc_id"
    )


@pytest.fixture(scope="session")
def odd_texts() -> Texts:
    """Return the texts expected from ``odd_rows`` after null handling and deduplication by ID."""
    long_text = generate_text(60_000, 1)
    duplicates = {
        -5: generate_text(40, 2),
        100: generate_text(40, 2),
        101: long_text,
        2**40: long_text[:3000],
    }
    return (
        dict(enumerate(EDGE_CASE_TEXTS))
        | duplicates
        | {102: "", 103: generate_text(90, 3), 104: "tie b"}
    )


@pytest.fixture(scope="session")
def odd_rows(table, odd_texts):
    """Return a DataFrame of edge cases.

    Covers unusual and very long texts, null texts and IDs, duplicate rows and IDs, and column names
    that collide with those the operators use internally.
    """
    rows = [
        *{**odd_texts, 102: None}.items(),
        (None, "no id"),
        (103, odd_texts[103]),
        (104, "tie a"),
        (104, None),
    ]
    extra_cols = [
        f"if(doc_id > 3, 'extra', NULL) AS {name}" for name in _CONFLICTING_COLUMN_NAMES
    ]
    return table("doc_id long, text string", *rows).selectExpr("*", *extra_cols)
