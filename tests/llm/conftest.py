from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, near copies, shared passages, NULLs, odd white space, repeated rows and an extra column."""
    words = [f"word{k * k % 977}" for k in range(900)]
    passage = " ".join(words[100:220])
    texts = [
        None, "", " ", "one", "a\x1cb  <|endoftext|>  tail ", " two  spaces\n \n end ", "é日本 😀▁ x" * 3, " ".join(words[:90]), " ".join(words[:90]),
        "Start here. " + passage + " then more " + " ".join(words[300:340]), " ".join(words[400:450]) + " " + passage + "\nlast line", "same line\n" * 60,
        " ".join(words[500:900]), " ".join(words[500:700] + ["changed"] + words[701:900]), "don't stop, it's 3.14!! ...", "x" * 3000,
    ]
    rows = [(k, text, [None, "en", "de"][k % 3], "src0" if k % 4 else None, len(text or ""), "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[9]], DOCS + ", n_words string")
