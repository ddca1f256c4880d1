"""Texts and fixtures that the tests of the text operators share."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


#: Odd texts, made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces  ", "don't we're I'll 'tis", "tab\tand\r\nline\x0bfeed\x0c", "'r", "x" * 3000,
    "Straße naïve 東京 🙂🙂  nbsp", "a<|endoftext|>b <|endoftext|>", "\x1c\x1d odd \x1f\x85 end ", "12345 678,90!? ###$$$",
    "é" * 500 + " ​  x", "same words same words same words same words", " \n \n\n  x\n", "\u0000 nul",
]
