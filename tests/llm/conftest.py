import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up to be awkward: null, empty, blank, repeated, very long, other scripts."""
    return [None, "", " \n\t", "a", "One two three four.", "One two three four.", "x" * 70_000, "word " * 20_000,
            "ÉTÉ, Éá. 中文。 हिन्दी ΣΟΦΟΣ 😀", "12,5. it's DON'T. <|endoftext|>. <|ENDOFTEXT|>",
            "CUMHURİYETİ. İKİ, \u0915\u0958. \ufb2a!"]
