import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


# Made-up texts with what real ones hold: nothing, odd spaces, special tokens, other scripts.
ODD_TEXTS = [
    None, "", " \n\t ", "Hello WORLD's don't I'LL 12.5 ½ ²", "x<|endoftext|>y <|startoftext|>",
    "Σας ΟΔΟΣ İstanbul é", "a\x1cb\x85c\xa0d　e", "漢字かな \U0001f600\U0001f44d\U0001f3fd",
    "a" * 50 + " " + "!?" * 30 + " lolololol mmmmmmm nllll", "<<|endoftext|><|endoftext|>>", "\x00\x01 a\x7f", "same text", "same text",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, f"clash{i}") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")
