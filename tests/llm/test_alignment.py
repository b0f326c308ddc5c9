import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def brute_force(texts, files):
    """Every document's figures, by walking through its bytes."""
    import sentencepiece

    side_a = Tokenizer.from_str(files[0])
    side_a.encode_special_tokens = True
    letters = {letter: b for b, letter in enumerate(alignment.byte_letters())}
    side_b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    docs, holders = [], Counter()
    for text in texts:
        a = side_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = side_b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in side_a.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(side_b.id_to_piece(i)[3:-1], 16)]) if side_b.is_byte(i)
            else side_b.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            docs.append(None)
            continue
        groups, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if end_a == end_b and groups[-1][0]:
                groups.append(([], []))
            if end_a <= end_b:
                groups[-1][0].append(a[i])
                end_a += len(bytes_a[i])
                i += 1
            else:
                groups[-1][1].append(b[j])
                end_b += len(bytes_b[j])
                j += 1
        links = Counter((x, y) for g, h in groups for x in g for y in h)
        docs.append((len(a), len(b), groups, links))
        holders.update(links.keys())
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    rows = []
    for doc in docs:
        if doc is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = doc
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        rows.append((
            n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if holders[p] == most[p[0]]),
            sum(n * holders[p] for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest(),
        ))
    return rows


# Made-up texts: other scripts, special strings, spaces that one side rewrites, runs that never align.
TEXTS = [
    None, "", " ", "a", "The quick brown fox", "the quick brown fox  jumps\n\nover", "x<|endoftext|>y </s><s>", "漢字かな交じり 文 😀👍🏽",
    "é é", "a▁b", "aaaaaaaaaaab" * 300, "baaaa" * 100 + "a" * 2000, "tab\tand\r\nline", "\x00", "The quick brown fox",
    "unbelievable internationalisation " * 50, "12345678901234567890", "    indented code()", "a b",
]


@pytest.mark.parametrize("common", [1_000_000, 20, 0])
def test_alignment_equals_a_walk_through_the_bytes(spark, files, common):
    rng = random.Random(5)
    made = ["".join(rng.choices(["ab", "tion", " ", "é", "漢", "Q", "1", "\n", " the", "zx"], k=rng.randint(1, 60))) for _ in range(60)]
    texts = TEXTS + made
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, pairs long").repartition(3)
    found = alignment.align_tokens(docs, *files, common=common).orderBy("doc_id").collect()
    want = brute_force([t or "" for t in texts], files)
    assert [tuple(r)[1:] for r in found] == want


def test_pieces_of_any_size_give_the_same_groups():
    rng = np.random.default_rng(2)
    for _ in range(50):
        end = int(rng.integers(5, 200))
        a = np.union1d(rng.integers(1, end, rng.integers(0, end)), [end])
        b = np.union1d(rng.integers(1, end, rng.integers(0, 8)), [end])
        shared = np.intersect1d(a, b)
        for size in (1, 2, 3, 7, 1000):
            last_a, last_b = alignment.group_ends(a, b, size)
            assert a[last_a].tolist() == b[last_b].tolist() == shared.tolist()


def test_repeated_rows_null_ids_and_empty_tables(spark, files):
    rows = [(None, "no id"), (7, "same text"), (7, "same text")]
    found = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *files).collect()
    assert sorted(r["doc_id"] or 0 for r in found) == [0, 7, 7]
    assert len({tuple(r) for r in found}) == 2
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_white_space_too_long_for_one_library(files):
    spelling = alignment.Spelling(*files)
    [row] = alignment.align_block([" " * 1_000_000 + "x"], spelling)
    assert row[0] > 0 and row[2] > 0
