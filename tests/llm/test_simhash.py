import random

import numpy as np
import pytest

from tributary.llm import simhash


def _brute_components(ids, prints, max_bits):
    bits = np.array([int(p, 16) for p in prints], np.uint64)
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            near = np.bitwise_count(bits ^ bits[i]) <= max_bits
            least = min(label[ids[j]] for j in np.flatnonzero(near))
            for j in np.flatnonzero(near):
                if label[ids[j]] != least:
                    label[ids[j]], changed = least, True
    return label


def _texts():
    # Made-up word lists: exact copies, copies with a few words changed, and odd texts.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(30, 300))]
        texts.append(" ".join(base))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    return texts + [None, "", " \t\n", "one", "ONE", "a b c", "a b c d", texts[0].upper(), "Été été", texts[0], texts[0]]


def test_groups_match_brute_force(spark):
    rows = [(i + 10, t, "x") for i, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert len(got) == len(rows)
    ids = sorted(got)
    want = _brute_components(ids, [got[i].fingerprint for i in ids], 4)
    assert {i: got[i].component_id for i in ids} == want
    blank = [i for i, t, _ in rows if not (t or "").strip()]
    assert {got[i].fingerprint for i in blank} == {"0" * 16} and len({got[i].component_id for i in blank}) == 1


def test_fingerprint_is_the_majority_of_shingle_hash_bits():
    import xxhash

    text = "A b  c\td e É f".encode()
    words = ["a", "b", "c", "d", "e", "É", "f"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % (1 << 64) == want


@pytest.mark.parametrize("crowded", [2_000, 3])
@pytest.mark.parametrize("segments, max_bits", [(3, 4), (2, 4), (4, 3), (5, 4)])
def test_links_connect_what_is_close(spark, crowded, segments, max_bits):
    rng = random.Random(segments)
    centre = rng.getrandbits(63)
    values = {centre ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(0, 6))) for _ in range(60)}
    values |= {rng.getrandbits(63) for _ in range(60)}
    frame = spark.createDataFrame([(v,) for v in values], "bits long")
    links = simhash.close_links(frame, max_bits, segments, crowded=crowded, chunk=7).collect()
    assert all(1 <= (r.x ^ r.y).bit_count() <= max_bits for r in links)
    ids = sorted(values)
    group = {v: v for v in ids}
    for _ in ids:
        for r in links:
            group[r.x] = group[r.y] = min(group[r.x], group[r.y])
    assert group == _brute_components(ids, [f"{v:x}" for v in ids], max_bits)


def test_crowded_links_on_both_sides_of_the_top_bit(spark):
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    centre = random.Random(9).getrandbits(64)
    values = [centre ^ (1 << 63) * (low % 2) ^ (1 << low) for low in range(12)]
    frame = spark.createDataFrame([(signed(v),) for v in values], "bits long")
    links = simhash.close_links(frame, 3, 3, crowded=1, chunk=100).collect()
    assert all(1 <= ((r.x ^ r.y) % (1 << 64)).bit_count() <= 3 for r in links)
    group = {signed(v): signed(v) for v in values}
    for _ in values:
        for r in links:
            group[r.x] = group[r.y] = min(group[r.x], group[r.y])
    assert len(set(group.values())) == 1


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], schema)).collect()
    assert [r.component_id for r in rows] == [7, 7, 7]


def test_common_and_rare_fingerprints_keep_every_row(spark):
    rows = [(i, f"text number {i // 2} with words of its own") for i in range(3_000)] + [(i, "one text") for i in range(3_000, 3_900)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(3_900))
    label = {r.doc_id: r.component_id for r in got}
    assert {label[i] for i in range(3_000, 3_900)} == {label[3_000]} and all(label[i] == label[i + 1] for i in range(0, 3_000, 2))
