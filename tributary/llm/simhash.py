"""Near-duplicate documents by SimHash, found with multi-index hashing.

A fingerprint has 64 bits, the majority of the bits of all shingle hashes.  Two documents
link when their fingerprints differ in at most ``max_bits`` bits; groups are what links
connect.  To find links without comparing all pairs, the 64 bits are cut into segments:
if two fingerprints differ in few bits, they differ in very few bits of at least one
segment.  Each fingerprint is stored once per segment table and looks up the small
Hamming ball around its own segment value there; a match counts after the complete
distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.text import byte_words, text_bytes
from tributary.workspace import materialize

HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a text; a text without words has fingerprint zero."""
    words = byte_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    hash64 = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        value = hash64(joined, HASH_SEED)
        return value - (1 << 64) if value >> 63 else value
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle + 1].tolist()
    hashes = np.array([hash64(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[shingle - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs(doc_id, text)``; null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": [fingerprint(t, shingle) for t in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInPandas(run, "doc_id long, bits long")


def segment_plan(segments: int, max_bits: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` of each segment.

    With ``max_bits = segments * q + r``, a close pair differs in at most q bits of one of the
    first r + 1 segments, or in at most q - 1 bits of one of the others.
    """
    q, r = divmod(max_bits, segments)
    widths = [64 // segments + (i < 64 % segments) for i in range(segments)]
    plan, shift = [], 0
    for i, width in enumerate(widths):
        radius = q if i <= r else q - 1
        if radius >= 0:
            plan.append((shift, width, radius))
        shift += width
    return plan


def _segment_keys(values: DataFrame, plan: list[tuple[int, int, int]], ball: bool) -> DataFrame:
    """``(segment, value, bits)``: each fingerprint under its segment values, or under the balls around them."""
    entries = [
        F.struct(F.lit(i).alias("segment"), F.lit(shift).alias("shift"), F.lit((1 << width) - 1).alias("mask"),
                 F.lit(sum(1 << b for b in flips)).cast("long").alias("flip"))
        for i, (shift, width, radius) in enumerate(plan)
        for k in range(radius + 1 if ball else 1)
        for flips in combinations(range(width), k)
    ]
    value = F.expr("(shiftrightunsigned(bits, k.shift) & k.mask) ^ k.flip")
    return values.select("bits", F.explode(F.array(*entries)).alias("k")).select("k.segment", value.alias("value"), "bits")


def _spanning_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is close between two sets of fingerprints, without listing all pairs."""
    values = np.unique(np.concatenate([left, right]))
    waiting, found = values, []
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            apart = waiting ^ (node := frontier.pop())
            near = np.bitwise_count(apart.view(np.uint64)) <= max_bits  # of a signed number, only the absolute value's bits count
            reached = waiting[near]
            found += [(int(node), int(x)) for x in reached]
            frontier += list(reached)
            waiting = waiting[~near]
    return found


def close_links(values: DataFrame, max_bits: int, segments: int = 3, crowded: int = 2_000, chunk: int = 4_000) -> DataFrame:
    """Links ``(x, y)`` between distinct ``values(bits)`` that differ in 1 to ``max_bits`` bits.

    A segment value shared by more than ``crowded`` fingerprints would give a square number of
    pairs.  Its members are dealt into chunks instead, and every two chunks are searched
    together for links that connect all that is close, at most one per member.
    """
    plan = segment_plan(segments, max_bits)
    table = _segment_keys(values, plan, ball=False)
    sizes = table.groupBy("segment", "value").count().where(F.col("count") > crowded)
    sizes = materialize(sizes.select("segment", "value", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    probe = _segment_keys(values, plan, ball=True).withColumnRenamed("bits", "other")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))).between(1, max_bits)
    hot = not sizes.isEmpty()
    calm = table.join(sizes, ["segment", "value"], "left_anti") if hot else table
    links = calm.join(probe, ["segment", "value"]).where(near).select(
        F.least("bits", "other").alias("x"), F.greatest("bits", "other").alias("y"))
    if hot:
        members = probe.join(sizes, ["segment", "value"])
        members = members.withColumn("part", F.pmod(F.xxhash64("other"), F.col("chunks")).cast("int"))
        cells = members.select(
            "segment", "value", "other", "part",
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("against"),
        ).select("segment", "value", F.least("part", "against").alias("i"), F.greatest("part", "against").alias("j"), "other")

        def search(cell: pd.DataFrame) -> pd.DataFrame:
            found = cell["other"].to_numpy()
            return pd.DataFrame(_spanning_links(found, found, max_bits), columns=["x", "y"], dtype="int64")

        links = links.union(cells.groupBy("segment", "value", "i", "j").applyInPandas(search, "x long, y long"))
    return links.distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    component_id is the smallest doc_id reachable over links, the document's own included.
    Copies share a fingerprint and are never paired with each other.  Texts that are null,
    empty or blank have fingerprint zero and link like any other; a shorter text than a
    shingle counts as one shingle.  Rows with a null doc_id keep their fingerprint and take
    the group's component_id; they name no component (a group of only such rows has null).
    Other columns are ignored, and an empty table gives an empty result.
    """
    found = materialize(fingerprints(docs, shingle))
    groups = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")))
    links = close_links(groups.select("bits"), max_bits, segments)
    parts = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")))
    linked = parts.join(groups, F.col("node") == F.col("bits"))
    smallest = linked.groupBy("component").agg(F.min("first_doc").alias("smallest"))
    labels = linked.join(smallest, "component").select("bits", "smallest")
    named = materialize(groups.join(labels, "bits", "left").select("bits", "copies", F.coalesce("smallest", "first_doc").alias("component_id")))
    # A fingerprint with over a thousandth of all rows is looked up where its rows are, not gathered in one task.
    total = groups.agg(F.sum("copies")).first()[0] or 0
    common = F.col("copies") > total / 1000
    hot = F.broadcast(named.where(common).select("bits", F.col("component_id").alias("hot_id"), F.lit(True).alias("hot")))  # under 1000 rows
    marked = found.join(hot, "bits", "left")
    rest = marked.where("hot IS NULL").drop("hot", "hot_id").join(named.where(~common).select("bits", "component_id"), "bits")
    placed = marked.where("hot").select("doc_id", "bits", F.col("hot_id").alias("component_id"))
    return placed.union(rest.select("doc_id", "bits", "component_id")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
