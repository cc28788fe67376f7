"""Near-duplicate texts by consistent weighted sampling.

A text is the weighted set of its five-word shingles.  For sampling, a shingle
weighs its count times its inverse document frequency, so that passages
many texts share bring texts together less often.  Improved consistent weighted
sampling draws shingles such that two texts draw the same one with a
probability equal to their weighted Jaccard similarity.  The frequency weights
stay between 1 and ``RAREST``: however many copies a text has, another one of
similarity 0.8 shares a band with it with a probability of 99% or more.

Texts that agree in a whole band of samples are compared by the weighted Jaccard
similarity of their shingle counts.  Document frequencies play no part in it:
in a large group of copies every common shingle is frequent, and only the edits
would be left to compare.  Texts of similarity ``threshold`` or more are linked;
a class is everything linked directly or through others.

Words are runs of letters and digits in any case.  Equal texts are one node of
the graph, however many documents hold them.  Texts of fewer than five words
have one shingle; texts without words, and documents without a text, are linked
only with exact copies and with nothing, respectively.  Documents without an id take
part as exact copies of others; their own class has no id either.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.common import written
from sensorstats.llm.components import connected_components
from sensorstats.llm.tokenizer_files import text_slices
from sensorstats.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 14, 5
#: Weight of the rarest shingles; the most common ones weigh 1.  A pair that shares 0.8 of its shingles agrees in a
#: sample with a probability of 0.8 / (0.8 + 0.2 * RAREST) at least, hence in one of the bands with 0.99.
RAREST = 1.15
#: Rounds in which texts outside a bucket's largest component try four texts inside it.
PROBES = 2
#: Cells of the shingle counts that bound the similarity of two texts from above.
PROFILE = 192
#: Document frequencies are counted in this many hash cells, whatever the size of the corpus.
CELLS = 1 << 18

#: Characters sketched at a time: the working arrays take about 50 bytes for each.
SLICE = 1_000_000

_HASH_BITS = 50
_U = np.uint64
_PRIME, _MIX = _U(0x100000001B3), _U(0x9E3779B97F4A7C15)
_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_random = np.random.default_rng(7)
#: Draws for each of 2^16 cells: two gamma variables and a uniform one.  Samples differ in how they pick cells.
_R, _LOG_C, _BETA = (
    x.astype(np.float32) for x in (_random.gamma(2, 1, 1 << 16), np.log(_random.gamma(2, 1, 1 << 16)), _random.random(1 << 16))
)
_PICKS = _random.integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _MIX
    return (x ^ (x >> _U(29))) * _MIX


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def shingles(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: text number, 50-bit hash and count, sorted by text and hash."""
    data = np.frombuffer("\0".join([*texts, ""]).lower().encode(), np.uint8)
    word = np.r_[False, _WORD_BYTE[data], False]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    # a word's hash is its part of a running polynomial, moved to the origin by the inverse power
    sums = np.r_[_U(0), np.cumsum((data.astype(np.uint64) + _U(1)) * _powers(int(_PRIME), len(data)))]
    back = _powers(pow(int(_PRIME), -1, 1 << 64), len(data))
    words = _mixed((sums[ends] - sums[starts]) * back[starts])
    del sums, back
    text = np.searchsorted(np.flatnonzero(data == 0), starts)
    total, full = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
    for i in range(SHINGLE_WORDS):
        own = np.r_[text[i:] == text[: len(text) - i], np.zeros(min(i, len(text)), bool)]
        shifted = np.r_[words[i:], np.zeros(min(i, len(text)), np.uint64)]
        total = total * _PRIME + np.where(own, shifted, _U(i))
        full = own
    first = np.r_[True, text[1:] != text[:-1]]
    keep = full | first  # the first word of a short text stands for all of it
    keys = text[keep].astype(np.uint64) << _U(_HASH_BITS) | _mixed(total[keep]) >> _U(64 - _HASH_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _U(_HASH_BITS)).astype(np.int64), keys & _U((1 << _HASH_BITS) - 1), counts


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _U(CELLS - 1)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every hash cell, scaled to 1 to RAREST: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, documents = np.zeros(CELLS, np.int64), 0
        for _, texts in text_slices(batches, chars=SLICE):
            cells += np.bincount(_cell(shingles(texts)[1]), minlength=CELLS)
            documents += len(texts)
        used = np.flatnonzero(cells)
        columns = [pa.array(np.r_[-1, used]), pa.array(np.r_[documents, cells[used]])]
        yield pa.RecordBatch.from_arrays(columns, ["cell", "documents"])

    found = docs.select("text").mapInArrow(count, "cell long, documents long").groupBy("cell").agg(F.sum("documents").alias("n"))
    found = found.toPandas()
    known = found[found["cell"] >= 0]
    total = found.loc[found["cell"] < 0, "n"].sum()
    frequency = np.ones(CELLS)
    frequency[known["cell"]] = known["n"]
    rarity = np.log1p(total / frequency)
    return (1 + (RAREST - 1) * rarity / max(rarity.max(), 1e-9)).astype(np.float32)


def band_keys(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """One row of BANDS keys per text that has shingles, preceded by the text's number."""
    text, hashes, counts = shingles(texts)
    if not len(text):
        return np.empty((0, BANDS + 1), np.int64)
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    log_weight = np.log(counts * weights[_cell(hashes)]).astype(np.float32)
    low = (_mixed(hashes) >> _U(32)).astype(np.uint32)
    keys = np.zeros((len(starts), BANDS + 1), np.uint64)
    keys[:, 0] = text[starts]
    for k in range(BANDS * ROWS):
        cell = (low * _PICKS[k]) >> np.uint32(16)
        r, beta = _R[cell], _BETA[cell]
        step = np.floor(log_weight / r + beta)
        # logarithm of the sampling value, shifted to be positive so that its bits sort like the number
        value = _LOG_C[cell] - r * (step - beta + 1) + np.float32(1000)
        drawn = low + step.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
        best = np.minimum.reduceat(value.view(np.uint32).astype(np.uint64) << _U(32) | drawn, starts)
        band = 1 + k // ROWS
        keys[:, band] = _mixed(keys[:, band] + (best & _U(0xFFFFFFFF)) + _U(band))
    return keys.view(np.int64)


def sketches(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, node (a hash of the text, NULL without one) and the text's band keys."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=SLICE):
            keys = band_keys(texts, shared.value)
            lengths = np.zeros(len(texts), np.int64)
            lengths[keys[:, 0]] = BANDS
            offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
            columns = [*rows.columns[:2], pa.ListArray.from_arrays(offsets, pa.array(keys[:, 1:].ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "keys"])

    rows = docs.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"), "text")
    return rows.mapInArrow(sketch, "doc_id long, node long, keys array<long>")


def weighted_sets(docs: DataFrame) -> DataFrame:
    """node, its text's shingles as a packed sorted array, and their counts summed in PROFILE cells.

    A shingle's second and further occurrences are elements of their own, so the
    common part of two arrays has the size that weighted Jaccard similarity asks for.
    Elements are 32-bit hashes: texts of 20,000 words share one by chance in ten pairs.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, chars=SLICE):
            text, hashes, counts = shingles(texts)
            cells = text * PROFILE + (hashes % _U(PROFILE)).astype(np.int64)
            profile = np.bincount(cells, counts, minlength=len(texts) * PROFILE).astype(np.int32)
            occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            elements = _mixed(np.repeat(hashes, counts) + (occurrence.astype(np.uint64) << _U(_HASH_BITS))) >> _U(32)
            owner = np.repeat(text, counts)
            elements = np.sort(owner.astype(np.uint64) << _U(32) | elements).astype(np.uint32)
            ends = 4 * np.searchsorted(owner, np.arange(len(texts) + 1))
            columns = [
                rows.column("node"),
                pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(elements)]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * PROFILE), pa.array(profile)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "elements", "profile"])

    return docs.select("node", "text").mapInArrow(pack, "node long, elements binary, profile array<int>")


def may_be_similar(threshold: float) -> Column:
    """False only for pairs less similar than ``threshold``: two texts share at most the lower count of each cell."""
    low, high = F.least("a_total", "b_total"), F.greatest("a_total", "b_total")
    shared = F.aggregate(F.zip_with("a_profile", "b_profile", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    return (low >= threshold * high - 1e-6) & (shared * (1 + threshold) >= (low + high) * threshold - 1e-6)


def unpacked(column: pa.Array) -> Iterator[np.ndarray]:
    """The packed arrays of a batch, in place."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] // 4
    elements = np.frombuffer(data, np.uint32) if data else np.empty(0, np.uint32)
    return (elements[i:j] for i, j in zip(ends, ends[1:], strict=False))


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of elements."""
    if not len(x) or not len(y):
        return 0.0
    small, large = (x, y) if len(x) < len(y) else (y, x)
    shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return shared / (len(x) + len(y) - shared)


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with their similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [similarity(x, y) for x, y in zip(unpacked(rows.column(2)), unpacked(rows.column(3)), strict=True)]
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(found, pa.float64())], ["a", "b", "similarity"])

    joined = pairs.select("a", "b").distinct()
    for side in ("a", "b"):
        joined = joined.join(sets.select(F.col("node").alias(side), F.col("elements").alias(f"{side}_elements")), side)
    rows = joined.select("a", "b", "a_elements", "b_elements")
    return rows.mapInArrow(compare, "a long, b long, similarity double")


def _outside_main(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per bucket its largest component, and the members that do not belong to it."""
    sizes = members.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("texts"))
    main = sizes.groupBy("band", "key").agg(F.max_by("component", F.struct("texts", "component")).alias("main"))
    return main, members.join(main, ["band", "key"]).filter("component <> main")


def linked_texts(nodes: DataFrame, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """node and component of every text that shares a band with another one.

    ``nodes`` has a row per different text: node, one of its documents, band keys.
    Comparing all texts of a band bucket with each other would grow with the
    square of its size.  Instead, every text is first compared with two texts of
    its bucket, and those outside the bucket's largest component then with a few
    texts inside it, round by round, which joins nearly all that belongs
    together.  What is still outside is compared with every text of the bucket
    that could be near enough, given the triangle inequality and the texts' profiles.
    """
    members = nodes.select("node", "doc_id", F.posexplode("keys").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    members = written(members.join(shared.drop("texts"), ["band", "key"]), "band-members")
    chosen = members.select("node", "doc_id").distinct()
    sets = written(weighted_sets(docs.join(chosen, ["node", "doc_id"]).dropDuplicates(["node"])), "weighted-sets")

    def chosen_by(seed: int) -> Column:
        return F.min_by("node", F.xxhash64("node", F.lit(seed)))

    def merged(components: DataFrame, links: DataFrame) -> DataFrame:
        """The components after adding links; only links between different components are followed."""
        for side in ("a", "b"):
            own = components.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
            links = links.join(own, side)
        between = links.filter("a_component <> b_component").select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
        joined = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("to"))
        found = components.join(joined, "component", "left")
        return written(found.select("node", F.coalesce("to", "component").alias("component")), "text-components")

    def regrouped(members: DataFrame, components: DataFrame) -> DataFrame:
        return written(members.drop("component").join(components, "node"), "band-members")

    pivots = members.groupBy("band", "key").agg(chosen_by(0).alias("pivot_0"), chosen_by(1).alias("pivot_1"))
    members = members.select("band", "key", "node").join(pivots, ["band", "key"])
    pairs = members.select(F.explode(F.array("pivot_0", "pivot_1")).alias("a"), F.col("node").alias("b")).filter("a <> b")
    near = written(compared(pairs, sets), "compared-texts")
    for k in range(2):
        own = near.select(F.col("a").alias(f"pivot_{k}"), F.col("b").alias("node"), (1 - F.col("similarity")).alias(f"distance_{k}"))
        members = members.join(own, [f"pivot_{k}", "node"], "left").drop(f"pivot_{k}")
        members = members.withColumn(f"distance_{k}", F.coalesce(f"distance_{k}", F.lit(0.0)))
    alone = chosen.select("node", F.col("node").alias("component"))
    components = merged(alone, near.filter(F.col("similarity") >= threshold).select("a", "b"))
    members = regrouped(members, components)

    for turn in range(PROBES):
        main, apart = _outside_main(members)
        inside = members.join(main, ["band", "key"]).filter("component = main").groupBy("band", "key")
        probes = inside.agg(F.array_distinct(F.array(*[chosen_by(2 + 4 * turn + i) for i in range(4)])).alias("probes"))
        pairs = apart.join(probes, ["band", "key"]).select(F.explode("probes").alias("a"), F.col("node").alias("b"))
        found = written(compared(pairs, sets), "compared-texts").filter(F.col("similarity") >= threshold).select("a", "b")
        if found.isEmpty():
            break
        components = merged(components, found)
        members = regrouped(members, components)

    _, apart = _outside_main(members)
    profiles = sets.select("node", "profile", F.aggregate("profile", F.lit(0), lambda x, y: x + y).alias("total"))
    open_ = members.join(apart.select("band", "key").distinct(), ["band", "key"], "left_semi")
    apart, members = apart.join(profiles, "node"), open_.join(profiles, "node")
    columns = ["node", "component", "distance_0", "distance_1", "profile", "total"]
    left = apart.select("band", "key", *[F.col(c).alias(f"a_{c}") for c in columns])
    right = members.select("band", "key", *[F.col(c).alias(f"b_{c}") for c in columns])
    pairs = left.join(right, ["band", "key"]).filter("a_component <> b_component")
    for k in range(2):
        pairs = pairs.filter(F.abs(F.col(f"a_distance_{k}") - F.col(f"b_distance_{k}")) <= 1 - threshold + 1e-6)
    pairs = pairs.filter(may_be_similar(threshold))
    pairs = pairs.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))
    last = written(compared(pairs, sets), "compared-texts").filter(F.col("similarity") >= threshold)
    return merged(components, last.select("a", "b"))


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, node and class_id (the smallest doc_id of its class) of every document."""
    weights = shingle_weights(docs)
    rows = written(sketches(docs, weights), "text-sketches")
    nodes = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    components = linked_texts(nodes, texts, threshold)
    placed = nodes.select("node", "doc_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = placed.join(first, "component").select("node", "class_id")
    found = rows.select("doc_id", "node").join(classes, "node", "left")
    return found.select("doc_id", "node", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest doc_id stays.

    Where several rows share that doc_id, one row of each of its texts stays; so
    does one row of each text that only documents without an id hold.
    """
    classes = duplicate_classes(docs, threshold)
    kept = classes.filter("doc_id <=> class_id").select("doc_id", "node").distinct()
    node = F.when(docs["text"].isNotNull(), F.xxhash64(docs["text"]))
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & node.eqNullSafe(kept["node"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate documents that every document belongs to, with its size."""
    classes = duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    sizes = classes.groupBy(F.col("class_id").alias("sized_id")).agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, F.expr("class_id <=> sized_id")).select("doc_id", "class_id", "class_size")
