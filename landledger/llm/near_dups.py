"""Near-duplicate groups by an exact Jaccard join with partition signatures.

A document's set holds the hashes of its word shingles.  Two sets of sizes a and b
with Jaccard similarity t or more differ in at most (a + b)(1 - t) / (1 + t) elements.
So, for each band of set sizes, the shingle domain is cut into more groups of parts
than such a pair can spoil: in one group at most one part differs, and the subset of
the remaining parts has the same content in both sets.  A signature is the hash of such
a subset.  Documents that share a signature are compared by their complete sets.

Neither the pairs of a signature nor the sets of its documents are listed.  First each
document meets the one before it.  A sketch of each set, counts of its elements by hash,
bounds what two sets can have in common, and only documents that can be similar by their
sketches are compared by their complete sets.  Where a signature's documents still belong
to different clusters of such documents, the sketches of all of them are compared.  Clusters
whose sets are not all linked yet are compared in blocks, as products of incidence matrices,
which put out one link for each document that joins a component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.graph import connected_components
from landledger.session import checkpoint_dir

#: Each size band reaches from one bound to this many times it.
BAND = 1.25
#: Groups of parts that are sure to agree up to one part, so that not all of these are empty.
SURE_GROUPS = 2
PARTS = 2
#: Sets in one block of a cluster and elements of them, on average, and columns of an incidence matrix.
BLOCK_SETS = 1 << 11
BLOCK_ELEMENTS = 1 << 16
COLUMNS = 1 << 10
#: Counts in the sketch of a small set, and elements for each from which on there are twice as many.
SKETCH = 256
COUNTED = 8
#: Slots of 64 bits in the filter of documents whose texts are read again.
SLOTS = 1 << 18
#: Texts whose signatures are packed at once, and signatures that meet in one task.
PACKED_TEXTS = 1 << 12
MET_SIGNATURES = 1 << 22


def _mix(z: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of ``text``, A-Z lower-cased.

    A text of fewer words is one shingle as a whole; an empty one has none.
    """
    found = (text or b"").lower().split()  # bytes: ASCII letters and white space only
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    total = np.zeros(len(found) - words + 1, np.uint64)
    for i in range(words):
        total = _mix(total + hashes[i : i + len(total)])
    return np.unique(total)


def _bands(size: int, similarity: float) -> Iterator[tuple[int, int]]:
    """The bands that a set of ``size`` joins, each with the most elements a similar pair differs in.

    A band also takes the smaller sets that are similar in size to its smallest one.
    """
    band, low = 0, 1
    while low <= size / similarity:
        high = max(low + 1, int(low * BAND))
        if size < high:
            yield band, int(2 * (high - 1) * (1 - similarity) / (1 + similarity) + 1e-9)
        band, low = band + 1, high


def _sure_groups(differ: int, similarity: float) -> int:
    """Groups to add for a band, more where so many parts would often leave some of them empty."""
    smallest = differ * (1 + similarity) / (2 * (1 - similarity)) * similarity / BAND
    parts = (differ // 2 + SURE_GROUPS) * PARTS
    return SURE_GROUPS + (differ // 4 if parts * math.exp(-smallest / parts) >= SURE_GROUPS else 0)


def signatures(elements: np.ndarray, similarity: float) -> np.ndarray:
    """Signatures of a set; sets of at least ``similarity`` that are not equal share one."""
    found = []
    for band, differ in _bands(len(elements), similarity):
        if not differ:
            continue  # only equal sets are similar here
        sure = _sure_groups(differ, similarity)
        groups, deal, empty = differ // 2 + sure, 0, sure
        # Two similar sets can agree in nothing but empty subsets only if both have as many
        # of them as are sure to agree; such sets are dealt out once more.
        while empty >= sure:
            part = (_mix(elements + np.uint64(deal)) % np.uint64(groups * PARTS)).astype(np.int64)
            order = np.argsort(part)
            part = part[order]
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            sums = np.zeros(groups * PARTS, np.uint64)
            sums[part[starts]] = np.add.reduceat(_mix(elements[order]), starts)
            sums = sums.reshape(groups, PARTS)
            rest = sums.sum(1, dtype=np.uint64)[:, None] - sums  # each group without one of its parts
            label = np.arange(groups * PARTS, dtype=np.uint64).reshape(groups, PARTS)
            label += np.uint64((band << 48) + (deal << 32))
            full = rest != 0
            found.append(_mix(rest[full] + _mix(label[full])))
            empty, deal = int((~full).sum()), deal + 1
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _node(elements: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty set."""
    return int(_mix(_mix(elements).sum(dtype=np.uint64, keepdims=True))[0].astype(np.int64)) if len(elements) else 0


Batches = Iterator[pa.RecordBatch]


def _sketch(elements: np.ndarray) -> bytes:
    """Numbers of elements by hash; two sketches differ in no more than their sets do.

    Large sets have more counts, as the counts of any two such sets would be nearly equal.
    """
    bins = SKETCH
    while len(elements) > COUNTED * bins:
        bins *= 2
    return np.minimum(np.bincount((_mix(elements) % np.uint64(bins)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _fold(counts: np.ndarray, bins: int) -> np.ndarray:
    """The sketches that the same sets have with only ``bins`` counts."""
    if counts.shape[-1] == bins:
        return counts
    return np.minimum(counts.reshape(*counts.shape[:-1], -1, bins).sum(-2), 255).astype(np.uint8)


def _folded(sketches: list[bytes], bins: int) -> np.ndarray:
    """Sketches of ``bins`` counts or more as rows of ``bins`` counts."""
    lengths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    found = np.empty((len(sketches), bins), np.uint8)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        found[at] = _fold(np.frombuffer(b"".join([sketches[i] for i in at]), np.uint8).reshape(-1, length), bins)
    return found


def _sizes(words: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.int64()),
                 pa.array(map(_sketch, sets), pa.binary())],
                ["doc_id", "n_shingles", "node", "sketch"],
            )

    return run


def _signed(words: int, similarity: float, buckets: int) -> Callable[[Batches], Batches]:
    """Signatures of some texts by ``bucket``: half of each signature, the place of its node, and the nodes.

    Packed like this a signature takes 6 bytes and not a row.  Two that agree in their bucket
    and half only cost a comparison.
    """

    def run(batches: Batches) -> Batches:
        for texts in (b.slice(i, PACKED_TEXTS).column("text") for b in batches for i in range(0, len(b), PACKED_TEXTS)):
            sets = {_node(s): s for s in (shingles(t, words) for t in texts.to_pylist())}
            signed = [signatures(s, similarity) for s in sets.values()]
            nodes = np.fromiter(sets, np.int64, len(sets))
            owner = np.repeat(np.arange(len(sets)), list(map(len, signed)))
            keys = np.concatenate([*signed, np.empty(0, np.uint64)])
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found = []
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else []:
                own, place = np.unique(owner[part], return_inverse=True)
                half = (keys[part] >> np.uint64(32)).astype(np.uint32)
                found.append((int(bucket[part[0]]), half.tobytes(), place.astype(np.uint16).tobytes(), nodes[own].tobytes()))
            columns = list(zip(*found)) or [()] * 4
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["bucket", "keys", "places", "nodes"])

    return run


def _met(rows: pa.Table) -> pa.Table:
    """``met, node, before`` for nodes that share a signature of a bucket, each with the one before it.

    ``met`` is the same number wherever the same nodes share a signature.
    """
    packed = zip(*(rows.column(c).to_pylist() for c in ("keys", "places", "nodes")))
    parts = [(np.frombuffer(k, np.uint32), np.frombuffer(n, np.int64)[np.frombuffer(p, np.uint16)]) for k, p, n in packed]
    keys, nodes = map(np.concatenate, zip(*parts))
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    fresh = np.r_[True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])]  # equal texts are one node
    keys, nodes = keys[fresh], nodes[fresh]
    same = keys[1:] == keys[:-1]
    shared = np.r_[False, same] | np.r_[same, False]
    keys, nodes, first = keys[shared], nodes[shared], ~np.r_[False, same][shared]
    starts = np.flatnonzero(first)
    if len(starts):
        met = _mix(np.add.reduceat(_mix(nodes.astype(np.uint64)), starts)).astype(np.int64)
        chosen = np.zeros(len(starts), bool)
        chosen[np.unique(met, return_index=True)[1]] = True
        counts = np.diff(np.r_[starts, len(nodes)])
        kept, met = np.repeat(chosen, counts), np.repeat(met, counts)
        before = pa.array(np.r_[0, nodes[:-1]][kept], mask=first[kept])
        nodes, met = nodes[kept], met[kept]
    else:
        met, before = nodes, pa.array([], pa.int64())
    return pa.table({"met": pa.array(met), "node": pa.array(nodes), "before": before})


def _sets(words: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            # Another text under a repeated id is not the one that was chosen.
            wanted = zip(batch.column("node").to_pylist(), batch.column("text").to_pylist())
            found = {n: s for n, s in ((n, shingles(t, words)) for n, t in wanted) if _node(s) == n}
            elements = pa.array([s.astype(np.int64) for s in found.values()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), elements], ["node", "elements"])

    return run


def _can_link(sizes: np.ndarray, apart: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets of so many elements together can be similar when their sketches are so far apart."""
    both = (sizes - apart) // 2
    return 1000 * both >= round(similarity * 1000) * (sizes - both)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    bins = min(a.shape[-1], b.shape[-1])
    a, b = _fold(a, bins), _fold(b, bins)
    return (np.maximum(a, b) - np.minimum(a, b)).sum(-1, dtype=np.int64)


def _near(similarity: float) -> Callable[[Batches], Batches]:
    """The pairs ``a, b`` whose sketches allow the similarity."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b"))
            bins = np.fromiter((min(len(i), len(j)) for i, j in zip(a, b)), np.int64, len(a))
            apart = np.zeros(len(a), np.int64)
            for n in np.unique(bins):
                at = np.flatnonzero(bins == n)
                apart[at] = _apart(*(_folded([side[i] for i in at], n) for side in (a, b)))
            yield batch.select(["a", "b"]).filter(pa.array(_can_link(batch.column("sizes").to_numpy(), apart, similarity)))

    return run


def _near_within(similarity: float) -> Callable[[Batches], Batches]:
    """Links between members of different clusters whose sketches allow the similarity, as few as join them."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            links = []
            for members in batch.column("members"):
                nodes, sizes, clusters = (members.values.field(c).to_numpy() for c in ("node", "n_shingles", "component"))
                sketches = members.values.field("sketch").to_pylist()
                bins = np.fromiter(map(len, sketches), np.int64, len(sketches))
                order = np.argsort(-bins, kind="stable")  # each set meets those with as many counts or more
                nodes, sizes, clusters, bins = nodes[order], sizes[order], clusters[order], bins[order]
                linked = np.zeros((len(nodes), len(nodes)), bool)
                for n in np.unique(bins):
                    own = np.flatnonzero(bins == n)
                    counts = _folded([sketches[i] for i in order[: own[-1] + 1]], n)
                    for i in own:
                        near = _can_link(sizes[:i] + sizes[i], _apart(counts[:i], counts[i]), similarity)
                        linked[i, :i] = linked[:i, i] = near & (clusters[:i] != clusters[i])
                links += _joined(linked, nodes)
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose complete sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("elements").alias("in_a"))
    right = sets.select(F.col("node").alias("b"), F.col("elements").alias("in_b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    per_mille = round(similarity * 1000)
    return pairs.join(left, "a").join(right, "b").filter(
        1000 * both >= per_mille * (F.size("in_a") + F.size("in_b") - both)
    ).select("a", "b")


def _joined(linked: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
    """One link for each node but the first of a component of the matrix ``linked``."""
    open_rows, links = linked.any(0), []
    for start in np.flatnonzero(open_rows):
        front = [start] if open_rows[start] else []
        open_rows[start] = False
        while len(front):
            front = np.flatnonzero(linked[front].any(0) & open_rows)
            open_rows[front] = False
            links += [(nodes[start], nodes[i]) for i in front]
    return links


def _forest(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links that join the similar sets of a block, one for each set but the first of a component."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["elements"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(rows)), sizes)
        _, element, seen = np.unique(np.concatenate(rows["elements"].tolist()), return_inverse=True, return_counts=True)
        column = np.cumsum(seen > 1) - 1  # an element of one set alone is in no intersection
        owner, element = owner[seen[element] > 1], column[element[seen[element] > 1]]
        order = np.argsort(element, kind="stable")
        owner, element = owner[order], element[order]
        both = np.zeros((len(rows), len(rows)), np.float32)
        for low in range(0, int((seen > 1).sum()), COLUMNS):
            at = slice(*np.searchsorted(element, [low, low + COLUMNS]))
            held = np.zeros((len(rows), COLUMNS), np.float32)
            held[owner[at], element[at] - low] = 1
            both += held @ held.T
        linked = 1000 * both >= round(similarity * 1000) * (sizes[:, None] + sizes - both)
        links = _joined(linked, rows["node"].to_numpy())
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def _links_within(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all similar sets of each ``cluster`` (column ``component``).

    A cluster is cut into blocks of bounded size, and every two blocks whose set sizes
    can match meet in a task of their own.
    """
    shares = sets.groupBy("component").agg(
        F.ceil(F.greatest(F.sum(F.size("elements")) / BLOCK_ELEMENTS, F.count("*") / BLOCK_SETS)).alias("shares")
    )
    band = F.floor(F.log(F.size("elements")) / F.lit(-math.log(similarity) + 1e-9))
    share = F.pmod(F.xxhash64("node"), F.col("shares"))
    return (
        sets.join(shares, "component")
        .select("component", "node", "elements", share.alias("own"), F.explode(F.array(band, band - 1)).alias("band"), "shares")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
        .select("component", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "elements")
        .repartition("component", "band", "i", "j")  # or one task has all blocks of a cluster
        .groupBy("component", "band", "i", "j").applyInPandas(_forest(similarity), "a long, b long")
    )


def _likely(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``doc_id`` is not among the chosen ones.

    Each chosen id sets one bit of a filter, whose size is bounded, so that the texts need
    not be shuffled to find out.
    """
    spread = F.xxhash64("doc_id")
    slot, bit = F.pmod(spread, F.lit(SLOTS)), F.pmod(F.floor(spread / SLOTS), F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = chosen.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    return texts.join(F.broadcast(bits), slot == F.col("_slot")).filter(F.col("_bits").bitwiseAND(mask) != 0).select(*texts.columns)


def _near_between(met: DataFrame, known: DataFrame, clusters: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` by sketches between the clusters of three or more nodes that share a signature.

    Very many such nodes are cut into blocks, and every two blocks meet in a row of their own.
    """
    members = met.select("met", "node").join(clusters, "node")
    split = members.groupBy("met").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
    ).filter("low < high and n > 2").select("met", F.ceil(F.col("n") / BLOCK_SETS).alias("shares"))
    return (
        members.join(split, "met").join(known.select("node", "n_shingles", "sketch"), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("shares")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
        .groupBy("met", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list(F.struct("node", "n_shingles", "component", "sketch")).alias("members"))
        .select("members").mapInArrow(_near_within(similarity), "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    Documents link when the Jaccard similarity of their shingle sets is ``similarity``
    (thousandths count) or more; ``component_id`` is the smallest id that links reach.
    Documents without words, null texts included, link with nothing.  Sets are known by
    64-bit hashes.  Rows that repeat an id share its smallest component.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(_sizes(words), f"doc_id {kind}, n_shingles long, node long, sketch binary").checkpoint()

    # A set has about as many signatures as elements, or fewer.
    buckets = (rows.agg(F.sum("n_shingles")).first()[0] or 0) // MET_SIGNATURES + 1
    met = texts.select("text").mapInArrow(
        _signed(words, similarity, buckets), "bucket long, keys binary, places binary, nodes binary"
    ).groupBy("bucket").applyInArrow(_met, "met long, node long, before long").distinct().checkpoint()
    known = rows.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    ).join(met.select("node").distinct(), "node").checkpoint()

    side = lambda c: known.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    near = met.filter("before is not null").select(F.col("before").alias("a"), F.col("node").alias("b")).distinct().join(
        side("a"), "a").join(side("b"), "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "sketch_a", "sketch_b"
    ).mapInArrow(_near(similarity), "a long, b long").checkpoint()
    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("node"))
    clusters = connected_components(near, known.select("node")).checkpoint()
    more = _near_between(met, known, clusters, similarity).checkpoint()
    if not more.isEmpty():
        near_all = near.unionByName(more)
        clusters = connected_components(near_all, ends(near_all)).checkpoint()

    chosen = known.select("node", "doc_id").join(ends(near.unionByName(more)).distinct(), "node")
    chosen = chosen.checkpoint()
    sets = _likely(texts, chosen).join(chosen, "doc_id").select("node", "text").mapInArrow(
        _sets(words), "node long, elements array<long>").checkpoint()
    links = _similar(near, sets, similarity).checkpoint()
    labels = connected_components(links, sets.select("node")).checkpoint()

    # Clusters whose sets are still in different components.
    split = clusters.join(labels.withColumnRenamed("component", "label"), "node").groupBy("component").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")
    ).filter("low < high and n > 2").select("component")
    apart = clusters.join(split, "component").checkpoint()
    if not apart.isEmpty():
        links = links.unionByName(_links_within(sets.join(apart, "node"), similarity))
        labels = connected_components(links, sets.select("node"))

    group = F.when(F.col("n_shingles") == 0, None).otherwise(F.coalesce("component", "node"))
    grouped = rows.join(labels, "node", "left").select("doc_id", "n_shingles", group.alias("group"))
    first = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )
