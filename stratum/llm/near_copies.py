"""Exact join of texts by the Jaccard similarity of their word shingles, with signature trees.

Texts with equal shingle sets are one. The sets of two similar texts differ in few
shingles; split by hash into more segments than that, some segment is the same in
both. Texts that share segments, directly or through others, form groups, and no
similar pair lies across groups. Within a group, a tree holds the texts: every node
has the OR of their bitmaps and their range of sizes. A traversal of the tree with
itself drops pairs of nodes whose texts can't overlap enough, or are linked already,
and compares the texts of the pairs that stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.common import ready, small_side, stored
from stratum.llm.components import connected_components

SPREAD = 1.3  # sizes of a class lie within this factor
SLACK = 1.2  # segments for each one that is needed, so that those of few shingles can be left out
GROUP_ROWS = 2000
BITMAP_BITS = 4096
PAIRS_AT_ONCE = 4096
MIX, FINISH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ values >> np.uint64(32)) * FINISH
    return values ^ values >> np.uint64(29)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The hashes of a text's different shingles in order.

    Words lie between ASCII white space and are compared without the case of A to Z.
    With fewer words than ``width``, they are one shingle together.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        joined = mixed(joined * MIX + hashes[at:len(hashes) - width + 1 + at])
    return np.unique(joined)


def size_classes(size: int, threshold: float) -> Iterator[tuple[int, int]]:
    """Number and largest size of the classes in which a set may find a partner that is not larger."""
    if not size:
        return
    smallest = int(np.ceil(threshold * size - 1e-9))
    first = int(np.log(max(smallest, 1)) / np.log(SPREAD) - 1e-9)
    for number in range(first, int(np.log(size) / np.log(SPREAD) + 1e-9) + 2):
        low, high = SPREAD**number, SPREAD ** (number + 1)
        if np.floor(high) >= smallest and low <= size + 1e-9:
            yield number, int(np.floor(high))


def segment_keys(items: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of a set's segments; two similar but different sets have one in common.

    At most ``differ`` shingles are in one set only, so all but ``differ`` segments are
    equal. Of the segments in one order for all sets, the first ``differ + 1`` are enough
    then. Those with the most shingles come first, as they say the most.
    """
    keys = [np.zeros(0, np.uint64)]
    for number, largest in size_classes(len(items), threshold):
        differ = int(np.floor(largest * (1 - threshold) / threshold + 1e-9))
        if not differ:
            continue  # only equal sets are similar
        segments = int(np.ceil((differ + 1) * SLACK))
        edges = np.searchsorted((items >> np.uint64(32)).astype(np.int64), (np.arange(segments + 1) * 2**32) // segments)
        sizes = np.diff(edges)
        sums = np.cumsum(np.concatenate([np.zeros(1, np.uint64), mixed(items)]), dtype=np.uint64)
        found = mixed((sums[edges[1:]] - sums[edges[:-1]]) * MIX + sizes.astype(np.uint64))
        found = mixed(found + np.arange(segments, dtype=np.uint64) * MIX + np.uint64(number))
        keys.append(found[np.lexsort((found, -sizes))[:differ + 1]])
    return np.concatenate(keys)


def rarest_shared(members: DataFrame, threshold: float) -> DataFrame:
    """The shingles by which a set can be found by similar ones, among its rarest.

    ``members`` has a row for every shingle of every set (node, n_shingles, shingle). Similar sets have
    ``threshold`` of the larger one in common. So, with all shingles in one order, both have one of these among
    their first ``n_shingles * (1 - threshold) + 1``. The rarest come first: those of one set
    alone take up places, but lead nowhere.
    """
    shared = members.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy("sets", "shingle"))
    alone = F.col("n_shingles") - F.count("*").over(Window.partitionBy("node"))
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * threshold - 1e-9) + 1
    return shared.withColumn("place", place + alone).where(F.col("place") <= first).select("node", "shingle")


class SignatureTree:
    """A binary tree over shingle sets; texts with common small hashes stand near each other."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, threshold: float):
        self.threshold = threshold
        order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
        self.sets, self.order = [sets[i] for i in order], np.array(order)
        self.parent = {int(x): int(x) for x in labels}
        self.labels = labels[order]
        width = 1 << max(len(sets) - 1, 0).bit_length()
        bits = np.zeros((width, BITMAP_BITS), bool)
        for at, items in enumerate(self.sets):
            bits[at, (items % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
        sizes = np.zeros(width, np.int64)
        sizes[:len(sets)] = [len(x) for x in self.sets]
        absent = np.arange(width) >= len(sets)
        # Several shingles may share a bit: ``hidden`` is the most by which a text's shingles exceed its bits.
        level = (np.packbits(bits, axis=1).view(np.uint64), np.where(absent, 1 << 60, sizes), sizes, sizes - bits.sum(axis=1))
        # The shingles as places in one list, where those of a text can be marked.
        numbers = np.unique(np.concatenate(self.sets), return_inverse=True)[1]
        self.marked, self.sizes = np.zeros(len(numbers), bool), sizes
        self.items = np.split(numbers, np.cumsum(sizes[:len(sets)])[:-1])
        self.levels = [level]
        while len(level[0]) > 1:
            even, odd = [x[::2] for x in level], [x[1::2] for x in level]
            level = (even[0] | odd[0], np.minimum(even[1], odd[1]), np.maximum(even[2], odd[2]), np.maximum(even[3], odd[3]))
            self.levels.append(level)
        self.relabel()

    def find(self, label: int) -> int:
        while self.parent[label] != label:
            self.parent[label] = label = self.parent[self.parent[label]]
        return label

    def relabel(self) -> None:
        """Note for every node which component all its texts belong to, or -1."""
        level = np.full(len(self.levels[0][0]), -1)
        level[:len(self.sets)] = [self.find(int(x)) for x in self.labels]
        self.component = [level]
        while len(level) > 1:
            level = np.where(level[::2] == level[1::2], level[::2], -1)
            self.component.append(level)

    def similar(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of places whose texts are similar. Each text of ``a`` is compared with all of its partners at once."""
        stay = np.zeros(len(a), bool)
        order = np.argsort(a, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else ():
            one, sizes = self.items[a[at[0]]], self.sizes[b[at]]
            self.marked[one] = True
            common = np.add.reduceat(self.marked[np.concatenate([self.items[i] for i in b[at]])], np.cumsum(sizes) - sizes, dtype=np.int64)
            self.marked[one] = False
            stay[at] = common >= self.threshold * (len(one) + sizes - common) - 1e-9
        return a[stay], b[stay]

    def linked(self, a: int, b: int) -> bool:
        """Make the components of two similar texts one; whether they were apart."""
        one, two = self.find(int(self.labels[a])), self.find(int(self.labels[b]))
        self.parent[one] = two
        return one != two

    def links(self) -> Iterator[tuple[int, int]]:
        """Similar pairs that connect all texts which similar pairs connect."""
        places = np.arange(len(self.sets))
        for one, two in zip(*self.similar(places[:-1], places[1:])):  # neighbours first: what they link need not be compared again
            if self.linked(one, two):
                yield int(self.order[one]), int(self.order[two])
        self.relabel()
        root = np.zeros(1, np.int64)
        waiting = [(len(self.levels) - 1, root, root)]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                waiting.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            bitmap, least, most, hidden = self.levels[level]
            component = self.component[level]
            # Similar sets share this part of the larger one, and of both sizes together.
            needed = np.maximum(self.threshold * np.maximum(least[a], least[b]),
                                self.threshold / (1 + self.threshold) * (least[a] + least[b])) - 1e-6
            stay = ((component[a] != component[b]) | (component[a] < 0)) & (np.minimum(most[a], most[b]) >= needed)
            a, b, needed = a[stay], b[stay], needed[stay]
            overlap = np.bitwise_count(bitmap[a] & bitmap[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            a, b = a[overlap >= needed], b[overlap >= needed]
            if level:
                pairs = np.concatenate([np.stack([2 * a + i, 2 * b + j], 1) for i in (0, 1) for j in (0, 1)])
                pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
                if len(pairs):
                    waiting.append((level - 1, pairs[:, 0], pairs[:, 1]))
                continue
            new = False
            for one, two in zip(*self.similar(a[a != b], b[a != b])):
                if self.linked(one, two):
                    new = True
                    yield int(self.order[one]), int(self.order[two])
            if new:
                self.relabel()


def tree_links(members: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between the members of each task (task, node, label), whose texts are looked up by node.

    Members with one label are connected already. Each label (a) that similar texts connect
    with a smaller one is linked to the smallest of these (b).
    """

    def search(table: pa.Table) -> pa.Table:
        sets = [shingles(t, width) for t in table["text"].to_pylist()]
        tree = SignatureTree(sets, table["label"].to_numpy(), threshold)
        for _ in tree.links():
            pass
        smallest: dict[int, int] = {}
        for label in sorted(tree.parent):
            smallest.setdefault(tree.find(label), label)
        pairs = [(label, smallest[tree.find(label)]) for label in tree.parent if smallest[tree.find(label)] != label]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Texts only move to their tasks, not for the look-up too, while the list of members is short.
    return (texts.join(small_side(stored(members), 1_000_000), "node").select("task", "node", "label", "text")
            .groupBy("task").applyInArrow(search, "a bigint, b bigint"))


def group_links(groups: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between similar texts of the same group (node, component, n_shingles), by tasks of bounded size.

    Small groups share tasks. A large one is cut into parts by size of the sets, each
    with a tree of its own. Then the largest components of its parts are compared, and
    last the texts outside the group's largest component with all parts whose sizes
    allow it. A group of copies of one text is done after the second step, so its work
    grows with its size only.
    """
    by_size = Window.partitionBy("component").orderBy("n_shingles", "node")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    rows = stored(groups.join(sizes, "component").select(
        "node", F.col("component").alias("of"), "n_shingles", (F.col("size") > GROUP_ROWS).alias("large"),
        F.floor(F.row_number().over(by_size) / GROUP_ROWS).alias("part")))
    tasks = rows.where("not large").count() * 2 // GROUP_ROWS + 1
    task = F.when(F.col("large"), F.xxhash64("of", "part")).otherwise(F.xxhash64(F.pmod(F.xxhash64("of"), F.lit(tasks))))
    members = rows.select(task.alias("task"), "node", F.col("node").alias("label"))
    links = stored(tree_links(members, texts, width, threshold))
    large = stored(rows.where("large").drop("large"))
    if large.isEmpty():
        return links

    def relabelled(rows: DataFrame, links: DataFrame) -> DataFrame:
        return stored(rows.join(links, F.col("label") == F.col("a"), "left").withColumn("label", F.coalesce("b", "label")).drop("a", "b"))

    parts = relabelled(large.withColumn("label", F.col("node")), links)
    main = (parts.groupBy("of", "part", "label").agg(F.count("*").alias("size"))
            .groupBy("of", "part").agg(F.max_by("label", F.struct("size", "label")).alias("node")))
    heads = main.select(F.xxhash64("of").alias("task"), "node", F.col("node").alias("label"))
    between = stored(tree_links(heads, texts, width, threshold))
    links, parts = links.union(between), relabelled(parts, between)

    largest = (parts.groupBy("of", "label").agg(F.count("*").alias("size"))
               .groupBy("of").agg(F.max_by("label", F.struct("size", "label")).alias("largest")))
    others = parts.join(largest, "of").where("label != largest")
    ranges = lambda rows, name: rows.groupBy("of", F.col("part").alias(name)).agg(
        F.min("n_shingles").alias(f"{name}_least"), F.max("n_shingles").alias(f"{name}_most"))
    meetings = stored(ranges(others, "a").join(ranges(parts, "b"), "of").where(
        (F.col("b_least") * threshold <= F.col("a_most")) & (F.col("a_least") * threshold <= F.col("b_most")))
        .select("of", "a", "b", F.xxhash64("of", "a", "b").alias("task")))
    outside = others.join(meetings, (others["of"] == meetings["of"]) & (others["part"] == meetings["a"])).select("task", "node", "label")
    inside = parts.join(meetings, (parts["of"] == meetings["of"]) & (parts["part"] == meetings["b"])).select("task", "node", "label")
    return stored(links.union(tree_links(outside.union(inside).distinct(), texts, width, threshold)))


SIGNATURE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType())])


def link_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                     threshold: float = 0.8) -> DataFrame:
    """Each row's number of different shingles and its component of near copies.

    Returns ``key``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest key
    that links reach, the row's own included) and ``first`` (true for one row of each
    component, one with the smallest key). Two texts are linked if their shingle sets have a Jaccard similarity of
    ``threshold`` or more. A text without words has no shingles and links with nothing.
    Repeated rows, also with equal keys, are rows of their own; a null key is the
    smallest only where there is no other. Sets and shingles are told apart by 64-bit hashes.
    """
    ready(df.sparkSession)

    @F.arrow_udf(SIGNATURE)
    def signature(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sets = [shingles(t, width) for t in batch.to_pylist()]
            nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            yield pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes)], ["n_shingles", "node"])

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def segments(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            keys = [segment_keys(shingles(t, width), threshold) for t in batch.to_pylist()]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def all_shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shingles(t, width).view(np.int64) for t in batch.to_pylist()], pa.list_(pa.int64()))

    def connected(keys: DataFrame, key: str) -> DataFrame:
        """Nodes with a common key lead to the first of them; so connected, they form groups."""
        first = F.first("node").over(Window.partitionBy(key).orderBy("node"))
        return stored(connected_components(keys.select(F.col("node").alias("a"), first.alias("b")).where("a != b")))

    def texts_of(nodes: DataFrame) -> DataFrame:
        """Node and text of the first row with each set. Texts only move where the list is too long for a broadcast."""
        same = F.col("key").eqNullSafe(F.col("_key")) & (F.xxhash64("text") == F.col("_hash"))
        return (df.select(F.col(key).alias("key"), F.col(text).alias("text"))
                .join(small_side(nodes.select("node", F.col("least").alias("_key"), F.col("text_hash").alias("_hash")), 1_000_000), same)
                .select("node", "text"))

    text_hash = F.xxhash64(F.col(text))
    rows = stored(df.select(F.col(key).alias("key"), text_hash.alias("text_hash"), signature(F.col(text)).alias("s"))
                  .select("key", "text_hash", "s.*", F.monotonically_increasing_id().alias("row")))
    first_row = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash", "row", "n_shingles"))
    sets = stored(rows.where("n_shingles > 0").groupBy("node").agg(first_row.alias("f"))
                  .select("node", F.col("f.key").alias("least"), "f.text_hash", "f.row", "f.n_shingles"))

    groups = connected(texts_of(sets).select("node", F.explode(segments("text")).alias("segment")), "segment")
    texts = stored(texts_of(stored(sets.join(groups.select("node"), "node"))).dropDuplicates(["node"]))
    large = stored(groups.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > GROUP_ROWS).select("component"))
    if not large.isEmpty():
        members = groups.join(large, "component", "left_semi").join(sets.select("node", "n_shingles"), "node").join(texts, "node")
        parts = connected(rarest_shared(members.select("node", "n_shingles", F.explode(all_shingles("text")).alias("shingle")), threshold), "shingle")
        groups = groups.join(large, "component", "left_anti").unionByName(parts)
    groups = groups.join(sets.select("node", "n_shingles"), "node")
    found = connected_components(group_links(groups, texts, width, threshold))

    named = stored(sets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = F.min(F.struct(F.col("least").isNull().alias("no_key"), "least", "row"))
    least = (named.groupBy("component").agg(lowest.alias("l"))
             .select("component", F.col("l.least").alias("component_id"), F.col("l.row").alias("first_row")))
    components = stored(named.join(least, "component").select("node", "component_id", "first_row"))
    return (rows.join(components, "node", "left")
            .select(F.col("key").alias(key), "text_hash", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
                    F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("first")))
