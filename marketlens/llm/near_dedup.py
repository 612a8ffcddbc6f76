"""Near-duplicate documents: sketches find candidates, full sets confirm them.

Documents are sets of word shingles.  Equal sets are folded first.  A fast
similarity sketch of each set is cut into bands, and documents that share a
band are candidates.  Bands are opened in a few rounds, and later ones only
where documents still lie in different components.  Every link is confirmed on
whole shingle sets, without ever forming all pairs of a large group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed
from marketlens.llm.components import connected_components
from marketlens.llm.words import LOWER, mix, run_hashes, split_words, text_slices

# A pair at a similarity of 0.8 shares one of 40 bands of 6 coordinates but for
# about one in 200,000 times; at 0.85, one in 160 million.
BANDS, ROWS = 40, 6
# Bands that have been opened after each round.
ROUNDS = (4, BANDS)
# Groups up to this many documents are compared pair by pair inside one task, in
# matrices of some 16 MB.
SMALL = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``width``-word shingles: (text of each, hash), ordered by both.

    A text of fewer words has its whole sequence as only shingle; one without
    words has none.
    """
    words = split_words(texts, fold=LOWER)
    h, n = words.hashes(), words.counts()
    row = np.repeat(np.arange(len(n)), n)
    runs = run_hashes(h, width)
    inside = row[:len(runs)] == row[width - 1:] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < width))
    whole = [run_hashes(h[words.first[r]:words.first[r + 1]], n[r])[0] for r in short]
    row = np.concatenate([row[:len(runs)][inside], short])
    h = np.concatenate([runs[inside], np.array(whole, np.uint64) + np.uint64(1)])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return row[new], h[new]


def similarity_sketch(row: np.ndarray, h: np.ndarray, n: int, size: int) -> np.ndarray:
    """Sketches of ``n`` sets with ``size`` coordinates each.

    In each round every element falls into one hashed bin, and the smallest
    value fills a bin that is still empty.  After ``size`` rounds the bins are
    served in turn, so each one fills.  Two sets agree in a coordinate with a
    probability equal to their similarity, with little spread between them.
    """
    out = np.zeros((n, size), np.uint64)
    empty = np.ones((n, size), bool)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for i in range(2 * size):
        if not len(h):
            break
        value = mix(h + np.uint64((i + 1) * 0xD1B54A32D192ED03 % (1 << 64))) | np.uint64(1)
        at = (value >> np.uint64(20)) % np.uint64(size) if i < size else np.full(len(h), i - size)
        low = np.full(n * size, top)
        np.minimum.at(low, row * size + at.astype(np.int64), value)
        low = low.reshape(n, size)
        new = empty & (low != top)
        out[new] = low[new]
        empty &= ~new
        if i < 2 or i % 8 == 0:
            left = empty.any(1)[row]
            row, h = row[left], h[left]
    return out


def _signatures(width: int):
    def run(batches):
        for batch in text_slices(batches, size=1 << 20):
            n = batch.num_rows
            row, h = shingle_sets(batch.column("text"), width)
            edges = np.searchsorted(row, np.arange(n + 1))
            spread = np.concatenate([[np.uint64(0)], np.cumsum(mix(h + np.uint64(7)))])
            key = (spread[edges[1:]] - spread[edges[:-1]]).view(np.int64)
            sketch = similarity_sketch(row, h, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for j in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + sketch[:, :, j])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(edges)), pa.array(key),
                pa.array(bands[:, 0].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()),
                                         pa.array(bands.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "set_key", "set_check", "bands"])
    return run


def _sets(width: int):
    def run(batches):
        for batch in text_slices(batches, size=1 << 20):
            row, h = shingle_sets(batch.column("text"), width)
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(edges)),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(h.view(np.int64)))],
                ["id", "n", "s"])
    return run


def _linked(n_a, n_b, difference, percent: int):
    """Similarity of at least ``percent``, from sizes and symmetric difference."""
    return 100 * (n_a + n_b - difference) >= percent * (n_a + n_b + difference)


def _link_small(percent: int):
    """Links that connect the similar documents of one small group."""
    def run(table: pa.Table) -> pa.Table:
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        s = table["s"].combine_chunks()
        sizes = np.diff(s.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, at, count = np.unique(s.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Only what several sets hold can be shared.
        at, owner = at[count[at] > 1], owner[count[at] > 1]
        order = np.argsort(at, kind="stable")
        at, owner = np.cumsum(np.diff(at[order], prepend=-1) > 0) - 1, owner[order]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        for a in range(0, int(at.max(initial=-1)) + 1, 8192):
            lo, hi = np.searchsorted(at, [a, a + 8192])
            block = np.zeros((len(ids), int(at[hi - 1]) - a + 1), np.float32)
            block[owner[lo:hi], at[lo:hi] - a] = 1
            shared += block @ block.T
        sizes, n = sizes.astype(np.int32), n.astype(np.int32)
        apart = sizes[:, None] + sizes[None, :] - 2 * np.rint(shared).astype(np.int32)
        near = _linked(n[:, None], n[None, :], apart, percent)
        # Each set hangs right under the smallest id that links lead to.
        root = np.full(len(ids), -1)
        for first in np.argsort(ids):
            front = np.array([first]) if root[first] < 0 else np.zeros(0, int)
            while len(front):
                root[front] = first
                front = np.flatnonzero(near[front].any(0) & (root < 0))
        return pa.table({"a": ids, "b": ids[root]}).filter(pa.array(root != np.arange(len(ids))))
    return run


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add what ``groups`` (g, ...) say of each row's group; a large group is met in many tasks."""
    shares = F.expr(f"m div {SMALL} + 1")
    keyed = rows.withColumn("share", F.pmod(F.xxhash64("id"), shares))
    spread = groups.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    return keyed.join(spread.drop("m"), ["g", "share"], "left").drop("share")


def _split_large(groups: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of large groups (g, m, id, c, n, s), and smaller groups for what they miss.

    Every set is replaced by its difference from a centre, the shingles that
    most of about 64 members have, which leaves the differences between sets
    unchanged, whatever the centre is.  Two linked sets
    whose own differences have nothing in common are both linked to the set
    nearest to the centre, so one comparison per document finds those.  Any
    other linked pair shares a difference, among its rarest few; documents
    meet there again, in groups of about half the size or less, but only where
    their components ``c`` still differ.
    """
    some = groups.filter("pmod(xxhash64(id), m) < 64")
    common = (some.select("g", "m", F.explode("s").alias("x")).groupBy("g", "m", "x")
              .agg(F.count("*").alias("k")).join(some.groupBy("g").agg(F.count("*").alias("of")), "g")
              .filter("2 * k > of").groupBy("g", "m").agg(F.collect_list("x").alias("common")))
    centre = F.coalesce("common", F.array().cast("array<long>"))
    parts = checkpointed(_with_group(groups, common).select(
        "g", "m", "id", "c", "n", F.concat(F.array_except("s", centre), F.array_except(centre, "s")).alias("s")))
    reach = (100 - percent) / (100 + percent)
    nearest = parts.groupBy("g", "m").agg(F.min_by(
        F.struct("id", "c", "n", "s"), F.struct(F.size("s") - reach * F.col("n"), "id")).alias("hub"))
    apart = F.size("s") + F.size("hub.s") - 2 * F.size(F.array_intersect("s", "hub.s"))
    met = checkpointed(_with_group(parts, nearest).withColumn(
        "near", _linked(F.col("n"), F.col("hub.n"), apart, percent)).select(
        "g", "id", "n", "s", "near", F.col("hub.id").alias("hub"),
        F.when(F.col("near"), F.col("hub.c")).otherwise(F.col("c")).alias("c")))
    links = met.filter("near AND id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    each = met.select("g", "id", "n", "c", F.size("s").alias("d"), F.explode("s").alias("x"))
    places = each.groupBy("g", "x").agg(
        F.count("*").alias("m"), F.min("c").alias("lo"), F.max("c").alias("hi")).filter("lo < hi").drop("lo", "hi")
    # Whole numbers, as a rounded fraction would lose links at exactly ``percent``.
    most = F.expr(f"n * {100 - percent} div {percent} + 1")
    by_rarity = F.sort_array(F.collect_list(F.struct("m", "x")))
    prefix = each.join(places, ["g", "x"]).groupBy("g", "id", "n", "d").agg(by_rarity.alias("p")).select(
        "g", "id", F.explode(F.slice("p", 1, F.greatest(
            most - (F.col("d") - F.size("p")), F.lit(0)).cast("int"))).alias("p"))
    smaller = prefix.join(met, ["g", "id"]).select(
        F.xxhash64("g", "p.x").alias("g"), "p.m", "id", "c", "n", "s")
    return links, smaller


def _confirmed_links(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar within groups (g, m, id, c, n, s).

    ``m`` is the group's size or more, and ``c`` the component found so far.
    """
    found = []
    while True:
        groups = checkpointed(groups)
        found.append(groups.filter(F.col("m") <= SMALL).groupBy("g").applyInArrow(
            _link_small(percent), "a long, b long"))
        large = groups.filter(F.col("m") > SMALL)
        if large.isEmpty():
            break
        links, groups = _split_large(large, percent)
        found.append(links)
    out = found[0]
    for links in found[1:]:
        out = out.union(links)
    return out


def _components(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, component) of the linked ones among ``classes`` (id, bands)."""
    bands = classes.select("id", F.posexplode("bands").alias("i", "g"))
    shared = bands.groupBy("g").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b")
    members = checkpointed(bands.join(shared, "g", "left_semi"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        members.select("id").distinct(), "id")
    sets = checkpointed(texts.mapInArrow(_sets(width), "id long, n long, s array<long>"))
    found = members.select("id", F.col("id").alias("component")).limit(0)
    for start, end in zip((0, *ROUNDS), ROUNDS):
        now = members.filter(F.col("i").between(start, end - 1)).join(found, "id", "left").select(
            "g", "id", F.coalesce("component", "id").alias("c"))
        # Bands with the same members need to be opened once.
        opened = now.groupBy("g").agg(
            F.count("*").alias("m"), F.min("c").alias("lo"), F.max("c").alias("hi"),
            F.bit_xor(F.xxhash64("id")).alias("who")).filter("lo < hi").groupBy("who", "m").agg(
            F.min("g").alias("g")).select("g", "m")
        links = _confirmed_links(now.join(opened, "g").join(sets, "id").select(
            "g", "m", "id", "c", "n", "s"), percent)
        found = connected_components(links.union(found.select("id", "component")))
    return found


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` or more.

    Two documents are linked when their sets of distinct ``width``-word
    shingles, in small letters, have an intersection of at least ``percent``
    percent of their union.  ``docs`` needs an integer doc_id and text.

    Returns per row doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (it is that one).  Null, empty and wordless texts
    have no shingles and no links.  Rows without doc_id are kept and linked
    with nothing, and other columns are not read.
    """
    signed = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, set_key long, set_check long, bands array<long>"))
    key = ["n_shingles", "set_key", "set_check"]
    classes = checkpointed(signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key).agg(
        F.min("doc_id").alias("id"), F.min("bands").alias("bands")))
    components = _components(docs, classes, width, percent)
    found = classes.join(components, "id", "left").select(
        *key, F.coalesce("component", "id").alias("component_id"))
    return signed.join(found, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
