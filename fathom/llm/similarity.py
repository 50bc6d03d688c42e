"""Groups of near-equal documents: an exact Jaccard join in the metric space of word-shingle sets.

``1 - Jaccard`` is a metric, so distances to a few pivot sets limit which pairs can be close.  Most
sets of a corpus share nothing and are at distance 1 from any pivot; they are taken out first by
exact bounds, and pivots work where sets do overlap:

1. sets that are equal count once;
2. a set with a partner shares at least ``threshold`` of its shingles with other sets.  A fixed part
   of the hash space already disproves that for nearly every document;
3. two close sets share a shingle among the rarest ones of each, so every such shingle makes a region
   of sets, and no close pair lies outside all regions;
4. each region takes its most typical set as a pivot and measures the others' distances to it.  Sets
   close to the pivot are linked through it.  By the triangle inequality, two others can only be
   close if their distances to the pivot differ by no more than the allowed distance;
5. where such a pair is not connected yet, the region goes on with a pivot made of what most of its
   members have.  Sets that share nothing else are compared only if their distances to it allow a link,
   and the others meet in smaller regions, until none is left.

The documents of a group are those that links connect.  No step lists all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.arrays import U64, Words, inside, mix, signed, text_blocks, windows
from fathom.llm.tables import distinct_texts, documents, stored, temporary

#: Part of the hash space that the first bound looks at.
FIRST_PART = 0.4

#: About how many shingles of the first bound are compared at once.
SLICE = 2_000_000

#: Distances are whole numbers of this part, rounded down.
UNIT = 1_000_000_000


def shingle_sets(texts: DataFrame, words: int, part: float) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the whole set, and ``shingles`` in the lowest ``part`` of the hash space.

    Shingles are runs of ``words`` lower-cased words (A-Z); a shorter text is one shingle as a whole.
    """
    limit = U64(min(int(part * 2**64), 2**64 - 1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                found = Words(data, offsets, lower=True)
                rows = np.arange(end - first)
                codes = windows(found.codes, words)
                at = np.flatnonzero(inside(found.bounds, words, len(codes)))
                owner, codes = np.repeat(rows, np.maximum(np.diff(found.bounds) - words + 1, 0)), codes[at]
                sizes = np.diff(found.bounds)
                for k in np.flatnonzero((sizes > 0) & (sizes < words)):
                    whole = windows(found.codes[found.bounds[k]:found.bounds[k + 1]], int(sizes[k])) + U64(sizes[k])
                    owner, codes = np.append(owner, k), np.append(codes, mix(whole))
                order = np.lexsort((codes, owner))
                owner, codes = owner[order], codes[order]
                new = np.ones(len(codes), bool)
                new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
                owner, codes = owner[new], codes[new]
                total = np.concatenate(([0], np.cumsum(mix(codes), dtype=U64)))
                bounds = np.searchsorted(owner, np.arange(end - first + 1))
                low = codes <= limit
                ends = np.concatenate(([0], np.cumsum(low)))[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.diff(bounds)), pa.array(signed(total[bounds[1:]] - total[bounds[:-1]])),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(signed(codes[low])))],
                    ["doc_id", "n_shingles", "digest", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(sets, "doc_id long, n_shingles long, digest long, shingles array<long>")


def _owners(places: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place once, in order, with the set that has it, or 0 if several sets do."""
    order = np.argsort(places)
    places, digests = places[order], digests[order]
    first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    least = np.minimum.reduceat(digests, first)
    return places[first], np.where(least == np.maximum.reduceat(digests, first), least, 0)


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Runs of ``values`` between neighbouring ``cuts``, each as the bytes of one row."""
    ends = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, ends, pa.py_buffer(values)])


def _alone(firsts: DataFrame, part: float, slices: int) -> DataFrame:
    """``(digest, alone)``: how many of a set's ``shingles``, all in the lowest ``part`` of the hash space, no other set has.

    That part is cut into ``slices``, and each is compared by itself.  Inside a slice 32 bits stand for a
    shingle.  Shingles that agree in them count as shared, so ``alone`` can be too low but never too high.

    Sets are numbered within their batch.  A slice answers each batch with the numbers of the sets that have a
    shingle alone, two bytes a shingle, and the batch counts them: no set gets a row from every slice.
    """
    step = U64(int(part * 2**64) // (slices << 32) + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (batch.slice(at, 60_000) for batch in batches for at in range(0, batch.num_rows, 60_000))
        for key, batch in enumerate(small, TaskContext.get().partitionId() << 32):
            codes = batch.column(1).flatten().to_numpy().view(U64)
            if not len(codes):
                continue
            digests, numbers = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            places, numbers = _owners(codes // step, np.repeat(numbers + 1, batch.column(1).value_lengths().to_numpy()))
            at = (places >> U64(32)).astype(np.int32)
            cuts = np.concatenate((np.flatnonzero(np.diff(at, prepend=-1)), [len(at)]))
            columns = (places.astype(np.uint32), np.append(0, digests)[numbers], numbers.astype(np.uint16))
            names = pa.array([digests.tobytes(), *[None] * (len(cuts) - 2)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(at[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, key)), *(_packed(x, cuts) for x in columns), names],
                                             ["slice", "batch", "places", "owners", "numbers", "digests"])

    def compare(rows: pa.Table) -> pa.Table:
        places, owners, numbers = (np.frombuffer(b"".join(rows[c].to_pylist()), kind)
                                   for c, kind in (("places", np.uint32), ("owners", np.int64), ("numbers", np.uint16)))
        found, owner = _owners(places, owners)
        alone = owner[np.searchsorted(found, places)] != 0
        ends = np.cumsum([0, *(len(x) // 2 for x in rows["numbers"].to_pylist())])
        return pa.table({"batch": rows["batch"], "numbers": _packed(numbers[alone], np.append(0, np.cumsum(alone))[ends]), "digests": rows["digests"]})

    def count(rows: pa.Table) -> pa.Table:
        digests = np.frombuffer(b"".join(rows["digests"].drop_null().to_pylist()), np.int64)
        alone = np.bincount(np.frombuffer(b"".join(rows["numbers"].to_pylist()), np.uint16), minlength=len(digests) + 1)[1:]
        return pa.table({"digest": digests, "alone": alone}).filter(pa.array(alone > 0))

    dealt = firsts.select("digest", "shingles").mapInArrow(deal, "slice int, batch long, places binary, owners binary, numbers binary, digests binary")
    answers = dealt.groupBy("slice").applyInArrow(compare, "batch long, numbers binary, digests binary")
    return answers.groupBy("batch").applyInArrow(count, "digest long, alone long").groupBy("digest").agg(F.max("alone").alias("alone"))


def _settled(edges: DataFrame) -> bool:
    """Whether every larger document in ``edges (a, b)`` hangs on one smaller document only, and nothing hangs on it."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    each = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not each.agg(F.bool_or(F.col("up") + F.col("down") * F.least("up", F.lit(1)) > 1)).first()[0]


def components(edges: DataFrame) -> DataFrame:
    """``(doc_id, component)`` for every document in ``edges (a, b)``: the smallest id that it is connected to.

    Each round first hangs all larger neighbours of a document on its smallest neighbour, then all
    smaller ones, until every document hangs on the smallest of its component.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` with the size of their intersection and whether they are linked."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    both = pairs.join(right, "b").join(left, "a").withColumn("shared", F.size(F.array_intersect("s_a", "s_b")))
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return both.select("a", "b", F.floor((1 - F.col("shared") / union) * UNIT).alias("distance"), (100 * F.col("shared") >= percent * union).alias("linked"))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """``(region, doc_id, weight)``: for each set, the shared ones among its rarest shingles.

    Of ``n`` shingles, no more than ``n - threshold * n`` can be missing from a partner, so two close
    sets have one in common among so many and one more of their rarest, in one order for all sets.
    ``weight`` is the mean number of sets that have a shingle of this set: high for the typical
    member of a group, to which the others are closest.
    """
    each = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    shared = each.join(counts, "shingle").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("s"), F.sum("df").alias("total"))
    alone = F.col("n") - F.size("s")
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    return shared.where(first > 0).select("doc_id", ((F.col("total") + alone) / F.col("n")).alias("weight"),
                                          F.explode(F.slice("s", 1, first.cast("int"))).alias("s")).select(
        F.col("s.shingle").alias("region"), "doc_id", "weight")


def _inner_regions(regions: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Split large regions ``(region, size, doc_id, component)`` around a pivot made of what over half of the members have.

    Two members that share nothing beyond the pivot have at most as much in common as the one farther from it has
    with the pivot.  That bound leaves few pairs, which come first in the result.  Members that share more meet in
    smaller regions, which come second: one for each shingle outside the pivot, by the rule of the rarest shingles,
    with at most half of the members.
    """
    each = regions.join(sets, "doc_id").select("region", "size", "doc_id", "component", "n", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("region", "shingle").agg(
        F.count("*").alias("df"), (F.min("component") < F.max("component")).alias("joins"))
    central = 2 * F.col("df") > F.col("size")
    marks = stored(each.join(counts, ["region", "shingle"]).groupBy("region", "doc_id", "component", "n").agg(
        F.count_if(central).alias("inside"), F.count_if(~central & ~F.col("joins")).alias("alone"),
        F.sort_array(F.collect_list(F.when(~central & F.col("joins"), F.struct("df", "shingle")))).alias("others")), "distances")

    largest = marks.groupBy("region", "component").count().groupBy("region").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    asking = marks.join(largest, "region").where("component <> main").select("region", "doc_id", "component", "n", "inside")
    places = marks.select("region", F.col("n").alias("to_n"), F.col("inside").alias("to_inside")).distinct()
    shared = F.least("inside", "to_inside")
    window = asking.join(places, "region").where(100 * shared >= percent * (F.col("n") + F.col("to_n") - shared))
    found = marks.select("region", F.col("n").alias("to_n"), F.col("inside").alias("to_inside"), F.col("doc_id").alias("to"), F.col("component").alias("to_component"))
    pairs = window.join(found, ["region", "to_n", "to_inside"]).where("component <> to_component").select(F.least("doc_id", "to").alias("a"), F.greatest("doc_id", "to").alias("b"))

    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100) - F.col("inside"))
    first = F.size("others") - needed + 1
    inner = stored(marks.where(first > 0).select(F.explode(F.slice("others", 1, first.cast("int"))).alias("s"), "region", "doc_id", "component").select(
        F.xxhash64("region", "s.shingle").alias("region"), "doc_id", "component"), "regions")
    mark = F.xxhash64("doc_id")
    different = (inner.groupBy("region").agg(F.count("*").alias("size"), F.bit_xor(mark).alias("members"), (F.min("component") < F.max("component")).alias("joins"))
                 .where("joins").groupBy("size", "members").agg(F.min("region").alias("region")))
    return pairs, inner.join(different.select("region"), "region").select("region", "doc_id")


def _links(sets: DataFrame, percent: int, small: int = 32) -> DataFrame:
    """``(doc_id, component)`` for every set that has a link.

    The first round measures each region against its most typical member.  What is left of regions that
    overlap is then one region, which later rounds split until no more than ``small`` members are together.
    From then on, only members that no link connects yet are compared.
    """
    reach = UNIT * (100 - percent) // 100 + 1
    per_region = Window.partitionBy("region")
    ranked = stored(_regions(sets, percent).withColumn("place", F.row_number().over(per_region.orderBy(F.desc("weight"), "doc_id")))
                    .withColumn("members", F.count("*").over(per_region)).where("members > 1"), "regions")
    asked = ranked.join(ranked.where("place = 1").select("region", F.col("doc_id").alias("pivot")), "region").where("place > 1")
    a, b = F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")
    measured = stored(_close(asked.select(a, b).distinct(), sets, percent), "distances")
    groups = stored(components(measured.where("linked").select("a", "b")), "groups")

    left = (asked.withColumns({"a": a, "b": b}).join(measured, ["a", "b"]).join(groups, "doc_id", "left")
            .select("region", "doc_id", "distance", F.coalesce("component", "doc_id").alias("component")))
    window = per_region.orderBy("distance").rangeBetween(-reach, reach)
    rest = stored(left.withColumns({"low": F.min("component").over(window), "high": F.max("component").over(window)})
                  .where("low < high").select("doc_id", F.min("doc_id").over(per_region).alias("first")), "regions")
    regions = components(rest.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "region")
    while True:
        known = regions.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        open_ones = known.groupBy("region").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        members = stored(known.join(open_ones.where("low < high").select("region", "size"), "region").select("region", "size", "doc_id", "component"), "regions")
        if members.isEmpty():
            return groups
        few = members.where(F.col("size") <= small)
        others = few.select("region", F.col("doc_id").alias("b"), F.col("component").alias("other"))
        pairs = few.withColumnRenamed("doc_id", "a").join(others, "region").where("a < b AND component <> other").select("a", "b")
        inner, regions = _inner_regions(members.where(F.col("size") > small), sets, percent)
        new = stored(_close(pairs.union(inner).distinct(), sets, percent).where("linked").select("a", "b"), "distances")
        if not new.isEmpty():
            known = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
            groups = stored(components(known.union(new)), "groups")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of at least ``percent`` reach.

    A text without words has no shingles and is linked with nothing; a NULL text is one of them.  Rows
    without an id are left out, and rows that share an id count once, with the smallest text.
    """
    with temporary(docs.sparkSession) as keep:
        return keep(_near_duplicates(documents(docs, id_col, text_col), words, percent), "near-duplicates")


def _near_duplicates(rows: DataFrame, words: int, percent: int) -> DataFrame:
    with temporary(rows.sparkSession) as keep:  # the texts and their first shingles go before the sets are compared
        texts, members = distinct_texts(rows, "similar")
        members = keep(members, "members")
        firsts = stored(shingle_sets(texts, words, FIRST_PART), "shingles")
        sizes = keep(firsts.select(F.col("doc_id").alias("first_id"), "n_shingles", "digest"), "sizes")
        equal = keep(sizes.groupBy("n_shingles", "digest").agg(F.min("first_id").alias("set_id")), "equal-sets")

        total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
        slices = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total * FIRST_PART) // SLICE + 1)
        alone = _alone(firsts, FIRST_PART, slices)
        possible = equal.where("n_shingles > 0").join(alone, "digest", "left").where(
            F.coalesce("alone", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent)).select(F.col("set_id").alias("doc_id"))
        sets = keep(shingle_sets(texts.join(stored(possible, "possible"), "doc_id"), words, 1.0).select(
            "doc_id", F.col("n_shingles").alias("n"), "shingles"), "sets")

    groups = _links(sets, percent).select(F.col("doc_id").alias("set_id"), "component")
    named = sizes.join(equal, ["n_shingles", "digest"]).join(groups, "set_id", "left").select(
        "first_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    return members.join(named, "first_id").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
