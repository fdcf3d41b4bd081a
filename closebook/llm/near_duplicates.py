"""Groups of near-duplicate texts: an exact similarity join on parity sketches.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.75. Then their sets differ in at most a seventh of their summed sizes, and every step
uses that bound:

1. Texts with equal sets form a class; from here on classes stand for their documents.
2. The shingles of a class are dealt by hash into the cells of a sketch, whose width depends on
   the class's size band. A cell holds the XOR of its shingles' hashes, so each shingle that two
   sets do not share changes one cell at most. If d shingles may differ, then of any d+1 cells
   picked in a common order one must agree (pigeonhole). Classes are joined on those cells.
   The order puts cells of common shingles last, the most frequent at the very end, so shared
   boilerplate joins few classes. A few more cells are picked than that, so linked sets share several,
   and classes that share fewer with all others together are linked with none.
3. Similar texts share many cells, so buckets with the same least class are merged and hold each
   other class once. That least class is their first representative: all others are compared with
   it, and it leaves. A parity sketch
   of one bit or more per shingle comes first: its Hamming distance never exceeds the number of differing shingles, so
   a pair beyond the bound is discarded unread. The rest are verified on their texts.
4. This is repeated with other representatives in the large buckets that hold several components, until
   a turn finds few links. Each bucket draws its own, so a class meets many of them in one turn.
5. Classes of one bucket that are still in different components are then compared with each
   other in the same way, so no link is lost. Groups of copies are connected by then, and are
   never expanded into all their pairs.

A text with fewer than five words is one shingle. A missing text or one without words has none
and is linked with nothing. Repeated rows are copies. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.columns import add_from_text, stored
from closebook.llm.components import components
from closebook.llm.words import SPACED_WORDS, Texts, find_words, mix, slices

SHINGLE = 5
SKETCH_BITS = 1024
# Very common shingles whose cells are used last. More would only save time.
COMMON_SHINGLES = 200_000
COUNTED_TEXTS = 10_000
# Frequencies are ranked from 1 up to here, rare shingles as 0; cells without a shingle come last.
EMPTY_RANK = 63
# A turn finds few links if the one before found so many times as many.
FEW_LINKS = 10
# Buckets of no more classes are compared in full at once.
SMALL_BUCKET = 100
# One more cell is picked for so many shingles, and linked sets share as many more.
SPARE = 32
# More would find more of the repeated meetings of a pair.
EARLIER_KEYS = 8

_U = np.uint64


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = find_words(texts, SPACED_WORDS, fold_case=True)
    first, hashes = words.windows(SHINGLE)
    bounds = np.searchsorted(words.doc[first], np.arange(len(texts) + 1))
    counts = np.bincount(words.doc, minlength=len(texts))
    begins = np.concatenate(([0], np.cumsum(counts)))
    for doc, n in enumerate(counts):
        if n >= SHINGLE:
            yield np.unique(hashes[bounds[doc]:bounds[doc + 1]])
        elif n:
            own = words.hash[begins[doc]:begins[doc] + n]
            yield mix(np.array([np.bitwise_xor.reduce(mix(own + mix(np.arange(n) + 8 * n)))], _U))
        else:
            yield np.zeros(0, _U)


def class_of(shingles: np.ndarray) -> int:
    """One value for equal sets."""
    return int(np.add.reduce(mix(shingles ^ _U(len(shingles))), dtype=_U).view(np.int64))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle or more, of which each shingle flips one.

    Widths are powers of four, so a wide sketch folds into a narrower one.
    """
    bits = max(SKETCH_BITS, 4 ** (_band(shingles) + 1))
    odd = np.bincount((shingles % _U(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _band(shingles: np.ndarray) -> int:
    """Size band of a set: from 4^band shingles to four times as many."""
    return max(0, (len(shingles).bit_length() - 1) // 2)


def _cells(shingles: np.ndarray, ranks: np.ndarray, band: int) -> np.ndarray:
    """Join keys of a set in a size band: its first d+1 cells, if d of its shingles may differ, and some to spare.

    The top six bits of a key hold the rank of its rarest shingle, so keys sort by rank.
    """
    width, needed = 4 ** (band + 1), len(shingles) // 3 + 1 + len(shingles) // SPARE
    cell = (mix(shingles) % _U(width)).astype(np.int64)
    order = np.argsort(cell)
    starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
    index = cell[order][starts]
    value = np.bitwise_xor.reduceat(shingles[order], starts)
    rank = np.minimum.reduceat(ranks[order], starts)
    salt = mix(np.array([band + 1], _U))
    keys = mix(value + mix(index.astype(_U) ^ salt)) >> _U(6) | rank.astype(_U) << _U(58)
    if len(keys) < needed:  # empty cells agree too, but say little, so they come at the very end
        empty = np.setdiff1d(np.arange(width), index).astype(_U)
        keys = np.concatenate((keys, mix(mix(empty ^ salt)) >> _U(6) | _U(EMPTY_RANK) << _U(58)))
    return np.partition(keys, needed - 1)[:needed] if needed < len(keys) else keys


def join_keys(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keys of which any two linked sets share one, and one more for every SPARE shingles of the smaller, given each shingle's frequency rank.

    A pair meets in the band of its larger set, so a set near the upper end of its band also
    appears in the next.
    """
    n = len(shingles)
    band = _band(shingles)
    keys = _cells(shingles, ranks, band)
    if 4 * n >= 3 * 4 ** (band + 1):
        keys = np.concatenate((keys, _cells(shingles, ranks, band + 1)))
    return keys.view(np.int64)


def _members(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class, sketch`` of each document."""
    def describe(_, texts: Texts) -> list[pa.Array]:
        sets = list(shingle_sets(texts))
        return [pa.array(map(len, sets), pa.int64()), pa.array(map(class_of, sets), pa.int64()),
                pa.array([parity_sketch(x) for x in sets], pa.list_(pa.int64()))]

    return add_from_text(docs, "text", "n_shingles long, class long, sketch array<long>", describe).drop("text")


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand out among some COUNTED_TEXTS documents, in order, and their ranks by frequency.

    Only the COMMON_SHINGLES most frequent are returned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, rows = [], 0
        for batch in chain(batches, [None]):
            if batch:
                sets += [x for _, texts in slices(batch.column(0)) for x in shingle_sets(texts)]
                rows += len(batch)
            if sets and (rows >= COUNTED_TEXTS or batch is None):
                values, times = np.unique(np.concatenate(sets), return_counts=True)
                often = times >= max(5, rows // 1000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[often].view(np.int64)), pa.array(times[often].astype(np.int64))], ["shingle", "times"])
                sets, rows = [], 0

    found = (docs.select("text").mapInArrow(count, "shingle long, times long")
             .groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES))
    rows = found.collect()
    shingles = np.array([r.shingle for r in rows], np.int64).view(_U)
    # Three ranks for every fourfold frequency.
    ranks = np.minimum(1 + 1.5 * np.log2(np.array([r.times for r in rows], float)), EMPTY_RANK - 1).astype(np.uint8)
    order = np.argsort(shingles)
    return shingles[order], ranks[order]


def _ranks(common: tuple[np.ndarray, np.ndarray], shingles: np.ndarray) -> np.ndarray:
    """Frequency rank of each shingle, 0 for those that are not common."""
    known, ranks = common
    if not len(known):
        return np.zeros(len(shingles), np.uint8)
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return np.where(known[at] == shingles, ranks[at], np.uint8(0))


def _buckets(docs: DataFrame) -> DataFrame:
    """``key, class, more, shared``: ``key`` is the least class of ``shared`` buckets that hold ``class``, which may be the same.

    ``more`` tells whether one of them holds a third class, which ``class`` may be linked with.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task add nothing
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                keys, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for shingles in shingle_sets(texts):
                    own = class_of(shingles)
                    if len(shingles) and own not in seen:
                        seen.add(own)
                        keys.append(join_keys(shingles, _ranks(common.value, shingles)))
                        owners.append(np.full(len(keys[-1]), own))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["key", "class"])

    own = "PARTITION BY key ORDER BY class"
    return (docs.select("text").mapInArrow(emit, "key long, class long")
            .selectExpr("key", "class", f"first(class) OVER ({own} ROWS UNBOUNDED PRECEDING) AS first",
                        f"lead(class) OVER ({own}) AS next")
            # The last row of each class stays, unless the bucket holds no other class.
            .where("coalesce(next, first) <> class")
            .selectExpr("first", "class", "count(*) OVER (PARTITION BY key) > 2 AS more")
            .groupBy("first", "class").agg(F.max("more"), F.count("*")).toDF("key", "class", "more", "shared"))


def _linkable(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """``key, class, more`` of the classes that share as many cells as a link takes; ``key`` itself is left out."""
    # The smaller of two linked sets has three quarters of the larger one's shingles at least.
    enough = (buckets.groupBy("class").agg(F.sum("shared").alias("shared")).join(classes.select("class", "n"), "class")
              .where(f"shared > 3 * n div {4 * SPARE}").select("class"))
    return buckets.where("key <> class").join(enough, "class", "left_semi").select("key", "class", "more")


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of classes that sizes and sketches allow, with their documents ``doc_a, doc_b``.

    Most pairs are of texts that only share a phrase. Sketches folded to 256 bits already tell, so few whole ones are moved.
    """
    folded = [f"aggregate(filter(sketch, (x, i) -> i % 4 = {i}), 0L, (all, x) -> all ^ x) AS f{i}" for i in range(4)]
    brief = classes.selectExpr("class", "n", *folded)
    for side in "ab":
        pairs = pairs.join(brief.toDF(side, *(f"{c}_{side}" for c in brief.columns[1:])), side)
    differing = " + ".join(f"bit_count(f{i}_a ^ f{i}_b)" for i in range(4))
    pairs = stored(pairs.where(f"4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b) AND 7 * ({differing}) <= n_a + n_b")
                   .select("a", "b"), "brief-pairs")
    for side in "ab":
        pairs = pairs.join(classes.toDF(side, f"doc_{side}", f"n_{side}", f"sketch_{side}"), side)
    return pairs.where(_may_link()).select("a", "b", "doc_a", "doc_b")


def _may_link():
    """Whether the sketches differ in no more bits than the sets may differ in shingles."""
    # Sets that may be linked are at most one band apart, so a longer sketch folds in four.
    bits = """CASE WHEN size(p.long) = size(p.short) THEN p.long[i]
                   ELSE p.long[i] ^ p.long[i + size(p.short)] ^ p.long[i + 2 * size(p.short)] ^ p.long[i + 3 * size(p.short)] END"""
    both = """IF(size(sketch_a) <= size(sketch_b), named_struct('short', sketch_a, 'long', sketch_b),
                 named_struct('short', sketch_b, 'long', sketch_a))"""
    folded = f"""transform(array({both}), p -> aggregate(sequence(0, size(p.short) - 1), 0,
                 (n, i) -> n + bit_count(p.short[i] ^ ({bits}))))[0]"""
    # Most sketches have the least width. Spark compiles their comparison if it is written out.
    least = SKETCH_BITS // 64
    plain = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(least))
    differing = f"IF(size(sketch_a) = {least} AND size(sketch_b) = {least}, {plain}, {folded})"
    return F.expr(f"IF(4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b), 7 * {differing} <= n_a + n_b, false)")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose texts are linked."""
    # Only texts that occur in a pair are read further.
    wanted = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    texts = stored(docs.join(wanted, "doc_id", "left_semi"), "candidate-texts")
    both = (pairs.join(texts.toDF("doc_b", "text_b"), "doc_b").join(texts.toDF("doc_a", "text_a"), "doc_a")
            .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, last, kept = [], None, np.zeros(0, _U)
            for row in range(len(batch)):
                a, b = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                if a != last:  # rows of one representative follow each other
                    last, kept = a, _set_of(batch.column(2), row)
                other = _set_of(batch.column(3), row)
                shared = len(np.intersect1d(kept, other, assume_unique=True))
                linked.append(100 * shared >= 75 * (len(kept) + len(other) - shared)
                              and class_of(kept) == a and class_of(other) == b)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long").distinct()


def _set_of(column: pa.Array, row: int) -> np.ndarray:
    return next(shingle_sets(next(slices(column.slice(row, 1)))[1]))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, n_classes`` for each document.

    ``component_id`` is the smallest id that links lead to from the document, its own included;
    ``n_classes`` counts the different texts in the group.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    members = stored(_members(docs), "shingle-members")
    classes = stored(members.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id"), F.min("n_shingles"), F.any_value("sketch")).toDF("class", "doc", "n", "sketch"), "shingle-classes")
    buckets = stored(_linkable(stored(_buckets(docs), "shingle-buckets"), classes), "linkable-classes")

    pairs, tested, links, before = _plausible(buckets.select("key", "class").toDF("a", "b"), classes), [], [], 0
    buckets = buckets.where("more").select("key", "class")
    while True:
        tested.append(stored(pairs, "near-pairs"))
        links.append(stored(_verified(tested[-1], docs), "near-links"))
        found = links[-1].count()
        if found * FEW_LINKS < before or len(links) > 1 and not found:
            break
        before = found
        roots = stored(components(reduce(DataFrame.union, links)), "near-roots")
        buckets = stored(_open_buckets(buckets, roots), "open-buckets")
        pairs = _drawn_pairs(stored(buckets.where(f"n > {SMALL_BUCKET}"), "large-buckets"), classes, len(links))

    links.append(_verified(stored(_remaining(buckets, classes, reduce(DataFrame.union, tested)), "near-pairs"), docs))
    roots = stored(components(reduce(DataFrame.union, links)), "near-roots")

    named = (classes.select("class", "doc").join(roots.toDF("class", "root"), "class", "left")
             .withColumn("root", F.coalesce("root", "class")))
    groups = named.groupBy("root").agg(F.min("doc").alias("component_id"), F.count("*").alias("n_classes"))
    labels = stored(named.join(groups, "root").select("class", "component_id", "n_classes"), "near-labels")
    return (members.join(labels, "class", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.coalesce("n_classes", F.lit(0)).alias("n_classes")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group: that with the smallest id. Rows without an id all stay."""
    groups = near_duplicate_groups(docs, doc_id, text).where("component_id < doc_id").select(F.col("doc_id").alias(doc_id))
    first = docs.join(groups, doc_id, "left_anti")
    return first.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id]).union(first.where(F.col(doc_id).isNull()))


def _open_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``key, class, root, n`` of the buckets that hold several components, with the component of each class and their number."""
    placed = (buckets.select("key", "class").join(roots.toDF("class", "root"), "class", "left")
              .withColumn("root", F.coalesce("root", "class")))
    several = (placed.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low <> high").select("key", "n"))
    return placed.join(several, "key").select("key", "class", "root", "n")


def _drawn_pairs(buckets: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Plausible pairs of a class drawn from each bucket and the classes there of other components.

    Each class is compared once in each of its buckets. As sketches are compared where the two meet, pairs
    that cannot be linked are never written, however many texts resemble each other a little.
    """
    drawn = (buckets.groupBy("key").agg(F.min_by(F.struct("class", "root"), F.xxhash64("key", "class", F.lit(turn))).alias("drawn"))
             .select("key", "drawn.*"))
    # Stored, so that the join can split a very large bucket.
    left, right = _described(buckets, classes, "a"), stored(_described(drawn, classes, "b"), "drawn-classes")
    return (left.join(right, (left.key == right.key) & (F.col("root_a") != F.col("root_b")) & _may_link())
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                    F.expr("IF(a < b, doc_a, doc_b)").alias("doc_a"), F.expr("IF(a < b, doc_b, doc_a)").alias("doc_b"))
            .distinct())


def _described(buckets: DataFrame, classes: DataFrame, side: str) -> DataFrame:
    """``key``, and for one side of a pair its class, component, document, size and sketch."""
    return (buckets.select("key", "class", "root").join(classes, "class").select("key", "class", "root", "doc", "n", "sketch")
            .toDF("key", side, *(f"{c}_{side}" for c in ("root", "doc", "n", "sketch"))))


def _with_earlier_keys(buckets: DataFrame) -> DataFrame:
    """``buckets`` with the last few keys before each one of the same class.

    Classes that share one of them have met there, or before. At the first key that they share they have none in common.
    """
    before = Window.partitionBy("class").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    return buckets.withColumn("earlier", F.collect_list("key").over(before))


def _remaining(buckets: DataFrame, classes: DataFrame, tested: DataFrame) -> DataFrame:
    """Plausible pairs within a bucket that are in different components and not yet compared."""
    rows = stored(_with_earlier_keys(buckets.select("key", "class", "root")).join(classes, "class")
                  .select("key", "class", "root", "earlier", "doc", "n", "sketch"), "open-classes")
    left, right = (rows.toDF("key", side, *(f"{c}_{side}" for c in rows.columns[2:])) for side in "ab")
    # Similar texts share many keys, but a pair is wanted once.
    return (left.join(right, (left.key == right.key) & (F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & _may_link()
                      & ~F.arrays_overlap("earlier_a", "earlier_b"))
            .select("a", "b", "doc_a", "doc_b").distinct()
            .join(tested.select("a", "b"), ["a", "b"], "left_anti"))
