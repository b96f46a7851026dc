"""Exact Jaccard join of documents on their word shingles by T-occurrence search.

Two documents link when their shingle sets overlap enough; a document of n
shingles then shares at least T = ceil(threshold * n) of them.

1. Documents with equal sets form a class, represented by its least id.
2. A document with more than n - T shingles that no other has cannot link.
   Counting these on a fixed part of the hash range already sets most apart.
3. The rest are ordered by how rare their shingles are; linked documents share one
   of their n - T + 1 rarest, so the families connected by those can be searched
   on their own.  Small families share a task; of large ones those documents meet that
   share one of their rarest shingles (see ``_rare_groups``).
4. A search indexes shingles to sorted lists of documents and follows DivideSkip:
   the short lists are merged, candidates that could still reach T are probed in
   the long lists by binary search, and exact overlaps decide.  Documents already
   connected are not probed, so links come out as a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import BLANK_SEPARATED, Words, chunks, mix, shingle_hashes, text_buffer
from ledgerloom.llm.tables import likely_in
from ledgerloom.operators.components import components
from ledgerloom.sources.scratch import stored

SHINGLE_WORDS = 5
#: Documents link when overlap / union is at least this many hundredths.
THRESHOLD = 75
#: The part of the hash range on which shingles of single documents are counted first.
COUNTED_SHARE = 0.4
#: Shingles that one search indexes; larger families are searched in groups, and larger groups in pairs of blocks.
BLOCK_SHINGLES = 1_000_000
#: Sets in which shingles are counted, about, to learn which are rare; and places for the counts.
COUNTED_SETS, COUNTS = 1 << 16, 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(*text_buffer(texts), BLANK_SEPARATED)
    shingles, begin = shingle_hashes(words.hashes(), words.first, size)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        yield np.unique(shingles[a:b].view(np.int64))


def _signature(values: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    mixed = values.view(np.uint64)
    return np.array([mixed.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(mixed + np.uint64(1)), initial=np.uint64(len(mixed)))]).tobytes()


def _required(n: Column, threshold: int) -> Column:
    return F.ceil(n * threshold / 100)


def jaccard_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SHINGLE_WORDS,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Group documents connected by links of near-equal shingle sets.

    Words lie between blanks and are compared with A-Z in lower case; a text of fewer
    than ``size`` words is one shingle.  Returns one row per input row: its id,
    ``n_shingles`` (distinct) and ``component_id``, the least id reachable by links.
    Null, empty and blank texts have no shingles and stay alone.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            sets = list(shingle_sets(chunk.column("text"), size))
            yield pa.RecordBatch.from_pydict({"id": chunk.column("id"), "n": pa.array(map(len, sets), pa.int64()), "signature": pa.array(map(_signature, sets), pa.binary())})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = int(-(2**63) + COUNTED_SHARE * 2**64)
        for chunk in chunks(batches, "text"):
            low = [x[: np.searchsorted(x, limit)] for x in shingle_sets(chunk.column("text"), size)]
            # Where two of the shortened hashes meet, a shingle counts as shared, which only keeps a document in.
            holder = np.repeat(np.arange(len(low)), list(map(len, low)))
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(np.concatenate([*low, np.zeros(0, np.int64)]) >> 16), "id": chunk.column("id").take(pa.array(holder))})

    measured = stored(source.mapInArrow(measure, f"id {id_type}, n bigint, signature binary"), "shingle-classes")
    classes = stored(measured.where("n > 0").groupBy("signature", "n").agg(F.min("id").alias("rep")), "shingle-classes")
    spread = source.mapInArrow(counted, f"shingle bigint, id {id_type}").groupBy("shingle").agg(F.min("id").alias("rep"), F.count("*").alias("documents"))
    alone = spread.where("documents = 1").groupBy("rep").agg(F.count("*").alias("alone"))
    possible = stored(
        classes.join(alone, "rep", "left")
        .where(F.coalesce("alone", F.lit(0)) <= F.col("n") - _required(F.col("n"), threshold))
        .select("rep", "signature"),
        "shingle-candidates",
    )

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            sets = list(shingle_sets(chunk.column("text"), size))
            yield pa.RecordBatch.from_pydict({"rep": chunk.column("id"), "signature": pa.array(map(_signature, sets), pa.binary()), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    likely = likely_in(source, "id", possible, "rep").mapInArrow(sets_of, f"rep {id_type}, signature binary, shingles array<bigint>")
    sets = stored(likely.join(possible, ["rep", "signature"]).select(F.col("rep").alias("id"), "shingles"), "shingle-sets")
    links = stored(_search(sets, id_type, threshold), "shingle-links")
    found = components(links, "a", "b")
    grouped = classes.join(found, F.col("rep") == F.col("node"), "left").select("signature", "n", F.coalesce("component", "rep").alias("component"))
    return measured.join(grouped, ["signature", "n"], "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _families(sets: DataFrame, threshold: int) -> DataFrame:
    """Sets that may link, by family: (id, family); linked sets are in one family."""
    # Shorter hashes move less data; where two meet, families only grow.
    single = sets.select("id", F.size("shingles").alias("n"), F.explode(F.transform("shingles", lambda x: F.shiftright(x, 24))).alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    shared = single.join(common, "shingle").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("shared"))
    # Shingles of one set only are the rarest; they come first and cannot be shared.
    rest = F.col("n") - _required(F.col("n"), threshold) + 1 - (F.col("n") - F.size("shared"))
    rare = stored(
        shared.where(rest > 0).select("id", F.explode(F.slice("shared", F.lit(1), rest.cast("int"))["shingle"]).alias("shingle")),
        "rare-shingles",
    )
    least = rare.groupBy("shingle").agg(F.min("id").alias("least"), F.count("*").alias("sets")).where("sets > 1")
    return components(rare.join(least, "shingle").select("id", "least"), "id", "least").select(F.col("node").alias("id"), F.col("component").alias("family"))


def _search(sets: DataFrame, id_type: str, threshold: int) -> DataFrame:
    """Links (a, b) that connect whatever the join links."""
    return links_in_families(sets, F.size("shingles"), _families(sets, threshold), id_type, threshold)


def _rare_groups(sets: DataFrame, id_type: str, threshold: float, read: Callable[[pa.Array], pa.Array] | None) -> DataFrame:
    """Groups (id, family) of the sets (id, family, shingles) in which all linked sets of one family meet.

    In whatever order all shingles stand, linked sets share one of their first n - T + 1.
    Shingles are ordered by their number in a part of the sets, rare ones first, so groups
    are small where the sets of a family have little in common.  That part decides only
    how large the groups are, not what is found.
    """
    spark = sets.sparkSession

    def shingles_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        column = batch.column("shingles")
        column = read(column) if read else column
        return np.asarray(column.flatten()).view(np.int64), np.asarray(column.value_lengths())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, n = np.unique(shingles_of(batch)[0] & (COUNTS - 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({"place": pa.array(place), "n": pa.array(n)})

    part = F.pmod(F.xxhash64("id"), F.lit(max(1, sets.count() // COUNTED_SETS))) == 0
    counted = sets.where(part).select("shingles").mapInArrow(placed, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTS, np.int32)
    counts[counted.column("place").to_numpy()] = counted.column("n").to_numpy()
    common = spark.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = shingles_of(batch)
            owner, begin = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            order = np.lexsort((values, common.value[values & (COUNTS - 1)], owner))
            first = np.arange(len(values)) - np.repeat(begin, sizes) <= np.repeat(sizes - np.ceil(sizes * threshold / 100), sizes)
            kept = order[first]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").take(pa.array(owner[kept])), "family": batch.column("family").take(pa.array(owner[kept])), "shingle": pa.array(values[kept])})

    rare = stored(sets.select("id", "family", "shingles").mapInArrow(rarest, f"id {id_type}, family bigint, shingle bigint"), "rare-shingles")
    # Groups of the same members get the same name and become one.
    groups = rare.groupBy("family", "shingle").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("id")).alias("name")).where("sets > 1")
    return rare.join(groups, ["family", "shingle"]).select("id", F.col("name").alias("family")).distinct()


def links_in_families(
    sets: DataFrame,
    size: Column,
    families: DataFrame,
    id_type: str,
    threshold: float,
    read: Callable[[pa.Array], pa.Array] | None = None,
    compare: Callable[..., list[tuple[int, int]]] | None = None,
) -> DataFrame:
    """Links (a, b) that connect all sets of one family whose similarity reaches ``threshold`` hundredths.

    ``sets`` holds (id, shingles), ``families`` (id, family); ``size`` is how many
    shingles a set has at most.  ``read`` makes the sorted distinct shingles of each row
    where the column holds what they are made of.  ``compare`` searches the sets of a task
    in place of ``overlapping_sets``, and is given the family of each as well.
    """
    members = stored(sets.select("id", size.cast("bigint").alias("n")).join(families.select("id", F.xxhash64("family").alias("family")), "id"), "shingle-families")
    weights = members.groupBy("family").agg(F.sum("n").alias("weight"))
    wide = weights.where(F.col("weight") > BLOCK_SHINGLES).select("family")
    if not wide.isEmpty():
        # There are few of them, as each holds many shingles.
        wide = F.broadcast(stored(wide, "wide-families"))
        groups = _rare_groups(sets.join(members.join(wide, "family").select("id", "family"), "id"), id_type, threshold, read)
        narrow = groups.join(members.select("id", "n").distinct(), "id").select(members.columns)
        members = stored(members.join(wide, "family", "left_anti").select(members.columns).unionByName(narrow), "shingle-families")
        weights = members.groupBy("family").agg(F.sum("n").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    tasks = max(1, round(3 * total / BLOCK_SHINGLES))
    blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES)
    planned = sets.join(members.join(weights, "family").drop("n"), "id").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    large = F.col("blocks") > 1
    dealt = planned.withColumn("other", other).select(
        "id",
        "shingles",
        F.col("family").alias("kin"),
        F.when(large, F.col("family")).alias("family"),
        F.when(large, F.least("block", "other")).otherwise(F.pmod(F.xxhash64("family"), F.lit(tasks))).alias("i"),
        F.when(large, F.greatest("block", "other")).otherwise(F.lit(-1)).alias("j"),
        (F.when(large, F.col("block") <= F.col("other")).otherwise(True)).alias("indexed"),
        (F.when(large, F.col("block") >= F.col("other")).otherwise(True)).alias("asked"),
    )

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        values = group.column("shingles").combine_chunks()
        values = read(values) if read else values
        ids = group.column("id")
        given = (
            np.asarray(values.flatten()),
            np.concatenate([[0], np.cumsum(np.asarray(values.value_lengths()))]),
            np.asarray(group.column("indexed")),
            np.asarray(group.column("asked")),
            threshold,
        )
        pairs = compare(*given, np.asarray(group.column("kin"))) if compare else overlapping_sets(*given)
        return pa.table({"a": ids.take(pa.array([a for a, _ in pairs], pa.int64())), "b": ids.take(pa.array([b for _, b in pairs], pa.int64()))})

    # Spark would gather these few bytes in few tasks, but each costs much time.
    return dealt.repartition(tasks, "family", "i", "j").groupBy("family", "i", "j").applyInArrow(search, f"a {id_type}, b {id_type}")


def overlapping_sets(values: np.ndarray, begin: np.ndarray, indexed: np.ndarray, asked: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of set numbers that connect all indexed and asked sets whose Jaccard similarity reaches the threshold."""
    sizes = np.diff(begin)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    tokens, token = np.unique(values, return_inverse=True)
    held = indexed[owner]
    order = np.argsort(token[held], kind="stable")
    postings = owner[held][order]
    ends = np.cumsum(np.bincount(token[held], minlength=len(tokens)))
    starts = np.concatenate([[0], ends[:-1]])
    group = np.arange(len(sizes))
    links = []
    for query in np.flatnonzero(asked & (sizes > 0)).tolist():
        own = token[begin[query] : begin[query + 1]]
        size = len(own)
        needed = int(-(-size * threshold // 100))
        lengths = ends[own] - starts[own]
        own = own[np.argsort(lengths, kind="stable")]
        long = min(needed - 1, int(needed / (0.1 * np.log2(lengths.max(initial=0) + 2) + 1)))
        short, probed = own[: size - long], own[size - long :]
        merged = np.concatenate([postings[starts[t] : ends[t]] for t in short])
        # In a search of a block against itself each pair is met once.
        merged = merged[merged < query] if indexed[query] else merged
        if 8 * len(merged) > len(sizes):
            # Counting in place is much faster than sorting where the lists are long.
            counts = np.bincount(merged)
            found = np.flatnonzero(counts >= max(1, needed - long))
            overlap = counts[found]
        else:
            found, overlap = np.unique(merged, return_counts=True)
        near = (overlap >= needed - long) & (sizes[found] >= needed) & (sizes[found] * threshold <= 100 * size)
        found, overlap = found[near], overlap[near]
        apart = group[found] != group[query]
        found, overlap = found[apart], overlap[apart]
        if not len(found):
            continue
        for t in probed:
            documents = postings[starts[t] : ends[t]]
            if len(documents):
                at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                overlap = overlap + (documents[at] == found)
        linked = 100 * overlap >= threshold * (size + sizes[found] - overlap)
        for other in found[linked].tolist():
            if group[query] != group[other]:
                group[group == group[query]] = group[other]
                links.append((query, other))
    return links
