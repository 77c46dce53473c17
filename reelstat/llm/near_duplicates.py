"""Near duplicates: circulant MinHash, banding, and exact Jaccard verification.

Signatures come from circulant MinHash (Li and Li, 2021): one permutation
places every shingle in a fixed universe, a second one, shifted circularly by
one place per coordinate, yields all coordinates.  Documents that agree on a
band become candidates.  Candidates are gathered into clusters, and inside a
cluster links are decided on the full shingle sets, so no link that the bands
can see is lost and no pair of documents is ever written out as a row.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components
from reelstat.llm.shingles import mix, shingle_sets
from reelstat.operators.persist import new_run_dir, sized, write_table

# Steep bands: a pair at the least similarity is missed with probability 1e-5,
# one of 20% similarity becomes a candidate with 1e-3, so that clusters of
# candidates don't grow together in a large corpus.
BANDS = 80
BAND_ROWS = 7
UNIVERSE = 1 << 20
SIMILARITY_PERCENT = 75
#: Shingles that one verification group may hold; larger clusters are split.
GROUP_SHINGLES = 2_000_000
#: Members of a split cluster that are repeated in all its groups, to tie them together.
ANCHORS = 32


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The placing permutation, and all circular windows of the second one."""
    rng = np.random.default_rng(20210906)
    place = rng.permutation(UNIVERSE).astype(np.uint32)
    ranks = rng.permutation(UNIVERSE).astype(np.uint32)
    width = BANDS * BAND_ROWS
    circle = np.concatenate([ranks, ranks[: width - 1]])
    return place, np.lib.stride_tricks.sliding_window_view(circle, width)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a non-empty set of 64-bit shingle hashes."""
    place, windows = _permutations()
    at = place[(shingles & np.uint64(UNIVERSE - 1)).astype(np.int64)]
    parts = [windows[at[i : i + 256]].min(axis=0) for i in range(0, len(at), 256)]
    return functools.reduce(np.minimum, parts)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of the key."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


_SIGNED = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_digest", pa.binary()), ("bands", pa.list_(pa.int64()))]
)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for shingles in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            bands.append(band_keys(signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, _SIGNED.field("bands").type)],
            schema=_SIGNED,
        )


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the lowest position among the sets it reaches through links.

    Two sets are linked when their intersection is at least
    ``SIMILARITY_PERCENT`` of their union.  Each set reached is compared with
    the sets not reached yet, all in one sweep, so a group of m near copies
    costs far fewer than m * m comparisons while every link that could join
    two groups is tested.
    """
    found = np.full(len(sets), -1, dtype=np.int64)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    ends = np.cumsum(sizes)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=bool)
    rest, rest_codes = np.arange(len(sets)), codes
    for root in range(len(sets)):
        queue = [root] if found[root] < 0 else []
        while queue:
            at = queue.pop()
            found[at] = root
            keep = found[rest] < 0
            rest, rest_codes = rest[keep], rest_codes[np.repeat(keep, sizes[rest])]
            if not len(rest):
                return np.where(found < 0, root, found)
            own = codes[ends[at] - sizes[at] : ends[at]]
            marked[own] = True
            starts = np.cumsum(sizes[rest]) - sizes[rest]
            common = np.add.reduceat(marked[rest_codes], starts, dtype=np.int64)
            marked[own] = False
            reached = rest[100 * common >= SIMILARITY_PERCENT * (sizes[rest] + sizes[at] - common)]
            found[reached] = root
            queue.extend(reached.tolist())
    return found


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with the same group, as (a, b) with b the run's lowest reached id."""
    group, ids, texts = None, [], []

    def flush():
        pairs = [(i, s) for i, s in zip(ids, shingle_sets(texts)) if len(s)]
        pairs.sort(key=lambda pair: pair[0])
        own = np.array([i for i, _ in pairs], dtype=np.int64)
        low = own[linked_groups([s for _, s in pairs])] if pairs else own
        return pa.RecordBatch.from_arrays([pa.array(own), pa.array(low)], names=["a", "b"])

    for batch in batches:
        for key, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("group", "doc_id", "text"))):
            if key != group:
                if len(ids) > 1:
                    yield flush()
                group, ids, texts = key, [], []
            ids.append(doc_id)
            texts.append(text)
    if len(ids) > 1:
        yield flush()


def _verified_links(grouped: DataFrame) -> DataFrame:
    """``grouped`` has group, doc_id and text; every group fits one task."""
    return (
        grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_link, "a long, b long")
    )


def _candidate_edges(classes: DataFrame) -> DataFrame:
    """Each class tied to the smallest class in every band bucket it shares."""
    keyed = classes.select("class_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    shared = shared.filter("low < high").select("band", "low")
    return keyed.join(shared, "band").filter("class_id > low").select(F.col("class_id").alias("a"), F.col("low").alias("b"))


def near_duplicates(docs: DataFrame, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id and text; further columns are ignored.  component_id
    is the smallest doc_id reachable over links of ``SIMILARITY_PERCENT``
    similarity or more on five-word shingle sets; kept marks the document that
    carries it.  A null or empty text has no shingles and is linked with
    nothing.  Rows repeating a doc_id count as one node; a row without doc_id
    takes no part and is kept with a null component.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = write_table(
        texts.mapInArrow(_sign, "doc_id long, n_shingles long, set_digest binary, bands array<long>"), f"{run}/signed"
    )
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = write_table(usable.groupBy("set_digest").agg(F.min("doc_id").alias("class_id")), f"{run}/classes")
    heads = usable.join(classes, "set_digest").filter("doc_id = class_id").select("class_id", "n_shingles", "bands")
    clusters = connected_components(_candidate_edges(heads))

    weights = clusters.join(usable.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    loads = weights.groupBy("component").agg(F.sum("n_shingles").alias("load"), F.count("*").alias("members"))
    members = write_table(
        clusters.join(loads, "component").select(
            F.col("node").alias("doc_id"),
            F.col("component").alias("cluster"),
            F.ceil(F.col("load") / group_shingles).cast("int").alias("parts"),
            "members",
        ),
        f"{run}/members",
    )
    candidates = write_table(texts.join(sized(members), "doc_id"), f"{run}/candidates")
    links = write_table(_verified_links(_first_groups(candidates)), f"{run}/links")
    if not members.filter("parts > 1").isEmpty():
        links = links.unionByName(_links_across_parts(candidates, links, run))
    reached = connected_components(links)

    placed = signed.join(classes, "set_digest", "left").join(
        reached.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    component = F.when(
        F.col("doc_id").isNotNull(),
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id")).otherwise(F.col("doc_id")),
    )
    return placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _part(column: str = "parts"):
    return F.pmod(F.xxhash64("doc_id"), F.col(column)).cast("int")


def _first_groups(candidates: DataFrame) -> DataFrame:
    """Clusters as groups; those too large are dealt into parts that share a few anchors."""
    anchor = F.pmod(F.xxhash64("doc_id", F.lit("anchor")), F.greatest(F.lit(1), F.col("members") / ANCHORS).cast("long")) == 0
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    parts = F.when((F.col("parts") > 1) & anchor, everywhere).otherwise(F.array(_part()))
    spread = candidates.select("doc_id", "text", "cluster", F.explode(parts).alias("part"))
    return spread.select(F.xxhash64("cluster", "part").alias("group"), "doc_id", "text")


def _links_across_parts(candidates: DataFrame, links: DataFrame, run: str) -> DataFrame:
    """Remaining links between different parts of split clusters.

    Once the parts' own links are known, a missing link has an end outside
    the cluster's largest component.  Those documents, in blocks, meet every
    part once.
    """
    split = candidates.filter("parts > 1")
    known = connected_components(links).withColumnRenamed("node", "doc_id")
    labelled = split.select("doc_id", "cluster", "parts").join(known, "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    counts = labelled.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("top")).select("cluster", F.col("top.component").alias("main"))
    outside = labelled.join(largest, "cluster").filter("component != main")
    blocks = outside.groupBy("cluster").agg(F.count("*").alias("n_outside"))
    blocks = split.groupBy("cluster").agg(F.first("members").alias("all"), F.first("parts").alias("p")).join(blocks, "cluster")
    blocks = write_table(
        blocks.select("cluster", F.ceil(F.col("n_outside") * F.col("p") / F.col("all")).cast("int").alias("blocks")),
        f"{run}/blocks",
    )
    rows = split.join(blocks, "cluster")
    inner = rows.select("doc_id", "text", "cluster", _part().alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    outer = rows.join(outside.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", "text", "cluster", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), _part("blocks").alias("block")
    )
    met = inner.unionByName(outer).select(F.xxhash64("cluster", "part", "block").alias("group"), "doc_id", "text")
    return write_table(_verified_links(met), f"{run}/across")
