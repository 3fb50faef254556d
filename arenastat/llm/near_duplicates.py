"""Near-duplicate documents: an exact Jaccard join on word shingles.

The join is a product of the sparse document-by-shingle matrix with its own
transpose, taken block by block. Each cell of the product is an overlap count.
Only blocks that can hold a link are multiplied:

1. Documents with equal shingle sets form a class; one representative joins.
2. A representative of n shingles is indexed under its first
   n - ceil(0.8 n) + l shingles only, in an order that is the same for all.
   Two sets with a similarity of 0.8 always share l of these, for the smaller l
   of the two. A set that shares fewer with all others together has no partner.
3. All representatives under one shingle join the group of the smallest among
   them. So every possible link lies inside some group, and a document joins
   few groups however many shingles it shares.
4. Each group is cut into blocks of bounded size. A task multiplies one pair of
   blocks and returns a row per linked document, never a row per pair.

The common order puts frequent shingles last, so that a passage which many
documents quote groups no documents. The order decides the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.llm.bitmaps import marked, marks
from arenastat.llm.components import connected_components
from arenastat.llm.shingles import mix, shingle_sets
from arenastat.session import run_dir, text_batches, write_table

# Two documents link when 100 * shared >= THRESHOLD * union.
THRESHOLD = 80
# Shingles counted as frequent, and how many of them the order tells apart.
FREQUENT = 12
FREQUENT_KEPT = 1 << 19
# A block of the product holds about this many documents and shingles.
BLOCK_DOCS = 256
BLOCK_SHINGLES = 1 << 19
# Shingles counted together when looking for frequent ones; columns multiplied together.
_COUNTED = 1 << 21
_COLUMNS = 1 << 12


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of one stretch share, with their counts."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(sets)
        every.sort()
        values, again = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(again + 1)], names=["shingle", "n"])

    held, size = [], 0
    for batch in batches:
        for own in shingle_sets(batch.column(0)):
            held.append(own)
            size += len(own)
            if size >= _COUNTED:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def _frequent(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the rank of each by frequency.

    At most ``FREQUENT_KEPT`` values reach the driver.
    """
    rows = (
        docs.select(text).mapInArrow(_repeated, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT_KEPT).toPandas()
    )
    values = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], (len(values) - order).astype(np.int64)


def _must_share(n):
    """l for a set of ``n`` shingles, as a number or a column."""
    return 1 + n // 10 if isinstance(n, int) else 1 + F.floor(n / 10)


def _describe(threshold: int, shared):
    """Per document: set size, a 128-bit signature of the set, and the shingles it is indexed under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = shared.value
        for batch in batches:
            sizes, first, second, index = [], [], [], []
            for own in shingle_sets(batch.column(1)):
                n = len(own)
                sizes.append(n)
                first.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                second.append(int(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                kept = n + (-threshold * n // 100) + _must_share(n) if n else 0
                if len(frequent) and n:
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    own = own[np.argsort(np.where(frequent[at] == own, rank[at], 0), kind="stable")]
                index.append(own[:kept].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 _lists(index)], names=["id", "n", "sig1", "sig2", "index"])

    return run


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Long arrays as one Arrow list column."""
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays) if arrays else np.empty(0, np.int64)))


def _incidence(owner: np.ndarray, column: np.ndarray, rows: int, low: int) -> np.ndarray:
    """The dense slice of the incidence matrix with the columns from ``low`` on."""
    here = (column >= low) & (column < low + _COLUMNS)
    out = np.zeros((rows, _COLUMNS), np.float32)
    out[owner[here], column[here] - low] = 1
    return out


def _product(left: pa.Array, right: pa.Array) -> np.ndarray:
    """How many values each list of ``left`` shares with each of ``right``."""
    sides = []
    for side in (left, right):
        lengths = pc.list_value_length(side).to_numpy(zero_copy_only=False)
        sides.append((np.repeat(np.arange(len(side)), lengths), side.flatten().to_numpy(zero_copy_only=False)))
    (own_l, val_l), (own_r, val_r) = sides
    common = np.intersect1d(val_l, val_r)
    total = np.zeros((len(left), len(right)), np.float32)
    if not len(common):
        return total
    at_l, at_r = (np.minimum(np.searchsorted(common, v), len(common) - 1) for v in (val_l, val_r))
    in_l, in_r = common[at_l] == val_l, common[at_r] == val_r
    own_l, at_l, own_r, at_r = own_l[in_l], at_l[in_l], own_r[in_r], at_r[in_r]
    for low in range(0, len(common), _COLUMNS):
        total += _incidence(own_l, at_l, len(left), low) @ _incidence(own_r, at_r, len(right), low).T
    return total


def _multiply(threshold: int):
    """One block pair: the links of each document and the smallest document its links reach here."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group, i, j = (k.as_py() for k in key)
        sets = _lists([own.view(np.int64) for own in shingle_sets(table["text"].combine_chunks())])
        table = table.drop_columns("text").append_column("shingles", sets)
        table = table.filter(pc.equal(pc.list_value_length(sets), table["n"])).combine_chunks()
        part = table["part"].to_numpy()
        left, right = table.filter(pa.array(part == i)), table.filter(pa.array(part == j))
        ids_l, ids_r = left["id"].to_numpy(), right["id"].to_numpy()
        n_l, n_r = left["n"].to_numpy()[:, None], right["n"].to_numpy()[None, :]
        small, large = np.minimum(n_l, n_r), np.maximum(n_l, n_r)
        able = (100 * small >= threshold * large) & (ids_l[:, None] != ids_r[None, :])
        if able.any():
            overlap = _product(left["shingles"].combine_chunks(), right["shingles"].combine_chunks()).astype(np.int64)
            able &= 100 * overlap >= threshold * (n_l + n_r - overlap)
        if able.any():
            # A pair that shares an earlier group was counted there.
            earlier = [pa.array([[g for g in x if g < group] for x in side["groups"].to_pylist()], pa.list_(pa.int64()))
                       for side in (left, right)]
            able &= _product(*earlier) == 0
        ids, copies = np.concatenate((ids_l, ids_r)), (left["copies"].to_numpy(), right["copies"].to_numpy())
        reach = np.arange(len(ids))[np.argsort(np.argsort(ids, kind="stable"), kind="stable")] if len(ids) else ids
        by_rank = np.sort(ids)
        near_l, near_r = reach[: len(ids_l)].copy(), reach[len(ids_l):].copy()
        far = len(ids)
        while True:  # the smallest rank spreads along the links until nothing changes
            new_l = np.minimum(near_l, np.where(able, near_r[None, :], far).min(axis=1, initial=far))
            new_r = np.minimum(near_r, np.where(able, new_l[:, None], far).min(axis=0, initial=far))
            if (new_l == near_l).all() and (new_r == near_r).all():
                break
            near_l, near_r = new_l, new_r
        out_id, out_root, out_links = [ids_l], [by_rank[near_l]], [able @ copies[1]]
        if i != j:
            out_id, out_root, out_links = out_id + [ids_r], out_root + [by_rank[near_r]], out_links + [copies[0] @ able]
        out = pa.table({"id": np.concatenate(out_id), "root": np.concatenate(out_root),
                        "links": np.concatenate(out_links).astype(np.int64)})
        return out.filter(pc.greater(out["links"], 0))

    return run


def _keep_marked(shared):
    """The id and text of rows whose hashed id is in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(batch.column(2).to_numpy().view(np.uint64), shared.value))).select(["id", "text"])

    return run


def _without_contained(members: DataFrame) -> DataFrame:
    """Drop groups of one, and each group whose documents all belong to one earlier group, which compares them anyway."""
    lists = members.groupBy("id").agg(F.collect_set("group").alias("groups")).select("groups", F.explode("groups").alias("group"))
    shared = lists.select("group", F.explode(F.filter("groups", lambda g: g < F.col("group"))).alias("earlier")).groupBy(
        "group", "earlier").agg(F.count("*").alias("n"))
    sizes = members.groupBy("group").agg(F.count("*").alias("n"))
    needless = shared.join(sizes, ["group", "n"]).select("group").union(sizes.where("n = 1").select("group"))
    return members.join(needless.distinct(), "group", "left_anti")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of at least ``threshold`` percent. ``component_id`` is
    the smallest id that links reach, the document's own included, and
    ``n_links`` counts the documents it links with directly, copies included.

    A null, empty or wordless text has no shingles and links with nothing. Rows
    that repeat an id count as one document. A row with a null id gets a null
    component. Other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    with text_batches(spark):
        frequent = spark.sparkContext.broadcast(_frequent(docs, "text"))
        found = write_table(
            docs.mapInArrow(_describe(threshold, frequent), "id long, n long, sig1 long, sig2 long, index array<long>"),
            f"{folder}/described")
    signature = ["n", "sig1", "sig2"]
    real = found.where("n > 0 and id is not null")

    # One representative per distinct set, indexed under its first shingles.
    postings = real.groupBy(*signature).agg(F.min("id").alias("id"), F.first("index").alias("index")).select(
        "id", F.explode("index").alias("shingle"))
    under = Window.partitionBy("shingle").orderBy("id")
    met = postings.select(
        "id", F.first("id").over(under.rowsBetween(Window.unboundedPreceding, 0)).alias("group"), F.lead("id").over(under).alias("next"))
    hits = write_table(
        met.where("id <> group or next is not null").groupBy("id", "group").agg(F.count("*").alias("hits")), f"{folder}/hits")
    classes = real.groupBy(*signature).agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies"))
    least = _must_share(F.ceil(F.col("n") * threshold / 100))
    able = hits.groupBy("id").agg(F.sum("hits").alias("hits")).join(classes, "id").where(F.col("hits") >= least).select("id")
    members = hits.join(able, "id").select("id", "group")
    members = write_table(_without_contained(members), f"{folder}/groups")
    sized = members.join(classes.select("id", "n", "copies"), "id")
    parts = sized.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("parts"))
    homes = write_table(sized.join(parts, "group").groupBy("id", "n", "copies").agg(
        F.collect_list(F.struct("group", "parts")).alias("homes")), f"{folder}/homes")
    # Texts travel to the blocks, not sets: a compressed text takes less than half the room of its hashes.
    # Only those of documents that are compared leave their partition.
    compared = marks(homes, F.xxhash64("id"))
    texts = docs.where("id is not null").withColumn("hash", F.xxhash64("id")).mapInArrow(_keep_marked(compared), "id long, text string")
    placed = homes.join(texts, "id").select(
        "id", "n", "copies", "text", F.col("homes.group").alias("groups"), F.explode("homes").alias("home"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("home.parts")))
    cells = placed.select(
        "id", "n", "copies", "text", "groups", "part", F.col("home.group").alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("home.parts") - 1)).alias("other"))
    cells = cells.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("other")
    with text_batches(spark):
        linked = write_table(
            cells.groupBy("group", "i", "j").applyInArrow(_multiply(threshold), "id long, root long, links long"),
            f"{folder}/linked")

    roots = connected_components(linked.select("id", "root"))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    linked_class = classes.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left").select(
        *signature, F.coalesce("root", "id").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    noted = linked_class.where("links > 0")
    return found.select("id", *signature).join(noted, signature, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).alias("n_links"))
