"""Near-duplicate vectors by cosine, searched with coarse inverted lists and product-quantised residuals.

On unit vectors a cosine bound is a bound ``radius`` on the straight distance. Two facts make the
search exact rather than approximate. A vector can only have partners in another list if it lies
within ``radius`` of the plane between the two list centres, which says which lists to probe. And a
code is off by a known amount, its stored error, so a table-lookup distance above ``radius`` plus
that error rules a pair out for certain. What is left is checked with the true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.llm.common import pinned, read_table
from slicekeeper.llm.components import connected_components

SUBSPACES = 8
CODES = 64


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (-2 * points @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points``; starts from points spread over the sample and keeps empty centres in place."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _slices(width: int) -> list[slice]:
    edges = np.linspace(0, width, min(SUBSPACES, width) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def fit_quantiser(sample: np.ndarray, lists: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """List centres, and for each subspace the code words of what is left after subtracting the centre."""
    centres = _k_means(sample, lists)
    rest = sample - centres[_nearest(sample, centres)]
    return centres, [_k_means(rest[:, part], CODES) for part in _slices(sample.shape[1])]


def encode(points: np.ndarray, owner: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the points' residuals to their list centres ``owner``, and how far each code is off."""
    rest = points - owner
    codes = np.empty((len(points), len(books)), np.uint8)
    for i, (part, book) in enumerate(zip(_slices(points.shape[1]), books, strict=True)):
        codes[:, i] = _nearest(rest[:, part], book)
        rest[:, part] -= book[codes[:, i]]
    return codes, np.sqrt((rest**2).sum(axis=1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def probes(points: np.ndarray, centres: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's own list, and every (point, list) that can hold a partner within ``radius``."""
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
    own = squares.argmin(axis=1)
    between = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(axis=2), 0)) if len(centres) < 512 else None
    gaps = between[own] if between is not None else np.sqrt(np.stack([((centres - c) ** 2).sum(axis=1) for c in centres[own]]))
    excess = squares - squares[np.arange(len(points)), own][:, None]
    asked, where = np.nonzero(excess <= 2 * gaps * (radius + 1e-6) + 1e-9)
    return own, asked, where


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few of the given links that connect the same nodes: each node to the smallest in its component."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    apart = root != np.arange(len(nodes))
    return nodes[apart], nodes[root[apart]]


def _link_group(members: pd.DataFrame, askers: pd.DataFrame, centre: np.ndarray, books: list[np.ndarray], least: float):
    """Links between the members of one list block and the vectors that probe it."""
    radius = np.sqrt(2 - 2 * least)
    width = len(centre)
    inside = np.stack(members["vector"].to_numpy())
    codes, errors = encode(inside, centre, books)
    ids, weights = members["node"].to_numpy(), members["copies"].to_numpy()
    found_a, found_b, counts = [], [], []
    for start in range(0, len(askers), 512):
        block = askers.iloc[start : start + 512]
        asking, names = np.stack(block["vector"].to_numpy()), block["node"].to_numpy()
        squares = np.zeros((len(block), len(inside)), np.float32)
        for i, (part, book) in enumerate(zip(_slices(width), books, strict=True)):
            rest = asking[:, part] - centre[part]
            table = (rest**2).sum(axis=1)[:, None] - 2 * rest @ book.T + (book**2).sum(axis=1)
            squares += table.astype(np.float32)[:, codes[:, i]]
        a, b = np.nonzero(squares <= (radius + errors + 1e-3) ** 2)
        exact = np.einsum("ij,ij->i", asking[a], inside[b]) if len(a) < 1 << 18 else (asking @ inside.T)[a, b]
        close = (exact >= least) & (names[a] != ids[b])
        a, b = a[close], b[close]
        counts.append(np.bincount(a, weights[b], len(block)).astype(np.int64))
        if len(a):
            for ends, other in zip((found_a, found_b), _forest(names[a], ids[b]), strict=True):
                ends.append(other)
    return np.concatenate(counts), found_a, found_b


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, sample_rows: int = 20_000, block_rows: int = 2048
) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``) with its links and component.

    Vectors are compared when their labels are equal and not NULL. Vectors that are NULL, zero or hold
    NULL or non-finite components link with nothing; neither do vectors of different length. Returns
    ``vec_id``, ``n_links`` (how many other rows have a cosine of at least ``least_cosine``),
    ``component_id`` (smallest ``vec_id`` reachable, itself included) and ``kept``.

    Equal vectors of a label are searched once and counted with their number. The quantiser is fitted
    on at most ``sample_rows`` vectors; every vector is indexed.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"), "label")
    nodes = pinned(
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    single = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    widths = [r[0] for r in nodes.select(F.size("vector")).distinct().collect()]
    result = single
    for width in widths:  # one index for each vector length
        found = _search(nodes.where(F.size("vector") == width), least_cosine, sample_rows, block_rows)
        linked = rows.where("vector is not null").join(found, ["label", "vector"])
        result = result.unionByName(linked.select("vec_id", "n_links", "component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _search(nodes: DataFrame, least: float, sample_rows: int, block_rows: int) -> DataFrame:
    """``n_links`` and ``component_id`` for every distinct vector of one length."""
    total = nodes.count()
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(sample_rows).select("vector").toPandas()
    lists = int(min(1024, max(1, round(total**0.5 / 4))))
    centres, books = fit_quantiser(_unit(np.stack(sample["vector"].to_numpy()).astype(float)), lists)
    radius = float(np.sqrt(2 - 2 * least))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["vector"].flatten().to_numpy()
            own, asked, where = probes(_unit(flat.reshape(len(batch), -1)), centres, radius)
            # An owner row stores the vector in its list; an asker row searches that list.
            at = np.concatenate([np.arange(len(batch)), asked])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["label"].take(pa.array(at)),
                    pa.array(np.concatenate([own, where]).astype(np.int32)),
                    pa.array(np.arange(len(at)) < len(batch)),
                    batch["node"].take(pa.array(at)),
                    batch["copies"].take(pa.array(at)),
                    batch["vector"].take(pa.array(at)),
                ],
                names=["label", "list", "owner", "node", "copies", "vector"],
            )

    kind = nodes.schema["label"].dataType.simpleString()
    placed = pinned(
        nodes.select("label", "node", "copies", "vector").mapInArrow(
            probe, f"label {kind}, list int, owner boolean, node long, copies long, vector array<double>"
        ),
        "inverted-lists",
    )
    # Long lists are split: every block of members meets every block of askers in a task of its own.
    sizes = placed.groupBy("label", "list").agg(
        F.ceil(F.count_if("owner") / block_rows).cast("int").alias("member_blocks"),
        F.ceil(F.count_if(~F.col("owner")) / block_rows).cast("int").alias("asker_blocks"),
    )
    sized = placed.join(sizes.where("member_blocks > 0"), ["label", "list"])
    mark = F.xxhash64("node")
    members = sized.where("owner").select(
        "label", "list", F.pmod(mark, "member_blocks").alias("m"), F.explode(F.sequence(F.lit(0), F.col("asker_blocks") - 1)).alias("q"),
        "owner", "node", "copies", "vector",
    )
    askers = sized.where(~F.col("owner")).select(
        "label", "list", F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("m"), F.pmod(mark, "asker_blocks").alias("q"),
        "owner", "node", "copies", "vector",
    )

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group["vector"] = list(_unit(np.stack(group["vector"].to_numpy())))
        own, asking = group[group["owner"]], group[~group["owner"]]
        if own.empty or asking.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []}).astype("Int64")
        counts, a, b = _link_group(own, asking, centres[key[1]], books, least)
        some = counts > 0
        tallies = pd.DataFrame({"node": asking["node"].to_numpy()[some], "links": counts[some]})
        ends = pd.DataFrame({"node": np.concatenate(a or [[]]), "other": np.concatenate(b or [[]])})
        return pd.concat([tallies, ends]).reindex(columns=["node", "links", "other"]).astype("Int64")

    found = pinned(
        members.withColumn("m", F.col("m").cast("int"))
        .unionByName(askers.withColumn("q", F.col("q").cast("int")))
        .groupBy("label", "list", "m", "q")
        .applyInPandas(link, "node long, links long, other long"),
        "vector-links",
    )
    counts = found.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    rooted = (
        nodes.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(first, "root").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the component it belongs to."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
