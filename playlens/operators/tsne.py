"""t-SNE maps of factor vectors, computed as Spark jobs.

t-SNE places points in the plane so that points close in the factor space stay close. The
classic solver holds all pairwise affinities on one machine; here every step is a distributed
job whose driver-side state has a fixed size, independent of the number of points:

* **Affinities** use each point's ``3 * perplexity + 1`` nearest neighbours (exact, by the block
  top-k search on vectors augmented so a dot product is minus half the squared distance). A
  per-point bisection in an Arrow-batched pandas UDF finds the Gaussian width whose perplexity
  matches, and the conditional probabilities are symmetrised with a group-by over edge pairs.
* **Attraction** needs the same edges in every step, so they are stored once, in blocks that hold all
  edges of their points. The task of a block reads its edges and, from the stored positions, those that
  its edges lead to. So a step moves its points without joining or shuffling the edges.
* **Repulsion** is read from a field on a regular grid (particle-mesh): points spread unit mass
  onto the four surrounding grid nodes (a group-by over nodes), the three kernel sums over all
  nodes are one FFT convolution of that grid on the driver, and each point reads its force back
  by bilinear interpolation. The grid has at most ``MAX_GRID_SIDE`` nodes per side, so what the
  driver holds and broadcasts is bounded.
* Positions are written under the run's work folder after every step (two alternating
  folders), so a step's plan reads one stored table: lineage stays one step long and a lost
  executor repeats only the current step.

The optimiser follows the usual schedule: early exaggeration of the affinities with momentum
0.5, then momentum 0.8, per-coordinate gains, and learning rate max(N / exaggeration / 4, 50).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from playlens.operators.topk import block_top_k, read_stored
from playlens.session import default_parallelism, work_path

# Grid nodes per side the spacing aims for, the most allowed, and the largest spacing accepted
# while the side stays within the limit (the kernels change on a scale of one unit).
GRID_SIDE = 256
MAX_GRID_SIDE = 1024
MAX_SPACING = 0.5
# Edges that one task holds, and the fewest that are worth a task of their own.
EDGES_PER_TASK = 4_000_000
LEAST_EDGES_PER_TASK = 100_000


@dataclass(frozen=True)
class TsneParams:
    """Settings of one map: perplexity, steps, early exaggeration and its length, learning rate
    (None = max(N / exaggeration / 4, 50)), and the scale of the initial positions."""

    perplexity: float = 20.0
    iterations: int = 300
    exaggeration: float = 12.0
    exaggeration_iterations: int = 250
    learning_rate: float | None = None
    init_scale: float = 1e-4


def _augment(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries (x, 1, -|x|^2/2) and candidates (y, -|y|^2/2, 1): their dot product is -|x-y|^2/2."""
    f = F.transform("features", lambda v: v.cast("double"))
    half_norm = F.aggregate("f", F.lit(0.0).cast("double"), lambda a, v: a + v * v) * F.lit(0.5)
    base = points.filter(F.col("features").isNotNull()).select(F.col("id").cast("int").alias("id"), f.alias("f"))
    half = base.select("id", "f", half_norm.alias("h"))
    queries = half.select("id", F.concat("f", F.array(F.lit(1.0), -F.col("h"))).alias("features"))
    candidates = half.select("id", F.concat("f", F.array(-F.col("h"), F.lit(1.0))).alias("features"))
    return queries, candidates


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """(id, nbr, d2): each point's k nearest other points by squared Euclidean distance, exact,
    ties by neighbour id."""
    queries, candidates = _augment(points)
    flat = block_top_k(queries, candidates, k, exclude_self=True)
    return flat.select(F.col("query").alias("id"), F.col("cand").alias("nbr"),
                       F.greatest(F.lit(0.0), F.col("score") * F.lit(-2.0)).alias("d2"))


def conditional_probabilities(d2: np.ndarray, perplexity: float, steps: int = 100,
                              tol: float = 1e-5) -> np.ndarray:
    """Rows of p(j|i) over each row's neighbours: Gaussian weights exp(-beta d2) normalised to
    one, with beta per row found by bisection so the row's entropy (nats) is log(perplexity).
    Infinite distances (padding) get probability 0."""
    rows = d2.shape[0]
    finite = np.isfinite(d2)
    shift = np.where(finite, d2, np.inf).min(axis=1, initial=np.inf)
    shift = np.where(np.isfinite(shift), shift, 0.0)
    d = np.where(finite, d2 - shift[:, None], np.inf)
    target = math.log(perplexity)
    beta = np.ones(rows)
    lo = np.full(rows, -np.inf)
    hi = np.full(rows, np.inf)
    p = np.zeros_like(d)
    for _ in range(steps):
        p = np.exp(-d * beta[:, None])
        total = np.maximum(p.sum(axis=1), 1e-300)
        mean_d = np.where(finite, d * p, 0.0).sum(axis=1) / total
        entropy = np.log(total) + beta * mean_d
        diff = entropy - target
        if np.all(np.abs(diff) <= tol):
            break
        up = diff > 0
        lo = np.where(up, beta, lo)
        hi = np.where(up, hi, beta)
        beta = np.where(up, np.where(np.isinf(hi), beta * 2.0, (beta + hi) / 2.0),
                        np.where(np.isinf(lo), beta / 2.0, (beta + lo) / 2.0))
    p = np.exp(-d * beta[:, None])
    return p / np.maximum(p.sum(axis=1), 1e-300)[:, None]


def _probability_udf(perplexity: float):
    @pandas_udf(T.ArrayType(T.DoubleType()))
    def probabilities(d2: pd.Series) -> pd.Series:
        width = max((len(v) for v in d2), default=0)
        mat = np.full((len(d2), max(width, 1)), np.inf)
        for r, v in enumerate(d2):
            mat[r, :len(v)] = v
        p = conditional_probabilities(mat, perplexity)
        return pd.Series([p[r, :len(v)] for r, v in enumerate(d2)])
    return probabilities


def joint_probabilities(neighbours: DataFrame, perplexity: float, n_points: int) -> DataFrame:
    """(i, j, p): symmetric joint affinities (p(j|i) + p(i|j)) / 2N over neighbour edges in both
    directions; they sum to one."""
    lists = neighbours.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("d2", "nbr"))).alias("_n"))
    with_p = lists.select("id", F.col("_n.nbr").alias("_j"),
                          _probability_udf(perplexity)(F.col("_n.d2")).alias("_p"))
    cond = with_p.select("id", F.explode(F.arrays_zip("_j", "_p")).alias("_e")).select(
        F.col("id").alias("i"), F.col("_e._j").alias("j"), F.col("_e._p").alias("p"))
    both = cond.unionByName(cond.select(F.col("j").alias("i"), F.col("i").alias("j"), "p"))
    return both.groupBy("i", "j").agg((F.sum("p") / F.lit(2.0 * n_points)).alias("p"))


def grid_spacing(extent: float) -> float:
    """Node spacing for points spread over ``extent``: about GRID_SIDE nodes per side, coarser
    only when MAX_SPACING would need more than MAX_GRID_SIDE nodes."""
    extent = max(extent, 1e-12)
    h = extent / GRID_SIDE
    if h > MAX_SPACING:
        h = max(MAX_SPACING, extent / MAX_GRID_SIDE)
    return h


def splat(positions: DataFrame, h: float) -> DataFrame:
    """(gx, gy, mass): unit mass of each point spread bilinearly onto the four surrounding nodes."""
    sx, sy = F.col("x") / F.lit(h), F.col("y") / F.lit(h)
    base = positions.select(F.floor(sx).cast("long").alias("_ix"), F.floor(sy).cast("long").alias("_iy"),
                            (sx - F.floor(sx)).alias("_fx"), (sy - F.floor(sy)).alias("_fy"))
    corners = F.array(*[
        F.struct((F.col("_ix") + dx).alias("gx"), (F.col("_iy") + dy).alias("gy"),
                 ((F.col("_fx") if dx else 1 - F.col("_fx")) * (F.col("_fy") if dy else 1 - F.col("_fy")))
                 .alias("mass"))
        for dx in (0, 1) for dy in (0, 1)])
    return (base.select(F.explode(corners).alias("_c")).select("_c.*")
            .groupBy("gx", "gy").agg(F.sum("mass").alias("mass")))


@dataclass(frozen=True)
class RepulsionField:
    """Kernel sums on grid nodes (origin gx0, gy0; spacing h): fx, fy give sum_j q_ij^2 (y_i - y_j)
    at a node, and z is sum over pairs i != j of q_ij, with q = 1 / (1 + |y_i - y_j|^2)."""

    gx0: int
    gy0: int
    h: float
    fx: np.ndarray
    fy: np.ndarray
    z: float


def _fast_length(least: int) -> int:
    """The smallest length from ``least`` on that is a power of two, or one and a half times or five quarters of one."""
    power = 1 << max(0, (least - 1).bit_length())
    return min(n for n in (power * 5 // 8, power * 3 // 4, power) if n >= least)


def repulsion_field(nodes: pd.DataFrame, h: float, n_points: int) -> RepulsionField:
    """Convolve the node masses with the three t-SNE kernels (one FFT each way)."""
    gx0, gy0 = int(nodes["gx"].min()), int(nodes["gy"].min())
    sx, sy = int(nodes["gx"].max()) - gx0 + 1, int(nodes["gy"].max()) - gy0 + 1
    mass = np.zeros((sx, sy))
    np.add.at(mass, (nodes["gx"].to_numpy() - gx0, nodes["gy"].to_numpy() - gy0), nodes["mass"].to_numpy())
    dx = (np.arange(-(sx - 1), sx) * h)[:, None]
    dy = (np.arange(-(sy - 1), sy) * h)[None, :]
    q = 1.0 / (1.0 + dx * dx + dy * dy)
    # What wraps around at this size falls on sums that are not read.
    shape = (_fast_length(2 * sx - 1), _fast_length(2 * sy - 1))
    fm = np.fft.rfft2(mass, shape)

    def conv(kernel):
        full = np.fft.irfft2(fm * np.fft.rfft2(kernel, shape), shape)
        return full[sx - 1:2 * sx - 1, sy - 1:2 * sy - 1]

    phi = conv(q)
    fx = conv(q * q * dx)
    fy = conv(q * q * dy)
    z = max(float((mass * phi).sum()) - n_points, 1e-12)
    return RepulsionField(gx0, gy0, h, fx, fy, z)


def _bilinear(field: np.ndarray, ax: np.ndarray, ay: np.ndarray, fx: np.ndarray, fy: np.ndarray) -> np.ndarray:
    sx, sy = field.shape
    ax1 = np.clip(ax + 1, 0, sx - 1)
    ay1 = np.clip(ay + 1, 0, sy - 1)
    ax0 = np.clip(ax, 0, sx - 1)
    ay0 = np.clip(ay, 0, sy - 1)
    return (field[ax0, ay0] * (1 - fx) * (1 - fy) + field[ax1, ay0] * fx * (1 - fy)
            + field[ax0, ay1] * (1 - fx) * fy + field[ax1, ay1] * fx * fy)


POSITION_SCHEMA = "id int, x double, y double, ux double, uy double, gainx double, gainy double"
STATE = ("x", "y", "ux", "uy", "gainx", "gainy")


def store_edges(edges: DataFrame, positions: DataFrame, path: str) -> list[str]:
    """Write the edges (i, j, p) to a new folder in blocks by ``i``; returns their files.

    Each point also gets an edge of weight 0 to itself, so that one without neighbours is in a block too.
    """
    count = edges.count()
    blocks = max(1, math.ceil(count / EDGES_PER_TASK),
                 min(default_parallelism(edges.sparkSession), count // LEAST_EDGES_PER_TASK))
    own = positions.select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(0.0).alias("p"))
    rows = edges.select(F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"), "p").union(own)
    rows.repartition(blocks, "i").sortWithinPartitions("i", "j").write.parquet(path)
    return sorted(edges.sparkSession.read.schema(rows.schema).parquet(path).inputFiles())


def _columns(files: Sequence[str], names: Sequence[str]) -> list[np.ndarray]:
    batches = list(read_stored(files, names))
    return [np.concatenate([batch.column(name).to_numpy() for batch in batches]) for name in names]


def attraction(i: np.ndarray, p: np.ndarray, to: np.ndarray, x: np.ndarray, y: np.ndarray,
               own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per point of a block, the sums over its edges of p_ij q_ij (y_i - y_j) in both coordinates.

    The edges are sorted by ``i``; ``to`` and ``own`` are the places of their ends and of the points in ``x`` and ``y``.
    """
    first = np.flatnonzero(np.append(True, i[1:] != i[:-1]))
    start = np.repeat(own, np.diff(np.append(first, len(i))))
    dx, dy = x[start] - x[to], y[start] - y[to]
    pq = p / (1.0 + dx * dx + dy * dy)
    return np.add.reduceat(pq * dx, first), np.add.reduceat(pq * dy, first)


def _stepper(edge_files: Sequence[str], position_files: Sequence[str], field_bc, exaggeration: float, momentum: float,
             learning_rate: float):
    """Move the points of the numbered blocks of edges."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rf: RepulsionField = field_bc.value
        for block in (int(b) for batch in batches for b in batch.column("id").to_numpy()):
            i, j, p = _columns([edge_files[block]], ["i", "j", "p"])
            needed, to = np.unique(j, return_inverse=True)
            ids = np.unique(i)
            own = np.searchsorted(needed, ids)
            state = np.zeros((len(STATE), len(needed)))
            for batch in read_stored(position_files, ["id", *STATE]):
                found = batch.column("id").to_numpy()
                at = np.minimum(np.searchsorted(needed, found), len(needed) - 1)
                hit = needed[at] == found
                for row, name in zip(state, STATE):
                    row[at[hit]] = batch.column(name).to_numpy()[hit]
            pulls = attraction(i, p, to, *state[:2], own)
            x, y, *rest = state[:, own]
            sx, sy = x / rf.h, y / rf.h
            ix, iy = np.floor(sx), np.floor(sy)
            fx, fy = sx - ix, sy - iy
            ax, ay = ix.astype(np.int64) - rf.gx0, iy.astype(np.int64) - rf.gy0
            out = {"id": ids}
            for name, pos, att, push, upd, gain in zip("xy", (x, y), pulls, (rf.fx, rf.fy), rest[:2], rest[2:]):
                grad = 4.0 * (exaggeration * att - _bilinear(push, ax, ay, fx, fy) / rf.z)
                gain = np.where(upd * grad < 0.0, gain + 0.2, gain * 0.8)
                gain = np.maximum(gain, 0.01)
                upd = momentum * upd - learning_rate * gain * grad
                out |= {name: pos + upd, f"u{name}": upd, f"gain{name}": gain}
            yield pa.RecordBatch.from_pydict({name: pa.array(out[name]) for name in ("id", *STATE)})
    return step


def field_at(positions: DataFrame, n_points: int, spacing: float | None = None) -> RepulsionField:
    """The repulsion field of the current positions; ``spacing`` reuses a node spacing chosen
    from the previous step (saving a pass over the points), else it comes from their extent."""
    if spacing is None:
        extent = positions.agg(F.max("x") - F.min("x"), F.max("y") - F.min("y")).first()
        spacing = grid_spacing(max(float(extent[0] or 0.0), float(extent[1] or 0.0)))
    nodes = splat(positions, spacing).toArrow().to_pandas()
    side = max(int(nodes["gx"].max() - nodes["gx"].min()), int(nodes["gy"].max() - nodes["gy"].min()))
    if side > 2 * MAX_GRID_SIDE:
        # the points spread much faster than the previous step suggested: re-grid on their extent
        spacing = grid_spacing(side * spacing)
        nodes = splat(positions, spacing).toArrow().to_pandas()
    return repulsion_field(nodes, spacing, n_points)


def stored_step(edge_files: Sequence[str], positions: DataFrame, n_points: int, *, exaggeration: float,
                momentum: float, learning_rate: float, spacing: float | None = None):
    """One optimiser step over edges of :func:`store_edges` and positions read from files.

    Returns the new positions (id, x, y, ux, uy, gainx, gainy), lazily, and the broadcast field they read (keep it
    until the new positions are stored).
    """
    spark = positions.sparkSession
    field_bc = spark.sparkContext.broadcast(field_at(positions, n_points, spacing))
    task = _stepper(edge_files, sorted(positions.inputFiles()), field_bc, exaggeration, momentum, learning_rate)
    return spark.range(0, len(edge_files), 1, len(edge_files)).mapInArrow(task, POSITION_SCHEMA), field_bc


def gradient_step(edges: DataFrame, positions: DataFrame, n_points: int, **settings):
    """:func:`stored_step` for any tables of edges (i, j, p) and positions, which are stored first."""
    spark = positions.sparkSession
    path = work_path(spark, "map_step")
    positions.write.parquet(f"{path}/positions")
    stored = spark.read.schema(POSITION_SCHEMA).parquet(f"{path}/positions")
    return stored_step(store_edges(edges, stored, f"{path}/edges"), stored, n_points, **settings)


def initial_positions(coords: DataFrame, scale: float) -> DataFrame:
    """Start from given plane coordinates (id, x, y), scaled so the x spread is ``scale``."""
    sd = coords.agg(F.stddev_pop("x")).first()[0] or 1.0
    factor = scale / sd if sd > 0 else scale
    return coords.select(F.col("id").cast("int").alias("id"), (F.col("x") * factor).alias("x"),
                         (F.col("y") * factor).alias("y"), F.lit(0.0).alias("ux"), F.lit(0.0).alias("uy"),
                         F.lit(1.0).alias("gainx"), F.lit(1.0).alias("gainy"))


def tsne_map(points: DataFrame, start: DataFrame, workdir: str, params: TsneParams = TsneParams()) -> DataFrame:
    """(id, x, y): t-SNE coordinates of ``points`` (id int, features array), starting from the
    plane coordinates ``start`` (id, x, y). Intermediate tables go below ``workdir``."""
    spark = points.sparkSession
    root = workdir.rstrip("/")
    pts = points.filter(F.col("features").isNotNull()).select(F.col("id").cast("int").alias("id"), "features")
    n = pts.count()
    if n < 2:
        return start.join(pts.select("id"), "id").select("id", F.col("x").cast("double"), F.col("y").cast("double"))
    k = min(n - 1, int(3 * params.perplexity + 1))
    joint_probabilities(nearest_neighbours(pts, k), params.perplexity, n).write.parquet(f"{root}/edges")
    initial_positions(start.join(pts.select("id"), "id"), params.init_scale).write.parquet(f"{root}/pos0")
    edges = store_edges(spark.read.parquet(f"{root}/edges"), spark.read.parquet(f"{root}/pos0"), f"{root}/edge_blocks")
    rate = params.learning_rate or max(n / params.exaggeration / 4.0, 50.0)
    current = f"{root}/pos0"
    spacing = None
    for it in range(params.iterations):
        early = it < params.exaggeration_iterations
        moved, field_bc = stored_step(edges, spark.read.schema(POSITION_SCHEMA).parquet(current), n,
                                      exaggeration=params.exaggeration if early else 1.0,
                                      momentum=0.5 if early else 0.8, learning_rate=rate, spacing=spacing)
        field = field_bc.value
        spacing = grid_spacing(1.1 * max(field.fx.shape) * field.h)
        current = f"{root}/pos{1 + it % 2}"
        moved.write.mode("overwrite").parquet(current)
        field_bc.destroy()
    return spark.read.parquet(current).select("id", "x", "y")
