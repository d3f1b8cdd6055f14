"""Find dense clusters of near-duplicate vectors, whose links need no pairwise comparison to count.

By the triangle inequality, two vectors within half the threshold angle of the same centre are
linked. The vectors around one centre form a dense cluster (``crowd``). A poor or missed centre only
affects performance, because unclustered vectors are compared in the usual way.

The sign bits of a sketch assign each vector to a fine bucket (``spot``), which unrelated vectors
rarely share, and to a coarse bucket (``area``). Each sufficiently large fine bucket proposes a
centre to the nearby coarse buckets. A vector joins the first centre within range, in descending
order of support. A cluster is therefore detected however small a fraction of the table it is, and
gets a single id however many fine buckets it spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import unit_hash
from linkloom.llm.arrays import to_unit_vectors
from linkloom.llm.collisions import CollisionScheme
from linkloom.llm.groups import join_skewed_groups, with_group_aggregates
from linkloom.llm.tasks import map_groups
from linkloom.operators.lineage import staged
from linkloom.operators.ordering import top_k

NO_CLUSTER = -1
AREA_ROWS = 4096
# Approximate number of vectors sampled from a fine bucket to compute its centre.
ROWS_PER_CENTRE = 64
CENTRES_PER_AREA = 256
# Safety margin, well above the floating-point error of a cosine.
_MARGIN = 1e-9


def pack_sign_bits(sketches: np.ndarray) -> np.ndarray:
    """Pack each sketch's sign bits into an integer, with the first projection in the lowest bit."""
    signs = sketches[:, :48] >= 0
    return signs @ (1 << np.arange(signs.shape[1]))


def assign_dense_clusters(
    df: DataFrame,
    with_vectors: Callable[[DataFrame], DataFrame],
    scheme: CollisionScheme,
    min_rows: int,
) -> DataFrame:
    """Add a ``crowd`` column with each ``vec_id``'s cluster id, or ``NO_CLUSTER``.

    ``df`` must be materialised, with ``signs`` and a ``space`` of ``n_in_space`` comparable vectors.
    ``with_vectors`` adds ``embedding`` to a materialised DataFrame. A fine bucket needs at least
    ``min_rows`` rows to propose a centre.
    """
    area_bits = F.ceil(F.log2(F.ceil(F.col("n_in_space") / AREA_ROWS)))
    bucketed = df.select(
        "vec_id",
        "space",
        area_bits.alias("area_bits"),
        _sign_bucket_key(area_bits).alias("area"),
        _sign_bucket_key(F.ceil(F.log2("n_in_space"))).alias("spot"),
    )
    dense_rows = with_group_aggregates(
        bucketed, "spot", "vec_id", f"n_rows >= {min_rows}"
    )
    sample = staged(
        dense_rows.filter(unit_hash("vec_id", 0) * F.col("n_rows") <= ROWS_PER_CENTRE)
    )
    if sample.isEmpty():
        return df.withColumn("crowd", F.lit(NO_CLUSTER).cast("bigint"))

    schema = "spot string, support bigint, area string, embedding array<double>"
    centres = map_groups(
        with_vectors(sample), ["spot"], partial(_propose_centres, scheme), schema
    )
    centres = top_k(centres, ["area"], [F.desc("support"), "spot"], CENTRES_PER_AREA)
    cluster_id = F.shiftrightunsigned(F.xxhash64("spot"), 1).alias("crowd")
    centres = staged(centres.select("area", "place", cluster_id, "embedding"))

    area_sizes = bucketed.groupBy("area").agg(F.count("*").alias("n_rows"))
    area_sizes = staged(area_sizes.join(centres, "area", "left_semi"))
    n_salts = F.ceil(F.col("n_rows") / AREA_ROWS)
    candidates = join_skewed_groups(bucketed, area_sizes, "area", "vec_id")
    candidates = staged(
        candidates.select(
            "area", F.pmod(F.hash("vec_id"), n_salts).alias("lot"), "vec_id"
        )
    )
    salted_centres = centres.join(area_sizes, "area")
    salted_centres = salted_centres.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    combined = with_vectors(candidates).unionByName(
        salted_centres, allowMissingColumns=True
    )
    schema = "vec_id bigint, crowd bigint"
    members = map_groups(
        combined, ["area", "lot"], partial(_assign_members, scheme.threshold), schema
    )
    return df.join(members, "vec_id", "left").fillna(NO_CLUSTER, ["crowd"])


def _sign_bucket_key(n_bits: Column) -> Column:
    return F.concat_ws(
        " ", "space", F.col("signs") % F.pow(F.lit(2), n_bits).cast("bigint")
    )


def _min_centre_cosine(threshold: float) -> float:
    return math.cos(math.acos(threshold) / 2) + _MARGIN


def _propose_centres(scheme: CollisionScheme, sample: pa.RecordBatch) -> dict:
    """Return the mean of a fine bucket's largest neighbourhood, once per area it may overlap."""
    sample = sample.sort_by("vec_id")
    unit_vectors = to_unit_vectors(sample["embedding"])
    bucket_info = sample[:1].to_pylist()[0]
    is_near = unit_vectors @ unit_vectors.T >= scheme.threshold
    centre = unit_vectors[is_near[is_near.sum(1).argmax()]].sum(0)
    centre /= np.linalg.norm(centre)
    members = unit_vectors[
        unit_vectors @ centre >= _min_centre_cosine(scheme.threshold)
    ]
    support, codes = bucket_info["n_rows"] * len(members) // len(unit_vectors), []
    if len(members) > 2:
        sketch = scheme.sketches(centre[None])[:, : bucket_info["area_bits"]]
        margins = np.abs(sketch[0] + 0.5)
        mean_std = scheme.sketches(members).std(0).mean()
        codes = pack_sign_bits(sketch).tolist()
        for bit in np.argsort(margins).tolist():
            if margins[bit] <= 1 + 4 * mean_std and 2 * len(codes) <= support:
                codes += [code ^ 1 << bit for code in codes]
    return {
        "spot": [bucket_info["spot"]] * len(codes),
        "support": [support] * len(codes),
        "area": [f"{bucket_info['space']} {code}" for code in codes],
        "embedding": [centre] * len(codes),
    }


def _assign_members(threshold: float, lot: pa.RecordBatch) -> dict:
    vectors = lot.filter(lot["crowd"].is_null())
    centres = lot.filter(lot["crowd"].is_valid()).sort_by("place")
    if not len(vectors):
        return {"vec_id": [], "crowd": []}
    cosines = (
        to_unit_vectors(vectors["embedding"]) @ to_unit_vectors(centres["embedding"]).T
    )
    is_near = cosines >= _min_centre_cosine(threshold)
    member_idx = np.flatnonzero(is_near.any(1))
    cluster_ids = centres["crowd"].take(is_near[member_idx].argmax(1))
    return {"vec_id": vectors["vec_id"].take(member_idx), "crowd": cluster_ids}
