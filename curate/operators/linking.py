"""Entity resolution: find keys that refer to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curate.functions.compare import version
from curate.functions.csv_fields import is_blank
from curate.operators.joins import lookup_join, salted_join
from curate.operators.skew import measure_skew
from curate.schema import KEY
from curate.storage.scratch import materialize, store, workspace


def find_unnormalized_keys(records: DataFrame) -> DataFrame:
    """Return padded or lowercase keys with their normalized ``proper_key`` and the row count of each form.

    Keys are compared exactly, so a merge treats each variant as a separate party. ``hides_update`` flags variants
    updated later than the normalized key, whose curated record is therefore stale. Null timestamps sort earliest.
    """
    key_stats = records.groupBy(KEY).agg(
        F.count("*").alias("row_count"), F.max("source_updated_at").alias("updated")
    )
    normalized_key = F.upper(F.trim(KEY))
    unnormalized = key_stats.filter(
        (normalized_key != F.col(KEY)) & (normalized_key != "")
    ).withColumn("proper_key", normalized_key)
    normalized_stats = key_stats.toDF(
        "proper_key", "proper_key_rows", "proper_key_updated"
    )
    is_later = version(["updated"]) > version(["proper_key_updated"])
    return unnormalized.join(normalized_stats, "proper_key", "left").select(
        KEY,
        "proper_key",
        "row_count",
        F.zeroifnull("proper_key_rows").alias("proper_key_rows"),
        (F.isnotnull("proper_key_rows") & is_later).alias("hides_update"),
    )


def find_linked_groups(
    records: DataFrame,
    identity_columns: Sequence[str] = ("name", "dob"),
    key: str = KEY,
) -> DataFrame:
    """Return keys linked transitively by matching ``identity_columns``, with ``group_key`` and ``group_size``.

    Null and blank values never match. Each key is linked to the minimum key of its identity rather than to every
    other key, so even an identity shared by millions of keys produces only one edge per key.
    """
    identities = records.select(key, *identity_columns).dropna()
    for name, dtype in identities.dtypes:
        if dtype == "string":
            identities = identities.filter(~is_blank(F.col(name)))

    key_ranges = identities.groupBy(*identity_columns).agg(
        F.min(key).alias("anchor"), F.max(key).alias("last")
    )
    anchors = materialize(
        key_ranges.filter(F.col("anchor") != F.col("last")).drop("last"), "identities"
    )
    edges = lookup_join(identities, anchors, identity_columns).select(key, "anchor")

    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    return salted_join(components, groups, "component").select(
        F.col("node").alias(key), "group_key", "group_size"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` connected to another node in the two-column ``edge_list``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each iteration relabels every node with whichever of itself and its neighbours has the smallest hash,
    then drops self-loops. The graph shrinks by a constant factor each time, so paths of any length need a
    logarithmic number of progressively cheaper iterations. Each iteration is written to storage, so losing an
    executor only recomputes the current one.
    """
    with workspace(edge_list.sparkSession, "contraction") as scratch_dir:
        edges = store(
            _symmetrize_edges(edge_list.toDF("node", "neighbour")),
            scratch_dir / "edges-0",
        )
        iterations = []
        while (node_skew := measure_skew(edges, ["node"])).total_rows:
            # Use each seed for two iterations: the second collapses what remains of a star graph of any size.
            labels = store(
                _min_neighbour_labels(edges, seed=len(iterations) // 2),
                scratch_dir / f"names-{len(iterations)}",
            )
            iterations.append((labels, node_skew))
            contracted = edges.filter(F.col("node") < F.col("neighbour"))
            for endpoint in ("node", "neighbour"):
                joined = salted_join(
                    contracted, labels.toDF(endpoint, "name"), endpoint, skew=node_skew
                )
                contracted = joined.drop(endpoint).withColumnRenamed("name", endpoint)
            edges = store(
                _symmetrize_edges(contracted), scratch_dir / f"edges-{len(iterations)}"
            )

        # Propagate components back from the smallest graph: each node inherits the component of its label.
        components = edges.toDF("node", "component")
        for labels, node_skew in reversed(iterations):
            inherited = salted_join(
                labels,
                components.toDF("name", "component"),
                "name",
                "left",
                skew=node_skew,
            )
            components = inherited.select(
                "node", F.coalesce("component", "name").alias("component")
            )
        return materialize(components, "components")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge))
    ).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("name")
        )

    min_hash_node = F.min(F.least(rank_by_hash("node"), rank_by_hash("neighbour")))
    return edges.groupBy("node").agg(min_hash_node["name"].alias("name"))
