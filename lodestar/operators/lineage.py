"""Dataset lineage: edges, reachability closure, components and root-cause
ranking.

Graph traversals iterate joins on the driver, one hop per round, and stop when
a round adds nothing; the rounds number the graph's depth, not its size.  Each
round's result is checkpointed to the shared folder so the plan stays short and
a lost executor only recomputes the last round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Root-cause contribution weights and factors.
UPSTREAM_WEIGHT, PATHS_WEIGHT, EVIDENCE_WEIGHT, TYPES_WEIGHT, SEVERITY_WEIGHT = 25, 30, 20, 15, 10
DIRECT_KINDS = ("schema_drift", "quality_failure", "pipeline_failure")


def edges(assets: DataFrame) -> DataFrame:
    """Distinct (source_id, target_id) from parent lists, with parent_known."""
    e = (assets.select(F.explode("parents").alias("source_id"), F.col("asset_id").alias("target_id"))
         .where(F.col("source_id").isNotNull()).distinct())
    known = assets.select(F.col("asset_id").alias("source_id"), F.lit(True).alias("_k"))
    return (e.join(known, "source_id", "left")
            .select("source_id", "target_id", F.coalesce("_k", F.lit(False)).alias("parent_known")))


def closure(edge_df: DataFrame, max_hops: int | None = None, starts: list[str] | None = None,
            reverse: bool = False) -> DataFrame:
    """(start_id, node_id, distance): every node reachable from start_id along
    edges, with the fewest hops; a start never lists itself.  ``starts``
    limits the traversal to some start nodes; ``reverse`` walks edges
    backwards (upstream)."""
    src, dst = ("target_id", "source_id") if reverse else ("source_id", "target_id")
    e = edge_df.select(F.col(src).alias("_s"), F.col(dst).alias("_t")).distinct()
    seed = e if starts is None else e.where(F.col("_s").isin(*starts))
    frontier = (seed.where(F.col("_s") != F.col("_t"))
                .select(F.col("_s").alias("start_id"), F.col("_t").alias("node_id"),
                        F.lit(1).alias("distance")).checkpoint())
    found, hop = [frontier], 1
    while (max_hops is None or hop < max_hops) and not frontier.isEmpty():
        reach = found[0]
        for f in found[1:]:
            reach = reach.unionByName(f)
        frontier = (frontier.join(e, frontier.node_id == e._s)
                    .select("start_id", F.col("_t").alias("node_id"))
                    .where(F.col("start_id") != F.col("node_id")).distinct()
                    .join(reach.select("start_id", "node_id"), ["start_id", "node_id"], "left_anti")
                    .withColumn("distance", F.lit(hop + 1)).checkpoint())
        found.append(frontier)
        hop += 1
    reach = found[0]
    for f in found[1:]:
        reach = reach.unionByName(f)
    # stored as one table: joins on a union of all hops would be planned for each hop apart
    return reach.select("start_id", "node_id", F.col("distance").cast("int")).checkpoint()


def components(assets: DataFrame, edge_df: DataFrame) -> DataFrame:
    """(node_id, component_id): weakly connected components by repeated
    minimum-label propagation over undirected edges; component_id is the
    smallest node id (binary order) of the component."""
    und = (edge_df.select(F.col("source_id").alias("a"), F.col("target_id").alias("b"))
           .unionByName(edge_df.select(F.col("target_id").alias("a"), F.col("source_id").alias("b")))
           .where(F.col("a") != F.col("b")).distinct().checkpoint())
    nodes = (assets.select(F.col("asset_id").alias("node_id"))
             .unionByName(edge_df.select(F.col("source_id").alias("node_id")))
             .unionByName(edge_df.select(F.col("target_id").alias("node_id"))).distinct())
    labels = nodes.select("node_id", F.col("node_id").alias("component_id")).checkpoint()
    while True:
        pushed = (und.join(labels, und.a == labels.node_id)
                  .select(F.col("b").alias("node_id"), "component_id"))
        new = (labels.unionByName(pushed).groupBy("node_id")
               .agg(F.min("component_id").alias("component_id")).checkpoint())
        changed = (new.join(labels.withColumnRenamed("component_id", "_old"), "node_id")
                   .where(F.col("component_id") != F.col("_old")))
        labels = new
        if changed.isEmpty():
            return labels


def neighbourhood(edge_df: DataFrame, assets: DataFrame, asset_id: str) -> DataFrame:
    """Self, downstream and upstream nodes of one asset with distance and
    layer; two traversals seeded at the asset, one along and one against the
    edges."""
    down = closure(edge_df, starts=[asset_id]).select(
        "node_id", F.lit("down").alias("direction"), "distance")
    up = closure(edge_df, starts=[asset_id], reverse=True).select(
        "node_id", F.lit("up").alias("direction"), "distance")
    me = edge_df.sparkSession.createDataFrame([(asset_id, "self", 0)],
                                            "node_id string, direction string, distance int")
    layers = assets.select(F.col("asset_id").alias("node_id"), "layer")
    return me.unionByName(down).unionByName(up).join(layers, "node_id", "left") \
             .select("node_id", "direction", "distance", "layer")


def rank_root_causes(findings: DataFrame, reach: DataFrame) -> DataFrame:
    """Per run, score each dataset with findings as the likely origin.

    The closure is joined on both ends with the run's observed datasets, so
    the work follows the reachability pairs inside each run's observed set."""
    f = findings.dropDuplicates(["finding_id"])
    per = f.groupBy("run_id", "dataset_id").agg(
        F.count_distinct("kind").alias("_kinds"),
        F.max(F.col("kind").isin(*DIRECT_KINDS).cast("int")).alias("_direct"),
        F.max((F.col("severity") == "critical").cast("int")).alias("_crit"))
    size = per.groupBy("run_id").agg(F.count("*").alias("_o"))
    obs = per.select("run_id", "dataset_id")
    inside = (obs.withColumnRenamed("dataset_id", "start_id")
              .join(reach.select("start_id", "node_id"), "start_id")
              .join(obs.withColumnRenamed("dataset_id", "node_id"), ["run_id", "node_id"], "left_semi"))
    reached_by_other = inside.select("run_id", F.col("node_id").alias("dataset_id")).distinct() \
                             .withColumn("_below", F.lit(True))
    explains = inside.groupBy("run_id", F.col("start_id").alias("dataset_id")).agg(
        F.count_distinct("node_id").alias("_reach"))
    s = (per.join(size, "run_id").join(reached_by_other, ["run_id", "dataset_id"], "left")
         .join(explains, ["run_id", "dataset_id"], "left"))
    up = F.bround(F.lit(UPSTREAM_WEIGHT) * F.when(F.col("_below"), 0.25).otherwise(1.0), 1)
    paths = F.bround(F.lit(PATHS_WEIGHT) * (F.coalesce("_reach", F.lit(0)) + 1) / F.col("_o"), 1)
    direct = F.bround(F.lit(EVIDENCE_WEIGHT) * F.when(F.col("_direct") == 1, 1.0).otherwise(0.65), 1)
    types = F.bround(F.lit(TYPES_WEIGHT) * F.least(F.lit(1.0), F.col("_kinds") / 3.0), 1)
    sev = F.bround(F.lit(SEVERITY_WEIGHT) * F.when(F.col("_crit") == 1, 1.0).otherwise(0.6), 1)
    scored = s.select("run_id", "dataset_id", up.alias("upstream_position"),
                      paths.alias("paths_explained"), direct.alias("direct_evidence"),
                      types.alias("monitor_types"), sev.alias("severity_signal"))
    total = F.bround(F.col("upstream_position") + F.col("paths_explained") + F.col("direct_evidence")
                     + F.col("monitor_types") + F.col("severity_signal"), 1)
    from pyspark.sql import Window
    w = Window.partitionBy("run_id").orderBy(F.col("score").desc(), F.col("dataset_id"))
    return scored.withColumn("score", total).withColumn("rank", F.row_number().over(w).cast("int"))


SHARES = 17     # parts in which the runs that observe a dataset are dealt to tasks


def impact(findings: DataFrame, reach: DataFrame) -> DataFrame:
    """Per run: observed datasets and downstream datasets not yet observed.

    A dataset's downstream list travels as one value.  Most runs may observe the same few
    datasets near the sources, which have the longest lists, so their runs are dealt over
    several tasks, each with a copy of the lists."""
    obs = findings.select("run_id", "dataset_id").distinct().withColumn("share", F.pmod("run_id", F.lit(SHARES).cast("long")))
    below = reach.groupBy(F.col("start_id").alias("dataset_id")).agg(F.collect_list("node_id").alias("below")).withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    runs = obs.join(below.hint("merge"), ["dataset_id", "share"], "left").groupBy("run_id").agg(
        F.sort_array(F.collect_list("dataset_id")).alias("observed"), F.flatten(F.collect_list("below")).alias("below"))
    return runs.select("run_id", "observed", F.sort_array(F.array_except("below", "observed")).alias("potential"))
