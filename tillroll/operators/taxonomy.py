"""Category tree operators: ancestor closure and structural validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_bounded
from tillroll.session import cut_lineage

# Iterations between lineage cuts while walking a deep tree.
CLOSURE_CUT_EVERY = 8


def ancestor_closure(category_tree: DataFrame) -> DataFrame:
    """Every category with each ancestor reached through ``parent_id`` links.

    Returns ``category_id, ancestor_id, distance, ancestor_name``: the
    category itself at distance 0, its parent at 1, and so on. A walk stops
    at a NULL parent, at an id missing from the tree, or before revisiting a
    category, so cycles end. Each step is one join of the frontier with the
    (broadcast) parent links, repeated until the frontier is empty.
    """
    nodes = category_tree.select("category_id", "category_name", "parent_id").dropDuplicates(["category_id"])
    links = broadcast_if_bounded(
        nodes.select(F.col("category_id").alias("ancestor_id"), F.col("parent_id").alias("next_id"))
    )
    names = broadcast_if_bounded(nodes.select(F.col("category_id").alias("ancestor_id"), F.col("category_name").alias("ancestor_name")))
    frontier = nodes.select(
        "category_id",
        F.col("category_id").alias("ancestor_id"),
        F.lit(0).alias("distance"),
        F.array("category_id").alias("path"),
    )
    found = [frontier.select("category_id", "ancestor_id", "distance")]
    step = 0
    while True:
        step += 1
        nxt = (
            frontier.join(links, "ancestor_id")
            .where(F.col("next_id").isNotNull() & ~F.array_contains("path", F.col("next_id")))
            .join(links.select(F.col("ancestor_id").alias("next_id")), "next_id", "left_semi")
            .select(
                "category_id",
                F.col("next_id").alias("ancestor_id"),
                (F.col("distance") + 1).alias("distance"),
                F.concat("path", F.array("next_id")).alias("path"),
            )
        )
        if step % CLOSURE_CUT_EVERY == 0:
            nxt = cut_lineage(nxt)
        else:
            nxt = nxt.persist()
        if nxt.isEmpty():
            break
        found.append(nxt.select("category_id", "ancestor_id", "distance"))
        frontier = nxt
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.join(names, "ancestor_id").select(
        "category_id", "ancestor_id", F.col("distance").cast("int").alias("distance"), "ancestor_name"
    )


def validate_tree(category_tree: DataFrame, products: DataFrame) -> DataFrame:
    """One row per structural violation: ``entity, id, problem``.

    Categories: bad_level, parent_on_root, missing_parent, parent_not_root,
    duplicate_name (same name within a level; every affected category).
    Products: no_category, unknown_category, not_leaf.
    """
    tree = category_tree.select("category_id", "category_name", "parent_id", "level")
    parents = F.broadcast(tree.select(F.col("category_id").alias("parent_id"), F.col("level").alias("parent_level")))
    t = tree.join(parents, "parent_id", "left")
    name_counts = F.broadcast(
        tree.groupBy("level", "category_name").agg(F.count(F.lit(1)).alias("_same_name"))
    )
    t = t.join(name_counts, ["level", "category_name"], "left")
    lvl = F.col("level")
    checks = F.array(
        F.when(~lvl.isin(1, 2) | lvl.isNull(), F.lit("bad_level")),
        F.when((lvl == 1) & F.col("parent_id").isNotNull(), F.lit("parent_on_root")),
        F.when((lvl == 2) & F.col("parent_level").isNull(), F.lit("missing_parent")),
        F.when((lvl == 2) & F.col("parent_level").isNotNull() & (F.col("parent_level") != 1), F.lit("parent_not_root")),
        F.when(F.col("_same_name") > 1, F.lit("duplicate_name")),
    )
    cat_rows = t.select(
        F.lit("category").alias("entity"), F.col("category_id").alias("id"), F.explode(F.array_compact(checks)).alias("problem")
    )
    levels = broadcast_if_bounded(tree.select("category_id", F.col("level").alias("cat_level")))
    p = products.select("product_id", "category_id").join(levels, "category_id", "left")
    pchecks = F.array(
        F.when(F.col("category_id").isNull(), F.lit("no_category")),
        F.when(F.col("category_id").isNotNull() & F.col("cat_level").isNull(), F.lit("unknown_category")),
        F.when(F.col("cat_level") == 1, F.lit("not_leaf")),
    )
    prod_rows = p.select(
        F.lit("product").alias("entity"), F.col("product_id").alias("id"), F.explode(F.array_compact(pchecks)).alias("problem")
    )
    return cat_rows.unionByName(prod_rows).distinct()
