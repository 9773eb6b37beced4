"""Department trees as an edge table (parent, department, seq) and a member table
(department, eid, ename, seq).

Flattening walks the tree level by level from the root: each level is one join
of the frontier with the edges, and the frontier is checkpointed so lineage does
not grow with depth.  Every node carries its sort path, a list of (kind, seq)
steps from the root, where members (kind 0) sort before sub-departments
(kind 1); sorting by the path gives the pre-order listing, numbered with the
distributed gap-free index.

Extending applies a batch of edits against the tree as it was before the
batch: unknown parents and departments already placed under another parent are
rejected, the lowest seq wins a new name, and employees are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.windows import with_row_index
from ledgerline.session import checkpoint_root

STEP = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("seq", T.LongType())])


def _step(kind: int, seq: Column) -> Column:
    return F.struct(F.lit(kind).cast("int").alias("k"), seq.cast("long").alias("seq"))


def tree_names(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Every department name in the tree tables."""
    return (edges.select(F.col("parent").alias("name"))
            .unionByName(edges.select(F.col("department").alias("name")))
            .unionByName(members.select(F.col("department").alias("name")))
            .where(F.col("name").isNotNull()).distinct())


def flatten_hierarchy(edges: DataFrame, members: DataFrame, root_name: str) -> DataFrame:
    """Pre-order listing from the department named ``root_name`` (ignoring case):
    each department, then its members by seq, then its sub-departments by seq.

    Columns: pos, depth, kind ('department' or 'employee'), name, eid.  A department
    that is placed below itself raises an error.
    """
    checkpoint_root(edges.sparkSession)
    roots = (tree_names(edges, members).where(F.lower("name") == F.lit(root_name.lower()))
             .select("name", F.lit(0).alias("depth"),
                     F.array().cast(T.ArrayType(STEP)).alias("path"), F.array("name").alias("above")))
    links = edges.select(F.col("parent").alias("_parent"), F.col("department").alias("_child"),
                         F.col("seq").alias("_seq"))
    frontier = roots.checkpoint(eager=True)
    levels = [frontier]
    while True:
        children = (frontier.join(links, F.col("name") == F.col("_parent"))
                    .select(F.col("_child").alias("name"), (F.col("depth") + 1).alias("depth"),
                            F.concat("path", F.array(_step(1, F.col("_seq")))).alias("path"),
                            F.concat("above", F.array("_child")).alias("above"),
                            F.array_contains("above", F.col("_child")).alias("cyclic")))
        frontier = children.checkpoint(eager=True)
        if frontier.isEmpty():
            break
        if not frontier.where("cyclic").isEmpty():
            raise ValueError("a department is placed below itself")
        frontier = frontier.drop("cyclic")
        levels.append(frontier)
    departments = levels[0]
    for level in levels[1:]:
        departments = departments.unionByName(level)
    dept_rows = departments.select("path", F.col("depth").cast("int"),
                                   F.lit("department").alias("kind"), "name",
                                   F.lit(None).cast("long").alias("eid"))
    staff = members.select(F.col("department").alias("name"), "eid", "ename", "seq")
    member_rows = departments.join(staff, "name").select(
        F.concat("path", F.array(_step(0, F.col("seq")))).alias("path"),
        (F.col("depth") + 1).cast("int").alias("depth"), F.lit("employee").alias("kind"),
        F.col("ename").alias("name"), F.col("eid").cast("long"))
    listing = dept_rows.unionByName(member_rows)
    indexed = with_row_index(listing, [F.col("path"), F.col("kind"), F.col("name"), F.col("eid")],
                             "pos")
    return indexed.select("pos", "depth", "kind", "name", "eid")


def extend_hierarchy(edges: DataFrame, members: DataFrame, edits: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a batch of edits (edit_id, seq, parent, department, eid, ename).

    An edit names a parent and a department and optionally one employee to add
    to it.  Names compare ignoring case, against the tree before the batch.
    Verdicts, first that applies: 'unknown_parent' when the parent is not in the
    tree; 'placed_elsewhere' when the department exists under another parent
    (or, if new, the batch's lowest-seq edit for that name gave it another
    parent); else 'accepted'.  Returns (verdicts, next edges, next members).
    """
    names = tree_names(edges, members).select(F.lower("name").alias("lname"))
    placed = edges.select(F.lower("department").alias("ldept"), F.lower("parent").alias("lparent_now"))
    staged = (edits.withColumn("lparent", F.lower("parent"))
              .withColumn("ldept", F.lower("department")))
    known = names.withColumn("parent_known", F.lit(True)).withColumnRenamed("lname", "lparent")
    existing = names.withColumn("dept_exists", F.lit(True)).withColumnRenamed("lname", "ldept")
    checked = (staged.join(known, "lparent", "left").join(existing, "ldept", "left")
               .join(placed, "ldept", "left"))
    # For names new to the tree, the lowest-seq edit with a known parent fixes the parent.
    claims = (checked.where(F.col("parent_known") & F.col("dept_exists").isNull())
              .groupBy("ldept").agg(F.min_by(F.struct("lparent", "parent", "department"),
                                             F.col("seq")).alias("claim")))
    decided = checked.join(claims, "ldept", "left")
    home = F.coalesce(F.col("lparent_now"), F.col("claim.lparent"))
    verdict = (F.when(F.col("parent_known").isNull(), F.lit("unknown_parent"))
               # A name in the tree without a parent is its root, which has its place.
               .when(F.col("dept_exists") & F.col("lparent_now").isNull(), F.lit("placed_elsewhere"))
               .when(F.col("lparent") != home, F.lit("placed_elsewhere"))
               .otherwise(F.lit("accepted")))
    verdicts = decided.withColumn("verdict", verdict)
    accepted = verdicts.where(F.col("verdict") == "accepted")
    new_edges = (accepted.where(F.col("dept_exists").isNull())
                 .groupBy("ldept").agg(F.min_by(F.struct("claim.parent", "claim.department", "seq"),
                                                F.col("seq")).alias("e"))
                 .select(F.col("e.parent").alias("parent"), F.col("e.department").alias("department"),
                         F.col("e.seq").alias("seq")))
    existing_names = edges.select(F.col("department").alias("canon"), F.lower("department").alias("ldept")) \
        .unionByName(members.select(F.col("department").alias("canon"), F.lower("department").alias("ldept"))) \
        .dropDuplicates(["ldept"])
    new_names = new_edges.select(F.col("department").alias("canon"), F.lower("department").alias("ldept"))
    canonical = existing_names.unionByName(new_names)
    added = (accepted.where(F.col("eid").isNotNull()).join(canonical, "ldept")
             .select(F.col("canon").alias("department"), "eid", "ename", "seq"))
    next_edges = edges.select("parent", "department", "seq").unionByName(new_edges)
    next_members = members.select("department", "eid", "ename", "seq").unionByName(added)
    return (verdicts.select("edit_id", "seq", "parent", "department", "verdict"),
            next_edges, next_members)
