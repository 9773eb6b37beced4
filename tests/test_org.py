import pytest

from ledgerline.plans import org as O


def _tree(spark):
    edges = spark.createDataFrame([("Root", "B", 2), ("Root", "A", 1), ("A", "A1", 3), ("Lost", "X", 9)],
                                  "parent string, department string, seq long")
    members = spark.createDataFrame([("Root", 10, "boss", 5), ("A", 11, "ann", 2), ("A", 12, "al", 1),
                                     ("B", 13, "bo", 1), ("X", 14, "xi", 1)],
                                    "department string, eid long, ename string, seq long")
    return edges, members


def test_flatten_pre_order(spark):
    edges, members = _tree(spark)
    got = [tuple(r) for r in O.flatten_hierarchy(edges, members, "rOOt").orderBy("pos").collect()]
    assert got == [(0, 0, "department", "Root", None), (1, 1, "employee", "boss", 10),
                   (2, 1, "department", "A", None), (3, 2, "employee", "al", 12),
                   (4, 2, "employee", "ann", 11), (5, 2, "department", "A1", None),
                   (6, 1, "department", "B", None), (7, 2, "employee", "bo", 13)]


def test_extend_rules(spark):
    edges, members = _tree(spark)
    edits = spark.createDataFrame(
        [(1, 5, "root", "C", 20, "cy"), (2, 4, "ROOT", "c", 21, "cd"), (3, 6, "A", "C", 22, "cx"),
         (4, 7, "nowhere", "D", 23, "dd"), (5, 8, "Root", "a1", 24, "ax"), (6, 9, "a", "A1", None, None)],
        "edit_id long, seq long, parent string, department string, eid long, ename string")
    verdicts, next_edges, next_members = O.extend_hierarchy(edges, members, edits)
    got = {r.edit_id: r.verdict for r in verdicts.collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "placed_elsewhere", 4: "unknown_parent",
                   5: "placed_elsewhere", 6: "accepted"}
    new = [tuple(r) for r in next_edges.where("seq = 4").collect()]
    assert new == [("ROOT", "c", 4)]
    added = sorted(r.eid for r in next_members.where("department = 'c'").collect())
    assert added == [20, 21]


def test_root_stays_at_the_top(spark):
    edges, members = _tree(spark)
    edits = spark.createDataFrame([(1, 1, "A", "Root", None, None)],
                                  "edit_id long, seq long, parent string, department string, eid long, ename string")
    assert O.extend_hierarchy(edges, members, edits)[0].first().verdict == "placed_elsewhere"


def test_cycle_is_an_error(spark):
    edges, members = _tree(spark)
    cyclic = edges.union(spark.createDataFrame([("A1", "A", 1)], edges.schema))
    with pytest.raises(ValueError, match="below itself"):
        O.flatten_hierarchy(cyclic, members, "Root")
