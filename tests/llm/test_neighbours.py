"""Every document shares a block with the one that follows it."""

import pytest

from ledgerline.llm.neighbours import with_followers

CROWDED = [*range(500), 10 ** 6, 2 ** 62, -(2 ** 62), *range(10 ** 9, 10 ** 9 + 300, 3)]


@pytest.mark.parametrize("ids", [CROWDED, [7], [-3, 5], []])
@pytest.mark.parametrize("blocks", [1, 16])
def test_each_follower_is_in_the_block(spark, ids, blocks):
    docs = spark.createDataFrame([(i, f"text {i}") for i in [*ids, None]], "doc_id long, text string")
    found = {}
    for row in with_followers(docs, blocks).collect():
        found.setdefault(row.block, []).append((row.guest, -row.doc_id))
    follower = {}
    for rows in found.values():
        rows.sort()
        assert [guest for guest, _ in rows].count(True) == 1 and rows[-1][0]
        follower |= {-a: -b for (_, a), (_, b) in zip(rows, rows[1:])}
    down = sorted(ids, reverse=True)
    assert follower == dict(zip(down, down[1:] + down[:1]))
    assert len(found) <= blocks + 1 and sum(map(len, found.values())) == len(ids) + len(found)


def test_repeated_ids_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (2, None, 1)], "doc_id long, low string, high int")
    rows = with_followers(docs, 4).where("NOT guest").collect()
    assert sorted((r.doc_id, r.high) for r in rows) == [(1, 0), (1, 0), (2, 1)]
