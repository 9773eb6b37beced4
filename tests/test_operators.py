"""Generic operators: worked answers on small inputs built here."""

from pyspark.sql import functions as F
from ledgerline.functions.text import split_drop_trailing_empty
from ledgerline.operators.layout import partition_profile, rebalance, shared_input
from ledgerline.operators.windows import running, with_row_index
from ledgerline.sources.files import read_lines
from ledgerline.sources.values import from_range, from_rows


def test_range_total_and_mean(spark):
    values = from_range(spark, 1, 100, 4)
    assert values.agg(F.sum("value")).first()[0] == 5050
    assert values.rdd.getNumPartitions() == 4


def test_row_index_is_gap_free_across_partitions(spark):
    df = from_range(spark, 1, 1000, 7).withColumn("k", (F.col("value") * 7919) % 1000)
    indexed = with_row_index(df, [F.col("k"), F.col("value")], "idx")
    rows = indexed.orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(1000))
    keys = [(r.k, r.value) for r in rows]
    assert keys == sorted(keys)


def test_partition_profile_counts_and_first_rows(spark):
    df = rebalance(from_range(spark, 1, 100), 4)
    counts, first = partition_profile(df, 5)
    got = {r.partition: r.rows for r in counts.collect()}
    assert sum(got.values()) == 100 and len(got) == 4
    per = first.groupBy("partition").count().collect()
    assert all(r["count"] == 5 for r in per)


def test_rebalance_keeps_rows(spark, small_dir):
    from ledgerline.sources.tables import read_table
    ratings = read_table(spark, small_dir, "movie_ratings")
    for out in (rebalance(ratings, 3, ["movieId"]), rebalance(ratings, 5), rebalance(ratings, 2, shuffle=False)):
        assert out.exceptAll(ratings).count() == 0 and ratings.exceptAll(out).count() == 0


def test_shared_input_frees_cache(spark):
    df = from_range(spark, 1, 10)
    with shared_input(df) as kept:
        assert kept.is_cached
        assert kept.count() == 10
    assert not df.is_cached


def test_running_totals_equal_a_loop(spark):
    # One key holds most rows and so spans several partitions.
    rows = [(0 if i % 5 else i % 3, (i * 7919) % 1000, i % 11) for i in range(1000)]
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running(from_rows(spark, rows, "k int, at int, v int"), ["k"], [F.col("at")],
                      {"total": ("sum", F.col("v")), "top": ("max", F.col("v"))}).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    expected, seen = set(), {}
    for k, at, v in sorted(rows):
        total, top = seen.get(k, (0, 0))
        seen[k] = (total + v, max(top, v))
        expected.add((k, at, v, *seen[k]))
    assert len(got) == 1000 and {tuple(r) for r in got} == expected


def test_lines_without_headers(spark, tmp_path):
    # Files made up for this test: one longer than a split, one with a header only, one empty.
    long = [f"row {i}" for i in range(20_000)]
    texts = {"a.txt": ["head", *long], "b.txt": ["head", "", "x", "head"], "c.txt": ["head"], "d.txt": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = [r.value for r in read_lines(spark, str(tmp_path), skip_header=True).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(got) == sorted([*long, "", "x", "head"])


def test_split_drops_only_trailing_empty_fields(spark):
    df = from_rows(spark, [(",a,,b,,",), ("",), (",,",), (None,)], "line string")
    got = [r.f for r in df.select(split_drop_trailing_empty(F.col("line"), ",").alias("f")).collect()]
    assert got == [["", "a", "", "b"], [], [], None]


def test_partitioned_write_splits_a_hot_folder(spark, tmp_path):
    import glob
    from ledgerline.sources.files import write_partitioned
    # One key holds a third of the rows.
    df = spark.range(0, 600_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"))
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        write_partitioned(df, str(tmp_path / "t"), ["k"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    assert len(glob.glob(str(tmp_path / "t" / "k=0" / "*.parquet"))) > 1
    back = spark.read.parquet(str(tmp_path / "t"))
    # Key 0 also takes the other multiples of 50: 200,000 + 8,000 rows.
    assert back.count() == 600_000 and back.where("k = 0").count() == 208_000


def test_many_small_folders_are_written_by_several_tasks(spark, tmp_path):
    from ledgerline.session import many_small_folders
    from ledgerline.sources import files

    # Few bytes in many folders: the work is in the folders, so one task must not create them all.
    rows = spark.range(20000).selectExpr("id % 40 AS k", "uuid() AS value")
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    files.write_partitioned(rows, str(tmp_path / "parquet"), ["k"])
    files.write_text(rows, str(tmp_path / "text"), partition_by=["k"])
    for kind in ("parquet", "text"):
        written = [p.name.split("-")[1] for p in (tmp_path / kind).glob("k=*/part-*")]
        assert len(written) == 40 and len(set(written)) > 1
    assert files.read_parquet(spark, str(tmp_path / "parquet")).count() == 20000
    with many_small_folders(spark):
        assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) < 1000
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
