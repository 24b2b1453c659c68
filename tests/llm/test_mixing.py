from pyspark.sql import functions as F

from telegrid.llm.mixing import document_mix, mix_documents, source_targets


def targets(sizes, weights=(1, 2, 3), most=3):
    """Shares the excess again and again until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, open_ = sum(sizes.values()), {}, set(names)
    while open_:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return target | share
        target |= {s: float(most * sizes[s]) for s in over}
        open_ -= over
    return target


def test_targets_share_the_excess(spark):
    for sizes in ({"a": 1000, "b": 10, "c": 50, "d": 40, None: 7, "é": 300}, {"a": 0, "b": 5}, {None: 3}, {"a": 0}):
        df = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(df).collect()}
        want = targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_sources_reach_their_targets(spark, data_root):
    rows = document_mix(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 10000 and all(0 <= r.taken <= 3 * r.size and r.taken == r.size * r.copies for r in rows)
    taken = {}
    for r in rows:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(t - target) < 0.01 * target for (_, target), t in taken.items())
    again = document_mix(spark, f"{data_root}/sf0.1").collect()
    assert sorted(rows) == sorted(again)


def test_preferred_documents_are_taken_more_often(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("s").alias("source"),
                                  F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("liked"))
    other = df.where("doc_id < 2000").withColumn("source", F.lit("t"))
    got = mix_documents(df.union(other), weights=(1, 2), preference="liked").where("source = 's'").groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.avg("copies").alias("n"))
    mean = {r.odd: r.n for r in got.collect()}
    assert 2.5 < mean[0] / mean[1] < 3.5


def test_odd_rows(spark):
    rows = [(1, None, None), (None, "a b", None), (2, "", "x"), (3, "a " * 3000, "x"), (3, "a " * 3000, "x"), (4, "b c", "y")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = mix_documents(df).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 2, 2, 3000, 3000] and all(0 <= r.copies <= 3 for r in got)
    assert mix_documents(df.limit(0)).count() == 0


def test_single_source_takes_all_once(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a b"), "id").alias("text"), F.lit("s").alias("source"))
    assert {(r.taken, r.copies) for r in mix_documents(df).collect()} == {(3, 1)}
