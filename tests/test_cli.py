from telegrid.__main__ import main


def test_align_and_word_count_commands(spark, sf_small, tmp_path):
    main(["align", "--tables", sf_small, "--out", str(tmp_path / "align")])
    main(["align", "--tables", sf_small, "--out", str(tmp_path / "hourly"), "--cycle", "1h", "--by-tenant"])
    main(["word-count", "--tables", sf_small, "--out", str(tmp_path / "wc")])
    assert spark.read.parquet(str(tmp_path / "align" / "points")).count() > 0
    hourly = spark.read.parquet(str(tmp_path / "hourly" / "points"))
    assert hourly.where("bucket % 3600000 != 0").count() == 0
    assert spark.read.parquet(str(tmp_path / "wc")).count() > 0


def test_word_count_stream_reads_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("one two\ntwo\n")
    main(["word-count-stream", "--text", str(tmp_path / "in"), "--out", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "ck"), "--once"])
    from telegrid.streaming.word_count import read_word_counts
    assert {(r.word, r["count"]) for r in read_word_counts(spark, str(tmp_path / "out")).collect()} == {("one", 1), ("two", 2)}
