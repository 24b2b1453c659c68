import duckdb
import pytest

from telegrid.operators import text as ops
from telegrid.plans import text as plans

from builders import T0, text_lines


def test_word_count_windows_traced(spark):
    lines = text_lines(spark, [("Hello, hello_World! HELLO", T0 + 1000), ("café 温度 42 don't", T0 + 4999),
                               ("hello", T0 + 5000), ("...", T0 + 11000), ("", T0 + 12000)])
    got = {(r.window_start_ms - T0, r.word): r["count"] for r in ops.window_word_counts(lines).collect()}
    assert got == {(0, "hello"): 2, (0, "hello_world"): 1, (0, "caf"): 1, (0, "42"): 1, (0, "don"): 1,
                   (0, "t"): 1, (5000, "hello"): 1}
    stats = {r.window_start_ms - T0: tuple(r)[1:] for r in ops.window_text_stats(lines).collect()}
    assert stats == {0: (2, 0, 7, 6), 5000: (1, 0, 1, 1), 10000: (2, 2, 0, 0)}
    printed = {r.line for r in ops.print_lines(ops.window_word_counts(lines)).collect()}
    assert "(hello,2)" in printed and "(hello,1)" in printed


def test_top_words_ties_and_tokens(spark):
    lines = text_lines(spark, [("b a c b a d", T0), ("a\tb  e", T0 + 1)])
    top = [(r.rank, r.word, r["count"]) for r in ops.top_words_per_window(lines, k=3).orderBy("rank").collect()]
    assert top == [(1, "a", 3), (2, "b", 3), (3, "c", 1)]
    toks = [(r.pos, r.token) for r in ops.line_tokens(lines).orderBy("arrival_us", "pos").collect()]
    assert toks[:3] == [(0, "b"), (1, "a"), (2, "c")] and toks[-1] == (2, "e")


@pytest.mark.parametrize("name,sql", [
    ("word_count_windows", plans.WORD_COUNT_WINDOWS_SQL),
    ("word_totals", plans.WORD_TOTALS_SQL),
    ("top_words_per_window", plans.TOP_WORDS_PER_WINDOW_SQL),
    ("window_text_stats", plans.WINDOW_TEXT_STATS_SQL),
    ("text_line_read", plans.TEXT_LINE_READ_SQL),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_text_queries_match_sql(spark, request, name, sql, which):
    d = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW text_lines AS SELECT * FROM '{d}/text_lines.parquet'")
    exp = sorted(con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in getattr(plans, name)(spark, d).collect())
    assert got == exp


def test_word_count_print_writes_text(spark, sf_small, tmp_path):
    out = str(tmp_path / "print")
    rows = plans.word_count_print(spark, sf_small, out)
    written = sorted(r.value for r in spark.read.text(f"{out}/lines").collect())
    assert written == sorted(r.line for r in rows.collect())
