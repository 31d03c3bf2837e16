"""Quoted searches in lines made up for the test, against a loop over every place of every line."""

from summa.plans.search import phrase_search

LONG = "one two three four five six seven eight nine ten"
LINES = [
    ("/a/x.txt", 0, "of of of  Of the sea"), ("/b/x.txt", 0, "the sea of the sea"), ("/b/y.txt", 0, ""), ("/b/y.txt", 1, "   "),
    ("/b/y.txt", 5, f"zero {LONG} {LONG}"), ("/b/z.txt", 0, LONG.replace("ten", "eleven")), ("/b/z.txt", 90, "sea"),
]
PHRASES = ["of of", "the  SEA", "sea", "of the sea", "nowhere", LONG, LONG.rsplit(" ", 2)[0], "the sea", "sea the"]


def _write(spark, folder):
    spark.createDataFrame(LINES, "path string, byte_offset long, line string").write.parquet(f"{folder}/text_lines.parquet")
    log = spark.createDataFrame([(i, f'"{p}"') for i, p in enumerate(PHRASES)], "query_id long, query_text string")
    log.selectExpr(
        "query_id", "'s' session_id", "query_text", "'web' client", "timestamp'2026-01-01' issued_at", "timestamp'2026-01-01' logged_at"
    ).write.parquet(f"{folder}/search_log.parquet")


def test_phrases_equal_a_look_at_every_place(spark, workdir):
    _write(spark, workdir)
    expected = {}
    for i, phrase in enumerate(PHRASES):
        words = phrase.lower().split()
        for path, _, line in LINES:
            tokens = line.lower().split(" ")
            n = sum(tokens[at:at + len(words)] == words for at in range(len(tokens)))
            if n:
                key = i, path.rsplit("/", 1)[1]
                expected[key] = expected.get(key, 0) + n
    assert {(r.query_id, r.doc): r.matches for r in phrase_search(spark, workdir).collect()} == expected


def test_lines_are_not_joined_for_short_phrases(spark, workdir):
    _write(spark, workdir)
    spark.read.parquet(f"{workdir}/search_log.parquet").where("query_id < 5").write.parquet(f"{workdir}/short/search_log.parquet")
    spark.read.parquet(f"{workdir}/text_lines.parquet").write.parquet(f"{workdir}/short/text_lines.parquet")
    plan = phrase_search(spark, f"{workdir}/short")._jdf.queryExecution().optimizedPlan().toString()
    assert "byte_offset#" in plan and not any("Join Inner" in row and "byte_offset" in row for row in plan.split("\n"))
