"""Search result passages against a search of every passage, on made-up lines."""

import random
from datetime import datetime
from summa.plans.search import search_ranked_top10, search_snippets

NOW = datetime(2026, 1, 1)


def _tables(spark, folder):
    """Lines of a few words, among them long ones, an empty one and one of blanks, and searches in any case."""
    rng = random.Random(4)
    lines = [
        (f"/d{rng.randrange(3)}/f{rng.randrange(12)}", at, " ".join(rng.choices(["Red", "red", "blue", "x", "y", "", "Öl"], k=n)))
        for at, n in enumerate([1, 3, 19, 20, 21, 22, 40, 90] * 8)
    ] + [("/d0/f1", 900, ""), ("/d0/f1", 901, "   ")]
    searches = ["red blue", "BLUE  red", "x öl red", '"y"', None, "", "nowhere", "nowhere x"]
    spark.createDataFrame(
        [(*line, NOW, NOW) for line in lines + lines[:5]],
        "path string, byte_offset long, line string, modified_at timestamp, read_at timestamp",
    ).write.parquet(f"{folder}/text_lines.parquet")
    spark.createDataFrame(
        [(i, 1, text, "web", NOW, NOW) for i, text in enumerate(searches)],
        "query_id long, session_id long, query_text string, client string, issued_at timestamp, logged_at timestamp",
    ).write.parquet(f"{folder}/search_log.parquet")
    return lines, searches


def test_snippets_equal_a_search_of_every_passage(spark, tmp_path):
    lines, searches = _tables(spark, tmp_path)
    expected = set()
    for r in search_ranked_top10(spark, str(tmp_path)).collect():
        terms = set(searches[r.query_id].strip('"').lower().split())
        passages = []
        for path, offset, line in lines:
            words = line.rstrip(" ").split(" ")
            if path.endswith("/" + r.doc):
                for first in range(max(len(words) - 19, 1)):
                    part = words[first : first + 20]
                    passages.append((-len(terms & {w.lower() for w in part}), path, offset, first, " ".join(part)))
        missed, path, offset, _, text = min(passages)
        expected.add((r.query_id, r["rank"], r.doc, path, offset, -missed, text))
    found = search_snippets(spark, str(tmp_path)).collect()
    assert len(found) == len(expected) > 30
    assert set(map(tuple, found)) == expected
