"""Language model scores and HTML extraction against plain Python and known pages, and the whole pipeline."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from corpus_pipeline import STAGES, run
from summa.llm import language_model
from summa.llm.html_text import extract_pages, visible_text
from summa.llm.language_model import score_documents
from tests.llm.rows import SCHEMA, documents, frame


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 4000)
    rows = documents()[:-2]
    words = {i: [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] for i, text, *_ in rows}
    runs = {i: Counter(tuple(w[at : at + n]) for n in (1, 2, 3) for at in range(len(w) - n + 1)) for i, w in words.items()}
    counts, total = sum(runs.values(), Counter()), sum(map(len, words.values()))

    def expected(doc, run):
        if len(run) == 1:
            return math.log(counts[run] / total)
        others = counts[run] - runs[doc][run]
        return math.log(others / counts[run[:-1]]) if others else math.log(0.4) + expected(doc, run[1:])

    found = score_documents(frame(spark, rows), order).collect()
    assert len(found) == len(rows)
    for r in found:
        w = words[r.doc_id]
        score = sum(expected(r.doc_id, tuple(w[max(0, at + 1 - order) : at + 1])) for at in range(len(w)))
        assert r.n_words == len(w) and r.log_score == pytest.approx(score)
        assert r.mean_log_score == (pytest.approx(score / len(w)) if w else None)


def test_a_word_in_every_document_is_spread_over_all_buckets(monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_CHARS", 500, raising=False)
    rows = {"part": [0] * 20_000, "row_id": range(20_000), "text": ["the cat and the dog"] * 20_000}
    sizes = Counter()
    for batch in language_model._explode(16)(iter([pa.RecordBatch.from_pydict(rows)])):
        for row in batch.to_pylist():
            sizes[row["bucket"]] += sum(len(value) for value in row.values() if isinstance(value, bytes))
    assert max(sizes.values()) < 0.2 * sum(sizes.values())


def test_no_documents_have_no_scores(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


PAGES = {
    "<p>One<p>two <b>bold</b>  text<br>next": "One\n\ntwo bold text\nnext",
    "<title>t</title><body>a<script>x<p></script><div hidden>no</div><div style='display: none'>no</div><span>b</span>": "ab",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>end": "- a\n- b\n\n  3. c\n  4. d\n\nend",
    "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td colspan=2>x</table>": "name       n\nlong name  1\nx",
    "<pre>a\n  b</pre>&copy; &amp;c": "a\n  b\n\n© &c",
    "<table>lost<tr><td>cell</td></tr></table>": "lost\ncell",
    "<table><td>a<td>b</table>": "a  b", "<table><tr><td>a</td></tr><th>b</th><tbody><td>c</table>": "a\nb\nc",
    "<table><colgroup><col><tr><td>a<td>b</table>": "a  b", "<table><tr><tbody><td>a</table>": "a",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\nd",
    "<table><tbody><tr><td rowspan=9>a<td>b<tbody><tr><td>c<td>d</table>": "a  b\nc  d",
    "<table><tr><td colspan=2 rowspan=0>ab<td>c<tr><td>d<tr><td>e</table>": "ab  c\n    d\n    e",
    "a<select><option>red<option>blue<optgroup label=dark><option>navy</select>b": "a\nred\nblue\ndark\nnavy\nb",
    "": "", "plain": "plain", "</div></p>x<li>y": "x\ny", "<p>a</p><hr><blockquote>q</blockquote>": "a\n\n---\n\n> q",
}


@pytest.mark.parametrize("html", PAGES)
def test_pages_are_laid_out(html):
    assert visible_text(html) == PAGES[html]


def test_deep_and_broken_pages_keep_their_text():
    assert visible_text("<div>" * 20_000 + "deep" + "</b>" * 20_000) == "deep"
    assert visible_text(None) is None


@pytest.mark.parametrize("tag", ["span", "div", "font"])
def test_hidden_text_and_end_tags_count_at_any_depth(tag):
    deep = f"<{tag}>" * 400
    page = "a<script>no</script><style>no</style><i hidden>no<b>no</b></i><div>b</div>c<table><td>d<td>e</table>"
    assert visible_text(deep + page).split() == ["a", "b", "c", "d", "e"]
    assert visible_text(f"<section hidden><{tag}>no{deep}no{f'</{tag}>' * 400}no</{tag}>no</section>yes") == "yes"
    assert visible_text(f"<ul><li>a{deep}<ul><li>b</li></ul>{f'</{tag}>' * 400}<li>c</ul>").split("\n")[-1] == "- c"


def test_deep_pages_take_linear_time():
    assert visible_text("<b><table><td>" + "<span>" * 100_000 + "</b>" * 100_000 + "x<p>" * 1000).split() == ["x"] * 1000


def test_a_long_cell_does_not_widen_the_other_rows():
    page = "<table><tr><td>" + "w" * 24_000 + "<td>k" + "<tr><td>a<td>b" * 2_000 + "</table>"
    lines = visible_text(page).split("\n")
    assert lines == ["w" * 24_000 + "  k"] + ["a  b"] * 2_000


def test_no_pages_have_no_texts(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (2, None, None), (1, "u", "<p>a")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text) for r in extract_pages(pages).collect() if r.text) == [(1, "a"), (1, "a")]


def test_every_stage_but_the_last_keeps_the_columns(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").limit(300)
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd_tables)
        assert docs.columns == columns, name


def test_the_pipeline_packs_what_its_stages_keep(spark, tables):
    pieces = run(spark, tables)
    kept = STAGES[0][1](spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    assert pieces.select("doc_id").distinct().join(kept, "doc_id", "left_anti").count() == 0 and pieces.count() > 100
