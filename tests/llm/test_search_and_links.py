"""Vector search, language model, pages, URL lists and quotations on small invented rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from foliokit.llm import log_bilinear, nearest_vectors, page_wrappers, quotation_links, url_lists


def test_nearest_vectors_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(0)
    data = rng.standard_normal((1500, 16))
    data[700:760] = data[0]
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, [float("inf")] * 16)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(1500), -cosine.round(12)))[:5]
        own = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        hits += len({*own} & {*best.tolist()})
        if q == 0:
            assert own == [700, 701, 702, 703, 704]
    assert hits >= 0.9 * 5 * 30
    assert nearest_vectors.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_language_model_beats_counts_on_unseen_texts(spark):
    rng = np.random.default_rng(1)
    # Invented texts in which every word decides the next one most of the time.
    def text() -> str:
        w, out = rng.integers(50), []
        for _ in range(60):
            out.append(f"W{w}")
            w = (w * 7 + 3) % 50 if rng.random() < 0.9 else rng.integers(50)
        return " ".join(out)

    docs = spark.createDataFrame([*((i, text()) for i in range(600)), (900, None), (901, "")], "doc_id long, text string")
    training = docs.where("doc_id % 5 != 1")
    table, counts = log_bilinear.count_tokens(training)
    rows = log_bilinear.score(docs, table, counts, log_bilinear.train(training, counts), F.col("doc_id")).collect()
    assert len(rows) == 602 and all(r.n_tokens == 1 for r in rows if r.doc_id >= 900)
    unseen = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id < 900]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_words_in_any_case_are_counted_as_one_token(spark):
    texts = spark.createDataFrame([("de la de",), ("De LA",), ("DE dE x",), ("de",)], "text string").repartition(4)
    table, counts = log_bilinear.count_tokens(texts)
    assert sorted(r.n for r in table.collect()) == [1, 2, 4, 6]
    assert (counts.distinct, counts.total, sorted(counts.n.tolist())) == (4, 13, [1, 2, 4, 6])


def test_main_text_is_the_article_of_each_host(spark):
    page = lambda host, i, body: (i, f"https://{host}/p{i}", f"<html><body><ul class=menu><li>Home</ul>{body}<footer>c</footer>")
    pages = [page("a.example", i, f"<article><h1>T&amp;{i}</h1><p>one<br>two {i}<p>three</article><div>Tip {i}</div>") for i in range(6)]
    pages += [page("b.example", i, f"<div>Welcome to us</div><div id=text><p>long text number {i} here</p><p>more of {i} there</p></div>")
              for i in range(10, 18)]
    pages += [(20, None, None), (21, "no address", ""), (22, "https://c.example/", "<p>alone")]
    found = {r.page_id: r.text for r in page_wrappers.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "T&3\n\none two 3\n\nthree"
    assert found[12] == "long text number 12 here\n\nmore of 12 there"
    assert (found[20], found[21], found[22]) == ("", "", "alone")


def test_text_repeated_on_some_pages_removes_only_itself(spark):
    pages = [(i, f"https://d.example/{i}", f"<div id=text><p>story {i} is long</p>{'<h2>Note</h2><p>No advice</p>' * (i < 6)}</div>")
             for i in range(12)]
    found = {r.page_id: r.text for r in page_wrappers.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"story {i} is long" for i in range(12)}


def test_article_keeps_what_stands_beside_its_largest_element(spark):
    pages = [(i, f"https://e.example/{i}", f"<div>Our site</div><div id=page><h1>Title {i}</h1><div class=body><p>{'long text ' * 20}{i}</p>"
              f"</div><div class=end>End {i}</div></div>") for i in range(8)]
    found = {r.page_id: r.text for r in page_wrappers.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\n{'long text ' * 20}{i}\n\nEnd {i}" for i in range(8)}


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = spark.createDataFrame([("bad.example", True, day(5)), ("bad.example", False, day(10)), ("x.example/ads/", True, day(1)),
                                     (None, True, day(1))], "entry string, listed boolean, changed_at date")
    captures = spark.createDataFrame([
        (1, "http://www.bad.example/a", day(4)), (2, "http://www.bad.example/a", day(5)), (3, "https://bad.example", day(10)),
        (4, "https://x.example/ads/1?q", day(2)), (5, "https://x.example/adsense", day(2)), (6, None, None), (6, None, None)],
        "page_id long, url string, fetched_at date")
    rows = url_lists.judge(captures, changes).collect()
    assert sorted((r.page_id, r.blocked_by) for r in rows if r.blocked) == [(2, "bad.example"), (4, "x.example/ads")]
    assert len(rows) == 7


def test_entries_with_many_parts_match(spark):
    host, path = ".".join([*"abcdefghijklmno", "example"]), "/".join(map(str, range(15)))
    changes = spark.createDataFrame([(host, True, dt.date(2024, 1, 1)), (f"x.example/{path}", True, dt.date(2024, 1, 1))],
                                    "entry string, listed boolean, changed_at date")
    captures = spark.createDataFrame([(f"https://{host}/a", None), (f"https://x.example/{path}/b", None), ("https://x.example/0", None)],
                                     "url string, fetched_at date")
    assert {r.url: r.blocked for r in url_lists.judge(captures, changes).collect()} == {
        f"https://{host}/a": True, f"https://x.example/{path}/b": True, "https://x.example/0": False}


def test_quotations_become_reply_order(spark):
    # Made-up mail for the test.
    mail = [(1, "Shall we meet?"), (2, "Yes, at noon.\n> Shall we meet?"), (3, "Fine.\n> Yes, at  noon.\n>> Shall we meet?"),
            (4, "Unrelated"), (5, None), (6, "Lost\n> never sent")]
    rows = {r.message_id: r for r in quotation_links.link(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert [(r.conversation_id, r.place, r.answers) for _, r in sorted(rows.items())] == [
        (1, 0, None), (1, 1, 1), (1, 2, 2), (4, 0, None), (5, 0, None), (6, 0, None)]
    assert rows[3].text == "Fine."


def test_a_shared_greeting_links_nothing(spark):
    # Invented mail: the quoted question was never delivered, and only its greeting stands in other messages.
    lost = "Where is the budget report that the board asked for last week?"
    mail = [(1, "Hi,\nlunch on Monday?"), (2, "Hi,\n\nis the printer broken again?"), (3, f"It is on your desk.\n> Hi,\n> {lost}"),
            (4, f"It is on your desk.\n> Hi,\n>\n> {lost}"), (5, "No, it works.\n> Hi,\n>\n> is the printer broken again?\n> It was last week."),
            (6, "Gladly.\n> lunch on Monday?")]
    rows = quotation_links.link(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: r.answers for r in rows} == {1: None, 2: None, 3: None, 4: None, 5: 2, 6: 1}


def test_quoted_parts_link_to_their_messages(spark):
    # Made-up mail for the test.
    mail = [(1, "Hello,\nshall we meet?\n\nThe room is free at noon."), (2, "Hello,\nthe budget is done."),
            (3, "Good.\n> The room is free\n> at noon."), (4, "Yes.\n> Hello,\n> shall we meet?"), (5, "Thanks!\n> the budget is done."),
            (6, "Both fine.\n> The room is free at noon.\nAnd\n> the budget is done.")]
    rows = {r.message_id: r for r in quotation_links.link(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.answers, r.also_quotes) for i, r in rows.items()} == {
        1: (1, None, None), 2: (2, None, None), 3: (1, 1, None), 4: (1, 1, None), 5: (2, 2, None), 6: (1, 1, [2])}
    assert rows[6].text == "Both fine.\nAnd"
