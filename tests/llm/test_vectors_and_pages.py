"""Embedding links, page texts and dated URL lists over small rows made up here."""

from datetime import datetime
from time import process_time

import numpy as np

from wattwise.llm import embedding_links, page_text, url_lists


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = np.concatenate([centres, *(centres[:25] + s * draw.normal(size=(25, 16)) for s in (0.1, 0.3, 0.5)), centres[:4]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows += [(len(vectors) + k, v, 1) for k, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1)]
    found = {r.vec_id: r for r in embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, key long")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.array([group[linked[i]].min() for i in range(len(unit))])
    for i in range(len(unit)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum() - 1, group[i], group[i] == i)
    last = len(vectors)
    assert [found[last + k].n_links for k in range(8)] == [0] * 6 + [1, 1] and found[last + 7].component_id == last + 6
    assert found[None].n_links == 0
    assert embedding_links.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_page_text_keeps_only_the_article(spark):
    body = "<h1>Title</h1><p>First, a long paragraph,\n with &lt;commas&gt; &amp; words.<p>Second <b>one</b><br>here.<ul><li>a<li>b</ul>"
    around = '<nav><a href=x>Home</a></nav><div class="cookie-notice">We, too, use cookies.</div>{}<div id=comments><p>I, for one, agree, fully.</p></div><form>Sign up</form><footer>(c)</footer><script>var t="</p>";</script>'
    want = "Title\nFirst, a long paragraph, with <commas> & words.\nSecond one here.\na\nb"
    pages = {0: around.format(f"<article>{body}</article>"), 1: around.format(f"<div class=story>{body}</div>"), 2: f"<article>{body}", 3: None, 4: "", 5: "<p>" * 3000 + "x", 6: "<div>" * 5000 + "deep"}
    df = spark.createDataFrame([(i, "u", h, "z") for i, h in pages.items()], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_pages(df).collect()}
    assert found == {i: (t, len(t)) for i, t in {0: want, 1: want, 2: want, 3: "", 4: "", 5: "x", 6: "deep"}.items()}


def test_page_text_keeps_sibling_articles():
    """A made-up page whose text is split over two articles."""
    parts = [" ".join(f"{name} sentence {k}, with words, and more words." for k in range(40)) for name in ("First", "Second")]
    articles = "".join(f"<article><p>{part}</p><p>{part}</p><p>{part}</p></article>" for part in parts)
    page = f"<body><nav><a href='/'>Home</a></nav><main>{articles}</main></body>"
    assert page_text.main_text(page).split("\n") == [parts[0]] * 3 + [parts[1]] * 3


def test_page_text_in_common_layouts():
    """Made-up pages whose names and forms wrap the text, and parts inside it that only look like others."""
    text = "<p>First, a long paragraph, with many words, and more.</p><p>Second one, also long, with commas.</p>"
    want = ["First, a long paragraph, with many words, and more.", "Second one, also long, with commas."]
    around = "<nav><a href=x>Home</a></nav><div class=site-footer>(c) Example, all rights</div>"
    menu = "<ul>" + "".join(f"<li><a href={k}>Another story, number {k}</a>" for k in range(5)) + "</ul>"
    pages = {
        f'{around}<div class="content has-sidebar">{text}</div>': want,
        f'<div id="page" class="no-comments">{around}{text}</div>': want,
        f'<div class="widget-area"><h1>Title</h1>{text}{around}</div>': ["Title", *want],
        f"<form action=/>{around}<div>{text}</div><input name=q></form>": want,
        f'{around}<article>{text}<div class="market-share"><p>Its share grew.</p></div></article>': [*want, "Its share grew."],
        f"{around}<div><article>{text}</article></div><div><article>{text}</article></div>": want * 2,
        f"{around}<article>{text}{menu}</article>": want,
        f'{around}<article>{text}</article><div id="comments"><article>{text * 9}</article></div>': want,
    }
    for page, lines in pages.items():
        assert page_text.main_text(f"<body>{page}</body>").split("\n") == lines, page


def test_page_text_takes_time_in_proportion_to_the_page():
    for part in ("<div><p>a, b</p>", "<b>x</i>", "<div class=sidebar><p>x"):
        times = []
        for count in (3000, 24000):
            start = process_time()
            page_text.main_text(part * count)
            times.append(process_time() - start)
        assert times[1] < 25 * times[0]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda d: datetime(2024, 1, d)
    changes = [("Bad.example.", day(5), True), ("bad.example", day(10), False), ("ok.example/shop/", day(3), True), ("bad.example", day(20), True), (None, day(1), True), ("x.example", None, True)]
    captures = [
        (1, "https://www.bad.example/a?b", day(4)), (2, "https://www.BAD.example:80/a", day(5)), (3, "http://bad.example", day(10)), (4, "http://bad.example", day(25)),
        (5, "http://ok.example/shop/1", day(4)), (6, "http://ok.example/shopping", day(4)), (7, "http://notbad.example/", day(6)), (8, None, day(6)), (9, "no url", day(6)), (2, "https://www.BAD.example:80/a", day(5)),
    ]
    df = spark.createDataFrame([(*c, "old") for c in captures], "page_id long, url string, fetched_at timestamp, blocked string")
    found = url_lists.judge_captures(df, spark.createDataFrame(changes, "pattern string, changed_at timestamp, listed boolean")).collect()
    assert sorted(r.page_id for r in found if r.blocked) == [2, 2, 4, 5] and len(found) == len(captures)
    assert {r.blocked_by for r in found if r.page_id == 5} == {"ok.example/shop"}
    assert url_lists.judge_captures(df, spark.createDataFrame([], "pattern string, changed_at timestamp, listed boolean")).where("blocked").count() == 0
