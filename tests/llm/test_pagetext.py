import random

from gearbox.llm.pagetext import extract_text, page_lines, shared_places


def test_marked_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Menu</a></li></ul></nav><!-- <p>old</p> --><div class="ad">Buy</div>
    <article><h1>Fish &amp;\n chips</h1><p><b>One&nbsp; two<br>three<p title="a > b">Fo<i>ur</i> &lt;5<div class="comments"><div>me too</div></div>
    <form><p>mail</p></form><p>End</article><footer>&copy; us</footer>"""
    lines, inside = page_lines(page)
    assert [x for x, core in zip(lines, inside) if core] == ["Fish & chips", "One two three", "Four <5", "End"]
    assert page_lines("") == ([], []) and page_lines("a < b") == (["a < b"], [False])


def test_what_holds_an_article_stays():
    """Pages made up for the test."""
    core = lambda page: [x for x, inside in zip(*page_lines(page)) if inside]
    for around in ('<div class="with-sidebar">{}</div>', '<form id="search"><div>{}</div></form>', '<div class="nav"><p>Open{}</div>', '<main class="share">{}</main>'):
        assert core("<body>" + around.format("<article><p>Text</article>") + '<div class="sidebar">Side</div></body>') == ["Text"]
    assert core('<article class="post related"><h2 id="search">Search</h2><p id="login">How<div id="share">Tell</div></article>') == ["Search", "How"]
    assert core('<article>A</article><article class="comments-open">B</article><div id="comments"><article>C</article></div>') == ["A", "B"]
    assert page_lines('<div class="no-sidebar">Text</div><div class="sidebar">Side</div>')[0] == ["Text"]


def test_longest_common_subsequence_against_the_table_method():
    rnd = random.Random(1)
    for _ in range(200):
        a, b = ([rnd.randrange(5) for _ in range(rnd.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places, left = shared_places(a, b), iter(b)
        assert len(places) == best[-1][-1] and places == sorted(set(places))
        assert all(a[i] in left for i in places)


def test_pages_without_markup_lose_what_their_neighbour_has(spark):
    """Pages made up for the test."""
    page = lambda i: f"<body><div>Our site</div><div>Story {i}</div><p>Body {i}</p><div>All rights kept</div>"
    rows = [(i, f"http://h{i % 3}.example/{i:03}", page(i)) for i in range(60)]
    rows += [(100, "http://alone.example/x", page(7)), (101, None, page(8)), (102, "http://h0.example/z", None), (103, "nonsense", ""),
             (104, "http://h0.example/zz", "<main>Our site</main>")]
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = {r.page_id: r.text for r in extract_text(df).collect()}
        assert all(got[i] == f"Story {i}\nBody {i}" for i in range(60))
        assert got[100] == "Our site\nStory 7\nBody 7\nAll rights kept" and got[101].startswith("Our site\nStory 8")
        assert (got[102], got[103], got[104]) == ("", "", "Our site")
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert extract_text(df.limit(0)).collect() == []


def test_articles_lose_what_their_neighbour_has_beside_the_prose(spark):
    """Pages made up for the test."""
    page = lambda i, more="": f"<body><p>Our site</p><article><h1>Story {i}</h1><div>Read us on paper</div><p>Body {i}</p>{more}<div>Note {i}</div></article>"
    rows = [(i, f"http://a.example/{i:03}", page(i)) for i in range(20)]
    rows += [(i, f"http://b.example/{i:03}", page(i, "<p>Quoted</p>")) for i in range(20, 22)]
    rows += [(i, f"http://c.example/{i:03}", f"<main>Closed</main><p>{i}</p>") for i in range(22, 24)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story {i}\nBody {i}\nNote {i}" for i in range(20))
    assert all(got[i] == f"Story {i}\nRead us on paper\nBody {i}\nQuoted\nNote {i}" for i in (20, 21))
    assert got[22] == got[23] == "Closed"
