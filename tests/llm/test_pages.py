"""URL verdicts, web archives and main-text extraction."""

import hashlib
import random
import time

import pytest

from driftload.llm import html_blocks, main_text, url_filter, web_archive

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
SCHEMA = "page_id long, url string, html string, key string, size string"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "k", "s") for row in rows], SCHEMA)


def test_the_longest_rule_decides(spark):
    urls = [
        "http://Example.ORG/es/1?x=/en/", "https://a.example.org/en#/es/", "http://badorg/x", "http://x.org", "http://x.org/",
        "ftp://shop.com/de/1", "no scheme.org/", None, "http://a.net?u=http://b.org/", "",
    ]
    got = {r.page_id: r for r in url_filter.judge_urls(pages(spark, [(i, u, None) for i, u in enumerate(urls)]), RULES).collect()}
    assert [got[i].rule for i in range(10)] == ["example.org/es/", "org/", None, None, "org/", "com/de/", None, None, None, None]
    assert [got[i].verdict for i in (0, 1, 4, 5)] == ["block", "allow", "allow", "block"]
    assert (got[0].host, got[0].path, got[3].path, got[6].host, got[7].host, got[8].host) == ("example.org", "/es/1", "", "", "", "a.net")


def test_distrust_goes_against_links_and_trust_along_them(spark):
    link = lambda *urls: "".join(f'<p><a class="x" href="{u}">x</a>' for u in urls)
    rows = [
        (1, "http://good.org/a", link("http://friend.net/x", "/own", "#top")), (2, "http://friend.net/a", link("//other.net/")),
        (3, "http://shop.com/de/a", None), (4, "http://farm.net/a", link("http://shop.com/de/a")), (5, "http://other.net/a", ""),
        (6, "http://sub.farm.net/a", None),
    ]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages(spark, rows), RULES).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "block"}
    assert url_filter.judge_urls(pages(spark, rows).limit(0), RULES).collect() == []


def test_a_subdomain_links_to_the_closest_known_host_above(spark):
    hosts = ["shop.com", "a.b.shop.com", "x.a.b.shop.com", "c.shop.com", "myshop.com", "localhost", "", "d..shop.com"]
    edges = url_filter.host_edges(spark.createDataFrame([(host, None) for host in hosts * 2], "host string, html string"))
    assert sorted(map(tuple, edges.collect())) == [
        ("a.b.shop.com", "shop.com", 1), ("c.shop.com", "shop.com", 1), ("d..shop.com", "shop.com", 1), ("x.a.b.shop.com", "a.b.shop.com", 1),
    ]
    rows = [(1, "http://shop.com/de/a", None), (2, "http://a.b.shop.com/a", None)]
    assert {r.verdict for r in url_filter.judge_urls(pages(spark, rows), RULES).collect()} == {"block"}


def plain_ranks(edges, seeds, backwards):
    """Personalised PageRank by repeated full passes."""
    total = sum(seeds.values())
    start = {host: weight / total for host, weight in seeds.items()}
    links = [(b, a, n) if backwards else (a, b, n) for a, b, n in edges]
    out = {}
    for a, _, n in links:
        out[a] = out.get(a, 0) + n
    ranks = start
    for _ in range(300):
        passed = {}
        for a, b, n in links:
            passed[b] = passed.get(b, 0) + 0.85 * ranks.get(a, 0) * n / out[a]
        ranks = {host: 0.15 * start.get(host, 0) + passed.get(host, 0) for host in {*start, *passed}}
    return ranks


def test_ranks_match_plain_page_rank(spark):
    rng = random.Random(6)
    edges = {(f"h{rng.randrange(12)}", f"h{rng.randrange(12)}"): rng.randint(1, 3) for _ in range(25)}
    edges = [(a, b, n) for (a, b), n in edges.items() if a != b]
    trusted, blocked = {"h0": 2.0, "h1": 1.0}, {"h5": 1.0, "alone": 3.0}
    seeds = [(host, trusted.get(host, 0.0), blocked.get(host, 0.0)) for host in {*trusted, *blocked}]
    got = url_filter.host_ranks(
        spark.createDataFrame(seeds, "host string, trust double, distrust double"),
        spark.createDataFrame(edges, "source string, target string, links long"),
    ).collect()
    trust, distrust = plain_ranks(edges, trusted, False), plain_ranks(edges, blocked, True)
    for r in got:
        assert r.trust == pytest.approx(trust.get(r.host, 0), abs=1e-3) and r.distrust == pytest.approx(distrust.get(r.host, 0), abs=1e-3)


def test_distrust_reaches_far_up_a_chain(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">x</a>') for i in range(29)]
    rows += [(29, "http://h29.net/", '<a href="http://bad.com/de/">x</a>'), (30, "http://bad.com/de/", None), (31, "http://free.net/", None)]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages(spark, rows), RULES).collect()}
    assert got == {i: "allow" if i == 31 else "block" for i in range(32)}


def test_archive_gives_back_every_page(spark, tmp_path):
    long = "<p>é" * 600
    rows = [(i, f"http://h{i % 7}.example.org/{i}", f"<p>{i}" * 300) for i in range(1200)]
    rows += [(5000 + i, "http://same.org/", long) for i in range(900)] + [(9000 + i, None, "short") for i in range(3)]
    rows += [(None, "http://x.org/\r\n", None), (9100, "http://x.org/?q", ""), (9100, "http://x.org/?q", "other")]
    table = pages(spark, rows)
    shards = web_archive.write_archive(table, str(tmp_path), "2025-01-01T00:00:00Z")
    got = web_archive.read_captures(shards, table.unionByName(table)).collect()
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page_id != 5899
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 5899 if revisit else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    one = web_archive.read_captures(shards, table.where("page_id = 77")).collect()
    assert [r.page_id for r in one] == [77]
    assert web_archive.read_captures(shards, spark.createDataFrame([(1, "http://absent.org/")], "page_id long, url string")).collect() == []
    assert web_archive.write_archive(table.limit(0), str(tmp_path), "2025-01-01T00:00:00Z") == []
    assert web_archive.read_captures([], table).collect() == []


def test_blocks_of_untidy_markup():
    page = (
        "<!-- <p>no</p> --><script>x='</p><p>'</script><div class='Main-body'><p><b>One &amp;\n two<br>three<p title='a>b'>four"
        "<ul><li><a href=x>five</a><li>six</ul></div></section>tail < 5 <style>p{}"
    )
    blocks = html_blocks.page_blocks(page)
    assert [b.text for b in blocks] == ["One & two three", "four", "five", "six", "tail < 5"]
    assert blocks[0].path == ("div", ".main", ".body", "p") and blocks[2].linked == 1 and blocks[3].linked == 0
    assert html_blocks.page_blocks("") == []


@pytest.mark.parametrize("icon", [
    '<svg class="x"/>', "<svg class='x' />", "<svg><use href='#x'/></svg>", "<svg><style/><title>no</title><desc><b>no</b></desc></svg>",
    "<svg><svg><text>no</text></svg><text>no</text></svg>", "<svg><foreignObject><p>no</p></foreignObject><text>no</text></svg>",
    "<svg><style>p{}</style><text>no</text></svg>", "<svg-icon name='x'></svg-icon>", "<iframe src='x'/>", '<div><svg class="x"></div>',
    "<template><script>'</template>'</script><template>no</template><p>no</p></template>", "<noscript><style>p{}</style>no</noscript>",
])
def test_text_after_an_icon_or_hidden_part_stays(icon):
    page = f"<body>{icon}<article><h1>Headline</h1><p>First {icon if 'div' not in icon else ''}part.</p></article><script>x = 1</script><p>End</p>"
    assert [b.text for b in html_blocks.page_blocks(page)] == ["Headline", "First part.", "End"]


@pytest.fixture(scope="module")
def model():
    return main_text.train()


def test_labeller_knows_pages_it_has_not_seen(model):
    right = total = 0
    for page, labels in main_text.made_pages(200, seed=12345):
        found = model.label([main_text.block_inputs(html_blocks.page_blocks(page))])[0]
        right += int((found == labels).sum())
        total += len(labels)
    assert right / total > 0.98


def test_main_text_leaves_page_furniture_out(spark, model):
    # A made-up page.
    page = (
        "<html><head><title>T</title></head><body><div class='cookie-notice'><p>We use cookies.</p></div><nav><ul><li><a href=/a>Home</a></li>"
        "</ul></nav><article><h1>A headline of this page</h1><p>The first   paragraph &amp; more.</p><p>The second one.</p></article>"
        "<div class='comments'><p>A reader says something here.</p></div><footer>&copy; example</footer></body></html>"
    )
    got = {r.page_id: r for r in main_text.extract_pages(pages(spark, [(1, "u", page), (2, None, None), (3, "", "")]), model).collect()}
    assert got[1].text == "A headline of this page\nThe first paragraph & more.\nThe second one."
    assert got[1].n_chars == len(got[1].text)
    assert (got[2].text, got[3].text, got[2].n_chars) == ("", "", 0)


def test_gradients_agree_with_differences():
    import numpy as np

    draw = np.random.default_rng(1)
    model = main_text.BlockLabeller.untrained(1)
    model.weights[:] = [w.astype(float) for w in model.weights]
    model = main_text.BlockLabeller(model.weights)
    x, there = main_text._padded([draw.random((5, main_text.INPUTS)), draw.random((3, main_text.INPUTS))])
    labels = draw.integers(0, 2, there.shape[:2]).astype(float)

    def loss():
        p = main_text._sigmoid(model.scores(x, there))
        return -float((there[..., 0] * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / there.sum())

    for w, slope in zip(model.weights, model.gradients(x, there, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(slope[at], rel=0.02, abs=1e-4)
        w[at] += 1e-3


@pytest.mark.parametrize(
    "part", ['<p title="', '<p title="x>" ', "<a", "<p 'a>\" ", "<div class=x>y ", "<!-- ", "<ul></p>", "<script></script ", "<b>&amp "]
)
def test_long_untidy_pages_take_seconds(part):
    start = time.monotonic()
    blocks = html_blocks.page_blocks("<p>first</p>" + part * (1_000_000 // len(part)))
    assert blocks[0].text == "first" and time.monotonic() - start < 20


def test_text_behind_the_last_tag():
    texts = lambda page: [block.text for block in html_blocks.page_blocks(page)]
    assert texts("<p>a</p>b <c") == ["a", "b <c"]
    assert texts("<p>a</p>b <!-- c") == ["a", "b"]
    assert texts("<p>a</p>b <!-- <i> c") == ["a", "b"]
    assert texts("<p>a</p>b <!-- <i> --> c") == ["a", "b c"]
