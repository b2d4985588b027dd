"""Main texts of made-up pages, and the style tree against a brute-force version."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from corpuslens.llm import site_style

STORY = "<article><h1>Title</h1><p>First part.</p><p>Second part.</p></article>"
TEXT = "Title\nFirst part.\nSecond part."


def text_of(source):
    return site_style.main_text(site_style.read_page(source), set())


@pytest.mark.parametrize("around", [
    "<div class='layout sidebar-right'>{}</div>", "<div id=search-results>{}</div>", "<form action=/x><div class=menu>Home</div>{}</form>",
    "<div class=sidebar><p>aside</p></div><div class='widget'>{}</div>", "<div class=comments><article><p>I agree</p></article></div>{}",
    "<aside><article>Teaser</article></aside>{}<footer><article>Teaser</article></footer>", "<p title=don't>x</p>{}<p title=can't>y</p>",
    '<p class="a"">x</p>{}', "<!-->{}<!-- > <p>no</p> --!>", '<div hidden><article>old</article></div>{}<a href="/x', "<div class=has-sidebar>{}</div>",
])
def test_an_article_is_kept_whatever_surrounds_it(around):
    assert text_of(around.format(STORY)) == TEXT


@pytest.mark.parametrize("part, kept", [
    ("<p class=related-work>Related work</p>", True), ("<p title=don't>Don't</p>", True), ("<p class=a\">Quote</p>", True),
    ("<p data-x='a>b'>Sign</p>", True), ("<p class=search-results>Found</p>", True), ("<div class='related-posts'>More</div>", False),
    ("<div class=share-buttons>Tweet</div>", False), ("<section id=comments><p>I agree</p></section>", False),
    ("<div class='cookie-notice'>Cookies</div>", False), ("<form>Name</form>", False), ("<nav>Pages</nav>", False),
])
def test_parts_of_an_article(part, kept):
    found = text_of(STORY.replace("</article>", f"{part}<p>Last part.</p></article>")).split("\n")
    assert found[:3] + found[-1:] == [*TEXT.split("\n"), "Last part."] and len(found) == 4 + kept


def test_contents_without_an_article():
    page = "<form class=page-form><div class=menu>Home</div><h1>Title</h1><p>First part.</p><p>Second part.</p></form><div class=footer><p>Imprint</p></div>"
    assert text_of(page) == TEXT
    assert text_of("<h1>Title</h1><div class=footer><p>A long imprint of this site and its owners</p></div>") == "Title"


def pages_of(host, n, rng):
    """Pages that name nothing: a menu and an imprint on all of them, and contents of their own."""
    words = lambda k: " ".join(rng.choice("red green blue white black grey".split()) for _ in range(k))
    for i in range(n):
        own = [f"{words(5)} {i}.{k}" for k in range(3)]
        yield host, f"<div><ul><li>Start<li>Shop</ul></div><div><h1>{own[0]}</h1><p>{own[1]}<p>{own[2]}</div><table><tr><td>Imprint</table>", "\n".join(own)


def brute_force_tree(sources):
    pages = {site_style.main_text(page, set()): page for page in map(site_style.read_page, sources)}
    texts, forms, shown = defaultdict(Counter), defaultdict(Counter), Counter()
    for page in pages.values():
        nodes = {b.path for b in page.blocks}
        shown.update(nodes)
        for path, text in {(b.path, b.text) for b in page.blocks}:
            texts[path][text] += 1
        for path, form in {f for f in page.forms if f[0] in nodes}:
            forms[path][form] += 1
    tree = {}
    for path, n in shown.items():
        spread = sum(map(math.log, texts[path].values())) / len(texts[path])
        total = sum(forms[path].values())
        entropy = -sum(k / total * math.log(k / total) for k in forms[path].values())
        tree[site_style._number(path)] = 0.9 * (1 - spread / math.log(n + 1)) + 0.1 * min(entropy / math.log(n), 1) if n > 1 else 1
    return tree


def test_the_tree_finds_unnamed_menus_on_small_and_large_hosts(spark):
    rng = random.Random(4)
    made = [row for host, n in (("one", 1), ("three", 3), ("many", 40)) for row in pages_of(host, n, rng)]
    rows = [(i, f"http://{host}/{i}", source) for i, (host, source, _) in enumerate(made)]
    pages = spark.createDataFrame(rows + rows[:2], "page_id int, url string, html string")
    found = {r["page_id"]: r["_text"] for r in site_style.extract_text(pages).collect()}
    for i, (host, _, own) in enumerate(made):
        assert found[i] == (own if host != "one" else f"Start\nShop\n{own}\nImprint")
    tree = site_style.style_tree(spark.createDataFrame([(h, s) for h, s, _ in made], "host string, html string"))
    for host in ("one", "three", "many"):
        got = {r["node"]: r["importance"] for r in tree.where(tree.host == host).collect()}
        assert got == pytest.approx(brute_force_tree([s for h, s, _ in made if h == host]))


def test_copies_of_an_article_are_no_template(spark):
    edited = [STORY.replace("Second", f"Second, edited {i},") for i in range(12)]
    rows = [(i, "http://copies/", f"<div>Offer {i}</div>{STORY}") for i in range(12)]
    rows += [(100 + i, "http://edited/", source) for i, source in enumerate(edited)]
    found = {r["page_id"]: r["_text"] for r in site_style.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(found[i] == TEXT and found[100 + i] == text_of(edited[i]) for i in range(12))
