import pytest

from tablework.llm import main_text

# Pages below are made up for the tests; their layouts aren't in the labelled table.
LONG = "The council agreed on the new bridge after a long debate about its price and the effect on traffic. "
WIDE = "Engineers will begin with the northern pier in spring, and the old crossing stays open until then. "


def wrapped(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


PAGES = {
    "semantic": (wrapped(
        "<header><h1>Daily News</h1><nav><a href=/>Home</a></nav></header><main><article><header><h1>A new bridge</h1></header>"
        f"<p>{LONG}</p><div class='ad-box'>Buy our excellent shoes now</div><p>Yes.</p><ul><li>One pier</li><li><a href=x>Two</a></li></ul>"
        "<form><label>Mail</label><button>Send</button></form></article></main>"
        "<section id='comments'><article class='comment'><p>I like this bridge very much, thanks for the report!</p></article></section>"
        "<aside><p>Other stories of this week that you may like to read</p></aside><footer>Imprint</footer>"),
        ["A new bridge", LONG, "Yes.", "One pier", "Two"]),
    "class names only": (wrapped(
        "<div id=topNav><a href=/>Home</a> <a href=/a>About</a></div><div class='cookie-notice'><p>We use cookies to make this "
        f"site better for all of you.</p></div><div class='has-sidebar'><h2>A new bridge</h2><p>{LONG}</p><p>{WIDE}</p></div>"
        f"<div class='sidebar'><p>{WIDE}</p></div><div class='reader-comments'><p>{LONG}</p></div>"),
        ["A new bridge", LONG, WIDE]),
    "no marks at all": (wrapped(
        "<table><tr><td><a href=/>Home</a><td><a href=/a>About us</a></table><h2>A new bridge across the river</h2>"
        f"<p>{LONG * 3}<p>{WIDE}<p>{LONG}{WIDE}<p><a href=/b>More stories</a><p><a href=/c>All topics</a>"),
        ["A new bridge across the river", LONG * 3, WIDE, LONG + WIDE]),
    "whole page in a form": (wrapped(
        f"<form action=/><div><a href=/>Home</a></div><h2>A new bridge is coming</h2><div>{LONG}</div><div>{WIDE}</div>"
        "<div><a href=/x>Next page</a></div></form>"), ["A new bridge is coming", LONG, WIDE]),
    "references and white space": (wrapped(
        "<article><p>Fish &amp;\n\t chips&nbsp;&#8211; &eacute;<b>t</b>&#xE9;<br>3 &lt; 4 &amp;lt; a < b</p><!-- <p>no</p> --><p> </p></article>"),
        ["Fish & chips – été 3 < 4 &lt; a < b"]),
    "cut off": (f"<nav><a href=/>Home</a><article><p><b>{LONG}<br><p>{WIDE}</p><p>and the", [LONG, WIDE, "and the"]),
    "script with markup": (wrapped(f"<article><script>var t = '</p><p>no';</script><p title='a > b'>{LONG}</p></article>"), [LONG]),
    "empty": ("", []),
    "null": (None, []),
    "only a menu": (wrapped("<nav><a href=/>Home</a></nav>"), []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()] * 2
    pages = spark.createDataFrame(rows, "page_id string, html string, text string")
    return main_text.extract_main_text(pages).collect()


@pytest.mark.parametrize("name", PAGES)
def test_main_text_of(extracted, name):
    want = "\n\n".join(part.strip() for part in PAGES[name][1])
    assert [r.text for r in extracted if r.page_id == name] == [want, want]


def test_tree_column_agrees_with_the_fitted_model(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    tree = main_text.default_tree(spark)
    rows = spark.range(500).select(F.array(
        *[F.floor(F.rand(n) * 30).cast("double") if n in (0, 2, 4) else F.rand(n) for n in range(6)],
        F.floor(F.rand(6) * 3) - 1.0, F.floor(F.rand(7) * 2).cast("double")).alias("x"))
    ours = rows.select(array_to_vector("x").alias("features"), main_text.decision(tree, [F.col("x")[n] for n in range(8)]).alias("ours"))
    assert tree.transform(ours).where("prediction <> ours").count() == 0


def test_marked_places_decide(spark):
    from pyspark.sql import functions as F

    sizes = [F.floor(F.rand(n) ** 3 * 200).cast("double") if n % 2 == 0 else F.rand(n) ** 2 for n in range(6)]
    rows = spark.range(3000).select(F.array(*sizes, F.col("id") % 2 * 2 - 1.0, F.floor(F.rand(7) * 2).cast("double")).alias("x"))
    found = main_text.decision(main_text.default_tree(spark), [F.col("x")[n] for n in range(8)])
    assert rows.where((F.col("x")[6] > 0) != (found > 0)).count() == 0


def test_many_unclosed_tags_and_quotes_take_linear_time():
    for piece in ("<a '", '<p "', "<!--", "<div>", "<script", "</b", "<b class='ad'>x", "<div>x</ul>", "<p>x</div>", "<ul><li>x"):
        main_text.page_blocks(piece * 30_000)


def test_no_pages(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
