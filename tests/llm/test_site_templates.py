"""Test main-text extraction. All pages and hosts are synthetic."""

import html
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit, regexp_replace

from shelfcast.llm import queries
from shelfcast.llm.markup import SubtreeKind
from shelfcast.llm.site_templates import extract_main_text, learn_templates
from tests.llm.made_up import collect_sorted, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain a < b &amp; c&nbsp;&#x1F600;": "plain a < b & c 😀",
    "<p>one\n  two<p><b>three<br>four</i></p>fi<i>ve</i>": "one two\nthree\nfour\nfive",
    '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p>x': "x",
    '<P TITLE="a>b">x</P><img alt="y"><svg/><p>z</p><script>open': "x\nz",
    "<nav>n</nav><div>out</div><article><header><h1>T</h1></header>x</article>": "T\nx",
    '<article>x<div class="ad-slot">a</div>y<section id=comments>c</section></article>': "x\ny",
    '<body class="sidebar"><div class="has-sidebar">x</div><aside>s</aside></body>': "x",
    "<form><main>x<form><label>l</label></form><p hidden>h</p></main></form>": "x",
    "<aside><article>teaser</article></aside><div>x</div>": "x",
    '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>see <a>this</a> too': "see this too",
    "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>": "a\nb\nc\nd\ne",
    f"<i><article>x</i>y &#{'9' * 5000};</article>": "xy \ufffd",
    '<p>x <span class="ad"><span>a</span>b</span>y': "x y",
    '\ufeff<script src="a.js"/><p>x<svg><title/></svg><iframe src="y"/><p>z': "x\nz",
    '<script title="<br/>">code</script><p style="Visibility: hidden">h<p>x': "x",
    "<div class=cookieBanner>c</div><p>x</p><div id=SiteFooter>f</div><p class=sideBar>s": "x",
    "<article>x<div id=user-comments>a</div><ol class=commentlist>b</ol><p itemprop=comment>c": "x",
    "<article><h1>T</h1>the body</article><section><article>teaser": "T\nthe body",
    "<article><h1>T</h1>the body</article><article>part 2": "T\nthe body\npart 2",
    "<header><h1>Site</h1><p>motto</header><aside><article><p>teaser</article></aside>": "",
    "<header><h1>Site</h1><a>Home</a>": "",
    "<div>a body without paragraphs</div><div class=sidebar-left><article><p>teaser": (
        "a body without paragraphs"
    ),
    "<p>x</p><div class=sidebar-left><article><p>a longer teaser": "x",
    "<div>" * 20_000 + "deep " * 200_000: " ".join(["deep"] * 200_000),
}

# Main content that is nested in boilerplate elements or has boilerplate-like class names or IDs.
BOILERPLATE_LIKE_CONTENT_CASES = {
    '<div class="content-sidebar-wrap"><article><h2>T</h2><p>body': "T\nbody",
    '<div class="ads-enabled"><div><p>body</div></div><div class="google-ad">a</div>': "body",
    "<form><div><h1>T</h1><p>body": "T\nbody",
    "<form><h1>T</h1><div>the whole body</div></form><p>end": "T\nthe whole body\nend",
    "<article><h1>T</h1><p>x</p><form><p>Please leave a reply</form></article>": "T\nx",
    "<article>a body without paragraphs<form><p>Join</form>": "a body without paragraphs",
    "<article><h1>T</h1><p>x<div class=related><h1>See also</h1></div>": "T\nx",
    "<main><article><div class=masthead><h1>T</h1></div><p>x": "T\nx",
    "<main><p>x</main><aside><article><h1>Teaser</h1></article></aside>": "x",
    '<article><p>x<section id="related-work"><p>y</section></article>': "x\ny",
    '<article><h2 id="social-security">S</h2><section id="cookies">y</section>': "S\ny",
    '<article><p>x<div class="related-posts"><p>a longer teaser</div><p>y': "x\ny",
    '<article class="post comments-open"><p>x</article>': "x",
    "<article><p>x<section><header><h2>Part 2</h2></header><p>y": "x\nPart 2\ny",
    "<header><h1>Site</h1></header><article><header>By me</header><p>x": "x",
    "<main><p>body</main><article><h3>Next</h3><p>a longer teaser</article>": "body",
    "<main><h1>T</h1><div>Home</div><article><p>the body</article></main>": "T\nthe body",
    "<main>Skip</main><article><h1>T</h1>x</article>": "T\nx",
    "<h1>T</h1><p>a longer body</p><div class=related-stories><article>t": "T\na longer body",
    "<article><p>x</article><div id=comments><article><p>a longer comment": "x",
    '<main><h1><a href="/x">Title</a></h1><ul><li><a>source</a></ul>': "Title\nsource",
    '<h1><a href="/x">Title</a></h1><p><a>all linked</a><ul><li><a>Home</a>': "Title\nall linked",
    '<div class="page right-sidebar"><h1>T</h1><p>x</p><div class=sidebar-right>s': "T\nx",
    "<div class=nav-top><div class=sidebar-left><article><h2>T</h2><p>x</article><aside>s": "T\nx",
    "<nav><ul><li><a>Home</a></ul><article><h2>T</h2><p>body</p></article>": "T\nbody",
    "<pre>x <span class=comment># one</span></pre><p><code><i class=hljs-comment># two": (
        "x # one\n# two"
    ),
    "<article><blockquote><p>quote<footer>source</footer></blockquote><footer>f": "quote\nsource",
    "<article><table><tr class=header><th>A<tr><td class=comment>good</table>": "A\ngood",
    "<article><h2 class=section-header>S</h2><h2 id=comments>C</h2><h2><b id=Ads>A": "S\nC\nA",
    "<div class=post><header><h1>T</h1></header><p>x</div>": "T\nx",
    "<div class=post-header><h1>T</h1></div><p>x": "T\nx",
    "<header><h1>Site</h1></header><section><header><h1>T</h1></header><p>x": "T\nx",
}


def make_page(page_id, body):
    """Wrap ``body`` in a site template that has no semantic markup."""
    return f"<div><b class=n{page_id}>Acme</b> news</div><div>{body}</div><div>All rights</div>"


def collect_extracted_texts(spark, rows):
    extracted_df = extract_main_text(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    )
    return [row.text for row in collect_sorted(extracted_df, "page_id")]


@pytest.mark.parametrize("cases", [SINGLE_PAGE_CASES, BOILERPLATE_LIKE_CONTENT_CASES])
def test_extracts_single_pages_using_markup_only(spark, cases):
    rows = [(page_id, None, page_html) for page_id, page_html in enumerate(cases)]
    assert collect_extracted_texts(spark, rows) == list(cases.values())


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_near_duplicate_articles_count_as_one_page(spark, wrapper):
    pages_by_host = {
        "dated": [["T", "Body", f"Updated at 2024-01-0{n}T10:0{n}"] for n in range(5)],
        "signed": [
            ["T", generate_text(1, 40), generate_text(2, 30), f"Edited by {name}"]
            for name in "ABCDEF"
        ],
    }
    pages = [
        (host, lines)
        for host, host_pages in pages_by_host.items()
        for lines in host_pages
    ]
    rows = [
        (n, f"http://{host}.test", f"<{wrapper}><p>{'<p>'.join(lines)}</{wrapper}>")
        for n, (host, lines) in enumerate(pages)
    ]
    assert collect_extracted_texts(spark, rows) == [
        "\n".join(lines) for _, lines in pages
    ]


@pytest.mark.parametrize("body", ["<article><p>{}</article>", "<div><p>{}</div>"])
def test_heading_above_content_is_kept_as_title_unless_repeated(spark, body):
    header_builders = {
        "named": lambda n: ("<header><h1>Acme</h1></header>", []),
        "headed": lambda n: (
            f"<header><h1>{generate_text(n, 3)}</h1><a>Home</a></header>",
            [generate_text(n, 3)],
        ),
        "apart": lambda n: (
            f"<h1>Acme</h1><div><h1>{generate_text(n, 3)}</h1></div>",
            [generate_text(n, 3)],
        ),
        "boxed": lambda n: (
            f"<aside><header><h1>{generate_text(n, 3)}</h1></header></aside>",
            [],
        ),
    }
    rows, expected = [], []
    for n, host in enumerate(list(header_builders) * 4):
        (header, title), text = header_builders[host](n), generate_text(100 + n, 20)
        rows.append(
            (
                n,
                f"http://{host}.test",
                f"{header}{body.format(text)}<div>All rights</div>",
            )
        )
        expected.append("\n".join([*title, text]))
    assert collect_extracted_texts(spark, rows) == expected


def test_template_never_removes_majority_of_article(spark):
    articles = [[generate_text(0, 30), generate_text(n, 20)] for n in range(1, 7)]
    rows = [
        (n, "http://a.test", "<article><p>" + "<p>".join(lines))
        for n, lines in enumerate(articles)
    ]
    assert collect_extracted_texts(spark, rows) == list(map("\n".join, articles))


def test_block_with_varying_text_is_removed_by_structure_unless_main_content(spark):
    def make_html(n, n_block_words):
        content = f"<div><p>{generate_text(n, 20)}</p><div>note{n}</div></div>"
        return f"<div>{generate_text(100 + n, n_block_words)}</div>{content}"

    rows = [(n, "http://a.test", make_html(n, 5)) for n in range(4)]
    rows += [(n, "http://b.test", make_html(n, 50)) for n in range(4, 8)]
    expected = [f"{generate_text(n, 20)}\nnote{n}" for n in range(8)]
    expected[4:] = [f"{generate_text(100 + n, 50)}\n{expected[n]}" for n in range(4, 8)]
    assert collect_extracted_texts(spark, rows) == expected


def test_subtree_counts_match_generated_dom_trees(spark):
    rng = random.Random(0)
    counts = Counter()
    rows = []

    def generate_subtree(depth, seen):
        tag = rng.choice(["div", "section"])
        children = [
            generate_subtree(depth - 1, seen)
            for _ in range(rng.randrange(3) if depth else 0)
        ]
        seen.add(
            subtree_html := f"<{tag}>{''.join(children) or rng.choice('xyz')}</{tag}>"
        )
        return subtree_html

    for n in range(200):
        host, seen = f"h{n % 3}.test", set()
        rows.append(
            (
                n,
                f"http://{host}",
                f"{generate_subtree(3, seen)}{generate_subtree(2, seen)}{generate_text(n, 30)}",
            )
        )
        counts.update((host, subtree_html) for subtree_html in seen)
    pages = spark.createDataFrame(rows + rows[:50], PAGES_SCHEMA)
    templates = learn_templates(
        pages, recurrence=dict.fromkeys(SubtreeKind, (2, 0.0))
    ).collect()
    expected = [
        (host, n, 66 + (host < "h2")) for (host, _), n in counts.items() if n > 1
    ]
    assert sorted(
        (row.host, row.n_pages, row.n_host_pages) for row in templates
    ) == sorted(expected)


def test_subtrees_are_removed_only_on_host_where_they_repeat(spark):
    urls = [
        "http://a.test/",
        "https://A.test:8080/x",
        "//me@a.test?q",
        "http://b.test",
        "",
        None,
    ]
    rows = [
        (page_id, url, make_page(page_id, generate_text(page_id, 9)))
        for page_id, url in enumerate(urls)
    ]
    full_texts = [
        f"Acme news\n{generate_text(page_id, 9)}\nAll rights" for page_id in range(3, 6)
    ]
    assert (
        collect_extracted_texts(spark, rows)
        == [generate_text(page_id, 9) for page_id in range(3)] + full_texts
    )


def test_duplicate_articles_and_common_lines_are_not_treated_as_template(spark):
    articles = [
        [generate_text(n, 9), "A licence."] if n % 3 else [generate_text(n, 9)]
        for n in range(9)
    ]
    articles += [["Copied often."]] * 200
    bodies = [
        "<article><p>" + "<p>".join([*lines, "Follow us!"]) + "</article>"
        for lines in articles
    ]
    rows = [
        (page_id, "http://a.test", make_page(page_id, body))
        for page_id, body in enumerate(bodies)
    ]
    assert collect_extracted_texts(spark, rows) == [
        "\n".join(lines) for lines in articles
    ]


def test_removes_rotating_banners_but_keeps_infrequent_paragraphs_and_cells(spark):
    def make_body(n):
        cells = f"<table><tr><td>Size {n % 3}<td>{n}</table>"
        return f"<div>Offer {n % 10}</div><p>{generate_text(n, 9)}<p>Remark {n % 3}</p>{cells}"

    rows = [(n, "http://a.test", make_page(n, make_body(n))) for n in range(30)]
    expected = [
        f"{generate_text(n, 9)}\nRemark {n % 3}\nSize {n % 3}\n{n}" for n in range(30)
    ]
    assert collect_extracted_texts(spark, rows) == expected


def test_learned_templates_apply_to_new_pages_with_extra_columns(spark):
    rows = [
        (page_id, "http://a.test", make_page(page_id, generate_text(page_id, 9)))
        for page_id in range(4)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    new_pages = spark.createDataFrame(
        [(None, "http://a.test", make_page(9, "néw"))] * 2, PAGES_SCHEMA
    )
    new_pages = new_pages.withColumns(
        {"template": lit(1), "host": lit(2), "text": lit("old")}
    )
    result = (
        extract_main_text(new_pages, learn_templates(pages))
        .drop("url", "html")
        .collect()
    )
    assert result == [(None, 1, 2, "néw", 3, 2)] * 2


def test_empty_input_returns_no_rows(spark):
    assert collect_extracted_texts(spark, []) == []


def reference_article_text(page_html):
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.S)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_article_text_from_corpus_pages(spark, medium):
    pages = collect_sorted(
        queries.read_corpus_table(spark, medium.folder, "pages"), "page_id"
    )
    result = collect_sorted(queries.page_texts(spark, medium.folder), "page_id")
    for page, row in zip(pages, result, strict=True):
        assert row.text == reference_article_text(page.html)
        assert row.n_chars == len(row.text)


def test_corpus_extraction_requires_templates_without_semantic_markup(spark, medium):
    pages = queries.read_corpus_table(spark, medium.folder, "pages")
    plain_html = regexp_replace(
        "html", "(</?)(article|nav|footer|aside|header|div)[^>]*", "$1div"
    )
    pages = pages.withColumn("plain", plain_html)
    host_counts = Counter(urlsplit(row.url).hostname for row in pages.collect())

    def collect_match_flags(templates):
        rows = extract_main_text(pages, templates, html_col="plain").collect()
        return {
            r.text == reference_article_text(r.html)
            for r in rows
            if host_counts[urlsplit(r.url).hostname] > 2
        }

    templates = learn_templates(pages, html_col="plain")
    assert (
        collect_match_flags(templates),
        collect_match_flags(templates.limit(0)),
    ) == ({True}, {False})
