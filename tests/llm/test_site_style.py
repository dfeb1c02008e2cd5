"""All pages in these tests are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq

from cardsift.llm.jobs import extract_articles
from cardsift.llm.markup import parse_outline
from cardsift.llm.site_style import extract_main_text
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    generate_english_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

MARKUP_CASES = {
    None: "",
    "": "",
    "just text": "just text",
    "<p>a &amp; b&#233;&#x1F600; &lt;p&gt;\n\t c<p>d<br>e<b>f</b>g &#99999999999999;": "a & bé😀 <p> c d efg �",
    "<title>t</title><script>if (a</p>) x</script><style>p{}</style><!-- <p>no --><P>1 < 2</P>": "1 < 2",
    "<nav><a href=/>Home</a></nav><div title='a>b'>text</div><footer>c</footer>": "text",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</article>": "Title Body",
    "<article><p>One</p><div class='ad-slot'>Buy</div><p>Two <span class=sponsored>Buy</span></p></article>": "One Two",
    "<article><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table></article>": "a b c d",
    "<main><h1>T</h1><p>Body</p><section id=comments><article>A long reply by a reader</article></section>": "T Body",
    "<form><div class='page has-sidebar'><h1>T</h1><p>Body</p><form>Name<button>Go</button></form></div>": "T Body",
    "<p hidden>a</p><p style='display: none'>b</p><p>c</p></div></span><svg><text>d</text></svg>": "c",
    "<div class=entry-header><h1>T</h1></div><div class=entry-content>Body</div><div class=site-header>Logo": "T Body",
    "<div><section><h2>A</h2>The longer part</section><section><h2>B</h2>End</section>": "A The longer part B End",
    "<article><h2 id=related-work>Related</h2><pre>x <span class=comment># why</span></pre>": "Related x # why",
    "<nav>Menu</nav><article></article><footer>End</footer>": "",
    "<div>" * 3_000 + "deep": "deep",
    "<article>" + "<p>again</p>" * 20_000: " ".join(["again"] * 20_000),
}


def collect_extracted_text(spark, rows) -> dict[int, str]:
    results = collect_by_id(
        extract_main_text(
            create_small_dataframe(spark, rows, PAGES_SCHEMA).repartition(3)
        ),
        "page_id",
    )
    return {page_id: row["text"] for page_id, row in results.items()}


def test_extracts_exact_article_text_from_sample_pages(spark, medium_tables):
    results = collect_by_id(extract_articles(spark, medium_tables), "page_id")
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected = {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        assert results[page["page_id"]] == expected


def test_standalone_pages_use_markup_heuristics(spark):
    rows = [
        (i, f"https://site{i}.example/" if i % 2 else None, page)
        for i, page in enumerate(MARKUP_CASES)
    ]
    assert collect_extracted_text(spark, rows) == dict(enumerate(MARKUP_CASES.values()))


def test_entropy_detects_boilerplate_without_semantic_markup(spark, huge_summaries):
    boilerplate = [generate_english_text(25, ("fixed", part)) for part in range(3)]
    layouts = {
        "divs": "<div>{0}</div><div><p>{3}</p><div>{1}</div><p>{4}</p></div><div><p>{2}</p></div>",
        "tables": "<table><tr><td>{0}<tr><td>{1}<td>{3}<br>{4}<tr><td>{2}</table>",
        "inside": "<article><h1>{3}</h1><div class=x1>{0}</div><p>{4}</p><p class=x2>{1}</p></article>",
        "bare": "<p>{0}</p><h2>{3}</h2><p>{4}</p><p>{1}</p>",
        "logo": "<div><h1>Site</h1></div><div id=a><h2>{3}</h2><p>{4}</p></div><div id=b>{5}</div>",
        "varying": "<div><a href=/>{5}</a></div><div><h1>{3}</h1><p>{4}</p></div><div><div>{5}</div></div>",
    }
    rows, expected = [], {}
    for site, layout in layouts.items():
        for page_num in range(12):
            # A third of each site's pages contain the same article.
            article = generate_english_text(
                6, (site, max(page_num, 3))
            ), generate_english_text(60, (site, "body", max(page_num, 3)))
            expected[len(rows)] = " ".join(article)
            page = layout.format(
                *boilerplate,
                *article,
                generate_english_text(20, (site, "other", page_num)),
            )
            rows.append(
                (
                    len(rows),
                    f"HTTP://{'www.' * (page_num % 2)}{site}.example:80/{page_num}",
                    page,
                )
            )
    assert collect_extracted_text(spark, rows) == expected


def test_handles_duplicates_null_ids_and_extra_columns(spark):
    page = "<nav>Menu</nav><div><h1>Title</h1><p>Body</p></div>"
    pages_df = create_small_dataframe(
        spark,
        [(1, "http://a.example", page)] * 3 + [(None, None, page), (None, "::", page)],
        PAGES_SCHEMA,
    )
    assert [
        row.text
        for row in extract_main_text(with_conflicting_columns(pages_df)).collect()
    ] == ["Title Body"] * 5
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_parses_malformed_markup_in_linear_time():
    start = time.process_time()
    for fragment in (
        "<",
        "<a b='",
        '<a b="c" d="',
        "<!--",
        "<script ",
        "</div>",
        "<li><div>",
        "<b class=ad>",
        "&#1",
    ):
        parse_outline(fragment * 50_000, {})
    assert time.process_time() - start < 20
