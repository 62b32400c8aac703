"""Tests for lenient HTML parsing. The malformed markup is synthetic."""

import pytest

from lotledger.sources.markup import build_tree, split_markup
from lotledger.sources.pages import extract_fields, extract_table


def format_html_tree(html: str) -> str:
    markup, texts = split_markup(html)
    document = build_tree(markup)
    labels = {
        element: f"{element.tag}:{''.join(texts[element.span()])}"
        for element in document.descendants()
    }

    def format_children(parent) -> str:
        children = " ".join(
            labels[e] + format_children(e) for e in labels if e.parent is parent
        )
        return children and f"({children})"

    return format_children(document)[1:-1]


@pytest.mark.parametrize(
    ("html", "tree"),
    [
        ("<DIV>a<br>b<img src=x/></div>", "div:ab(br: img:)"),
        ("<p>1 < 2 &amp; &#209;&nbsp;</p>", "p:1 < 2 & Ñ\xa0"),
        ("<p>a<!-- <b> -->b<script>if (a<b) '</p>'</SCRIPT >c</p>", "p:abc"),
        ("<div>x<textarea>KEPT</textarea>y</div>", "div:xKEPTy(textarea:KEPT)"),
        (
            "<p><TEXTAREA a='>'><b>&lt;<!--</textarea >y",
            "p:<b><<!--y(textarea:<b><<!--)",
        ),
        ("<p>a<style>b<i>&amp;</style>c</p>", "p:ab<i>&amp;c(style:b<i>&amp;)"),
        ("<title>a <div id=preview></title><p>b", "title:a <div id=preview> p:b"),
        ("<title>a <div id=preview>", "title:a <div id=preview>"),
        ("<p>a<div>b</div>", "p:a div:b"),
        ("<div><span>a</div><div>b</span>c</div>", "div:a(span:a) div:bc"),
        ("<div/><div>a</div>", "div:a(div:a)"),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", "ul:abc(li:ab(ul:b(li:b)) li:c)"),
        (
            "<select><option>a<optgroup><option>b",
            "select:ab(option:a optgroup:b(option:b))",
        ),
        (
            "<table><td><td><b>b<tr><td>c",
            "table:bc(tbody:bc(tr:b(td: td:b(b:b)) tr:c(td:c)))",
        ),
        (
            "<div><table><tr><td></div>a</table></div>",
            "div:a(table:a(tbody:a(tr:a(td:a))))",
        ),
        (
            "<table><thead><th>a<tbody><td>b",
            "table:ab(thead:a(tr:a(th:a)) tbody:b(tr:b(td:b)))",
        ),
        ("<p>cut off<div id='a>", "p:cut off"),
        ("<p>a<!-- never closed <div>", "p:a"),
    ],
)
def test_element_nesting_matches_browser_behavior(html, tree):
    assert format_html_tree(html) == tree


def test_parses_attributes_regardless_of_case_and_quoting():
    markup, _ = split_markup(
        """<a TITLE='id="x" >' ID = one id=two hidden alt=a&amp;b>"""
    )
    (element,) = build_tree(markup).descendants()
    names = ["id", "title", "hidden", "alt", "name"]
    assert [element.attribute(name) for name in names] == [
        "one",
        'id="x" >',
        "",
        "a&b",
        None,
    ]


def test_query_parameters_in_attributes_are_not_decoded_as_entities():
    markup, _ = split_markup('<a href="a?x=1&copy=2&notx&copy;=3&copy &#65=&amp;">')
    (element,) = build_tree(markup).descendants()
    assert element.attribute("href") == "a?x=1&copy=2&notx©=3© A=&"


def test_numeric_character_references_ignore_leading_zeros():
    assert split_markup(f"&#{'0' * 5000}65;&#x{'0' * 5000}42;") == ((), ["AB"])


def test_deep_nesting_does_not_overflow():
    markup, texts = split_markup("<b>" * 20_000 + "deep")
    assert "".join(texts[build_tree(markup).span()]) == "deep"


def test_out_of_range_character_reference_is_replaced():
    assert split_markup(f"&#{'9' * 5000};") == ((), ["\N{REPLACEMENT CHARACTER}"])


def test_labels_are_resolved_per_page_for_shared_template(spark):
    template = (
        "<i id=root></i><ul><li><b>{}</b><div>1</div><li><b>{}</b><div>2</div></ul>"
    )
    rows = [(template.format("a", "b"),), (template.format("b", "a"),)]
    df = spark.createDataFrame(rows, "html string").coalesce(1)
    assert extract_fields(df, "root", labels={"a": "a"}).collect() == [
        (True, "1"),
        (True, "2"),
    ]


def test_extracts_fields_by_custom_paths_and_labels(spark):
    html = (
        "<p id=root><b>1</b><i></i><b> 2 </b></p>"
        "<div><span>Old <b>price</b></span><i>THE PRICE IS</i><p></p><div>3</div></div>"
        "<div>price<div>4</div></div>"
    )
    df = spark.createDataFrame([(html,), ("<p>price<div>5</div>",)], "html string")
    fields_df = extract_fields(
        df, "root", {"second": "b[2]", "gone": "b[3]"}, {"p": "Price is"}
    )
    assert fields_df.collect() == [(True, "2", None, "3"), (False, None, None, None)]
    with pytest.raises(ValueError, match="not a path"):
        extract_fields(df, "root", {"bad": "//b"})


def test_nested_table_does_not_add_rows(spark):
    html = "<table id=t><tr><td>a<table><tr><td>b<td>c</table><td><td>d</table>"
    df = spark.createDataFrame([(html,)], "html string")
    (page,) = extract_table(df, "t", {"first": 1, "second": 2, "fourth": 4}).collect()
    assert page.body_rows == [(1, 3, "abc", "", None)]
