"""Edge cases of the marked-element text reader. All markup here is made up for the tests."""

from jobsift.functions.html_text import marked_texts

W = [("t", None), ("b", "div")]


def read(html):
    return marked_texts(html, W, [" ", "\n"])


def test_inline_tags_split_body_lines_but_not_field_words():
    assert read('<h1 data-automation="t">Senior <b>Data</b> Engineer</h1>')[0] == "Senior Data Engineer"
    assert read('<div data-automation="b"><p>Use <b>SQL</b>.</p></div>')[1] == "Use\nSQL\n."


def test_first_match_empty_and_missing():
    html = '<span data-automation="t"></span><span data-automation="t">Second</span>'
    assert read(html)[0] == ""
    assert read("<p>nothing</p>") == [None, None]
    assert read('<h1 data-automation="t">A</h1><h1 data-automation="t">B</h1>')[0] == "A"


def test_body_marker_counts_only_on_div():
    assert read('<section data-automation="b"><p>x</p></section>')[1] is None


def test_entities_comments_scripts_and_spaces():
    html = ('<div data-automation="b"><script>var a="</p>";</script><!-- note -->'
            '<p>R&amp;D &middot; BI</p><p>  padded </p><style>p{}</style></div>')
    assert read(html)[1] == "R&D · BI\npadded"


def test_unclosed_tags_close_at_the_end_or_with_their_parent():
    assert read('<div data-automation="b"><p>one<p>two</div><p>after')[1] == "one\ntwo"
    assert read('<h1 data-automation="t">Title<br>more')[0] == "Title more"
    assert read('<div><span data-automation="t">x</div><p>y</p>')[0] == "x"


def test_self_closing_and_void_markers_are_empty():
    assert read('<img data-automation="t"><p>later</p>')[0] == ""
    assert read('<span data-automation="t"/><p>later</p>')[0] == ""
