"""Pages whose authors left out tags, quotes and ends."""

import time

import pytest

from tessera.llm.html import visible_text


@pytest.mark.parametrize(
    "page, text",
    [
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<html><head><meta charset=x><title>T</title>\n Hello <b>you</b>", "Hello you"),
        ("<head><style>p {}</style><script>x</script><noscript>n</noscript><h1>A</h1></head><p>B", "A\n\nB"),
        ("<head><template><p>no</p></template><link href=x><img src=y>seen", "seen"),
        ("<head></head><body><p>one<body><p>two", "one\n\ntwo"),
        ("<p title=5\">five</p><p>six", "five\n\nsix"),
        ("seen <a href='x", "seen"),
    ],
)
def test_visible_text_survives_missing_tags(page, text):
    assert visible_text(page) == text


def test_spanning_cells_keep_columns_aligned():
    rows = "<tr><th colspan=2>ab<th>c<tr><td>1<td>2<td>3<tr><td data-colspan=3>4<td colspan='0'>5<td>6"
    assert visible_text(f"<table>{rows}</table>") == "ab     c\n1   2  3\n4   5  6"


@pytest.mark.parametrize("junk", ["<a ", "<a \"", "<a '\"", "<!-", "<p title=\"", "< >"])
def test_long_junk_takes_time_in_proportion(junk):
    start = time.process_time()
    visible_text(junk * (5_000_000 // len(junk)))
    assert time.process_time() - start < 20
