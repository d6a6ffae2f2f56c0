from eventloom.llm.pages import main_text, page_lines


def test_an_article_inside_a_marked_wrapper_stays():
    for mark in ("class='has-sidebar'", "id='comments-open'"):
        html = f"<div {mark}><nav>Menu</nav><article><p>Body</p></article><div class='sidebar'>Side</div></div>"
        assert main_text(page_lines(html), None) == "Body"


def test_articles_among_comments_stay_out():
    html = ("<article><p>Body</p><div class='comments'><article class='comment'><p>Nice</p></article><p>More</p></div>"
            "<p>End</p></article><div class='related'><article><p>Teaser</p></article></div>")
    assert main_text(page_lines(html), None) == "Body End"
