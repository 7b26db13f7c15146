"""HTML pages in the style of common site builders, each with its expected article text blocks.

All pages are synthetic and handwritten, independently of the training page generator.
"""

TITLE = "The harbour and its lighthouse"
A = (
    "The harbour was dug over eleven summers, mostly by hand, after a storm had scattered the "
    "fishing fleet along thirty miles of coast. Its walls still follow the first survey."
)
B = (
    "A lighthouse followed once the timber trade had paid for it. The keepers, who served in "
    "pairs, carried oil up the stairs each evening and wound the clockwork every two hours."
)
C = (
    "When the railway came, cargo moved inland and the quays fell quiet. For a generation the "
    "basin served only pleasure boats, and silt closed the eastern channel for good."
)
D = (
    "Today the tower is a museum, open from spring to autumn. Volunteers have restored the lens, "
    "and on the longest night of the year they light it for an hour."
)
COMMENT_TEXT = (
    "I went there last year with my family and we all loved it, although parking was hard to "
    "find and the cafe had already closed. Would go again, perhaps earlier in the day."
)
AD_TEXT = "Save a third on garden furniture this weekend only, with free delivery."

NAV_LINKS = "".join(
    f'<li><a href="/{n}">{n}</a></li>' for n in ("Home", "News", "Travel", "Contact")
)
STORY_LINKS = "".join(
    f'<li><a href="/{n}">Ten walks along the {n} coast</a></li>' for n in "NESW"
)
HEADING = f"<h1>{TITLE}</h1>"
FIRST = f"<p>{A}</p><p>{B}</p>"
LAST = f"<p>{C}</p><p>{D}</p>"
FULL_ARTICLE = [TITLE, A, B, C, D]


def site(content: str) -> str:
    return (
        f"<html><head><title>Coast</title></head><body><nav><ul>{NAV_LINKS}</ul></nav>{content}"
        "<footer><p>&copy; Coast Weekly. All rights reserved.</p></footer></body></html>"
    )


def article(markup: str, *blocks: str) -> tuple[str, list[str]]:
    """Build a test case with `markup` inserted mid-article, expected to add `blocks` to the text."""
    return site(f"<article>{HEADING}{FIRST}{markup}{LAST}</article>"), [
        TITLE,
        A,
        B,
        *blocks,
        C,
        D,
    ]


def named(
    attributes: str, tag: str = "article", after: str = ""
) -> tuple[str, list[str]]:
    return (
        site(f"<{tag} {attributes}>{HEADING}{FIRST}{LAST}</{tag}>{after}"),
        FULL_ARTICLE,
    )


def section(anchor: str, *headings: str) -> tuple[str, list[str]]:
    inner_html = "".join(f"<h2>{text}</h2>" for text in headings) + LAST
    page = site(
        f'<article>{HEADING}{FIRST}<section id="{anchor}">{inner_html}</section></article>'
    )
    return page, [TITLE, A, B, *headings, C, D]


HANDWRITTEN_PAGES = {
    "plain": article(""),
    "category": named('class="post type-post category-social"'),
    "tags": named(
        'id="post-81" class="post-81 hentry tag-cookies tag-search category-legal"'
    ),
    "category without semantics": named(
        'class="entry category-comments tag-ads"', "div"
    ),
    "topic as a class": named('class="story popular"'),
    "history": section("history", "History"),
    "popular culture": section("in-popular-culture", "In popular culture"),
    "popular culture under another heading": section("in-popular-culture", "On screen"),
    "legal background": section("legal-background", "Legal background"),
    "legal background without a heading": section("legal-background"),
    "related work": section("related-work", "2. Related work"),
    "discussion of a paper": section("discussion", "Discussion"),
    "search and rescue": section("Search_and_rescue", "Search and rescue"),
    "social impact": section("socialImpact", "What it meant for the town"),
    "anchor on a heading": article('<h2 id="cookies">Cookies</h2>', "Cookies"),
    "anchor inside a heading": article(
        '<h2><span class="mw-headline" id="Side_effects">Side effects</span></h2>',
        "Side effects",
    ),
    "inline advert between paragraphs": article(f'<ins class="ad">{AD_TEXT}</ins>'),
    "inline advert around a block": article(
        f'<ins class="adsbygoogle"><div>{AD_TEXT}</div></ins>'
    ),
    "advert in a sentence": article(
        f'<p>The tide turns <span class="sponsored">{AD_TEXT}</span> twice a day.</p>',
        "The tide turns twice a day.",
    ),
    "button in a paragraph": article(
        "<p>The ferry leaves at noon <button>Share</button> and returns at dusk.</p>",
        "The ferry leaves at noon and returns at dusk.",
    ),
    "advert as an element of its own": article(f"<ad-slot><p>{AD_TEXT}</p></ad-slot>"),
    "named spans in a sentence": article(
        '<p><span class="dropcap">T</span>he <a class="wikilink" href="/p">pilot</a> '
        '<em class="foreign">en route</em> <ins>now</ins> calls '
        '<code class="hljs">port</code>.</p>',
        "The pilot en route now calls port.",
    ),
    "paragraphs wrapped in spans": (
        site(
            HEADING
            + "".join(
                f'<p class="c2"><span class="c0">{p}</span></p>'
                for p in FULL_ARTICLE[1:]
            )
        ),
        FULL_ARTICLE,
    ),
    "newsletter box": article(
        '<div class="newsletter-signup"><h3>Stay in touch</h3><p>Get our stories by mail, every '
        "Friday.</p><form><input><button>Sign up</button></form></div>"
    ),
    "share buttons": article(f'<div class="social-share"><ul>{NAV_LINKS}</ul></div>'),
    "table of contents": article(
        f'<nav id="toc"><h2>Contents</h2><ol>{NAV_LINKS}</ol></nav>'
    ),
    "branded advert": article(
        f'<div class="acme-ad acme-ad--wide"><p>{AD_TEXT}</p></div>'
    ),
    "list, quotation and code": article(
        "<ul><li>Granite from the north</li><li>Oak from the valley</li></ul>"
        "<blockquote><p>No wall ever kept out the sea.</p></blockquote><pre>depth = 4 m</pre>",
        *("Granite from the north", "Oak from the valley"),
        *("No wall ever kept out the sea.", "depth = 4 m"),
    ),
    "related stories": named(
        "",
        after=f'<div class="related-posts"><h3>Read next</h3><ul>{STORY_LINKS}</ul></div>',
    ),
    "comments under their heading": named(
        "",
        after=f'<section id="comments"><h2>3 Comments</h2>{f"<p>{COMMENT_TEXT}</p>" * 3}</section>',
    ),
    "comments longer than the article": named(
        'class="post"',
        after='<div class="comments-area"><ol class="comment-list">'
        + f'<li class="comment"><article class="comment-body"><p>{COMMENT_TEXT}</p></article></li>'
        * 9
        + "</ol></div>",
    ),
    "legal notice": named(
        "", after=f'<div id="legal-notice"><p>{COMMENT_TEXT}</p></div>'
    ),
    "sidebar and consent dialog": named(
        'role="main"',
        "div",
        f'<div role="complementary"><h2>About us</h2><p>{COMMENT_TEXT}</p></div>'
        '<div role="dialog" id="cookieConsent">We value your privacy. <button>OK</button></div>',
    ),
    "layout named for its sidebar": (
        site(
            f'<div class="layout-sidebar"><div class="content">{HEADING}{FIRST}{LAST}</div>'
            f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>'
        ),
        FULL_ARTICLE,
    ),
}
