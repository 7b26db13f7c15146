"""Generate synthetic HTML pages with labelled main content for training a content extractor.

Pages cover many common layouts. A site uses semantic elements, descriptive class names, both or
neither, so a model has to learn from text density and position as well as from names. Layout
keywords also appear as article topics, in category classes and in section ids.
"""

import random

from ballast.llm.dom import LABEL_ATTRIBUTE

SYLLABLES = (
    "a an ar be de el en er in is la lo ma mi no on or ra re sa ta te th ti un".split()
)

# Common class and id keywords for each part of a page.
NAMES_BY_PAGE_PART = {
    "content": "article body content entry main post prose story text",
    "header": "banner head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination skip toc",
    "related": "more popular recommended related share sharing social tags trending",
    "sidebar": "aside complementary rail side sidebar widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "advert": "ad ads adsbygoogle adsense advert advertisement promo sponsor sponsored",
    "notice": """alert consent cookie cookies dialog disclaimer gdpr login modal newsletter notice
        paywall popup search signup subscribe""",
    "comments": "comment comments discussion feedback replies reply responses thread",
}
TOPICS = " ".join(NAMES_BY_PAGE_PART.values()).split()
IN_ARTICLE_BOILERPLATE_NAMES = f"{NAMES_BY_PAGE_PART['advert']} {NAMES_BY_PAGE_PART['advert']} {NAMES_BY_PAGE_PART['notice']}"

# Prefixes and suffixes for those keywords, and generic names that do not identify a page part.
PREFIXES = "site page js is global inline mobile primary user".split()
SUFFIXES = "area bar block box buttons container left list right section slot unit wrapper".split()
NEUTRAL_NAMES = (
    "box clearfix col container grid inner page panel row section wrap wrapper".split()
)
INLINE_NAMES = (
    "caps citation date external highlight internal link reference term".split()
)

# Class name prefixes for article taxonomies and page-level state.
TAXONOMIES = "category tag topic type format status series author".split()
STATE_PREFIXES = "has with no layout".split()

# Headings that introduce site boilerplate rather than authored content.
BOILERPLATE_HEADINGS = (
    "advertisement comments newsletter related replies responses share".split()
)


class _SiteGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic, self.telling = (self.pick(0.0, 0.5, 1.0, 1.0) for _ in range(2))
        self.paragraph_words = self.pick(8, 25, 60, 60, 120, 400)
        self.paragraph_tag = self.pick("p", "p", "p", "p", "div")
        self.variety = self.pick(0.0, 0.25, 0.25, 0.5, 0.9)
        self.stops = self.pick(0.0, 0.08, 0.15, 0.15, 0.25)

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, generate) -> str:
        return generate() if self.chance(probability) else ""

    def several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        def generate_word() -> str:
            syllables = self.random.choices(SYLLABLES, k=self.pick(1, 2, 3, 4))
            return "".join(syllables) + (
                self.pick(". ", ", ") if self.chance(self.stops) else " "
            )

        return self.several(generate_word, min_words, max_words)

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def invented(self) -> str:
        return "".join(self.random.choices(SYLLABLES, k=4))

    def name(self, keywords: str) -> str:
        """Return one of the space-separated `keywords`, alone or in a hyphenated compound name."""
        word, second_word = (self.pick(*keywords.split()) for _ in range(2))
        prefix = self.pick(*PREFIXES)
        suffix = self.pick(*SUFFIXES)
        content_word = self.pick(*NAMES_BY_PAGE_PART["content"].split())
        compounds = [
            (prefix, word),
            (word, suffix),
            (word, suffix),
            (word, second_word),
        ]
        compounds += [(content_word, word), (word, content_word)]
        return "-".join(self.pick(*compounds)) if self.chance(0.5) else word

    def attributes(self, keywords: str) -> str:
        name = self.name(keywords)
        random_word = self.invented()
        branded = self.pick(f"{random_word}-{name}", f"{name}-{random_word}")
        extra_class = self.pick(*NEUTRAL_NAMES, *[random_word] * 4)
        if self.chance(0.3):
            return f'id="{branded if self.chance(0.05) else name}"'
        return (
            f'class="{self.pick(name, name, name, branded, f"{extra_class} {name}")}"'
        )

    def subject(self) -> list[str]:
        """Return topic words for an article or section, often including layout keywords."""
        words = [self.invented() for _ in range(self.pick(1, 1, 2, 3))]
        for _ in range(self.pick(0, 1, 1, 1, 2)):
            words.insert(self.random.randint(0, len(words)), self.pick(*TOPICS))
        return words

    def box(
        self,
        inner_html: str,
        tag: str = "div",
        keywords: str = "",
        is_main: bool | None = None,
        extra_classes: str = "",
    ) -> str:
        """Wrap `inner_html` in an element, using `tag` and `keywords` with per-site probability."""
        tag = (
            tag
            if self.chance(self.semantic)
            else self.pick("div", "div", "div", "section")
        )
        neutral_name = self.pick(
            *NEUTRAL_NAMES, "c7", *[self.invented()] * 3, *[""] * 5
        )
        attributes = f'{self.pick("class", "class", "class", "id")}="{neutral_name}"'
        if keywords and self.chance(self.telling):
            attributes = self.attributes(keywords)
        attributes = attributes.replace('class="', f'class="{extra_classes} ')
        label = "" if is_main is None else f' {LABEL_ATTRIBUTE}="{is_main:d}"'
        return f"<{tag} {attributes}{label}>{inner_html}</{tag}>"

    def under_heading(self, inner_html: str, headings: str) -> str:
        """Return a boilerplate block identified only by its heading and a matching id."""
        word = self.pick(*headings.split())
        heading = f"<h2>{word.title()} {self.words(0, 2)}</h2>"
        tag = self.pick("section", "div")
        return f'<{tag} id="{word}" {LABEL_ATTRIBUTE}="0">{heading}{inner_html}</{tag}>'

    def blurb(self, max_words: int = 30) -> str:
        text = self.words(2, max_words) + self.maybe(0.3, self.link)
        return self.pick(text, f"<p>{text}</p>")

    def title(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self.pick("h2", "h2", "h3", "h4"), self.words(1, 7)
        )

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.7):
            return f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 1, 7)}</ul>"
        separator = self.pick("", "| ", "&gt; ")
        return self.several(lambda: self.link(max_words) + separator, 2, 7)

    def menu(self) -> str:
        return self.box(self.links(), "nav", NAMES_BY_PAGE_PART["menu"], False)

    def masthead(self) -> str:
        site_name = self.pick(self.link(), self.words(1, 3))
        logo = self.pick(
            f"<h1>{site_name}</h1>", f"<div>{site_name}</div>", site_name, site_name
        )
        inner_html = (
            logo + self.maybe(0.3, lambda: self.blurb(12)) + self.maybe(0.6, self.menu)
        )
        return self.box(
            inner_html + self.maybe(0.2, self.form),
            "header",
            NAMES_BY_PAGE_PART["header"],
        )

    def form(self) -> str:
        fields = self.several(lambda: f"<label>{self.words(1, 4)}</label><input>", 1, 2)
        button = self.maybe(0.7, lambda: f"<button>{self.words(1, 2)}</button>")
        return f'<form {LABEL_ATTRIBUTE}="0">{self.maybe(0.5, self.blurb)}{fields}{button}</form>'

    def notice(self) -> str:
        button = self.maybe(0.3, lambda: f"<button>{self.words(1, 2)}</button>")
        return self.box(
            self.blurb(self.pick(12, 30, 70)) + button,
            "div",
            IN_ARTICLE_BOILERPLATE_NAMES,
        )

    def related(self) -> str:
        def generate_teaser() -> str:
            return self.box(
                f"<h3>{self.link(8)}</h3>{self.blurb()}", self.pick("div", "article")
            )

        inner_html = (
            self.links(9) if self.chance(0.7) else self.several(generate_teaser, 2, 4)
        )
        if self.chance(0.08):
            return self.under_heading(inner_html, "related share")
        return self.box(
            self.maybe(0.7, self.title) + inner_html,
            "aside",
            NAMES_BY_PAGE_PART["related"],
            False,
        )

    def sidebar(self) -> str:
        def generate_about() -> str:
            return self.maybe(0.7, self.title) + self.blurb(self.pick(20, 80))

        inner_html = self.several(
            lambda: self.pick(
                self.related, self.related, generate_about, self.notice
            )(),
            1,
            3,
        )
        return self.box(inner_html, "aside", NAMES_BY_PAGE_PART["sidebar"])

    def comments(self) -> str:
        tag = self.pick("div", "div", "article", "li")
        max_words = self.pick(15, 40, 120)
        has_author = self.chance(0.8)
        keywords = self.pick("comment reply", "comment-body", "text", "")

        def generate_comment() -> str:
            author = (
                self.pick(self.link(2), f"<b>{self.words(1, 3)}</b>")
                if has_author
                else ""
            )
            text = self.several(lambda: f"<p>{self.words(2, max_words)}</p>", 1, 2)
            return self.box(author + text + self.maybe(0.3, self.link), tag, keywords)

        inner_html = self.maybe(0.7, self.title) + self.several(generate_comment, 1, 6)
        inner_html += self.maybe(0.3, self.form)
        if self.chance(0.15):
            return self.under_heading(inner_html, "comments comments replies responses")
        return self.box(inner_html, "section", NAMES_BY_PAGE_PART["comments"], False)

    def footer(self) -> str:
        inner_html = (
            self.maybe(0.5, self.links) + "&copy; " + self.blurb(self.pick(8, 20, 60))
        )
        return self.box(inner_html, "footer", NAMES_BY_PAGE_PART["footer"], False)

    def interruption(self) -> str:
        """Return in-article boilerplate. Plain text needs a class or id that identifies it."""
        tag = self.pick("div", "div", "div", "section", "p")
        inner_html = self.words(2, 30) if tag == "p" else self.blurb()
        advert = f'<{tag} {self.attributes(IN_ARTICLE_BOILERPLATE_NAMES)} {LABEL_ATTRIBUTE}="0">{inner_html}</{tag}>'
        aside = f'<aside {LABEL_ATTRIBUTE}="0">{self.blurb(60)}</aside>'
        promo = self.under_heading(self.blurb(), "advertisement newsletter")
        toc = f'<nav {LABEL_ATTRIBUTE}="0">{self.maybe(0.5, self.title)}{self.links(4)}</nav>'
        alternatives = (
            aside,
            self.pick(promo, toc),
            self.related(),
            self.form(),
            self.intrusion(),
        )
        return self.pick(advert, advert, advert, *alternatives)

    def intrusion(self) -> str:
        """Return an inline advert or form control, labelled as boilerplate."""
        text = self.pick(self.words(1, 15), self.link(8))
        label = f'{LABEL_ATTRIBUTE}="0"'
        if self.chance(0.35):
            tag = self.pick("button", "button", "label")
            class_name = self.pick("", "btn", self.invented())
            return f'<{tag} class="{class_name}" {label}>{self.words(1, 4)}</{tag}>'
        tag = self.pick("ins", "span", "span", "a", "small")
        return f'<{tag} class="{self.name(IN_ARTICLE_BOILERPLATE_NAMES + " share social")}" {label}>{text}</{tag}>'

    def emphasis(self) -> str:
        """Return an inline element that has a class or id but is part of the surrounding text."""
        tag = self.pick("span", "span", "a", "em", "code", "ins", "sup")
        class_name = self.pick(
            *INLINE_NAMES, *NEUTRAL_NAMES, "c7", *[self.invented()] * 12
        )
        attribute = self.pick(
            *[f'class="{class_name}"'] * 4, f'id="{"_".join(self.subject())}"'
        )
        return f"<{tag} {attribute}>{self.words(1, self.pick(2, 4, 12))}</{tag}>"

    def paragraph(self) -> str:
        text = self.words(1, self.paragraph_words)
        for _ in range(self.pick(0, 0, 0, 0, 1, 1, 3)):
            inline_elements = (
                self.link(4),
                f"<b>{self.words(1, 4)}</b>",
                "<br>",
                self.emphasis(),
            )
            text += (
                self.maybe(0.08, self.intrusion) or self.pick(*inline_elements)
            ) + self.words(3, 15)
        if self.chance(0.03):
            text = f'<span class="{self.pick(self.invented(), "c7")}">{text}</span>'
        class_name = self.maybe(0.1, self.invented)
        return (
            f'<{self.paragraph_tag} class="{class_name}">{text}</{self.paragraph_tag}>'
        )

    def section(self) -> str:
        """Return an article section with its topic as the id and, sometimes, as the heading."""
        topic = self.subject()
        title_matches_id = self.chance(0.5)
        if title_matches_id and self.chance(0.4):
            topic = self.random.sample(
                sorted({*TOPICS} - {*BOILERPLATE_HEADINGS}), self.pick(1, 1, 2)
            )
        title = " ".join(topic).capitalize() if title_matches_id else self.words(1, 7)
        anchor = f'id="{"-".join(topic)}"'
        body = self.several(self.paragraph, 1, 4)
        if self.chance(0.3):
            span_heading = f"<h2><span {anchor}>{title}</span></h2>"
            return self.pick(f"<h2 {anchor}>{title}</h2>", span_heading) + body
        heading = f"<h2>{title}</h2>" if title_matches_id or self.chance(0.7) else ""
        tag = self.pick("section", "section", "div")
        return f"<{tag} {anchor}>{heading}{body}</{tag}>"

    def passage(self) -> str:
        def generate_items(tag: str, max_words: int) -> str:
            return self.several(
                lambda: f"<{tag}>{self.words(1, max_words)}</{tag}>", 2, 4
            )

        block_generators = (
            lambda: self.title() + self.paragraph(),
            lambda: self.box(
                self.maybe(0.7, self.title) + self.several(self.paragraph, 1, 4),
                "section",
            ),
            *[self.section] * 4,
            lambda: f"<ul>{generate_items('li', self.pick(4, 25))}</ul>",
            lambda: f"<blockquote>{self.blurb(50)}</blockquote>",
            lambda: f"<pre>{self.words(3, 40)}</pre>",
            lambda: f"<table><tr>{generate_items('th', 2)}</tr><tr>{generate_items('td', 5)}</tr></table>",
            lambda: f"<figure><img><figcaption>{self.words(2, 14)}</figcaption></figure>",
            lambda: self.words(5, max(self.paragraph_words, 20)),
        )
        return (
            self.pick(*block_generators)()
            if self.chance(self.variety)
            else self.paragraph()
        )

    def article(self) -> str:
        headline = self.maybe(
            0.9, lambda: f'<h1 {LABEL_ATTRIBUTE}="1">{self.words(1, 14)}</h1>'
        )
        if self.chance(0.2):
            headline = self.box(headline, "header", "entry-header post-head title")
        boilerplate_rate = self.pick(0.0, 0.1, 0.3)
        body = self.pick(*[self.paragraph] * 6, self.section)() + self.several(
            lambda: self.maybe(boilerplate_rate, self.interruption) + self.passage(),
            0,
            self.pick(1, 5, 14),
        )
        if self.chance(0.3):
            body = self.box(body, "div", NAMES_BY_PAGE_PART["content"])
        body += self.maybe(0.15, self.related) + self.maybe(0.1, self.comments)
        body += self.maybe(0.1 * max(self.semantic, self.telling) ** 4, self.footer)
        outer_headline, inner_headline = (
            (headline, "") if self.chance(0.12) else ("", headline)
        )
        tag = self.pick("article", "article", "main")
        classes = self.maybe(0.4, self.categories)
        if inner_headline and self.chance(0.06):
            classes += f" {self.pick(*TOPICS)}"
        return outer_headline + self.box(
            inner_headline + body, tag, NAMES_BY_PAGE_PART["content"], True, classes
        )

    def categories(self) -> str:
        def generate_category() -> str:
            topic = self.pick(
                self.subject(), [self.pick(*TOPICS)], self.random.sample(TOPICS, 2)
            )
            return "-".join([self.pick(*TAXONOMIES), *topic]) + " "

        return self.several(generate_category, 1, 5)

    def page(self) -> str:
        if self.chance(0.1):
            headline = self.maybe(0.4, lambda: f"<h1>{self.words(1, 9)}</h1>")
            text = headline + self.several(self.passage, 1, self.pick(1, 6))
            body = (
                self.maybe(0.3, self.menu)
                + text
                + self.maybe(0.3 * self.semantic, self.footer)
            )
            return f'<body {LABEL_ATTRIBUTE}="1">{body}</body>'
        boilerplate_scale = self.pick(0.2, 0.6, 1.0, 1.0)
        content = self.maybe(0.96, self.article)
        content += self.maybe(0.3 * boilerplate_scale, self.related) + self.maybe(
            0.5 * boilerplate_scale, self.comments
        )
        if self.chance(0.4):
            content = self.box(
                self.maybe(0.2, self.menu) + content, "main", "main content primary"
            )
        left, right = (
            self.maybe(p * boilerplate_scale, self.sidebar) for p in (0.25, 0.5)
        )
        columns = [left, content, right]
        if self.chance(0.08):
            content = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            content = self.pick("".join(columns), self.box("".join(columns)))
        header = self.maybe(0.8 * boilerplate_scale, self.masthead) + self.maybe(
            0.6, self.menu
        )
        pre_header, post_header, pre_footer, post_footer = (
            self.maybe(p, self.notice) for p in (0.15, 0.3, 0.15, 0.15)
        )
        body = (
            pre_header
            + header
            + post_header
            + content
            + pre_footer
            + self.maybe(0.85, self.footer)
            + post_footer
        )
        if self.chance(0.15):
            keyword = self.pick(*TOPICS)
            state_class = self.pick(
                f"{self.pick(*STATE_PREFIXES)}-{keyword}",
                f"{keyword}-{self.pick('open', 'right')}",
            )
            body = self.pick(
                *[f'<div class="{state_class}">{body}</div>'] * 3,
                f"<form>{body}</form>",
            )
        for _ in range(self.pick(0, 0, 0, 1, 2, 5)):
            body = self.box(body)
        return f"<body>{body}</body>"


def generate_training_page(seed: int) -> str:
    """Generate one labelled HTML page. The output is deterministic for a given seed."""
    return _SiteGenerator(seed).page()
