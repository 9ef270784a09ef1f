"""Generate a small labelled set of synthetic pages to train the default block classifier.

The classifier sees only counts and markup, so the words are placeholders. The pages combine
common site sections in four markup styles, from fully semantic to unstructured.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Mapping
from itertools import count

from gablemark.settings import SEED

STYLES = ("semantic", "classes", "boxes", "flat")
_MAIN_WORD = re.compile(r"main\d+")
# Maps each page section to its semantic tag and the equivalent CSS class.
_SECTION_MARKUP = {
    "menu": ("nav", "menu"),
    "header": ("header", "header"),
    "footer": ("footer", "footer"),
    "sidebar": ("aside", "sidebar"),
    "notice": ("dialog", "notice"),
    "advert": ("aside", "advert"),
    "comments": ("aside", "comments"),
    "article": ("article", "post"),
    "column": ("main", "content"),
}


def generate_example_pages(
    n_pages: int = 240, seed: int = SEED
) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` rows, cycling through the markup styles."""
    rng = random.Random(seed)
    pages = [
        _PageGenerator(STYLES[i % len(STYLES)], rng).html() for i in range(n_pages)
    ]
    return [(page, " ".join(_MAIN_WORD.findall(page))) for page in pages]


class _PageGenerator:
    def __init__(self, style: str, draws: random.Random):
        self._style = style
        self._draws = draws
        self._serial = count()
        self._is_marked = style in ("semantic", "classes")
        # Even sites that mark up their article may leave some or all boilerplate unmarked.
        self._neglect = draws.choice([0, 0.3, 1])
        self._is_tidy = self._is_marked and not self._neglect

    def html(self) -> str:
        comments = self._part("comments", self._some(1, 4, self._comment))
        main_column = self._article() + self._maybe(0.6, comments)
        sidebar = (
            self._heading("other")
            + self._links()
            + self._maybe(0.5, self._other(5, 40))
        )
        teasers = self._some(
            2, 3, lambda: self._part("article", self._link() + self._other(4, 14))
        )
        footer = self._maybe(0.5, self._links()) + self._other(3, 25)
        logo = self._maybe(
            0.6 * self._is_tidy, f"<h1>{self._words('other', 1, 14)}</h1>"
        )
        sections = [
            self._maybe(0.5, self._part("notice", self._other(8, 40, linked=2))),
            self._maybe(0.7, self._part("header", logo + self._other(1, 8))),
            self._maybe(0.7, self._part("menu", self._links())),
            self._maybe(0.5, self._part("advert", self._other(2, 20))),
            (
                self._part("column", main_column)
                if self._draws.random() < 0.4
                else main_column
            ),
            self._maybe(0.2, self._part("sidebar", teasers)),
            self._maybe(0.3, self._form()),
            self._maybe(0.5, self._part("sidebar", sidebar)),
            self._maybe(0.8, self._part("footer", footer)),
        ]
        # Some frameworks wrap the whole page in a single form.
        return self._one_of({"<body>{}</body>": 9, "<form>{}</form>": 1}).format(
            "".join(sections)
        )

    def _article(self) -> str:
        # Very short articles can only be distinguished from boilerplate by their markup.
        is_short = self._is_tidy and self._draws.random() < 0.5
        max_words = 8 if is_short else 110
        h1_template = self._one_of({"<h1>{}</h1>": 4, "<h1><a href=/>{}</a></h1>": 1})
        headline = self._maybe(0.9, h1_template.format(self._words("main", 1, 14)))
        first, second = (
            f"<p>{self._words('main', max_words // 3, max_words)}</p>"
            + self._some(0, max_passages, lambda: self._passage(max_words))
            for max_passages in (9, 5)
        )
        section = self._draws.choice(["article", "article", "column"])
        layout_weights = {
            self._part(section, headline + first): 4,
            self._part(section, f"{headline}<div>{first}</div>"): 2,
            self._part(
                section,
                f"{headline}<section>{first}</section><section>{second}</section>",
            ): 2,
            headline + self._part(section, first): 1,
        }
        return self._one_of(layout_weights)

    def _passage(self, max_words: int) -> str:
        text = self._words("main", 1, max_words)
        link_text = self._words("main", 1, 4)
        items = self._some(2, 4, lambda: f"<li>{self._words('main', 1, 12)}</li>")
        advert = f"<div class=advert>{self._other(2, 20)}</div>"
        passage_weights = {
            f"<p>{text}</p>": 10,
            f"<p>{self._words('main', 1, 8)}</p>": 4,
            f"<p>{text} <a href=/>{link_text}</a></p>": 3,
            f"{self._heading('main')}<p>{text}</p>": 2,
            f"<ul>{items}</ul>": 1,
            advert if self._is_marked else self._link(): 1.5,
            self._links(): 0.3,
            self._form(): 0.5,
        }
        return self._one_of(passage_weights)

    def _form(self) -> str:
        return f"<form>{self._other(2, 30)}<input><button>Send</button></form>"

    def _comment(self) -> str:
        author = self._draws.choice([self._link(), self._other(1, 4)])
        return (
            f"<div>{author}{self._other(3, 60)}{self._maybe(0.4, self._link())}</div>"
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_name = _SECTION_MARKUP[section]
        is_unmarked = (
            section not in ("article", "column")
            and self._draws.random() < self._neglect
        )
        if self._style == "flat":
            return inner_html
        if self._style == "boxes" or is_unmarked:
            return f"<div class=box{next(self._serial)}>{inner_html}</div>"
        if self._style == "classes":
            return f"<div class={class_name}>{inner_html}</div>"
        return f"<{tag}>{inner_html}</{tag}>"

    def _words(self, prefix: str, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"{prefix}{next(self._serial)}"]
            * self._draws.randint(min_words, max_words)
        )

    def _heading(self, prefix: str) -> str:
        return f"<h2>{self._words(prefix, 1, 6)}</h2>"

    def _other(self, min_words: int, max_words: int, linked: int = 0) -> str:
        link = f" <a href=/>{self._words('other', 0, linked)}</a>"
        return f"<p>{self._words('other', min_words, max_words)}{link}</p>"

    def _link(self) -> str:
        return f"<p><a href=/>{self._words('other', 1, 7)}</a></p>"

    def _links(self) -> str:
        return self._some(2, 5, self._link)

    def _some(self, min_count: int, max_count: int, factory: Callable[[], str]) -> str:
        return "".join(
            factory() for _ in range(self._draws.randint(min_count, max_count))
        )

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._draws.random() < probability else ""

    def _one_of(self, weights: Mapping[str, float]) -> str:
        return self._draws.choices(list(weights), list(weights.values()))[0]
