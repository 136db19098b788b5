"""Made-up web pages in which the main text is marked, to learn from.

Pages combine menus, headers, sidebars, notices, adverts, forms, comments and footers around an article, in changing
order, depth and elements, with common, combined or no names. Words are random letters: only layout can be learnt.
"""

from __future__ import annotations

import random

from orderlake.llm.page_nodes import NAMES

#: Comes first in every block of main text.
MARK = "\ue000"

#: Parts around the article: elements they use, and the names that they get (as in ``NAMES``).
_PARTS = {
    "menu": ("nav nav div ul", "menu"), "header": ("header header div", "header"), "footer": ("footer footer div", "footer"),
    "side": ("aside aside div section", "side"), "notice": ("div div section dialog", "notice"), "advert": ("div div aside", "advert"),
    "form": ("form form div section", "form"), "comments": ("section div div ol", "comments"), "share": ("div div ul", "share"),
    "related": ("section div aside", "related"),
}
_AROUND = {"before": ["notice", "header", "menu", "advert", "form", "side"], "after": ["share", "related", "comments", "advert", "form", "side", "notice"]}


class _Writer:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.known = ["".join(rng.choices("etaoinshrdlu", k=k)) for k in (1, 2, 3, 4, 5, 6, 7, 9, 12) for _ in range(8)]
        self.named = rng.random() < 0.85  # some sites name nothing

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        return " ".join(rng.choices(self.known, k=rng.randint(low, high))).capitalize()

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(1, 22).replace(" ", ", ", self.rng.random() < 0.4) + self.rng.choice("...?!") for _ in range(self.rng.randint(low, high)))

    def names(self, group: str, chance: float = 0.9) -> str:
        rng = self.rng
        if not self.named or rng.random() > chance:
            return rng.choice(["", "", f' class="c{rng.randint(1, 99)}"', ' class="row"'])
        name = rng.choice(NAMES[group].split())
        if rng.random() < 0.4:
            name = rng.choice([f"{rng.choice(['site', 'page', 'x', 'main', 'post', 'article'])}-{name}", f"{name}-{rng.choice(['inner', 'box', 'list', 'content'])}",
                               f"{name}{rng.choice(['Box', 'Wrap', 'Area'])}", f"{name} row"])
        return f' {rng.choice(["class", "class", "id"])}="{name}"'

    def links(self, low: int, high: int) -> str:
        rng = self.rng
        wrap = rng.choice(["<li>{}</li>", "<li>{}", "<div>{}</div>", "{} | "])
        items = "".join(wrap.format(f'<a href="/{n}">{self.words(1, rng.choice((2, 2, 8)))}</a>') for n in range(rng.randint(low, high)))
        return f"<ul>{items}</ul>" if wrap.startswith("<li") else items

    def part(self, kind: str) -> str:
        rng, (elements, group) = self.rng, _PARTS[kind]
        tag = rng.choice(elements.split())
        heading = rng.choice(["", f"<h3>{self.words(1, 4)}</h3>"])
        line = rng.choice(["{}", "<p>{}</p>", "<span>{}</span>"])
        # Without a name or an element of their own, only links and shortness can tell these parts.
        plain = not self.named and tag in ("div", "section", "ul", "ol")
        if kind == "menu":
            inner = self.links(3, 12)
        elif kind == "header":
            inner = rng.choice([f'<a href="/">{self.words(1, 3)}</a>', f"<h1>{self.words(1, 3)}</h1>", ""]) + rng.choice(["", line.format(self.words(2, 8))]) + rng.choice(["", self.links(3, 8)])
        elif kind == "footer":
            inner = rng.choice(["", self.links(2, 10)]) + line.format(rng.choice(["&copy; ", "© 2024 ", ""]) + f"{self.words(1, 3)} &middot; {self.sentences(0, 3)}")
        elif kind == "form":
            inner = heading + line.format(self.sentences(0, 2)) + f"<label>{self.words(1, 2)}</label><input name=a><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            tag = "section" if plain else tag
            one = rng.choice(["li", "div", "article"]) if tag != "ol" else "li"
            inner = heading + "".join(f"<{one}{self.names('comments', 0.6)}><b>{self.words(1, 2)}</b> <p>{self.sentences(1, 5)}</p></{one}>" for _ in range(rng.randint(1, 6)))
            return f'<{tag} class="{rng.choice(NAMES["comments"].split())}">{inner}</{tag}>'
        elif kind in ("share", "related"):
            inner = heading + self.links(2, 8)
        elif kind == "advert":
            inner = rng.choice([self.sentences(1, 3), f'<a href="//x">{self.sentences(1, 2)}</a>', line.format(self.words(1, 6))])
        else:
            inner = heading + rng.choice([line.format(self.sentences(1, 3)), self.links(2, 9), self.links(2, 5) + f"<p>{self.sentences(1, 2)}</p>"])
        names = f' class="{rng.choice(NAMES[group].split())}"' if plain else self.names(group, 0.97 if tag in ("div", "section", "ul") else 0.6)
        return f"<{tag}{names}>{inner}</{tag}>"

    def article(self) -> str:
        rng = self.rng
        blocks = [f"<h1>{MARK}{self.words(2, 14)}</h1>"] if rng.random() < 0.85 else []
        if blocks and rng.random() < 0.3:
            blocks = [f'<header{self.names("header", 0.5)}>{blocks[0]}<p>{MARK}{self.words(2, 6)}</p></header>']
        for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 12, 25))):
            text = MARK + self.sentences(1, rng.choice((1, 1, 3, 6, 15)))
            blocks.append(rng.choices([
                f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<div>{text}</div>", f"<h2>{MARK}{self.words(1, 8)}</h2><p>{text}</p>",
                f"<blockquote><p>{text}</p></blockquote>", f'<p>{text} <a href="/q">{self.words(1, 4)}</a> {self.words(1, 9)}.</p>',
                "<ul>" + "".join(f"<li>{MARK}{self.words(1, 15)}</li>" for _ in range(rng.randint(2, 7))) + "</ul>",
                "<table>" + f"<tr><td>{MARK}{self.words(1, 3)}</td><td>{MARK}{self.words(1, 3)}</td></tr>" * rng.randint(1, 4) + "</table>",
                f"<figure><img src=i><figcaption>{MARK}{self.words(2, 12)}</figcaption></figure>", f"<pre>{text}</pre>",
                self.part(rng.choice(["advert", "related", "share", "form", "notice"]))], [30, 8, 6, 4, 5, 2, 4, 3, 1, 1, 1, 4])[0])
        if rng.random() < 0.1:
            blocks = [f"{MARK}{self.sentences(1, 9)}<br>{self.sentences(1, 9)}"]
        tag = rng.choice(["article", "article", "main", "div", "div", "section", "td"])
        inner = f"<{tag}{self.names('main', 0.3 if tag in ('article', 'main') else 0.9)}>{''.join(blocks)}</{tag}>"
        return f"<table><tr>{inner}</tr></table>" if tag == "td" else inner

    def page(self) -> str:
        rng = self.rng
        some = lambda kinds: [self.part(kind) for kind in kinds if rng.random() < 0.4]
        body = some(_AROUND["before"]) + [self.article()] + some(_AROUND["after"]) + [self.part("footer")] * (rng.random() < 0.8)
        for _ in range(rng.choice((0, 0, 1, 2, 3))):  # wrap some neighbours, the article mostly among them
            low = rng.randint(0, len(body) - 1)
            high = rng.randint(low + 1, len(body))
            tag = rng.choice(["div", "div", "section", "main"] if MARK in "".join(body[low:high]) else ["div"])
            body[low:high] = [f"<{tag}{rng.choice(['', self.names('main', 0.3), ' class=wrapper', ' id=page'])}>{''.join(body[low:high])}</{tag}>"]
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{''.join(body)}</body></html>"


def marked_pages(number: int, seed: int = 1) -> list[str]:
    """Pages whose main text blocks begin with ``MARK``. The same seed gives the same pages."""
    rng = random.Random(seed)
    return [_Writer(rng).page() for _ in range(number)]
