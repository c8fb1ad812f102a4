"""Labelled pages to train the main-text model on.

Rules lay out pages the way common site templates do: an article among menus,
notices, adverts, sidebars, forms, related links, reader comments and footers,
under many tags and class names. The text is made of random syllables, so that
the model learns from layout and shape, not from any language.
"""

from __future__ import annotations

import random

SYLLABLES = "an be co de el fa gi ho in ka lo mi no or pa re sa ti un va wi ze é ü ción sch".split()
# Names that templates give their parts.
PARTS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "navigation", "breadcrumb", "topbar", "links", ""]),
    "header": (["header", "div"], ["header", "masthead", "banner", "site header", "branding", ""]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo", "banner ad", "advertisement"]),
    "notice": (["div", "section", "p"], ["cookie", "notice", "consent", "alert", "gdpr", "newsletter", "popup", "subscribe"]),
    "sidebar": (["aside", "div"], ["sidebar", "widget", "side", "related", "recommended", "trending", "popular"]),
    "form": (["form", "div"], ["search", "login", "signup", "form", "contact", ""]),
    "comments": (["section", "div", "ol"], ["comments", "comment list", "discussion", "responses", "replies", "disqus"]),
    "footer": (["footer", "div"], ["footer", "copyright", "site footer", "legal", "colophon"]),
}
ARTICLES = [("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article body"), ("section", "story"),
            ("div", "post entry"), ("main", "main content"), ("div", ""), ("", "")]


def plain(rng: random.Random) -> str:
    """Text without sentences: lists, tables and code run together."""
    return rng.choice([" ", " | ", "## ", "!! "]).join(words(rng, 1, 2) for _ in range(rng.randint(2, 80)))


def words(rng: random.Random, low: int, high: int) -> str:
    text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))
    return text[0].upper() + text[1:]


def sentences(rng: random.Random, most: int) -> str:
    return " ".join(words(rng, 1, 18) + rng.choice("....?!") for _ in range(rng.randint(1, most)))


def element(tag: str, name: str, inside: str, rng: random.Random) -> str:
    if not tag:
        return inside
    mark = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f"<{tag}{mark}>{inside}</{tag}>"


def part(kind: str, rng: random.Random) -> str:
    tags, names = PARTS[kind]
    tag, name = rng.choice(tags), rng.choice(names)
    if kind in ("menu", "footer", "sidebar", "header") and rng.random() < 0.6:
        inside = "".join(f'<li><a href="#">{words(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 8)))
        inside = inside if tag in ("ul", "ol") else f"<ul>{inside}</ul>"
    elif kind == "comments":
        inside = "".join(element(rng.choice(["div", "li", "article"]), "comment", f"<b>{words(rng, 1, 2)}</b><p>{sentences(rng, 4)}</p>", rng)
                         for _ in range(rng.randint(1, 5)))
    elif kind == "form":
        inside = f"<label>{words(rng, 1, 4)}</label><input><p>{words(rng, 2, 9)}</p><button>{words(rng, 1, 2)}</button>"
    elif kind == "footer":
        inside = f"&copy; {words(rng, 1, 3)} &middot; {sentences(rng, 2)}"
    else:
        inside = rng.choice(["{}", "<p>{}</p>", "<h3>{}</h3>"]).format(sentences(rng, 3))
    if not name and tag == "div":
        name = names[0]
    return element(tag, name, inside, rng)


def labelled_pages(pages: int = 500, seed: int = 1) -> list[tuple[str, set[str]]]:
    """Pages of HTML, each with the set of its article's blocks."""
    rng, out = random.Random(seed), []
    for _ in range(pages):
        title = words(rng, 2, 12)
        texts = [title, *(rng.choice([sentences(rng, 9), sentences(rng, 2), words(rng, 1, 3) + ".", plain(rng)]) for _ in range(rng.randint(1, 12)))]
        body = [f"<h1>{title}</h1>"]
        for text in texts[1:]:
            body.append(rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>"]).format(text))
        for kind in rng.sample(["advert", "notice", "sidebar", "form"], rng.randint(0, 2)):
            if rng.random() < 0.5:
                body.insert(rng.randint(1, len(body)), part(kind, rng))
        tag, name = rng.choice(ARTICLES)
        before = [part(k, rng) for k in ("header", "menu", "notice", "advert", "form") if rng.random() < 0.5]
        after = [part(k, rng) for k in ("sidebar", "advert", "comments", "form", "footer") if rng.random() < 0.5]
        if rng.random() < 0.3:
            body.append(part(rng.choice(["comments", "comments", "sidebar", "form"]), rng))
        if rng.random() < 0.05:
            before, after, body, texts = [], [], [" ".join(texts)], [" ".join(texts)]
        out.append((f"<html><head><title>{title}</title></head><body>{''.join(before)}{element(tag, name, ''.join(body), rng)}{''.join(after)}</body></html>",
                    set(texts)))
    return out
