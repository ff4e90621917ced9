"""Labelled practice pages for the main-text model.

Crawled pages carry no labels. These pages are put together at random from the
parts that sites are made of, and each part says whether it is main text.
"""

from __future__ import annotations

import random

_MAIN = (
    "<article>", "<main>", '<div class="content">', '<div class="post-body">', '<div class="entry-content">', "<section>",
    '<div id="main">', '<div class="article-text">', '<section class="story">', "<div>", '<td class="text">',
)
_JUNK = {
    "nav": ("<nav>", '<div class="navbar">', '<ul class="menu">', '<div class="breadcrumbs">'),
    "header": ("<header>", '<div class="masthead">', '<div id="top">'),
    "footer": ("<footer>", '<div class="footer">', '<div id="copyright">'),
    "side": ("<aside>", '<div class="sidebar">', '<div class="widget">', '<div class="related">', '<section class="popular">'),
    "ad": ('<div class="ad">', '<div class="sponsored">', '<aside class="promo">', '<p class="advertisement">'),
    "notice": ('<div class="cookie-notice">', '<div class="alert">', '<div id="consent">', '<div role="alert" class="popup">'),
    "form": ("<form>", '<form class="newsletter">', '<div class="login">', '<div class="share">'),
    "comments": ('<section class="comments">', '<div id="comments">', '<div class="replies">', '<ol class="comment-list">'),
}


def _end(start: str) -> str:
    return f"</{start[1:].split()[0].rstrip('>')}>"


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
    for i in range(rng.randint(5, 15), len(words), rng.randint(6, 18)):
        words[i] += rng.choice((".", ",", "."))
    return " ".join(words).capitalize() + rng.choice((".", ".", ""))


def _junk(rng: random.Random, kind: str) -> str:
    start = rng.choice(_JUNK[kind])
    if kind == "nav" or kind in ("header", "footer", "side") and rng.random() < 0.5:
        links = "".join(f'<li><a href="/x">{_words(rng, 1, 5)}</a></li>' for _ in range(rng.randint(2, 12)))
        body = links if start.startswith("<ul") else f"<ul>{links}</ul>"
        if start.startswith(("<nav", "<div")) and rng.random() < 0.3:
            body = links.replace("<li>", rng.choice((" ", " | "))).replace("</li>", "")
    elif kind == "comments":
        body = "".join(f"<div><p>{_words(rng, 3, 90)}</p></div>" for _ in range(rng.randint(1, 8)))
    elif kind == "form":
        body = f"<label>{_words(rng, 1, 8)}</label><input name=q><button>ok</button>"
    else:
        wrap = rng.choice(("{}", "<p>{}</p>", "<h3>{}</h3>", "<div>{}</div>"))
        body = "".join(wrap.format(_words(rng, 1, 40)) for _ in range(rng.randint(1, 3)))
        if kind == "footer" and rng.random() < 0.5:
            body = f"{rng.choice(('©', 'Copyright', '2024'))} {_words(rng, 1, 12)} · {body}"
    return start.replace(">", ' data-label="junk">', 1) + body + _end(start)


def _parts(rng: random.Random, start: str) -> list[str]:
    """Headings, paragraphs and lists of an article, with an occasional advert or form between them."""
    parts = [f"<h1>{_words(rng, 2, 14)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 21))):
        text = _words(rng, *rng.choice(((1, 8), (10, 60), (40, 160))))
        parts.append(
            rng.choices(
                (f"<p>{text}</p>", f"<p>{text}", f"<div>{text}</div>", f"<p><b>{text}<br>", f"<h2>{text[:60]}</h2>",
                 f"<ul><li>{text}</li><li>{_words(rng, 2, 20)}</li></ul>", f"<blockquote>{text}</blockquote>",
                 f'<p>{text} <a href="/x">{_words(rng, 1, 4)}</a></p>', f"<table><tr><td>{text}</td></tr></table>",
                 f"<figure><img src=x><figcaption>{text[:90]}</figcaption></figure>", f"<pre>{text}</pre>"),
                (12, 2, 2, 1, 2, 2, 1, 3, 1, 1, 1),
            )[0]
        )
        if rng.random() < 0.06:
            parts.append(_junk(rng, rng.choice(("ad", "side", "form", "notice"))))
    if start == "<article>" and rng.random() < 0.15:
        parts.append(_junk(rng, "comments"))
    return parts


def _main(rng: random.Random) -> str:
    start = rng.choice(_MAIN)
    parts = _parts(rng, start)
    body = start.replace(">", ' data-label="main">', 1) + "".join(parts) + _end(start)
    return f"<table><tr>{body}</tr></table>" if start.startswith("<td") else body


def _plain_page(rng: random.Random, before: str, after: str) -> str:
    """A page whose article has no marked element: its parts, or bare lines, lie beside the menus."""
    lines = [_words(rng, *rng.choice(((3, 30), (20, 160), (100, 900)))) for _ in range(rng.choice((1, 2, 3, 5, 8, 13)))]
    loose = rng.choice(("<br><br>", "<p>", "<hr>")).join(lines)
    text = loose if rng.random() < 0.4 else "".join(_parts(rng, ""))
    holder = rng.choice(("body", "body", "div", "center"))
    if holder == "body":
        return f'<html><body data-label="main">{before}{text}{after}</body></html>'
    return f'<html><body>{before}<{holder} data-label="main">{text}</{holder}>{after}</body></html>'


def sample_page(seed: int) -> str:
    """One page; elements are labelled ``main`` or ``junk`` where that changes."""
    rng = random.Random(seed)
    some = lambda kind, share: _junk(rng, kind) if rng.random() < share else ""
    if rng.random() < 0.04:  # a page without an article
        return f"<html><body>{some('header', 0.6)}{some('nav', 0.9)}{some('form', 0.3)}{some('footer', 0.8)}</body></html>"
    if rng.random() < 0.25:
        return _plain_page(rng, some("header", 0.3) + some("nav", 0.6), some("side", 0.2) + some("footer", 0.6))
    middle = some("ad", 0.3) + _main(rng) + some("comments", 0.3) + some("side", 0.4) + some("ad", 0.2)
    for _ in range(rng.choice((0, 0, 1, 2))):
        middle = f"<div{rng.choice(('', ' class="wrapper"', ' id="page"', ' class="main"'))}>{middle}</div>"
    before = some("notice", 0.3) + some("header", 0.4) + some("nav", 0.8) + some("form", 0.2)
    page = f"{before}{middle}{some('form', 0.2)}{some('footer', 0.85)}"
    return page if rng.random() < 0.15 else f"<html><body>{page}</body></html>"  # both tags are optional
