"""Main text of web pages: the best-scoring stretch of words and tags.

Every word and tag of a page gets a score, learned from pages whose markup names the
article: positive for words in elements that articles consist of, negative for other
words and for tags that articles do not hold. One scan finds the contiguous stretch
with the largest sum. Elements that never belong to an article are left out of it.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import text as tx
from riskloom.llm.batches import bound_batches

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|[^<]+|<", re.S)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript")}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements without text of the article.
LEFT_OUT = frozenset("aside button footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in class, id or role that mark such elements.
MARKS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies footer masthead menu nav "
                  "navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe widget".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Other elements of pages; names that pages make up are scored as one.
BLOCKS = frozenset("address article audio blockquote body canvas caption center colgroup dd details dialog dir div dl dt fieldset figcaption figure "
                   "h1 h2 h3 h4 h5 h6 hgroup html legend li main map meter ol optgroup option output p picture pre progress rp rt ruby search section "
                   "slot summary table tbody td tfoot th thead tr ul video".split())
#: Elements that an article's own text consists of, whatever their class or id: a heading may have the id "related-work".
TEXT = frozenset("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 p pre table tbody td tfoot th thead tr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset(["article", "main"])
_KNOWN = LEFT_OUT | INLINE | BLOCKS | _VOID


def _scored(name: str) -> str:
    return name if name in _KNOWN or not name else "other"


def tokens(page: str) -> list[tuple]:
    """``(kind, name, words, text)`` for each of a page's tags and texts.

    ``kind`` is 1 for an opening tag, -1 for a closing one and 0 for text. ``name`` is
    what the score depends on: the tag, or for text the innermost block around it, with
    a mark if it is part of an element to leave out. ``text`` is None for the latter.
    An element is not left out for its class, id or role if it is wrapped around most
    words of the page's articles or, on a page without them, of its paragraphs. Nor are
    headings, or the paragraphs and tables within an article.
    """
    found, wrappers = _scan(page, frozenset())
    return _scan(page, wrappers)[0] if wrappers else found


def _scan(page: str, shown: frozenset[int]) -> tuple[list[tuple], frozenset[int]]:
    """The tokens of a page, and the places of marked elements around its main part; those in ``shown`` count as unmarked."""
    at, stack, hidden, found = 0, [], 0, []
    articles, in_articles, in_paragraphs, closed = 0, 0, 0, []

    def leave(start: int) -> None:
        nonlocal hidden, articles
        for _, out, article, place, before in stack[start:]:
            hidden -= out
            articles -= article
            if place is not None:
                closed.append((place, in_articles - before[0], in_paragraphs - before[1]))
        del stack[start:]

    while match := _TOKEN.match(page, at):
        at = match.end()
        name = (match[2] or "").lower()
        if name and match[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    leave(i)
                    break
            found.append((-1, f"/{_scored(name)}", 0, None))
        elif name:
            named = any(MARKS.intersection(_WORD.findall(m.lower())) for m in _NAMED.findall(match[3]))
            own = name in TEXT and (articles or name[0] == "h")
            named_out = named and not own and name not in LEFT_OUT and name not in ("html", "body", *ARTICLES) and match.start() not in shown
            marked = name in LEFT_OUT or named_out
            found.append((1, f"{_scored(name)}!" if marked else _scored(name), 0, None))
            if name in _RAW_END:
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            elif name not in _VOID and not match[3].endswith("/"):
                if name == "p" and stack and stack[-1][0] == "p":
                    leave(len(stack) - 1)
                article = name in ARTICLES and not named
                stack.append((name, marked, article, match.start() if named_out and not articles else None, (in_articles, in_paragraphs)))
                hidden += marked
                articles += article
        elif not match[0].startswith(("<!", "<?")):
            block = next((s[0] for s in reversed(stack) if s[0] not in INLINE), "")
            text = html.unescape(match[0])
            words = len(text.split())
            in_articles += words if articles else 0
            in_paragraphs += words if block == "p" else 0
            found.append((0, f"#{_scored(block)}!" if hidden else f"#{_scored(block)}", words, None if hidden else text))
    leave(0)
    return found, frozenset(place for place, a, p in closed if 2 * (a if in_articles else p) > (in_articles or in_paragraphs))


def _counts(batches):
    """How many words or tags of each name lie inside and outside the one article of labelled pages."""
    for batch in batches:
        total: dict[str, list[int]] = {}
        for page in batch.column(0).to_pylist():
            found = tokens(page or "")
            opens = [i for i, t in enumerate(found) if t[0] == 1 and t[1] in ARTICLES]
            closes = [i for i, t in enumerate(found) if t[0] == -1 and t[1][1:] in ARTICLES]
            if len(opens) == len(closes) == 1:
                for i, (kind, name, words, _) in enumerate(found):
                    total.setdefault(name, [0, 0])[opens[0] < i < closes[0]] += 1 if kind else words
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), *(pa.array([v[i] for v in total.values()], pa.int64()) for i in (0, 1))], ["name", "outside", "inside"])


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Scores of words by their block and of tags, from all pages with exactly one article element."""
    bound_batches(pages.sparkSession)
    rows = pages.select(F.col("html").cast("string").alias("html")).mapInArrow(_counts, "name string, outside long, inside long")
    rows = rows.groupBy("name").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
    weights = {}
    for name, outside, inside in rows.collect():
        odds = math.log((inside + 0.5) / (outside + 0.5))
        weights[name] = odds if name.startswith("#") else min(0.0, 5 * odds)
    return weights


def _weight(weights: dict[str, float], kind: int, name: str) -> float:
    """The learned score; without one, words count for the text and tags a little against it.

    Elements to leave out cost next to nothing: they also stand within articles, and
    their text is not taken.
    """
    if name.endswith("!"):
        return -0.1 if kind else -0.01
    return weights.get(name, -0.1 if kind else 1.0)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of a page's best stretch: one line for each block, white space as single spaces."""
    found = tokens(page or "")
    best, low, high, total, begin = 0.0, 0, 0, 0.0, 0
    for i, (kind, name, words, _) in enumerate(found):
        if total <= 0:
            total, begin = 0.0, i
        total += _weight(weights, kind, name) * (1 if kind else words)
        if total > best:
            best, low, high = total, begin, i + 1
    blocks: list[list[str]] = [[]]
    for kind, name, _, text in found[low:high]:
        if kind and name.strip("/!") not in INLINE:
            blocks.append([])
        elif text is not None:
            blocks[-1].append(text)
        elif name == "br":
            blocks[-1].append(" ")
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages (page_id, url, html)``.

    A null or empty page, or one without article text, gives an empty text. Other
    columns are ignored; repeated rows are repeated.
    """
    bound_batches(pages.sparkSession)
    def extract(batches):
        for whole in batches:
            for batch in tx.batches(whole, "html"):
                texts = [main_text(p, weights) for p in batch.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
