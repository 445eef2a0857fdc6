"""Main text of web pages, found by a vote of all pages of a host.

Each page scores its containers and votes for the path (tags with their
classes, numbers generalised) of the one that holds its article. Pages of a
host share templates, so the path with the most votes is then used to extract
all of them; a page without it falls back on its own choice. Where no container
is marked as the article, its heading, lead or notes can stand beside that
container, so the page's other text is taken as well.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.llm.staging import staged

#: What never holds readable text, with its content, and comments.
OPAQUE = re.compile(r"<(script|style|noscript|template|svg|iframe|object|select|textarea|button|title)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-z][\w:-]*)((?>"[^"]*"|'[^']*'|[^'"<>])*)>|<[a-z/!?][^<>]*(?:>|\Z)""", re.I)
#: Elements that begin and end a block of text; the second group can also contain blocks.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "dt", "dd", "hr", "tr", "td", "th", "caption", "figcaption", "legend", "summary", "address"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "blockquote", "ul", "ol", "li", "dl", "table", "figure", "details", "center"}
#: Containers of menus, headers, forms and the like.
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
_NAMES = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|menu\w*|nav\w*|breadcrumbs?|cookies?\w*|consent|gdpr|notice|alert|popup|modal"
    r"|overlay|newsletter|subscri\w+|share|sharing|social|related|recommend\w*|comments?|commentlist|disqus|replies|respond|footer|header|masthead|widget\w*"
    r"|pagination|pager|login|signup|search|toolbar|skip-link)"
)
BOILERPLATE_NAMES = re.compile(rf"(?:^|[\s_-]){_NAMES}(?:$|[\s_-])", re.I)
#: Inside an article a name must say no more than that, as an article's own blocks can be called anything; comments, adverts and newsletters go by any name.
NAMES_IN_ARTICLE = re.compile(
    rf"(?:^|\s)(?!header|masthead|banner){_NAMES}(?:[_-](?:buttons?|links?|icons?|posts?|articles|box|bar|list|form|wrapper|container|section|block|area))?(?:$|\s)"
    r"|(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|newsletter|comments?|commentlist|disqus)(?:$|[\s_-])", re.I,
)
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


def _container(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """(step of the path, whether it is boilerplate, whether it is marked as the article).

    An article's own header holds its title, so headers go outside articles only.
    """
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
    classes = found.get("class", "").split()
    name = re.sub(r"\d+", "#", classes[0] if classes else found.get("id", ""))
    names = f"{found.get('class', '')} {found.get('id', '')}"
    role = found.get("role", "").lower()
    drop = (
        tag in BOILERPLATE and not (in_article and tag == "header")
        or tag not in ("html", "body", "main", "article") and bool((NAMES_IN_ARTICLE if in_article else BOILERPLATE_NAMES).search(names))
        or tag == "article" and "comment" in names.lower()
        or role in BOILERPLATE_ROLES and not (in_article and role == "banner")
        or "hidden" in found
        or found.get("aria-hidden", "").lower() == "true"
    )
    marked = tag in ("article", "main") or role in ("main", "article") or found.get("itemprop", "") == "articleBody"
    return f"{tag}.{name}" if name else tag, drop, marked


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str, int]]:
    """Text blocks outside boilerplate, in page order: path of the container, ids of its containers, text, characters in links.

    Tolerates missing end tags: a block ends where the next begins, and an end
    tag closes all that was opened inside its element. A main heading counts as
    text outside links, as it often links to its own page.
    """
    html = OPAQUE.sub(" ", html)
    stack: list[tuple[str, str, bool, int]] = []  # tag, step, boilerplate, id
    parts: list[str] = []
    link_from, linked, count, heading = -1, 0, 0, False

    def flush():
        nonlocal linked, link_from
        text = " ".join(unescape("".join(parts)).split())
        if link_from >= 0:
            linked += sum(map(len, parts[link_from:]))
            link_from = 0
        dropped, links = any(s[2] for s in stack), 0 if heading else linked
        parts.clear()
        linked = 0
        if text and not dropped:
            yield tuple(s[1] for s in stack), tuple(s[3] for s in stack), text, links

    at = 0
    for m in TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        closing = m[1] == "/"
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            if link_from >= 0:
                linked += sum(map(len, parts[link_from:]))
            link_from = -1 if closing else len(parts)
        elif tag in TEXT_BLOCKS:
            yield from flush()
            heading = tag == "h1" and not closing
        elif tag in CONTAINERS or tag in BOILERPLATE:
            yield from flush()
            link_from, heading = -1, False
            if not closing:
                if tag == "li" and stack and stack[-1][0] == "li":
                    stack.pop()
                count += 1
                step, drop, marked = _container(tag, m[3] or "", any(s[1].endswith("*") for s in stack))
                stack.append((tag, f"{step}*" if marked else step, drop, count))
            elif any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
    parts.append(html[at:])
    yield from flush()


def best_path(page: list[tuple[tuple[str, ...], tuple[int, ...], str, int]]) -> str | None:
    """The path of the container that most likely is the article; NULL for a page without text.

    A container's score is the text in it outside links. One marked as the
    article wins if it has half of the page's score, the outermost first;
    otherwise the deepest that still has nine tenths of it.
    """
    scores: Counter[int] = Counter()
    paths, total = {}, 0
    for steps, ids, text, links in page:
        weight = max(0, len(text) - 2 * links)
        total += weight
        for depth, i in enumerate(ids):
            scores[i] += weight
            paths[i] = steps[: depth + 1]
    marked = [i for i in scores if paths[i][-1].endswith("*") and 2 * scores[i] >= total]
    if marked:
        return "/".join(paths[min(marked, key=lambda i: (len(paths[i]), i))])
    whole = [i for i in scores if 10 * scores[i] >= 9 * total]
    return "/".join(paths[max(whole, key=lambda i: (len(paths[i]), -i))]) if whole else None


def article(html: str | None, voted: str | None) -> str:
    """The article's text blocks, joined by blank lines; empty if there are none.

    They are those under the voted path, or under the page's own best path. If
    that container isn't marked as the article it is only the core of it, and
    the blocks around it that aren't mostly links belong to it too.
    """
    page = list(blocks(html or ""))
    under = defaultdict(set)
    for k, (steps, _, _, _) in enumerate(page):
        for depth in range(1, len(steps) + 1):
            under["/".join(steps[:depth])].add(k)
    path = voted if voted in under else best_path(page)
    whole = path is not None and path.endswith("*")
    return "\n\n".join(text for k, (_, _, text, links) in enumerate(page) if not path or k in under[path] or not whole and 2 * links <= len(text))


def host(url: Column) -> Column:
    """The host of a URL in lower case; NULL where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract(pages: DataFrame) -> DataFrame:
    """Extract the main text of pages (page_id, url, html); returns page_id, url and text.

    A NULL page has an empty text. Pages whose URL has no host use their own
    best path. The votes are counted by host and path, so a host with very many
    pages is reduced before the shuffle.
    """
    pages = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = Counter((h, best_path(list(blocks(html.as_py() or "")))) for h, html in zip(batch["host"].to_pylist(), batch["html"]))
            rows = [(h, p, n) for (h, p), n in votes.items() if p]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int64())], ["host", "path", "votes"]
            )

    votes = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(voted, "host string, path string, votes long")
    first = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).withColumn("rank", F.row_number().over(first)).where("rank = 1").select("host", "path")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(html.as_py(), path) for html, path in zip(batch["html"], batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = StructType([*pages.select("page_id", "url").schema, StructField("text", StringType())])
    return pages.join(staged(winners, "host-paths"), "host", "left").select("page_id", "url", "html", "path").mapInArrow(extracted, schema)
