"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  Every page is reduced to its element tree, in which
runs of equal siblings count as one, and aligned by simple tree matching (the largest set of
matched nodes that keeps parents and order) with a reference page of its host and with one of
the host's pages of the same frame: the containers around the content, which tell templates
apart.  Texts that stay the same at an aligned node over nearly all of these pages belong to the
template; nodes whose text varies are content slots.  Elements that by their kind hold no article
text, such as menus, forms or reader comments, are left out as well, so a host with a single
page gives its article too.

Copies of one article agree in its text as pages agree in their template.  A page therefore
counts as one part in as many as share at least half of its text: copies together count once.

Pages are read once; trees and hashes of texts are compared without being grouped by host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from docshred.session import stage

#: Markup as browsers read it: a quote matters only directly after "=", and what is never closed reaches to
#: the end.  No part is read twice, however a page is broken.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
#: Numbers in names count pages or elements and do not tell templates apart.
NUMBER = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
RAW = frozenset("script style template noscript textarea title iframe svg math object canvas select".split())
RAW_END = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>", re.I) for t in RAW}
#: Raw elements that hold characters only: without a closing tag they reach to the page's end.
PLAIN = frozenset("script style textarea title iframe".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
#: Blocks that articles of one template hold or not.
CONTENT = frozenset("""address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p
pre summary table tbody td tfoot th thead tr ul""".split())
#: An opening tag closes an open element of the group it is in.
CLOSES = {**{t: {"p"} for t in BLOCKS}, "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"},
          "tr": {"p", "td", "th", "tr"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}
SCOPES = frozenset("ul ol dl table article main section div body html td th".split())
ASIDE = frozenset("nav footer aside form button dialog menu head".split()) | RAW
#: Classes, ids and roles of side matter.  Only whole names count: "no-sidebar" or "comments-open"
#: tell how a page looks, not what an element holds.
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertisements advertising ad-container ad-slot ad-wrapper
banner sidebar side-bar left-sidebar right-sidebar sidebar-left sidebar-right menu main-menu nav navbar nav-bar nav-menu
main-nav site-nav navigation main-navigation site-navigation post-navigation footer site-footer page-footer comment
comments comment-list commentlist comments-area comments-section comment-section comment-form comment-respond
disqus disqus_thread replies cookie cookies cookie-notice cookie-banner cookie-bar cookie-consent consent
consent-banner notice notification notifications alert newsletter newsletter-signup newsletter-form subscribe
subscribe-form promo promos promotion sponsor sponsors sponsored share share-buttons share-bar sharing social
social-share social-links social-media related related-posts related-articles related-content related-links
recommended recommended-posts breadcrumb breadcrumbs popup modal overlay login login-form search search-form
search-box searchform widget widget-area complementary contentinfo dialog toolbar""".split())
#: Classes of articles that are reader comments.
COMMENT_NAMES = frozenset("comment comment-body comment-content reply".split())
#: The same outside of articles.
PAGE_HEADERS = frozenset("header site-header page-header main-header masthead topbar top-bar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: The nodes of a page in document order, each with its depth and label.
Tree = list[tuple[int, str]]


def page_blocks(html: str) -> tuple[list[tuple[str, bool, int]], Tree]:
    """Text blocks ``(text, in article, node)`` outside of side matter, and the tree of all block
    elements.  ``node`` is a position in the tree."""
    tree, last = [(0, "")], [0]  # last: each node's last child, 0 for none
    stack = [("", False, False, 0)]  # tag, side matter, article, tree node
    opened = Counter()  # tags on the stack
    blocks, parts, at, unclosed = [], [], 0, set()

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((text, stack[-1][2], stack[-1][3]))
        parts.clear()

    def close(depth: int) -> None:
        opened.subtract(s[0] for s in stack[depth:])
        del stack[depth:]

    while tag := MARKUP.search(html, at):
        if tag.start() > at and not stack[-1][1]:
            parts.append(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in BLOCKS:
            end_block()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0) if opened[name] else 0
            if depth and name != "p" or depth and not any(s[0] in SCOPES for s in stack[depth:]):
                if any(s[0] in BLOCKS for s in stack[depth:]):
                    end_block()
                close(depth)
            continue
        if name == "br":
            parts.append(" ")
        if name in VOID:
            continue
        if name in RAW:
            # What it holds is not markup of the page, so its end is looked for directly.
            if not tag[3].endswith("/") and name not in unclosed:
                if end := RAW_END[name].search(html, at):
                    at = end.end()
                elif name in PLAIN:
                    at = len(html)
                else:
                    unclosed.add(name)
            continue
        for i in range(len(stack) - 1, 0, -1) if name in CLOSES else ():
            if stack[i][0] in CLOSES[name]:
                close(i)
                break
            if stack[i][0] in SCOPES:
                break
        _, side, article, node = stack[-1]
        names = ""
        if tag[3]:
            found = {a[0].lower(): a[1] or a[2] or a[3] for a in ATTRIBUTE.findall(tag[3])}
            names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
            side = side or "hidden" in found or "display:none" in found.get("style", "").replace(" ", "").lower()
            if not side and name not in ("html", "body", "main", "article"):
                # The id of a heading or of an article's section is a link target made from its title.
                anchor = name in HEADINGS or name == "section" and article
                said = {x for k in ("class", "role", *(() if anchor else ("id",))) for x in found.get(k, "").lower().split()}
                side = not said.isdisjoint(ASIDE_NAMES) or not article and not said.isdisjoint(PAGE_HEADERS)
            elif name == "article":
                side = side or not COMMENT_NAMES.isdisjoint(found.get("class", "").lower().split())
        side = side or name in ASIDE or name == "header" and not article
        article = article or (name in ("article", "main") and not side)
        if name in BLOCKS:
            label = f"{name}.{NUMBER.sub('0', ' '.join(names.split()))}".strip(".")
            if not last[node] or tree[last[node]][1] != label:
                tree.append((tree[node][0] + 1, label))
                last[node] = len(last)
                last.append(0)
            node = last[node]
        stack.append((name, side, article, node))
        opened[name] += 1
    if not stack[-1][1]:
        parts.append(html[at:].partition("<")[0])
    end_block()
    return blocks, tree


def written(tree: Tree) -> str:
    return "\n".join(f"{depth} {label}" for depth, label in tree)


def frame(tree: Tree) -> int:
    """A hash of the containers of a page, without content elements and what is in them."""
    kept, content = {}, None
    for depth, label in tree:
        if content is None or depth <= content:
            content = depth if label.partition(".")[0] in CONTENT else None
            if content is None:
                kept[f"{depth} {label}"] = None
    return digest("\n".join(kept))


def digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def read_tree(text: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of the nodes of a written tree."""
    labels, children, path = [], [], []
    for line in text.split("\n"):
        depth, _, label = line.partition(" ")
        del path[int(depth):]
        if path:
            children[path[-1]].append(len(labels))
        path.append(len(labels))
        labels.append(label)
        children.append([])
    return labels, children


@lru_cache(maxsize=10_000)
def aligned(page: str, reference: str) -> dict[int, int]:
    """Nodes of the page and the reference nodes they match, by simple tree matching.  Works
    through lists of node pairs, so trees may have any depth.

    Children that are equal in both, with all they hold, at the start or end of their rows belong to a best
    match and are matched at once; only what is between them is compared pair by pair."""
    (names, inner), (others, outer) = read_tree(page), read_tree(reference)
    known: dict[tuple, int] = {}

    def kinds(labels: list[str], children: list[list[int]]) -> tuple[list[int], list[int]]:
        """A number for what each node holds, the same for equal nodes, and its number of nodes."""
        kind, size = [0] * len(labels), [1] * len(labels)
        for i in range(len(labels) - 1, -1, -1):
            kind[i] = known.setdefault((labels[i], *[kind[c] for c in children[i]]), len(known))
            size[i] += sum(size[c] for c in children[i])
        return kind, size

    (kind, size), (other_kind, _) = kinds(names, inner), kinds(others, outer)

    def split(a: int, b: int) -> tuple[list[tuple[int, int]], list[int], list[int]]:
        """The children of both that are equal at either end, as pairs, and those between."""
        left, right, start = inner[a], outer[b], 0
        most = min(len(left), len(right))
        while start < most and kind[left[start]] == other_kind[right[start]]:
            start += 1
        end = 0
        while end < most - start and kind[left[-1 - end]] == other_kind[right[-1 - end]]:
            end += 1
        ends = [*zip(left[:start], right[:start]), *zip(left[len(left) - end:], right[len(right) - end:])]
        return ends, left[start:len(left) - end], right[start:len(right) - end]

    pairs, sizes, parts = [(0, 0)], {}, {}

    def best(left: list[int], right: list[int]) -> list[list[int]]:
        """Sizes of the largest matches between the first nodes of both."""
        rows = [[0] * (len(right) + 1)]
        for x in left:
            row = [0]
            for j, y in enumerate(right):
                row.append(max(rows[-1][j + 1], row[j], rows[-1][j] + sizes.get((x, y), 0)))
            rows.append(row)
        return rows

    for a, b in pairs:  # grows while it is read
        parts[a, b] = split(a, b)
        pairs.extend((x, y) for x in parts[a, b][1] for y in parts[a, b][2] if names[x] == others[y])
    for a, b in reversed(pairs):
        ends, left, right = parts[a, b]
        sizes[a, b] = 1 + sum(size[x] for x, _ in ends) + best(left, right)[-1][-1]
    found, equal = [(0, 0)], {}
    for a, b in found:  # grows while it is read
        ends, left, right = parts[a, b]
        for x, y in ends:  # nodes are numbered in document order, so equal ones have equal numbers inside
            equal.update(zip(range(x, x + size[x]), range(y, y + size[x])))
        rows, i, j = best(left, right), len(left), len(right)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((left[i], right[j]))
    return equal | dict(found)


def page_weights(pages: DataFrame) -> DataFrame:
    """``pages`` (one row per ``host, page``; ``hashes, lengths`` of its texts) with ``weight``: one
    part in the number of the host's pages that share at least half of the page's text."""
    texts = pages.select("host", "page", F.explode(F.array_distinct(F.arrays_zip("hashes", "lengths"))).alias("t")).select(
        "host", "page", F.col("t.hashes").alias("text"), F.col("t.lengths").alias("length"))
    # Most texts are on one page only; the others are few and are written first, so that joining
    # them need not shuffle the pages.
    shared = stage(texts.groupBy("host", "text").agg(F.count("*").alias("n")).filter("n > 1"), "shared-texts")
    copies = stage(texts.join(shared, ["host", "text"], "left").groupBy("host", "page")
                   .agg(F.percentile(F.coalesce("n", F.lit(1)), F.lit(0.5), F.col("length")).alias("copies"))
                   .filter("copies > 1"), "page-copies")
    return pages.join(copies, ["host", "page"], "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1.0)))


def template_texts(pages: DataFrame, keys: list[str], share: float = 0.8, least_pages: int = 5) -> DataFrame:
    """``*keys, reference, fixed`` for each group of ``pages`` that counts as ``least_pages``: the
    tree of its reference page, and node and hash of the texts that an aligned node carries on at
    least ``share`` of the group."""
    # Results have one row per group.  Written first, their size is known, and joining them
    # shuffles neither trees nor pages, of which one host may hold a large share.
    reference = stage(pages.groupBy(*keys).agg(F.min_by("tree", F.struct("page", "tree")).alias("reference"), F.sum("weight").alias("total"))
                      .filter(F.col("total") >= least_pages - 1e-6), "page-references")

    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *group, tree, other, nodes, hashes, weight in batch.itertuples(index=False):
                to = aligned(tree, other)
                rows += [(*group, text, weight) for text in {f"{to[n]} {h}" for n, h in zip(nodes, hashes) if n in to}]
            yield pd.DataFrame(rows, columns=[*keys, "text", "weight"])

    types = ", ".join(f"{k} {pages.schema[k].dataType.simpleString()}" for k in keys)
    fixed = (pages.join(reference, keys).select(*keys, "tree", "reference", "nodes", "hashes", "weight")
             .mapInPandas(align, f"{types}, text string, weight double")
             .groupBy(*keys, "text").agg(F.sum("weight").alias("n")).join(reference, keys)
             .filter(F.col("n") >= share * F.col("total") - 1e-6))
    return stage(fixed.groupBy(*keys).agg(F.first("reference").alias("reference"), F.collect_set("text").alias("fixed")), "page-templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Blocks are joined in page order by an empty line; inside a block, white space runs are one
    space.  If a page marks an article, only blocks inside it count.  Null and empty pages and
    pages without article text give an empty text; pages with a null url share one host, as do
    all whose url names none; repeated pages are extracted each and count once for the template.
    Where template texts make up more than half of nearly every article, they look like copies
    and stay."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]+)", 1))
    id_type = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url, name, html in batch.itertuples(index=False):
                blocks, tree = page_blocks(html)
                if any(article for _, article, _ in blocks):
                    blocks = [b for b in blocks if b[1]]
                texts, nodes = [b[0] for b in blocks], [b[2] for b in blocks]
                hashes = [digest(t) for t in texts]
                rows.append((page_id, url, name, frame(tree), written(tree), digest(repr((nodes, hashes))), nodes, hashes,
                             [len(t) for t in texts], texts))
            yield pd.DataFrame(rows, columns=["page_id", "url", "host", "frame", "tree", "page", "nodes", "hashes", "lengths", "texts"])

    found = stage(pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        read, f"page_id {id_type}, url string, host string, frame long, tree string, page long, nodes array<int>, "
              "hashes array<long>, lengths array<int>, texts array<string>"), "page-texts")
    distinct = stage(found.select("host", "frame", "tree", "page", "nodes", "hashes", "lengths").dropDuplicates(["host", "page"]), "page-trees")
    weighed = page_weights(distinct)
    of_host = template_texts(weighed, ["host"])
    of_frame = template_texts(weighed, ["host", "frame"]).withColumnsRenamed({"reference": "reference_2", "fixed": "fixed_2"})

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for tree, nodes, hashes, texts, *templates in batch[columns].itertuples(index=False):
                drop = set()
                for reference, fixed in (templates[:2], templates[2:]):
                    if fixed is not None:
                        to, constant = aligned(tree, reference), set(fixed)
                        drop |= {i for i, (n, h) in enumerate(zip(nodes, hashes)) if f"{to.get(n)} {h}" in constant}
                out.append("\n\n".join(t for i, t in enumerate(texts) if i not in drop))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": out, "n_chars": [len(t) for t in out]})

    columns = ["tree", "nodes", "hashes", "texts", "reference", "fixed", "reference_2", "fixed_2"]
    return (found.join(of_host, "host", "left").join(of_frame, ["host", "frame"], "left").select("page_id", "url", *columns)
            .mapInPandas(extract, f"page_id {id_type}, url string, text string, n_chars long"))
