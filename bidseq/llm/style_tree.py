"""Main text of web pages by a style tree per site.

The pages of one host share a layout. Their elements are merged into one tree,
in which a node is a path of block elements with their classes and ids. For each
node the tree knows how its layout (the kinds of its children) and its content
vary over the site's pages, as entropies between 0, always the same, and 1,
different on every page. Menus, notices and footers vary little, articles vary
most. Branches of low importance are removed from every page of the host.

Importance is the node's entropy weighted by what its markup says of it:
navigation, headers, footers, asides, forms, adverts and reader comments weigh
little, which also settles sites with too few pages to compare. Such a name says
nothing about an element that holds the page's article or most of the text, as in
``<body class="no-sidebar">`` or a page inside one form. Inside an article, a
branch is measured against the article itself, so a site that repeats one article
on many pages keeps it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidseq.sources.store import workspace, write_table

#: A branch is removed below this share of the importance it is measured against.
LEAST_IMPORTANCE = 0.4
#: Weight of content against layout in the entropy of a node that has children.
CONTENT_WEIGHT = 0.7
#: Weight of a branch whose markup names it boilerplate, unless it holds most of the text.
NAMED_WEIGHT = 0.1
#: Elements nested deeper belong to the branch at this depth; unclosed elements would nest without end.
MOST_DEPTH = 32
#: Pages' worth of belief that a node is important before the site's own pages count.
PRIOR_PAGES = 5

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("head title script style noscript template svg math iframe object canvas select textarea button".split())
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre"
    " section table ul".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
NOISE_TAGS = frozenset("nav footer aside form dialog menu".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
#: Words in classes and ids that name boilerplate.
NOISE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split()
)
_NAME = re.compile(r"[a-z]+|\d+")


class Page(HTMLParser):
    """Text blocks of a page in order, each with the path of block elements around it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.children: dict[tuple[str, ...], list[str]] = {}
        self._open: list[str] = []
        self._path: list[str] = []
        self._unread = 0
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((tuple(self._path[:MOST_DEPTH]), text))

    def _close_to(self, depth: int) -> None:
        self._end_block()
        self._unread -= sum(tag in UNREAD for tag in self._open[depth:])
        del self._open[depth:], self._path[depth:]

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "hr":
            self._end_block()
        if tag in VOID or tag in INLINE:
            self._text.append(" " if tag == "br" else "")
            return
        if tag == "body" and "head" in self._open:
            self._close_to(self._open.index("head"))
        for implied in ("p",) if tag in CLOSES_P else (tag,) if tag in ("li", "tr", "td", "th", "dt", "dd", "option") else ():
            if implied in self._open and not {"ul", "ol", "table"} & set(self._open[self._last(implied) :]):
                self._close_to(self._last(implied))
        self._end_block()
        self.children.setdefault(tuple(self._path[:MOST_DEPTH]), []).append(tag)
        self._open.append(tag)
        self._path.append(_label(tag, dict(attrs)))
        self._unread += tag in UNREAD

    def _last(self, tag: str) -> int:
        return len(self._open) - 1 - self._open[::-1].index(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._open:
            self._close_to(self._last(tag))

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._text.append(data)


def _label(tag: str, attrs: dict) -> str:
    names = sorted(set(f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()))
    role = (attrs.get("role") or "").lower()
    hidden = "hidden" in attrs or (attrs.get("aria-hidden") or "").lower() == "true"
    label = ".".join([tag, *names]) + (f"@{role}" if role else "") + ("!" if hidden else "")
    return label.replace("/", "|")  # a slash separates the labels of a path


@lru_cache(1 << 16)
def is_named(path: tuple[str, ...]) -> bool:
    """Whether the markup of an element itself, the last of its path, names it boilerplate."""
    *around, label = path
    shown, _, role = label.rstrip("!").partition("@")
    tag, *names = shown.split(".")
    if label.endswith("!") or tag in NOISE_TAGS or role in NOISE_ROLES:
        return True
    if tag == "header" and not any(map(is_content, around)):
        return True
    return any(w in NOISE_NAMES for name in names for w in _NAME.findall(name))


def is_content(label: str) -> bool:
    return re.split(r"[.@!]", label, maxsplit=1)[0] in CONTENT_TAGS


def article_of(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the outermost article or main element around a block, or an empty one."""
    return next((path[: depth + 1] for depth, label in enumerate(path) if is_content(label)), ())


def named_around(path: tuple[str, ...]) -> int:
    return sum(is_named(path[:depth]) for depth in range(1, len(path) + 1))


def main_elements(blocks: list[tuple[tuple[str, ...], str]], held: dict[tuple[str, ...], int]) -> list[tuple[str, ...]]:
    """The paths of the elements that hold the page's article, the whole page if it marks none.

    Of several articles it is the first with the fewest boilerplate names around it,
    of nested ones the innermost. An inner article behind such a name may be a
    reader comment: it is left out if there is more text without a name, and counts
    beside the outer one if it is less than half of that.
    """
    contents = [path for path in held if path and is_content(path[-1])]
    if not contents:
        return [()]
    found = [min(contents, key=named_around)]
    while inner := [path for path in contents if len(path) > len(found[-1]) and path[: len(found[-1])] == found[-1]]:
        outer, best = found[-1], min(inner, key=named_around)
        if named_around(best) > named_around(outer) and 2 * held[best] <= held[outer]:
            inside = [(path, text) for path, text in blocks if path[: len(outer)] == outer]
            if sum(len(text) for path, text in inside if named_around(path) == named_around(outer)) > held[best]:
                break
            found.append(best)
        else:
            found[-1] = best
    return found


def marked(blocks: list[tuple[tuple[str, ...], str]]) -> list[tuple[str, ...]]:
    """The blocks' paths, with ``~`` before each element that is named boilerplate and doesn't hold the main text.

    The main text is the article. Inside it, and on pages without one, it is what
    holds more than half of the characters.
    """
    held: dict[tuple[str, ...], int] = {(): 0}
    for path, text in blocks:
        for depth in range(len(path) + 1):
            held[path[:depth]] = held.get(path[:depth], 0) + len(text)
    articles = main_elements(blocks, held)

    def holds(path: tuple[str, ...]) -> bool:
        return any(a[: len(path)] == path or path[: len(a)] == a and 2 * held[path] > held[a] for a in articles)

    labels = {path: f"~{path[-1]}" if is_named(path) and not holds(path) else path[-1] for path in held if path}
    return [tuple(labels[path[:depth]] for depth in range(1, len(path) + 1)) for path, _ in blocks]


def branches(blocks: list[tuple[tuple[str, ...], str]], paths: list[tuple[str, ...]], children: dict) -> list[tuple]:
    """Each branch around the given blocks, whose marked paths are ``paths``.

    A row has the path, the characters of it that lead to the article, layout,
    content, whether it has children, whether it is marked, its characters of text
    and those of the page.
    """
    below: dict[tuple[str, ...], list[str]] = {}
    plain: dict[tuple[str, ...], tuple[str, ...]] = {}
    for (path, text), own in zip(blocks, paths):
        for depth in range(1, len(path) + 1):
            below.setdefault(own[:depth], []).append(text)
            plain[own[:depth]] = path[:depth]
    total = sum(len(text) for _, text in blocks)
    rows = []
    for path, texts in below.items():
        inner = children.get(plain[path], [])
        lead = len("/".join(article_of(path)))
        layout, content = hash_of(" ".join(inner)), hash_of("\n".join(texts))
        rows.append(("/".join(path), lead, layout, content, bool(inner), path[-1].startswith("~"), sum(map(len, texts)), total))
    return rows


def _host(url: str = "url"):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]+)", 1), F.lit("")))


def parse(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, paths, texts, nodes``: the text blocks of each page and the branches around them."""
    import pyarrow as pa

    node = [("path", pa.string()), ("lead", pa.int32()), ("layout", pa.int64()), ("content", pa.int64()), ("inner", pa.bool_())]
    node += [("named", pa.bool_()), ("chars", pa.int64()), ("page_chars", pa.int64())]

    def run(batches):
        for batch in batches:
            paths, texts, nodes = [], [], []
            for html in batch.column("html").to_pylist():
                page = Page(html or "")
                own = marked(page.blocks)
                paths.append(["/".join(path) for path in own])
                texts.append([text for _, text in page.blocks])
                nodes.append(branches(page.blocks, own, page.children))
            strings = pa.list_(pa.string())
            columns = [pa.array(paths, strings), pa.array(texts, strings), pa.array(nodes, pa.list_(pa.struct(node)))]
            kept = ["page_id", "url", "host"]
            yield pa.record_batch([*(batch.column(c) for c in kept), *columns], [*kept, "paths", "texts", "nodes"])

    kind = "struct<path: string, lead: int, layout: long, content: long, inner: boolean, named: boolean, chars: long, page_chars: long>"
    sited = pages.select(F.col("page_id").cast("long"), "url", "html", _host().alias("host"))
    return sited.mapInArrow(
        run, f"page_id long, url string, host string, paths array<string>, texts array<string>, nodes array<{kind}>"
    )


def low_branches(parsed: DataFrame) -> DataFrame:
    """``host, removed``: the paths of each site's branches of low importance, from what :func:`parse` gives."""
    nodes = parsed.select("host", F.inline("nodes"))
    # Counted per value first, so a site with most of all pages is summed up before it is gathered.
    features = nodes.select(
        "host", "path", "lead", "inner", "named", "chars", "page_chars", F.expr("stack(2, 'layout', layout, 'content', content) AS (of, value)")
    )
    same = [F.max(name).alias(name) for name in ("lead", "inner", "named")]
    same += [F.sum(name).alias(name) for name in ("chars", "page_chars")]
    counted = features.groupBy("host", "path", "of", "value").agg(F.count(F.lit(1)).alias("n"), *same)
    spread = counted.groupBy("host", "path", "of").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weighted"), *same
    )
    entropy = F.when(F.col("pages") > 1, 1 - F.col("weighted") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    believed = (F.col("pages") * entropy + PRIOR_PAGES) / (F.col("pages") + PRIOR_PAGES)
    node = spread.withColumn("entropy", believed).groupBy("host", "path").agg(
        *same,
        F.max(F.when(F.col("of") == "layout", F.col("entropy"))).alias("layout"),
        F.max(F.when(F.col("of") == "content", F.col("entropy"))).alias("content"),
    )
    mixed = CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.greatest("layout", "content")
    within = F.expr("substring(path, 1, lead)")
    weight = F.when(F.col("named") & (2 * F.col("chars") <= F.col("page_chars")), NAMED_WEIGHT).otherwise(1.0)
    importance = weight * F.when(F.col("inner"), mixed).otherwise(F.col("content"))
    tree = node.select("host", "path", within.alias("within"), importance.alias("importance"))
    best = tree.groupBy("host", "within").agg(F.max(F.when(F.col("within").isin("", F.col("path")), F.col("importance"))).alias("best"))
    measured = tree.join(best, ["host", "within"])
    low = measured.where(F.col("importance") < LEAST_IMPORTANCE * F.col("best"))
    return low.groupBy("host").agg(F.collect_list("path").alias("removed"))


def hash_of(text: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def remaining(paths: list[str], texts: list[str], removed: list[str] | None) -> str:
    """The blocks of a page outside its removed branches, joined by line breaks."""
    if removed:
        inside = tuple(f"{path}/" for path in removed)
        texts = [text for path, text in zip(paths, texts) if not f"{path}/".startswith(inside)]
    return "\n".join(texts)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space within a block becomes one
    space, blocks follow in page order with one line break between them. A null or
    empty page has an empty text. Pages with a null or odd url form one site.
    Repeated rows are read one by one, other columns are ignored, no rows give no
    rows. Pages are parsed once and written to the workspace. So is each site's list
    of removed branches: Spark then knows its size, sends it to all tasks only if it
    is small, and otherwise splits the pages of a large site over several tasks.
    """

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            texts = list(map(remaining, *(batch.column(c).to_pylist() for c in ("paths", "texts", "removed"))))
            columns = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), *columns], ["page_id", "url", "text", "n_chars"])

    folder = workspace(pages.sparkSession, "page-branches")
    parsed = write_table(parse(pages), f"{folder}/parsed")
    removed = write_table(low_branches(parsed), f"{folder}/removed")
    joined = parsed.join(removed, "host", "left").select("page_id", "url", "paths", "texts", "removed")
    return joined.mapInArrow(run, "page_id long, url string, text string, n_chars long")
