"""Main text of web pages by wrapper induction.

The DOM trees of a host's pages are aligned by simple tree matching into one template,
whose slots count text and link text.  A value that nearly all distinct pages with a path
of labels have there is template text; what varies is content, unless the slot lies outside the main region, is mostly links, or is named as boilerplate (menus,
headers, footers, sidebars, notices, adverts, forms, comments).  The host's wrapper is
then matched with each page, and the text of its content slots is returned.

Trees are kept small: inline markup is transparent and neighbours with one label share
a slot.  Each task folds its pages into one template per host, and templates are merged
in two steps, so that a host with a third of all pages is no more work for any task.

Blocks are joined by a line feed, white space within one is a single space, character
references are decoded, nothing is cut.  Null or empty pages give an empty text.  A null
URL, or one without `://`, belongs to the host ''.  Repeated rows give a row each.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import read_table
from tallyhire.llm.near_duplicates import SENT_KEYS, text_key
from tallyhire.llm.url_rules import url_host
from tallyhire.sources.workspace import materialize, new_run_dir

#: Share of the distinct pages with a path, and their least number, from which on a value is template text.
CONSTANT_SHARE = 0.9
CONSTANT_PAGES = 10
HOSTS_PER_TASK = 2_000
DEEPEST = 150

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = "script|style|noscript|template|svg|math|iframe|object|canvas|title|select|textarea|button"
#: An opening tag of the key closes an open element of these names, up to the nearest container.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}, "body": {"head"}}
CONTAINERS = frozenset("ul ol dl table tbody thead tfoot body html div section article main aside nav form blockquote td".split())

BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|widget|footer|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|comments?|disqus|replies|login|search)(?:$|[\s_-])", re.I)
#: Names of a page's head; inside an article they name its headline.
HEAD_NAME = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
MAIN_REGION = frozenset("article main".split())
#: Elements that hold the article whatever their names say, such as a body of class "right-sidebar".
NEVER_BOILERPLATE = MAIN_REGION | {"html", "body"}

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<own>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


DIGITS = re.compile(r"[0-9]+")


def _names(attributes: str) -> str:
    """The names in an element's attributes that pages of a host have in common.

    Numbers in names may be a page's own, and so may an id, which counts only if it names boilerplate.
    """
    found = ((kind.lower(), "".join(values)) for kind, *values in NAMES.findall(attributes))
    return DIGITS.sub("", " ".join(value for kind, value in found if kind != "id" or BOILERPLATE_NAME.search(value) or HEAD_NAME.search(value)))


class Slot:
    """A node of a page's or a host's tree."""
    __slots__ = ("label", "children", "chars", "links", "path")

    def __init__(self, label: str, chars: int = 0, links: int = 0, children: list | None = None, path: int = 0):
        self.label, self.chars, self.links = label, chars, links
        self.children: list[Slot] = children or []
        #: Hash of the labels from a page's root to here.
        self.path = path

    def packed(self) -> list:
        return [self.label, self.chars, self.links, [c.packed() for c in self.children]]

    @classmethod
    def unpacked(cls, x: list) -> "Slot":
        return cls(*x[:3], [cls.unpacked(c) for c in x[3]])


def _crc(text: str, start: int = 0) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"), start)


def parse(page: str | None) -> tuple[Slot, list[tuple[Slot, str, int]]]:
    """The page's tree, and its blocks in order as slot, text and number of link characters."""
    root = Slot("")
    path: list[tuple[str, Slot]] = [("", root)]
    blocks: list[tuple[Slot, str, int]] = []
    text: list[str] = []
    in_link = links = 0

    def flush() -> None:
        nonlocal links
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                blocks.append((path[-1][1], block, links))
            text.clear()
        links = 0

    for m in TOKEN.finditer(page or ""):
        piece = m["text"]
        if piece:
            text.append(piece)
            links += len(piece) * in_link
            continue
        tag = m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if m["end"] else 1
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        in_link = 0
        if m["end"]:
            for k in range(len(path) - 1, 0, -1):
                if path[k][0] == tag:
                    del path[k:]
                    break
            continue
        closes = CLOSED_BY.get(tag, ())
        for k in range(len(path) - 1, 0, -1):
            if path[k][0] == "p" or path[k][0] in closes:
                del path[k:]
            elif path[k][0] in CONTAINERS:
                break
        if tag in VOID:
            continue
        names = _names(m["own"]) if m["own"] else ""
        label, above = f"{tag} {names}".strip(), path[-1][1]
        if len(path) > DEEPEST:
            slot = above
        elif above.children and above.children[-1].label == label:
            slot = above.children[-1]
        else:
            slot = Slot(label, path=_crc(f"/{label}", above.path))
            above.children.append(slot)
        path.append((tag, slot))
    flush()
    return root, blocks


def match(a: Slot, b: Slot) -> tuple[int, list]:
    """Simple tree matching: the largest number of paired nodes in order, and the pairs of children with their own pairs."""
    if a.label != b.label:
        return 0, []
    xs, ys = a.children, b.children
    if [x.label for x in xs] == [y.label for y in ys] and len(set(x.label for x in xs)) == len(xs):
        own = [match(x, y) for x, y in zip(xs, ys)]  # the diagonal is the best there can be
        return 1 + sum(n for n, _ in own), [(x, y, pairs) for x, y, (_, pairs) in zip(xs, ys, own)]
    best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    own = {}
    for i, x in enumerate(xs, 1):
        for j, y in enumerate(ys, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1])
            if x.label == y.label:
                own[i, j] = match(x, y)
                best[i][j] = max(best[i][j], best[i - 1][j - 1] + own[i, j][0])
    pairs, i, j = [], len(xs), len(ys)
    while i and j:
        if (i, j) in own and best[i][j] == best[i - 1][j - 1] + own[i, j][0]:
            pairs.append((xs[i - 1], ys[j - 1], own[i, j][1]))
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[-1][-1], pairs[::-1]


def merge(template: Slot, other: Slot, pairs: list | None = None) -> None:
    """Add `other`, a page or another template of the host, to `template`; new nodes go behind the last matched one."""
    pairs = match(template, other)[1] if pairs is None else pairs
    template.chars += other.chars
    template.links += other.links
    matched = {id(y): (x, own) for x, y, own in pairs}
    at = 0
    for child in other.children:
        if id(child) in matched:
            own, below = matched[id(child)]
            merge(own, child, below)
            at = next(i for i, x in enumerate(template.children) if x is own) + 1
        else:
            template.children.insert(at, child)
            at += 1


def page_template(page: str | None) -> Slot:
    """A template of one page."""
    root, blocks = parse(page)
    for slot, text, links in blocks:
        slot.chars += len(text)
        slot.links += min(links, len(text))
    return root


def page_values(page: str | None) -> set[tuple[int, int | None]]:
    """The page's pairs of path and hash of a text there; each path also stands with None."""
    root, blocks = parse(page)
    found: set[tuple[int, int | None]] = {(slot.path, _crc(text)) for slot, text, _ in blocks}
    todo = [root]
    while todo:
        slot = todo.pop()
        found.add((slot.path, None))
        todo += slot.children
    return found


def _is_boilerplate(label: str, in_main: bool) -> bool:
    tag, _, names = label.partition(" ")
    if tag in NEVER_BOILERPLATE:
        return False
    head = not in_main and (tag == "header" or HEAD_NAME.search(names))
    return tag in BOILERPLATE_TAGS or bool(head or BOILERPLATE_NAME.search(names))


def induce(template: Slot) -> list:
    """The host's wrapper: a tree of label, whether its own text is content, and children."""
    def mass(slot: Slot, main: bool, inside: bool) -> int:
        """Characters of text outside boilerplate; with `main`, only those inside a main region."""
        if _is_boilerplate(slot.label, inside):
            return 0
        inside = inside or slot.label.partition(" ")[0] in MAIN_REGION
        own = slot.chars if inside else 0 if main else slot.chars - slot.links
        return own + sum(mass(c, main, inside) for c in slot.children)

    only_main = 2 * mass(template, True, False) >= max(1, mass(template, False, False))

    def wrap(slot: Slot, inside: bool, out: bool) -> list:
        out = out or _is_boilerplate(slot.label, inside)
        inside = inside or slot.label.partition(" ")[0] in MAIN_REGION
        # lists of links are menus, but for those in an article
        keep = not out and (inside or not only_main and slot.links <= 0.7 * slot.chars)
        return [slot.label, int(keep), [wrap(c, inside, out) for c in slot.children]]

    return wrap(template, False, False)


class Wrapper:
    """A host's wrapper, ready to be matched with pages."""

    def __init__(self, packed: str):
        self.content: dict[int, bool] = {}
        tree, constant = json.loads(packed)
        self.constant = {tuple(x) for x in constant}
        self.tree = self._tree(tree)

    def _tree(self, x: list) -> Slot:
        slot = Slot(x[0], children=[self._tree(c) for c in x[2]])
        self.content[id(slot)] = bool(x[1])
        return slot

    def extract(self, page: str | None) -> str:
        """The text of the page's content slots."""
        root, blocks = parse(page)
        place = {id(root): self.tree}
        todo = [match(self.tree, root)[1]]
        while todo:
            for own, node, below in todo.pop():
                place[id(node)] = own
                todo.append(below)
        kept = []
        for slot, text, _ in blocks:
            own = place.get(id(slot))
            if own is not None and self.content[id(own)] and (slot.path, _crc(text)) not in self.constant:
                kept.append(text)
        return "\n".join(kept)


def _merged(parts: pd.Series) -> str:
    first, *rest = (Slot.unpacked(json.loads(x)) for x in sorted(parts))
    for other in rest:
        merge(first, other)
    return json.dumps(first.packed())


def distinct_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`host` and `page`, each page of a host once however often it is repeated; only repeated pages are shuffled."""
    keyed = pages.select("host", F.coalesce(html_col, F.lit("")).alias("page")).withColumn("key", text_key(F.col("page")))
    repeated = materialize(keyed.groupBy("key").count().where("count > 1").select("key"), new_run_dir(pages.sparkSession, "repeated-pages"))
    if repeated.count() <= SENT_KEYS:  # else the joins shuffle all pages
        repeated = F.broadcast(repeated)
    again = keyed.join(repeated, "key", "left_semi").dropDuplicates(["host", "key"])
    return keyed.join(repeated, "key", "left_anti").select("host", "page").union(again.select("host", "page"))


def constant_values(pages: DataFrame) -> DataFrame:
    """Per `host` of the distinct `pages`, as `constant`, the pairs of path and text hash that are template text."""
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *pair) for host, page in zip(*(c.to_pylist() for c in batch.columns)) for pair in page_values(page)]
            yield pa.record_batch({name: pa.array([r[k] for r in rows], kind)
                                   for k, (name, kind) in enumerate([("host", pa.string()), ("path", pa.int64()), ("value", pa.int64())])})

    counts = pages.mapInArrow(values, "host string, path long, value long").groupBy("host", "path", "value").agg(F.count(F.lit(1)).alias("n"))
    # rarer values are constant nowhere
    counts = materialize(counts.where(F.col("n") >= CONSTANT_SHARE * CONSTANT_PAGES), new_run_dir(pages.sparkSession, "page-values"))
    having = counts.where("value is null").select("host", "path", F.col("n").alias("pages")).where(F.col("pages") >= CONSTANT_PAGES)
    return (counts.where("value is not null").join(having, ["host", "path"]).where(F.col("n") >= CONSTANT_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list(F.array("path", "value")).alias("constant")))


def induce_wrappers(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """One wrapper per `host` of `pages`, as JSON.  Equal pages of a host count once."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        templates: dict[str, Slot] = {}

        def folded() -> pa.RecordBatch:
            return pa.record_batch({"host": pa.array(templates, pa.string()), "part": pa.array([part] * len(templates), pa.int32()),
                                    "template": pa.array([json.dumps(t.packed()) for t in templates.values()], pa.string())})

        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                own = page_template(page)
                if host in templates:
                    merge(templates[host], own)
                else:
                    templates[host] = own
            if len(templates) > HOSTS_PER_TASK:
                yield folded()
                templates.clear()
        yield folded()

    def merge_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "template": [_merged(group["template"])]})

    def finish(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "wrapper": [json.dumps(induce(Slot.unpacked(json.loads(_merged(group["template"])))))]})

    distinct = distinct_pages(pages, html_col)
    parts = distinct.mapInArrow(fold, "host string, part int, template string")
    some = parts.groupBy("host", F.pmod("part", F.lit(64))).applyInPandas(merge_group, "host string, template string")
    trees = some.groupBy("host").applyInPandas(finish, "host string, wrapper string")
    constant = F.coalesce(F.to_json("constant"), F.lit("[]"))
    return trees.join(constant_values(distinct), "host", "left").select(
        "host", F.concat(F.lit("["), "wrapper", F.lit(","), constant, F.lit("]")).alias("wrapper"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`pages` with the column `main_text`."""
    host = url_host(F.col(url_col))
    wrappers = induce_wrappers(pages.select(host.alias("host"), F.col(html_col).alias("html"))).toDF("_host", "_wrapper")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, Wrapper] = {}
        for packed, texts in batches:
            if len(known) > HOSTS_PER_TASK:
                known.clear()
            yield pd.Series([(known.get(w) or known.setdefault(w, Wrapper(w))).extract(t) for w, t in zip(packed, texts)], dtype=object)

    # wrappers are small next to pages; a busy host's partition is split by adaptive execution if the join shuffles
    return (pages.withColumn("_host", host).join(wrappers, "_host").withColumn("main_text", extract("_wrapper", html_col))
            .drop("_host", "_wrapper"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
