"""Extract the main text of web pages with wrappers inferred from pages of the same template.

Every page is read as a stream of block tags and text slots. Repeated neighbours in a stream fold
into one group. Pages of a host whose texts stand in the same regions share a template. Their streams
are aligned: what both have stays, what only one has becomes optional, and texts that differ become
slots. The result, a regular expression without unions, is the template's wrapper. Matching a page
against it tells the page's own texts from those that the template repeats, and so the region with most of
the text, and most of the page's own. Everything in that region is content, repeated headings too. Where it is an article,
the text of the page's articles is the whole content; otherwise its own texts elsewhere join it. Menus, headers,
footers, adverts, forms, notices and comments are never content.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelson.llm.store import stored

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|iframe|textarea|select|svg|title|object|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})\b[^>]*+>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*+>|<[a-z][^>]*+>|(?P<text>[^<]+|<)", re.S | re.I)
#: Elements that lie within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no others, or that are often left open.
UNNESTED = frozenset("area base br col embed hr img input link meta param source track p li dt dd "
                     "tr td th thead tbody tfoot option colgroup".split())
ARTICLE = ("article", "main")
BOILERPLATE = frozenset("nav header footer aside form button menu dialog fieldset".split())
#: Words in classes, ids and roles of parts that are not content.
HINT = re.compile(
    r"(?!(?:no|has|with|without)[-_])(?:\w+[-_])*(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|"
    r"complementary|consent|contentinfo|cookies?|disqus|footer|hidden|login|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|reply|replies|search|"
    r"share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_]\w+)*", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
FOLDED = re.compile(r"(.{1,40}?)\1+", re.S)
#: A wrapper with more items leaves out the optional ones and has the mark ``CUT``, which no page has as a token. What
#: repeats in places without an item is then found by counting the texts of each region over all pages.
LONGEST = 2000
CUT = "<?"
#: Wrappers of a template are merged in so many groups, then in fewer, and at last in one.
GROUPS = (4096, 64, 1)
#: Distinct streams that a task holds at a time.
HELD = 2000


def host_of(url: str) -> Column:
    """Host name in column ``url`` in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit(""))


def blocks(html: str | None):
    """Tags and texts in page order: (``<tag``, None, None) or (path of the open regions, text, their numbers).

    A region is an open element other than paragraphs, items and inline elements; ``!`` marks one
    that is no content by its name or attributes.
    """
    regions, paths, text, numbers, opened = [], [""], [], [()], 0
    for found in TOKEN.finditer(html or ""):
        if found["text"] is not None:
            text.append(found["text"])
            continue
        tag = (found["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if text:
            yield paths[-1], "".join(text), numbers[-1]
            text = []
        if found["close"]:
            if tag in regions:
                while regions.pop() != tag:
                    paths.pop()
                    numbers.pop()
                paths.pop()
                numbers.pop()
        elif tag not in UNNESTED and not found["rest"].endswith("/"):
            names = " ".join("".join(x) for x in NAMES.findall(found["rest"])).split()
            hinted = tag not in ("html", "body", "main") and any(map(HINT.fullmatch, names))
            inside = any(a in regions for a in ARTICLE)
            off = hinted or tag in BOILERPLATE and not (tag == "header" and inside)
            regions.append(tag)
            paths.append(f"{paths[-1]}/{tag}{'!' if off else ''}")
            opened += 1
            numbers.append((*numbers[-1], opened))
        yield f"<{found['close']}{tag}", None, None
    if text:
        yield paths[-1], "".join(text), numbers[-1]


def clean(text: str) -> str:
    return " ".join(unescape(text).split())


# ------------------------------------------------------------------------------- reading

@lru_cache(maxsize=4096)
def fold(stream: tuple[str, ...]) -> tuple[list[str], list[int]]:
    """``stream`` with neighbouring repeats of a group reduced to one, inner groups first.

    Also returns, for each token of ``stream``, its place in the result.
    """
    names: dict[str, int] = {}
    coded = "".join(chr(0x10000 + names.setdefault(x, len(names))) for x in stream)
    places = list(range(len(stream)))
    while True:
        parts, moved, at, size = [], [], 0, 0
        for found in FOLDED.finditer(coded):
            start, group = size + found.start() - at, len(found[1])
            moved += range(size, start)
            moved += [start + k % group for k in range(len(found[0]))]
            parts += coded[at:found.start()], found[1]
            at, size = found.end(), start + group
        if not parts:
            known = list(names)
            return [known[ord(c) - 0x10000] for c in coded], places
        moved += range(size, size + len(coded) - at)
        coded = "".join(parts) + coded[at:]
        places = [moved[k] for k in places]


def read_page(html: str | None) -> tuple[list[str], list[tuple[int, str]], list[tuple[int, ...]]]:
    """The folded stream of a page, its texts with their places there, and the numbers of each text's regions."""
    stream, texts, regions = [], [], []
    for token, text, numbers in blocks(html):
        if text is None or (text := clean(text)):
            if text:
                texts.append((len(stream), text))
                regions.append(numbers)
            stream.append(token)
    folded, places = fold(tuple(stream))
    return folded, [(places[k], text) for k, text in texts], regions


def shown(path: str) -> bool:
    return not path.startswith("<") and "!" not in path and "head" not in path.split("/")


def template_of(stream: list[str]) -> int:
    """A number for the regions in which a page shows text."""
    return xxh3_64_intdigest("\n".join(sorted(set(filter(shown, stream))))) >> 1


def digests(texts: list[tuple[int, str]]) -> dict[int, int]:
    """A hash of all texts at each place."""
    out: dict[int, int] = {}
    for place, text in texts:
        out[place] = xxh3_64_intdigest(text, out.get(place, 0))
    return out


# ------------------------------------------------------------------------------- inference

def joined(a: list, b: list) -> list:
    """One item for two with the same token.

    Items are [token, optional]; text slots go on with the least and largest hash of their texts and
    of the pages that have them. So one text on several distinct pages shows.
    """
    return [a[0], a[1] or b[1], *[pick(x, y) for pick, x, y in zip((min, max) * 2, a[2:], b[2:])]]


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """A wrapper that matches what either of the two matches, or their common items and ``CUT`` if it gets too long."""
    ours, theirs = [x[0] for x in wrapper], [x[0] for x in other]
    if ours == theirs:
        return list(map(joined, wrapper, other))
    out = []
    for what, a, b, c, d in SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes():
        if what == "equal":
            out += map(joined, wrapper[a:b], other[c:d])
        else:
            out += [[x[0], True, *x[2:]] for x in wrapper[a:b] + other[c:d]]
    out = fold_optional(out)
    return out if len(out) <= LONGEST else [[CUT, False], *[x for x in out if not x[1] and x[0] != CUT]]


def fold_optional(wrapper: list[list]) -> list[list]:
    """Merge neighbouring optional groups that repeat each other."""
    out: list[list] = []
    for item in wrapper:
        out.append(item)
        for n in range(1, min(20, len(out) // 2) + 1):
            last, before = out[-n:], out[-2 * n:-n]
            if [x[0] for x in last] == [x[0] for x in before] and any(x[1] for x in last + before):
                merged = list(map(joined, before, last))
                out[-2 * n:] = [[m[0], x[1] and y[1], *m[2:]] for m, x, y in zip(merged, before, last)]
                break
    return out


def _streams(batches):
    """A wrapper for each distinct stream of a template that a task meets."""
    known: dict[tuple[str, int, tuple], list] = {}

    def rows():
        hosts, templates, streams = zip(*known)
        return pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(templates, pa.int64()),
             pa.array([xxh3_64_intdigest("\n".join(x)) >> 1 for x in streams], pa.int64()),
             pa.array(map(json.dumps, known.values()), pa.string())],
            names=["host", "template", "stream", "wrapper"])

    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            stream, texts, _ = read_page(html.as_py())
            page = xxh3_64_intdigest("\n".join(text for k, text in texts if shown(stream[k])))
            found = digests(texts)
            wrapper = [[x, False, *([found[k]] * 2 + [page] * 2 if k in found else [])]
                       for k, x in enumerate(stream)]
            key = host, template_of(stream), tuple(stream)
            known[key] = align(known[key], wrapper) if key in known else wrapper
            if len(known) == HELD:
                yield rows()
                known.clear()
    if known:
        yield rows()


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for those in ``rows``."""
    same: dict[tuple, list] = {}
    for wrapper in map(json.loads, rows["wrapper"]):
        key = tuple(x[0] for x in wrapper)
        same[key] = align(same[key], wrapper) if key in same else wrapper
    return rows.iloc[:1].assign(wrapper=json.dumps(reduce(align, [same[key] for key in sorted(same)])))


def _finish(rows: pd.DataFrame) -> pd.DataFrame:
    """The last wrapper of a template as [token, hash of the text it repeats], if it repeats any or was cut."""
    merged = _merge(rows)
    wrapper = [[x[0], x[2] if x[2:] and x[2] == x[3] and x[4] != x[5] else None]
               for x in json.loads(merged["wrapper"].iloc[0])]
    return merged.assign(wrapper=json.dumps(wrapper))[[
        any(text is not None or token == CUT for token, text in wrapper)]]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``wrapper`` (JSON) of the templates in ``pages`` that repeat a text or were cut.

    Pages never meet in one task; only distinct streams do, and those of one template in small groups.
    """
    kind = "host string, template long, stream long, wrapper string"
    found = pages.select(host_of("url"), "html").mapInArrow(_streams, kind)
    for n in GROUPS:
        found = found.groupBy("host", "template", F.col("stream") % n).applyInPandas(
            _finish if n == 1 else _merge, kind)
    return found.drop("stream")


# ------------------------------------------------------------------------------- extraction

@lru_cache(maxsize=4096)
def repeated(wrapper: str, stream: str) -> dict[int, int | None]:
    """The places of ``stream`` that its wrapper matches, with the hash of the text that it repeats there, if any."""
    items = json.loads(wrapper)
    matcher = SequenceMatcher(None, [x for x, _ in items], json.loads(stream), autojunk=False)
    return {b + k: items[a + k][1] for a, b, n in matcher.get_matching_blocks() for k in range(n)}


def repeated_marks(rows: DataFrame, cut: DataFrame) -> DataFrame:
    """For the pages of the templates ``cut``: the marks (region and text) that other pages of the template have too."""
    template = ["page_host", "page_template"]
    marks = stored(rows.join(cut, template).select(*template, "page", F.explode("marks").alias("mark")).distinct(),
                   "region-texts")
    several = marks.groupBy(*template, "mark").agg((F.min("page") != F.max("page")).alias("several")).where("several")
    return marks.join(several, [*template, "mark"]).groupBy(*template, "page").agg(
        F.collect_list("mark").alias("again"))


def main_region(regions: list[tuple[int, ...]], sizes: list[int], own: list[bool]) -> tuple[int, ...]:
    """The innermost region that holds more than half of the page's text, and of its own text alone."""
    whole, mine = sum(sizes), sum(n for n, here in zip(sizes, own) if here)
    depth, region = 0, ()
    while True:
        inner, inner_own = Counter(), Counter()
        for numbers, size, here in zip(regions, sizes, own):
            if numbers[:depth] == region and len(numbers) > depth:
                inner[numbers[depth]] += size
                inner_own[numbers[depth]] += size * here
        largest = max(inner, key=inner.get, default=None)
        if largest is None or 2 * inner[largest] <= whole or 2 * inner_own[largest] <= mine:
            return region
        region, depth = (*region, largest), depth + 1


def content(texts: list[tuple[int, str]], regions: list[tuple[int, ...]], in_article: list[bool],
            fixed: dict[int, int]) -> str:
    """The content among the texts that may be any, joined by one space.

    ``fixed`` has the texts that the template repeats. Where a page has no other, all texts count as its own.
    """
    again = {place for place, text in digests(texts).items() if fixed.get(place) == text}
    own = [place not in again for place, _ in texts]
    if not any(own):
        own = [True] * len(texts)
    main = main_region(regions, [len(text) for _, text in texts], own)
    inside = [numbers[:len(main)] == main for numbers in regions]
    if any(inside) and all(article for article, here in zip(in_article, inside) if here):
        chosen = in_article
    else:
        chosen = [mine or here for mine, here in zip(own, inside)]
    return " ".join(text for (_, text), keep in zip(texts, chosen) if keep)


def _candidates(batches):
    """Pages with their template, stream, and the texts that may be content."""
    for batch in batches:
        templates, streams, places, texts, regions, articles, pages, marks = [], [], [], [], [], [], [], []
        for html in batch.column("html"):
            stream, found, numbers = read_page(html.as_py())
            seen = [i for i, (k, _) in enumerate(found) if shown(stream[k])]
            templates.append(template_of(stream))
            streams.append(json.dumps(stream))
            places.append([found[i][0] for i in seen])
            texts.append([found[i][1] for i in seen])
            regions.append([numbers[i] for i in seen])
            pages.append(xxh3_64_intdigest("\n".join(texts[-1])) >> 1)
            hashes = digests(found)
            marks.append([xxh3_64_intdigest(stream[k], hashes[k]) >> 1 for k in places[-1]])
            articles.append([any(part in ARTICLE for part in stream[found[i][0]].split("/")) for i in seen])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("page_host"),
             pa.array(templates, pa.int64()), pa.array(streams, pa.string()),
             pa.array(places, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string())),
             pa.array(regions, pa.list_(pa.list_(pa.int32()))), pa.array(articles, pa.list_(pa.bool_())),
             pa.array(pages, pa.int64()), pa.array(marks, pa.list_(pa.int64()))],
            names=["page_id", "url", "page_host", "page_template", "stream", "places", "texts", "regions", "articles",
                   "page", "marks"])


def _choose(batches):
    for batch in batches:
        texts = []
        for wrapper, stream, places, found, regions, articles, marks, again in zip(*map(
                batch.column, ("wrapper", "stream", "places", "texts", "regions", "articles", "marks", "again"))):
            wrapper, again = wrapper.as_py(), set(again.as_py() or ())
            fixed = repeated(wrapper, stream.as_py()) if wrapper else {}
            shown_texts = list(zip(places.as_py(), found.as_py()))
            if again:
                hashes = digests(shown_texts)
                fixed = {k: hashes[k] for (k, _), mark in zip(shown_texts, marks.as_py()) if mark in again} | fixed
            texts.append(content(shown_texts, list(map(tuple, regions.as_py())), articles.as_py(), fixed))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points). A null html is an empty page
    with an empty text. Pages without a readable host count as one host. Repeated rows come back as often
    as given; extra columns are ignored; an empty table gives an empty result. Spark broadcasts the
    wrappers when the stored table is small enough, and joins by host and template otherwise.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    wrappers = stored(infer_wrappers(pages), "wrappers")
    rows = pages.select("page_id", "url", "html", host_of("url").alias("page_host")).mapInArrow(
        _candidates, f"page_id {kind}, url string, page_host string, page_template long, stream string, "
                     "places array<int>, texts array<string>, regions array<array<int>>, articles array<boolean>, "
                     "page long, marks array<long>")
    cut = wrappers.where(F.col("wrapper").contains(json.dumps(CUT))).select(
        F.col("host").alias("page_host"), F.col("template").alias("page_template"))
    if cut.isEmpty():
        rows = rows.withColumn("again", F.lit(None).cast("array<long>"))
    else:
        rows = rows.join(repeated_marks(rows, cut), ["page_host", "page_template", "page"], "left")
    return rows.join(wrappers, (F.col("page_host") == F.col("host")) & (
        F.col("page_template") == F.col("template")), "left").select(
        "page_id", "url", "wrapper", "stream", "places", "texts", "regions", "articles", "marks", "again").mapInArrow(
        _choose, f"page_id {kind}, url string, text string, n_chars long")
