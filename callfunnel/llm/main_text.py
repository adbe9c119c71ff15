"""The main text of web pages, found with a style tree for each site.

Pages of one site come from a few templates.  Merging their element trees shows, for every
branch, how varied its contents and its inner structure are from page to page.  Menus, adverts
and footers repeat and have low entropy; articles don't.  What an element is for by its tag or class
weighs in, which matters for reader comments, that differ everywhere, and for sites of few pages.
Branches of low importance are cut from each page.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfunnel.llm.tables import ship_package, stored, whole

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
             "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose text no reader sees as such.
HIDDEN = set("audio button canvas head iframe map noscript object script select style svg "
             "template textarea title video".split())
# Elements that stand beside the main text, and words in class, id or role that say the same.
ASIDE = set("aside dialog fieldset footer form menu nav".split())
MARKS = re.compile(
    r"(?<![a-z])(ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumb|breadcrumbs|"
    r"comment|comments|consent|contentinfo|cookie|cookies|disclaimer|discussion|footer|form|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|popup|promo|related|"
    r"share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|widget)(?![a-z])", re.I)
MAIN = {"html", "body", "main", "article"}
MAIN_BRANCH = re.compile(r"/(article|main)\b")
BESIDE = "!"  # ends the label of an element that stands beside the main text
# Elements this deep join the branch above, those that tell what they are for at twice the depth.
DEEPEST = 24
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Blocks(HTMLParser):
    """The blocks of text in a page, each with the branch of elements that it hangs on."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.styles: Counter = Counter()  # of each branch: the elements right below, in order
        self.open: list[tuple[str, str, bool]] = []  # tag, branch, whether it is hidden
        self.tags: Counter = Counter()  # of the open elements
        self.below: list[list[str]] = [[]]
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        while self.open:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.text.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            self._close_before(tag)
        _, branch, hidden = self.open[-1] if self.open else ("", "", False)
        if tag not in INLINE:
            label = self._label(tag, {k: (v or "").lower() for k, v in attrs}, branch)
            self.below[-1].append(label)
            depth = branch.count("/")
            if depth < DEEPEST or depth < 2 * DEEPEST and (
                    tag in MAIN and not MAIN_BRANCH.search(branch)
                    or label.endswith(BESIDE) and not branch.endswith(BESIDE)):
                branch = f"{branch}/{label}"
        self.open.append((tag, branch, hidden or tag in HIDDEN))
        self.tags[tag] += 1
        self.below.append([])

    def _label(self, tag: str, attrs: dict[str, str], branch: str) -> str:
        """The tag with words of its class, id and role.

        Ids of elements beside the main text may differ for every reader comment, so they only count
        without a class.  Further in, words count only if they mark such elements.  Otherwise a site
        would never run out of branches.
        """
        classes, own = (" ".join(attrs.get(k, "") for k in names)
                        for names in (("class", "role"), ("id",)))
        marks = MARKS.findall(f"{classes} {own}")
        beside = tag not in MAIN and (tag in ASIDE or bool(marks)
                                      or tag == "header" and not MAIN_BRANCH.search(branch))
        if BESIDE in branch:
            words = marks
        else:
            words = re.findall("[a-z]+", classes.strip() or own if beside else f"{classes} {own}")
        return ".".join([tag, *sorted(words)[:4]]) + BESIDE * beside

    def _close_before(self, tag: str) -> None:
        """Close the elements whose end tag may be missing."""
        ends = CLOSES.get(tag, set())
        for n in range(len(self.open) - 1, -1, -1):
            name = self.open[n][0]
            if name == "p" or name in ends:
                while len(self.open) > n:
                    self._pop()
            elif name not in INLINE:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, branch, _ = self.open.pop()
        self.tags[tag] -= 1
        below = self.below.pop()
        if tag not in INLINE and below:
            self.styles[branch, zlib.crc32(" ".join(below).encode())] += 1
        elif tag in INLINE:
            self.below[-1] += below
        return tag

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else "", text))
        self.text = []


def _branches(branch: str) -> Iterator[str]:
    """The branch and all that it grows from."""
    while branch:
        yield branch
        branch = branch.rpartition("/")[0]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's features: the branch, hash and length of each, those of texts first."""
    for batch in batches:
        found: dict[tuple[str, int], tuple[str, bytes, bytes]] = {}
        keys = zip(batch.column("site").to_pylist(), batch.column("copy").to_pylist())
        for key, html in zip(keys, batch.column("html")):
            if key not in found:
                page = Blocks(html.as_py())
                content = {(branch, zlib.crc32(text.encode())): len(text)
                           for branch, text in page.blocks}
                features = [*content, *page.styles]
                found[key] = ("\n".join(branch for branch, _ in features),
                              array("q", [x for _, x in features]).tobytes(),
                              array("q", content.values()).tobytes())
        columns = list(zip(*((*key, *x) for key, x in found.items()))) or [()] * 5
        kinds = [pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["site", "copy", "branches", "features", "chars"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a site have each feature of each branch, counted batch by batch."""
    def counted(found: Counter) -> pa.RecordBatch:
        columns = list(zip(*((*x, n) for x, n in found.items()))) or [()] * 6
        kinds = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["site", "branch", "style", "feature", "chars", "pages"])

    for batch in batches:
        found: Counter = Counter()
        for site, branches, features, chars in zip(*(batch.column(c).to_pylist() for c in (
                "site", "branches", "features", "chars"))):
            page, lengths = list(zip(branches.split("\n"), array("q", features))), array("q", chars)
            content = {(b, False, x, n) for (branch, x), n in zip(page, lengths)
                       for b in _branches(branch)}
            content |= {(b, True, x, 0) for b, x in page[len(lengths):]}
            found.update((site, *x) for x in content)
            if len(found) > 500_000:
                yield counted(found)
                found.clear()
        yield counted(found)


def _around_main(branches: set[str]) -> set[str]:
    """The branches of a page that hold its article, which are never cut.

    Comments and teasers can be articles too, so those with the fewest elements beside the main
    text around them count.
    """
    tags = {b: re.split(r"[.!]", b.rpartition("/")[2])[0]
            for branch in branches for b in _branches(branch)}
    mains = {b: f"{b}/".count(BESIDE + "/") for b, tag in tags.items() if tag in ("article", "main")}
    least = min(mains.values(), default=0)
    roots = {b for b, tag in tags.items() if tag in ("html", "body")}
    return roots.union(*(_branches(b) for b, beside in mains.items() if beside == least))


def low_branches(pages: DataFrame, threshold: float = 0.5, prior: int = 20) -> DataFrame:
    """``site`` and ``low``: the branches of its style tree whose importance is low.

    A feature that n of m pages share has entropy log n / log m.  A branch's importance is four
    fifths what its texts lack of full entropy on average, and one fifth how varied its inner
    structure is.  Meaning shifts that without settling it.  An element beside the main text has two
    fifths of it, and up to nine tenths the more of the site's distinct text it holds, as a wrapper
    with a telling name does.  One in an article gains, so that only what nearly all pages repeat
    goes, and not if it is much of the site's distinct text.  The tree of all sites together counts like ``prior`` more pages, so that
    small sites are judged by what is usual elsewhere.  Copies of a page count once for each site.
    """
    distinct = pages.select("site", F.xxhash64("html").alias("copy"), "html").mapInArrow(
        _outlines, "site string, copy long, branches string, features binary, chars binary"
        ).dropDuplicates(["site", "copy"])
    counts = stored(distinct.drop("copy").mapInArrow(
        _features, "site string, branch string, style boolean, feature long, chars long, pages long")
        .groupBy("site", "branch", "style", "feature").agg(
            F.max("chars").alias("chars"), F.sum("pages").alias("pages")))

    def judged(features: DataFrame, *by: str) -> DataFrame:
        most = F.greatest(F.sum(F.when(F.col("style"), F.col("pages"))), F.max("pages"), F.lit(2))
        shared = F.avg(F.when(~F.col("style"), F.log("pages")))
        spread = F.sum(F.when(F.col("style"), F.col("pages") * F.log("pages")))
        styled = F.sum(F.when(F.col("style"), F.col("pages")))
        content = 1 - F.coalesce(shared, F.lit(0.0)) / F.log(most)
        style = F.coalesce((F.log(styled) - spread / styled) / F.log(most), F.lit(0.0))
        return features.groupBy(*by, "branch").agg(
            F.sum("chars").alias("chars"), most.alias("pages"),
            (0.8 * content + 0.2 * style).alias("importance"))

    everywhere = judged(counts.groupBy("branch", "style", "feature")
                        .agg(F.max("chars").alias("chars"), F.sum("pages").alias("pages"))).select(
        "branch", F.col("importance").alias("usual"))
    importance = ((F.col("pages") * F.col("importance") + prior * F.col("usual"))
                  / (F.col("pages") + prior))
    share = F.col("chars") / F.greatest("all_chars", F.lit(1))
    meant = (F.when(F.col("branch").endswith(BESIDE), importance * (0.4 + share / 2))
             .when(F.col("branch").rlike(MAIN_BRANCH.pattern), 0.4 + 0.6 * importance + share)
             .otherwise(importance))
    sites = stored(judged(counts, "site"))
    held = sites.groupBy("site").agg(F.max("chars").alias("all_chars"))
    return (sites.join(everywhere, "branch").join(held, "site").where(meant < threshold)
            .groupBy("site").agg(F.sort_array(F.collect_list("branch")).alias("low")))


def main_text(pages: DataFrame, threshold: float = 0.5, id_col: str = "page_id",
              url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text of every page, one line for each block.

    Character references are decoded and white space within a block is one space.  A null or
    empty page, and one without main text, gives an empty text.  Pages whose address names no
    host form one site; repeated rows and null ids are handled like any other.
    """
    ship_package(pages.sparkSession)
    site = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        site.alias("site"), whole(html_col).alias("html"))
    low = stored(low_branches(rows, threshold))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, low in zip(batch.column("html"), batch.column("low").to_pylist()):
                blocks = Blocks(html.as_py()).blocks
                noise = set(low or ()) - _around_main({branch for branch, _ in blocks})
                found.append("\n".join(text for branch, text in blocks
                                       if noise.isdisjoint(_branches(branch))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                ["page_id", "url", "text"])

    kind = dict(rows.dtypes)["page_id"]
    return rows.join(low, "site", "left").select("page_id", "url", "html", "low").mapInArrow(
        cut, f"page_id {kind}, url string, text string")
