"""Main text of web pages, by paths that a host's pages agree on.

Pages of one host share their templates.  Each page is read into text blocks and the
containers around them.  The smallest container that holds nearly all of its running text is
found first; the page's proposal is the outermost one around it that adds only parts of the same
article, such as its title, lead or a further section.  Its path of tags and classes, with numbers generalised, is a vote.
Spark counts the votes of each host, and every page is read again with the winning paths, so
that pages with little text or much around it are cut where their siblings are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.workspace import new_folder

TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|title|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|[!?/][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

# Elements that hold other blocks; their nesting makes the paths.
CONTAINERS = set("html body main article section div center table tbody ul ol dl figure details".split())
# Elements whose text is a block of its own.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre address hr td figcaption caption thead tfoot summary".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Blocks that belong to the article they stand beside; loose text, lists and tables may be anything.
PARTS = set("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption".split())
# Elements that never hold article text.
ASIDE = set("head nav header footer aside form button dialog menu label fieldset audio video canvas".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
# Words in a class or id that mark what is around an article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|footer\w*|header|masthead|"
    r"cookies?|consent|gdpr|notices?|notification|popup|modal|overlay|comments?|disqus|"
    r"newsletter|subscribe|subscription|signup|login|pagination|pager|widget|skip)(?=$|[\s_-])"
    # These name an article's own parts as well (share-price, related-work), so what follows them must agree.
    r"|(?:^|\s)(?:share|sharing|social|related|recommend\w*|search|side|respond|replies)"
    r"(?:[_-]?(?:bar|box|buttons?|links?|icons?|media|posts?|articles?|stories|items?|list|block|tools?|form|content|pages?|reading|section))*(?=$|\s)",
    re.IGNORECASE,
)


def _attributes(rest: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(rest)} if rest.strip(" /") else {}


def _is_aside(tag: str, own: dict[str, str]) -> bool:
    if tag in ASIDE or "hidden" in own or own.get("aria-hidden") == "true" or own.get("role", "").lower() in ASIDE_ROLES:
        return True
    if tag in ("html", "body", "main", "article"):  # classes there describe the page, except for readers' comments
        return tag == "article" and "comment" in own.get("class", "").lower()
    if re.search(r"display\s*:\s*none", own.get("style", ""), re.IGNORECASE):
        return True
    return bool(ASIDE_NAMES.search(own.get("class", "")) or ASIDE_NAMES.search(own.get("id", "")))


def _step(tag: str, own: dict[str, str]) -> str:
    names = sorted(re.sub(r"\d+", "0", own.get("class", "")).split())
    return ".".join([tag, *names])


class Page:
    """The blocks of one page in order, each with its container, and the containers' paths."""

    def __init__(self, html: str):
        self.paths, self.parents = [""], [-1]
        self.blocks: list[tuple[str, int, int]] = []  # text, container, letters outside links
        self.kinds: list[str] = []  # the element of each block, empty for loose text
        open_tags: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, within an aside
        text: list[str] = []
        outside = links = 0
        kind = ""

        def flush() -> None:
            nonlocal outside
            if text:
                joined = " ".join(unescape("".join(text)).split())
                if joined:
                    self.blocks.append((joined, open_tags[-1][1], outside))
                    self.kinds.append(kind)
                text.clear()
            outside = 0

        def read(piece: str) -> None:
            nonlocal outside
            if piece and not open_tags[-1][2]:
                text.append(piece)
                outside += 0 if links else len(piece)

        at = 0
        for token in TOKEN.finditer(html):
            read(html[at:token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
            if not tag:
                continue
            if tag == "a":
                links = 0 if token["end"] else 1
            if tag == "br" or tag in ("td", "th"):
                read(" ")
            if tag in BLOCKS and tag != "td":
                flush()
                kind = "" if token["end"] else tag
            if token["end"]:
                for depth in range(len(open_tags) - 1, 0, -1):
                    if open_tags[depth][0] == tag:
                        flush()
                        del open_tags[depth:]
                        break
                continue
            if open_tags[-1][0] in ("p", "li") and tag in BLOCKS:
                open_tags.pop()  # an unclosed paragraph ends where the next block begins
            if tag in VOID:
                continue
            own = _attributes(token["rest"])
            _, container, aside = open_tags[-1]
            skipped = aside or _is_aside(tag, own)
            if skipped and not aside:
                flush()
            if tag in CONTAINERS and not skipped:
                self.paths.append(f"{self.paths[container]}/{_step(tag, own)}")
                self.parents.append(container)
                container = len(self.paths) - 1
            if skipped or tag in CONTAINERS:
                open_tags.append((tag, container, skipped))
        read(html[at:])
        flush()

    def proposal(self, share: float = 0.85) -> str | None:
        """The path of the article around the smallest container with at least this share of the page's text outside links."""
        held = [0] * len(self.paths)
        for _, container, letters in self.blocks:
            while container >= 0:
                held[container] += letters
                container = self.parents[container]
        if not held[0]:
            return None
        return self.paths[self._article(max(i for i, letters in enumerate(held) if letters >= share * held[0]))]

    def _article(self, dense: int) -> int:
        """The outermost container around a dense one that adds only parts of its article.

        All that an article element holds is its article.  Elsewhere, sections and figures count, and so
        do headings and paragraphs that are more than links.  A container that adds nothing is not taken.
        """
        tags = [path.rpartition("/")[2].partition(".")[0] for path in self.paths]
        around = [dense]
        while self.parents[around[-1]] >= 0:
            around.append(self.parents[around[-1]])
        meets, counts = list(range(len(tags))), ["parts"] * len(tags)  # where each container joins those around, and what of it counts
        for i in sorted(set(meets) - set(around)):
            parent = self.parents[i]
            meets[i], counts[i] = meets[parent], counts[parent]
            if counts[i] == "parts" and tags[i] != "div":
                counts[i] = "all" if tags[i] in ("section", "figure") else "nothing"
        fits: dict[int, bool] = {}
        for (_, container, letters), kind in zip(self.blocks, self.kinds):
            fit = counts[container] == "all" or counts[container] == "parts" and kind in PARTS and letters > 0
            fits[meets[container]] = fits.get(meets[container], True) and fit
        chosen = max((n for n, i in enumerate(around) if tags[i] == "article"), default=0)
        for n in range(chosen + 1, len(around)):
            if not fits.get(around[n], True):
                break
            chosen = n if around[n] in fits else chosen
        return around[chosen]

    def text(self, winners: list[str]) -> str:
        """Blocks within the first winning path that the page has, or else within its own proposal."""
        present = set(self.paths)
        path = next((p for p in winners if p in present), None)
        inside = [False] * len(self.paths)

        def choose(path: str | None) -> list[str]:
            for i, parent in enumerate(self.parents):
                inside[i] = self.paths[i] == path or parent >= 0 and inside[parent]
            return [text for text, container, _ in self.blocks if inside[container]]

        return "\n\n".join((choose(path) if path is not None else []) or choose(self.proposal()))


def _html(column: str = "html"):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def extract_main_text(pages: DataFrame, least_share: float = 0.1) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Blocks are joined by a blank line; white space inside a block is one space.  Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and readers' comments are left out.
    A host's winning paths are those with at least ``least_share`` of its votes, so there are few
    whatever its number of pages.  Null and empty pages give an empty text; pages without a host
    vote together.  Repeated rows stay, and other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), _html().alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1)).alias("host"))

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [Page(h).proposal() for h in batch["html"]]})

    votes = rows.select("host", "html").mapInPandas(propose, "host string, path string").where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    totals = counted.groupBy("host").agg(F.sum("votes").alias("all"))
    winners = counted.join(totals, "host").where(F.col("votes") >= least_share * F.col("all")).groupBy("host").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False), lambda v: v["path"]).alias("winners"))

    # Written first, so that its size is known: few hosts are broadcast, many are joined by shuffle.
    folder = new_folder(pages.sparkSession, "host-paths")
    winners.write.parquet(folder)
    winners = pages.sparkSession.read.parquet(folder)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [Page(h).text([] if w is None else list(w)) for h, w in zip(batch["html"], batch["winners"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return rows.join(winners, "host", "left").select("page_id", "url", "html", "winners").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
