"""Main text of web pages, by boosted trees over the nodes of the page and a consistent choice.

Each block element is a node.  From its tag, the words in its attributes, its depth, its text
and links, and its siblings, some trees say how likely the article begins with a node, and
others how likely a node inside the article is part of it.  The final choice runs over the
whole page: going down from the root, the article is entered once and left once, so nothing
inside a rejected node comes back.

The trees are trained on pages that this module makes up from common layouts, for which the
right answer is known.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docpulse.llm.boosted_trees import BoostedTrees
from docpulse.llm.tables import read

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL)
ATTRIBUTE = re.compile(r"""(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
ATTRIBUTE_WORD = re.compile(r"[A-ZÀ-Þ]?[a-zß-ÿ]+|[A-ZÀ-Þ]+")
HIDDEN = re.compile(r"""\shidden(?=[\s=>/])|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content has no tags and is no text, up to their end tag or the end of the page.
RAW_TEXT = {"script", "style", "textarea", "title", "iframe"}
# Elements whose content is left out, but that end with their parent at the latest.
NOT_TEXT = {"noscript", "template", "svg", "object", "select", "button", "canvas", "audio", "video"}
# Elements within a line of text; all others are blocks and nodes.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          # Formulas.
          "math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover",
          "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder",
          "munderover", "semantics"}
# Parts of formulas that are apart from what is around them; their tags separate words.
APART = {"annotation", "annotation-xml", "mlabeledtr", "mtable", "mtd", "mtr"}
# Elements without content; these separate words.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A start tag of the key ends an open element of the value; other blocks end an open paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "main", "blockquote"}
ENDS_OR_KEEPS = SCOPES.union(*ENDS.values())
TAG_KINDS = {name: kind for kind, names in enumerate((
    ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset", "dialog"), ("article", "main"),
    ("section", "div"), ("p", "blockquote", "pre", "figure", "figcaption"), ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "dl", "li", "dt", "dd"), ("table", "tbody", "thead", "tr", "td", "th")), 1) for name in names}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: list[str]
    hidden: bool = False
    text: int = 0
    links: int = 0
    marks: int = 0
    below: int = 0
    # The nearest node from the parent upwards that a start tag can end or that keeps it from doing so.
    bound: int = 0
    children: list[int] = field(default_factory=list)


def raw_text_end(page: str, name: str, position: int) -> int:
    """Where the raw text that begins at ``position`` is over, with its end tag."""
    end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, position)
    return end.end() if end else len(page)


def text_goes_on(page: str) -> dict[int, int]:
    """For the end of each start tag of ``NOT_TEXT``, the position from which text counts again.

    That is after the end tag.  If there is none inside the parent, only what comes before the
    next block or the end of the parent is left out.
    """
    goes_on, unsettled, position = {}, [], 0
    elements, depth = [], Counter()
    while tag := TAG.search(page, position):
        position, name = tag.end(), (tag[2] or "").lower()
        if not name or name in VOID or name in INLINE or name in APART:
            continue
        if name in TAG_KINDS or name == "body":
            for begin in unsettled:
                goes_on.setdefault(begin, tag.start())
            unsettled.clear()
        if tag[1]:
            while depth[name]:
                last, begin = elements.pop()
                depth[last] -= 1
                if last == name:
                    if name in NOT_TEXT:
                        goes_on[begin] = position
                    break
                if last in NOT_TEXT:
                    goes_on.setdefault(begin, tag.start())
        elif tag[3].endswith("/>") and name in NOT_TEXT | RAW_TEXT:
            continue
        elif name in RAW_TEXT:
            position = raw_text_end(page, name, position)
        else:
            elements.append((name, position))
            depth[name] += 1
            if name in NOT_TEXT:
                unsettled.append(position)
    return goes_on


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The nodes of a page, parents first, and its blocks of text with the node of each."""
    nodes, blocks = [Node("#page", -1, 0, [])], []
    at, in_link, parts, position = 0, False, [], 0
    goes_on, is_open = None, Counter()

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((at, text))
                nodes[at].text += len(text)
                nodes[at].marks += sum(map(text.count, ".,;:!?"))
            parts.clear()

    def end_node(last: int) -> int:
        """End the open nodes up to ``last``; returns its parent."""
        k = at
        while k >= last:
            is_open[nodes[k].tag] -= 1
            k = nodes[k].parent
        return k

    while position < len(page):
        tag = TAG.search(page, position)
        piece = page[position:tag.start() if tag else len(page)]
        if piece:
            parts.append(piece)
            nodes[at].links += len(piece) * in_link
        if not tag:
            break
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in VOID:
            if name == "hr":
                end_block()
            elif name != "wbr":
                parts.append(" ")
        elif name in INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name == "mn" and not tag[1] and parts and parts[-1][-1:].isdigit():
                parts.append(" ")  # 1/2 is not 12
        elif name in APART:
            parts.append(" ")
        elif name in RAW_TEXT or name in NOT_TEXT:
            if not tag[1] and not tag[3].endswith("/>"):
                if name in RAW_TEXT:
                    position = raw_text_end(page, name, position)
                else:
                    goes_on = text_goes_on(page) if goes_on is None else goes_on
                    position = goes_on.get(position, len(page))
            parts.append(" ")
        else:
            end_block()
            in_link = False
            if tag[1]:
                if is_open[name]:
                    up = at
                    while nodes[up].tag != name:
                        up = nodes[up].parent
                    at = end_node(up)
            else:
                if nodes[at].tag == "p" or nodes[at].tag[0] == "h" and nodes[at].tag[1:].isdigit():
                    at = end_node(at)
                ended, last = ENDS.get(name, ()), 0
                up = (at if nodes[at].tag in ENDS_OR_KEEPS else nodes[at].bound) if ended else 0
                while up > 0 and nodes[up].tag not in SCOPES:
                    last = up if nodes[up].tag in ended else last
                    up = nodes[up].bound
                if last:
                    at = end_node(last)
                values = " ".join(m[1] for m in ATTRIBUTE.finditer(tag[3])) if "=" in tag[3] else ""
                nodes.append(Node(name, at, nodes[at].depth + 1, [w.lower() for w in ATTRIBUTE_WORD.findall(values)],
                                  bool(HIDDEN.search(tag[3])),
                                  bound=at if nodes[at].tag in ENDS_OR_KEEPS else nodes[at].bound))
                is_open[name] += 1
                nodes[at].children.append(len(nodes) - 1)
                at = len(nodes) - 1
    end_block()
    return nodes, blocks


def features(nodes: list[Node], leaning: dict[str, float]) -> np.ndarray:
    """A row of numbers for each node.  ``leaning`` says what a word in an attribute, or a tag, speaks for."""
    for node in nodes:
        node.below = 1
    totals = [[n.text, n.links, n.marks] for n in nodes]
    for k in range(len(nodes) - 1, 0, -1):
        up = nodes[k].parent
        nodes[up].below += nodes[k].below
        for j in range(3):
            totals[up][j] += totals[k][j]
    whole = totals[0][0] + 1
    largest = [max((totals[c][0] for c in n.children), default=0) for n in nodes]
    rows, above = [], []
    for k, node in enumerate(nodes):
        own = [leaning[w] for w in (*node.words, f"<{node.tag}>") if w in leaning] or [0.0]
        up = max(node.parent, 0)
        worst, best = above[up] if k else (0.0, 0.0)
        above.append((min(worst, *own), max(best, *own)))
        siblings = nodes[up].children if k else [0]
        text, links, marks = totals[k]
        first = TAG_KINDS.get(nodes[node.children[0]].tag, 0) if node.children else -1
        rows.append((
            TAG_KINDS.get(node.tag, 0), TAG_KINDS.get(nodes[up].tag, 0), min(own), max(own), worst, best,
            node.depth, len(siblings), text, links / (text + 1), marks / (text + 1), text / node.below,
            text / whole, text / (totals[up][0] + 1), node.below, len(node.children), node.text / (text + 1),
            totals[up][1] / (totals[up][0] + 1), float(node.hidden),
            first, text / (largest[up] + 1)))
    return np.array(rows, np.float64)


def choose(nodes: list[Node], enters: np.ndarray, stays: np.ndarray) -> list[bool]:
    """Whether each node is part of the article, so that the choices agree along every path.

    A node is before the article, inside it, or in a part that the article leaves out.  A
    child of a node before the article may enter it, with log odds ``enters``; a child of a node
    inside may stay, with log odds ``stays``; what has left stays out.  The most likely of all
    such choices is taken.
    """
    enter, pass_by, stay, leave = (-np.logaddexp(0, x) for x in (-enters, enters, -stays, stays))
    enter, pass_by, stay, leave = enter.tolist(), pass_by.tolist(), stay.tolist(), leave.tolist()
    # The log likelihood of the best choices below a node that is before the article or inside.
    before, inside = [0.0] * len(nodes), [0.0] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        up = nodes[k].parent
        before[up] += max(pass_by[k] + before[k], enter[k] + inside[k])
        inside[up] += max(leave[k], stay[k] + inside[k])
    chosen, entered = [False] * len(nodes), [False] * len(nodes)
    for k, node in enumerate(nodes):
        if k == 0 or not entered[node.parent]:
            chosen[k] = entered[k] = enter[k] + inside[k] > pass_by[k] + before[k]
        else:
            entered[k], chosen[k] = True, chosen[node.parent] and stay[k] + inside[k] > leave[k]
    return chosen


@dataclass
class Extractor:
    leaning: dict[str, float]
    enters: BoostedTrees
    stays: BoostedTrees

    def __call__(self, pages: list[str]) -> list[str]:
        """The main text of each page: its blocks in order, with an empty line between them."""
        parsed = [parse(p) for p in pages]
        rows = [features(nodes, self.leaning) for nodes, _ in parsed]
        every, ends = np.concatenate(rows), np.cumsum([*map(len, rows)])[:-1]
        enters, stays = (np.split(trees.log_odds(every), ends) for trees in (self.enters, self.stays))
        texts = []
        for (nodes, blocks), *odds in zip(parsed, enters, stays):
            chosen = choose(nodes, *odds)
            texts.append("\n\n".join(text for at, text in blocks if chosen[at]))
        return texts


# Made-up layouts for training: names that sites give to parts that are not the article, in several languages ...
ASIDE_NAMES = {
    "nav": "nav navbar navigation menu topnav breadcrumb breadcrumbs pagination pager toc skip links tabs "
           "menü navigationsleiste hauptmenü menu navegación navegacion navigazione navegação",
    "header": "header masthead banner topbar site logo branding kopfzeile kopf entête entete cabecera encabezado testata cabeçalho",
    "footer": "footer bottom copyright legal colophon imprint fußzeile fusszeile fuss impressum pied pie rodapé",
    "aside": "sidebar aside widget related recommended popular trending more teaser promo rail secondary tags archive "
             "seitenleiste randspalte empfehlungen verwandte barre latérale laterale lateral relacionados correlati",
    "div": "ad ads advert advertisement sponsored sponsor banner promo cookie consent notice alert gdpr popup modal "
           "overlay newsletter subscribe signup share sharing social follow paywall toolbar disclaimer "
           "werbung anzeige hinweis teilen publicité publicite partager publicidad anuncio aviso compartir pubblicità",
    "form": "form search login contact subscribe newsletter feedback poll survey "
            "suche anmeldung kontakt recherche connexion buscar búsqueda contacto cerca",
    "section": "comments comment replies reply discussion respond disqus reactions thread reader responses "
               "kommentare kommentar leserbriefe meinungen commentaires commentaire avis comentarios comentario opiniones commenti comentários",
}
# ... to the article ...
ARTICLE_NAMES = ("article post entry content story main body text page single hentry blog news prose markdown document "
                 "artikel beitrag inhalt contenu texte artículo articulo contenido noticia articolo contenuto conteúdo")
# ... and to parts of it.
PART_NAMES = ("section chapter paragraph block infobox note notes footnotes references sources bibliography quellen literatur "
              "fuentes figure caption gallery quote summary abstract intro lead message example facts table wikitable")
# Elements that stand anywhere, so that their names speak for nothing.
PLAIN_TAGS = {f"<{name}>" for name in "#page html head body div p h1 h2 h3 ul ol li table tr td label".split()}
TRAINING_PAGES = 1000
LETTERS = np.frombuffer(b"aeiounrstl", np.uint8)


def training_page(random: np.random.Generator) -> str:
    """A page with a random layout; every text in the article, and no other, begins with ``+``."""
    def pick(names: str | list[str]) -> str:
        names = names.split() if isinstance(names, str) else names
        return names[random.integers(len(names))]

    def words(low: int, high: int) -> str:
        ends = random.integers(2, 9, random.integers(low, high)).cumsum()
        letters = LETTERS[random.integers(0, len(LETTERS), ends[-1])].tobytes().decode()
        said = [letters[a:b] for a, b in zip([0, *ends], ends)]
        return " ".join(w + "," * (w[0] == "u") for w in said).capitalize() + pick([".", ".", "!", "", "?"])

    def linked(low: int, high: int) -> str:
        return f'<a href="/x">{words(low, high)}</a>'

    def named(names: str, chance: float = 0.9) -> str:
        name = pick(names) + (pick(["-", "_", " "]) + pick(["box", "area", "wrapper", "list", "item", "inner", pick(names)])
                              if random.random() < 0.4 else "")
        return f' {pick(["class", "class", "id"])}="{name}"' if random.random() < chance else ""

    def aside(kind: str) -> str:
        plain = kind in ("nav", "header", "footer", "aside", "form")
        tag = kind if plain and random.random() < 0.6 else pick(["div", "div", "section", "ul" if kind == "nav" else "div"])
        attributes = named(ASIDE_NAMES[kind], 0.4 if tag == kind and plain else 1)
        if random.random() < 0.02:  # a name that says nothing
            attributes = f' class="{"".join(random.choice(list("bcdfgkmpvz"), 7))}"'
        style = random.random()
        if kind == "nav" or style < 0.25:
            longest = 4 if kind == "nav" else 12
            inner = "".join(f"<li>{linked(1, longest)}</li>" for _ in range(random.integers(2, 9)))
            inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
        elif style < 0.5:
            inner = words(2, 25)
        elif kind == "form":
            inner = f"<p>{words(2, 12)}</p><label>{words(1, 3)}</label><input name='q'><button>Go</button>"
        else:
            inner = "".join(f"<{t}>{words(2, 60 if kind == 'section' else 25)}</{t}>"
                            for t in random.choice(["p", "p", "h3", "div"], random.integers(1, 7)))
        return f"<{tag}{attributes}>{inner}</{tag}>"

    def text(low: int, high: int) -> str:
        """Words of the article, in some cases with links or as one."""
        style = random.random()
        if style < 0.7:
            return f"+{words(low, high)}"
        if style < 0.8:
            return f'<a href="/x">+{words(low, high)}</a>'
        if style < 0.9:
            return f'<a href="/x">+{words(1, 6)}</a> {words(low, high)}'
        return f"+{words(low, high)} " + " ".join(f"{linked(1, 5)} {words(1, 6)}" for _ in range(random.integers(1, 5)))

    def items(tag: str) -> str:
        """A list; in some cases all its items are links, as in a list of sources."""
        only_links = random.random() < 0.4
        return f"<{tag}>" + "".join(
            f'<li><a href="/x">+{words(1, 15)}</a>{pick(["", "", words(1, 5)])}</li>' if only_links else f"<li>{text(1, 15)}</li>"
            for _ in range(random.integers(1, 9))) + f"</{tag}>"

    def table() -> str:
        columns, only_links = random.integers(1, 4), random.random() < 0.3
        cell = lambda: f'<td><a href="/x">+{words(1, 4)}</a></td>' if only_links else f"<td>{text(1, 5)}</td>"
        return "<table>" + "".join(f"<tr>{''.join(cell() for _ in range(columns))}</tr>"
                                   for _ in range(random.integers(1, 6))) + "</table>"

    def block() -> str:
        style = random.random()
        if style < 0.57:
            return f"<p>{text(1, 90)}</p>"
        if style < 0.64:
            return f"<h2>+{words(1, 9)}</h2>"
        if style < 0.73:
            return items(pick(["ul", "ul", "ol"]))
        if style < 0.76:
            return f"<blockquote><p>{text(4, 40)}</p></blockquote>"
        if style < 0.82:
            return table()
        if style < 0.84:
            return f"<div>{text(8, 60)}</div>"
        if style < 0.87:  # the heading of a section
            name = pick(PART_NAMES + " " + ARTICLE_NAMES) + pick(["-", "_"]) + pick("header title heading head")
            return f'<div class="{name}"><h2>+{words(1, 9)}</h2></div>'
        tag = pick(["div", "div", "section", "figure", "aside", "aside"])
        inner = "".join(pick([f"<p>{text(1, 40)}</p>", f"<h3>+{words(1, 6)}</h3>", items("ul"), table()])
                        for _ in range(random.integers(1, 4)))
        return f"<{tag}{named(PART_NAMES, 1)}>{pick([inner, inner, text(2, 40)])}</{tag}>"

    def some_asides(most: int, kinds: list[str]) -> list[str]:
        return [aside(pick(kinds)) for _ in range(random.integers(0, most + 1))]

    inner = [block() for _ in range(random.integers(1, 14))]
    for part in some_asides(2, ["div", "aside", "section", "form", "nav"]):
        inner.insert(int(random.integers(1, len(inner) + 1)), part)
    title = f"<h1>+{words(2, 12)}</h1>"
    inner.insert(0, f"<header>{title}</header>" if random.random() < 0.15 else title)
    if random.random() < 0.1:  # no element around the article, or nothing else at all
        bare = "".join(inner)
        return bare if random.random() < 0.3 else f"<html><body>{''.join(some_asides(2, ['nav', 'header']))}{bare}</body></html>"
    tag = pick(["article", "article", "main", "div", "div", "section"])
    article = f"<{tag}{named(ARTICLE_NAMES, 1 if tag in ('div', 'section') else 0.5)}>{''.join(inner)}</{tag}>"
    parts = [*some_asides(3, ["nav", "header", "div", "form"]), article,
             *some_asides(4, ["aside", "section", "footer", "div", "form", "nav", "footer"])]
    if random.random() < 0.4:
        wrapper = pick(["main", "div", "div"])
        parts = [parts[0], f'<{wrapper}{named("container wrapper page layout content main row")}>', *parts[1:], f"</{wrapper}>"]
    return f"<html><head><title>x</title></head><body>{''.join(parts)}</body></html>"


@functools.lru_cache(maxsize=1)
def trained_extractor() -> Extractor:
    """An extractor trained on ``TRAINING_PAGES`` made-up pages, the same each time."""
    random = np.random.default_rng(3)
    parsed = [parse(training_page(random)) for _ in range(TRAINING_PAGES)]
    labels, seen = [], {}
    for nodes, blocks in parsed:
        inside, outside = [0] * len(nodes), [0] * len(nodes)
        for at, text in blocks:
            (inside if text[0] == "+" else outside)[at] += 1
        for k in range(len(nodes) - 1, 0, -1):
            inside[nodes[k].parent] += inside[k]
            outside[nodes[k].parent] += outside[k]
        # The article is the lowest node that holds all of it; parts without any of it are not in it.
        total = inside[0]
        root = max(k for k in range(len(nodes)) if inside[k] == total)
        label = [False] * len(nodes)
        for k, node in enumerate(nodes):
            label[k] = k == root or k > 0 and label[node.parent] and inside[k] > 0
            # The first word of a name says what it is; "header" is another thing in "section-header".
            for word in {*node.words[:1], f"<{node.tag}>"} - PLAIN_TAGS:
                seen.setdefault(word, [0, 0])[label[k]] += 1
        labels.append(label)
    # A word seen only now and then says nothing, like one never seen.
    leaning = {w: float(np.log((yes + 0.5) / (no + 0.5))) for w, (no, yes) in seen.items() if yes + no > 4}
    rows = np.concatenate([features(nodes, leaning) for nodes, _ in parsed])
    chosen = np.concatenate(labels).astype(np.float64)
    inside = np.concatenate([[k > 0 and label[n.parent] for k, n in enumerate(nodes)] for (nodes, _), label in zip(parsed, labels)])
    return Extractor(leaning, *(BoostedTrees().fit(rows[part], chosen[part]) for part in (~inside, inside)))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      extractor: Extractor | None = None) -> DataFrame:
    """The columns ``keep`` of each row of ``pages``, with ``text`` and its length ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by an empty line.  A null or empty page, and one without an article, has an
    empty text.  Repeated rows give a row each; columns not in ``keep`` are not read.
    """
    extractor = extractor or trained_extractor()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                raw = part.column(part.num_columns - 1).cast(pa.binary()).to_pylist()
                texts = extractor([(x or b"").decode("utf-8", "replace") for x in raw])
                yield pa.RecordBatch.from_pydict({
                    **{name: part.column(k) for k, name in enumerate(keep)},
                    "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.select(*keep, html_col)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(run, schema + "text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, root, "pages"))
