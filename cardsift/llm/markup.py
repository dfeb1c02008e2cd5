"""Parse an HTML page into an outline: a tree of block elements and the text each one contains."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by structural role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    """p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption details summary
    table caption thead tbody tfoot tr th td""".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset menu dialog center".split()
)
BOILERPLATE_TAGS = frozenset("header footer nav aside form menu dialog".split())
IGNORED_TAGS = frozenset(
    "button select datalist svg template object canvas audio video".split()
)
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"

# A start tag implicitly closes an open element in the first set, unless one in the second set is nested between them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role attribute that indicate boilerplate around an article.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related recommended
    cookie cookies consent gdpr notice alert popup modal dialog
    ad ads advert adverts advertisement advertising sponsor sponsored promo werbung anzeige publicite publicidad
    newsletter subscribe signup login search share sharing social
    comment comments reply replies respond disqus kommentare commentaires comentarios""".split()
)
HEADER_WORDS = frozenset({"header"})
ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})

# Element roles derived from the markup. FURNITURE is boilerplate; UNREAD is hidden or ignored content.
PLAIN, ARTICLE, MAIN, HEADER, FURNITURE, UNREAD = range(6)

_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<raw>{RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)-\S+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label and role. The label is stable across pages that share a template."""
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if re.fullmatch("h[1-6]", tag):
        # Heading ids are usually generated from the heading text.
        attr_values.pop("id", None)
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    )
    label = ".".join([tag, *re.sub("[0-9]{3,}", "", names).split()])
    name_parts = {word.lower() for word in _NAME_PART_PATTERN.findall(names)}
    boilerplate_matches = name_parts & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    if name_parts & ARTICLE_WORDS:
        boilerplate_matches -= HEADER_WORDS
    if (
        tag in IGNORED_TAGS
        or "hidden" in attr_values
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    ):
        return label, UNREAD
    if tag == "main" or attr_values.get("role") == "main":
        return label, MAIN
    if boilerplate_matches:
        return label, HEADER if boilerplate_matches == HEADER_WORDS else FURNITURE
    return label, ARTICLE if "article" in (tag, attr_values.get("role")) else PLAIN


@dataclass
class Outline:
    """A page's elements in document order, so parents precede their children. Element 0 is the root.

    ``texts`` holds the decoded text nodes in document order, with a space at each block boundary, and ``owners`` the
    index of each node's element. ``linked`` counts the link characters in each element's direct text.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    labels: list[str] = field(default_factory=lambda: ["body"])
    roles: list[int] = field(default_factory=lambda: [PLAIN])
    linked: list[int] = field(default_factory=lambda: [0])
    owners: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


class _OutlineParser:
    """Builds the outline of one page, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self):
        self.outline = Outline()
        self.open, self.open_tags = [(0, "")], Counter()
        self.gap, self.in_link = "", False

    def text(self, raw: str) -> None:
        if raw.isspace():
            self.gap = " "
            return
        owner, text = self.open[-1][0], (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self.outline.owners.append(owner)
        self.outline.texts.append(self.gap + text)
        self.outline.linked[owner] += len(text.strip()) if self.in_link else 0
        self.gap = ""

    def start(self, tag: str, label: str, role: int) -> None:
        if role == FURNITURE and self.open_tags["pre"]:
            # Syntax highlighting uses classes such as "comment", which do not indicate boilerplate here.
            role = PLAIN
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self.end("p")
            tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
            if any(self.open_tags[name] for name in tags_to_close):
                nearest = next(
                    name
                    for _, name in reversed(self.open)
                    if name in tags_to_close or name in scope_tags
                )
                if nearest in tags_to_close:
                    self.end(nearest)
        elif role == PLAIN and not self.open_tags[tag]:
            return
        outline = self.outline
        outline.parents.append(self.open[-1][0])
        outline.labels.append(label)
        outline.roles.append(role)
        outline.linked.append(0)
        self.open.append((len(outline.labels) - 1, tag))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self.gap = " "
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            _, closed_tag = self.open.pop()
            self.open_tags[closed_tag] -= 1
            self.in_link &= closed_tag not in LAYOUT_TAGS


def parse_outline(
    html: str, tag_cache: dict[tuple[str, str], tuple[str, int]]
) -> Outline:
    """Parse a full page into an outline. ``tag_cache`` caches the classification of start tags, which recur across pages."""
    parser, position = _OutlineParser(), 0
    for token in _TOKEN_PATTERN.finditer(html):
        if token.start() > position:
            parser.text(html[position : token.start()])
        _, closing, tag, attributes = token.groups("")
        tag, position = tag.lower(), token.end()
        if tag == "a":
            parser.in_link = not closing and "href" in attributes.lower()
        if tag in ("br", "hr"):
            parser.gap = " "
        elif closing:
            parser.end(tag)
        elif (
            tag not in ("", "html", "head", "body")
            and tag not in VOID_TAGS
            and not attributes.endswith("/")
        ):
            if (tag, attributes) not in tag_cache:
                tag_cache[tag, attributes] = _classify_element(tag, attributes)
            parser.start(tag, *tag_cache[tag, attributes])
    if position < len(html):
        parser.text(html[position:])
    return parser.outline
