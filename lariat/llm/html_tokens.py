"""Tokenize HTML, including malformed HTML, into a well-nested stream of block elements and their text.

Tokens are strings. `<div.story` opens an element with that signature and `!nav` opens one whose markup identifies
it as boilerplate; `>` closes either. `=` starts a text block, and `@` starts one that is mostly link text.
Inline markup, scripts, styles and controls produce no tokens.
"""

import html
import re
from functools import lru_cache

OPEN, OPEN_FURNITURE, CLOSE, TEXT, LINK_TEXT = "<!>=@"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_LEAF_TAGS = HEADINGS | {"p"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that identify ads and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer disqus footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup related replies reply share sharing sidebar social subscribe toolbar "
    "widget".split()
)
# Keywords that exclude an inline element, by tag. Links and emphasis with a name like `header` still count as text.
_INLINE = dict.fromkeys(
    "a b em font i mark small strong sub sup u".split(), _ADVERT_WORDS
)
_INLINE |= dict.fromkeys(["ins", "span"], _BOILERPLATE_WORDS)
# Item tags that implicitly close every open element inside the nearest listed container.
_CONTAINERS = {
    "li": ("ul", "ol", "menu"),
    "dt": ("dl",),
    "dd": ("dl",),
    "td": ("tr", "table"),
    "th": ("tr", "table"),
    "tr": ("table",),
}
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?![\w-])[^>]*+(?<!/)>.*?(?:</\1(?![\w-])[^>]*+>|\Z)
      | (/?[a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMBER = re.compile(r"(?<=&#)0*(\d{1,8})\d*")


def tokenize(page: str) -> list[str]:
    """Tokenize a page. Elements nested more than 100 levels deep are flattened, preserving their text."""
    builder = _TokenStreamBuilder()
    parts = _MARKUP.split(page)
    builder.add_text(parts[0])
    for tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if tag and tag[0] == "/":
            builder.end_tag(tag[1:].lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TokenStreamBuilder:
    """Accumulates tokens and repairs nesting. Inline elements never extend past the block they start in."""

    def __init__(self):
        self.tokens = []
        self.open_tags = []
        self.pieces = []
        self.link_length, self.link_depth = 0, None
        self.skipped_tags = []

    def add_text(self, text: str) -> None:
        if not self.skipped_tags:
            self.pieces.append(
                html.unescape(_LONG_NUMBER.sub(r"\1", text)) if "&" in text else text
            )
            if self.link_depth is not None:
                self.link_length += len(" ".join(self.pieces[-1].split()))

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            is_in_button = "button" in self.skipped_tags
            self._end_text()
            self._close_before(tag)
            if tag != "hr" and len(self.open_tags) < _MAX_DEPTH:
                self.open_tags.append(tag)
                self.tokens.append(
                    OPEN_FURNITURE + tag
                    if is_in_button
                    else _start_tag_token(tag, attributes)
                )
        elif tag == "br":
            self.pieces.append(" ")
        elif self.skipped_tags:
            if tag == self.skipped_tags[0]:
                self.skipped_tags.append(tag)
        elif tag in _CONTROL_TAGS or (
            tag in _INLINE
            and _start_tag_token(tag, attributes, _INLINE[tag])[0] == OPEN_FURNITURE
        ):
            self.skipped_tags = [] if attributes.endswith("/") else [tag]
        elif tag == "a":
            self.link_depth = (
                len(self.open_tags) if "href" in attributes.lower() else None
            )

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            if tag in self.open_tags:
                while self._close() != tag:
                    pass
        elif tag in self.skipped_tags[:1]:
            self.skipped_tags.pop()
        elif tag == "a":
            self.link_depth = None

    def finish(self) -> list[str]:
        self._end_text()
        return self.tokens + [CLOSE] * len(self.open_tags)

    def _close_before(self, tag: str) -> None:
        """Close the elements whose end tags may be omitted before `tag`."""
        containers = _CONTAINERS.get(tag, ())
        if any(container in self.open_tags for container in containers):
            while self.open_tags[-1] not in containers:
                self._close()
        while self.open_tags and (
            (last := self.open_tags[-1]) in _LEAF_TAGS or (containers and last == tag)
        ):
            self._close()

    def _close(self) -> str:
        if self.link_depth == len(self.open_tags):
            self.link_depth = None
        self.tokens.append(CLOSE)
        return self.open_tags.pop()

    def _end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.tokens.append(
                (LINK_TEXT if 2 * self.link_length > len(text) else TEXT) + text
            )
        self.pieces, self.link_length, self.skipped_tags = [], 0, []


@lru_cache(maxsize=1024)
def _start_tag_token(
    tag: str, attributes: str, furniture_words: frozenset[str] = _BOILERPLATE_WORDS
) -> str:
    """Build the token for a start tag. The signature is the tag plus its first class or id with digits removed."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    # Ignore heading ids, which repeat the text, and names like `has-sidebar` or `tag-social` that describe the article.
    filtered_names = (
        ""
        if tag in HEADINGS
        else re.sub(r"\b(?:has|with|no|tag|category)-\S+", "", names)
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_names)
    }
    is_css_hidden = re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    )
    is_hidden = is_css_hidden or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    prefix = (
        OPEN_FURNITURE
        if tag in _BOILERPLATE_TAGS or is_hidden or words & furniture_words
        else OPEN
    )
    return ".".join(
        [prefix + tag, *(re.sub(r"\d+", "", name) for name in names.split()[:1])]
    )
