"""Extract the main text of a web page using line-block text density.

Stripping the markup produces one line per text block, with empty lines at layout boundaries. Text
length, excluding link text, is summed over a sliding window of lines. The sum rises sharply where
an article begins and drops to zero where it ends; the lines in between are kept. No DOM tree is
built, so extraction runs in linear time and tolerates malformed markup.
"""

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML tags, grouped by how the extractor treats them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg "
    "template video".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
PAGE_ROOT_TAGS = frozenset(("html", "body", "main"))
LAYOUT_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)
BLOCK_TAGS = LAYOUT_TAGS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 "
    "h6 hr li ol p pre summary table td th tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())

# Keywords that indicate boilerplate in a class, id or role attribute.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Names such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
QUALIFIER_KEYWORDS = frozenset("category has layout no tag with without".split())

# Article markup is trusted only if it contains more than this fraction of the page's text.
MIN_ARTICLE_RATIO = 1 / 3

# A boilerplate candidate is treated as an article wrapper if it contains a headline and its text
# exceeds both MIN_ARTICLE_RATIO and this length.
MIN_WRAPPER_CHARS = 150

# A window with this much non-link text counts as content, regardless of the page's peak density.
DENSITY_THRESHOLD_CHARS = 150

# Matches a comment, declaration, raw text element or tag, even if unterminated at end of input.
MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate to eight digits: that is already outside the Unicode range, and Python refuses to parse
# integers with thousands of digits.
NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Line(NamedTuple):
    """A text block or an empty line. `weight` is its length excluding link text.

    Headlines and blocks inside an `article` element have a weight of at least 1, even if link-only.
    """

    text: str
    weight: int
    in_article: bool


EMPTY_LINE = Line("", 0, False)


class _ElementScope(NamedTuple):
    """Parser state inside an open element, including the index of its first block."""

    name: str = ""
    in_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    first_block: int = 0


class _BoilerplateCandidate(NamedTuple):
    """An open element that may be boilerplate, with the parser's counters at its start tag."""

    number: int
    depth: int
    chars: int
    headlines: int


def _is_self_closing(attribute_text: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted value such as `href=/news/`."""
    return attribute_text.endswith("/") and attribute_text[-2:-1].strip() in (
        "",
        '"',
        "'",
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attributes
        or (tag == "header" and not in_article)
    ):
        return True
    style = attributes.get("style", "").replace(" ", "")
    return "display:none" in style and tag not in PAGE_ROOT_TAGS


def _is_boilerplate_candidate(tag: str, attributes: dict[str, str]) -> bool:
    if tag == "form":
        return True
    if not attributes or tag in PAGE_ROOT_TAGS:
        return False
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in NAME_WORD_PATTERN.findall(label)} for label in labels
    )
    return any(
        words & BOILERPLATE_KEYWORDS and not words & QUALIFIER_KEYWORDS
        for words in word_sets
    )


class _Stripper:
    """Parses an HTML page into lines of text, skipping boilerplate.

    `wrapper_ids` are the indices of boilerplate candidates that are known to wrap the article.
    """

    def __init__(self, wrapper_ids: Collection[int] = ()) -> None:
        self._wrappers = wrapper_ids
        self._suspects: list[_BoilerplateCandidate] = []
        self._chars_of_headed_suspects: dict[int, int] = {}
        self._elements = self._chars = self._headlines = 0
        self._blocks: list[Line] = []
        self._empty_lines_before = Counter()
        self._scopes = [_ElementScope()]
        self._open = Counter()
        self._pieces: list[str] = []
        self._weight = 0
        self._after_break = False

    def read(self, page: str) -> "_Stripper":
        position = 0
        for markup in MARKUP_PATTERN.finditer(page):
            self._text(page[position : markup.start()])
            position = markup.end()
            if markup["name"]:
                self._tag(
                    markup["name"].lower(),
                    bool(markup["closing"]),
                    markup["attributes"],
                )
        self._text(page[position:])
        self._end_block()
        self._measure_suspects(depth=0)
        return self

    def _text(self, raw_text: str) -> None:
        scope = self._scopes[-1]
        self._chars += 0 if scope.in_link else len(raw_text.strip())
        if raw_text and not scope.in_furniture:
            fragment = html.unescape(NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", raw_text))
            self._pieces.append(fragment)
            self._weight += 0 if scope.in_link else len(fragment.strip())
            self._after_break &= fragment.isspace()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            min_weight = int(self._open["article"] + self._open["h1"] > 0)
            weight = max(min(self._weight, len(text)), min_weight)
            self._blocks.append(Line(text, weight, self._scopes[-1].in_article))
        self._pieces, self._weight, self._after_break = [], 0, False

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` element and any unclosed descendants."""
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._scopes.pop().name] -= 1
        self._measure_suspects(len(self._scopes))

    def _measure_suspects(self, depth: int) -> None:
        """Pop candidates at `depth` or deeper, recording the text length of those with a headline."""
        while self._suspects and self._suspects[-1].depth >= depth:
            candidate = self._suspects.pop()
            if self._headlines > candidate.headlines:
                self._chars_of_headed_suspects[candidate.number] = (
                    self._chars - candidate.chars
                )

    def _enter(self, tag: str, attribute_text: str) -> None:
        attributes = {
            k.lower(): v.strip("\"'")
            for k, v in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        parent = self._scopes[-1]
        element_id = self._elements
        is_boilerplate = _is_boilerplate(tag, attributes, parent.in_article)
        # An article nested in one that already has text is treated as a user comment or teaser.
        follows_article = bool(self._blocks) and self._blocks[-1].in_article
        is_nested = tag == "article" and self._open[tag] > 0 and follows_article
        if (
            is_nested or _is_boilerplate_candidate(tag, attributes)
        ) and element_id not in self._wrappers:
            self._suspects.append(
                _BoilerplateCandidate(
                    element_id, len(self._scopes), self._chars, self._headlines
                )
            )
            is_boilerplate = True
        scope = _ElementScope(
            tag,
            # Some sites wrap the whole page in a form, so `main` never inherits the boilerplate flag.
            in_furniture=is_boilerplate or (parent.in_furniture and tag != "main"),
            in_article=parent.in_article
            or tag in ARTICLE_TAGS
            or attributes.get("role") == "main",
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            first_block=len(self._blocks),
        )
        self._scopes.append(scope)
        self._open[tag] += 1
        self._elements += 1
        self._headlines += tag == "h1"

    def _tag(self, tag: str, is_closing: bool, attribute_text: str) -> None:
        old_scope = self._scopes[-1]
        if not old_scope.in_furniture:
            if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
        if is_closing or (tag == old_scope.name and tag in IMPLICITLY_CLOSED_TAGS):
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._close("p")
        if not (is_closing or tag in VOID_TAGS or _is_self_closing(attribute_text)):
            self._enter(tag, attribute_text)
        new_scope = self._scopes[-1]
        # Inside an article, wrappers and embedded boilerplate do not split the text.
        in_article = old_scope.in_article and new_scope.in_article
        if (
            tag in LAYOUT_TAGS
            and not in_article
            and not (old_scope.in_furniture and new_scope.in_furniture)
        ):
            self._empty_lines_before[len(self._blocks)] += 1
            # A multi-block div gets more separation than a div used as a single paragraph.
            if (
                is_closing
                and old_scope.name == "div"
                and len(self._blocks) > old_scope.first_block + 1
            ):
                self._empty_lines_before.update(
                    [old_scope.first_block, len(self._blocks)]
                )

    def wrappers(self) -> set[int]:
        """Return the indices of boilerplate candidates that actually wrap the article."""
        threshold = max(MIN_ARTICLE_RATIO * self._chars, MIN_WRAPPER_CHARS)
        return {
            index
            for index, chars in self._chars_of_headed_suspects.items()
            if chars > threshold
        }

    def lines(self) -> Iterator[Line]:
        for index, block in enumerate(self._blocks):
            yield from [EMPTY_LINE] * self._empty_lines_before[index]
            yield block


def strip_markup(page: str) -> list[Line]:
    """Convert a page to lines of text, leaving empty lines in place of boilerplate.

    If the article contains enough of the page's text, all lines outside it are blanked too.
    """
    stripper = _Stripper().read(page)
    if wrapper_ids := stripper.wrappers():
        stripper = _Stripper(wrapper_ids).read(page)
    lines = list(stripper.lines())
    article_weight = sum(line.weight for line in lines if line.in_article)
    if article_weight > MIN_ARTICLE_RATIO * sum(line.weight for line in lines):
        return [line if line.in_article else EMPTY_LINE for line in lines]
    return lines


def find_dense_ranges(
    weights: Sequence[int], window: int, surge: float
) -> Iterator[range]:
    """Yield the line ranges in which the sliding window sum reaches the density threshold.

    Ranges are delimited by windows with no text. The threshold is `surge` times the page's largest
    window sum, capped at `DENSITY_THRESHOLD_CHARS`.
    """
    window_sums = [
        sum(weights[index : index + window]) for index in range(len(weights) + 1)
    ]
    threshold = max(min(surge * max(window_sums), DENSITY_THRESHOLD_CHARS), 1)
    start, is_dense = 0, False
    for index, total in enumerate(window_sums):
        is_dense |= total >= threshold
        if total == 0:
            if is_dense:
                yield range(start, index)
            start, is_dense = index + window, False


def _trim_link_only_lines(lines: list[Line]) -> list[Line]:
    """Drop leading and trailing lines with zero weight (empty or link-only)."""
    content_indices = [index for index, line in enumerate(lines) if line.weight]
    return (
        lines[content_indices[0] : content_indices[-1] + 1] if content_indices else []
    )


def extract_main_text(page: str | None, window: int = 3, surge: float = 0.35) -> str:
    """Return the article's blocks in page order, whitespace-normalised and separated by empty lines.

    Returns an empty string if the page is null, empty, or only markup, links and boilerplate.
    """
    lines = strip_markup(page or "")
    # Give article lines a weight of at least 1 so that link-only lines do not end a range.
    weights = [max(line.weight, line.in_article) for line in lines]
    segments = (
        lines[span.start : span.stop]
        for span in find_dense_ranges(weights, window, surge)
    )
    texts = (
        line.text for segment in segments for line in _trim_link_only_lines(segment)
    )
    return "\n\n".join(filter(None, texts))


def main_text(page: Column, window: int = 3, surge: float = 0.35) -> Column:
    """Apply `extract_main_text` to each row independently. Pages are never truncated."""

    @F.arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(value.as_py(), window, surge).encode() for value in pages
        ]
        return pa.array(texts, pa.string())

    return extract_batch(page)
