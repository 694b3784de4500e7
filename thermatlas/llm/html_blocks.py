"""Split an HTML page into visible text blocks in a single pass that tolerates malformed markup.

Some markup clearly identifies page chrome (the ``FURNITURE`` zone): ``<nav>``, or a class such as ``comments`` or
``ad-slot``. Other markup is only a hint, because it also wraps articles: ``<form>``, ``content-sidebar-wrap``,
``share-enabled``. Hints are resolved later, based on how much of the page's text they would remove.
"""

import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Zones assigned to blocks from their markup, ordered from least to most likely to be the main text.
FURNITURE, BODY, MAIN, ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CLASS_PATTERN = re.compile(r"""(?i)\sclass\s*=\s*["']?([\w-]+)""")

# HTML tag groups: page chrome (never the main text), block boundaries, headings, and void elements.
_PAGE_CHROME_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Keywords in a class, id or role that indicate page chrome.
_PAGE_CHROME_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sidebar social sponsor sponsored subscribe".split()
)
# Generic words ignored when matching a label. "widget" is only a hint, because themes also use it for articles.
_FILLER_WORDS = frozenset(
    "area bar block box button buttons container item link links list section slot".split()
)
_HINT_WORD = "widget"
# Prefixes of class names that describe the page's layout or topic rather than the element itself.
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Per-word multipliers used to locate the main text, for words in an article and in a hinted element respectively.
_ARTICLE_WEIGHT, _HINTED_WEIGHT = 10, 0.5
# Hinted text must exceed this weight to be the main text, even if the page has no other text.
_MIN_WEIGHT = 4


@dataclass(eq=False, slots=True)
class Hint:
    """An element that may be page chrome, linked to its nearest hinted ancestor."""

    outer: "Hint | None"


class Block(NamedTuple):
    """A block of visible text.

    ``slot`` identifies its layout position, as a hash of the enclosing block elements and the innermost one's class.
    ``zone`` applies only if the innermost enclosing ``hint`` and all outer hints turn out to be false positives.
    """

    text: str
    zone: int
    slot: int
    hint: Hint | None


def extract_text_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed.

    Outside an article, a block that is mostly link text is classified as page chrome.
    """
    parts = _MARKUP_PATTERN.split(html)
    # Each stack entry is an open element: (tag name, zone, path checksum, slot, hint).
    blocks, pending_runs, stack, depths = (
        [],
        [(parts[0], BODY, False)],
        [("", BODY, 1, 1, None)],
        defaultdict(int),
    )

    def close_element(tag_name: str) -> None:
        while depths[tag_name]:
            closed_tag = stack.pop()[0]
            depths[closed_tag] -= 1
            if closed_tag == tag_name:
                break

    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag:
            tag_name = tag.lstrip("/").lower()
            if tag_name in _BLOCK_TAGS and pending_runs:
                blocks.append(_build_block(pending_runs, *stack[-1][3:]))
                pending_runs = []
            if tag[0] == "/":
                close_element(tag_name)
            elif tag_name not in _VOID_TAGS and not (
                tag_name == "svg" and attributes.endswith("/")
            ):
                if tag_name in _BLOCK_TAGS:
                    close_element("li" if tag_name == "li" == stack[-1][0] else "p")
                _, zone, path_hash, slot, hint = stack[-1]
                if tag_name in _BLOCK_TAGS:
                    path_hash = zlib.crc32(tag_name.encode(), path_hash)
                    slot = (
                        zlib.crc32(
                            "".join(_CLASS_PATTERN.findall(attributes)).encode(),
                            path_hash,
                        )
                        if attributes
                        else path_hash
                    )
                # In code blocks, classes such as "comment" are syntax highlighting rather than page chrome.
                is_code_span = tag_name == "span" and (depths["pre"] or depths["code"])
                element_zone, is_hinted = _classify_element(
                    tag_name, "" if is_code_span else attributes, zone
                )
                hint = (
                    Hint(hint)
                    if is_hinted
                    else None if zone < element_zone == MAIN else hint
                )
                stack.append((tag_name, element_zone, path_hash, slot, hint))
                depths[tag_name] += 1
        if text:
            pending_runs.append((text, stack[-1][1], depths["a"] > 0))
    return [
        block
        for block in (*blocks, _build_block(pending_runs, *stack[-1][3:]))
        if block.text
    ]


def resolve_hints(blocks: Sequence[Block]) -> list[Block]:
    """Assign final zones. Hinted elements become page chrome unless they enclose the highest-weighted text."""
    if not any(block.hint for block in blocks):
        return list(blocks)
    weights = Counter({None: _MIN_WEIGHT})
    for text, zone, _, hint in blocks:
        if zone != FURNITURE:
            weight = (_ARTICLE_WEIGHT if zone == ARTICLE else 1) * (
                _HINTED_WEIGHT if hint else 1
            )
            weights[hint] += weight * (text.count(" ") + 1)
    ignored_hints = {None}
    hint = max(weights, key=weights.get)
    while hint:
        ignored_hints.add(hint)
        hint = hint.outer
    return [
        block if block.hint in ignored_hints else block._replace(zone=FURNITURE)
        for block in blocks
    ]


def pack_blocks(blocks: Sequence[Block]) -> tuple[str, bytes]:
    """Serialize blocks to newline-delimited text and a binary layout.

    The layout holds each block's zone, slot and hint ID, followed by each hint's parent ID.
    """
    hint_ids, layout = {None: 0}, []
    for block in blocks:
        hint = block.hint
        while hint not in hint_ids:
            hint_ids[hint] = len(hint_ids)
            hint = hint.outer
        layout += block.zone, block.slot, hint_ids[block.hint]
    layout += [hint_ids[hint.outer] for hint in hint_ids if hint]
    return "\n".join(block.text for block in blocks), struct.pack(
        f"<{len(layout)}I", *layout
    )


def unpack_blocks(lines: str, layout: bytes) -> list[Block]:
    """Deserialize the output of :func:`pack_blocks`."""
    texts = lines.split("\n") if lines else []
    values = struct.unpack(f"<{len(layout) // 4}I", layout)
    fields = values[: 3 * len(texts)]
    parent_ids = values[3 * len(texts) :]
    hints = [None, *(Hint(None) for _ in parent_ids)]
    for hint, parent_id in zip(hints[1:], parent_ids):
        hint.outer = hints[parent_id]
    return list(
        map(
            Block,
            texts,
            fields[::3],
            fields[1::3],
            (hints[hint_id] for hint_id in fields[2::3]),
        )
    )


def _classify_element(
    tag_name: str, attributes: str, parent_zone: int
) -> tuple[int, bool]:
    """Return an element's zone and whether its markup hints at page chrome."""
    role, is_hinted = tag_name, tag_name == "form"
    is_chrome = tag_name in _PAGE_CHROME_TAGS and (tag_name, parent_zone) != (
        "header",
        ARTICLE,
    )
    for key, value in (
        _ATTRIBUTE_PATTERN.findall(attributes.lower())
        if attributes and tag_name not in ("html", "body")
        else ()
    ):
        value = value.strip("\"'")
        if (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return FURNITURE, False
        if key == "role" and value in ("article", "main"):
            role = value
        elif key in ("class", "role") or key == "id" and tag_name not in _HEADINGS:
            has_chrome_label, has_chrome_hint = _classify_labels(
                value, parent_zone == ARTICLE
            )
            # Article sections derive their ids from their headings, so those ids are not treated as hints.
            is_anchor = key == "id" and parent_zone == ARTICLE and tag_name != "div"
            is_chrome = is_chrome or has_chrome_label
            is_hinted = is_hinted or has_chrome_hint and not is_anchor
    if role == "main":
        return max(parent_zone, MAIN), False
    if is_chrome or parent_zone == FURNITURE:
        return FURNITURE, False
    return (
        ARTICLE if role == "article" else parent_zone
    ), is_hinted and tag_name in _BLOCK_TAGS


def _classify_labels(labels: str, in_article: bool) -> tuple[bool, bool]:
    """Return whether any label clearly identifies page chrome, and whether any contains a keyword that hints at it."""
    has_chrome_label = has_chrome_hint = False
    for label in labels.split():
        if not label.startswith(_DESCRIPTIVE_PREFIXES):
            words = set(filter(str.islower, re.findall("[a-z0-9]+", label)))
            chrome_words = (words & _PAGE_CHROME_WORDS) - (
                {"header"} if in_article else set()
            )
            has_chrome_label |= (
                bool(chrome_words) and words - chrome_words <= _FILLER_WORDS
            )
            has_chrome_hint |= bool(chrome_words) or _HINT_WORD in words
    return has_chrome_label, has_chrome_hint


def _build_block(
    runs: list[tuple[str, int, bool]], slot: int, hint: Hint | None
) -> Block:
    """Merge (text, zone, is_link) runs into a block, dropping inline page chrome such as a button in a paragraph."""
    zone = max((run[1] for run in runs if run[0].strip()), default=FURNITURE)
    runs = [run for run in runs if run[1] == zone or run[0].isspace()]
    text = " ".join("".join([unescape(run[0]) for run in runs]).split())
    if zone in (BODY, MAIN) and 3 * sum(
        len(run[0].strip()) + 2 for run in runs if run[2]
    ) > 2 * len(text):
        zone = FURNITURE
    return Block(text, zone, slot, hint)
