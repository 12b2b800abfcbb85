"""Extract raw strings from batches of HTML pages using Arrow kernels.

Spark's built-in expressions cannot match nested tags, so this module handles only that step.
Layout detection, default values and type casting are Spark expressions applied to its output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from html import unescape
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# HTML elements that have no end tag, and elements that contain code rather than text.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
CODE_TAGS = ["script", "style"]
# Parsing uses many times the input size in memory, so process only about this much HTML at a time.
SLICE_BYTES = 2 << 20

_ATTRIBUTE_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)"""
_TAG_REST = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*(?:>|$)"""
_CODE = "|".join(
    rf"{tag}(?:>|[\s/]{_TAG_REST}).*?(?:</{tag}\s*>|$)" for tag in CODE_TAGS
)
_MARKUP = rf"(?is)<(?:!--.*?(?:-->|$)|{_CODE}|/?[a-z]{_TAG_REST}|[!?][^>]*(?:>|$))"
# This byte is a safe delimiter because it never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"


class Selector(NamedTuple):
    """Matches elements by tag and, optionally, required classes, an exact attribute value and an ancestor."""

    tag: str
    classes: str = ""
    attribute: tuple[str, str] | None = None
    inside: Selector | None = None


class Field(NamedTuple):
    """The value to extract from the first match: `text`, `stripped_text` or a named attribute."""

    selector: Selector
    take: str = "stripped_text"


def _to_mask(condition: pa.Array) -> np.ndarray:
    return condition.fill_null(False).to_numpy(zero_copy_only=False)


def _unescape_html(texts: pa.Array) -> pa.Array:
    has_entity = _to_mask(pc.match_substring(texts, "&"))
    return pc.replace_with_mask(
        texts,
        has_entity,
        pa.array(map(unescape, texts.filter(has_entity).to_pylist()), texts.type),
    )


def _extract_attribute(tags: pa.Array, name: str) -> pa.Array:
    prefix_pattern = r"""(?:[^=]|=\s*(?:"[^"]*"|'[^']*'|[^\s"']))*?"""
    matches = pc.extract_regex(
        tags, rf"(?is)^{prefix_pattern}[\s/]{name}\s*=\s*(?P<value>{_ATTRIBUTE_VALUE})"
    )
    return _unescape_html(
        pc.replace_substring_regex(
            pc.struct_field(matches, 0), r"""(?s)^["'](.*).$""", r"\1"
        )
    )


def _element_ends(
    names: np.ndarray, depth_deltas: np.ndarray, page_bounds: np.ndarray
) -> np.ndarray:
    """Return the end position of the element each tag opens. Unclosed elements end with their parent.

    `depth_deltas` is 1 for a start tag, -1 for an end tag and 0 for other markup; `page_bounds` delimits pages.
    """
    page_ends = np.repeat(page_bounds[1:], np.diff(page_bounds))
    ends = np.where(depth_deltas > 0, page_ends, np.arange(len(depth_deltas)))
    ends[page_bounds[:-1]] = page_bounds[1:]
    # Match innermost tag pairs in vectorized passes, which resolves nearly all tags in well-formed pages.
    unmatched = np.flatnonzero(depth_deltas)
    previous_count = np.inf
    while len(unmatched) < 0.99 * previous_count:
        left = unmatched[:-1]
        right = unmatched[1:]
        previous_count = len(unmatched)
        pairs = np.flatnonzero(
            (depth_deltas[left] > depth_deltas[right])
            & (names[left] == names[right])
            & (right < page_ends[left])
        )
        ends[left[pairs]] = right[pairs]
        unmatched = np.delete(unmatched, np.append(pairs, pairs + 1))
    for _, positions in groupby(unmatched, key=page_ends.item):
        stack, open_counts = [], Counter()
        for position in positions:
            if depth_deltas[position] > 0:
                stack.append(position)
                open_counts[names[position]] += 1
                continue
            # Ignore end tags with no matching start tag. The counts detect them without scanning the stack.
            target_count = max(open_counts[names[position]] - 1, 0)
            while open_counts[names[position]] > target_count:
                start = stack.pop()
                ends[start] = position
                open_counts[names[start]] -= 1
    return ends


class _ParsedPages:
    """Pages tokenized into one sequence of alternating tags and text nodes. Each page starts with an empty tag.

    Tags are highly repetitive, so names and attributes are parsed only once per distinct tag.
    """

    def __init__(self, html: pa.Array):
        delimited = pc.replace_substring_regex(
            html.fill_null("").cast(pa.binary()),
            _MARKUP,
            _SPLIT_MARKER + rb"\0" + _SPLIT_MARKER,
        )
        tokens = pc.split_pattern(
            pc.binary_replace_slice(delimited, 0, 0, _SPLIT_MARKER), _SPLIT_MARKER
        )
        self.pieces = tokens.values.view(pa.string())
        self.bounds = tokens.offsets.to_numpy() // 2
        tags = self.pieces[::2].dictionary_encode()
        self.distinct = tags.dictionary
        self.codes = tags.indices.to_numpy()

        parts = pc.extract_regex(
            self.distinct, r"^<(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*)"
        )
        self.names = pc.ascii_lower(pc.struct_field(parts, "name")).fill_null("")
        is_leaf = _to_mask(pc.is_in(self.names, pa.array(["", *VOID_TAGS, *CODE_TAGS])))
        is_leaf |= _to_mask(
            pc.match_substring_regex(self.distinct, r"""(^<\w+|[\s"'])/>$""")
        )
        self.opens = _to_mask(pc.equal(pc.struct_field(parts, "slash"), "")) & _to_mask(
            pc.ends_with(self.distinct, ">")
        )
        depth_deltas = np.select([is_leaf, self.opens], [0, 1], -1)
        name_codes = self.names.dictionary_encode().indices.to_numpy()
        self.ends = _element_ends(
            name_codes[self.codes], depth_deltas[self.codes], self.bounds
        )

    def find(self, selector: Selector) -> np.ndarray:
        """Return the start tag positions of the elements matching `selector`."""
        matching_codes = np.flatnonzero(
            self.opens & _to_mask(pc.equal(self.names, selector.tag))
        )
        filters = [
            ("class", rf"(^|\s)\Q{name}\E(\s|$)") for name in selector.classes.split()
        ]
        filters += (
            [(selector.attribute[0], rf"^\Q{selector.attribute[1]}\E$")]
            if selector.attribute
            else []
        )
        for name, pattern in filters:
            matching_codes = matching_codes[
                _to_mask(
                    pc.match_substring_regex(
                        _extract_attribute(self.distinct.take(matching_codes), name),
                        pattern,
                    )
                )
            ]
        positions = np.flatnonzero(
            np.isin(np.arange(len(self.distinct)), matching_codes)[self.codes]
        )
        if selector.inside:
            ancestors = self.find(selector.inside)
            max_ancestor_ends = np.maximum.accumulate(
                np.append(0, self.ends[ancestors])
            )
            positions = positions[
                positions < max_ancestor_ends[np.searchsorted(ancestors, positions)]
            ]
        return positions

    def first_within(self, parents: np.ndarray, field: Field) -> pa.Array:
        """Return the field value of the first match in each parent element, or null if there is no match."""
        candidates = np.append(self.find(field.selector), len(self.codes))
        first = candidates[np.searchsorted(candidates, parents, side="right")]
        has_match = first < self.ends[parents]
        return self._take(first[has_match], field.take).take(
            pa.array(has_match.cumsum() - 1, mask=~has_match)
        )

    def _take(self, starts: np.ndarray, take: str) -> pa.Array:
        if take not in ("text", "stripped_text"):
            return _extract_attribute(self.distinct.take(self.codes[starts]), take)
        sizes = self.ends[starts] - starts
        offsets = np.append(0, sizes.cumsum())
        tag_positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        text_nodes = _unescape_html(self.pieces.take(2 * tag_positions + 1))
        text_nodes = (
            pc.utf8_trim_whitespace(text_nodes)
            if take == "stripped_text"
            else text_nodes
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, text_nodes), "")


def page_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield all rows in order as non-empty slices, each under `SLICE_BYTES` of `html` excluding its last page."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["html"]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def read_fields(
    html: pa.Array,
    blocks: Sequence[Selector],
    block_fields: Mapping[str, Field],
    page_fields: Mapping[str, Field],
) -> list[pa.Array]:
    """Return one column per page field, followed by a list column with the fields of each page's blocks.

    For each page, the selectors in `blocks` are tried in order and the first that matches is used. Comments,
    scripts and styles are excluded from the extracted text. Pages must be valid UTF-8.
    """
    pages = _ParsedPages(html)
    starts = np.empty(0, dtype=np.int64)
    for selector in blocks:
        matches = pages.find(selector)
        has_no_blocks = np.diff(np.searchsorted(starts, pages.bounds)) == 0
        starts = np.sort(
            np.append(
                starts,
                matches[has_no_blocks[np.searchsorted(pages.bounds, matches) - 1]],
            )
        )
    block_columns = [
        pages.first_within(starts, field) for field in block_fields.values()
    ]
    records = pa.StructArray.from_arrays(block_columns, names=list(block_fields))
    page_columns = [
        pages.first_within(pages.bounds[:-1], field) for field in page_fields.values()
    ]
    return [
        *page_columns,
        pa.ListArray.from_arrays(np.searchsorted(starts, pages.bounds), records),
    ]
