"""Parse items from landed RSS documents using Spark's built-in XML functions.

Nearly every document is a flat ``rss/channel/item`` feed, which the streaming XML parser reads in
one pass. Other documents fall back to a DOM and XPath, which finds items at any depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.columns import let_bind

_ITEM_TAGS = ("title", "link", "pubDate")
_ITEM_SCHEMA = f"struct<{', '.join(f'{tag}: array<string>' for tag in _ITEM_TAGS)}>"
_FLAT_FEED_SCHEMA = (
    f"channel array<struct<item: array<{_ITEM_SCHEMA}>>>, _broken string"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_broken",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}

_CDATA = r"(?><!\[CDATA\[.*?]]>)"
_COMMENT = r"(?><!--.*?-->)"
_INSTRUCTION = r"(?><\?.*?\?>)"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_PROLOG = rf"\A(?:[^<]++|{_COMMENT}|{_INSTRUCTION})*+"
_ROOT_START = rf"(?s){_PROLOG}<rss(?:\s[^>]*+)?+(?<!/)>"
_COMPLETE_FEED = rf"{_ROOT_START}(?>.*?</rss>)[ \t\r\n]*+\z"
_TRUNCATED_FEED = rf"{_ROOT_START}(?!.*</rss)"
_ITEM_START = r"<item[\s/>]"
_INNER_MARKUP = (
    rf"(?s)<(?:{'|'.join(_ITEM_TAGS)})(?:\s[^>]*+)?+(?<!/)>(?:[^<]++|{_CDATA})*+<(?!/)"
)

# The part of a DOCTYPE that may reference an external DTD, which must never be fetched.
_DOCTYPE_HEAD = rf"(?s)({_PROLOG}<!DOCTYPE)(?:{_QUOTED}|[^\[>])*+"

# XPath does not report where an element ends, and returns only the first of adjacent text nodes.
# These boundaries are therefore wrapped in marker processing instructions. The marker after an item
# carries the slash of its end tag.
_EMPTY_ITEM = rf"<item(?:\s(?:{_QUOTED}|[^<>/])*+)?+(/)>"
_ITEM_BOUNDARY = (
    rf"(?s){_CDATA}|{_COMMENT}|(?!\A){_INSTRUCTION}|<(/)item\s*+>|{_EMPTY_ITEM}"
)
_SENTINEL = "\ufdd0"
_BOUNDARY_REPLACEMENT = f"<?seam?>$0<?seam $1$2{_SENTINEL}?>"
_ITEM_END = f"/{_SENTINEL}"

_INDEXED_TEXTS_TYPE = "array<struct<place: int, text: string>>"


def _parse_flat_items(document: Column) -> Column:
    """Parse the channels' items; null if the XML is malformed or may contain items elsewhere."""

    def first_tag_values(item: Column) -> Column:
        return F.struct(*[F.get(item[tag], 0).alias(tag) for tag in _ITEM_TAGS])

    def extract_items(feed: Column) -> Column:
        items = F.flatten(
            F.array_compact(F.coalesce(feed["channel"]["item"], F.array()))
        )
        has_all_items = F.size(items) == F.regexp_count(document, F.lit(_ITEM_START))
        return F.when(
            feed["_broken"].isNull() & has_all_items,
            F.transform(items, first_tag_values),
        )

    return let_bind(
        F.from_xml(document, _FLAT_FEED_SCHEMA, _XML_OPTIONS), extract_items
    )


def _extract_tag_events(marked_xml: Column, tag: str) -> Column:
    """Return events in document order: item start (null), text in its first ``tag``, item end."""
    item_xpath = "//*[name() = 'item']"
    end_xpath = f"//processing-instruction('seam')[. = '{_ITEM_END}']"
    return F.xpath(
        marked_xml,
        F.lit(
            f"{item_xpath} | {item_xpath}/*[name() = '{tag}'][1]//text() | {end_xpath}"
        ),
    )


def _group_text_by_item(events: Column) -> Column:
    """Append each text node to the innermost open item, using a stack because items can nest."""

    def make_state(open_items: Column, closed_items: Column) -> Column:
        fields = {"still_open": open_items, "closed": closed_items}
        return F.struct(
            *(
                field.cast(_INDEXED_TEXTS_TYPE).alias(name)
                for name, field in fields.items()
            )
        )

    def apply_event(acc: Column, event: Column) -> Column:
        open_items = acc["still_open"]
        closed_items = acc["closed"]
        current = open_items[0]
        ancestors = F.slice(open_items, 2, F.size(open_items))
        new_item = F.struct(F.size(open_items) + F.size(closed_items), F.lit(""))
        updated_item = F.struct(current["place"], F.concat(current["text"], event))
        return (
            F.when(
                event.isNull(),
                make_state(
                    F.concat(_singleton_array(new_item), open_items), closed_items
                ),
            )
            .when(
                event == _ITEM_END,
                make_state(
                    ancestors, F.concat(closed_items, _singleton_array(current))
                ),
            )
            .otherwise(
                make_state(
                    F.concat(_singleton_array(updated_item), ancestors), closed_items
                )
            )
        )

    return F.sort_array(
        F.aggregate(events, make_state(F.array(), F.array()), apply_event)["closed"]
    )["text"]


def _singleton_array(indexed_text: Column) -> Column:
    return F.array(indexed_text).cast(_INDEXED_TEXTS_TYPE)


def _parse_nested_items(document: Column) -> Column:
    sanitized_xml = F.regexp_replace(
        F.ltrim(document, F.lit("\ufeff")), _DOCTYPE_HEAD, "$1 feed "
    )
    marked_xml = F.regexp_replace(sanitized_xml, _ITEM_BOUNDARY, _BOUNDARY_REPLACEMENT)
    events_json = F.to_json(
        F.struct(
            *[_extract_tag_events(marked_xml, tag).alias(tag) for tag in _ITEM_TAGS]
        )
    )
    # XPath raises on malformed XML. try_to_binary returns null if evaluating its argument raises.
    events_or_null = F.from_json(
        F.try_to_binary(events_json, F.lit("utf-8")).cast("string"), _ITEM_SCHEMA
    )

    def build_items(events_by_tag: Column) -> Column:
        texts = F.arrays_zip(
            *[_group_text_by_item(events_by_tag[tag]) for tag in _ITEM_TAGS]
        )
        return texts.cast(
            f"array<struct<{', '.join(f'{tag}: string' for tag in _ITEM_TAGS)}>>"
        )

    return let_bind(events_or_null, build_items)


def parse_rss_items(document: Column) -> Column:
    """Return each item's raw ``title``, ``link`` and ``pubDate``; null if the XML is malformed.

    Items may be nested at any depth and are returned in document order. Entities (including
    declared ones) and CDATA are resolved, and markup inside the three fields is stripped. External
    resources are never read.
    """
    looks_flat = document.rlike(_COMPLETE_FEED) & ~document.rlike(_INNER_MARKUP)
    may_be_well_formed = document.contains(">") & ~document.rlike(_TRUNCATED_FEED)
    return F.coalesce(
        F.when(looks_flat, _parse_flat_items(document)),
        F.when(may_be_well_formed, _parse_nested_items(document)),
    )
