"""Decoding of the event ``attributes`` text into a ``map<string,string>``.

The app writes attributes as dict-style text, for example
``{'campaign_id': 9, 'channel_id': 'Google Ads'}``.  The default decoder keeps
the historical rules of the attribution jobs so stored results stay
comparable:

1. drop the first and last character (the braces),
2. delete every space (``Google Ads`` becomes ``GoogleAds``),
3. split on ``,`` ignoring empty trailing pieces,
4. each piece must split on ``:`` into exactly two parts, otherwise the whole
   map is null (so ``{}``, a value holding ``:`` or ``,`` give null),
5. keys lose their first and last character (their quotes),
6. values starting with a single quote lose their first and last character,
7. a repeated key keeps its last value.

Everything is built from Spark's own string and array functions, so decoding
runs in the JVM with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_TYPE = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# One well-formed piece after spaces are deleted: a key of two or more
# characters, one ':', a value without ':' or ',' that is not a lone quote,
# then any number of trailing ':' (Java's split drops the empty parts they
# would make).  Pieces are tested one by one: a single expression for the
# whole text would recurse once per piece.
_PIECE = r"^[^:,]{2,}:(?!':*\z)[^:,]+:*\z"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda-bound variable)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _strip_ends(text: Column) -> Column:
    return text.substr(F.lit(2), F.length(text) - F.lit(2))


def _pieces(body: Column) -> Column:
    """What stands between the commas of a body; commas at its end count for nothing."""
    return F.split(F.regexp_replace(body, r",+\z", ""), ",", -1)


def _entries(pieces: Column) -> Column:
    """(key, value) structs of well-formed pieces, in text order."""

    def entry(piece: Column) -> Column:
        key = F.split(piece, ":", -1).getItem(0)
        value = F.split(piece, ":", -1).getItem(1)
        return F.struct(
            _strip_ends(key).alias("key"),
            F.when(value.startswith("'"), _strip_ends(value)).otherwise(value).alias("value"),
        )

    return F.transform(pieces, entry)


def _last_wins(entries: Column) -> Column:
    """Map of entries where a repeated key keeps its last value."""
    placed = F.sort_array(
        F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"), e["value"].alias("value")))
    )

    def last_of_each(ordered: Column) -> Column:
        kept = F.filter(
            ordered,
            lambda e, i: (i == F.size(ordered) - 1)
            | (F.get(ordered, i + 1)["key"] != e["key"]),
        )
        in_text_order = F.sort_array(
            F.transform(kept, lambda e: F.struct(e["at"].alias("at"), e["key"].alias("key"), e["value"].alias("value")))
        )
        return F.map_from_entries(
            F.transform(in_text_order, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
        )

    keys = F.transform(entries, lambda e: e["key"])
    return F.when(
        F.size(F.array_distinct(keys)) == F.size(entries), F.map_from_entries(entries)
    ).otherwise(_let(placed, last_of_each))


def decode_attributes(text: Column | str, strict: bool = False) -> Column:
    """Decode dict-style attribute text to a map; null text or malformed text gives null.

    Intermediate values are bound once, so a row costs a few passes over its
    characters, however many attributes it has.  With ``strict=True`` malformed text raises an error
    instead, which stops the query (the behaviour of the original jobs).
    """
    text = _col(text)
    empty = F.create_map().cast(MAP_TYPE)
    null_map = F.lit(None).cast(MAP_TYPE)

    def from_body(body: Column) -> Column:
        return _let(_pieces(body), lambda pieces: from_pieces(body, pieces))

    def from_pieces(body: Column, pieces: Column) -> Column:
        only_commas = body.rlike(r"^,+\z")
        well_formed = (F.length(text) >= 2) & (
            only_commas | F.forall(pieces, lambda piece: piece.rlike(_PIECE))
        )
        decoded = F.when(only_commas, empty).otherwise(_let(_entries(pieces), _last_wins))
        if strict:
            bad = F.raise_error(F.concat(F.lit("malformed attributes: "), text)).cast(MAP_TYPE)
            return F.when(well_formed, decoded).otherwise(bad)
        return F.when(well_formed, decoded).otherwise(null_map)

    body = F.regexp_replace(_strip_ends(text), " ", "")
    return F.when(text.isNull(), null_map).otherwise(_let(body, from_body))


def decode_attributes_json(text: Column | str) -> Column:
    """Decode attribute text as a JSON object whose strings may also stand in single quotes.

    Unlike :func:`decode_attributes` this keeps spaces, commas and colons
    inside values (``'Google Ads'`` stays ``Google Ads``, a referrer URL
    survives).  A repeated key keeps its last value.  The whole text must be
    one object: with anything behind it, or with names that are not quoted, it
    gives null, like other text that is no object.
    """
    text = _col(text)
    # The parser stops at the end of the first value.  Inside a list, what
    # follows the object must be exactly the element added here.
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(', {"mark": "'), mark, F.lit('"}]'))
    options = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

    def only_object(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.get(found, F.lit(1))["mark"] == mark)
        return F.when(whole, _last_wins(F.map_entries(F.get(found, F.lit(0)))))

    return _let(F.from_json(listed, f"array<{MAP_TYPE}>", options), only_object)


# How attribute text can be written, and what decodes it.
ATTRIBUTE_FORMATS = {"dict": decode_attributes, "json": decode_attributes_json}


def attribute(attrs: Column | str, key: str) -> Column:
    """Value of ``key`` in an attribute map; null when the map or the key is missing."""
    return F.try_element_at(_col(attrs), F.lit(key))
