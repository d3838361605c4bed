"""URL encoding for search requests and decoding of redirect links."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterdeck.functions.columns import ColumnOrName
from quarterdeck.functions.text import trim


def encode_query(text: ColumnOrName) -> Column:
    """Form-encode text: keep letters, digits and ``_.-~``; use ``+`` for space, else ``%XX``."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def _decode_query(text: Column) -> Column:
    """Decode form-encoded text, preserving any ``%`` that does not start a valid escape."""
    return F.url_decode(F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25"))


def unwrap_redirect(link: ColumnOrName, host: str) -> Column:
    """Extract the publisher URL from a redirect through ``host``; return other links unchanged.

    The target is the first non-empty ``url`` query parameter. Some redirects double-encode it, so
    it is decoded twice, with ``+`` treated as a literal plus sign in the second pass.
    """
    scheme = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?+//"
    authority = rf"(?:[^/?#]*@)?+[^/?#:\[\]]*?{re.escape(host)}[^/?#\[\]]*+"
    url_param = r"(?:/[^?#]*+)?+\?(?:[^#]*?&)??url=([^&#]++)"
    decoded_once = _decode_query(
        F.regexp_extract(link, scheme + authority + url_param, 1)
    )
    decoded_twice = _decode_query(F.replace(decoded_once, F.lit("+"), F.lit("%2B")))
    target_url = F.when(F.contains(link, F.lit(host)), trim(decoded_twice))
    return F.coalesce(F.nullif(target_url, F.lit("")), link)
